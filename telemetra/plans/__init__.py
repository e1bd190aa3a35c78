"""Table-level jobs.

Each job reads the stored tables from a folder (``root``), runs operators and
returns a DataFrame: the monitoring dashboard's queries, validation, alerting
and curation over stored topics, and the stored tables' scans and appends.
"""
