"""DataFrame -> DataFrame operators.

* ``validation``  schema completion, coercion, event-time parsing, checks, dead-letter split
* ``alerting``    threshold rules into reasons, one row per fired rule
* ``curation``    deduplication, forward fill, step changes, jump flags, ingest stamp
* ``numbering``   positions for ordered results
"""
