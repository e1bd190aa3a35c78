"""Where readings come from and where results go.

* ``envelope``  the topic envelope schema and its projection to payload text
* ``decode``    lenient (all-text) and typed decoding of message payloads
* ``topics``    topic endpoints: Kafka, or a folder of envelope files offline
* ``tables``    the stored tables, read whole in parallel and appended in bulk
* ``jdbc``      relational sinks and partitioned scans over JDBC
"""
