"""telemetra: keyed sensor telemetry on Spark.

Readings of temperature, humidity and CO2 arrive as JSON messages. The library
validates them (routing rejects to a dead-letter output), raises threshold
alerts, curates each sensor's series (deduplicate, forward-fill, step changes,
jump flags) and answers the dashboard's monitoring queries, in batch and as
Structured Streaming jobs.

Sub-packages:

* ``functions``  column expressions: lenient coercion, event-time parsing, wire format
* ``sources``    topic envelopes, message decoding, file/Kafka topics, tables, JDBC
* ``operators``  DataFrame -> DataFrame steps: validation, alerting, curation
* ``plans``      table-level jobs and dashboard queries
* ``streaming``  the validation, alert and curation streams and the whole chain
"""

from telemetra.rules import DEFAULT_PROFILE, TYPED_PROFILE, Profile

__all__ = ["DEFAULT_PROFILE", "TYPED_PROFILE", "Profile"]
