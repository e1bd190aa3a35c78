"""Bounded runs of the streaming jobs over stored topic snapshots.

A run lands the stored topic as a file topic (segment files cut by broker
time) in a fresh folder under the shared checkpoint folder, runs the jobs
until all available input is processed, and reads their outputs back. Each
function takes (spark, folder of stored tables) and returns the run's result.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.plans.store import CLEANED_TOPIC, RAW_TOPIC, read_table
from telemetra.session import new_run_dir, use_utc
from telemetra.sources.decode import decode_typed
from telemetra.sources.envelope import ENVELOPE_SCHEMA
from telemetra.sources.topics import TopicEndpoint, land_topic, read_messages, read_stream, start
from telemetra.streaming import jobs as J
from telemetra.streaming.sinks import BatchTable

#: A stored topic is replayed in about this many micro-batches.
REPLAYED_BATCHES = 6


def _landed(spark: SparkSession, root: str, topic: str, run: str) -> tuple[TopicEndpoint, int]:
    """The topic as segment files, as many as its scan has splits, and how many make a micro-batch."""
    messages = read_table(spark, root, topic)
    per_batch = ceil(messages.rdd.getNumPartitions() / REPLAYED_BATCHES)
    folder = land_topic(messages, f"{run}/{topic}", REPLAYED_BATCHES * per_batch)
    return TopicEndpoint.files(folder), per_batch


def _sinked(spark: SparkSession, endpoint: TopicEndpoint, sink: str) -> DataFrame:
    return read_messages(spark, endpoint).select(
        "partition", "offset", F.lit(sink).alias("sink"), F.col("value").cast("string").alias("value")
    )


def stream_source_run(spark: SparkSession, root: str) -> DataFrame:
    """Read the raw topic as a stream from its earliest message, in micro-batches, and keep every envelope."""
    use_utc(spark)
    run = new_run_dir(spark, "stream-source")
    raw, per_batch = _landed(spark, root, RAW_TOPIC, run)
    stream = read_stream(spark, raw, max_per_trigger=per_batch)
    out = f"{run}/envelopes"
    w = stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", f"{run}/checkpoints/source")
    J.Job([start(w)]).wait()
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(out)


def _validation_outputs(run: str) -> tuple[TopicEndpoint, TopicEndpoint]:
    return TopicEndpoint.files(f"{run}/sensor_cleaned"), TopicEndpoint.files(f"{run}/sensor_dlq")


def stream_validate_run(spark: SparkSession, root: str) -> DataFrame:
    """Validate the raw topic as a stream; every message lands in the cleaned or dead-letter output."""
    use_utc(spark)
    run = new_run_dir(spark, "stream-validate")
    raw, per_batch = _landed(spark, root, RAW_TOPIC, run)
    cleaned, dlq = _validation_outputs(run)
    J.validation_job(spark, raw, cleaned, dlq, f"{run}/checkpoints", max_per_trigger=2 * per_batch).wait()
    return _sinked(spark, cleaned, "cleaned").unionByName(_sinked(spark, dlq, "dlq"))


def stream_resume_run(spark: SparkSession, root: str) -> DataFrame:
    """Stop the validation stream after a committed micro-batch, restart it from its checkpoints."""
    use_utc(spark)
    run = new_run_dir(spark, "stream-resume")
    raw, per_batch = _landed(spark, root, RAW_TOPIC, run)
    cleaned, dlq = _validation_outputs(run)
    checkpoints = f"{run}/checkpoints"
    first = J.validation_job(spark, raw, cleaned, dlq, checkpoints, max_per_trigger=per_batch, available_now=False)
    J.run_until_committed(first, batches=1)
    J.validation_job(spark, raw, cleaned, dlq, checkpoints, max_per_trigger=per_batch).wait()
    return _sinked(spark, cleaned, "cleaned").unionByName(_sinked(spark, dlq, "dlq"))


def stream_sink_run(spark: SparkSession, root: str) -> DataFrame:
    """Valid readings encoded and appended to an output folder, across a stop and a restart."""
    use_utc(spark)
    run = new_run_dir(spark, "stream-sink")
    raw, per_batch = _landed(spark, root, RAW_TOPIC, run)
    cleaned, dlq = _validation_outputs(run)
    checkpoints = f"{run}/checkpoints"
    first = J.validation_job(spark, raw, cleaned, dlq, checkpoints, max_per_trigger=per_batch, available_now=False)
    J.run_until_committed(first, batches=1)
    J.validation_job(spark, raw, cleaned, dlq, checkpoints, max_per_trigger=per_batch).wait()
    return read_messages(spark, cleaned).select(F.col("value").cast("string").alias("value"))


def stream_validate_typed_run(spark: SparkSession, root: str) -> DataFrame:
    """The older typed profile as a stream: only valid readings are published."""
    use_utc(spark)
    run = new_run_dir(spark, "stream-validate-typed")
    raw, per_batch = _landed(spark, root, RAW_TOPIC, run)
    cleaned = TopicEndpoint.files(f"{run}/sensor_cleaned")
    J.typed_validation_job(spark, raw, cleaned, f"{run}/checkpoints", max_per_trigger=2 * per_batch).wait()
    return read_messages(spark, cleaned).select("partition", "offset", F.col("value").cast("string").alias("value"))


def _alert_table_rows(spark: SparkSession, path: str) -> DataFrame:
    return J.read_alert_table(spark, path).select(*J.ALERT_TABLE_COLUMNS)


def stream_alerts_run(spark: SparkSession, root: str) -> DataFrame:
    """Alerts from the cleaned topic as a stream: published as messages and stored in the alerts table."""
    use_utc(spark)
    run = new_run_dir(spark, "stream-alerts")
    cleaned, per_batch = _landed(spark, root, CLEANED_TOPIC, run)
    table = f"{run}/alerts_table"
    J.alert_job(spark, cleaned, TopicEndpoint.files(f"{run}/sensor_alerts"), table, f"{run}/checkpoints", max_per_trigger=2 * per_batch).wait()
    return _alert_table_rows(spark, table)


def idempotent_batch_sink_run(spark: SparkSession, root: str) -> DataFrame:
    """Alert micro-batches stored per batch number; a second job without the first one's checkpoints delivers
    every batch again and adds no rows."""
    use_utc(spark)
    run = new_run_dir(spark, "idempotent-sink")
    cleaned, per_batch = _landed(spark, root, CLEANED_TOPIC, run)
    table = f"{run}/alerts_table"
    for attempt in ("first", "again"):
        alerts = TopicEndpoint.files(f"{run}/{attempt}/sensor_alerts")
        J.alert_job(spark, cleaned, alerts, table, f"{run}/{attempt}/checkpoints", max_per_trigger=2 * per_batch).wait()
    return _alert_table_rows(spark, table).drop("partition", "offset")


def deduplicated_stream_run(spark: SparkSession, root: str) -> DataFrame:
    """Pass each validated reading on once, across a stop and a restart; return the readings published."""
    use_utc(spark)
    run = new_run_dir(spark, "deduplicated-stream")
    cleaned, per_batch = _landed(spark, root, CLEANED_TOPIC, run)
    output, checkpoints = TopicEndpoint.files(f"{run}/sensor_deduplicated"), f"{run}/checkpoints"
    first = J.deduplication_job(spark, cleaned, output, checkpoints, max_per_trigger=per_batch, available_now=False)
    J.run_until_committed(first, batches=1)
    J.deduplication_job(spark, cleaned, output, checkpoints, max_per_trigger=2 * per_batch).wait()
    return decode_typed(read_messages(spark, output)).select(
        "sensor_id", "timestamp", "partition", "offset", "temperature", "humidity", "co2"
    )


def _curation_run(spark: SparkSession, root: str, name: str, carry_state: bool) -> DataFrame:
    use_utc(spark)
    run = new_run_dir(spark, name)
    cleaned, per_batch = _landed(spark, root, CLEANED_TOPIC, run)
    table = f"{run}/curated_table"
    metrics = TopicEndpoint.files(f"{run}/sensor_metrics")
    J.curation_job(spark, cleaned, table, metrics, f"{run}/checkpoints", carry_state=carry_state, max_per_trigger=per_batch).wait()
    return BatchTable(table).read(spark)


def stream_curate_run(spark: SparkSession, root: str) -> DataFrame:
    """Curate the cleaned topic micro-batch by micro-batch, each batch on its own."""
    return _curation_run(spark, root, "stream-curate", carry_state=False)


def curate_continuous_run(spark: SparkSession, root: str) -> DataFrame:
    """Curate the cleaned topic with each sensor's last values carried across micro-batches."""
    return _curation_run(spark, root, "curate-continuous", carry_state=True)


def end_to_end_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole chain: validate, then alert and curate the cleaned output; return the stored alerts."""
    use_utc(spark)
    run = new_run_dir(spark, "end-to-end")
    raw, per_batch = _landed(spark, root, RAW_TOPIC, run)
    cleaned, dlq = _validation_outputs(run)
    checkpoints = f"{run}/checkpoints"
    J.validation_job(spark, raw, cleaned, dlq, checkpoints).wait()
    alerts_table = f"{run}/alerts_table"
    alert = J.alert_job(spark, cleaned, TopicEndpoint.files(f"{run}/sensor_alerts"), alerts_table, checkpoints)
    curate = J.curation_job(spark, cleaned, f"{run}/curated_table", TopicEndpoint.files(f"{run}/sensor_metrics"), checkpoints)
    J.run_all([alert, curate])
    return J.read_alert_table(spark, alerts_table).select(
        "sensor_id", "timestamp", "temperature", "humidity", "co2", "kafka_timestamp", "alert_reason"
    )
