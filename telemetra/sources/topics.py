"""Topic endpoints: Kafka on a cluster, or a folder of envelope files offline.

A *file topic* is a folder of Parquet files with the envelope schema
(``offset, partition, topic, key, value, timestamp``). Each file is one
segment, so a stream over the folder can be rate limited with
``maxFilesPerTrigger`` exactly as a Kafka stream is with
``maxOffsetsPerTrigger``. Outputs written by the jobs are file topics too:
keyless envelopes whose position is that of the message they were made from
(on Kafka that position travels in headers), so one job's output is the next
job's source.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from telemetra.session import write_once
from telemetra.sources.envelope import ENVELOPE_SCHEMA


@dataclass(frozen=True)
class TopicEndpoint:
    """Where a topic lives.

    ``kind`` is ``"files"`` (``path`` is the folder) or ``"kafka"`` (``servers``
    and ``topic``; extra client options in ``options``).
    """

    kind: str
    path: str | None = None
    servers: str | None = None
    topic: str | None = None
    options: dict = field(default_factory=dict)

    @staticmethod
    def files(path: str) -> "TopicEndpoint":
        return TopicEndpoint("files", path=path)

    @staticmethod
    def kafka(servers: str, topic: str, **options: str) -> "TopicEndpoint":
        return TopicEndpoint("kafka", servers=servers, topic=topic, options=dict(options))


def land_topic(messages: DataFrame, folder: str, segments: int) -> str:
    """Lay a topic snapshot down as a file topic of ``segments`` segment files.

    Segments are cut by broker time, so replaying the folder one segment per
    trigger delivers the messages roughly in the order the broker received them.
    """
    (
        messages.select(*[f.name for f in ENVELOPE_SCHEMA.fields])
        .repartitionByRange(segments, "timestamp", "partition", "offset")
        .sortWithinPartitions("partition", "offset")
        .write.mode("errorifexists")
        .parquet(folder)
    )
    return folder


def read_stream(
    spark: SparkSession,
    endpoint: TopicEndpoint,
    max_per_trigger: int | None = None,
    starting: str = "earliest",
) -> DataFrame:
    """An unbounded stream of envelopes from the topic's earliest message.

    The schema is declared, never inferred. ``max_per_trigger`` caps files (file
    topic) or offsets (Kafka) per micro-batch; it changes batch sizes only.
    """
    if endpoint.kind == "files":
        reader = spark.readStream.schema(ENVELOPE_SCHEMA)
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_per_trigger))
        return reader.parquet(endpoint.path)
    if endpoint.kind == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", endpoint.servers)
            .option("subscribe", endpoint.topic)
            .option("startingOffsets", starting)
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", int(max_per_trigger))
        for k, v in endpoint.options.items():
            reader = reader.option(k, v)
        return reader.load().select(*[f.name for f in ENVELOPE_SCHEMA.fields])
    raise ValueError(f"unknown topic endpoint kind {endpoint.kind!r}")


def read_messages(spark: SparkSession, endpoint: TopicEndpoint) -> DataFrame:
    """Read what was published to a file topic, as a batch (committed messages only)."""
    if endpoint.kind != "files":
        raise ValueError("only file topics can be read back as a batch here")
    names = [f.name for f in ENVELOPE_SCHEMA.fields]
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(endpoint.path).select(*names)


def as_envelopes(values: DataFrame, topic: str) -> DataFrame:
    """Shape ``value`` messages as keyless envelopes for a file topic.

    A message takes the position (``partition``, ``offset``) of the message it
    was made from, when the frame has one, and the time it is written as its
    broker time; so a file topic written by one job is a source for the next.
    """
    cols = values.columns
    part = F.col("partition") if "partition" in cols else F.lit(None)
    off = F.col("offset") if "offset" in cols else F.lit(None)
    return values.select(
        off.cast("long").alias("offset"),
        part.cast("int").alias("partition"),
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.current_timestamp().alias("timestamp"),
    )


def _kafka_frame(values: DataFrame) -> DataFrame:
    # Keyless messages; the source position, when known, travels in headers.
    cols = values.columns
    if "partition" in cols and "offset" in cols:
        headers = F.array(
            F.struct(F.lit("source_partition").alias("key"), F.col("partition").cast("string").cast("binary").alias("value")),
            F.struct(F.lit("source_offset").alias("key"), F.col("offset").cast("string").cast("binary").alias("value")),
        )
        return values.select(F.col("value").cast("string").alias("value"), headers.alias("headers"))
    return values.select(F.col("value").cast("string").alias("value"))


def _topic_name(endpoint: TopicEndpoint) -> str:
    if endpoint.topic:
        return endpoint.topic
    return (endpoint.path or "").rstrip("/").rsplit("/", 1)[-1]


def write_stream(values: DataFrame, endpoint: TopicEndpoint, checkpoint: str, name: str | None = None) -> DataStreamWriter:
    """Append-only, keyless topic sink with its own checkpoint location."""
    if endpoint.kind == "files":
        w = as_envelopes(values, _topic_name(endpoint)).writeStream.format("parquet").option("path", endpoint.path)
    elif endpoint.kind == "kafka":
        w = (
            _kafka_frame(values)
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", endpoint.servers)
            .option("topic", endpoint.topic)
        )
        for k, v in endpoint.options.items():
            w = w.option(k, v)
    else:
        raise ValueError(f"unknown topic endpoint kind {endpoint.kind!r}")
    w = w.outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return w


def publish(values: DataFrame, endpoint: TopicEndpoint, batch_id: int | None = None) -> None:
    """Append a static frame of messages to a topic (keyless); messages already there stay.

    With ``batch_id`` a file topic keeps the messages in that micro-batch's own
    folder, written once, so a re-run batch publishes nothing twice. Kafka
    appends are at-least-once.
    """
    if endpoint.kind == "files":
        envelopes = as_envelopes(values, _topic_name(endpoint))
        if batch_id is None:
            envelopes.write.mode("append").parquet(endpoint.path)
        else:
            write_once(envelopes, f"{endpoint.path.rstrip('/')}/batch_id={int(batch_id)}")
    elif endpoint.kind == "kafka":
        w = _kafka_frame(values).write.format("kafka").option("kafka.bootstrap.servers", endpoint.servers)
        w = w.option("topic", endpoint.topic)
        for k, v in endpoint.options.items():
            w = w.option(k, v)
        w.save()
    else:
        raise ValueError(f"unknown topic endpoint kind {endpoint.kind!r}")


def start(writer: DataStreamWriter, available_now: bool = True) -> StreamingQuery:
    """Start a sink; a bounded run processes all available input and stops."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
