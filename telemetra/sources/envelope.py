"""The message envelope of a topic and its projection to payload text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The envelope every topic message carries, as a Kafka source declares it.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("offset", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)



def read_topic_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored snapshot of a topic (Parquet) with the declared envelope schema."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def envelope_project(messages: DataFrame) -> DataFrame:
    """Payload as UTF-8 text (byte for byte, NULL stays NULL) and the broker time.

    Returns ``partition, offset, json, kafka_timestamp``.
    """
    return messages.select(
        "partition",
        "offset",
        F.col("value").cast("string").alias("json"),
        F.col("timestamp").alias("kafka_timestamp"),
    )
