"""The stored tables: names, declared schemas and readers.

Topics at rest keep the envelope schema; the database tables keep their
declared column names and types, read with those schemas rather than inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from telemetra.session import use_utc
from telemetra.sources.envelope import ENVELOPE_SCHEMA

RAW_TOPIC = "raw_messages"
CLEANED_TOPIC = "cleaned_messages"
ALERT_TABLE = "alert_log"
CURATED_TABLE = "metrics_history"
LEGACY_RAW_TABLE = "legacy_readings"
LEGACY_WINDOW_TABLE = "legacy_windows"
LEGACY_ALERT_TABLE = "legacy_alerts"

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.IntegerType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("co2", T.IntegerType()),
        T.StructField("kafka_timestamp", T.TimestampNTZType()),
        T.StructField("alert_reason", T.StringType()),
    ]
)

CURATED_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.IntegerType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("co2", T.IntegerType()),
        T.StructField("temp_delta", T.DoubleType()),
        T.StructField("humid_delta", T.DoubleType()),
        T.StructField("co2_delta", T.IntegerType()),
        T.StructField("temp_anomaly", T.BooleanType()),
        T.StructField("humid_anomaly", T.BooleanType()),
        T.StructField("co2_anomaly", T.BooleanType()),
        T.StructField("anomaly", T.BooleanType()),
        T.StructField("ingest_ts", T.TimestampNTZType()),
    ]
)

LEGACY_RAW_SCHEMA = T.StructType(
    [
        T.StructField("Sensor_id", T.IntegerType()),
        T.StructField("TimeStamp", T.TimestampNTZType()),
        T.StructField("Temperature", T.DecimalType(8, 2)),
        T.StructField("Humidity", T.DecimalType(8, 2)),
        T.StructField("Co2", T.IntegerType()),
    ]
)

LEGACY_WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("Sensor_id", T.IntegerType()),
        T.StructField("Window_start", T.TimestampNTZType()),
        T.StructField("avg_Temp", T.DecimalType(8, 2)),
        T.StructField("avg_Humidity", T.DecimalType(8, 2)),
        T.StructField("avg_Co2", T.IntegerType()),
    ]
)

LEGACY_ALERT_SCHEMA = T.StructType(
    [
        T.StructField("Sensor_id", T.IntegerType()),
        T.StructField("TimeStamp", T.TimestampNTZType()),
        T.StructField("error_Type", T.StringType()),
        T.StructField("Problem_message", T.StringType()),
    ]
)

SCHEMAS = {
    RAW_TOPIC: ENVELOPE_SCHEMA,
    CLEANED_TOPIC: ENVELOPE_SCHEMA,
    ALERT_TABLE: ALERT_SCHEMA,
    CURATED_TABLE: CURATED_SCHEMA,
    LEGACY_RAW_TABLE: LEGACY_RAW_SCHEMA,
    LEGACY_WINDOW_TABLE: LEGACY_WINDOW_SCHEMA,
    LEGACY_ALERT_TABLE: LEGACY_ALERT_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema; the session is switched to UTC."""
    use_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
