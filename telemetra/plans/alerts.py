"""Alert jobs: threshold alerts over the validated topic, their wire format,
and the most recent alerts answered straight from the raw topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.timecols import utc_wall_clock
from telemetra.functions.wire import to_wire_json
from telemetra.operators import alerting as A
from telemetra.operators import validation as V
from telemetra.operators.numbering import top_positions
from telemetra.plans.readings import validate_messages
from telemetra.plans.store import CLEANED_TOPIC, RAW_TOPIC, read_table
from telemetra.rules import ALERT_REASON_COLUMN
from telemetra.sources.decode import decode_typed

ALERT_MEMBERS = ["sensor_id", "timestamp", "temperature", "humidity", "co2", "kafka_timestamp", ALERT_REASON_COLUMN]
RECENT_ALERTS = 50


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """Each alert row as one wire message, keyed by source position and reason."""
    return alerts.select("partition", "offset", ALERT_REASON_COLUMN, to_wire_json(*ALERT_MEMBERS).alias("value"))


def recent_alerts_from_validated(valid: DataFrame, k: int = RECENT_ALERTS) -> DataFrame:
    """The k most recent alerts of validated readings (newest first; sensor, reason, position ascending)."""
    alerts = A.threshold_alerts(valid)
    order = [
        F.col("timestamp").desc_nulls_last(),
        F.col("sensor_id").asc(),
        F.col(ALERT_REASON_COLUMN).asc(),
        F.col("partition").asc(),
        F.col("offset").asc(),
    ]
    cols = alerts.select("sensor_id", ALERT_REASON_COLUMN, "timestamp", "partition", "offset")
    top = top_positions(cols, order, k)
    return top.select("position", "sensor_id", ALERT_REASON_COLUMN, utc_wall_clock(F.col("timestamp")).alias("timestamp"))


# Jobs over a folder of stored tables.


def _typed(spark: SparkSession, root: str) -> DataFrame:
    return decode_typed(read_table(spark, root, CLEANED_TOPIC))


def alert_rules_job(spark: SparkSession, root: str) -> DataFrame:
    return A.alert_rules(_typed(spark, root)).select("partition", "offset", "alert_reasons")


def alerting_readings_job(spark: SparkSession, root: str) -> DataFrame:
    return A.alerting_readings(A.alert_rules(_typed(spark, root)))


def alert_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return A.alert_rows(A.alerting_readings(A.alert_rules(_typed(spark, root))))


def threshold_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return A.threshold_alerts(_typed(spark, root))


def encode_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return encode_alerts(A.threshold_alerts(_typed(spark, root)))


def recent_alerts_from_raw_job(spark: SparkSession, root: str) -> DataFrame:
    valid = V.split_valid(validate_messages(read_table(spark, root, RAW_TOPIC)))
    return recent_alerts_from_validated(valid)
