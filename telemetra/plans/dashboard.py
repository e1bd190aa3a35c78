"""The monitoring dashboard's queries.

The dashboard shows a sensor's current values, its time series and the most
recent alerts, and offers a sensor picker. Each panel's query is a
DataFrame query here, over the curated table (``metrics_history``) and the
alerts table (``alert_log``). The per-sensor panels also exist for all sensors
at once, which is how a report or a cache would precompute them.

Ties are broken totally, so every answer is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators.numbering import dense_positions, top_positions
from telemetra.plans.store import ALERT_TABLE, CURATED_TABLE, read_table

# The sensor the single-sensor panels show when none is picked.
DEFAULT_SENSOR = 7
RECENT_ALERTS = 50

_READING = ["sensor_id", "timestamp", "temperature", "humidity", "co2"]


def _latest_order():
    # Greatest time, then greatest ingest time and measurements; NULL lowest.
    return [
        F.col("timestamp").desc_nulls_last(),
        F.col("ingest_ts").desc_nulls_last(),
        F.col("temperature").desc_nulls_last(),
        F.col("humidity").desc_nulls_last(),
        F.col("co2").desc_nulls_last(),
    ]


def latest_reading(curated: DataFrame, sensor: int) -> DataFrame:
    """The sensor's latest stored reading, one row or none."""
    one = curated.filter(F.col("sensor_id") == F.lit(sensor))
    return one.orderBy(*_latest_order()).limit(1).select(*_READING)


def latest_reading_per_sensor(curated: DataFrame) -> DataFrame:
    """Every sensor's latest stored reading.

    The latest time per sensor is a hash aggregate over two columns; only the
    rows at that time are joined back (the per-sensor table is broadcast when
    adaptive execution measures it small) and tie-broken among themselves, so
    the full table is never sorted.
    """
    latest_time = curated.groupBy(F.col("sensor_id").alias("_sensor")).agg(F.max("timestamp").alias("_latest"))
    at_latest = curated.join(
        latest_time, F.col("sensor_id").eqNullSafe(F.col("_sensor")) & (F.col("timestamp") == F.col("_latest"))
    ).select("sensor_id", "timestamp", "ingest_ts", "temperature", "humidity", "co2")
    latest = F.max(F.struct("timestamp", "ingest_ts", "temperature", "humidity", "co2"))
    return at_latest.groupBy("sensor_id").agg(latest.alias("_l")).select(
        "sensor_id", "_l.timestamp", "_l.temperature", "_l.humidity", "_l.co2"
    )


def recent_alerts(alerts: DataFrame, k: int = RECENT_ALERTS) -> DataFrame:
    """The k most recent alerts: newest first, then sensor and reason ascending."""
    order = [F.col("timestamp").desc_nulls_last(), F.col("sensor_id").asc(), F.col("alert_reason").asc()]
    top = top_positions(alerts.select("sensor_id", "alert_reason", "timestamp"), order, k)
    return top.select("position", "sensor_id", "alert_reason", "timestamp")


def _averages() -> list:
    return [
        F.avg("humidity").alias("humidity"),
        F.avg("temperature").alias("temperature"),
        F.avg("co2").alias("co2_level"),
    ]


def sensor_series(curated: DataFrame, sensor: int) -> DataFrame:
    """One sensor's readings averaged per exact timestamp, ascending in time."""
    one = curated.filter(F.col("sensor_id") == F.lit(sensor))
    # Range partitions by time serve both the per-timestamp average and the ordering: one exchange.
    return one.repartitionByRange("timestamp").groupBy("timestamp").agg(*_averages()).orderBy("timestamp")


def sensor_series_per_sensor(curated: DataFrame) -> DataFrame:
    """Every sensor's readings averaged per exact timestamp."""
    return curated.groupBy("sensor_id", "timestamp").agg(*_averages())


def sensor_ids(curated: DataFrame) -> DataFrame:
    """Distinct sensor ids as text, numbered in numeric order for the picker."""
    ids = curated.select("sensor_id").filter(F.col("sensor_id").isNotNull()).distinct()
    numbered = dense_positions(ids, "sensor_id")
    return numbered.select("position", F.col("sensor_id").cast("string").alias("sensor_id"))


# Jobs over a folder of stored tables.


def latest_reading_job(spark: SparkSession, root: str, sensor: int = DEFAULT_SENSOR) -> DataFrame:
    return latest_reading(read_table(spark, root, CURATED_TABLE), sensor)


def latest_reading_per_sensor_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_reading_per_sensor(read_table(spark, root, CURATED_TABLE))


def recent_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return recent_alerts(read_table(spark, root, ALERT_TABLE))


def sensor_series_job(spark: SparkSession, root: str, sensor: int = DEFAULT_SENSOR) -> DataFrame:
    return sensor_series(read_table(spark, root, CURATED_TABLE), sensor)


def sensor_series_per_sensor_job(spark: SparkSession, root: str) -> DataFrame:
    return sensor_series_per_sensor(read_table(spark, root, CURATED_TABLE))


def sensor_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return sensor_ids(read_table(spark, root, CURATED_TABLE))
