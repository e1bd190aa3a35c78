"""The readings around each stored alert of the older alerts table, which holds none itself.

Alerts and readings of a sensor are brought together by time slice, and each alert
takes the nearest readings of its slice. Where there are none, those of the nearest
slice count; per slice only the first and the last reading travel. So a busy sensor's
readings are spread over as many tasks as it has slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.operators.curation import SEGMENT
from telemetra.plans.history import rebuild_history_job
from telemetra.plans.store import LEGACY_ALERT_TABLE, read_table

_BEFORE = ["temperature", "humidity", "co2", "anomaly"]


def alert_context(alerts: DataFrame, readings: DataFrame, segment: str = SEGMENT) -> DataFrame:
    """Each alert with its sensor's last reading up to its time, and the time of the first one after.

    ``alerts`` has ``Sensor_id`` and ``TimeStamp``; every row and column of it stays.
    ``readings`` has one row per ``sensor_id`` and ``timestamp``. Adds ``reading_at``,
    the reading's measurements and ``anomaly``, and ``next_at``; NULL where there is no
    such reading, or where the alert lacks its sensor or time.
    """
    found = F.struct(F.col("timestamp").alias("reading_at"), *_BEFORE)
    rows = readings.select(F.col("sensor_id").alias("k"), F.col("timestamp").alias("at"), found.alias("reading"))
    rows = rows.withColumn("alert", F.lit(None).cast(alerts.schema))
    named = F.col("Sensor_id").isNotNull() & F.col("TimeStamp").isNotNull()
    asked = alerts.filter(named).select(
        F.col("Sensor_id").alias("k"),
        F.col("TimeStamp").alias("at"),
        F.lit(None).cast(rows.schema["reading"].dataType).alias("reading"),
        F.struct(*alerts.columns).alias("alert"),
    )
    is_alert = F.col("alert").isNotNull()
    together = rows.union(asked).withColumn("slice", F.struct("k", F.date_trunc(segment, "at").alias("s"))).repartition("slice")

    # A reading at the alert's own time comes before it. Backwards, "up to here" means "from here on".
    forwards = Window.partitionBy("slice").orderBy("at", is_alert)
    backwards = Window.partitionBy("slice").orderBy(F.desc("at"), F.desc(is_alert))
    near = together.withColumns(
        {"before": F.last("reading", True).over(forwards), "after": F.last("reading.reading_at", True).over(backwards)}
    ).filter(is_alert)

    ends = together.groupBy("slice").agg(
        F.max_by("reading", F.when(~is_alert, F.col("at"))).alias("last"), F.min("reading.reading_at").alias("first")
    )
    earlier = Window.partitionBy("slice.k").orderBy("slice.s").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("slice.k").orderBy(F.desc("slice.s")).rowsBetween(Window.unboundedPreceding, -1)
    around = ends.select("slice", F.last("last", True).over(earlier).alias("carried"), F.last("first", True).over(later).alias("coming"))

    joined = near.join(around, "slice").select(
        "alert.*", F.coalesce("before", "carried").alias("reading"), F.coalesce("after", "coming").alias("next_at")
    )
    unplaced = alerts.filter(~named).select("*", F.lit(None).cast(rows.schema["reading"].dataType), F.lit(None).cast("timestamp_ntz"))
    return joined.union(unplaced).select(*alerts.columns, "reading.*", "next_at")


def alert_context_job(spark: SparkSession, root: str) -> DataFrame:
    """The older alerts with the readings around them, from the rebuilt history."""
    return alert_context(read_table(spark, root, LEGACY_ALERT_TABLE), rebuild_history_job(spark, root))
