"""The day since which a sensor's level differs most from before.

Levels are daily medians, so single readings and bursts of them hardly count. Values
are compared in whole hundredths and medians in halves of them, so sums are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.operators.measures import valid_values
from telemetra.plans.series import dedup_readings_job
from telemetra.rules import DEFAULT_PROFILE, Profile


def level_shifts(readings: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Where the running sum of daily levels strays farthest from a steady course.

    ``readings`` has one row per (sensor, event time). Returns ``sensor_id,
    measurement, shifted_on`` (the first day of the new level), and the mean levels
    before it and from it on; the earliest of equal days. A sensor with one day of
    values, or the same level every day, has no row. Days are in UTC.
    """
    key, time = profile.key, profile.time
    series = [key, "measurement"]
    values = valid_values(readings, profile).select(*series, F.to_date(time).alias("day"), F.round(F.round("value", 2) * 100).alias("value"))
    # Counts of values: a day has some thousand different ones at most, however many readings.
    counted = values.groupBy(*series, "day", "value").agg(F.count("*").alias("times"))
    median = F.percentile("value", F.lit(0.5), F.col("times"))
    levels = counted.groupBy(*series, "day").agg((median * 2).cast("long").alias("level"))

    days, so_far = Window.partitionBy(*series), Window.partitionBy(*series).orderBy("day")
    n, whole, k, part = F.count("*").over(days), F.sum("level").over(days), F.row_number().over(so_far), F.sum("level").over(so_far)
    summed = levels.select(*series, "day", F.lead("day").over(so_far).alias("next"), n.alias("n"), whole.alias("whole"), k.alias("k"), part.alias("part"))
    strayed = summed.withColumn("strayed", F.abs(F.col("n") * F.col("part") - F.col("k") * F.col("whole"))).filter("strayed > 0")
    farthest = F.row_number().over(Window.partitionBy(*series).orderBy(F.desc("strayed"), "day"))
    return strayed.withColumn("place", farthest).filter("place = 1").select(
        *series,
        F.col("next").alias("shifted_on"),
        (F.col("part") / F.col("k") / 200).alias("level_before"),
        ((F.col("whole") - F.col("part")) / (F.col("n") - F.col("k")) / 200).alias("level_after"),
    )


def level_shifts_job(spark: SparkSession, root: str) -> DataFrame:
    """The greatest level shift of every sensor and measurement in the validated topic."""
    return level_shifts(dedup_readings_job(spark, root))
