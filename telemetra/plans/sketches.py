"""Stored hourly summaries from which percentiles of any longer period follow.

A summary is a KLL sketch. Its size has a limit, however many values it stands for, and
sketches of any hours can be merged in any order without losing accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators.measures import valid_values
from telemetra.plans.series import dedup_readings_job
from telemetra.rules import DEFAULT_PROFILE, Profile
from telemetra.session import new_run_dir

#: Accuracy of a sketch: ranks are off by less than 0.2 percentage points in 99 of 100 cases, and by 0.5 practically never.
ACCURACY = 2000
PERCENTS = (50, 95, 99)


def hourly_sketches(readings: DataFrame, accuracy: int = ACCURACY, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """``sensor_id, measurement, hour`` (start in UTC) and the ``sketch`` of that hour's valid values.

    ``readings`` has one row per (sensor, event time). Spark builds sketches before
    it exchanges rows, so a busy sensor sends one small sketch per task and hour.
    """
    hour = F.date_trunc("hour", profile.time).alias("hour")
    return valid_values(readings, profile).groupBy(profile.key, "measurement", hour).agg(F.kll_sketch_agg_double("value", accuracy).alias("sketch"))


def percentiles(sketches: DataFrame, *period: str) -> DataFrame:
    """Merge sketches by the columns ``period``: the exact number of ``readings`` and approximate percentiles."""
    merged = sketches.groupBy(*period).agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.select(
        *period,
        F.kll_sketch_get_n_double("sketch").alias("readings"),
        *(F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100)).alias(f"p{p}") for p in PERCENTS),
    )


def store_sketches(readings: DataFrame, path: str) -> DataFrame:
    """Write the hourly sketches of ``readings`` as a new table at ``path``, and read it."""
    hourly_sketches(readings).write.parquet(path)
    return readings.sparkSession.read.parquet(path)


def level_sketches_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily percentiles of every sensor and measurement, from stored hourly sketches alone."""
    stored = store_sketches(dedup_readings_job(spark, root), f"{new_run_dir(spark, 'level-sketches')}/hourly")
    return percentiles(stored.withColumn("day", F.to_date("hour")), "sensor_id", "day", "measurement")
