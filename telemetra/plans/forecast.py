"""Hourly levels expected for the coming day."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators.measures import valid_values
from telemetra.plans.series import dedup_readings_job
from telemetra.rules import DEFAULT_PROFILE, Profile

CUTOFF = datetime(2026, 8, 16, tzinfo=timezone.utc)
#: Weight of an hour's values for the hour next to it; one further away counts that much less again.
NEIGHBOUR_WEIGHT = 0.02


def level_forecast(readings: DataFrame, cutoff: datetime = CUTOFF, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Expected mean of each sensor's measurements in each of the 24 hours from ``cutoff``, a whole hour, on.

    ``readings`` has one row per (sensor, event time); only those before ``cutoff``
    count. An hour is expected to be like the same hour of earlier days. Other hours
    hardly count beside it, but stand in, the nearest most of all, where it has no
    values. Returns ``sensor_id, measurement, hour`` (its start in UTC) and ``predicted``.

    Readings are summed up per hour of the day first, so a series has 24 rows at most.
    """
    series = [profile.key, "measurement"]
    past = valid_values(readings, profile).filter(F.col(profile.time) < F.lit(cutoff))
    hour_of_day = F.pmod(F.floor(F.unix_seconds(profile.time) / 3600), F.lit(24)).alias("seen")
    usual = past.groupBy(*series, hour_of_day).agg(F.sum("value").alias("total"), F.count("*").alias("n"))

    start = int(cutoff.timestamp()) // 3600
    ahead = usual.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("ahead"))
    away = F.abs(F.col("seen") - F.pmod(F.col("ahead") + start, F.lit(24)))
    weight = F.pow(F.lit(NEIGHBOUR_WEIGHT), F.least(away, 24 - away))
    expected = ahead.groupBy(*series, "ahead").agg((F.sum(weight * F.col("total")) / F.sum(weight * F.col("n"))).alias("predicted"))
    hour = F.lit(datetime.fromtimestamp(start * 3600, timezone.utc).replace(tzinfo=None)) + F.make_dt_interval(hours="ahead")
    return expected.select(*series, hour.alias("hour"), "predicted")


def level_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Hourly levels of every sensor in the validated topic, for the day from the cutoff on."""
    return level_forecast(dedup_readings_job(spark, root))
