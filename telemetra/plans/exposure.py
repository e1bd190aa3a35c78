"""How long each sensor measured values beyond the alert limits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.operators.curation import SEGMENT
from telemetra.operators.measures import valid_values
from telemetra.plans.series import dedup_readings_job
from telemetra.rules import DEFAULT_PROFILE, Profile

MAX_HOLD_SECONDS = 3600
_DAY = 86_400_000_000


def _beyond(op: str, profile: Profile) -> Column:
    """Whether ``value`` fires its measurement's upper or lower rule; NULL without such a rule."""
    fires = F.lit(None).cast("boolean")
    for rule in profile.thresholds:
        if rule.op == op:
            limit = F.col("value") > rule.limit if op == ">" else F.col("value") < rule.limit
            fires = F.when(F.col("measurement") == rule.field, limit).otherwise(fires)
    return fires


def time_in_alert(readings: DataFrame, max_hold_seconds: int = MAX_HOLD_SECONDS, segment: str = SEGMENT, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Seconds per UTC day for which each sensor's values were known, too high and too low, and their average.

    ``readings`` has one row per (sensor, event time). A value holds until the next
    one of its measurement, for ``max_hold_seconds`` at most, and the last one not at
    all; held time is split at midnight. Returns ``sensor_id, day, measurement,
    covered_s, too_high_s, too_low_s`` (NULL where the measurement has no such rule) and
    ``average``, weighted by held time.

    The next value is looked for inside the time slice; only the first value of each
    slice is passed on to the slices before.
    """
    key, time = profile.key, profile.time
    series = [key, "measurement"]
    values = valid_values(readings, profile).select(*series, F.date_trunc(segment, time).alias("slice"), F.unix_micros(time).alias("at"), "value")
    following = F.lead("at").over(Window.partitionBy(*series, "slice").orderBy("at"))
    first = values.groupBy(*series, "slice").agg(F.min("at").alias("first"))
    coming = first.select(*series, "slice", F.lead("first").over(Window.partitionBy(*series).orderBy("slice")).alias("coming"))
    until = F.least(F.coalesce("next", "coming"), F.col("at") + max_hold_seconds * 1_000_000)
    held = values.withColumn("next", following).join(coming, [*series, "slice"]).withColumn("until", F.when(F.coalesce("next", "coming").isNotNull(), until))

    day = F.col("day_number") * _DAY
    days = F.explode(F.sequence(F.floor(F.col("at") / _DAY), F.floor((F.col("until") - 1) / _DAY)))
    parts = held.filter("until > at").select(*series, "at", "until", "value", days.alias("day_number"))
    micros = F.least("until", day + _DAY) - F.greatest("at", day)
    parts = parts.withColumns({"held": micros, "high": _beyond(">", profile), "low": _beyond("<", profile)})

    def seconds(fires: Column) -> Column:
        return F.sum(F.when(fires, F.col("held")).when(~fires, 0)) / 1_000_000

    return parts.groupBy(key, F.date_from_unix_date(F.col("day_number").cast("int")).alias("day"), "measurement").agg(
        (F.sum("held") / 1_000_000).alias("covered_s"),
        seconds(F.col("high")).alias("too_high_s"),
        seconds(F.col("low")).alias("too_low_s"),
        (F.sum(F.col("value") * F.col("held")) / F.sum("held")).alias("average"),
    )


def time_in_alert_job(spark: SparkSession, root: str) -> DataFrame:
    """Time beyond the alert limits per sensor, day and measurement in the validated topic."""
    return time_in_alert(dedup_readings_job(spark, root))
