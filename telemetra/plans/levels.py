"""Readings far from their sensor's usual level at that hour of the day.

Values count in whole hundredths inside their valid ranges, so a sensor has only
some thousand different values however many readings it sends. Medians are taken
over counts of those values, and are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.timecols import utc_wall_clock
from telemetra.operators.curation import dedup_readings
from telemetra.plans.series import MESSAGE_ORDER
from telemetra.plans.store import CLEANED_TOPIC, read_table
from telemetra.rules import DEFAULT_PROFILE, Profile
from telemetra.sources.decode import decode_typed_with_envelope


def level_anomalies(readings: DataFrame, factor: int = 6, min_readings: int = 10, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Values more than ``factor`` times the usual spread away from the usual level.

    ``readings`` has one row per (sensor, event time). The usual level is the
    median of a sensor's values of one measurement at one UTC hour of the day,
    over all days; the spread is the median distance from it. Values outside
    their valid range are left out, and so are hours with fewer than
    ``min_readings`` values or no spread. Returns ``sensor_id, timestamp,
    measurement, value, usual, spread``.
    """
    key, time = profile.key, profile.time
    measured = [
        F.struct(
            F.lit(r.field).alias("measurement"),
            # Doubles hold whole numbers and their quarters exactly.
            F.when(F.col(r.field).between(r.low, r.high), F.round(F.round(F.col(r.field).cast("double"), 2) * 100)).alias("value"),
        )
        for r in profile.ranges
    ]
    hour = F.pmod(F.floor(F.unix_seconds(time) / 3600), F.lit(24)).alias("hour")
    values = (
        readings.filter(F.col(key).isNotNull() & F.col(time).isNotNull())
        .select(key, time, hour, F.inline(F.array(*measured)))
        .filter("value is not null")
    )
    group = [key, "measurement", "hour"]
    counted = values.groupBy(*group, "value").agg(F.count("*").alias("times"))
    usual = counted.groupBy(*group).agg(F.percentile("value", F.lit(0.5), F.col("times")).alias("usual"), F.sum("times").alias("readings"))
    away = counted.join(usual.filter(F.col("readings") >= min_readings), group)
    away = away.withColumn("distance", F.abs(F.col("value") - F.col("usual")))
    spread = away.groupBy(*group).agg(F.percentile("distance", F.lit(0.5), F.col("times")).alias("spread"))
    far = away.join(spread.filter("spread > 0"), group).filter(F.col("distance") > factor * F.col("spread"))
    return values.join(far.select(*group, "value", "usual", "spread"), [*group, "value"]).select(
        key,
        utc_wall_clock(F.col(time)).alias(time),
        "measurement",
        *((F.col(c) / 100).alias(c) for c in ("value", "usual", "spread")),
    )


def level_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    """Unusual levels among the validated topic's readings, one per sensor and event time."""
    typed = decode_typed_with_envelope(read_table(spark, root, CLEANED_TOPIC))
    return level_anomalies(dedup_readings(typed, MESSAGE_ORDER))
