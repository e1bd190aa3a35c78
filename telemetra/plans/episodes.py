"""Alert episodes: one row for each lasting problem instead of one alert per reading.

The readings of an episode have one thing in common: when its rule last did not fire.
That time and the sensor name the episode, so its readings need not be next to each
other to be put together. A sensor may hold a large share of all readings, so the time
is looked up within short time slices first. Each slice hands its last times on to the
later ones in a single row for all rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.functions.timecols import utc_wall_clock
from telemetra.operators.alerting import rule_value
from telemetra.operators.curation import SEGMENT, segmented_readings
from telemetra.plans.series import MESSAGE_ORDER
from telemetra.plans.store import CLEANED_TOPIC, read_table
from telemetra.rules import DEFAULT_PROFILE, Profile
from telemetra.sources.decode import decode_typed_with_envelope


def alert_episodes(readings: DataFrame, order: list[str], profile: Profile = DEFAULT_PROFILE, segment: str = SEGMENT) -> DataFrame:
    """Longest runs of consecutive readings that fire a rule, for each sensor and rule.

    ``readings`` may repeat a (sensor, event time); the first by ``order`` counts.
    Readings without a sensor, an event time or the rule's measurement are left
    out. Returns ``sensor_id, alert_reason, started_at, last_at, resolved_at``
    (the next reading's time, NULL while the episode is open), ``readings`` and
    ``peak`` (the value farthest beyond the limit).
    """
    key, time = profile.key, profile.time
    dated = readings.filter(F.col(key).isNotNull() & F.col(time).isNotNull())
    slices, slice_key = segmented_readings(dated, order, profile, segment)
    rules = [rule_value(rule) for rule in profile.thresholds]
    # When each rule last fired, and when it last did not.
    marks = {f"fired_{k}": F.when(rule["fires"], F.col(time)) for k, rule in enumerate(rules)}
    marks |= {f"usual_{k}": F.when(~rule["fires"], F.col(time)) for k, rule in enumerate(rules)}

    def latest_before(of: dict[str, Column], *part: str | Column, by: str | Column) -> list[Column]:
        earlier = Window.partitionBy(*part).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
        return [F.max(mark).over(earlier).alias(name) for name, mark in of.items()]

    sensor, start = F.col(f"{slice_key}.k"), F.col(f"{slice_key}.s")
    # Both sides read the same columns of the readings, so that these are exchanged only once.
    within = slices.select(slice_key, time, *profile.measurement_names, *latest_before(marks, slice_key, by=time))
    last = slices.groupBy(slice_key).agg(*[F.max(mark).alias(name) for name, mark in marks.items()])
    carried = last.select(slice_key, F.struct(*latest_before({name: F.col(name) for name in marks}, sensor, by=start)).alias("carried"))

    found = []
    for k, rule in enumerate(rules):
        fired, usual = (F.coalesce(name, f"carried.{name}") for name in (f"fired_{k}", f"usual_{k}"))
        # The first reading that no longer fires belongs to the episode as its end.
        ends = fired.isNotNull() & (usual.isNull() | (fired > usual))
        found.append(F.when(rule["fires"] | ends, rule.withField("since", usual)))
    episodes = (
        within.join(carried, slice_key)
        .select(sensor.alias(key), F.col(time).alias("at"), F.inline(F.array_compact(F.array(*found))))
        .groupBy(key, "alert_reason", "since")
        .agg(
            F.min("at").alias("start"),
            F.max(F.when(F.col("fires"), F.col("at"))).alias("last"),
            F.max(F.when(~F.col("fires"), F.col("at"))).alias("next"),
            F.count_if("fires").alias("readings"),
            F.max(F.when(F.col("fires"), F.col("excess"))).alias("excess"),
        )
    )
    falling = F.col("alert_reason").isin([rule.reason for rule in profile.thresholds if rule.op == "<"])
    return episodes.select(
        key,
        "alert_reason",
        utc_wall_clock(F.col("start")).alias("started_at"),
        utc_wall_clock(F.col("last")).alias("last_at"),
        utc_wall_clock(F.col("next")).alias("resolved_at"),
        "readings",
        F.when(falling, -F.col("excess")).otherwise(F.col("excess")).alias("peak"),
    )


def alert_episodes_job(spark: SparkSession, root: str) -> DataFrame:
    """The validated topic's alert episodes."""
    return alert_episodes(decode_typed_with_envelope(read_table(spark, root, CLEANED_TOPIC)), MESSAGE_ORDER)
