"""Trailing averages of each sensor's series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.functions.timecols import utc_wall_clock
from telemetra.plans.series import MESSAGE_ORDER
from telemetra.plans.store import CLEANED_TOPIC, read_table
from telemetra.rules import DEFAULT_PROFILE, Profile
from telemetra.sources.decode import decode_typed_with_envelope

WIDTH_MINUTES = 10


def rolling_averages(readings: DataFrame, order: list[str], minutes: int = WIDTH_MINUTES, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """For every reading, the sensor's averages over the ``minutes`` that end with it.

    ``readings`` may repeat a (sensor, event time); the first by ``order`` counts, and
    those without a sensor or time are left out. A reading exactly ``minutes`` older is
    outside the window. Returns ``sensor_id, timestamp, readings`` (how many the window
    holds) and ``avg_<measurement>``, over values that are there and valid, else NULL.

    A window reaches over many minutes, but no task holds more than two of them: each
    reading goes to its own minute and to the one in which windows leave it behind. A
    window is the sum of whole minutes, plus the readings of its last minute so far,
    minus those left behind so far.
    """
    key, time = profile.key, profile.time
    dated = readings.filter(F.col(key).isNotNull() & F.col(time).isNotNull())
    moments = F.array(*(F.struct((F.col(time) + F.expr(f"interval {m} minutes")).alias("at"), F.lit(own).alias("own")) for m, own in ((minutes, 0), (0, 1))))
    place = F.struct(F.col(key).alias("k"), F.floor(F.unix_seconds("at") / 60).alias("minute"))
    names = profile.measurement_names
    copies = dated.select(key, *order, *names, F.inline(moments)).withColumn("slice", place).repartition("slice")
    # A reading leaves a window before the one at that instant gets its average.
    first = F.row_number().over(Window.partitionBy("slice", "at", "own").orderBy(*order))
    kept = copies.withColumn("first", first).filter("first = 1")

    valid = {r.field: F.when(F.col(r.field).between(r.low, r.high), F.col(r.field).cast("double")) for r in profile.ranges}
    parts = {"n": F.lit(1)}
    for name in names:
        parts |= {f"n_{name}": valid[name].isNotNull().cast("int"), f"sum_{name}": F.coalesce(valid[name], F.lit(0.0))}
    so_far = Window.partitionBy("slice").orderBy("at", "own").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    signed = F.when(F.col("own") == 1, F.lit(1)).otherwise(F.lit(-1))
    placed = kept.select("slice", "at", "own", *((F.sum(part * signed).over(so_far)).alias(name) for name, part in parts.items())).filter("own = 1")

    totals = kept.filter("own = 1").groupBy("slice").agg(*(F.sum(part).alias(f"all_{name}") for name, part in parts.items()))
    recent = Window.partitionBy("slice.k").orderBy("slice.minute").rangeBetween(-minutes, -1)
    whole = totals.select("slice", *(F.coalesce(F.sum(f"all_{name}").over(recent), F.lit(0)).alias(f"all_{name}") for name in parts))

    def window(name: str) -> Column:
        return F.col(name) + F.col(f"all_{name}")

    return placed.join(whole, "slice").select(
        F.col("slice.k").alias(key),
        utc_wall_clock(F.col("at")).alias(time),
        window("n").alias("readings"),
        *(F.when(window(f"n_{m}") > 0, window(f"sum_{m}") / window(f"n_{m}")).alias(f"avg_{m}") for m in names),
    )


def rolling_averages_job(spark: SparkSession, root: str) -> DataFrame:
    """Ten-minute averages of the validated topic."""
    return rolling_averages(decode_typed_with_envelope(read_table(spark, root, CLEANED_TOPIC)), MESSAGE_ORDER)
