"""How many sensors have the same problem at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.plans.episodes import alert_episodes_job


def concurrent_episodes(episodes: DataFrame, segment: str = "hour") -> DataFrame:
    """Longest periods in which the number of sensors in an episode of one ``alert_reason`` stays the same.

    ``episodes`` has ``alert_reason``, ``started_at`` and ``resolved_at`` (NULL while
    it is open; that instant is no longer part of it); those of one sensor and reason
    do not overlap. Returns ``alert_reason, from_at, until_at`` (NULL without an end)
    and ``sensors``; periods without any sensor are left out.

    Starts and ends are added up per instant first, then along each time slice, and
    only the slices' totals along the whole history.
    """
    turns = F.array(F.struct(F.col("started_at").alias("at"), F.lit(1).alias("change")), F.struct(F.col("resolved_at").alias("at"), F.lit(-1).alias("change")))
    changes = (
        episodes.select("alert_reason", F.inline(turns))
        .filter("at is not null")
        .groupBy("alert_reason", F.date_trunc(segment, "at").alias("slice"), "at")
        .agg(F.sum("change").alias("change"))
        .filter("change <> 0")
    )
    in_slice = Window.partitionBy("alert_reason", "slice").orderBy("at")
    placed = changes.withColumns({"within": F.sum("change").over(in_slice), "next": F.lead("at").over(in_slice)})

    by_slice = Window.partitionBy("alert_reason").orderBy("slice")
    before = F.coalesce(F.sum("change").over(by_slice.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    slices = changes.groupBy("alert_reason", "slice").agg(F.sum("change").alias("change"), F.min("at").alias("first"))
    carried = slices.select("alert_reason", "slice", before.alias("before"), F.lead("first").over(by_slice).alias("coming"))
    return (
        placed.join(carried, ["alert_reason", "slice"])
        .select("alert_reason", F.col("at").alias("from_at"), F.coalesce("next", "coming").alias("until_at"), (F.col("before") + F.col("within")).alias("sensors"))
        .filter("sensors <> 0")
    )


def concurrent_episodes_job(spark: SparkSession, root: str) -> DataFrame:
    """Concurrent alert episodes of the validated topic."""
    return concurrent_episodes(alert_episodes_job(spark, root))
