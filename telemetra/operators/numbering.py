"""Positions (1, 2, ...) for ordered results.

``top_positions`` numbers a top-k result: k is a small bound, so the k rows
are numbered in one task after a distributed top-k.

``dense_positions`` numbers rows with distinct integer keys in ascending key
order without gathering them: keys fall into fixed ranges of ``2**bits`` ids;
range counts (at most ``2**(32 - bits)`` rows for 32-bit keys, a proven bound)
are prefix-summed and broadcast, and each range is numbered on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_positions(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order``, with their position 1..k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def dense_positions(df: DataFrame, key: str, name: str = "position", bits: int = 16) -> DataFrame:
    """Number rows with distinct integer ``key`` values by ascending key."""
    band = F.shiftright(F.col(key).cast("long"), bits)
    banded = df.withColumn("_band", band)
    counts = banded.groupBy("_band").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_before", F.coalesce(F.sum("_n").over(Window.orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_band", "_before")
    numbered = banded.join(F.broadcast(offsets), "_band").withColumn(
        name, (F.col("_before") + F.row_number().over(Window.partitionBy("_band").orderBy(key))).cast("int")
    )
    return numbered.drop("_band", "_before")
