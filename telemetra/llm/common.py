"""Helpers shared by the corpus operators: table access, written intermediates, running totals."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.session import new_run_dir


#: Which bytes are ASCII white space.
WHITE_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def find_library(spark: SparkSession) -> None:
    """Let Python workers import this package from where the session's program did."""
    paths = spark.sparkContext.environment
    folder = str(Path(__file__).parents[2])
    if folder not in paths.get("PYTHONPATH", "").split(os.pathsep):
        paths["PYTHONPATH"] = os.pathsep.join(filter(None, [folder, paths.get("PYTHONPATH")]))


def read_corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    find_library(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared run folder and read it back.

    The result no longer depends on the tasks that computed it, so a lost
    executor costs a re-read and not a recomputation.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def totals_before(totals: DataFrame, order: str, total: str, before: str) -> DataFrame:
    """Add the sum of ``total`` over all rows that come earlier by ``order``.

    ``totals`` holds one row per partition of an earlier stage, so it has no
    more rows than that stage had tasks, and one task can add them up.
    """
    earlier = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return totals.withColumn(before, F.coalesce(F.sum(total).over(earlier), F.lit(0)))


def white_space_slices(text: bytes, size: int = 1 << 16) -> Iterator[bytes]:
    """Cut a text before white space into slices of about ``size`` bytes, longer only where a word is."""
    start = 0
    while len(text) - start > size:
        ahead = np.frombuffer(text, "u1", offset=start + size)
        found = (a + np.flatnonzero(WHITE_SPACE[ahead[a : a + size]])[:1] for a in range(0, len(ahead), size))
        gap = next((int(k[0]) for k in found if len(k)), None)
        if gap is None:
            break
        yield text[start : start + size + gap]
        start += size + gap
    yield text[start:]
