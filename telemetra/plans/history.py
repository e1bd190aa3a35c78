"""One history from the curated table and the older readings table.

Curated rows were made micro-batch by micro-batch, so each sensor's first reading
in every batch has no changes and no flags. Over the merged history they are made
anew, as if everything had arrived in one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators import validation as V
from telemetra.operators.curation import curate_readings
from telemetra.plans.series import FIXED_CLOCK, with_wall_clock_time
from telemetra.plans.store import CURATED_SCHEMA, CURATED_TABLE, LEGACY_RAW_TABLE, read_table
from telemetra.rules import DEFAULT_PROFILE
from telemetra.session import new_run_dir

_TYPES = {"sensor_id": "int", "timestamp": "timestamp", "temperature": "double", "humidity": "double", "co2": "int"}


def checked_history(curated: DataFrame, older: DataFrame) -> DataFrame:
    """Rows of both tables as readings, with ``preference`` among rows of one time and ``dlq_reason``.

    Curated rows come before older ones, then those stored earlier, then greater
    values, NULL last. The older table's columns are taken by position.
    """
    typed = [F.col(name).cast(kind).alias(name) for name, kind in _TYPES.items()]
    stored = curated.select(*typed, "ingest_ts", F.lit(0).alias("source"))
    never = F.lit(None).cast("timestamp_ntz").alias("ingest_ts")
    rows = stored.union(older.toDF(*_TYPES).select(*typed, never, F.lit(1).alias("source")))
    greatest_first = [F.coalesce(-F.col(m).cast("double"), F.lit(float("inf"))).alias(m) for m in DEFAULT_PROFILE.measurement_names]
    return V.check_ranges(rows.withColumn("preference", F.struct("source", "ingest_ts", *greatest_first)))


def rebuild_history(curated: DataFrame, older: DataFrame, folder: str, clock=FIXED_CLOCK) -> DataFrame:
    """Write the merged history to ``folder``/history, and rows that fail their checks to ``folder``/quarantine.

    Neither input changes. Returns the history, one row per sensor and event
    time, with gaps filled and changes and flags taken over each whole series.
    Rebuilding from a rebuilt history gives the same rows.
    """
    rows = checked_history(curated, older)
    V.split_rejected(rows).drop("preference").write.parquet(f"{folder}/quarantine")
    merged, _ = curate_readings(V.split_valid(rows), ["preference"], clock=clock)
    with_wall_clock_time(merged).write.parquet(f"{folder}/history")
    return curated.sparkSession.read.schema(CURATED_SCHEMA).parquet(f"{folder}/history")


def rebuild_history_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored curated and older readings as one new table."""
    tables = (read_table(spark, root, name) for name in (CURATED_TABLE, LEGACY_RAW_TABLE))
    return rebuild_history(*tables, new_run_dir(spark, "history"))
