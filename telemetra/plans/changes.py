"""Corrections that turn the stored curated table into its rebuilt history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.wire import to_wire_json
from telemetra.plans.history import rebuild_history
from telemetra.plans.store import CURATED_SCHEMA, CURATED_TABLE, LEGACY_RAW_TABLE, read_table
from telemetra.session import new_run_dir
from telemetra.sources.topics import TopicEndpoint, publish

_KEY = ["sensor_id", "timestamp"]
_VALUES = [name for name in CURATED_SCHEMA.names if name not in (*_KEY, "ingest_ts")]


def table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per sensor and time whose rows in ``old`` are not exactly the one row in ``new``.

    ``change`` is ``added``, ``removed`` or ``changed``; ``old_rows`` counts the old
    rows. The other columns hold the new values, all NULL for ``removed``. NULL equals
    NULL and NaN equals NaN; the processing time is not compared.

    Both tables are counted together in one aggregation, which starts before rows are
    exchanged. It keeps one row per sensor, time and source, however often one repeats.
    """
    values = F.struct(*_VALUES)
    rows = old.select(*_KEY, values.alias("old"), F.lit(None).cast(new.select(values).schema[0].dataType).alias("new"))
    rows = rows.union(new.select(*_KEY, F.lit(None).cast(rows.schema["old"].dataType), values))
    counted = rows.groupBy(*_KEY).agg(F.count("old").alias("old_rows"), F.first("old", True).alias("old"), F.first("new", True).alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    same = F.col("old").eqNullSafe(F.col("new")) & (F.col("old_rows") == 1)
    return counted.filter(~same).select(*_KEY, change.alias("change"), "old_rows", "new.*")


def publish_changes(changes: DataFrame, folder: str, corrections: TopicEndpoint) -> DataFrame:
    """Write the changes to a new table under ``folder``, publish each as one message, and return them."""
    schema = changes.schema
    changes.write.parquet(f"{folder}/changes")
    stored = changes.sparkSession.read.schema(schema).parquet(f"{folder}/changes")
    publish(stored.select(to_wire_json(*stored.columns).alias("value")), corrections)
    return stored


def table_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """What the stored curated table needs to equal its rebuilt history, published as messages."""
    curated, older = (read_table(spark, root, name) for name in (CURATED_TABLE, LEGACY_RAW_TABLE))
    folder = new_run_dir(spark, "table-changes")
    history = rebuild_history(curated, older, f"{folder}/rebuilt")
    return publish_changes(table_changes(curated, history), folder, TopicEndpoint.files(f"{folder}/sensor_corrections"))
