"""The older database tables: raw readings, per-window averages and alerts.

Scans read a whole table in parallel with its declared schema (Parquet here;
``telemetra.sources.jdbc.read_jdbc_table`` splits a JDBC table by ranges of
a column). Appends are bulk and checked: new rows are converted to the
table's declared types and, if any non-NULL value does not fit, nothing is
appended and the table stays as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra.functions.timecols import utc_wall_clock
from telemetra.plans.store import (
    ALERT_TABLE,
    CLEANED_TOPIC,
    CURATED_TABLE,
    LEGACY_ALERT_SCHEMA,
    LEGACY_ALERT_TABLE,
    LEGACY_RAW_SCHEMA,
    LEGACY_RAW_TABLE,
    LEGACY_WINDOW_SCHEMA,
    LEGACY_WINDOW_TABLE,
    read_table,
)
from telemetra.session import new_run_dir
from telemetra.sources.decode import decode_typed


class AppendRejected(ValueError):
    """New rows did not fit the table's declared types; nothing was appended."""


def _fit(c: Column, source: T.DataType, target: T.DataType) -> Column:
    if isinstance(target, T.DecimalType) and isinstance(source, (T.DoubleType, T.FloatType)):
        # Doubles are rounded half away from zero to the declared scale (NaN and infinities do not fit).
        return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c.try_cast(target))
    return c.try_cast(target)


def conform(rows: DataFrame, schema: T.StructType) -> tuple[DataFrame, Column]:
    """Rows converted to ``schema`` (by column name), and a column that is TRUE where a value does not fit."""
    cols, misfits = [], []
    for f in schema.fields:
        source = rows.schema[f.name].dataType
        fitted = _fit(F.col(f.name), source, f.dataType)
        cols.append(fitted.alias(f.name))
        misfits.append(F.col(f.name).isNotNull() & fitted.isNull())
    any_misfit = F.lit(False)
    for m in misfits:
        any_misfit = any_misfit | m
    return rows.select(*cols, any_misfit.alias("_misfit")), any_misfit


def append_checked(rows: DataFrame, table_path: str, schema: T.StructType, staging: str) -> int:
    """Append ``rows`` to the table at ``table_path`` after checking them; returns the rows appended.

    The rows are converted once and staged in ``staging`` with a misfit flag;
    the flag column alone is checked, and only then are the staged rows
    appended. Raises ``AppendRejected`` (appending nothing) when any value
    does not fit its declared type.
    """
    fitted, _ = conform(rows, schema)
    fitted.write.mode("errorifexists").parquet(staging)
    staged = rows.sparkSession.read.parquet(staging)
    if staged.filter(F.col("_misfit")).limit(1).count():
        raise AppendRejected(f"new rows do not fit the declared types of {table_path}")
    new_rows = staged.drop("_misfit")
    new_rows.write.mode("append").parquet(table_path)
    return new_rows.count()


def copy_table(spark: SparkSession, root: str, name: str, folder: str) -> str:
    """Write a stored table to ``folder`` so that it can be appended to."""
    read_table(spark, root, name).write.mode("errorifexists").parquet(folder)
    return folder


# New rows for each table, derived from the current tables.


def raw_rows_from_cleaned(typed: DataFrame) -> DataFrame:
    """Validated-topic readings as older raw-table rows (times as UTC wall clock)."""
    return typed.select(
        F.col("sensor_id").alias("Sensor_id"),
        utc_wall_clock(F.col("timestamp")).alias("TimeStamp"),
        F.col("temperature").alias("Temperature"),
        F.col("humidity").alias("Humidity"),
        F.col("co2").alias("Co2"),
    )


def window_rows_from_curated(curated: DataFrame) -> DataFrame:
    """Per-sensor, per-minute averages of curated readings as older window-table rows."""
    minute = F.date_trunc("minute", F.col("timestamp")).cast("timestamp_ntz")
    return curated.groupBy(F.col("sensor_id").alias("Sensor_id"), minute.alias("Window_start")).agg(
        F.avg("temperature").alias("avg_Temp"),
        F.avg("humidity").alias("avg_Humidity"),
        F.round(F.avg("co2")).alias("avg_Co2"),
    )


def alert_rows_from_alert_log(alerts: DataFrame) -> DataFrame:
    """Stored threshold alerts as older alert-table rows with a readable problem message."""
    def shown(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit("n/a"))

    message = F.format_string(
        "%s at sensor %s: temperature %s °C, humidity %s %%, co2 %s ppm",
        F.col("alert_reason"), F.col("sensor_id").cast("string"), shown("temperature"), shown("humidity"), shown("co2"),
    )
    return alerts.select(
        F.col("sensor_id").alias("Sensor_id"),
        F.col("timestamp").alias("TimeStamp"),
        F.lit("threshold").alias("error_Type"),
        message.alias("Problem_message"),
    )


# Jobs over a folder of stored tables.


def scan_raw_table_job(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LEGACY_RAW_TABLE)


def scan_window_table_job(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LEGACY_WINDOW_TABLE)


def scan_alert_table_job(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LEGACY_ALERT_TABLE)


def _append_job(spark: SparkSession, root: str, name: str, schema: T.StructType, new_rows: DataFrame) -> DataFrame:
    run = new_run_dir(spark, "append-" + name)
    folder = copy_table(spark, root, name, f"{run}/{name}")
    try:
        append_checked(new_rows, folder, schema, f"{run}/staged")
    except AppendRejected:
        pass
    return spark.read.schema(schema).parquet(folder)


def append_raw_table_job(spark: SparkSession, root: str) -> DataFrame:
    """The older raw table after appending every validated-topic reading (or unchanged if any does not fit)."""
    new_rows = raw_rows_from_cleaned(decode_typed(read_table(spark, root, CLEANED_TOPIC)))
    return _append_job(spark, root, LEGACY_RAW_TABLE, LEGACY_RAW_SCHEMA, new_rows)


def append_window_table_job(spark: SparkSession, root: str) -> DataFrame:
    """The older window table after appending per-minute averages of the curated table."""
    new_rows = window_rows_from_curated(read_table(spark, root, CURATED_TABLE))
    return _append_job(spark, root, LEGACY_WINDOW_TABLE, LEGACY_WINDOW_SCHEMA, new_rows)


def append_alert_table_job(spark: SparkSession, root: str) -> DataFrame:
    """The older alerts table after appending the stored threshold alerts as 'threshold' problems."""
    new_rows = alert_rows_from_alert_log(read_table(spark, root, ALERT_TABLE))
    return _append_job(spark, root, LEGACY_ALERT_TABLE, LEGACY_ALERT_SCHEMA, new_rows)
