"""Micro-batch table sinks for ``foreachBatch``.

``BatchTable`` writes each micro-batch into its own folder, named by the batch
number, once: a micro-batch delivered again after a failure finds its folder
complete and adds no rows (an incomplete leftover of a failed attempt at the
same batch is replaced). With the stream's checkpoint the table holds every
micro-batch exactly once. Reading the table gives the union of all batches.

``JdbcTable`` (from ``telemetra.sources.jdbc``) appends each micro-batch to
a relational table over JDBC; the address and credentials come from
configuration, never from code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra.functions.timecols import utc_wall_clock
from telemetra.session import write_once
from telemetra.sources.jdbc import JdbcConfig, JdbcTable, read_jdbc_table

__all__ = ["BATCH_COLUMN", "BatchTable", "JdbcConfig", "JdbcTable", "read_jdbc_table", "with_wall_clock", "write_once"]

BATCH_COLUMN = "batch_id"


@dataclass(frozen=True)
class BatchTable:
    """A table folder written one micro-batch folder at a time."""

    path: str
    columns: tuple[str, ...] | None = None

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path.rstrip('/')}/{BATCH_COLUMN}={int(batch_id)}"

    def write(self, batch: DataFrame, batch_id: int) -> bool:
        """Write the batch unless it is already stored completely; returns whether it wrote."""
        rows = batch.select(*self.columns) if self.columns else batch
        return write_once(rows, self.batch_path(batch_id))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.write(batch, batch_id)

    def read(self, spark: SparkSession, schema: T.StructType | None = None) -> DataFrame:
        """All micro-batches written so far (without the batch number)."""
        reader = spark.read
        if schema is not None:
            reader = reader.schema(T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())]))
        return reader.parquet(self.path).drop(BATCH_COLUMN)

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return spark.read.parquet(self.batch_path(batch_id))


def with_wall_clock(batch: DataFrame, *names: str) -> DataFrame:
    """Instants as UTC wall-clock values, for tables that store times without a zone."""
    return batch.withColumns({n: utc_wall_clock(F.col(n)) for n in names})
