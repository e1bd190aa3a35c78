"""Relational tables over JDBC: a micro-batch appender and a parallel scan.

The address, table and credentials come from configuration
(``JdbcConfig.from_env`` reads ``TELEMETRA_JDBC_URL``, ``..._TABLE``,
``..._USER``, ``..._PASSWORD`` and ``..._DRIVER``), never from code. The
database's JDBC driver must be on the cluster's classpath.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcConfig:
    """Where a relational table lives. Values are read from the environment by ``from_env``."""

    url: str
    table: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    options: dict = field(default_factory=dict)

    @staticmethod
    def from_env(prefix: str = "TELEMETRA_JDBC_", table: str | None = None) -> "JdbcConfig":
        env = os.environ
        return JdbcConfig(
            url=env[prefix + "URL"],
            table=table or env[prefix + "TABLE"],
            user=env.get(prefix + "USER"),
            password=env.get(prefix + "PASSWORD"),
            driver=env.get(prefix + "DRIVER"),
        )

    def properties(self) -> dict:
        props = dict(self.options)
        if self.user is not None:
            props["user"] = self.user
        if self.password is not None:
            props["password"] = self.password
        if self.driver is not None:
            props["driver"] = self.driver
        return props


# Column types of the alerts table; alert_reason fits 32 characters.
ALERT_TABLE_COLUMN_TYPES = (
    "sensor_id INTEGER, timestamp TIMESTAMP, temperature DOUBLE PRECISION, humidity DOUBLE PRECISION, "
    "co2 INTEGER, kafka_timestamp TIMESTAMP, alert_reason VARCHAR(32)"
)


@dataclass(frozen=True)
class JdbcTable:
    """Append each micro-batch to a JDBC table (at-least-once, like any plain append)."""

    config: JdbcConfig
    columns: tuple[str, ...] | None = None
    create_column_types: str | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*self.columns) if self.columns else batch
        writer = rows.write.mode("append")
        if self.create_column_types:
            writer = writer.option("createTableColumnTypes", self.create_column_types)
        writer.jdbc(self.config.url, self.config.table, properties=self.config.properties())


def read_jdbc_table(
    spark: SparkSession,
    config: JdbcConfig,
    partition_column: str,
    lower: int,
    upper: int,
    partitions: int,
) -> DataFrame:
    """Read a whole JDBC table in parallel: ``partitions`` ranges of ``partition_column`` become tasks."""
    return spark.read.jdbc(
        config.url,
        config.table,
        column=partition_column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=config.properties(),
    )
