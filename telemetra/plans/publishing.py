"""Publishing curated readings: the curated table and the metrics topic.

Curated rows are computed once, appended to the curated table, and the
metrics messages are made from what was stored, so both outputs describe the
same rows with the same survivors and the same ingest time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.wire import to_wire_json
from telemetra.operators.curation import CURATED_COLUMNS
from telemetra.plans.series import curate_messages, decode_typed_with_envelope
from telemetra.plans.store import CLEANED_TOPIC, CURATED_SCHEMA, read_table
from telemetra.session import new_run_dir
from telemetra.sources.topics import TopicEndpoint, publish, read_messages


def curated_messages(curated: DataFrame) -> DataFrame:
    """Each curated row as one metrics message (members in table column order, NULLs left out)."""
    return curated.select(to_wire_json(*CURATED_COLUMNS).alias("value"))


def publish_curated(curated: DataFrame, metrics: TopicEndpoint) -> None:
    publish(curated_messages(curated), metrics)


def store_and_publish(curated: DataFrame, table_path: str, metrics: TopicEndpoint) -> DataFrame:
    """Append curated rows to the table and publish the same rows, and no earlier ones; returns the whole table.

    The batch is computed once into a folder of its own, which feeds both outputs.
    """
    spark = curated.sparkSession
    staged = f"{new_run_dir(spark, 'curated-batch')}/rows"
    curated.select(*CURATED_COLUMNS).write.parquet(staged)
    batch = spark.read.schema(CURATED_SCHEMA).parquet(staged)
    batch.write.mode("append").parquet(table_path)
    publish_curated(batch, metrics)
    return spark.read.schema(CURATED_SCHEMA).parquet(table_path)


def batch_publish_job(spark: SparkSession, root: str) -> DataFrame:
    """Curate the validated topic and append each row as a message to a metrics output; return the output."""
    run = new_run_dir(spark, "batch-publish")
    metrics = TopicEndpoint.files(f"{run}/sensor_metrics")
    publish_curated(curate_messages(decode_typed_with_envelope(read_table(spark, root, CLEANED_TOPIC))), metrics)
    return read_messages(spark, metrics).select(F.col("value").cast("string").alias("value"))


def curate_publish_job(spark: SparkSession, root: str) -> DataFrame:
    """Curate one batch once, store it in the curated table and publish the stored rows; return the table."""
    run = new_run_dir(spark, "curate-publish")
    curated = curate_messages(decode_typed_with_envelope(read_table(spark, root, CLEANED_TOPIC)))
    return store_and_publish(curated, f"{run}/curated_table", TopicEndpoint.files(f"{run}/sensor_metrics"))
