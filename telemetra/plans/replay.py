"""Replaying dead letters: repair what can be repaired, validate again, publish the outcome.

Many rejected readings are sound but for their form: a misspelt field name, an id
written as a fraction, an event time as epoch seconds. The repairs change the form
only; every range still holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.barrier import computed_once
from telemetra.functions.parsing import parse_iso_time
from telemetra.operators import validation as V
from telemetra.plans.readings import encode_readings
from telemetra.plans.store import RAW_TOPIC, read_table
from telemetra.rules import DEFAULT_PROFILE, DLQ_COLUMN, Profile
from telemetra.session import new_run_dir
from telemetra.sources.decode import decode_raw, misspelt_field
from telemetra.sources.topics import TopicEndpoint, publish

REPLAYED_COLUMNS = [
    "partition",
    "offset",
    "sensor_id",
    "timestamp",
    "temperature",
    "humidity",
    "co2",
    "kafka_timestamp",
    "first_reason",
    DLQ_COLUMN,
]


def whole_number(text: Column) -> Column:
    """An integer written with a fraction of zeros, as in ``123.0``, without that fraction."""
    return F.regexp_replace(text, r"^(\s*[+-]?[0-9]+)\.0+(\s*)\z", "$1$2")


def parse_repaired_time(text: Column) -> Column:
    """Event-time text to an instant; a space may stand for the ``T``, and ten digits are Unix seconds."""
    seconds = F.timestamp_seconds(text.try_cast("long"))
    return F.when(text.rlike(r"^[0-9]{10}\z"), seconds).otherwise(parse_iso_time(F.regexp_replace(text, r"^(.{10}) ", "$1T")))


def replay_dead_letters(messages: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Every rejected raw message after repairs (``REPLAYED_COLUMNS``).

    ``first_reason`` is why it was rejected; ``dlq_reason`` why it still is, or
    NULL if it is recovered. A field that is absent is taken from the first
    member whose name differs in letter case only.
    """
    decoded = decode_raw(messages, profile, keep=["value"])
    written = decoded.withColumn("written", F.struct(*profile.fields))
    rejected = V.split_rejected(V.validate(written, profile)).withColumnRenamed(DLQ_COLUMN, "first_reason")
    text = F.col("value").cast("string")
    fields = {name: F.coalesce(F.col(f"written.{name}"), misspelt_field(text, name)) for name in profile.fields}
    fields[profile.key] = whole_number(fields[profile.key])
    repaired = computed_once(rejected.withColumns(fields).drop("value", "written"))
    return V.validate(repaired, profile, parse_repaired_time).select(*REPLAYED_COLUMNS)


def replay_and_publish(messages: DataFrame, folder: str, cleaned: TopicEndpoint, dead_letters: TopicEndpoint) -> DataFrame:
    """Replay dead letters once into a table under ``folder`` and publish from it; returns that table."""
    path = f"{folder}/replayed"
    replay_dead_letters(messages).write.parquet(path)
    replayed = messages.sparkSession.read.parquet(path)
    publish(encode_readings(V.split_valid(replayed)), cleaned)
    publish(encode_readings(V.split_rejected(replayed)), dead_letters)
    return replayed


def replay_dead_letters_job(spark: SparkSession, root: str) -> DataFrame:
    """Replay the raw topic's dead letters into a cleaned and a dead-letter output."""
    run = new_run_dir(spark, "replay")
    outputs = (TopicEndpoint.files(f"{run}/{name}") for name in ("sensor_cleaned", "sensor_dlq"))
    return replay_and_publish(read_table(spark, root, RAW_TOPIC), run, *outputs)
