"""Validation jobs over the stored raw topic, and the validated topic's wire format.

The raw topic (``raw_messages``) holds readings as producers send them. These
jobs decode the payloads, coerce the fields, parse event times, give each
reading the reason of its first failed check, split valid readings from
dead letters and encode both as messages. Everything is projections and
filters, so the work is one pass over the topic with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.barrier import computed_once
from telemetra.functions.parsing import parse_iso_time, parse_time_formats
from telemetra.functions.wire import to_wire_json
from telemetra.operators import validation as V
from telemetra.plans.store import CLEANED_TOPIC, RAW_TOPIC, read_table
from telemetra.rules import DLQ_COLUMN, TYPED_PROFILE
from telemetra.sources.decode import decode_raw, decode_typed, typed_fields
from telemetra.sources.envelope import envelope_project

VALIDATED_COLUMNS = [
    "partition",
    "offset",
    "sensor_id",
    "timestamp",
    "temperature",
    "humidity",
    "co2",
    "kafka_timestamp",
    DLQ_COLUMN,
]

# Members of a validated message, in wire order.
MESSAGE_MEMBERS = ["sensor_id", "timestamp", "temperature", "humidity", "co2", "kafka_timestamp", DLQ_COLUMN]
TYPED_COLUMNS = ["sensor_id", "timestamp", "temperature", "humidity", "co2", "kafka_timestamp"]


def validate_messages(messages: DataFrame) -> DataFrame:
    """Raw topic messages to validated readings (``VALIDATED_COLUMNS``)."""
    return V.validate(decode_raw(messages)).select(*VALIDATED_COLUMNS)


def encode_readings(validated: DataFrame) -> DataFrame:
    """Each validated row as one wire message: ``partition, offset, value``."""
    return validated.select("partition", "offset", to_wire_json(*MESSAGE_MEMBERS).alias("value"))


def round_trip(valid: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """What consumers of the validated topic receive: encode, then typed decode.

    Times come back truncated to the millisecond; NULL members stay NULL.
    Columns named in ``keep`` ride along unchanged, like message headers.
    """
    keep = keep or []
    encoded = valid.select("partition", "offset", *keep, to_wire_json(*MESSAGE_MEMBERS).alias("value"))
    typed = typed_fields(encoded, F.col("value"), ["partition", "offset", *keep])
    return typed.select("partition", "offset", *TYPED_COLUMNS, *keep)


def validate_typed_messages(messages: DataFrame) -> DataFrame:
    """The older typed profile: typed decode, CO2 as a double, two fixed time patterns."""
    decoded = typed_fields(
        messages, F.col("value").cast("string"), ["partition", "offset"], TYPED_PROFILE,
        with_broker_time=False, time_parser=parse_time_formats,
    )
    return computed_once(V.check_ranges(decoded, TYPED_PROFILE))


def encode_typed_valid(validated_typed: DataFrame) -> DataFrame:
    """Valid rows of the typed profile as messages without a broker time."""
    valid = V.split_valid(validated_typed)
    return valid.select("partition", "offset", to_wire_json(*TYPED_PROFILE.fields).alias("value"))


# Jobs over a folder of stored tables.


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RAW_TOPIC)


def envelope_job(spark: SparkSession, root: str) -> DataFrame:
    return envelope_project(_raw(spark, root))


def decode_raw_job(spark: SparkSession, root: str) -> DataFrame:
    return decode_raw(_raw(spark, root))


def decode_typed_job(spark: SparkSession, root: str) -> DataFrame:
    return decode_typed(read_table(spark, root, CLEANED_TOPIC))


def complete_schema_job(spark: SparkSession, root: str) -> DataFrame:
    """Envelope text frames lack the reading's columns; they are added as NULL text."""
    return V.complete_schema(envelope_project(_raw(spark, root)))


def coerce_types_job(spark: SparkSession, root: str) -> DataFrame:
    typed = V.coerce_types(decode_raw(_raw(spark, root)))
    return typed.select("partition", "offset", "sensor_id", "temperature", "humidity", "co2")


def _parsed_time(spark: SparkSession, root: str, parser) -> DataFrame:
    raw = decode_raw(_raw(spark, root))
    return raw.select("partition", "offset", parser(F.col("timestamp")).alias("timestamp"))


def parse_iso_time_job(spark: SparkSession, root: str) -> DataFrame:
    return _parsed_time(spark, root, parse_iso_time)


def parse_time_formats_job(spark: SparkSession, root: str) -> DataFrame:
    return _parsed_time(spark, root, parse_time_formats)


def _typed_raw(spark: SparkSession, root: str) -> DataFrame:
    return V.parse_event_time(V.coerce_types(decode_raw(_raw(spark, root))))


def check_required_job(spark: SparkSession, root: str) -> DataFrame:
    return V.check_required(_typed_raw(spark, root)).select("partition", "offset", DLQ_COLUMN)


def check_ranges_job(spark: SparkSession, root: str) -> DataFrame:
    return V.check_ranges(_typed_raw(spark, root)).select("partition", "offset", DLQ_COLUMN)


def validate_readings_job(spark: SparkSession, root: str) -> DataFrame:
    return validate_messages(_raw(spark, root))


def split_valid_job(spark: SparkSession, root: str) -> DataFrame:
    return V.split_valid(validate_messages(_raw(spark, root)))


def split_rejected_job(spark: SparkSession, root: str) -> DataFrame:
    return V.split_rejected(validate_messages(_raw(spark, root)))


def encode_messages_job(spark: SparkSession, root: str) -> DataFrame:
    return encode_readings(V.split_valid(validate_messages(_raw(spark, root))))


def encode_dead_letters_job(spark: SparkSession, root: str) -> DataFrame:
    return encode_readings(V.split_rejected(validate_messages(_raw(spark, root))))


def wire_round_trip_job(spark: SparkSession, root: str) -> DataFrame:
    return round_trip(V.split_valid(validate_messages(_raw(spark, root))))


def validate_typed_job(spark: SparkSession, root: str) -> DataFrame:
    return validate_typed_messages(_raw(spark, root))
