"""Validation of readings.

Every reading gets the reason of its first failed check, or NULL when valid:
a usable key, then a usable event time, then each measurement's valid range
in profile order. A measurement that is missing or does not convert is NULL
and passes its range check; NaN lies outside every range. Validation is a
chain of projections with no shuffle, so it streams and scales linearly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra.functions.barrier import computed_once
from telemetra.functions.parsing import coerce_double, coerce_int, parse_iso_time
from telemetra.rules import DEFAULT_PROFILE, DLQ_COLUMN, Profile


def complete_schema(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Add every expected column the frame lacks as NULL text, keeping extras and order."""
    expected = columns if columns is not None else DEFAULT_PROFILE.fields
    missing = {c: F.lit(None).cast("string") for c in expected if c not in df.columns}
    return df.withColumns(missing) if missing else df


def _coerce(df: DataFrame, name: str, dtype: T.DataType) -> Column:
    source = df.schema[name].dataType
    c = F.col(name)
    if isinstance(source, T.StringType):
        if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
            return coerce_int(c).cast(dtype)
        return coerce_double(c).cast(dtype)
    return c.try_cast(dtype)


def coerce_types(df: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Convert the key and the measurements to their types; NULL where a value does not convert."""
    typed = {profile.key: _coerce(df, profile.key, T.IntegerType())}
    for m in profile.measurements:
        typed[m.name] = _coerce(df, m.name, m.dtype)
    return df.withColumns(typed)


def parse_event_time(
    df: DataFrame, profile: Profile = DEFAULT_PROFILE, parser: Callable[[Column], Column] = parse_iso_time
) -> DataFrame:
    """Parse event-time text into an instant; typed timestamps pass through unchanged."""
    source = df.schema[profile.time].dataType
    c = F.col(profile.time)
    if isinstance(source, T.StringType):
        parsed = parser(c)
    elif isinstance(source, T.TimestampNTZType):
        parsed = c.cast("timestamp")
    else:
        parsed = c.try_cast("timestamp")
    return df.withColumn(profile.time, parsed)


def required_reason(profile: Profile = DEFAULT_PROFILE) -> Column:
    """Reason for a missing key, else for a missing event time, else NULL."""
    return F.when(F.col(profile.key).isNull(), F.lit(profile.key_reason)).when(
        F.col(profile.time).isNull(), F.lit(profile.time_reason)
    )


def first_failure(profile: Profile = DEFAULT_PROFILE) -> Column:
    """The first failed check in priority order: key, time, then each range."""
    chain = F.when(F.col(profile.key).isNull(), F.lit(profile.key_reason)).when(
        F.col(profile.time).isNull(), F.lit(profile.time_reason)
    )
    for r in profile.ranges:
        chain = chain.when(~F.col(r.field).between(r.low, r.high), F.lit(r.reason))
    return chain


def check_required(df: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    return df.withColumn(DLQ_COLUMN, required_reason(profile))


def check_ranges(df: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    return df.withColumn(DLQ_COLUMN, first_failure(profile))


def validate(
    df: DataFrame, profile: Profile = DEFAULT_PROFILE, time_parser: Callable[[Column], Column] = parse_iso_time
) -> DataFrame:
    """Complete the schema, coerce, parse event times and attach ``dlq_reason``.

    Rejected rows carry the converted values, not the original text; other
    columns pass through in their order, with ``dlq_reason`` last.
    """
    df = complete_schema(df, profile.fields)
    df = coerce_types(df, profile)
    df = parse_event_time(df, profile, time_parser)
    return computed_once(check_ranges(df, profile))


def split_valid(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col(DLQ_COLUMN).isNull())


def split_rejected(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col(DLQ_COLUMN).isNotNull())


def split(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The dead-letter split: (rejected, valid), disjoint and together the whole input."""
    return split_rejected(validated), split_valid(validated)
