"""Decoding message payloads into reading fields.

Two decoders exist, as the topics' consumers need them:

* the lenient decoder keeps each field as text, so that validation can judge
  every value and report why it was rejected;
* the typed decoder reads a validated topic straight into typed fields; a
  member that does not fit its type is NULL in that column only.

A payload that is not exactly one JSON object (empty, truncated, plain text,
an array, a leading byte-order mark, trailing text) decodes to NULL fields.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra.functions.barrier import computed_once
from telemetra.rules import DEFAULT_PROFILE, Profile

# The JSON readers ignore what follows a complete value and accept single quotes.
_STRICT = {"allowSingleQuotes": "false"}
_OBJECT = r"^[ \t\r\n]*\{"
_CLOSED_EARLY = r"\}[ \t\r\n]*\]"


def _one_object(text: Column) -> Column:
    """Whether a text is one JSON object and nothing else.

    Put between brackets it must be an array of one element. Only a text that
    closes that array itself passes wrongly; as an object's member it does not.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    member = F.json_object_keys(F.concat(F.lit('{"payload":'), text, F.lit("}"))).isNotNull()
    return text.rlike(_OBJECT) & alone & F.when(text.rlike(_CLOSED_EARLY), member).otherwise(True)


# Numbers that the JSON reader may write otherwise than the payload does: with a last digit 0 after the
# point, an exponent, or more digits than a double holds.
_REWRITTEN = r":[ \t\r\n]*-?(?:[0-9]+\.[0-9]*0(?![0-9])|[0-9.]+[eE]|[0-9.]{16})"


def _as_written(text: Column, name: str, value: Column, rewritten: Column | None = None) -> Column:
    """A decoded member's text, with the digits of a fractional number as the payload has them.

    ``rewritten`` tells whether the payload has any number that needs it; only then is the member searched for.
    """
    if rewritten is not None:
        return F.when(rewritten, _as_written(text, name, value)).otherwise(value)
    literal = F.regexp_extract(text, rf'"{name}"[ \t\r\n]*:[ \t\r\n]*(-?[0-9][0-9.eE+-]*)', 1)
    same = literal.try_cast("double") == value.try_cast("double")
    return F.when(value.contains(".") & same, literal).otherwise(value)


def decode_text_fields(text: Column, names: list[str]) -> Column:
    """Struct of the named top-level members as text (strings unescaped, other values as JSON)."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return F.when(_one_object(text), F.from_json(text, schema, _STRICT))


def misspelt_field(text: Column, name: str) -> Column:
    """For an object without a member ``name``: the text of the first member whose name differs in letter case only."""
    names = F.when(_one_object(text), F.json_object_keys(text))
    members = F.map_entries(F.from_json(text, "map<string,string>", _STRICT))
    found = F.get(F.filter(members, lambda member: F.lower(member["key"]) == name), F.lit(0))["value"]
    return F.when(~F.array_contains(names, name), _as_written(text, f"(?i:{name})", found))


def decode_raw(messages: DataFrame, profile: Profile = DEFAULT_PROFILE, keep: Sequence[str] = ()) -> DataFrame:
    """Leniently decode raw messages: the reading's fields as text.

    Returns ``partition, offset, kafka_timestamp``, the columns of ``keep`` and
    the profile's fields (``sensor_id, timestamp, temperature, humidity, co2``),
    all strings.
    """
    text = F.col("value").cast("string")
    d = decode_text_fields(text, profile.fields)
    return computed_once(
        messages.select(
            "partition",
            "offset",
            F.col("timestamp").alias(profile.broker_time),
            *keep,
            text.alias("_text"),
            d.alias("_d"),
            text.rlike(_REWRITTEN).alias("_rewritten"),
        ).select(
            "partition",
            "offset",
            profile.broker_time,
            *keep,
            *[_as_written(F.col("_text"), f, F.col(f"_d.{f}"), F.col("_rewritten")).alias(f) for f in profile.fields],
        )
    )


def _typed_schema(profile: Profile, with_broker_time: bool) -> T.StructType:
    fields = [T.StructField(profile.key, T.IntegerType()), T.StructField(profile.time, T.StringType())]
    fields += [T.StructField(m.name, m.dtype) for m in profile.measurements]
    if with_broker_time:
        fields.append(T.StructField(profile.broker_time, T.StringType()))
    return T.StructType(fields)


def typed_fields(
    df: DataFrame,
    text: Column,
    keep: list[str],
    profile: Profile = DEFAULT_PROFILE,
    with_broker_time: bool = True,
    time_parser: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Typed reading fields decoded from ``text``, with the ``keep`` columns in front.

    Key and integer measurements must be JSON integers within 32-bit range;
    double measurements any JSON number or the strings NaN, Infinity and
    -Infinity; times ISO-8601 text with optional fraction and zone (UTC when
    none), as instants. The payload is parsed once per message into one
    column, and the fields are derived from that.
    """
    schema = _typed_schema(profile, with_broker_time)
    parsed = computed_once(
        df.select(*keep, text.alias("_text"), F.when(_one_object(text), F.from_json(text, schema, _STRICT)).alias("_j"))
    )
    parse_time = time_parser or iso_instant
    j = F.col("_j")
    cols = [j[profile.key].alias(profile.key), parse_time(j[profile.time]).alias(profile.time)]
    cols += [_typed_measure(F.col("_text"), m.name, j[m.name], m.dtype).alias(m.name) for m in profile.measurements]
    if with_broker_time:
        cols.append(iso_instant(j[profile.broker_time]).alias(profile.broker_time))
    return computed_once(parsed.select(*keep, *cols))


# A member accepted as an ISO-8601 instant: date, 'T', time, fraction, optional zone.
_ISO_ANY_FRACTION = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?\z"


def iso_instant(c: Column) -> Column:
    """ISO-8601 date-time text (any fraction length, optional zone, UTC when none) as an instant."""
    explicit = F.when(c.rlike(r"(Z|[+-]\d{2}:\d{2})\z"), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(_ISO_ANY_FRACTION), explicit.try_cast("timestamp"))


# Spellings of infinity the JSON reader also accepts but the wire format does not use.
_FOREIGN_INFINITY = ["+INF", "-INF", "+Infinity"]


def _typed_measure(text: Column, name: str, c: Column, dtype: T.DataType) -> Column:
    """Keep a decoded double unless it is an infinity spelled other than Infinity / -Infinity.

    The member's text is looked at again only for infinite values, which are rare.
    """
    if not isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c
    infinite = c.isin(float("inf"), float("-inf"))
    foreign = F.get_json_object(text, f"$.{name}").isin(*_FOREIGN_INFINITY)
    return F.when(infinite & foreign, F.lit(None).cast(dtype)).otherwise(c)


def decode_typed(messages: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Decode a validated-topic message into typed reading fields.

    Returns ``partition, offset, sensor_id, timestamp, temperature, humidity,
    co2, kafka_timestamp`` where the times are the instants in the payload.
    """
    return typed_fields(messages, F.col("value").cast("string"), ["partition", "offset"], profile)


def decode_typed_with_envelope(messages: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Typed decode that also keeps the envelope's broker time as ``envelope_ts``.

    Curation uses the envelope time to choose among duplicates deterministically.
    """
    with_env = messages.withColumn("envelope_ts", F.col("timestamp"))
    return typed_fields(with_env, F.col("value").cast("string"), ["partition", "offset", "envelope_ts"], profile)


__all__ = [
    "decode_raw",
    "decode_text_fields",
    "decode_typed",
    "decode_typed_with_envelope",
    "iso_instant",
    "misspelt_field",
    "typed_fields",
]
