"""Lenient conversion of decoded text into typed values.

Producers send ids and measurements as numbers, quoted numbers, padded text or
junk; event times in many shapes. These expressions convert what is well
formed and give NULL for everything else, never failing a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space, removed before a value is judged.
_EDGE_SPACE = r"^\s+|\s+$"
# An optional sign and decimal digits: the only text that becomes an integer.
_INTEGER_TEXT = r"^[+-]?[0-9]+$"
# A decimal number with optional sign, fraction and exponent, or NaN / Infinity.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_SPECIAL_TEXT = r"(?i)^[+-]?(nan|infinity)$"
_NAN_TEXT = r"(?i)^[+-]?nan$"
# A complete ISO date and time at the start of the text.
ISO_PREFIX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}"
# The whole accepted form: optional fraction of up to 6 digits and optional zone.
_ISO_FULL = ISO_PREFIX + r"(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
_ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})\z"
# The older profile's two fixed patterns, without any zone.
_LOCAL_FRACTION = ISO_PREFIX + r"\.\d{1,6}\z"
_LOCAL_WHOLE = ISO_PREFIX + r"\z"


def _trimmed(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def coerce_int(c: Column) -> Column:
    """Text to a 32-bit integer: optional sign and digits only, else NULL.

    ``"12.0"``, ``"645.7"``, ``"sensor-5"`` and values outside the 32-bit range
    give NULL; surrounding white space is ignored.
    """
    t = _trimmed(c)
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast("int"))


def coerce_double(c: Column) -> Column:
    """Text to a double: a decimal number, or NaN / Infinity in any letter case.

    Units, commas and words (``"21.5 °C"``, ``"21,5"``, ``"n/a"``) give NULL.
    """
    t = _trimmed(c)
    return F.when(t.rlike(_NAN_TEXT), F.lit(float("nan"))).when(
        t.rlike(_DECIMAL_TEXT) | t.rlike(_SPECIAL_TEXT), t.try_cast("double")
    )


def parse_iso_time(c: Column) -> Column:
    """Event-time text to an instant, only for a complete ISO date and time.

    Accepts ``yyyy-MM-ddTHH:mm:ss`` with an optional fraction of up to six
    digits and an optional zone (``Z`` or ``+HH:MM``); without a zone the text
    is UTC. Date-only, space-separated, epoch-number and impossible values give
    NULL. The zone is made explicit before the cast, so the result never
    depends on the session time zone.
    """
    explicit = F.when(c.rlike(_ZONE_SUFFIX), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(_ISO_FULL), explicit.try_cast("timestamp"))


def parse_time_formats(c: Column) -> Column:
    """Event-time text in the older profile's two fixed patterns, read as UTC.

    First ``yyyy-MM-ddTHH:mm:ss.f`` with 1 to 6 fraction digits, then
    ``yyyy-MM-ddTHH:mm:ss``; any zone, space separator or other shape gives NULL.
    """
    utc = F.concat(c, F.lit("Z")).try_cast("timestamp")
    return F.when(c.rlike(_LOCAL_FRACTION), utc).when(c.rlike(_LOCAL_WHOLE), utc)
