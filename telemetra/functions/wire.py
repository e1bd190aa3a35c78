"""The wire format of the message topics.

A message is one compact JSON object: members in column order, NULL members
left out, integers as plain decimals, doubles in their shortest round-trip
text with at least one fraction digit, NaN and infinities as the strings
``"NaN"``, ``"Infinity"`` and ``"-Infinity"``, booleans as ``true``/``false``
and times as UTC ``yyyy-MM-ddTHH:mm:ss.SSSZ``, truncated to milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

WIRE_OPTIONS = {
    "timestampFormat": WIRE_TIME_FORMAT,
    "timestampNTZFormat": WIRE_TIME_FORMAT,
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}


def to_wire_json(*cols: str | Column) -> Column:
    """Encode the given columns, in order, as one wire-format JSON text."""
    return F.to_json(F.struct(*cols), WIRE_OPTIONS)
