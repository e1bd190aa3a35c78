"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python in the hot path.
"""

from telemetra.functions.parsing import (
    coerce_double,
    coerce_int,
    parse_iso_time,
    parse_time_formats,
)
from telemetra.functions.timecols import utc_wall_clock
from telemetra.functions.wire import to_wire_json

__all__ = [
    "coerce_double",
    "coerce_int",
    "parse_iso_time",
    "parse_time_formats",
    "to_wire_json",
    "utc_wall_clock",
]
