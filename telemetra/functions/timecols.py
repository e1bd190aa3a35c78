"""Conversions between instants and UTC wall-clock values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The epoch as a wall-clock value; an instant's UTC wall clock is this plus its age in microseconds.
_EPOCH_WALL_CLOCK = "timestamp_ntz'1970-01-01 00:00:00'"


def utc_wall_clock(c: Column) -> Column:
    """An instant (``timestamp``) as its UTC wall-clock value (``timestamp_ntz``).

    Computed from the instant's microseconds since the epoch, so the result
    does not depend on the session time zone; NULL stays NULL.
    """
    micros = F.unix_micros(c).cast("decimal(20,0)") / F.lit(1000000)
    return F.expr(_EPOCH_WALL_CLOCK) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), micros)
