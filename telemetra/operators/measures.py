"""The valid values of readings, one row per measurement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.rules import DEFAULT_PROFILE, Profile


def valid_values(readings: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """``sensor_id, timestamp, measurement, value`` of all readings that name a sensor and a time.

    ``measurement`` is the field's name. Values that are NULL, NaN or outside their valid range are left out.
    """
    key, time = profile.key, profile.time
    values = [
        # NaN is greater than any number, so no range holds it.
        F.struct(F.lit(r.field).alias("measurement"), F.when(F.col(r.field).between(r.low, r.high), F.col(r.field).cast("double")).alias("value"))
        for r in profile.ranges
    ]
    dated = readings.filter(F.col(key).isNotNull() & F.col(time).isNotNull())
    return dated.select(key, time, F.inline(F.array(*values))).filter("value is not null")
