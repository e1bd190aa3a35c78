"""Rule profiles.

A profile declares what a reading is (its key, time and measurement fields),
which values are valid, which values raise alerts and which step changes count
as jumps. Operators read all their constants from a profile, so the same
operators serve any keyed sensor series.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Measurement:
    """One measured field and its target type."""

    name: str
    dtype: T.DataType


@dataclass(frozen=True)
class ValidRange:
    """Inclusive valid range of a measurement; outside it the reading is rejected."""

    field: str
    low: float
    high: float
    reason: str


@dataclass(frozen=True)
class Threshold:
    """A strict alert rule: ``field > limit`` (op ``">"``) or ``field < limit`` (op ``"<"``)."""

    field: str
    op: str
    limit: float
    reason: str


@dataclass(frozen=True)
class Jump:
    """A strict jump rule on the absolute step change of a measurement."""

    field: str
    delta: str
    flag: str
    limit: float


@dataclass(frozen=True)
class Profile:
    key: str = "sensor_id"
    time: str = "timestamp"
    broker_time: str = "kafka_timestamp"
    key_reason: str = "sensor_id_invalid"
    time_reason: str = "timestamp_invalid"
    measurements: tuple[Measurement, ...] = ()
    ranges: tuple[ValidRange, ...] = ()
    thresholds: tuple[Threshold, ...] = ()
    jumps: tuple[Jump, ...] = ()
    delta_digits: int = 2

    @property
    def fields(self) -> list[str]:
        """The reading's fields in wire order: key, time, measurements."""
        return [self.key, self.time] + [m.name for m in self.measurements]

    @property
    def measurement_names(self) -> list[str]:
        return [m.name for m in self.measurements]

    def dtype(self, name: str) -> T.DataType:
        for m in self.measurements:
            if m.name == name:
                return m.dtype
        raise KeyError(name)


# Measurements of the default profile: temperature and humidity are doubles, CO2 whole ppm.
_MEASUREMENTS = (
    Measurement("temperature", T.DoubleType()),
    Measurement("humidity", T.DoubleType()),
    Measurement("co2", T.IntegerType()),
)

# Valid ranges, inclusive, checked in this order after the key and time checks.
_RANGES = (
    ValidRange("temperature", -10, 50, "temperature_out_of_range"),
    ValidRange("humidity", 0, 100, "humidity_out_of_range"),
    ValidRange("co2", 350, 5000, "co2_out_of_range"),
)

# Alert rules, strict comparisons, in the order their reasons are listed.
_THRESHOLDS = (
    Threshold("temperature", ">", 26, "temperature too high"),
    Threshold("temperature", "<", 17, "temperature too low"),
    Threshold("co2", ">", 1500, "co2 level too high"),
    Threshold("humidity", "<", 40, "humidity too low"),
    Threshold("humidity", ">", 60, "humidity too high"),
)

# Jump rules: strict limits on the rounded absolute change from the previous reading.
_JUMPS = (
    Jump("temperature", "temp_delta", "temp_anomaly", 3),
    Jump("humidity", "humid_delta", "humid_anomaly", 4),
    Jump("co2", "co2_delta", "co2_anomaly", 100),
)

DEFAULT_PROFILE = Profile(
    measurements=_MEASUREMENTS, ranges=_RANGES, thresholds=_THRESHOLDS, jumps=_JUMPS
)

# The older typed profile keeps CO2 as a double, so fractional ppm survive.
TYPED_PROFILE = Profile(
    measurements=(
        Measurement("temperature", T.DoubleType()),
        Measurement("humidity", T.DoubleType()),
        Measurement("co2", T.DoubleType()),
    ),
    ranges=_RANGES,
    thresholds=_THRESHOLDS,
    jumps=_JUMPS,
)

# Names of the columns the operators add.
ANOMALY_COLUMN = "anomaly"
INGEST_COLUMN = "ingest_ts"
DLQ_COLUMN = "dlq_reason"
ALERT_REASONS_COLUMN = "alert_reasons"
ALERT_REASON_COLUMN = "alert_reason"
