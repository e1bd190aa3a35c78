"""Curation of each sensor's series.

In order: keep one reading per (sensor, event time); forward-fill each
measurement from the sensor's latest earlier reading (no gap limit); compute
the absolute step change of each measurement from the sensor's previous
reading, rounded; flag changes above the jump limits; combine the flags with
three-valued OR; stamp the processing time.

Layout for scale. A series is ordered per sensor, and one sensor may hold a
large share of all readings, so rows are never grouped by sensor alone.
Readings are cut into *segments* (sensor, event-time slice, a minute by
default) and all row-level work runs per segment, after one exchange:

1. ``repartition`` by segment; deduplicate and window inside the partitions.
   Readings without an event time have no slice; they are spread by their
   place in the input instead, and the first of each sensor is chosen in step 2.
2. A per-segment summary (one row per segment: its last filled values) is
   windowed per sensor to give each segment the values carried in from the
   sensor's earlier segments. A sensor has at most one summary row per slice,
   however many readings it sends.
3. The carried values join back on the segment key; the readings side keeps
   its partitioning, and adaptive execution broadcasts the summary side when
   its measured size allows.

An optional *state* (each sensor's last known values from an earlier run)
seeds the carry, which is how backfills run slice by slice and streams carry
values across micro-batches with the same result as one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra.functions.timecols import utc_wall_clock
from telemetra.rules import ANOMALY_COLUMN, DEFAULT_PROFILE, INGEST_COLUMN, Profile

_SEG_KEY = "_seg_key"
_ROW = "_row"
_PLACE = "_place"
#: Width of an event-time slice, a unit of ``date_trunc``. One sensor's readings of one slice are
#: held by one task: about 500 MB a minute for a sensor that sends 10 TB in two weeks.
SEGMENT = "minute"
#: Parts over which a sensor's readings without an event time are spread.
_TIMELESS_PARTS = 4096
_KIND = "_kind"

# Columns of a carried state: the sensor and the last known value of each measurement.
STATE_PREFIX = "last_"


def state_schema(profile: Profile = DEFAULT_PROFILE) -> T.StructType:
    fields = [T.StructField(profile.key, T.IntegerType())]
    fields += [T.StructField(STATE_PREFIX + m.name, m.dtype) for m in profile.measurements]
    return T.StructType([*fields, T.StructField(STATE_PREFIX + profile.time, T.TimestampType())])


def _segment_of(time: Column, unit: str) -> Column:
    return F.date_trunc(unit, time)


def dedup_readings(
    df: DataFrame,
    order: Sequence[str | Column],
    profile: Profile = DEFAULT_PROFILE,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key (sensor, event time by default); NULL keys form groups too.

    The survivor is the row that is first by ``order`` (e.g. envelope time,
    partition, offset); its columns are returned unchanged. Spark limits each
    group to its first row on both sides of the exchange, so repeated copies
    are dropped before they are shuffled, and a hot sensor spreads over its
    event times.
    """
    keys = list(keys) if keys is not None else [profile.key, profile.time]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    first = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn("_first", first).filter(F.col("_first") == 1).drop("_first")


def forward_fill(df: DataFrame, profile: Profile = DEFAULT_PROFILE, segment: str = SEGMENT) -> DataFrame:
    """Fill each NULL measurement from the sensor's latest earlier non-NULL one; no rows change count."""
    return curate_series(df, profile=profile, segment=segment, stages=("fill",))[0]


def step_deltas(filled: DataFrame, profile: Profile = DEFAULT_PROFILE, segment: str = SEGMENT) -> DataFrame:
    """Absolute change from the sensor's previous row, per measurement (input already filled)."""
    return curate_series(filled, profile=profile, segment=segment, stages=("delta",))[0]


def jump_flags(deltas: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """A flag per measurement: its delta above the jump limit (strict); NULL delta gives NULL."""
    return deltas.withColumns({j.flag: F.col(j.delta) > F.lit(j.limit) for j in profile.jumps})


def any_anomaly(flags: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Three-valued OR of the flags: TRUE if any is TRUE, else NULL if any is NULL, else FALSE."""
    combined = reduce(lambda a, b: a | b, [F.col(j.flag) for j in profile.jumps])
    return flags.withColumn(ANOMALY_COLUMN, combined)


def ingest_stamp(clock: datetime | str | None = None) -> Column:
    """The run's processing time as a UTC wall-clock value: ``clock``, or the query's start time."""
    if clock is None:
        return utc_wall_clock(F.current_timestamp())
    return F.lit(clock).cast("timestamp_ntz")


def stamp_ingest(df: DataFrame, clock: datetime | str | None = None) -> DataFrame:
    return df.withColumn(INGEST_COLUMN, ingest_stamp(clock))


def curate_series(
    readings: DataFrame,
    profile: Profile = DEFAULT_PROFILE,
    segment: str = SEGMENT,
    state: DataFrame | None = None,
    stages: Sequence[str] = ("fill", "delta"),
) -> tuple[DataFrame, DataFrame]:
    """Fill and/or delta the readings of each sensor in event-time order.

    ``readings`` has one row per (sensor, event time). ``stages`` picks what is
    computed: ``fill`` replaces NULL measurements with the sensor's latest
    earlier value; ``delta`` adds the rounded absolute change from the previous
    row (of the filled values when ``fill`` runs too). ``state`` seeds each
    sensor's values as of their time, so readings that are older than the state, or
    have no time, take nothing from it. Returns the rows and the new state (each
    sensor's last values after these rows).
    """
    key, time = profile.key, profile.time
    measures = profile.measurement_names
    fill = "fill" in stages

    if _is_partitioned_by_segment(readings):
        rows = readings
    else:
        seg = _segment_of(F.col(time), segment)
        rows = readings.withColumn(_SEG_KEY, F.struct(F.col(key).alias("k"), seg.alias("s"))).repartition(_SEG_KEY)

    w_run = Window.partitionBy(_SEG_KEY).orderBy(time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_seq = Window.partitionBy(_SEG_KEY).orderBy(time)

    # One row per segment: the last value of each measurement in it (the last
    # non-NULL one when filling), from a hash aggregate inside the partitions.
    ordering = F.coalesce(F.unix_micros(F.col(time).cast("timestamp")), F.lit(-(2**63)))
    last_in_segment = [
        F.max_by(F.col(m), F.when(F.col(m).isNotNull(), ordering) if fill else ordering).alias(m) for m in measures
    ]
    place = [_PLACE] if _PLACE in readings.columns else []
    summary = rows.groupBy(_SEG_KEY, key, *place).agg(*last_in_segment, F.max(F.col(time).cast("timestamp")).alias("_t")).select(
        F.col(key),
        F.when(F.col(f"{_SEG_KEY}.s").isNull(), F.lit(1)).otherwise(F.lit(2)).alias(_KIND),
        F.col(f"{_SEG_KEY}.s").alias("_s"),
        F.col(_SEG_KEY),
        "_t",
        *place,
        *measures,
    )
    if place:
        # Each part of a sensor's readings without a time kept one; only the first of those stays.
        first = F.min(_PLACE).over(Window.partitionBy(key))
        summary = summary.withColumn("_first", first).filter((F.col(_KIND) == 2) | (F.col(_PLACE) == F.col("_first")))
        summary = summary.drop(_PLACE, "_first")

    local = {f"_f_{m}": (F.last(m, ignorenulls=True).over(w_run) if fill else F.col(m)) for m in measures}
    local[_ROW] = F.row_number().over(w_seq)
    rows = rows.withColumns(local)
    rows = rows.withColumns({f"_p_{m}": F.lag(f"_f_{m}").over(w_seq) for m in measures})

    if state is not None:
        known_at = F.col(STATE_PREFIX + time) if STATE_PREFIX + time in state.columns else F.lit(None).cast("timestamp")
        seeded = state.select(
            F.col(key),
            F.when(known_at.isNull(), 0).otherwise(2).alias(_KIND),
            _segment_of(known_at, segment).alias("_s"),
            F.lit(None).cast(summary.schema[_SEG_KEY].dataType).alias(_SEG_KEY),
            known_at.alias("_t"),
            *[F.col(STATE_PREFIX + m).cast(profile.dtype(m)).alias(m) for m in measures],
        )
        summary = summary.unionByName(seeded)

    # Values carried into each segment from the sensor's earlier segments (or state).
    in_order = Window.partitionBy(key).orderBy(_KIND, "_s", F.col(_SEG_KEY).isNotNull())
    w_before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.withColumns(
        {f"_c_{m}": F.last(m, ignorenulls=True).over(w_before) if fill else F.last(m).over(w_before) for m in measures}
        | {"_since": F.lag("_t").over(in_order)}
    )
    carry = carried.filter(F.col(_SEG_KEY).isNotNull()).select(_SEG_KEY, "_since", *[f"_c_{m}" for m in measures])

    # Every segment that stays has a row in ``carry``.
    joined = rows.join(carry, on=_SEG_KEY)
    if state is not None:
        # Readings of the state's own slice may be older than it.
        older = F.col(time).cast("timestamp") < F.col("_since")
        joined = joined.withColumns({f"_c_{m}": F.when(F.coalesce(~older, F.lit(True)), F.col(f"_c_{m}")) for m in measures})
    out_cols = []
    for c in readings.drop(_PLACE).columns:
        if c in measures:
            out_cols.append((F.coalesce(f"_f_{c}", f"_c_{c}") if fill else F.col(c)).alias(c))
        else:
            out_cols.append(F.col(c))
    if "delta" in stages:
        for j in profile.jumps:
            m = j.field
            now = F.coalesce(f"_f_{m}", f"_c_{m}") if fill else F.col(m)
            before = F.when(F.col(_ROW) > 1, F.coalesce(f"_p_{m}", f"_c_{m}") if fill else F.col(f"_p_{m}")).otherwise(
                F.col(f"_c_{m}")
            )
            change = F.abs(now - before)
            if isinstance(profile.dtype(m), (T.IntegerType, T.LongType)):
                out_cols.append(change.cast(profile.dtype(m)).alias(j.delta))
            else:
                out_cols.append(F.round(change, profile.delta_digits).alias(j.delta))
    curated = joined.select(*out_cols)

    # New state: each sensor's last values over earlier state and these rows.
    position = F.struct(_KIND, "_t")

    def last_value(m: str) -> Column:
        return F.max_by(F.col(m), F.when(F.col(m).isNotNull(), position) if fill else position)

    new_state = summary.groupBy(key).agg(*[last_value(m).alias(STATE_PREFIX + m) for m in measures])
    return curated, new_state


def _is_partitioned_by_segment(df: DataFrame) -> bool:
    return _SEG_KEY in df.columns


def dedup_in_segments(
    readings: DataFrame,
    order: Sequence[str],
    profile: Profile = DEFAULT_PROFILE,
    segment: str = SEGMENT,
) -> DataFrame:
    """Deduplicate inside (sensor, event-time slice) partitions, keeping the segment key.

    The survivor of each (sensor, event time) is the first by the columns of
    ``order``. Of readings without an event time several may survive here, with
    their place in that order; ``curate_series`` keeps the first of them. The
    result keeps ``_seg_key`` and its partitioning, so the series steps that
    follow (fill, deltas) run in the same partitions without another exchange,
    sharing one sort.
    """
    key, time = profile.key, profile.time
    measures = profile.measurement_names
    timeless = F.col(time).isNull()
    part = F.when(timeless, F.pmod(F.xxhash64(*order), F.lit(_TIMELESS_PARTS)))
    seg = F.struct(F.col(key).alias("k"), _segment_of(F.col(time), segment).alias("s"), part.alias("part"))
    keyed = readings.withColumn(_SEG_KEY, seg).repartition(_SEG_KEY)
    first = F.row_number().over(Window.partitionBy(_SEG_KEY, time).orderBy(*order))
    kept = keyed.withColumn("_dup", first).filter(F.col("_dup") == 1)
    return kept.select(_SEG_KEY, F.when(timeless, F.struct(*order)).alias(_PLACE), key, time, *measures)


def segmented_readings(
    readings: DataFrame, order: Sequence[str], profile: Profile = DEFAULT_PROFILE, segment: str = SEGMENT
) -> tuple[DataFrame, str]:
    """One reading per (sensor, event time), exchanged by (sensor, time slice), and the name of the slice column.

    Windows and groups within that column need no further exchange.
    ``readings`` all have an event time.
    """
    return dedup_in_segments(readings, order, profile, segment).drop(_PLACE), _SEG_KEY


def curate_readings(
    readings: DataFrame,
    order: Sequence[str],
    profile: Profile = DEFAULT_PROFILE,
    clock: datetime | str | None = None,
    segment: str = SEGMENT,
    state: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Curate typed readings as one batch.

    ``readings`` holds the key, event time and measurements plus the columns
    named in ``order``, which choose the survivor among duplicates. Returns the
    curated rows (``sensor_id, timestamp, measurements, deltas, flags, anomaly,
    ingest_ts``; one per distinct (sensor, event time)) and the new state.
    """
    deduped = dedup_in_segments(readings, order, profile, segment)
    series, new_state = curate_series(deduped, profile=profile, segment=segment, state=state)
    series = series.drop(_SEG_KEY)
    flagged = any_anomaly(jump_flags(series, profile), profile)
    return stamp_ingest(flagged, clock), new_state


CURATED_COLUMNS = [
    "sensor_id",
    "timestamp",
    "temperature",
    "humidity",
    "co2",
    "temp_delta",
    "humid_delta",
    "co2_delta",
    "temp_anomaly",
    "humid_anomaly",
    "co2_anomaly",
    "anomaly",
    "ingest_ts",
]


def state_after(curated: DataFrame, state: DataFrame | None = None, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Each sensor's last known values after curated rows, given the state before them.

    A curated row's measurements are already filled, so a sensor's latest row
    holds its last known values. Sensors without rows, or with only rows that are
    older than what the state holds, keep their earlier state.
    """
    key, time = profile.key, profile.time
    measures = profile.measurement_names
    rows = curated.select(
        F.col(key), F.lit(1).alias(_KIND), F.col(time).cast("timestamp").alias("_t"),
        *[F.col(m).alias(STATE_PREFIX + m) for m in measures],
    )
    if state is not None:
        earlier = state.select(
            F.col(key), F.lit(0).alias(_KIND), F.col(STATE_PREFIX + time).alias("_t"),
            *[F.col(STATE_PREFIX + m).cast(profile.dtype(m)).alias(STATE_PREFIX + m) for m in measures],
        )
        rows = rows.unionByName(earlier)
    kept = [F.col(STATE_PREFIX + m) for m in measures] + [F.col("_t").alias(STATE_PREFIX + time)]
    latest = F.max_by(F.struct(*kept), F.struct("_t", _KIND))
    return rows.groupBy(key).agg(latest.alias("_v")).select(key, "_v.*")
