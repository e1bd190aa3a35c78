"""Curation jobs over the validated topic.

Curation deduplicates readings per (sensor, event time), forward-fills the
measurements, computes step changes and jump flags and stamps the processing
time; see ``telemetra.operators.curation`` for the skew-safe layout. The
step-by-step jobs expose each stage on its own.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.timecols import utc_wall_clock
from telemetra.operators import curation as C
from telemetra.operators import validation as V
from telemetra.plans.readings import round_trip, validate_messages
from telemetra.plans.store import CLEANED_TOPIC, RAW_TOPIC, read_table
from telemetra.rules import DEFAULT_PROFILE
from telemetra.session import new_run_dir
from telemetra.sources.decode import decode_typed_with_envelope

# The processing time the checked runs stamp; jobs in production use the run's start time.
FIXED_CLOCK = datetime(2026, 9, 1, 0, 0, 0)

# Among duplicates the earliest message wins: broker time, then partition, then offset.
MESSAGE_ORDER = ["envelope_ts", "partition", "offset"]


def with_wall_clock_time(curated: DataFrame) -> DataFrame:
    """Curated rows with the event time as a UTC wall-clock value, in table column order."""
    return curated.withColumn("timestamp", utc_wall_clock(F.col("timestamp"))).select(*C.CURATED_COLUMNS)


def curate_messages(typed: DataFrame, clock=FIXED_CLOCK, segment: str = C.SEGMENT) -> DataFrame:
    """Curate typed validated-topic readings (with envelope order columns) as one batch."""
    curated, _ = C.curate_readings(typed, MESSAGE_ORDER, clock=clock, segment=segment)
    return with_wall_clock_time(curated)


def _typed(spark: SparkSession, root: str) -> DataFrame:
    return decode_typed_with_envelope(read_table(spark, root, CLEANED_TOPIC))


def curate_in_slices(
    typed: DataFrame,
    folder: str,
    slice_days: int = 3,
    clock=FIXED_CLOCK,
    segment: str = C.SEGMENT,
) -> DataFrame:
    """Curate a long history slice by slice in event time, with one pass's result.

    The readings are decoded once into a table partitioned by event day under
    ``folder``; each slice (``slice_days`` consecutive days) then reads only
    its own partitions. Every slice is curated with the state the previous
    slice wrote (each sensor's last values) and written out; the next slice
    reads that state back, which also cuts the lineage between slices.
    Readings without an event time sort first, so they belong to the first
    slice. Returns the union of the slices.
    """
    spark = typed.sparkSession
    staged_path = f"{folder}/readings"
    # A topic is stored about in time order, so each task of its scan writes few days, and none holds a sensor's whole day.
    typed.withColumn("event_day", F.to_date("timestamp")).write.partitionBy("event_day").mode("errorifexists").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    # Only slices that hold readings; there is one row per slice at most.
    number = F.floor(F.unix_date("event_day") / slice_days)
    slices = [row.n for row in staged.select(number.alias("n")).distinct().orderBy("n").collect() if row.n is not None]
    state = None
    for i, n in enumerate(slices or [None]):
        day = F.col("event_day")
        cond = day.isNull() if n is None else day.between(F.date_from_unix_date(F.lit(n * slice_days).cast("int")), F.date_from_unix_date(F.lit((n + 1) * slice_days - 1).cast("int")))
        if i == 0:
            cond = cond | day.isNull()
        part = staged.filter(cond).drop("event_day")
        curated, _ = C.curate_readings(part, MESSAGE_ORDER, clock=clock, segment=segment, state=state)
        out = f"{folder}/slices/slice={i}"
        with_wall_clock_time(curated).write.mode("overwrite").parquet(out)
        stored = spark.read.parquet(out)
        C.state_after(stored, state).write.mode("overwrite").parquet(f"{folder}/state/slice={i}")
        state = spark.read.schema(C.state_schema()).parquet(f"{folder}/state/slice={i}")
    return spark.read.parquet(f"{folder}/slices").drop("slice").select(*C.CURATED_COLUMNS)


def curate_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    """The validated topic curated in three-day event-time slices, carrying values across slices."""
    return curate_in_slices(_typed(spark, root), new_run_dir(spark, "curate-backfill"))


def _deduped(spark: SparkSession, root: str) -> DataFrame:
    typed = _typed(spark, root).select("sensor_id", "timestamp", *MESSAGE_ORDER, *DEFAULT_PROFILE.measurement_names)
    return C.dedup_readings(typed, MESSAGE_ORDER)


def dedup_readings_job(spark: SparkSession, root: str) -> DataFrame:
    return _deduped(spark, root).select("sensor_id", "timestamp", "partition", "offset", "temperature", "humidity", "co2")


READING_COLUMNS = ["sensor_id", "timestamp", "temperature", "humidity", "co2"]


def _segmented(spark: SparkSession, root: str) -> DataFrame:
    # Deduplicated inside segment partitions, so fill and deltas reuse that one exchange.
    return C.dedup_in_segments(_typed(spark, root), MESSAGE_ORDER)


def _filled(spark: SparkSession, root: str) -> DataFrame:
    return C.forward_fill(_segmented(spark, root))


def forward_fill_job(spark: SparkSession, root: str) -> DataFrame:
    return _filled(spark, root).select(*READING_COLUMNS)


def _deltas(spark: SparkSession, root: str) -> DataFrame:
    # One pass fills the gaps and takes the changes of the filled values.
    return C.curate_series(_segmented(spark, root), stages=("fill", "delta"))[0]


def step_deltas_job(spark: SparkSession, root: str) -> DataFrame:
    return _deltas(spark, root).select("sensor_id", "timestamp", "temp_delta", "humid_delta", "co2_delta")


def jump_flags_job(spark: SparkSession, root: str) -> DataFrame:
    flags = C.jump_flags(_deltas(spark, root))
    return flags.select("sensor_id", "timestamp", "temp_anomaly", "humid_anomaly", "co2_anomaly")


def any_anomaly_job(spark: SparkSession, root: str) -> DataFrame:
    flagged = C.any_anomaly(C.jump_flags(_deltas(spark, root)))
    return flagged.select("sensor_id", "timestamp", "anomaly")


def stamp_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    stamped = C.stamp_ingest(_deduped(spark, root), FIXED_CLOCK)
    return stamped.select("sensor_id", "timestamp", "ingest_ts")


def curate_readings_job(spark: SparkSession, root: str) -> DataFrame:
    return curate_messages(_typed(spark, root))


def curate_from_raw_job(spark: SparkSession, root: str) -> DataFrame:
    """Validate raw messages, pass the valid ones through the wire format, curate as one batch.

    Among duplicates the earliest raw message wins (its broker time, partition, offset).
    """
    valid = V.split_valid(validate_messages(read_table(spark, root, RAW_TOPIC)))
    typed = round_trip(valid.withColumn("raw_broker_ts", F.col("kafka_timestamp")), keep=["raw_broker_ts"])
    curated, _ = C.curate_readings(typed, ["raw_broker_ts", "partition", "offset"], clock=FIXED_CLOCK)
    return with_wall_clock_time(curated)
