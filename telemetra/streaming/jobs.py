"""The streaming jobs.

* validation: raw topic -> validated readings to the cleaned topic, rejects
  with their reason to the dead-letter topic (two queries, two checkpoints);
* typed validation: the older profile, valid readings only;
* alerts: cleaned topic -> alert messages to the alerts topic, and alert rows
  to the alerts table, one folder per micro-batch (two queries);
* deduplication: cleaned topic -> each reading once, whenever its copies arrive;
* curation: cleaned topic -> each micro-batch curated once, stored in the
  curated table and published to the metrics topic from that one result;
  optionally with each sensor's last values carried across micro-batches.

Every query keeps its own checkpoint, so a stopped job resumes where it
committed. Sinks are append-only file topics or idempotent per-batch tables,
so a re-run micro-batch writes nothing twice.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemetra.functions.timecols import utc_wall_clock
from telemetra.functions.wire import WIRE_OPTIONS
from telemetra.operators import alerting as A
from telemetra.operators import curation as C
from telemetra.operators import validation as V
from telemetra.plans.alerts import encode_alerts
from telemetra.plans.readings import encode_readings, encode_typed_valid, validate_messages, validate_typed_messages
from telemetra.plans.series import MESSAGE_ORDER, with_wall_clock_time
from telemetra.session import use_utc, write_once
from telemetra.sources.decode import decode_typed, decode_typed_with_envelope, typed_fields
from telemetra.sources.topics import TopicEndpoint, publish, read_stream, start, write_stream
from telemetra.sources.jdbc import ALERT_TABLE_COLUMN_TYPES, JdbcConfig, JdbcTable
from telemetra.streaming.sinks import BatchTable

ALERT_TABLE_COLUMNS = ("partition", "offset", "sensor_id", "timestamp", "temperature", "humidity", "co2", "kafka_timestamp", "alert_reason")
READING_KEY = ["sensor_id", "timestamp"]
CURATED_MESSAGE_MEMBERS = tuple(C.CURATED_COLUMNS)


@dataclass
class Job:
    """The queries of one job.

    A failure of any query ends the job. A ``continuous`` job, whose input never
    ends, also ends when one of its queries is stopped; otherwise every query
    first processes the input that is there.
    """

    queries: list[StreamingQuery]
    continuous: bool = False

    def ended(self) -> bool:
        """Whether no query runs any more; stops the others once the job is over, and raises a failure."""
        over = [q for q in self.queries if not q.isActive]
        failures = [q.exception() for q in over if q.exception() is not None]
        if failures or (over and self.continuous):
            self.stop()
        if failures:
            raise failures[0]
        return not any(q.isActive for q in self.queries)

    def wait(self, timeout: float | None = None) -> None:
        run_all([self], timeout)

    def stop(self) -> None:
        for q in self.queries:
            if q.isActive:
                q.stop()


def run_all(jobs: Sequence[Job], timeout: float | None = None) -> None:
    """Wait until every job has ended. If one fails or time runs out, all are stopped and the failure is raised."""
    deadline = None if timeout is None else time.monotonic() + timeout
    try:
        while not all([job.ended() for job in jobs]):
            if deadline is not None and time.monotonic() > deadline:
                raise TimeoutError("streaming jobs did not finish in time")
            time.sleep(0.1)
    finally:
        for job in jobs:
            job.stop()


def validation_job(
    spark: SparkSession,
    raw: TopicEndpoint,
    cleaned: TopicEndpoint,
    dead_letters: TopicEndpoint,
    checkpoints: str,
    max_per_trigger: int | None = None,
    available_now: bool = True,
) -> Job:
    """Validate the raw topic into the cleaned and dead-letter topics."""
    use_utc(spark)
    validated = validate_messages(read_stream(spark, raw, max_per_trigger))
    rejected, valid = V.split(validated)
    q_valid = start(write_stream(encode_readings(valid), cleaned, f"{checkpoints}/cleaned"), available_now)
    q_dlq = start(write_stream(encode_readings(rejected), dead_letters, f"{checkpoints}/dead_letters"), available_now)
    return Job([q_valid, q_dlq], continuous=not available_now)


def typed_validation_job(
    spark: SparkSession,
    raw: TopicEndpoint,
    cleaned: TopicEndpoint,
    checkpoints: str,
    max_per_trigger: int | None = None,
    available_now: bool = True,
) -> Job:
    """The older typed profile: publish only valid readings, drop the rest."""
    use_utc(spark)
    validated = validate_typed_messages(read_stream(spark, raw, max_per_trigger))
    q = start(write_stream(encode_typed_valid(validated), cleaned, f"{checkpoints}/cleaned_typed"), available_now)
    return Job([q], continuous=not available_now)


def alert_rows_table(path: str) -> BatchTable:
    return BatchTable(path, ALERT_TABLE_COLUMNS)


def _store_alerts(table: BatchTable):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumns({"timestamp": utc_wall_clock(F.col("timestamp")), "kafka_timestamp": utc_wall_clock(F.col("kafka_timestamp"))})
        table.write(rows, batch_id)

    return write


def alert_job(
    spark: SparkSession,
    cleaned: TopicEndpoint,
    alerts_topic: TopicEndpoint,
    alerts_table: str,
    checkpoints: str,
    max_per_trigger: int | None = None,
    available_now: bool = True,
) -> Job:
    """Raise threshold alerts from the cleaned topic: publish them and store them."""
    use_utc(spark)
    alerts = A.threshold_alerts(decode_typed(read_stream(spark, cleaned, max_per_trigger)))
    q_pub = start(write_stream(encode_alerts(alerts), alerts_topic, f"{checkpoints}/alerts_topic"), available_now)
    table = alert_rows_table(alerts_table)
    w = alerts.writeStream.foreachBatch(_store_alerts(table)).option("checkpointLocation", f"{checkpoints}/alerts_table")
    q_tab = start(w, available_now)
    return Job([q_pub, q_tab], continuous=not available_now)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Let streams started here keep their state in RocksDB, so it may outgrow the executors' memory."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def deduplication_job(
    spark: SparkSession,
    cleaned: TopicEndpoint,
    deduplicated: TopicEndpoint,
    checkpoints: str,
    max_per_trigger: int | None = None,
    available_now: bool = True,
) -> Job:
    """Pass on the first message of each (sensor, event time), as it came, and none of its copies.

    All keys met stay in the stream's state, without a watermark: a copy is recognised
    however late it arrives, and no reading is dropped for being late. The state grows by
    one small key per reading. It is spread by the whole key, so no busy sensor overloads
    a task; its number of partitions is fixed when the job first runs.
    """
    use_utc(spark)
    messages = read_stream(spark, cleaned, max_per_trigger)
    typed = typed_fields(messages, F.col("value").cast("string"), ["partition", "offset", "value"])
    first = typed.dropDuplicates(READING_KEY).select("partition", "offset", "value")
    with state_on_disk(spark):
        return Job([start(write_stream(first, deduplicated, f"{checkpoints}/deduplicated"), available_now)], continuous=not available_now)


# Columns of the relational alerts table, in order.
JDBC_ALERT_COLUMNS = ("sensor_id", "timestamp", "temperature", "humidity", "co2", "kafka_timestamp", "alert_reason")


def jdbc_alert_job(
    spark: SparkSession,
    cleaned: TopicEndpoint,
    config: JdbcConfig,
    checkpoints: str,
    max_per_trigger: int | None = None,
    available_now: bool = False,
    sink=None,
) -> Job:
    """Append each micro-batch of alerts to a relational table over JDBC.

    Times are stored as UTC wall-clock values without a zone; a new table is
    created with ``alert_reason`` as ``VARCHAR(32)``. The connection comes from
    ``config`` (see ``JdbcConfig.from_env``). ``sink`` replaces the JDBC writer
    with any ``(batch, batch_id)`` callable, e.g. a ``BatchTable``.
    """
    use_utc(spark)
    alerts = A.threshold_alerts(decode_typed(read_stream(spark, cleaned, max_per_trigger)))
    rows = alerts.select(
        "sensor_id",
        utc_wall_clock(F.col("timestamp")).alias("timestamp"),
        "temperature",
        "humidity",
        "co2",
        utc_wall_clock(F.col("kafka_timestamp")).alias("kafka_timestamp"),
        "alert_reason",
    )
    writer = sink or JdbcTable(config, JDBC_ALERT_COLUMNS, ALERT_TABLE_COLUMN_TYPES)
    w = rows.writeStream.foreachBatch(writer).option("checkpointLocation", f"{checkpoints}/alerts_jdbc")
    return Job([start(w, available_now)], continuous=not available_now)


def read_alert_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("batch_id")


@dataclass(frozen=True)
class CurationSink:
    """``foreachBatch`` body of the curation stream.

    Each micro-batch is curated once; the rows are written to the curated
    table's batch folder, and the metrics messages are made from that stored
    folder, so table and topic hold the same rows, survivors and ingest time.
    With ``state_path`` the batch itself is stored beside it first, and each sensor's last values are kept per batch and seed
    the next batch, so fills and deltas continue across micro-batches. A late
    reading is never compared with newer values, and never replaces them. The processing time is taken once per
    attempt at a batch; a batch that is already stored keeps its first time.
    """

    curated_table: str
    metrics: TopicEndpoint
    state_path: str | None = None
    clock: dt.datetime | None = None
    segment: str = C.SEGMENT

    def _state(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        if self.state_path is None or batch_id == 0:
            return None
        # Without the state of the batch before, values would silently start anew: let the read fail.
        return spark.read.schema(C.state_schema()).parquet(f"{self.state_path}/batch_id={batch_id - 1}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        clock = self.clock or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        state = self._state(spark, batch_id)
        if self.state_path is not None:
            # Curation reads its input twice, and each reading of the batch would go through all keys the stream has met.
            readings = BatchTable(f"{self.state_path}-readings")
            readings.write(batch, batch_id)
            batch = readings.read_batch(spark, batch_id)
        curated, _ = C.curate_readings(batch, MESSAGE_ORDER, clock=clock, segment=self.segment, state=state)
        table = BatchTable(self.curated_table)
        table.write(with_wall_clock_time(curated), batch_id)
        stored = table.read_batch(spark, batch_id)
        if self.state_path is not None:
            write_once(C.state_after(stored, state), f"{self.state_path}/batch_id={batch_id}")
        messages = stored.select(F.to_json(F.struct(*CURATED_MESSAGE_MEMBERS), WIRE_OPTIONS).alias("value"))
        publish(messages, self.metrics, batch_id)


def curation_job(
    spark: SparkSession,
    cleaned: TopicEndpoint,
    curated_table: str,
    metrics: TopicEndpoint,
    checkpoints: str,
    carry_state: bool = False,
    clock: dt.datetime | None = None,
    max_per_trigger: int | None = None,
    available_now: bool = True,
) -> Job:
    """Curate the cleaned topic micro-batch by micro-batch into the curated table and metrics topic.

    With ``carry_state`` values continue across micro-batches, and a reading that was
    curated before is left out.
    """
    use_utc(spark)
    typed = decode_typed_with_envelope(read_stream(spark, cleaned, max_per_trigger))
    if carry_state:
        typed = typed.dropDuplicates(READING_KEY)
    sink = CurationSink(curated_table, metrics, f"{checkpoints}/curation_state" if carry_state else None, clock)
    w = typed.writeStream.foreachBatch(sink).option("checkpointLocation", f"{checkpoints}/curation")
    with state_on_disk(spark):
        return Job([start(w, available_now)], continuous=not available_now)


def run_until_committed(job: Job, batches: int = 1, timeout: float = 300.0) -> None:
    """Let every query of a job commit at least ``batches`` micro-batches, then stop it."""
    deadline = time.monotonic() + timeout
    while any(len(q.recentProgress) < batches and q.isActive for q in job.queries):
        for q in job.queries:
            if not q.isActive and q.exception() is not None:
                job.stop()
                raise q.exception()
        if time.monotonic() > deadline:
            job.stop()
            raise TimeoutError("no micro-batch committed in time")
        time.sleep(0.05)
    job.stop()
