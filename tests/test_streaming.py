"""Streams against their batch equivalents on the smallest stored tables, plus restart and replay."""

import datetime as dt
import json
import time

import pytest
from pyspark.sql import functions as F

from telemetra.operators import alerting as A
from telemetra.operators import validation as V
from telemetra.plans import publishing as P
from telemetra.plans.alerts import encode_alerts
from telemetra.plans.readings import encode_readings, encode_typed_valid, round_trip, validate_messages, validate_typed_messages
from telemetra.plans.series import FIXED_CLOCK, curate_messages
from telemetra.plans.store import CLEANED_TOPIC, RAW_TOPIC, read_table
from telemetra.session import new_run_dir
from telemetra.sources.decode import decode_typed, decode_typed_with_envelope
from telemetra.sources.topics import TopicEndpoint, read_messages
from telemetra.streaming import jobs as J
from telemetra.streaming import runs as R
from telemetra.streaming.sinks import BatchTable
from tests.conftest import data_root

ROOT = "sf0.001"


def same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def root():
    return data_root(ROOT)


def batch_validation(spark, root):
    validated = validate_messages(read_table(spark, root, RAW_TOPIC))
    rejected, valid = V.split(validated)
    return encode_readings(valid).withColumn("sink", F.lit("cleaned")).unionByName(
        encode_readings(rejected).withColumn("sink", F.lit("dlq"))
    ).select("partition", "offset", "sink", "value")


def test_stream_validate_equals_batch(spark, root):
    same(R.stream_validate_run(spark, root), batch_validation(spark, root))


def test_resume_loses_and_repeats_nothing(spark, root):
    same(R.stream_resume_run(spark, root), batch_validation(spark, root))


def test_a_stopped_stream_leaves_input_for_the_next_run(spark, root):
    run = new_run_dir(spark, "stop-early")
    raw, per_batch = R._landed(spark, root, RAW_TOPIC, run)
    cleaned, dlq = R._validation_outputs(run)
    J.run_until_committed(J.validation_job(spark, raw, cleaned, dlq, f"{run}/ck", max_per_trigger=per_batch, available_now=False))
    valid = batch_validation(spark, root).filter("sink = 'cleaned'").count()
    assert 0 < read_messages(spark, cleaned).count() < valid
    J.validation_job(spark, raw, cleaned, dlq, f"{run}/ck").wait()
    assert read_messages(spark, cleaned).count() == valid


def test_stream_sink_and_source(spark, root):
    expected = batch_validation(spark, root).filter("sink = 'cleaned'").select("value")
    same(R.stream_sink_run(spark, root), expected)
    same(R.stream_source_run(spark, root), read_table(spark, root, RAW_TOPIC))


def test_typed_validation_stream_equals_batch(spark, root):
    expected = encode_typed_valid(validate_typed_messages(read_table(spark, root, RAW_TOPIC)))
    same(R.stream_validate_typed_run(spark, root), expected)


def batch_alerts(spark, root):
    alerts = A.threshold_alerts(decode_typed(read_table(spark, root, CLEANED_TOPIC)))
    return alerts.withColumns({"timestamp": F.col("timestamp").cast("timestamp_ntz"), "kafka_timestamp": F.col("kafka_timestamp").cast("timestamp_ntz")})


def test_stream_alerts_equal_batch_and_replay_adds_nothing(spark, root):
    expected = batch_alerts(spark, root)
    same(R.stream_alerts_run(spark, root), expected)
    same(R.idempotent_batch_sink_run(spark, root), expected.drop("partition", "offset"))


def test_alerts_are_published_as_messages(spark, root):
    run = new_run_dir(spark, "alerts-topic")
    cleaned, _ = R._landed(spark, root, CLEANED_TOPIC, run)
    topic = TopicEndpoint.files(f"{run}/sensor_alerts")
    J.alert_job(spark, cleaned, topic, f"{run}/table", f"{run}/ck").wait()
    expected = encode_alerts(A.threshold_alerts(decode_typed(read_table(spark, root, CLEANED_TOPIC))))
    same(read_messages(spark, topic).select(F.col("value").cast("string")), expected.select("value"))


def test_end_to_end_alerts(spark, root):
    valid = V.split_valid(validate_messages(read_table(spark, root, RAW_TOPIC)))
    alerts = A.threshold_alerts(round_trip(valid)).select(
        "sensor_id", F.col("timestamp").cast("timestamp_ntz"), "temperature", "humidity", "co2",
        F.col("kafka_timestamp").cast("timestamp_ntz"), "alert_reason")
    same(R.end_to_end_run(spark, root), alerts)


def test_stream_curate_stores_every_reading(spark, root):
    out = R.stream_curate_run(spark, root)
    distinct = decode_typed(read_table(spark, root, CLEANED_TOPIC)).select("sensor_id", "timestamp").distinct().count()
    assert out.count() >= distinct
    assert out.select("sensor_id", "timestamp").distinct().count() == distinct


def test_curate_publish_table_equals_messages(spark, root):
    table = P.curate_publish_job(spark, root)
    messages = P.curated_messages(table)
    same(messages, P.curated_messages(curate_messages(decode_typed_with_envelope(read_table(spark, root, CLEANED_TOPIC)))))
    published = P.batch_publish_job(spark, root)
    same(published, messages)


@pytest.mark.parametrize("carry", [True, False])
def test_curation_stream_with_and_without_carried_values(spark, carry):
    # Readings made up for the test: two sensors over three hours, each hour one file.
    t0 = dt.datetime(2026, 8, 3, 10)
    folder = f"{new_run_dir(spark, 'carry-test')}/cleaned"
    rows = []
    for i in range(36):
        sensor = 1 + i % 2
        ts = t0 + dt.timedelta(minutes=5 * i)
        reading = {"sensor_id": sensor, "timestamp": ts.strftime("%Y-%m-%dT%H:%M:%S.000Z"), "temperature": 20.0 + (i % 7)}
        if i % 5:
            reading["humidity"] = 40.0 + i % 9
        if i % 4:
            reading["co2"] = 500 + 30 * (i % 6)
        rows.append((i, 0, "sensor_cleaned", None, json.dumps(reading).encode(), ts + dt.timedelta(seconds=1)))
    schema = "offset bigint, partition int, topic string, key binary, value binary, timestamp timestamp"
    for hour in range(3):
        chunk = [r for r in rows if r[5] < t0 + dt.timedelta(hours=hour + 1) and r[5] >= t0 + dt.timedelta(hours=hour)]
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)
    run = new_run_dir(spark, "carry-run")
    table = f"{run}/curated"
    J.curation_job(spark, TopicEndpoint.files(folder), table, TopicEndpoint.files(f"{run}/metrics"), f"{run}/ck",
                   carry_state=carry, clock=FIXED_CLOCK, max_per_trigger=1).wait()
    streamed = BatchTable(table).read(spark)
    typed = decode_typed_with_envelope(spark.read.parquet(folder))
    whole = curate_messages(typed)
    if not carry:  # Every micro-batch starts anew.
        hours = [curate_messages(typed.filter(F.hour("timestamp") == 10 + hour)) for hour in range(3)]
        assert whole.exceptAll(hours[0].union(hours[1]).union(hours[2])).count() > 0
        whole = hours[0].union(hours[1]).union(hours[2])
    assert spark.read.parquet(table).select("batch_id").distinct().count() == 3
    same(streamed, whole)
    metrics = read_messages(spark, TopicEndpoint.files(f"{run}/metrics"))
    assert metrics.count() == streamed.count()


def test_jdbc_alert_job_appends_every_micro_batch(spark, root):
    # The database writer is replaced by a folder table here: no database runs in the tests.
    from telemetra.sources.jdbc import JdbcConfig

    run = new_run_dir(spark, "jdbc-wiring")
    cleaned, _ = R._landed(spark, root, CLEANED_TOPIC, run)
    table = BatchTable(f"{run}/alerts")
    config = JdbcConfig("jdbc:postgresql://db.example:5432/telemetry", "alerts")
    J.jdbc_alert_job(spark, cleaned, config, f"{run}/ck", max_per_trigger=2, available_now=True, sink=table).wait()
    expected = batch_alerts(spark, root).drop("partition", "offset")
    same(table.read(spark), expected)


def test_a_job_ends_when_any_query_fails(spark, root):
    run = new_run_dir(spark, "job-failure")
    raw, _ = R._landed(spark, root, RAW_TOPIC, run)
    stream = validate_messages(J.read_stream(spark, raw))

    def broken(batch, batch_id):
        raise ValueError("sink unavailable")

    healthy = stream.writeStream.format("noop").option("checkpointLocation", f"{run}/ck/ok").start()
    failing = stream.writeStream.foreachBatch(broken).option("checkpointLocation", f"{run}/ck/bad").start()
    job = J.Job([healthy, failing])
    with pytest.raises(Exception):
        job.wait(timeout=120)
    assert not healthy.isActive and not failing.isActive


def test_a_continuous_job_ends_when_one_query_is_stopped(spark):
    run = new_run_dir(spark, "job-stop")
    ticks = spark.readStream.format("rate").load()
    queries = [ticks.writeStream.format("noop").option("checkpointLocation", f"{run}/{k}").start() for k in range(3)]
    stopped, other, apart = queries
    stopped.stop()
    J.Job([stopped, other], continuous=True).wait(timeout=60)
    assert not other.isActive and apart.isActive
    with pytest.raises(TimeoutError):
        J.Job([apart], continuous=True).wait(timeout=0.5)
    assert not apart.isActive


def test_a_failure_in_any_job_is_seen_while_others_run(spark):
    run = new_run_dir(spark, "jobs-failure")
    ticks = spark.readStream.format("rate").load()

    def broken(batch, batch_id):
        raise ValueError("sink unavailable")

    healthy = ticks.writeStream.format("noop").option("checkpointLocation", f"{run}/ok").start()
    failing = ticks.writeStream.foreachBatch(broken).option("checkpointLocation", f"{run}/bad").start()
    with pytest.raises(Exception, match="sink unavailable"):
        J.run_all([J.Job([healthy], continuous=True), J.Job([failing], continuous=True)], timeout=120)
    assert not healthy.isActive


def test_a_batch_with_carried_state_is_computed_once(spark, tmp_path):
    met = spark.sparkContext.accumulator(0)

    def count(row):
        met.add(1)
        return row

    times = [dt.datetime(2026, 8, 3, 10, k, tzinfo=dt.timezone.utc) for k in range(20)]
    rows = spark.sparkContext.parallelize([(1, at, 20.0, 50.0, 600, at, 0, k) for k, at in enumerate(times)], 2).map(count)
    schema = "sensor_id int, timestamp timestamp, temperature double, humidity double, co2 int, envelope_ts timestamp, partition int, offset long"
    batch = spark.createDataFrame(rows, schema)
    sink = J.CurationSink(f"{tmp_path}/curated", TopicEndpoint.files(f"{tmp_path}/metrics"), f"{tmp_path}/state")
    # The steps of a running stream's batch do not share exchanges either.
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        sink(batch, 0)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert spark.read.parquet(f"{tmp_path}/curated").count() == 20
    assert met.value == 20
