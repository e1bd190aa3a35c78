"""Payloads that are not one JSON object, republishing, and late batches. All rows are made up for the tests."""

import datetime as dt

import pytest

from telemetra.operators import curation as C
from telemetra.plans.publishing import store_and_publish
from telemetra.plans.series import FIXED_CLOCK, curate_in_slices, curate_messages
from telemetra.plans.store import RAW_TOPIC, read_table
from telemetra.session import new_run_dir
from telemetra.sources.decode import decode_raw, decode_typed
from telemetra.sources.topics import TopicEndpoint, read_messages
from tests.conftest import data_root

ENVELOPE = "offset long, partition int, topic string, key binary, value binary, timestamp timestamp"
TYPED = "sensor_id int, timestamp timestamp, temperature double, humidity double, co2 int, envelope_ts timestamp, partition int, offset long"
BROKEN = [
    '{"sensor_id":5} {"sensor_id":6}',
    '{"sensor_id":5}}',
    '{"sensor_id":5} junk}',
    "{'sensor_id':'5'}",
    '{"sensor_id":5,"temperature":NaN}',
    '{"sensor_id":5}],[{"sensor_id":6}',
    '{"sensor_id":5}]]}',
    '{"sensor_id":5},{"sensor_id":6}',
    '[{"sensor_id":5}]',
]


def messages(spark, payloads):
    now = dt.datetime(2026, 8, 3)
    return spark.createDataFrame([(i, 0, "t", None, p.encode(), now) for i, p in enumerate(payloads)], ENVELOPE)


@pytest.mark.parametrize("decode", [decode_raw, decode_typed])
def test_payloads_that_are_not_one_object_have_no_fields(spark, decode):
    rows = decode(messages(spark, BROKEN)).drop("partition", "offset", "kafka_timestamp").collect()
    assert [tuple(row) for row in rows] == [(None,) * len(rows[0])] * len(BROKEN)


def test_numbers_keep_their_digits_and_text_stays_text(spark):
    rows = decode_raw(messages(spark, ['{"sensor_id":5,"temperature":21.50,"humidity":1e2,"co2":"7.10","x":[{"a":1}]}'])).collect()
    assert (rows[0].temperature, rows[0].humidity, rows[0].co2) == ("21.50", "1e2", "7.10")
    assert decode_typed(messages(spark, ['{"sensor_id":5,"temperature":"NaN"}'])).first().temperature != 0


def test_times_with_trailing_text_are_no_times(spark):
    rows = decode_typed(messages(spark, ['{"sensor_id":5,"timestamp":"2026-08-03T10:00:00Z\\n"}'])).collect()
    assert rows[0].timestamp is None


def reading(minute, temperature, hour=10):
    time = dt.datetime(2026, 8, 3, hour, minute)
    return (5, time, temperature, 50.0, 500, time, 0, minute)


def test_each_batch_is_published_once(spark):
    run = new_run_dir(spark, "publish-twice")
    metrics = TopicEndpoint.files(f"{run}/metrics")
    for minute in (1, 2):
        curated = curate_messages(spark.createDataFrame([reading(minute, 20.0)], TYPED))
        table = store_and_publish(curated, f"{run}/table", metrics)
    assert table.count() == read_messages(spark, metrics).count() == 2


def test_a_late_batch_does_not_replace_newer_values(spark):
    state, last = None, None
    for minute, temperature in ((10, 20.0), (0, 30.0), (11, 20.0)):
        batch = spark.createDataFrame([reading(minute, temperature)], TYPED)
        curated, _ = C.curate_readings(batch, ["envelope_ts"], clock=FIXED_CLOCK, state=state)
        state, last = C.state_after(curated, state), curated.first()
    assert (last.temp_delta, last.anomaly) == (0.0, False)


def test_backfill_visits_only_days_with_readings(spark):
    far = [(5, dt.datetime(year, 12, 31), 20.0 + k, 50.0, 500, dt.datetime(2026, 8, 3), 0, k) for k, year in enumerate((1900, 2026, 9999))]
    rows = curate_in_slices(spark.createDataFrame(far, TYPED), new_run_dir(spark, "far-days")).orderBy("timestamp").collect()
    assert [row.temp_delta for row in rows] == [None, 1.0, 1.0]


def test_stored_tables_are_scanned_without_an_exchange(spark):
    plan = read_table(spark, data_root("sf0.001"), RAW_TOPIC)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
