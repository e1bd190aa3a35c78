"""Reports and table appends against rows worked out by hand. All readings are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from telemetra.plans import legacy as L
from telemetra.plans import reports as R


def at(hour, minute=0, second=0):
    return dt.datetime(2026, 8, 3, hour, minute, second)


def rows(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def test_dead_letters_per_day_and_reason(spark):
    utc = dt.timezone.utc
    day, next_day = dt.datetime(2026, 8, 3, 23, 59, tzinfo=utc), dt.datetime(2026, 8, 4, tzinfo=utc)
    messages = [(day, None), (day, "late"), (day, "late"), (day, "empty"), (next_day, None), (next_day, "late")]
    report = R.dead_letter_report(spark.createDataFrame(messages, "kafka_timestamp timestamp, dlq_reason string"))
    assert rows(report) == [
        (dt.date(2026, 8, 3), "empty", 1, 4, 0.25),
        (dt.date(2026, 8, 3), "late", 2, 4, 0.5),
        (dt.date(2026, 8, 4), "late", 1, 2, 0.5),
    ]


CURATED = "sensor_id int, timestamp timestamp_ntz, temperature double, humidity double, co2 int"


def test_minute_averages_and_their_table_rows(spark):
    readings = [(1, at(10, 0, 5), 20.0, None, 500), (1, at(10, 0, 59), 21.0, 40.0, 503), (1, at(10, 1), 30.0, None, None)]
    curated = spark.createDataFrame(readings, CURATED)
    assert rows(R.minute_averages(curated)) == [
        (1, at(10, 0), at(10, 1), 20.5, 40.0, 501.5, 2),
        (1, at(10, 1), at(10, 2), 30.0, None, None, 1),
    ]
    assert rows(L.window_rows_from_curated(curated)) == [(1, at(10, 0), 20.5, 40.0, 502.0), (1, at(10, 1), 30.0, None, None)]


def test_alerts_per_sensor_reason_and_hour(spark):
    alerts = [(1, at(10, 5), "co2"), (1, at(10, 59), "co2"), (1, at(11), "co2"), (2, at(10), "humidity")]
    counts = R.alert_counts(spark.createDataFrame(alerts, "sensor_id int, timestamp timestamp_ntz, alert_reason string"))
    assert rows(counts) == [(1, "co2", at(10), 2), (1, "co2", at(11), 1), (2, "humidity", at(10), 1)]


def test_silences_longer_than_the_limit(spark):
    times = [(1, at(10)), (1, at(11)), (1, at(11)), (1, at(12, 0, 1)), (1, at(12, 30)), (1, at(20)), (2, at(1)), (2, None)]
    curated = spark.createDataFrame(times, "sensor_id int, timestamp timestamp_ntz")
    # An hour exactly is no silence.
    assert rows(R.connectivity_gaps(curated)) == [
        (1, at(11), at(12, 0, 1), 3601.0),
        (1, at(12, 30), at(20), 27000.0),
    ]
    assert len(rows(R.connectivity_gaps(curated, 60))) == 4
    with pytest.raises(ValueError):
        R.connectivity_gaps(curated, 0)


def test_appended_averages_and_alerts_are_stored(spark, tmp_path):
    root = str(tmp_path)
    spark.createDataFrame([(1, at(10, 0, 5), 20.006, 40.0, 501)], CURATED).write.parquet(f"{root}/metrics_history.parquet")
    spark.createDataFrame([(9, at(1), None, None, None)], L.LEGACY_WINDOW_SCHEMA).write.parquet(f"{root}/legacy_windows.parquet")
    assert rows(L.append_window_table_job(spark, root)) == [
        (1, at(10), Decimal("20.01"), Decimal("40.00"), 501),
        (9, at(1), None, None, None),
    ]
    alert = (3, at(10), 27.5, None, 600, "temperature too high")
    spark.createDataFrame([alert], f"{CURATED}, alert_reason string").write.parquet(f"{root}/alert_log.parquet")
    spark.createDataFrame([(9, at(1), None, None)], L.LEGACY_ALERT_SCHEMA).write.parquet(f"{root}/legacy_alerts.parquet")
    message = "temperature too high at sensor 3: temperature 27.5 °C, humidity n/a %, co2 600 ppm"
    assert rows(L.append_alert_table_job(spark, root)) == [(3, at(10), "threshold", message), (9, at(1), None, None)]
