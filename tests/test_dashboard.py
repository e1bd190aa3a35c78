"""Dashboard queries on hand-made tables: tie-breaks, NULLs, positions and per-sensor laws."""

import datetime as dt

from telemetra.operators.numbering import dense_positions
from telemetra.plans import dashboard as D

CURATED = "sensor_id int, timestamp timestamp_ntz, temperature double, humidity double, co2 int, ingest_ts timestamp_ntz"
T0 = dt.datetime(2026, 8, 3, 10)
I0 = dt.datetime(2026, 8, 3, 11)


def test_latest_reading_tie_breaks_and_nulls(spark):
    rows = [(7, T0, 20.0, 50.0, 500, I0), (7, T0, None, 60.0, 600, I0), (7, T0, 19.0, 70.0, 700, I0),
            (7, T0 - dt.timedelta(hours=1), 99.0, 99.0, 999, I0 + dt.timedelta(hours=5)), (8, T0 + dt.timedelta(hours=1), 1.0, 1.0, 1, I0)]
    df = spark.createDataFrame(rows, CURATED)
    one = D.latest_reading(df, 7).collect()
    assert [tuple(r) for r in one] == [(7, T0, 20.0, 50.0, 500)]
    assert D.latest_reading(df, 99).count() == 0
    per = {r["sensor_id"]: tuple(r) for r in D.latest_reading_per_sensor(df).collect()}
    assert per[7] == (7, T0, 20.0, 50.0, 500) and per[8][1] == T0 + dt.timedelta(hours=1)


def test_recent_alerts_positions(spark):
    rows = [(i % 3, T0 + dt.timedelta(minutes=i // 2), "temperature too high" if i % 2 else "co2 level too high") for i in range(120)]
    df = spark.createDataFrame(rows, "sensor_id int, timestamp timestamp_ntz, alert_reason string")
    out = D.recent_alerts(df).collect()
    assert [r["position"] for r in out] == list(range(1, 51))
    keys = [(-r["timestamp"].timestamp(), r["sensor_id"], r["alert_reason"]) for r in out]
    assert keys == sorted(keys)
    few = D.recent_alerts(df.limit(3)).collect()
    assert [r["position"] for r in few] == [1, 2, 3]


def test_sensor_series_averages_ignore_nulls(spark):
    rows = [(7, T0, 20.0, None, 500, I0), (7, T0, 22.0, None, None, I0), (7, T0 + dt.timedelta(seconds=1), None, 40.0, 600, I0), (8, T0, 1.0, 1.0, 1, I0)]
    df = spark.createDataFrame(rows, CURATED)
    out = [tuple(r) for r in D.sensor_series(df, 7).collect()]
    assert out == [(T0, None, 21.0, 500.0), (T0 + dt.timedelta(seconds=1), 40.0, None, 600.0)]
    all_sensors = D.sensor_series_per_sensor(df).filter("sensor_id = 7").drop("sensor_id")
    assert all_sensors.exceptAll(D.sensor_series(df, 7)).count() == 0


def test_sensor_ids_in_numeric_order(spark):
    ids = [10234, 7, None, 7, 70000, -3, 65536, 65535]
    df = spark.createDataFrame([(i, T0, 1.0, 1.0, 1, I0) for i in ids], CURATED)
    out = [tuple(r) for r in D.sensor_ids(df).orderBy("position").collect()]
    assert out == [(1, "-3"), (2, "7"), (3, "10234"), (4, "65535"), (5, "65536"), (6, "70000")]


def test_dense_positions_across_bands(spark):
    keys = list(range(0, 300000, 997))
    df = spark.createDataFrame([(k,) for k in reversed(keys)], "k int")
    got = [(r["k"], r["position"]) for r in dense_positions(df, "k", bits=10).orderBy("k").collect()]
    assert got == [(k, i + 1) for i, k in enumerate(keys)]
