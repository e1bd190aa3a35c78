"""Validation on hand-made readings: known cases, range edges and malformed input."""

import pytest

from telemetra.operators import validation as V
from telemetra.plans.readings import validate_messages

T0 = "2026-01-30T21:00:00"
TEXT = "sensor_id string, timestamp string, temperature string, humidity string, co2 string"


def reasons(spark, rows, schema=TEXT):
    df = spark.createDataFrame(rows, schema)
    return [r["dlq_reason"] for r in V.validate(df).collect()]


# Readings made up for the test: known cases, range edges and malformed values.
@pytest.mark.parametrize(
    "row,reason",
    [
        (("1", "2026-03-06T18:10:20.520382", "21.0", "50.0", "500"), None),
        (("88", "2026-03-06T18:32:17.692773", "18.58", "50.52", "481"), None),
        ((None, T0, "21.0", "50.0", "500"), "sensor_id_invalid"),
        (("1", None, "21.0", "50.0", "500"), "timestamp_invalid"),
        ((None, None, "21.0", "50.0", "500"), "sensor_id_invalid"),
        (("1", T0, None, None, None), None),
        (("a", T0, "21.0", "40.0", "1233"), "sensor_id_invalid"),
        (("1", "2026-01-30", "21.0", "40.0", "1233"), "timestamp_invalid"),
        (("1", "2", "21.0", "40.0", "1233"), "timestamp_invalid"),
        (("1", T0 + ".000000", "21.0", "40.0", "1233"), None),
        (("1", T0 + ".00", "21312", "40.0", "1233"), "temperature_out_of_range"),
        (("1", "2026-03-06T18:32:17.692773", "25", "40.0", "1233"), None),
        (("1", T0 + ".00", "125", "40.0", "1233"), "temperature_out_of_range"),
        (("1", T0 + ".00", "25", "500000.0", "-10"), "humidity_out_of_range"),
        (("n", T0 + ".692773", "21.0", "50.0", "500"), "sensor_id_invalid"),
        # Range edges are valid; one step outside is not.
        (("1", T0, "-10", "0", "350"), None),
        (("1", T0, "50", "100", "5000"), None),
        (("1", T0, "21", "50", "349"), "co2_out_of_range"),
        (("1", T0, "21", "50", "5001"), "co2_out_of_range"),
        # Unconvertible measurements are NULL and pass; NaN fails.
        (("1", T0, "n/a", "50", "645.7"), None),
        (("1", T0, "NaN", "50", "500"), "temperature_out_of_range"),
        (("1", T0, "21", "Infinity", "500"), "humidity_out_of_range"),
        ((" 7 ", T0, "21", "50", "500"), None),
    ],
)
def test_first_failed_check(spark, row, reason):
    assert reasons(spark, [row]) == [reason]


def test_column_order_kept_and_reason_last(spark):
    df = spark.createDataFrame([("x", "1", T0, "21.0", "50.0", "500")], "extra string, " + TEXT)
    out = V.validate(df)
    assert out.columns == ["extra", "sensor_id", "timestamp", "temperature", "humidity", "co2", "dlq_reason"]


def test_missing_columns_are_completed(spark):
    misspelt = spark.createDataFrame([("1", T0, "21.0", "50.0", "500")], "Sensor_ID string, timestamp string, temperature string, humidity string, co2 string")
    assert [r["dlq_reason"] for r in V.validate(misspelt).collect()] == ["sensor_id_invalid"]
    unrelated = spark.createDataFrame([(1, 2, 3, 4)], "a int, b int, c int, d int")
    out = V.validate(unrelated)
    assert out.columns[:4] == ["a", "b", "c", "d"] and out.first()["dlq_reason"] == "sensor_id_invalid"


def test_typed_timestamps_pass_through(spark):
    import datetime as dt

    df = spark.createDataFrame([(1, dt.datetime(2026, 1, 30, 21), 21.0, 50.0, 500)], "sensor_id int, timestamp timestamp, temperature double, humidity double, co2 int")
    assert V.validate(df).first()["dlq_reason"] is None


def raw_messages(spark, payloads):
    import datetime as dt

    rows = [(i, 0, "sensor_raw", None, None if p is None else p.encode("utf-8"), dt.datetime(2026, 8, 3, 10, 0, i)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "offset bigint, partition int, topic string, key binary, value binary, timestamp timestamp")


def test_malformed_messages_are_dead_letters(spark):
    # Payloads made up for the test: truncated, empty, plain text, an array, a byte-order mark, NULL.
    payloads = ['{"sensor_id": 1, "timestamp": "2026-08-03T10', "", "OK", '[{"sensor_id": 1}]',
                '﻿{"sensor_id": 1, "timestamp": "2026-08-03T10:00:00"}', None,
                '{"sensor_id": 1, "timestamp": "2026-08-03T10:00:00"} trailing',
                '{"Sensor_ID": 1, "timestamp": "2026-08-03T10:00:00"}',
                '{"timestamp": "2026-08-03T10:00:00", "sensor_id": "12", "co2": 645.7, "fw": "2.2.0"}']
    out = validate_messages(raw_messages(spark, payloads)).orderBy("offset").collect()
    assert [r["dlq_reason"] for r in out] == ["sensor_id_invalid"] * 8 + [None]
    assert out[-1]["sensor_id"] == 12 and out[-1]["co2"] is None


def test_split_is_disjoint_and_complete(spark):
    rows = [("1", T0, "21", "50", "500"), (None, T0, "21", "50", "500"), ("2", T0, "99", "50", "500"), ("2", T0, "21", "50", None)]
    validated = V.validate(spark.createDataFrame(rows, TEXT))
    rejected, valid = V.split(validated)
    assert rejected.count() + valid.count() == len(rows)
    assert rejected.filter("dlq_reason IS NULL").count() == 0 and valid.filter("dlq_reason IS NOT NULL").count() == 0
