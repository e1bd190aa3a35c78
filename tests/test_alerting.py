"""Threshold alerts on hand-made readings: single and multiple rules, strict edges and NULLs."""

import pytest

from telemetra.operators import alerting as A

SCHEMA = "sensor_id int, temperature double, humidity double, co2 int"


def fired(spark, rows, schema=SCHEMA):
    out = A.threshold_alerts(spark.createDataFrame(rows, schema))
    return [r["alert_reason"] for r in out.collect()]


@pytest.mark.parametrize(
    "row,reasons",
    [
        ((1, 20.0, 50.0, 200), []),
        ((1, 300.0, 50.0, 200), ["temperature too high"]),
        ((1, 20.0, 80.0, 200), ["humidity too high"]),
        ((1, 20.0, 50.0, 3000), ["co2 level too high"]),
        ((1, 200.0, 80.0, 3200), ["temperature too high", "co2 level too high", "humidity too high"]),
        ((1, 17.0, 40.0, 1500), []),
        ((1, 26.0, 60.0, 1500), []),
        ((1, None, None, None), []),
        ((1, 16.9, 39.9, 400), ["temperature too low", "humidity too low"]),
        ((1, float("nan"), 50.0, 400), ["temperature too high"]),
    ],
)
def test_rules(spark, row, reasons):
    assert fired(spark, [row]) == reasons


def test_text_measurements_are_converted_inside_the_rules(spark):
    rows = [("1", "31.0", "90.0", "3500")]
    out = A.threshold_alerts(spark.createDataFrame(rows, "sensor_id string, temperature string, humidity string, co2 string"))
    got = out.collect()
    assert [r["alert_reason"] for r in got] == ["temperature too high", "co2 level too high", "humidity too high"]
    assert got[0]["temperature"] == "31.0"


def test_rules_array_has_five_ordered_elements(spark):
    df = A.alert_rules(spark.createDataFrame([(1, 30.0, 70.0, 2000), (2, 20.0, 50.0, 500)], SCHEMA))
    arrays = {r["sensor_id"]: r["alert_reasons"] for r in df.collect()}
    assert arrays[1] == ["temperature too high", None, "co2 level too high", None, "humidity too high"]
    assert arrays[2] == [None] * 5
    kept = A.alerting_readings(df).collect()
    assert [r["alert_reasons"] for r in kept] == [["temperature too high", "co2 level too high", "humidity too high"]]


def test_row_count_is_total_array_length(spark):
    rows = [(i, 10.0 + i, 30.0 + i * 3, 1000 + i * 100) for i in range(12)]
    with_rules = A.alerting_readings(A.alert_rules(spark.createDataFrame(rows, SCHEMA)))
    total = sum(len(r["alert_reasons"]) for r in with_rules.collect())
    assert A.alert_rows(with_rules).count() == total
