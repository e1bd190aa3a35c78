"""Percentiles from merged hourly sketches, against the ranks of all values."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from telemetra.plans.series import dedup_readings_job
from telemetra.plans.sketches import PERCENTS, hourly_sketches, level_sketches_job, percentiles
from tests.conftest import data_root


def assert_ranks(values, row):
    assert row.readings == len(values)
    for p in PERCENTS:
        found = row[f"p{p}"]
        assert sum(v < found for v in values) <= (p + 0.5) / 100 * len(values)
        assert sum(v <= found for v in values) >= (p - 0.5) / 100 * len(values)


@pytest.mark.parametrize("sf", ["sf0.001", "odd", "sf0.01"])
def test_daily_percentiles_of_stored_readings(spark, sf):
    root, values = data_root(sf), defaultdict(list)
    limits = {"temperature": (-10, 50), "humidity": (0, 100), "co2": (350, 5000)}
    for row in dedup_readings_job(spark, root).filter("sensor_id is not null and timestamp is not null").toArrow().to_pylist():
        for name, (low, high) in limits.items():
            if row[name] is not None and low <= row[name] <= high:
                values[row["sensor_id"], row["timestamp"].astimezone(dt.timezone.utc).date(), name].append(row[name])
    found = level_sketches_job(spark, root).collect()
    assert len(found) == len(values)
    for row in found:
        assert_ranks(values[row.sensor_id, row.day, row.measurement], row)


def test_many_values_keep_their_accuracy_in_little_space(spark):
    rng, start = random.Random(8), dt.datetime(2026, 8, 3, tzinfo=dt.timezone.utc)
    rows = [(1, start + dt.timedelta(milliseconds=100 * k), min(49.0, rng.expovariate(0.1) - 5)) for k in range(120_000)]
    readings = spark.createDataFrame(rows, "sensor_id int, timestamp timestamp, temperature double").selectExpr("*", "double(null) as humidity", "int(null) as co2")
    sketches = hourly_sketches(readings)
    assert max(len(row.sketch) for row in sketches.collect()) < 100_000
    assert_ranks([value for _, _, value in rows], percentiles(sketches, "sensor_id", "measurement").first())
