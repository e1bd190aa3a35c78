"""Hourly forecasts against what was measured later, and against a plain mean."""

import datetime as dt
from collections import defaultdict
from statistics import fmean

import pytest

from telemetra.operators.measures import valid_values
from telemetra.plans.forecast import CUTOFF, level_forecast, level_forecast_job
from telemetra.plans.series import dedup_readings_job
from tests.conftest import data_root


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_forecasts_halve_the_error_of_the_mean(spark, sf):
    root, before, after = data_root(sf), defaultdict(list), defaultdict(list)
    for row in valid_values(dedup_readings_job(spark, root)).toArrow().to_pylist():
        at, series = row["timestamp"].astimezone(dt.timezone.utc), (row["sensor_id"], row["measurement"])
        if at < CUTOFF:
            before[series].append(row["value"])
        elif at < CUTOFF + dt.timedelta(days=1):
            after[*series, at.replace(minute=0, second=0, microsecond=0, tzinfo=None)].append(row["value"])
    found = {(row.sensor_id, row.measurement, row.hour): row.predicted for row in level_forecast_job(spark, root).collect()}
    assert len(found) == 24 * len(before) and {key[:2] for key in found} == set(before)
    for measurement in ("temperature", "humidity", "co2"):
        hours = [(key, fmean(values)) for key, values in after.items() if key[1] == measurement and key in found]
        missed = fmean(abs(found[key] - actual) for key, actual in hours)
        assert missed <= 0.5 * fmean(abs(fmean(before[key[:2]]) - actual) for key, actual in hours)


def test_hours_without_values_follow_the_nearest_and_the_future_counts_nothing(spark):
    schema = "sensor_id int, timestamp timestamp, temperature double, humidity double, co2 int"
    rows = [(1, CUTOFF - dt.timedelta(hours=24 - hour), value, None, None) for hour, value in ((3, 10.0), (15, 20.0))]
    later = [(1, CUTOFF, 49.0, None, None), (2, CUTOFF, 49.0, None, None)]
    found = level_forecast(spark.createDataFrame(rows + later, schema)).orderBy("hour").collect()
    assert [row.hour for row in found] == [CUTOFF.replace(tzinfo=None) + dt.timedelta(hours=k) for k in range(24)]
    assert [round(row.predicted) for row in found] == [10] * 9 + [15] + [20] * 11 + [15] + [10] * 2
