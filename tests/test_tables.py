"""Stored tables: checked appends, sliced backfill, and per-sensor laws of the dashboard."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from telemetra.plans import dashboard as D
from telemetra.plans import legacy as L
from telemetra.plans import series as S
from telemetra.plans.store import CURATED_TABLE, LEGACY_RAW_SCHEMA, read_table
from telemetra.session import new_run_dir
from tests.conftest import data_root

NEW = "Sensor_id int, TimeStamp timestamp_ntz, Temperature double, Humidity double, Co2 int"
T0 = dt.datetime(2026, 8, 3, 10)


def test_append_converts_and_keeps_existing_rows(spark):
    run = new_run_dir(spark, "append-test")
    table = L.copy_table(spark, data_root("sf0.001"), "legacy_readings", f"{run}/t")
    before = spark.read.parquet(table).count()
    rows = spark.createDataFrame([(7, T0, 21.455, -3.335, 500), (8, T0, None, None, None)], NEW)
    assert L.append_checked(rows, table, LEGACY_RAW_SCHEMA, f"{run}/s") == 2
    after = spark.read.schema(LEGACY_RAW_SCHEMA).parquet(table)
    assert after.count() == before + 2
    added = after.filter(F.col("TimeStamp") == F.lit(T0)).filter("Sensor_id = 7").first()
    assert (added["Temperature"], added["Humidity"]) == (Decimal("21.46"), Decimal("-3.34"))


@pytest.mark.parametrize("bad", [(7, T0, 1e7, 50.0, 500), (7, T0, float("nan"), 50.0, 500)])
def test_append_with_a_misfit_appends_nothing(spark, bad):
    run = new_run_dir(spark, "append-reject")
    table = L.copy_table(spark, data_root("sf0.001"), "legacy_readings", f"{run}/t")
    before = spark.read.parquet(table).count()
    rows = spark.createDataFrame([(1, T0, 20.0, 50.0, 500), bad], NEW)
    with pytest.raises(L.AppendRejected):
        L.append_checked(rows, table, LEGACY_RAW_SCHEMA, f"{run}/s")
    assert spark.read.parquet(table).count() == before


@pytest.mark.parametrize("days", [1, 5])
def test_backfill_in_slices_equals_one_pass(spark, days):
    root = data_root("sf0.001")
    typed = S._typed(spark, root)
    sliced = S.curate_in_slices(typed, new_run_dir(spark, "backfill-test"), slice_days=days)
    whole = S.curate_readings_job(spark, root)
    assert sliced.exceptAll(whole).count() == 0 and whole.exceptAll(sliced).count() == 0


def test_latest_per_sensor_equals_single_sensor_query(spark):
    curated = read_table(spark, data_root("odd"), CURATED_TABLE)
    per = {r["sensor_id"]: tuple(r) for r in D.latest_reading_per_sensor(curated).collect()}
    for sensor in list(per)[:5]:
        one = D.latest_reading(curated, sensor).collect()
        assert [tuple(r) for r in one] == [per[sensor]]
