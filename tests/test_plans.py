"""Physical plan checks: no Python in the hot path, and the shuffles each job is meant to have."""

import pytest

from telemetra.plans import alerts, dashboard, readings, series
from telemetra.plans.store import CURATED_TABLE, read_table
from tests.conftest import data_root


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    readings.validate_readings_job,
    readings.encode_messages_job,
    readings.wire_round_trip_job,
    alerts.threshold_alerts_job,
    alerts.recent_alerts_from_raw_job,
    series.curate_readings_job,
    series.curate_from_raw_job,
    dashboard.latest_reading_per_sensor_job,
    dashboard.sensor_ids_job,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plans(spark, job):
    plan = plan_of(job(spark, data_root("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_validation_and_alerts_do_not_shuffle(spark):
    from telemetra.operators import alerting, validation
    from telemetra.plans.readings import encode_readings, validate_messages
    from telemetra.sources.decode import decode_typed
    from telemetra.sources.envelope import read_topic_snapshot

    root = data_root("sf0.001")
    raw = read_topic_snapshot(spark, f"{root}/raw_messages.parquet")
    cleaned = read_topic_snapshot(spark, f"{root}/cleaned_messages.parquet")
    for df in (validate_messages(raw), encode_readings(validation.split_valid(validate_messages(raw))),
               alerting.threshold_alerts(decode_typed(cleaned))):
        assert "Exchange" not in plan_of(df)
    for job in (readings.validate_readings_job, readings.encode_messages_job, alerts.threshold_alerts_job):
        assert "Exchange" not in plan_of(job(spark, root))


def test_filters_and_columns_reach_the_scan(spark):
    plan = plan_of(dashboard.sensor_series(read_table(spark, data_root("sf0.001"), CURATED_TABLE), 7))
    assert "EqualTo(sensor_id,7)" in plan.split("PushedFilters: ")[1].split("ReadSchema")[0]
    assert "anomaly" not in plan.split("ReadSchema: ")[1].split("\n")[0]


def test_curation_shuffles_the_readings_once(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = series.curate_readings_job(spark, data_root("sf0.001"))
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # The readings are exchanged once by segment; the summary branch reuses that exchange.
    lines = plan.split("\n")
    assert sum("Exchange hashpartitioning(_seg_key" in ln and "ReusedExchange" not in ln for ln in lines) == 1
    assert "ReusedExchange" in plan
    # Deduplication is a window inside the segment partitions, not a sort-based aggregate.
    assert "SortAggregate" not in plan
