"""Curation: calm and jumping pairs, fill and jump edges, NULL groups, and a brute-force comparison."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from telemetra.operators import curation as C

SCHEMA = "sensor_id int, timestamp timestamp, temperature double, humidity double, co2 int, seq long"
T0 = dt.datetime(2026, 1, 30, 21, 0, 0)
CLOCK = dt.datetime(2026, 9, 1)


def curate(spark, rows, segment="hour", state=None):
    df = spark.createDataFrame(rows, SCHEMA)
    out, new_state = C.curate_readings(df, ["seq"], clock=CLOCK, segment=segment, state=state)
    return out, new_state


def by_time(df):
    return [r.asDict() for r in df.orderBy("sensor_id", "timestamp").collect()]


def test_calm_pair(spark):
    rows = [(1, T0, 21.0, 40.0, 1233, 1), (1, T0 + dt.timedelta(milliseconds=10), 21.1, 39.9, 1250, 2)]
    first, second = by_time(curate(spark, rows)[0])
    assert (first["temp_delta"], first["anomaly"]) == (None, None)
    assert (second["temp_delta"], second["humid_delta"], second["co2_delta"]) == (0.1, 0.1, 17)
    assert second["anomaly"] is False and second["ingest_ts"] == CLOCK


def test_jumping_pair(spark):
    rows = [(1, T0, 21.0, 40.0, 1233, 1), (1, T0 + dt.timedelta(milliseconds=10), 28.0, 60.0, 2000, 2)]
    second = by_time(curate(spark, rows)[0])[1]
    assert (second["temp_delta"], second["humid_delta"], second["co2_delta"]) == (7.0, 20.0, 767)
    assert all(second[f] for f in ["temp_anomaly", "humid_anomaly", "co2_anomaly", "anomaly"])


def test_fill_before_deltas(spark):
    temps = [None, 20.0, None, 24.0]
    rows = [(1, T0 + dt.timedelta(seconds=i), t, 50.0, 500, i) for i, t in enumerate(temps)]
    out = by_time(curate(spark, rows)[0])
    assert [r["temperature"] for r in out] == [None, 20.0, 20.0, 24.0]
    assert [r["temp_delta"] for r in out] == [None, None, 0.0, 4.0]


def test_jump_edges_are_not_jumps(spark):
    rows = [(1, T0, 20.0, 50.0, 500, 1), (1, T0 + dt.timedelta(seconds=1), 23.0, 54.0, 600, 2),
            (1, T0 + dt.timedelta(seconds=2), 26.004, 58.0, 700, 3)]
    out = by_time(curate(spark, rows)[0])
    assert [(r["temp_anomaly"], r["humid_anomaly"], r["co2_anomaly"]) for r in out[1:]] == [(False, False, False)] * 2


def test_three_valued_anomaly(spark):
    rows = [(1, T0, 20.0, None, 500, 1), (1, T0 + dt.timedelta(seconds=1), 20.5, 50.0, 900, 2),
            (1, T0 + dt.timedelta(seconds=2), 21.0, 51.0, 950, 3)]
    out = by_time(curate(spark, rows)[0])
    assert [r["anomaly"] for r in out] == [None, True, False]
    rows2 = [(2, T0, 20.0, None, 500, 1), (2, T0 + dt.timedelta(seconds=1), 20.5, 50.0, 520, 2)]
    assert by_time(curate(spark, rows2)[0])[1]["anomaly"] is None


def test_sensors_never_share_values(spark):
    rows = [(1, T0, 20.0, 50.0, 500, 1), (2, T0 + dt.timedelta(seconds=1), None, 50.0, 500, 2),
            (1, T0 + dt.timedelta(seconds=2), 30.0, 50.0, 500, 3), (2, T0 + dt.timedelta(seconds=3), 10.0, 50.0, 500, 4)]
    out = {(r["sensor_id"], r["timestamp"]): r for r in by_time(curate(spark, rows)[0])}
    assert out[(2, T0 + dt.timedelta(seconds=1))]["temperature"] is None
    assert out[(2, T0 + dt.timedelta(seconds=3))]["temp_delta"] is None
    assert out[(1, T0 + dt.timedelta(seconds=2))]["temp_delta"] == 10.0


def test_duplicates_keep_the_first_by_order(spark):
    rows = [(1, T0, 25.0, 50.0, 500, 7), (1, T0, 21.0, 45.0, 400, 3), (1, T0, 22.0, 46.0, 410, 5)]
    out = by_time(curate(spark, rows)[0])
    assert len(out) == 1 and out[0]["temperature"] == 21.0


def test_null_keys_form_their_own_groups(spark):
    rows = [(None, T0, 20.0, 50.0, 500, 1), (None, T0, 21.0, 50.0, 500, 2), (1, None, 22.0, None, 500, 3),
            (1, None, 23.0, 50.0, 500, 4), (1, T0, None, None, 520, 5)]
    out = C.dedup_readings(spark.createDataFrame(rows, SCHEMA), ["seq"])
    assert out.count() == 3
    curated = by_time(curate(spark, rows)[0])
    first_of_1 = [r for r in curated if r["sensor_id"] == 1]
    assert first_of_1[0]["timestamp"] is None and first_of_1[1]["temperature"] == 22.0 and first_of_1[1]["temp_delta"] == 0.0


def brute_force(rows):
    """Plain-Python curation of (sensor, time, t, h, c, seq) rows, for comparison."""
    best = {}
    for r in rows:
        k = (r[0], r[1])
        if k not in best or r[5] < best[k][5]:
            best[k] = r
    out = {}
    by_sensor = {}
    for r in best.values():
        by_sensor.setdefault(r[0], []).append(r)
    for s, rs in by_sensor.items():
        rs.sort(key=lambda r: (r[1] is not None, r[1] or dt.datetime.min))
        last = [None, None, None]
        prev = None
        for r in rs:
            vals = list(r[2:5])
            for i in range(3):
                if vals[i] is None:
                    vals[i] = last[i]
                else:
                    last[i] = vals[i]
            deltas = [None, None, None]
            if prev is not None:
                for i in range(3):
                    if vals[i] is not None and prev[i] is not None:
                        d = abs(vals[i] - prev[i])
                        deltas[i] = d if i == 2 else round(d + 0.0, 2)
            out[(s, r[1])] = (vals, deltas)
            prev = vals
    return out


@pytest.mark.parametrize("segment", ["minute", "hour", "year"])
def test_segmented_curation_matches_brute_force(spark, segment):
    rng = random.Random(11)
    rows = []
    for seq in range(600):
        sensor = rng.choice([1, 1, 1, 2, 3, None])
        t = None if rng.random() < 0.02 else T0 + dt.timedelta(seconds=rng.randrange(0, 4 * 3600, 7))
        def maybe(v):
            return None if rng.random() < 0.2 else v
        rows.append((sensor, t, maybe(round(rng.uniform(10, 30), 2)), maybe(round(rng.uniform(30, 70), 2)), maybe(rng.randrange(400, 2000)), seq))
    expected = brute_force(rows)
    got = curate(spark, rows, segment=segment)[0].collect()
    assert len(got) == len(expected)
    for r in got:
        vals, deltas = expected[(r["sensor_id"], r["timestamp"])]
        assert [r["temperature"], r["humidity"], r["co2"]] == vals
        for g, e in zip([r["temp_delta"], r["humid_delta"], r["co2_delta"]], deltas):
            assert (g is None and e is None) or abs(g - e) < 1e-9


def test_result_ignores_input_order_and_fill_is_idempotent(spark):
    rng = random.Random(5)
    rows = [(rng.choice([1, 2]), T0 + dt.timedelta(seconds=i), None if i % 3 else float(i), 50.0, None if i % 4 else i, i) for i in range(80)]
    a = curate(spark, rows)[0]
    b = curate(spark, list(reversed(rows)))[0]
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    once = C.forward_fill(spark.createDataFrame([r[:5] for r in rows], SCHEMA.rsplit(",", 1)[0]))
    twice = C.forward_fill(once)
    assert once.exceptAll(twice).count() == 0


def test_state_carries_values_into_the_next_batch(spark):
    rows = [(1, T0 + dt.timedelta(minutes=i), None if i in (3, 4) else 20.0 + i, 50.0, 500 + 10 * i, i) for i in range(8)]
    whole = curate(spark, rows)[0]
    first, state = curate(spark, rows[:4])
    second, _ = curate(spark, rows[4:], state=state)
    split = first.unionByName(second)
    assert whole.exceptAll(split).count() == 0 and split.exceptAll(whole).count() == 0
    after = C.state_after(first, None).collect()[0]
    assert (after["last_temperature"], after["last_co2"]) == (22.0, 530)


def test_without_state_each_batch_starts_fresh(spark):
    rows = [(1, T0, 20.0, 50.0, 500, 1), (1, T0 + dt.timedelta(minutes=1), 30.0, 50.0, 500, 2)]
    a = curate(spark, rows[:1])[0].first()
    b = curate(spark, rows[1:])[0].first()
    assert a["temp_delta"] is None and b["temp_delta"] is None


def test_ingest_time_defaults_to_one_value_per_run(spark):
    rows = [(i, T0, 20.0, 50.0, 500, i) for i in range(20)]
    out = C.curate_readings(spark.createDataFrame(rows, SCHEMA), ["seq"])[0]
    assert out.select(F.countDistinct("ingest_ts")).first()[0] == 1
    assert out.filter(F.col("ingest_ts").isNull()).count() == 0


def test_curation_without_broadcast_matches_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for seq in range(300):
        sensor = rng.choice([1, 2, None])
        t = None if rng.random() < 0.05 else T0 + dt.timedelta(seconds=rng.randrange(0, 3 * 3600, 11))
        rows.append((sensor, t, None if rng.random() < 0.3 else float(rng.randrange(10, 30)), 50.0, 500 + seq, seq))
    expected = brute_force(rows)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = curate(spark, rows, segment="minute")[0]
        assert "BroadcastHashJoin" not in out._jdf.queryExecution().executedPlan().toString()
        got = out.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert len(got) == len(expected)
    for r in got:
        vals, deltas = expected[(r["sensor_id"], r["timestamp"])]
        assert [r["temperature"], r["humidity"], r["co2"]] == vals
        assert r["temp_delta"] == deltas[0] or abs(r["temp_delta"] - deltas[0]) < 1e-9


def test_hot_sensor_is_spread_over_tasks(spark):
    # A third of the readings come from sensor 7, over 24 hours.
    rows = []
    for i in range(6000):
        sensor = 7 if i % 3 == 0 else 100 + i % 50
        rows.append((sensor, T0 + dt.timedelta(seconds=14 * i), 20.0 + i % 5, 50.0, 500 + i % 40, i))
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = curate(spark, rows)[0]
        sizes = {r["p"]: r["n"] for r in out.groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()}
        hot = out.filter("sensor_id = 7").select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old)
    assert sum(sizes.values()) == 6000
    assert hot >= 4
    assert max(sizes.values()) < 6000 / 3


def test_one_busy_sensor_is_spread_within_an_hour(spark):
    # Made-up readings of one sensor within one hour, and as many without a time.
    ids = spark.range(40_000).withColumnRenamed("id", "seq")
    hour = F.timestamp_seconds(F.lit(1_785_751_200) + F.col("seq") % 3600)
    readings = ids.select(
        F.lit(7).alias("sensor_id"), F.when(F.col("seq") % 2 == 0, hour).alias("timestamp"),
        F.lit(20.0).alias("temperature"), F.lit(50.0).alias("humidity"), F.col("seq").cast("int").alias("co2"), "seq",
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        kept = C.dedup_in_segments(readings, ["seq"])
        parts = kept.groupBy(F.spark_partition_id(), F.isnull("timestamp").alias("timeless")).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for timeless in (True, False):
        sizes = [row["count"] for row in parts if row.timeless == timeless]
        assert max(sizes) < 0.4 * sum(sizes)
    curated = C.curate_readings(readings, ["seq"])[0]
    assert curated.count() == 1801
    assert [row.co2 for row in curated.filter("timestamp is null").collect()] == [1]
