"""Episodes, replayed dead letters and the rebuilt history on readings made up for the tests."""

import datetime as dt
import json
import random
from decimal import Decimal
from itertools import groupby

import pytest

from telemetra.plans.episodes import alert_episodes
from telemetra.plans.history import rebuild_history
from telemetra.plans.levels import level_anomalies
from telemetra.plans.replay import replay_and_publish, replay_dead_letters
from telemetra.plans.store import CURATED_SCHEMA, LEGACY_RAW_SCHEMA
from telemetra.sources.envelope import ENVELOPE_SCHEMA
from telemetra.sources.topics import TopicEndpoint, read_messages

UTC = dt.timezone.utc
START = dt.datetime(2026, 8, 3, 10, tzinfo=UTC)
READINGS = "sensor_id int, timestamp timestamp, temperature double, humidity double, co2 int, place int"


@pytest.mark.parametrize("segment", ["minute", "hour", "year"])
def test_episodes_equal_runs_of_the_whole_series(spark, segment):
    rng = random.Random(3)
    seconds = sorted(rng.sample(range(4 * 3600), 400))
    values = [rng.choice([27.5, 26.5, 30.0, 26.0, 20.0, None, float("nan")]) for _ in seconds]
    rows = [(1, START + dt.timedelta(seconds=s), v, None, None, 0) for s, v in zip(seconds, values)]
    again = [(1, rows[5][1], 99.0, None, None, 1), (None, START, 40.0, None, None, 0), (1, None, 40.0, None, None, 0)]
    found = alert_episodes(spark.createDataFrame(rows + again, READINGS), ["place"], segment=segment).collect()

    known = [(row[1].replace(tzinfo=None), row[2]) for row in rows if row[2] is not None and row[2] == row[2]]
    runs = [list(run) for _, run in groupby(known, key=lambda r: r[1] > 26)]
    expected = [
        (1, "temperature too high", run[0][0], run[-1][0], after[0][0] if after else None, len(run), max(v for _, v in run))
        for run, after in zip(runs, [*runs[1:], None])
        if run[0][1] > 26
    ]
    assert len(expected) > 20
    assert sorted(map(tuple, found), key=lambda row: row[2]) == expected


def test_readings_are_sorted_before_they_are_split_by_rule(spark):
    found = alert_episodes(spark.createDataFrame([(1, START, 30.0, None, None, 0)], READINGS), ["place"])
    steps = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    split = [k for k, step in enumerate(steps) if "Generate" in step]
    # A plan lists its last step first.
    assert len(split) == 1 and split[0] < min(k for k, step in enumerate(steps) if "Window" in step)


def test_a_value_on_the_limit_is_usual(spark):
    # Usual 20.0 and spread 0.1, so the limit lies at 20.6.
    values = [19.9, 19.9, 19.9, 20.0, 20.0, 20.0, 20.1, 20.1, 20.1, 20.6, 19.39]
    rows = [(1, START + dt.timedelta(days=k), v, None, 400, 0) for k, v in enumerate(values)]
    found = level_anomalies(spark.createDataFrame(rows, READINGS)).collect()
    assert [(row.measurement, row.value, row.usual, row.spread) for row in found] == [("temperature", 19.39, 20.0, 0.1)]
    assert level_anomalies(spark.createDataFrame(rows, READINGS), min_readings=12).count() == 0


# Payloads made up for the test: (text, sensor, event time recovered, reason before, reason after).
LETTERS = [
    ('{"Sensor_ID": 5, "timestamp": "2026-08-03T10:00:00Z"}', 5, START, "sensor_id_invalid", None),
    ('{"sensor_id": " 123.0 ", "timestamp": "2026-08-03 10:00:00"}', 123, START, "sensor_id_invalid", None),
    ('{"sensor_id": 7.00, "timestamp": "2026-08-03T10:00:00"}', 7, START, "sensor_id_invalid", None),
    ('{"sensor_id": 7.5, "timestamp": "2026-08-03T10:00:00"}', None, START, "sensor_id_invalid", "sensor_id_invalid"),
    ('{"sensor_id": null, "SENSOR_ID": 4, "timestamp": "2026-08-03"}', None, None, "sensor_id_invalid", "sensor_id_invalid"),
    ('{"SENSOR_ID": 4, "Sensor_id": 6, "Timestamp": 1785751200}', 4, START, "sensor_id_invalid", None),
    ('{"sensor_id": 1, "timestamp": 1785751200, "temperature": 99}', 1, START, "timestamp_invalid", "temperature_out_of_range"),
    ('{"sensor_id": 1, "timestamp": 17857512000}', 1, None, "timestamp_invalid", "timestamp_invalid"),
    ('{"sensor_id": 1, "timestamp": "2026-08-03T10:00:00", "co2": 9}', 1, START, "co2_out_of_range", "co2_out_of_range"),
    ("{'Sensor_ID': 5}", None, None, "sensor_id_invalid", "sensor_id_invalid"),
    ("", None, None, "sensor_id_invalid", "sensor_id_invalid"),
    (None, None, None, "sensor_id_invalid", "sensor_id_invalid"),
]
VALID = '{"sensor_id": 1, "timestamp": "2026-08-03T10:00:00Z", "temperature": 20}'


def letters(spark):
    texts = [text for text, *_ in LETTERS] + [VALID]
    rows = [
        {"offset": k, "partition": 0, "topic": "sensor_raw", "key": None, "value": text and text.encode(), "timestamp": START}
        for k, text in enumerate(texts)
    ]
    rows = [{**row, "value": b""} if texts[row["offset"]] == "" else row for row in rows]
    return spark.createDataFrame([[row[f.name] for f in ENVELOPE_SCHEMA] for row in rows], ENVELOPE_SCHEMA)


def test_dead_letters_are_repaired_in_form_only(spark):
    found = {row.offset: row for row in replay_dead_letters(letters(spark)).collect()}
    assert sorted(found) == list(range(len(LETTERS)))
    for k, (text, sensor, time, before, after) in enumerate(LETTERS):
        row = found[k]
        at = row.timestamp and row.timestamp.astimezone(UTC)
        assert (row.sensor_id, at, row.first_reason, row.dlq_reason) == (sensor, time, before, after), text


def test_replayed_letters_are_published_once(spark, tmp_path):
    outputs = [TopicEndpoint.files(f"{tmp_path}/{name}") for name in ("cleaned", "dead")]
    replayed = replay_and_publish(letters(spark), str(tmp_path), *outputs)
    cleaned, dead = ([json.loads(row.value) for row in read_messages(spark, output).collect()] for output in outputs)
    recovered = [letter for letter in LETTERS if letter[4] is None]
    assert sorted(message["sensor_id"] for message in cleaned) == sorted(letter[1] for letter in recovered)
    assert len(cleaned) + len(dead) == replayed.count() == len(LETTERS)
    assert all(message["dlq_reason"] for message in dead)


def test_rebuilding_a_rebuilt_history_changes_nothing(spark, tmp_path):
    at = [dt.datetime(2026, 8, 3, 10, minute) for minute in range(5)]
    blank = (None,) * 7
    curated = [
        (1, at[0], 20.0, 50.0, 500, *blank, at[4]),
        (1, at[0], 21.0, 50.0, 500, *blank, at[3]),  # stored earlier, so it stays
        (1, at[2], None, 50.0, 500, *blank, at[3]),
        (1, at[3], 99.0, 50.0, 500, *blank, at[3]),  # out of range
    ]
    warm, warmer = Decimal(25), Decimal(26)
    older = [(1, at[0], None, None, 400), (1, at[1], warm, None, 450), (1, at[1], warmer, None, None), (None, at[1], warm, None, None)]
    older = spark.createDataFrame(older, LEGACY_RAW_SCHEMA)
    once = rebuild_history(spark.createDataFrame(curated, CURATED_SCHEMA), older, f"{tmp_path}/once")
    rows = sorted(map(tuple, once.collect()), key=lambda row: row[1])
    assert [row[:8] for row in rows] == [
        (1, at[0], 21.0, 50.0, 500, None, None, None),
        (1, at[1], 26.0, 50.0, 500, 5.0, 0.0, 0),
        (1, at[2], 26.0, 50.0, 500, 0.0, 0.0, 0),
    ]
    assert [row[11] for row in rows] == [None, True, False]
    assert sorted(row.dlq_reason for row in spark.read.parquet(f"{tmp_path}/once/quarantine").collect()) == [
        "sensor_id_invalid",
        "temperature_out_of_range",
    ]
    twice = rebuild_history(once, older, f"{tmp_path}/twice")
    assert sorted(map(tuple, twice.collect()), key=lambda row: row[1]) == rows
