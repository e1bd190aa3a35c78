"""Encoding random typed readings: parse the messages back and check every wire-format rule."""

import datetime as dt
import json
import math
import random
import re

import pytest

from telemetra.plans.readings import MESSAGE_MEMBERS, encode_readings

SCHEMA = ("partition int, offset bigint, sensor_id int, timestamp timestamp, temperature double, humidity double, "
          "co2 int, kafka_timestamp timestamp, dlq_reason string")
_TIME = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z")


def random_rows(seed, n=300):
    # Readings made up for the test, with NULLs and special doubles.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        def maybe(v):
            return None if rng.random() < 0.2 else v
        t = dt.datetime(2026, 8, 3) + dt.timedelta(microseconds=rng.randrange(0, 10**12))
        rows.append((0, i, maybe(rng.randrange(-5, 20000)), maybe(t), maybe(rng.choice([round(rng.uniform(-10, 50), 2), 21.0, float("nan"), float("inf"), 0.1 + 0.2])),
                     maybe(round(rng.uniform(0, 100), 2)), maybe(rng.randrange(350, 5000)), maybe(t + dt.timedelta(milliseconds=rng.randrange(0, 5000))),
                     maybe(rng.choice(["co2_out_of_range", "timestamp_invalid"]))))
    return rows


def wire_time(v):
    return v.strftime("%Y-%m-%dT%H:%M:%S.") + f"{v.microsecond // 1000:03d}Z"


@pytest.mark.parametrize("seed", [12, 13])
def test_random_readings_encode_by_the_wire_rules(spark, seed):
    rows = random_rows(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    encoded = {r["offset"]: r["value"] for r in encode_readings(df).collect()}
    for row in rows:
        values = dict(zip(["partition", "offset"] + MESSAGE_MEMBERS, row))
        text = encoded[values["offset"]]
        assert " " not in text.replace("_out_of_range", "").replace("timestamp_invalid", "")
        obj = json.loads(text)
        present = [m for m in MESSAGE_MEMBERS if values[m] is not None]
        assert list(obj) == present, text
        for m in present:
            v = values[m]
            if isinstance(v, dt.datetime):
                assert obj[m] == wire_time(v) and _TIME.fullmatch(obj[m])
            elif isinstance(v, float):
                if math.isnan(v):
                    assert obj[m] == "NaN"
                elif math.isinf(v):
                    assert obj[m] == ("Infinity" if v > 0 else "-Infinity")
                else:
                    assert obj[m] == v
                    literal = re.search(rf'"{m}":([^,}}]+)', text).group(1)
                    assert "." in literal and float(literal) == v and literal == repr(v)
            else:
                assert obj[m] == v
