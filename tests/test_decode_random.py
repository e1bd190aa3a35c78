"""Lenient and typed decoding of random payloads against Python's json reading of the rules."""

import datetime as dt
import json
import math
import random

import pytest

from telemetra.sources.decode import decode_raw, decode_typed

FIELDS = ["sensor_id", "timestamp", "temperature", "humidity", "co2"]


def random_value(rng):
    return rng.choice([
        None, 7, -3, 3000000000, 12.0, 21.5, 645.7, "645", " 7 ", "n/a", "NaN", "Infinity", "-Infinity", "+INF",
        True, [1, 2], {"x": "y"}, "2026-08-03T10:00:00.123Z", "2026-08-03T10:00:00", "2026-08-03 10:00:00", "é\n",
    ])


def random_payloads(seed, n=400):
    # Payloads made up for the test: objects with random members, and some that are not objects.
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        if rng.random() < 0.08:
            out.append(rng.choice(["", "[1, 2]", "plain text", '{"sensor_id": 1', None, "5"]))
            continue
        obj = {}
        for name in FIELDS + ["kafka_timestamp", "note"]:
            if rng.random() < 0.8:
                obj[name] = random_value(rng)
        out.append(json.dumps(obj, ensure_ascii=rng.random() < 0.5))
    return out


def parse_object(text):
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def member_text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    return json.dumps(value, separators=(",", ":"))


def typed_int(value):
    if isinstance(value, int) and not isinstance(value, bool) and -(2**31) <= value < 2**31:
        return value
    return None


def typed_double(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, (int, float)):
        return float(value)
    if value in ("NaN", "Infinity", "-Infinity"):
        return float(value.replace("Infinity", "inf"))
    return None


def typed_time(value):
    if not isinstance(value, str) or "T" not in value:
        return None
    text = value[:-1] + "+00:00" if value.endswith("Z") else value
    try:
        parsed = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if parsed.tzinfo is not None:
        parsed = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return parsed


def messages(spark, payloads):
    rows = [(i, 0, "t", None, None if p is None else p.encode(), dt.datetime(2026, 8, 3)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "offset bigint, partition int, topic string, key binary, value binary, timestamp timestamp")


def same_double(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(b):
        return math.isnan(a)
    return a == b


@pytest.mark.parametrize("seed", [8, 9])
def test_random_payloads_decode_as_the_rules_say(spark, seed):
    payloads = random_payloads(seed)
    df = messages(spark, payloads)
    raw = {r["offset"]: r for r in decode_raw(df).collect()}
    typed = {r["offset"]: r for r in decode_typed(df).collect()}
    for i, text in enumerate(payloads):
        obj = parse_object(text)
        for name in FIELDS:
            want = member_text(obj.get(name)) if obj is not None else None
            assert raw[i][name] == want, (text, name)
        o = obj or {}
        assert typed[i]["sensor_id"] == typed_int(o.get("sensor_id")), text
        assert typed[i]["co2"] == typed_int(o.get("co2")), text
        assert same_double(typed[i]["temperature"], typed_double(o.get("temperature"))), text
        assert same_double(typed[i]["humidity"], typed_double(o.get("humidity"))), text
        assert typed[i]["timestamp"] == typed_time(o.get("timestamp")), text
        assert typed[i]["kafka_timestamp"] == typed_time(o.get("kafka_timestamp")), text
