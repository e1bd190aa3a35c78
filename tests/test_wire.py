"""The wire format: encoding, lenient and typed decoding, and the round trip."""

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from telemetra.plans.readings import encode_readings, round_trip, validate_messages
from telemetra.sources.decode import decode_raw, decode_typed
from tests.test_validation import raw_messages


def test_encode_example_and_null_members(spark):
    payloads = ['{"sensor_id": 88, "timestamp": "2026-03-06T18:32:17.692773", "temperature": 18.58, "humidity": 50.52, "co2": 481}',
                '{"sensor_id": 5, "timestamp": "2026-03-06T18:32:17Z", "temperature": 21, "humidity": "n/a"}']
    msgs = raw_messages(spark, payloads)
    out = encode_readings(validate_messages(msgs)).orderBy("offset").collect()
    first = json.loads(out[0]["value"])
    assert list(first) == ["sensor_id", "timestamp", "temperature", "humidity", "co2", "kafka_timestamp"]
    assert out[0]["value"].startswith('{"sensor_id":88,"timestamp":"2026-03-06T18:32:17.692Z","temperature":18.58,"humidity":50.52,"co2":481,')
    assert out[1]["value"] == '{"sensor_id":5,"timestamp":"2026-03-06T18:32:17.000Z","temperature":21.0,"kafka_timestamp":"2026-08-03T10:00:01.000Z"}'


def test_dead_letters_keep_reason_and_special_doubles(spark):
    # Payloads made up for the test, one of them deliberately malformed.
    payloads = ["{oops", '{"sensor_id": 3, "timestamp": "2026-03-06T18:32:17", "temperature": "NaN"}']
    out = encode_readings(validate_messages(raw_messages(spark, payloads))).orderBy("offset").collect()
    assert out[0]["value"] == '{"kafka_timestamp":"2026-08-03T10:00:00.000Z","dlq_reason":"sensor_id_invalid"}'
    assert json.loads(out[1]["value"])["temperature"] == "NaN"


def test_decode_raw_keeps_text(spark):
    # Payloads made up for the test.
    payloads = ['{"sensor_id": 12.0, "timestamp": "a\\u00e9", "temperature": {"x": [1, 2]}, "co2": null}', "[1]", None]
    out = decode_raw(raw_messages(spark, payloads)).orderBy("offset").collect()
    assert (out[0]["sensor_id"], out[0]["timestamp"], out[0]["temperature"], out[0]["co2"]) == ("12.0", "aé", '{"x":[1,2]}', None)
    assert all(out[i][f] is None for i in (1, 2) for f in ["sensor_id", "timestamp", "temperature", "humidity", "co2"])


def test_decode_typed_fits_each_member_alone(spark):
    # Payloads made up for the test, with members that do not fit their types.
    payloads = ['{"sensor_id": 7, "timestamp": "2026-08-03T10:00:00.123Z", "temperature": "NaN", "humidity": 45, "co2": 645.7}',
                '{"sensor_id": 7.0, "timestamp": "2026-08-03T12:00:00+02:00", "temperature": "+INF", "humidity": "45", "co2": "645"}',
                '{"sensor_id": 3000000000, "temperature": "-Infinity", "co2": 645.0, "kafka_timestamp": "2026-08-03T10:00:00"}']
    out = decode_typed(raw_messages(spark, payloads)).orderBy("offset").collect()
    assert out[0]["sensor_id"] == 7 and math.isnan(out[0]["temperature"]) and out[0]["humidity"] == 45.0 and out[0]["co2"] is None
    assert out[0]["timestamp"] == dt.datetime(2026, 8, 3, 10, 0, 0, 123000)
    assert (out[1]["sensor_id"], out[1]["temperature"], out[1]["humidity"], out[1]["co2"]) == (None, None, None, None)
    assert out[1]["timestamp"] == dt.datetime(2026, 8, 3, 10)
    assert (out[2]["sensor_id"], out[2]["temperature"], out[2]["co2"]) == (None, -math.inf, None)
    assert out[2]["kafka_timestamp"] == dt.datetime(2026, 8, 3, 10)


def test_round_trip_truncates_to_milliseconds(spark):
    payloads = ['{"sensor_id": 1, "timestamp": "2026-08-03T10:00:00.123999", "temperature": 20.5}']
    valid = validate_messages(raw_messages(spark, payloads))
    back = round_trip(valid).first()
    assert back["timestamp"] == dt.datetime(2026, 8, 3, 10, 0, 0, 123000)
    assert (back["sensor_id"], back["temperature"], back["humidity"], back["co2"]) == (1, 20.5, None, None)
    assert valid.select(F.col("temperature")).first()[0] == back["temperature"]
