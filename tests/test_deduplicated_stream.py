"""Streams that recognise readings from earlier micro-batches. All messages are made up for the tests."""

import datetime as dt
import json

import pytest

from telemetra.plans.delivery import delivery_report
from telemetra.plans.series import FIXED_CLOCK, curate_in_slices
from telemetra.session import new_run_dir
from telemetra.sources.decode import decode_typed_with_envelope
from telemetra.sources.envelope import ENVELOPE_SCHEMA
from telemetra.sources.topics import TopicEndpoint, read_messages
from telemetra.streaming import jobs as J
from telemetra.streaming.sinks import BatchTable

START = dt.datetime(2026, 8, 3, 10, tzinfo=dt.timezone.utc)


def envelopes(spark, payloads, first=0):
    rows = [
        {"offset": k, "partition": 0, "topic": "sensor_cleaned", "key": None, "value": value, "timestamp": START + dt.timedelta(minutes=k)}
        for k, value in enumerate(payloads, first)
    ]
    return spark.createDataFrame([[row[f.name] for f in ENVELOPE_SCHEMA] for row in rows], ENVELOPE_SCHEMA)


def reading(minute, temperature, **other):
    time = START + dt.timedelta(minutes=minute)
    return json.dumps({"sensor_id": 5, "timestamp": time.strftime("%Y-%m-%dT%H:%M:%S.000Z"), "temperature": temperature, **other}).encode()


class Topic:
    """A file topic to which messages are added one micro-batch at a time."""

    def __init__(self, spark, name):
        self.spark, self.run, self.sent = spark, new_run_dir(spark, name), 0
        self.endpoint = TopicEndpoint.files(f"{self.run}/cleaned")

    def send(self, *payloads):
        envelopes(self.spark, payloads, self.sent).coalesce(1).write.mode("append").parquet(self.endpoint.path)
        self.sent += len(payloads)


def test_copies_are_dropped_whenever_they_arrive(spark):
    topic = Topic(spark, "copies")
    output = TopicEndpoint.files(f"{topic.run}/out")
    first, late, nameless = reading(60, 20.0), reading(0, 21.0), b'{"temperature": 3.0}'
    for batch in ([first, nameless], [first, late, reading(60, 25.0)], [nameless, late, first, reading(61, 20.0)]):
        topic.send(*batch)
        # Every job starts anew from the checkpoint of the one before.
        J.deduplication_job(spark, topic.endpoint, output, f"{topic.run}/ck").wait()
    values = [(row.offset, bytes(row.value)) for row in read_messages(spark, output).orderBy("offset").collect()]
    assert values == [(0, first), (1, nameless), (3, late), (8, reading(61, 20.0))]


def test_late_readings_are_not_compared_with_newer_ones(spark):
    topic = Topic(spark, "late")
    for batch in ([reading(10, 20.0)], [reading(0, 30.0), reading(10, 20.0)], [reading(11, 20.5)]):
        topic.send(*batch)
        J.curation_job(
            spark, topic.endpoint, f"{topic.run}/table", TopicEndpoint.files(f"{topic.run}/metrics"), f"{topic.run}/ck", carry_state=True, clock=FIXED_CLOCK
        ).wait()
    rows = BatchTable(f"{topic.run}/table").read(spark).orderBy("timestamp").collect()
    assert [(row.timestamp.minute, row.temperature, row.temp_delta, row.temp_anomaly) for row in rows] == [
        (0, 30.0, None, None), (10, 20.0, None, None), (11, 20.5, 0.5, False)
    ]


def test_a_busy_day_is_staged_in_many_files(spark):
    typed = decode_typed_with_envelope(envelopes(spark, [reading(k // 10, 20.0, co2=400 + k) for k in range(2000)])).repartition(8)
    folder = new_run_dir(spark, "busy-day")
    assert curate_in_slices(typed, folder).count() == 200
    assert len(spark.read.parquet(f"{folder}/readings/event_day=2026-08-03").inputFiles()) == 8


def test_messages_without_a_value_are_never_redelivered(spark):
    messages = envelopes(spark, [None, None, b"x", b"x", b""])
    copies = messages.union(messages.filter("value is null"))
    assert [(row.messages, row.redelivered) for row in delivery_report(copies).collect()] == [(7, 1)]
