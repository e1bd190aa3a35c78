"""How long readings take to arrive and to be processed, and what is delivered again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.functions.timecols import utc_wall_clock
from telemetra.plans.store import CLEANED_TOPIC, read_table
from telemetra.sources.decode import typed_fields

PERCENTS = (50, 99)


def _millis(start: str, end: str) -> Column:
    """Whole milliseconds between two instants, rounded down."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return ((micros - F.pmod(micros, F.lit(1000))) / 1000).cast("long")


def delivery_report(messages: DataFrame) -> DataFrame:
    """Per UTC hour of broker time: messages, redeliveries, and percentiles of two delays.

    A message is redelivered if an earlier one, by broker time, partition and
    offset, has the same bytes. All others give two delays: ``arrival``, from
    the event to the raw topic, and ``processing``, from there to this topic.
    Messages without a value are never redelivered, and have no delays.
    A percentile is the smallest delay that at least this share of the hour's
    delays do not exceed; NULL without any delay.
    """
    hour = F.date_trunc("hour", "envelope_ts").alias("hour")
    placed = messages.withColumnRenamed("timestamp", "envelope_ts")
    order = ["envelope_ts", "partition", "offset"]
    valued = placed.filter("value is not null").withColumn("content", F.sha2("value", 256))
    typed = typed_fields(valued, F.col("value").cast("string"), ["content", *order])
    first = typed.groupBy("content").agg(F.min(F.struct(*order, "timestamp", "kafka_timestamp")).alias("m")).select("m.*")
    delays = first.select(
        hour,
        F.inline(
            F.array(
                F.struct(F.lit("arrival").alias("delay"), _millis("timestamp", "kafka_timestamp").alias("ms")),
                F.struct(F.lit("processing").alias("delay"), _millis("kafka_timestamp", "envelope_ts").alias("ms")),
            )
        ),
    )
    # Counts per millisecond: an hour has few different delays, however many messages.
    counted = delays.groupBy("hour", "delay", "ms").agg(F.count("*").alias("n"))
    known = Window.partitionBy("hour", "delay")
    reached = F.sum("n").over(known.orderBy("ms"))
    ranked = counted.filter("ms is not null").select("*", reached.alias("reached"), F.sum("n").over(known).alias("all"))
    percentiles = ranked.groupBy("hour").agg(
        *(
            F.min(F.when((F.col("delay") == delay) & (F.col("reached") * 100 >= F.col("all") * p), F.col("ms"))).alias(f"{delay}_p{p}_ms")
            for delay in ("arrival", "processing")
            for p in PERCENTS
        )
    )
    originals = counted.filter("delay = 'arrival'").groupBy("hour").agg(F.sum("n").alias("originals"))
    report = placed.groupBy(hour).agg(F.count("*").alias("messages"), F.count("value").alias("valued")).join(originals, "hour", "left").join(percentiles, "hour", "left")
    return report.select(
        utc_wall_clock(F.col("hour")).alias("hour"),
        "messages",
        (F.col("valued") - F.coalesce("originals", F.lit(0))).alias("redelivered"),
        *percentiles.columns[1:],
    )


def delivery_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The delivery report of the validated topic."""
    return delivery_report(read_table(spark, root, CLEANED_TOPIC))
