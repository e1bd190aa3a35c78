"""Monitoring reports over the topics and tables.

* dead-letter report: rejected raw messages per broker day and reason, with the
  day's message count, the data-quality view the dead-letter topic exists for;
* minute averages: per-sensor tumbling one-minute averages of curated readings,
  the values the older window table holds;
* alert counts: alerts per sensor, reason and hour, to spot noisy sensors and rules;
* connectivity gaps: silences between a sensor's consecutive stored readings
  longer than a limit, the problems the older alerts table records as
  ``connectivity``.

All are partial aggregations; their outputs are small summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.plans.readings import validate_messages
from telemetra.plans.store import ALERT_TABLE, CURATED_TABLE, RAW_TOPIC, read_table


def dead_letter_report(validated: DataFrame) -> DataFrame:
    """Per broker day (UTC) and reason: rejected messages, all messages that day, and the share."""
    day = F.to_date(F.col("kafka_timestamp"))
    per_reason = validated.groupBy(day.alias("day"), F.col("dlq_reason")).agg(F.count(F.lit(1)).alias("n"))
    with_total = per_reason.withColumn("messages", F.sum("n").over(Window.partitionBy("day")))
    rejected = with_total.filter(F.col("dlq_reason").isNotNull())
    return rejected.select(
        "day",
        "dlq_reason",
        F.col("n").alias("rejected"),
        "messages",
        (F.col("n") / F.col("messages")).alias("share"),
    )


def minute_averages(curated: DataFrame) -> DataFrame:
    """Per sensor and tumbling minute: mean temperature, humidity and CO2, and the reading count."""
    w = F.window(F.col("timestamp"), "1 minute")
    return curated.groupBy("sensor_id", w.alias("w")).agg(
        F.avg("temperature").alias("avg_temperature"),
        F.avg("humidity").alias("avg_humidity"),
        F.avg("co2").alias("avg_co2"),
        F.count(F.lit(1)).alias("readings"),
    ).select("sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "avg_temperature", "avg_humidity", "avg_co2", "readings")


def alert_counts(alerts: DataFrame) -> DataFrame:
    """Alerts per sensor, reason and hour."""
    hour = F.date_trunc("hour", F.col("timestamp")).cast("timestamp_ntz")
    return alerts.groupBy("sensor_id", "alert_reason", hour.alias("hour")).agg(F.count(F.lit(1)).alias("alerts"))


# A sensor silent for longer than this many seconds has a connectivity problem.
SILENCE_SECONDS = 3600


def connectivity_gaps(curated: DataFrame, min_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """Silences longer than ``min_seconds`` (1 or more) between a sensor's consecutive reading times.

    Time is cut into slices of ``min_seconds``, so no such silence lies within
    one. The first and last reading of every slice are all that is needed, and
    they are found before anything is exchanged. Returns ``sensor_id,
    gap_start, gap_end, gap_seconds``.
    """
    if min_seconds < 1:
        raise ValueError("min_seconds must be at least 1")
    micros = F.unix_micros(F.col("timestamp").cast("timestamp"))
    edges = (
        curated.filter(F.col("timestamp").isNotNull())
        .groupBy("sensor_id", F.floor(micros / F.lit(min_seconds * 1_000_000)).alias("slice"))
        .agg(F.min("timestamp").alias("gap_end"), F.max("timestamp").alias("last"))
    )
    before = F.lag("last").over(Window.partitionBy("sensor_id").orderBy("slice"))
    gaps = edges.select("sensor_id", before.alias("gap_start"), "gap_end")
    start, end = (F.unix_micros(F.col(c).cast("timestamp")) for c in ("gap_start", "gap_end"))
    return gaps.withColumn("gap_seconds", (end - start) / F.lit(1_000_000)).filter(F.col("gap_seconds") > min_seconds)


def connectivity_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return connectivity_gaps(read_table(spark, root, CURATED_TABLE))


def dead_letter_report_job(spark: SparkSession, root: str) -> DataFrame:
    return dead_letter_report(validate_messages(read_table(spark, root, RAW_TOPIC)))


def minute_averages_job(spark: SparkSession, root: str) -> DataFrame:
    return minute_averages(read_table(spark, root, CURATED_TABLE))


def alert_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return alert_counts(read_table(spark, root, ALERT_TABLE))
