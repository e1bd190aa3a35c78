"""Threshold alerts.

Each rule of the profile is evaluated independently on a reading; a reading
breaching several rules gives one alert row per rule, in rule order. A NULL
measurement fires nothing. There is no deduplication and no cooldown: every
breaching reading alerts. All steps are projections, a filter and an explode,
with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra.rules import ALERT_REASON_COLUMN, ALERT_REASONS_COLUMN, DEFAULT_PROFILE, Profile, Threshold


def _numeric(df: DataFrame, name: str, profile: Profile) -> Column:
    """The measurement as a number; text is converted inside the predicate only."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, T.NumericType):
        return c
    as_double = c.try_cast("double")
    if isinstance(profile.dtype(name), (T.IntegerType, T.LongType)):
        return as_double.try_cast("int")
    return as_double


def _fires(value: Column, rule: Threshold) -> Column:
    if rule.op == ">":
        return value > F.lit(rule.limit)
    if rule.op == "<":
        return value < F.lit(rule.limit)
    raise ValueError(f"unknown comparison {rule.op!r}")


def alert_rules(df: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Add ``alert_reasons``: one element per rule, the reason when it fires, else NULL."""
    elements = [
        F.when(_fires(_numeric(df, r.field, profile), r), F.lit(r.reason)).otherwise(F.lit(None).cast("string"))
        for r in profile.thresholds
    ]
    return df.withColumn(ALERT_REASONS_COLUMN, F.array(*elements))


def rule_value(rule: Threshold) -> Column:
    """A struct of ``alert_reason``, ``fires`` and ``excess``, or NULL if the rule's measurement is not there.

    ``excess`` is the value, negated for a lower limit, so that more is always worse.
    """
    value = F.col(rule.field).cast("double")
    excess = -value if rule.op == "<" else value
    row = F.struct(F.lit(rule.reason).alias(ALERT_REASON_COLUMN), _fires(value, rule).alias("fires"), excess.alias("excess"))
    return F.when(value.isNotNull() & ~F.isnan(value), row)


def alerting_readings(with_rules: DataFrame) -> DataFrame:
    """Keep only the fired reasons, and only readings with at least one."""
    compact = with_rules.withColumn(ALERT_REASONS_COLUMN, F.array_compact(ALERT_REASONS_COLUMN))
    return compact.filter(F.size(ALERT_REASONS_COLUMN) > 0)


def alert_rows(alerting: DataFrame) -> DataFrame:
    """One row per fired reason, every other column kept, the array dropped."""
    cols = [c for c in alerting.columns if c != ALERT_REASONS_COLUMN]
    return alerting.select(*cols, F.explode(ALERT_REASONS_COLUMN).alias(ALERT_REASON_COLUMN))


def threshold_alerts(readings: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Alert rows: one per (reading, fired rule), with ``alert_reason`` last."""
    return alert_rows(alerting_readings(alert_rules(readings, profile)))
