"""Connected components of a graph held in Spark tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``: long) with the smallest node it can reach.

    Each round takes the smallest label among a node's neighbours and then
    follows that label one step further, so labels travel twice as far each
    round. Rounds end when no label changes. Every round is written to shared
    storage, and no task ever holds all neighbours of a node.
    Returns ``node`` and ``component``; an empty input gives an empty result.
    """
    both = edges.select("a", "b").union(edges.select("b", "a"))
    links = stored(both.filter("a <> b").distinct(), "component-links")
    first = links.groupBy("a").agg(F.min("b").alias("b"))
    labels = stored(
        first.select(F.col("a").alias("node"), F.least("a", "b").alias("component"), F.lit(True).alias("changed")),
        "component-labels",
    )
    while labels.filter("changed").limit(1).count():
        known = labels.select("node", "component")
        heard = (
            links.join(known.select(F.col("node").alias("b"), "component"), "b")
            .groupBy("a")
            .agg(F.min("component").alias("heard"))
        )
        nearer = known.join(heard, F.col("node") == F.col("a")).select(
            "node", "component", F.least("component", "heard").alias("via")
        )
        further = known.select(F.col("node").alias("via"), F.col("component").alias("next"))
        labels = stored(
            nearer.join(further, "via").select(
                "node",
                F.least("via", "next").alias("component"),
                (F.least("via", "next") < F.col("component")).alias("changed"),
            ),
            "component-labels",
        )
    return labels.select("node", "component")
