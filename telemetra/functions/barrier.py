"""Evaluate a row's derived columns exactly once.

Catalyst pushes a filter below the projection that computes the columns it
tests, substituting their expressions. For cheap expressions that is a win;
for JSON decoding and regular-expression checks it means parsing each
message again inside the filter, once per referenced field. Passing the row
through a one-element ``inline`` generator computes the columns once, and a
filter on them stays above it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows and columns, each derived column computed once per row."""
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
