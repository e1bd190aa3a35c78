"""Coercion of random text against a plain-Python reading of the rules."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from telemetra.functions import coerce_double, coerce_int

_INT = re.compile(r"[+-]?[0-9]+")
_DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
_SPECIAL = re.compile(r"[+-]?(nan|infinity)", re.IGNORECASE)
_SPACE = " \t\n\r\x0b\x0c"


def expected_int(text):
    if text is None:
        return None
    t = text.strip(_SPACE)
    if not _INT.fullmatch(t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def expected_double(text):
    if text is None:
        return None
    t = text.strip(_SPACE)
    if _DEC.fullmatch(t) or _SPECIAL.fullmatch(t):
        return float(t)
    return None


def random_texts(seed, n=600):
    # Random text made up for the test from number-like and junk pieces.
    rng = random.Random(seed)
    pieces = ["", " ", "\t", "+", "-", "0", "7", "12", "3000000005", "2147483647", "2147483648", ".", "5", "e", "E",
              "e-3", "1e2", "NaN", "nan", "Infinity", "inf", "°C", "%", ",", "x", "sensor-", "00", "1.", ".5", "-0"]
    out = [None]
    for _ in range(n):
        out.append("".join(rng.choice(pieces) for _ in range(rng.randint(1, 4))))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_random_text_coerces_as_the_rules_say(spark, seed):
    texts = random_texts(seed)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    got = df.select("i", coerce_int(F.col("v")).alias("n"), coerce_double(F.col("v")).alias("d")).orderBy("i").collect()
    for row, text in zip(got, texts):
        assert row["n"] == expected_int(text), text
        want = expected_double(text)
        if want is None or row["d"] is None:
            assert row["d"] == want, text
        elif math.isnan(want):
            assert math.isnan(row["d"]), text
        else:
            assert row["d"] == want, text
