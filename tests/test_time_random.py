"""Event-time parsing of random text against a plain-Python reading of the rules."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from telemetra.functions import parse_iso_time, parse_time_formats

_ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?")
_LOCAL = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?")


def _instant(m, zone):
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    frac = m.group(7)
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    try:
        local = dt.datetime(y, mo, d, h, mi, s, micros)
    except ValueError:
        return None
    offset = dt.timedelta(0)
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        hours, minutes = int(zone[1:3]), int(zone[4:6])
        if hours > 18 or minutes > 59:
            return None
        offset = sign * dt.timedelta(hours=hours, minutes=minutes)
    return local - offset


def expected_iso(text):
    m = _ISO.fullmatch(text) if text is not None else None
    return _instant(m, m.group(8)) if m else None


def expected_local(text):
    m = _LOCAL.fullmatch(text) if text is not None else None
    return _instant(m, None) if m else None


def random_times(seed, n=500):
    # Event-time text made up for the test, valid and invalid.
    rng = random.Random(seed)
    out = [None, ""]
    for _ in range(n):
        date = f"{rng.choice([2024, 2026])}-{rng.randint(0, 13):02d}-{rng.randint(0, 32):02d}"
        clock = f"{rng.randint(0, 25):02d}:{rng.randint(0, 60):02d}:{rng.randint(0, 60):02d}"
        sep = rng.choice(["T", "T", "T", " "])
        frac = rng.choice(["", "", "." + "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 8)))])
        zone = rng.choice(["", "", "Z", "+02:00", "-05:30", "+0200", "z", " "])
        text = date + sep + clock + frac + zone
        if rng.random() < 0.05:
            text = date
        out.append(text)
    return out


@pytest.mark.parametrize("seed", [4, 5])
def test_random_times_parse_as_the_rules_say(spark, seed):
    texts = random_times(seed)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    got = df.select(
        "i",
        F.unix_micros(parse_iso_time(F.col("v"))).alias("iso"),
        F.unix_micros(parse_time_formats(F.col("v"))).alias("local"),
    ).orderBy("i").collect()
    epoch = dt.datetime(1970, 1, 1)

    def micros(v):
        return None if v is None else (v - epoch) // dt.timedelta(microseconds=1)

    for row, text in zip(got, texts):
        assert row["iso"] == micros(expected_iso(text)), text
        assert row["local"] == micros(expected_local(text)), text
