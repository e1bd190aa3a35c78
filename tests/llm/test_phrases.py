import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from telemetra.llm import phrases as P


def plain_collocations(docs, top=2000, min_count=10, covered=50):
    """Count every phrase in plain dictionaries."""
    counts, words = defaultdict(Counter), Counter()
    for lang, text in docs:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    rows = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        longer = defaultdict(int)
        for p, a in candidates.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    longer[part] = max(longer[part], a)
        scored = []
        for p, a in candidates.items():
            if p in longer and 100 * longer[p] >= covered * a:
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(rows)


def texts(seed, size=120):
    rng = random.Random(seed)
    vocabulary = ["the", "The", "new", "york", "times", "été", "x\x1cy", "(a)", "b-c", *(f"w{k}" for k in range(30))]
    gaps = [" ", " ", " ", " ", "  ", "\t", ". ", ", ", "\n", "\r\n", "!"]
    docs = []
    for _ in range(size):
        words = rng.choices(vocabulary, weights=[9] * 9 + [1] * 30, k=rng.randrange(80))
        docs.append((rng.choice(["en", "en", "fr", None]), "".join(w + rng.choice(gaps) for w in words) + "new york times"))
    return docs + [("en", None), ("de", ""), (None, " .\t"), ("und", "new york " * 30)]


@pytest.mark.parametrize("seed,chunking", [(1, {}), (2, {"chunk_words": 50, "counted_words": 7, "shard_phrases": 200}), (3, {"top": 7, "min_count": 3})])
def test_phrases_equal_a_plain_count(spark, seed, chunking):
    docs = texts(seed)
    table = spark.createDataFrame([(lang, text, "x", 1) for lang, text in docs], "lang string, text string, word string, id int")
    plain = {name: value for name, value in chunking.items() if name in ("top", "min_count")}
    expected = plain_collocations(docs, **plain)
    assert len(expected) > 20
    assert sorted(map(tuple, P.collocations(table.repartition(3), **chunking).collect())) == expected


def test_no_phrases(spark):
    for rows in ([], [("en", None), (None, "one two")]):
        assert P.collocations(spark.createDataFrame(rows, "lang string, text string")).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 16, 21, 32])
def test_permutations_can_be_undone(bits):
    rng = np.random.default_rng(bits)
    first, rest = rng.integers(0, 1 << bits, 5000, dtype="u8"), rng.integers(0, 1 << 2 * bits, 5000, dtype="u8") if bits < 32 else rng.integers(0, 1 << 63, 5000, dtype="u8")
    there = P.permuted(first, rest, bits)
    assert int(there[0].max()).bit_length() <= bits and int(there[1].max()).bit_length() <= 2 * bits
    back = P.permuted(*there, bits, back=True)
    assert np.array_equal(back[0], first) and np.array_equal(back[1], rest)


def test_numbers_are_packed_without_loss():
    for values in ([0], [255, 0], [256, 1, 2], [2**64 - 1, 5]):
        values = np.array(values, "u8")
        assert P.unpacked(P.packed(values), len(values)).tolist() == values.tolist()


def test_scores_of_great_counts_are_exact(spark):
    a, left, right = 10**12 + 7, 10**12 + 11, 3 * 10**12 + 1
    row = spark.range(1).select(P._score(*map(P.F.lit, (a, left, right))).alias("score")).first()
    assert row.score == 1_000_000 * a * a // (left * right)


@pytest.mark.parametrize("bits", [4, 22, 32])
def test_equal_pairs_are_summed_at_any_width(bits):
    rng = np.random.default_rng(1)
    first, rest = rng.integers(0, 5, 3000, dtype="u8"), rng.integers(0, 40, 3000, dtype="u8")
    found = P.summed(first, rest, np.full(3000, 2, "u8"), bits)
    expected = Counter(zip(first.tolist(), rest.tolist()))
    assert list(zip(*map(np.ndarray.tolist, found))) == [(*pair, 2 * n) for pair, n in sorted(expected.items())]
