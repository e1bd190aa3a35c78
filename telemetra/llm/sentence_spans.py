"""Passages that repeat across a corpus, removed wherever they are not first.

Texts are cut after every sentence, and long sentences also after words chosen by
the words around them, so copies of a passage are cut alike wherever they stand.
Every short run of the pieces is hashed. A run that occurs more than once stays
where it occurs first, by document id and then by position; in all other places
the pieces it covers are removed.

Every repeated passage of more than 50 words holds a whole run, also if it begins
and ends inside sentences; some words at such an end may stay. One of whole
sentences goes completely from ``MIN_WORDS`` words on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from telemetra.llm.common import read_corpus_table, stored

MIN_WORDS = 20
#: So many words in a row have a cut. Three times this and MIN_WORDS - 2 are the words that surely hold a run: 51.
CUT_WORDS = 11
_WORD = re.compile(r"\S+\s*")
#: An odd number and its inverse modulo 2**64, for hashes of runs from running totals.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _over_windows(pick: np.ufunc, values: np.ndarray) -> np.ndarray:
    """The smallest or largest value of every ``CUT_WORDS`` values in a row."""
    width = 1
    while width < CUT_WORDS:
        step = min(width, CUT_WORDS - width)
        values = pick(values[:-step], values[step:])
        width += step
    return values


def _cut(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words, the cuts as numbers of words before them (0 first), and which cuts end a sentence."""
    words, lines = [], []
    for line in text.split("\n"):
        words += line.split()
        lines.append(len(words))
    hashes = np.fromiter(map(xxh64_intdigest, words), "u8", len(words))
    # Sentence ends come first in every window, then the word with the smallest hash; the text's own ends count as sentence ends.
    ends = np.zeros(len(words) + 1, bool)
    ends[1:] = [word[-1] in ".!?" for word in words]
    ends[[0, *lines]] = True
    rank = np.zeros(len(words) + 2 * CUT_WORDS - 1, "u8")
    rank[CUT_WORDS - 1 : CUT_WORDS + len(words)] = np.where(ends, 0, np.append(np.uint64(0), hashes | np.uint64(1)))
    # A place is cut if it comes first in any window that holds it.
    chosen = _over_windows(np.maximum, _over_windows(np.minimum, rank))
    cuts = np.flatnonzero(chosen == rank[CUT_WORDS - 1 : CUT_WORDS + len(words)])
    return hashes, cuts, ends[cuts]


def sentence_bounds(text: str) -> list[int]:
    """Where the pieces of a text begin, and its end. A piece keeps the white space after it."""
    ends = [0, *(match.end() for match in _WORD.finditer(text))]
    return [ends[cut] for cut in _cut(text)[1]]


def sentence_runs(text: str, min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows of hash, first piece and piece after the last: the shortest runs of at least ``min_words`` words
    from every piece on, and up to every end of a sentence. White space does not count.
    """
    hashes, cuts, ends = _cut(text)
    after = np.searchsorted(cuts, cuts + min_words)
    before = np.searchsorted(cuts, cuts[ends] - min_words, side="right") - 1
    first = np.append(np.flatnonzero(after < len(cuts)), before[before >= 0])
    last = np.append(after[after < len(cuts)], np.flatnonzero(ends)[before >= 0])
    first, last = np.divmod(np.unique(first * len(cuts) + last), len(cuts))
    power = np.full(len(hashes) + 1, _BASE, "u8")
    inverse = np.full(len(hashes) + 1, _INVERSE, "u8")
    power[0] = inverse[0] = 1
    totals = np.append(np.uint64(0), np.cumsum(hashes * np.cumprod(power)[:-1], dtype="u8"))
    keys = (totals[cuts[last]] - totals[cuts[first]]) * np.cumprod(inverse)[cuts[first]]
    return np.column_stack([keys.view("i8"), first, last])


def without_sentences(text: str, runs: list[tuple[int, int]]) -> tuple[str, int]:
    """The text without the pieces that ``runs`` (first, after the last) cover, and how many sentences lost words."""
    bounds = sentence_bounds(text)
    change = np.zeros(len(bounds), "int64")
    for first, last in runs:
        change[first] += 1
        change[last] -= 1
    covered = change.cumsum()[:-1] > 0
    kept = (text[a:b] for a, b, gone in zip(bounds, bounds[1:], covered, strict=False) if not gone)
    sentences = _cut(text)[2].cumsum()[:-1]
    return "".join(kept), len(np.unique(sentences[covered]))


def remove_repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, remaining ``text`` and ``removed_sentences`` of every document.

    Sentences that lost only some of their words count as removed, too.
    A null text stays null. Rows that share an id are told apart by their text;
    rows alike in both count as one document and are treated alike.
    """

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                found = [sentence_runs(text.as_py(), min_words) for text in part["text"]]
                owners = np.repeat(np.arange(len(found)), [len(runs) for runs in found])
                hashes, first, last = np.concatenate(found).T
                ids = part.select(["doc_id", "row"]).take(pa.array(owners))
                columns = [pa.array(hashes), pa.array(first.astype("i4")), pa.array(last.astype("i4"))]
                yield pa.RecordBatch.from_arrays([*ids.columns, *columns], names=["doc_id", "row", "hash", "first", "last"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for text, runs in zip(batch["text"], batch["runs"], strict=True):
                runs = [(run["first"], run["last"]) for run in runs.as_py() or ()]
                rest, n = without_sentences(text.as_py(), runs) if runs else (text.as_py(), 0)
                texts.append(rest)
                removed.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(texts, pa.string()), pa.array(removed, pa.int64())],
                names=["doc_id", "text", "removed_sentences"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts = texts.withColumn("row", F.xxhash64("doc_id", "text"))
    runs = stored(
        texts.filter("text is not null").mapInArrow(spans, "doc_id long, row long, hash long, first int, last int"),
        "sentence-runs",
    )
    place = F.struct("doc_id", "row", "first")
    counted = runs.groupBy("hash").agg(F.count("*").alias("times"), F.min(place).alias("origin"))
    # Written down, so that the join below deals both sides anew and can split a very common run.
    repeated = stored(counted.filter("times > 1").select("hash", "origin"), "repeated-runs")
    later = runs.join(repeated, "hash").filter(~place.eqNullSafe(F.col("origin")))
    by_text = later.groupBy(F.col("doc_id").alias("id"), F.col("row").alias("of")).agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    # By id and hash together: in a large corpus some texts of different documents share a hash.
    same = (F.col("row") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("id"))
    return texts.join(by_text, same, "left").select("doc_id", "text", "runs").mapInArrow(
        cut, "doc_id long, text string, removed_sentences long"
    )


def repeated_spans_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents without the passages that an earlier document already holds."""
    return remove_repeated_spans(read_corpus_table(spark, root, "documents"))
