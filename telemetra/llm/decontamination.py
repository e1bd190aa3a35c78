"""Benchmark passages in a corpus, found by spaced-seed hashing.

A mask lays a pattern of read and ignored places over consecutive words and
hashes the words it reads. A passage in which some words were replaced still
shares a hash with the benchmark wherever the replaced words fall on ignored
places. Around every shared hash the words themselves are then compared.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.barrier import computed_once
from telemetra.llm.common import read_corpus_table

#: 1: the word is read; 0: it is ignored. Together they find any 20 words of which 4 were replaced.
MASKS = ("1000101111", "1101100101", "11010111")
WINDOW_WORDS = 24
MIN_SIMILARITY = 0.8
#: Benchmark hashes sent to every executor at once, about 300 bytes each.
MAX_BROADCAST_HASHES = 500_000


def word_hashes(text: str = "text") -> Column:
    """A hash of every word; letters count as lower case, all but letters and digits separates words."""
    words = F.array_remove(F.split(F.lower(F.col(text).cast("string")), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _mask_keys(words: Column, place: Column) -> Column:
    """One hash per mask of the words that it reads from ``place`` (1-based) on; null past the end."""
    keys = []
    for mask in MASKS:
        read = [F.get(words, place + (k - 1)) for k, sign in enumerate(mask) if sign == "1"]
        keys.append(F.when(place + (len(mask) - 1) <= F.size(words), F.xxhash64(F.lit(mask), *read)))
    return F.array(*keys)


def _benchmark_hashes(benchmark: DataFrame) -> DataFrame:
    """Every masked hash of every item, with the window of words around it that must match.

    Equal windows of an item count once, so text that repeats within an item and
    within a document gives no hit for every pair of repeats.
    """
    items = computed_once(benchmark.select("item_id", word_hashes().alias("words")).distinct())
    placed = items.select("*", F.explode(F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)))).alias("at"))
    seeds = placed.select("*", F.explode(_mask_keys(F.col("words"), F.col("at"))).alias("key")).filter("key is not null")
    latest = F.greatest(F.size("words") - WINDOW_WORDS + 1, F.lit(1))
    start = F.least(F.greatest(F.col("at") - WINDOW_WORDS // 3, F.lit(1)), latest)
    return seeds.select(
        "item_id", "key", (start - F.col("at")).alias("shift"), F.slice("words", start, WINDOW_WORDS).alias("expected")
    ).distinct()


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Documents that hold passages of ``benchmark`` (``item_id``, ``text``).

    One row per document and item: ``doc_id``, ``item_id``, ``similarity`` (the
    best share of equal words over ``WINDOW_WORDS`` aligned words, or over the
    whole item if it is shorter) and ``word`` (where that window starts, from 1).
    Null texts, and items with fewer words than the shortest mask, match nothing.
    Items of fewer than 14 words are sure to be found only where no word was
    replaced: too few places are left for a mask to avoid the replaced word.

    Documents are never shuffled: the benchmark's hashes go to every executor, in
    blocks of a fixed size, each block against all documents.
    """
    size = benchmark.select(F.sum(F.size(word_hashes()) * len(MASKS)).alias("n")).first().n or 0
    blocks = max(1, ceil(size / MAX_BROADCAST_HASHES))
    # Zeros on both sides stand for the words beyond a document's ends.
    margin = F.array_repeat(F.lit(0).cast("long"), WINDOW_WORDS)
    texts = docs.filter("text is not null").select(F.col("doc_id").cast("long"), word_hashes().alias("words"))
    texts = texts.select("doc_id", F.concat(margin, "words", margin).alias("words"))
    # The outer form keeps the splitting of texts from being repeated in a filter.
    last = F.greatest(F.size("words") - WINDOW_WORDS, F.lit(WINDOW_WORDS + 1))
    places = texts.select("*", F.explode_outer(F.sequence(F.lit(WINDOW_WORDS + 1), last)).alias("place"))
    keys = places.select("*", F.explode_outer(_mask_keys(F.col("words"), F.col("place"))).alias("key"))
    found = None
    for block in range(blocks):
        part = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        # Only these few words leave the join; comparing them there would copy whole documents for every place.
        hits = keys.join(F.broadcast(_benchmark_hashes(part)), "key").select(
            "doc_id",
            "item_id",
            "expected",
            (F.col("place") + F.col("shift")).alias("start"),
            F.slice("words", F.greatest(F.col("place") + F.col("shift"), F.lit(1)), F.size("expected")).alias("actual"),
        )
        equal = F.size(F.filter(F.zip_with("expected", "actual", lambda a, b: a == b), lambda same: same))
        best = (
            computed_once(hits)
            .select("doc_id", "item_id", (F.col("start") - WINDOW_WORDS).alias("word"), (equal / F.size("expected")).alias("similarity"))
            .filter(F.col("similarity") >= min_similarity)
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("similarity", -F.col("word"))).alias("best"))
            .select("doc_id", "item_id", "best.similarity", (-F.col("best.col2")).alias("word"))
        )
        found = best if found is None else found.union(best)
    return found


def benchmark_overlaps_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents that hold passages of the stored benchmark."""
    return benchmark_overlaps(read_corpus_table(spark, root, "documents"), read_corpus_table(spark, root, "benchmark"))
