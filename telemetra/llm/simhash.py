"""Near-duplicate documents by SimHash fingerprints and bit-sliced distance counting.

A fingerprint has 64 bits, each the majority vote of a text's word shingles.
Fingerprints that differ in few bits agree on some bands of bits, so equal bands
bring candidates together. Candidates are then compared many at a time: bit k of
64 fingerprints lies in one machine word, and a small carry-save counter made of
such words counts 64 distances at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from telemetra.llm.common import read_corpus_table, stored
from telemetra.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_BITS = 64
_GAP = re.compile(rb"[ \t-\r]")
#: Fingerprints compared in one block, unless one bucket alone holds more.
_BLOCK = 1024
#: Buckets with more fingerprints than this are searched by probing instead.
_LARGEST_BUCKET = 1 << 15


def _word_blocks(text: bytes, size: int = 1 << 22) -> Iterator[list[bytes]]:
    """The words of a text, in blocks cut at white space, so long texts need little memory."""
    start = 0
    while len(text) - start > size and (gap := _GAP.search(text, start + size)):
        yield text[start : gap.start()].split()
        start = gap.end()
    yield text[start:].split()


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: bit k is 1 if it is set in over half of the shingles' hashes.

    ASCII letters count as lower case; words are separated by ASCII white space.
    A text with fewer words than a shingle is one shingle; without words it is 0.
    """
    places = 256 * np.arange(8)
    votes, total, last = np.zeros(2048, "int64"), 0, []
    # bytes.lower() and bytes.split() know ASCII letters and white space only.
    for words in _word_blocks((text or "").encode("utf-8", "surrogatepass").lower()):
        words = last + words
        shingles = zip(*(words[k:] for k in range(shingle_words)), strict=False)
        hashes = np.array([xxh64_intdigest(b" ".join(s), 42) for s in shingles], "<u8")
        votes += np.bincount((hashes.view("u1").reshape(-1, 8) + places).ravel(), minlength=2048)
        total += len(hashes)
        last = words[len(words) - shingle_words + 1 :] if len(words) >= shingle_words else words
    if not total:
        return xxh64_intdigest(b" ".join(last), 42) if last else 0
    set_bits = votes.reshape(8, 256) @ ((np.arange(256)[:, None] >> np.arange(8)) & 1)
    return int(np.packbits(set_bits.ravel() * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long, the 64 bits as they are) of every document."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), shingle_words) for text in batch["text"]], "<u8")
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found.view("<i8"))], names=["doc_id", "fingerprint"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, fingerprint long")


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Plane k holds bit k of every value, 64 values to a word; padded with zeros."""
    padded = np.zeros(-(-len(values) // 64) * 64, "<u8")
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view("u1").reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")


def within_distance(queries: np.ndarray, planes: np.ndarray, dead: np.ndarray, radius: int) -> np.ndarray:
    """Which values differ from which query in at most ``radius`` bits, as packed words.

    ``dead`` (queries x words) marks values that are out of the comparison. Each
    plane adds one bit to every distance through carry-save counters; a word is
    abandoned as soon as all of its values exceed the radius for every query.
    """
    counters = [np.zeros_like(dead) for _ in range(max(1, radius.bit_length()))]
    full = (1 << len(counters)) - 1
    columns = np.arange(planes.shape[1])
    result = np.zeros_like(dead)
    for k in range(_BITS):
        flipped = -((queries >> np.uint64(k)) & np.uint64(1)).astype("<i8")
        carry = planes[k, columns][None, :] ^ flipped.view("<u8")[:, None]
        for counter in counters:
            overflow = counter & carry
            counter ^= carry
            carry = overflow
        dead = dead | carry
        for distance in range(radius + 1, full + 1):
            exact = ~np.uint64(0)
            for place, counter in enumerate(counters):
                exact = exact & (counter if distance >> place & 1 else ~counter)
            dead |= exact
        if k % 8 == 7:
            alive = (dead != ~np.uint64(0)).any(axis=0)
            if not alive.any():
                return result
            if not alive.all():
                columns, dead = columns[alive], dead[:, alive]
                counters = [counter[:, alive] for counter in counters]
    result[:, columns] = ~dead
    return result


def _neighbours(values: np.ndarray, planes: np.ndarray, rows: np.ndarray, radius: int) -> np.ndarray:
    """For ``rows`` of ``values``: packed words of the other values within the radius."""
    dead = np.zeros((len(rows), planes.shape[1]), "<u8")
    if spare := len(values) % 64:
        dead[:, -1] = ~np.uint64(0) << np.uint64(spare)
    dead[np.arange(len(rows)), rows // 64] |= np.uint64(1) << (rows % 64).astype("<u8")
    return within_distance(values[rows], planes, dead, radius)


def linked_groups(values: np.ndarray, radius: int) -> list[np.ndarray]:
    """Positions of distinct ``values`` that chains of links within ``radius`` join, two or more each."""
    planes = bit_planes(values)
    step = max(1, (1 << 17) // planes.shape[1])
    chunks = [np.arange(i, min(i + step, len(values))) for i in range(0, len(values), step)]
    linked = np.concatenate([_neighbours(values, planes, rows, radius).any(axis=1) for rows in chunks])
    values, positions = values[linked], np.flatnonzero(linked)
    planes, left, groups = bit_planes(values), np.ones(len(values), bool), []
    while left.any():
        group = frontier = np.flatnonzero(left)[:1]
        left[frontier] = False
        while len(frontier):
            reached = np.zeros(planes.shape[1], "<u8")
            for i in range(0, len(frontier), step):
                found = _neighbours(values, planes, frontier[i : i + step], radius)
                reached |= np.bitwise_or.reduce(found, axis=0)
            near = np.unpackbits(reached.view("u1"), bitorder="little")[: len(values)].astype(bool)
            frontier = np.flatnonzero(near & left)
            left[frontier] = False
            group = np.concatenate([group, frontier])
        groups.append(positions[group])
    return groups


def _band_keys(value: Column, radius: int) -> Column:
    """Keys of which two values within ``radius`` share at least one: any two of radius + 2 bands."""
    edges = [_BITS * k // (radius + 2) for k in range(radius + 3)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    pairs = [np.uint64(a | b).astype("int64").item() for a, b in combinations(masks, 2)]
    return F.array(*(F.struct(F.lit(k).alias("bands"), value.bitwiseAND(F.lit(m)).alias("bits")) for k, m in enumerate(pairs)))


def fingerprint_links(distinct: DataFrame, radius: int = MAX_DISTANCE, largest_bucket: int = _LARGEST_BUCKET) -> DataFrame:
    """Edges ``a``, ``b`` that connect all ``fingerprint`` values within ``radius`` bits of each other.

    Values that share two bands form a bucket. Buckets are compared whole, bit by
    bit. A bucket of more than ``largest_bucket`` values is searched by probing
    instead, which finds exactly the same links: two values within ``radius``
    bits meet when each flips up to half of ``radius`` bits.
    """
    if radius % 2 or radius <= 0:
        raise ValueError("radius must be an even number of bits")
    keys = distinct.select("fingerprint", F.explode(_band_keys(F.col("fingerprint"), radius)).alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1")
    buckets = stored(keys.join(shared, "key"), "simhash-buckets")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty(0, "<i8")
        left = 0  # values of the current bucket that are still to come

        def edges(values: np.ndarray) -> pa.RecordBatch:
            values = np.unique(values)
            groups = linked_groups(values.view("<u8"), radius)
            a = np.concatenate([values[g[1:]] for g in groups]) if groups else values[:0]
            b = np.concatenate([np.repeat(values[g[:1]], len(g) - 1) for g in groups]) if groups else values[:0]
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            values, members = batch["fingerprint"].to_numpy(), batch["members"].to_numpy()
            start = i = 0
            while i < len(values):
                left = left or int(members[i])
                taken = min(left, len(values) - i)
                i, left = i + taken, left - taken
                if not left and len(held) + i - start >= _BLOCK:
                    yield edges(np.concatenate([held, values[start:i]]))
                    held, start = held[:0], i
            held = np.concatenate([held, values[start:]])
        if len(held):
            yield edges(held)

    small = buckets.filter(F.col("members") <= largest_bucket).repartition("key").sortWithinPartitions("key")
    found = small.select("fingerprint", "members").mapInArrow(compare, "a long, b long")
    flips = [np.uint64(sum(1 << k for k in bits)).astype("int64").item()
             for n in range(radius // 2 + 1) for bits in combinations(range(_BITS), n)]
    probes = (
        buckets.filter(F.col("members") > largest_bucket)
        .select("fingerprint")
        .distinct()
        .select("fingerprint", F.explode(F.array(*map(F.lit, flips))).alias("flip"))
        .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("probe"))
    )
    # A probe lies next to at most len(flips) values, so these groups are small.
    met = probes.groupBy("probe").agg(F.sort_array(F.collect_list("fingerprint")).alias("met")).filter("size(met) > 1")
    return found.union(met.select(F.explode(F.slice("met", 2, len(flips))).alias("a"), F.col("met")[0].alias("b")))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` that links lead to. Texts without
    words, null ones too, have fingerprint 0 and are linked like any other.
    ``radius`` must be even, so that two texts can meet half way (see ``fingerprint_links``).
    """
    prints = stored(fingerprints(docs, shingle_words), "simhash-fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "simhash-distinct")
    joined = connected_components(fingerprint_links(distinct, radius))
    placed = distinct.join(joined, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_doc", F.coalesce("component", "fingerprint").alias("component")
    )
    heads = placed.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    return prints.join(placed.join(heads, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every stored document, with its fingerprint in hexadecimal."""
    found = near_duplicates(read_corpus_table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
