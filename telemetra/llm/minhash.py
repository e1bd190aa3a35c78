"""Near-duplicate documents by MinHash, verified through odd sketches.

A text is the set of its word shingles. MinHash keeps, for each of many hash
functions, the smallest value over the set; two sets agree on a sample as often as
they overlap. Bands of samples bring candidates together. All samples are also folded
into a small bitmap of parities, an odd sketch: a sample in which two sets differ
flips at most two bits of it, so the number of differing bits bounds from below how
many samples differ, and most candidates fall out at the cost of a few machine words.
What is left is compared on the full sets.

Candidates of one group are compared with each other in one task, skipping what is
connected already. A large group is first compared with one hub, in as many tasks as it
needs. Only members that the hub does not reach are compared with the rest, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.common import WHITE_SPACE, read_corpus_table, stored, white_space_slices
from telemetra.llm.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85
#: The chance of missing a pair that is just similar enough, in each of the two steps that select pairs.
_MISSED = 1e-9
_BAND_ROWS = 5
_SKETCH_BITS = 1024
#: Sets of one group, and shingles in them, that one task compares.
_BLOCK_SETS = 4096
_BLOCK_SHINGLES = 4_000_000


@cache
def _odd_numbers(seed: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 63, count, dtype="u8") * np.uint64(2) + np.uint64(1)


_BYTE_CODES = _odd_numbers(1, 256)
_BASE = int(_odd_numbers(2, 1)[0])
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@cache
def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, "u8")
    factors[0] = 1
    return np.multiply.accumulate(factors)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word, from running sums over the text's bytes."""
    data = np.frombuffer(b" %b " % text, "u1")
    gaps = WHITE_SPACE[data]
    edges = np.flatnonzero(gaps[1:] != gaps[:-1])
    size = max(1 << 17, 1 << len(data).bit_length())
    sums = np.cumsum(_BYTE_CODES[data] * _powers(_BASE, size)[: len(data)])
    starts, ends = edges[::2], edges[1::2]
    return (sums[ends] - sums[starts]) * _powers(_INVERSE, size)[starts]


def shingle_set(text: bytes | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes.

    ASCII letters count as lower case, words are separated by ASCII white space. A
    text with fewer words than a shingle is one shingle; without words it has none.
    """
    factors, found, last = _odd_numbers(3, words), [], np.zeros(0, "u8")
    for part in white_space_slices((text or b"").lower()):
        hashes = np.concatenate([last, word_hashes(part)])
        count = len(hashes) - words + 1
        if count > 0:
            found.append(mixed(sum(hashes[k : k + count] * factors[k] for k in range(words))))
        last = hashes[max(0, count) :]
    if not found and len(last):
        found.append(mixed((last * factors[: len(last)]).sum(keepdims=True) + np.uint64(len(last))))
    shingles = np.sort(np.concatenate([last[:0], *found]))
    return shingles[np.append(True, shingles[1:] != shingles[:-1])[: len(shingles)]]


def bands_for(percent: int) -> int:
    """Bands it takes to bring nearly all pairs together that are ``percent`` similar."""
    return ceil(log(_MISSED) / log(1 - (percent / 100) ** _BAND_ROWS))


def most_differences(samples: int, percent: int) -> int:
    """In how many samples two sets differ at most if they are ``percent`` similar, but for a tiny chance."""
    same, chance = percent / 100, 0.0
    for differing in range(samples, 0, -1):
        chance += comb(samples, differing) * same ** (samples - differing) * (1 - same) ** differing
        if chance > _MISSED:
            return differing
    return 0


def smallest_hashes(shingles: np.ndarray, samples: int) -> np.ndarray:
    """For each of ``samples`` hash functions of 32 bits, the smallest hash of a shingle."""
    factors = _odd_numbers(4, samples).astype("u4")
    # Odd numbers, as zero would stay the smallest under every factor.
    upper = (shingles >> np.uint64(32)).astype("u4")[:, None] | np.uint32(1)
    found = np.full(samples, ~np.uint32(0))
    for start in range(0, len(upper), 512):
        np.minimum(found, (upper[start : start + 512] * factors).min(axis=0), out=found)
    return found.astype("u8")


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """The parity of how many samples fall on each place of a bitmap."""
    places = mixed(samples + np.arange(len(samples), dtype="u8")) % np.uint64(_SKETCH_BITS)
    return np.packbits(np.bincount(places.astype("int64"), minlength=_SKETCH_BITS).astype("u1") & 1)


def connecting_pairs(
    nodes: np.ndarray, sets: list[np.ndarray], sketches: np.ndarray, leads: np.ndarray, joined: np.ndarray, percent: int, limit: int
) -> list[tuple[int, int]]:
    """Links from sets that lead to any others, no more than it takes to connect all that are linked.

    ``joined`` sets are known to be connected. Sketches that differ in more than
    ``limit`` bits belong to sets that are not similar enough.
    """
    _, group = np.unique(nodes, return_inverse=True)
    group[joined] = -1
    sizes, done, links = np.array([len(s) for s in sets]), np.zeros(len(nodes), bool), []
    for lead in np.flatnonzero(leads):
        done[lead] = True
        near_size = (sizes * 100 >= percent * sizes[lead]) & (sizes[lead] * 100 >= percent * sizes)
        others = np.flatnonzero((group != group[lead]) & near_size & ~done)
        differing = np.bitwise_count(sketches[others] ^ sketches[lead]).sum(axis=1, dtype="int64")
        for other in others[np.argsort(differing, kind="stable")][: np.count_nonzero(differing <= limit)]:
            if group[other] == group[lead]:
                continue
            common = len(np.intersect1d(sets[lead], sets[other], assume_unique=True))
            if 100 * common >= percent * (sizes[lead] + sizes[other] - common):
                links.append((int(nodes[lead]), int(nodes[other])))
                group[group == group[other]] = group[lead]
    return links


def signatures(docs: DataFrame, words: int, samples: int) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, two sums that identify its set, ``bands`` and ``sketch``."""
    names = ["doc_id", "n_shingles", "sum_a", "sum_b", "bands", "sketch"]
    factors = _odd_numbers(5, _BAND_ROWS)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"].cast(pa.binary()):
                shingles = shingle_set(text.as_py(), words)
                lowest = smallest_hashes(shingles, samples)
                keys = (lowest.reshape(-1, _BAND_ROWS) * factors).sum(axis=1)
                keys = mixed(keys + np.arange(len(keys), dtype="u8")).view("<i8")
                sums = np.array([shingles.sum(), mixed(~shingles).sum()], "u8").view("<i8")
                rows.append((len(shingles), *sums, keys, odd_sketch(lowest).tobytes()))
            kinds = [pa.int64()] * 3 + [pa.list_(pa.int64()), pa.binary()]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)] if rows else [pa.array([], kind) for kind in kinds]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=names)

    kinds = "doc_id long, n_shingles long, sum_a long, sum_b long, bands array<long>, sketch binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, kinds)


def _with_sets(docs: DataFrame, words: int) -> DataFrame:
    """Replace ``text`` by ``shingles``: the bytes of the text's sorted hashes."""
    kept = [name for name in docs.columns if name != "text"]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                sets = [shingle_set(text.as_py(), words).tobytes() for text in part["text"].cast(pa.binary())]
                yield pa.RecordBatch.from_arrays([*(part[name] for name in kept), pa.array(sets, pa.binary())], names=[*kept, "shingles"])

    kinds = ", ".join(f"{name} {docs.schema[name].dataType.simpleString()}" for name in kept)
    return docs.select(*kept, "text").mapInArrow(compute, f"{kinds}, shingles binary")


def _compared(rows: DataFrame, percent: int, limit: int) -> DataFrame:
    """Links ``a``, ``b`` within each ``cell`` of rows, from those that ``lead``."""

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        sets = [np.frombuffer(s.as_py(), "<u8") for s in cell["shingles"]]
        sketches = np.frombuffer(b"".join(cell["sketch"].to_pylist()), "<u8").reshape(len(cell), -1)
        leads, joined = (cell[name].to_numpy() for name in ("lead", "joined"))
        found = connecting_pairs(cell["node"].to_numpy(), sets, sketches, leads, joined, percent, limit)
        return pa.table([pa.array([link[k] for link in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return rows.select("cell", "node", "sketch", "shingles", "lead", "joined").groupBy("cell").applyInArrow(compare, "a long, b long")


def _block(node: str, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(node), blocks)


def _each(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))


def _links_in_groups(members: DataFrame, percent: int, limit: int, block_sets: int) -> DataFrame:
    """Links that connect the similar sets of each group; ``members`` has ``node, group, hub, blocks, sketch, shingles``."""
    no, yes = F.lit(False), F.lit(True)
    small = members.filter("blocks = 1").select("*", F.struct("group").alias("cell"), yes.alias("lead"), no.alias("joined"))
    found = _compared(small, percent, limit)
    large = members.filter("blocks > 1").withColumn("joined", no)
    if not large.limit(1).count():
        return found

    hubs = large.filter("node = hub").select("*", _each(F.col("blocks")).alias("block"), yes.alias("lead"))
    others = large.filter("node <> hub").select("*", _block("node", F.col("blocks")).alias("block"), no.alias("lead"))
    spokes = stored(_compared(hubs.union(others).withColumn("cell", F.struct("group", "block")), percent, limit), "minhash-spokes")

    reached = spokes.select(F.col("b").alias("node"), yes.alias("reached")).distinct()
    known = large.join(reached, "node", "left").withColumn("joined", F.coalesce("reached", F.col("node") == F.col("hub")))
    left = known.filter(~F.col("joined")).groupBy("group").agg(F.ceil(F.count("*") / block_sets).alias("lead_blocks"))
    known = known.join(left, "group")
    leads = known.filter(~F.col("joined")).select(
        "*", _block("node", F.col("lead_blocks")).alias("row"), _each(F.col("blocks")).alias("block"), yes.alias("lead")
    )
    rest = known.select("*", _each(F.col("lead_blocks")).alias("row"), _block("node", F.col("blocks")).alias("block"), no.alias("lead"))
    cells = leads.union(rest.select(leads.columns)).withColumn("cell", F.struct("group", "row", "block"))
    return found.union(spokes).union(_compared(cells, percent, limit))


def similar_documents(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT, block_sets: int = _BLOCK_SETS
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents are linked if their sets of ``words``-word shingles have at least
    ``percent`` % of their union in common; ``component_id`` is the smallest
    ``doc_id`` that links lead to, and that document is ``kept``. Texts without
    words, null ones too, are linked with nothing. Rows that repeat an id are placed
    by their own text; where such an id is the smallest of several groups, they are one. A row without an id is linked with nothing; it has no component and is kept.
    """
    bands = bands_for(percent)
    samples = bands * _BAND_ROWS
    limit = 2 * most_differences(samples, percent)
    signed = stored(signatures(docs, words, samples), "minhash-signatures")
    same_set = ["n_shingles", "sum_a", "sum_b"]
    linkable = signed.filter("doc_id is not null and n_shingles > 0")
    # Equal sets have equal bands and sketches, so any of them will do.
    distinct = stored(
        linkable.groupBy(*same_set).agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")),
        "minhash-sets",
    )

    keys = distinct.select("node", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("first"), F.count("*").alias("sets")).filter("sets > 1")
    met = stored(
        keys.join(shared, "key").filter("node <> first").groupBy("node").agg(F.collect_set("first").alias("firsts")), "minhash-candidates"
    )
    # The member that most others share a band with is likely to be what they were copied from.
    popular = met.select(F.explode("firsts").alias("node")).groupBy("node").count()
    # A text and all it shares a band with are one group. Texts of a group mostly meet the same few others, so
    # linking those among themselves once leaves little more than one link per text.
    lowest = F.array_min("firsts").alias("b")
    links = met.select(F.col("node").alias("a"), lowest).union(met.select(F.explode("firsts").alias("a"), lowest).filter("a <> b").distinct())
    grouped = connected_components(links).select("node", F.col("component").alias("group"))
    members = stored(
        distinct.select("node", "n_shingles", "sketch").join(grouped, "node").join(popular, "node", "left"), "minhash-members"
    )
    weight = F.greatest(F.count("*") / block_sets, F.sum("n_shingles") / _BLOCK_SHINGLES)
    groups = members.groupBy("group").agg(F.ceil(weight).alias("blocks"), F.max_by("node", F.struct("count", "node")).alias("hub"))
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    with_sets = stored(_with_sets(texts.join(members.select("node", "group", "sketch").join(groups, "group"), "node"), words), "minhash-shingles")

    found = connected_components(_links_in_groups(with_sets, percent, limit, block_sets))
    placed = distinct.join(found, "node", "left").select(*same_set, F.coalesce("component", "node").alias("component"))
    return signed.join(placed, same_set, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component", "doc_id"), F.lit(True)).alias("kept"),
    )


def similar_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every stored document."""
    return similar_documents(read_corpus_table(spark, root, "documents"))
