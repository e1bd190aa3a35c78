"""Nearest vectors by a hierarchical k-means tree searched best bin first.

The tree is fitted on a bounded sample; every vector is then filed under one of
its leaves. A query visits leaves in the order in which a priority queue of tree
nodes yields them, nearest first. How many leaves it must visit is calibrated:
for some vectors the true neighbours are found by comparing with all others, and
the visits are widened until they would have met enough of them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.llm.common import read_corpus_table, stored

NEIGHBOURS = 10
#: Vectors, and queries, compared in one task; a leaf that holds or is asked for more is split over several.
LEAF_PART = 20_000


def distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision."""
    return np.sqrt(((vectors - query) ** 2).sum(axis=1))


def _nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


@dataclass
class ClusterTree:
    """``centres`` of all nodes, ``children`` of each, and the ``leaf`` number of those without any."""

    centres: list[np.ndarray]
    children: list[list[int]]
    leaf: list[int]

    @property
    def leaves(self) -> int:
        return max(self.leaf) + 1

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: down the tree, always to the nearest centre."""
        found, waiting = np.zeros(len(vectors), "int32"), [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if not self.children[node]:
                found[rows] = self.leaf[node]
            elif len(rows):
                nearest = _nearest_centre(vectors[rows], np.stack([self.centres[c] for c in self.children[node]]))
                waiting += [(child, rows[nearest == k]) for k, child in enumerate(self.children[node])]
        return found

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield self.leaf[node]
            for child in self.children[node]:
                heapq.heappush(queue, (float(((self.centres[child] - query) ** 2).sum()), child))


def fit_tree(sample: np.ndarray, leaves: int, branches: int = 8, rounds: int = 8, seed: int = 5) -> ClusterTree:
    """Split the sample by k-means, again and again, until about ``leaves`` parts of like size are left."""
    rng = np.random.default_rng(seed)
    tree = ClusterTree([sample.mean(axis=0)], [[]], [-1])
    waiting, found = [(0, sample)], 0
    while waiting:
        node, rows = waiting.pop()
        wanted = min(branches, round(len(rows) * leaves / len(sample)))
        distinct = np.unique(rows, axis=0) if wanted > 1 else rows[:1]
        if min(wanted, len(distinct)) < 2:
            tree.leaf[node], found = found, found + 1
            continue
        centres = rng.permutation(distinct)[:wanted]
        for _ in range(rounds):
            nearest = _nearest_centre(rows, centres)
            centres = np.stack([rows[nearest == k].mean(axis=0) if (nearest == k).any() else c for k, c in enumerate(centres)])
        nearest = _nearest_centre(rows, centres)
        parts = [(k, rows[nearest == k]) for k in range(len(centres)) if (nearest == k).any()]
        if len(parts) < 2:
            tree.leaf[node], found = found, found + 1
            continue
        for k, part in parts:
            tree.children[node].append(len(tree.centres))
            waiting.append((len(tree.centres), part))
            tree.centres.append(centres[k])
            tree.children.append([])
            tree.leaf.append(-1)
    return tree


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype("float64")
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def _usable(vector: Column, size: int) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _parts(counts: dict[int, int], tree: ClusterTree) -> Column:
    """Into how many parts of at most about ``LEAF_PART`` rows a row's leaf is split, given ``counts`` of rows by leaf."""
    return F.get(F.array(*(F.lit(-(-counts.get(leaf, 0) // LEAF_PART)) for leaf in range(tree.leaves))), F.col("leaf"))


def _part_of(parts: Column) -> Column:
    return F.pmod(F.xxhash64("vec_id"), parts).cast("int")


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    k: int = NEIGHBOURS,
    recall: float = 0.97,
    leaf_size: int = 200,
    max_leaves: int = 4096,
    sample: int = 50_000,
    calibrated: int = 100,
) -> DataFrame:
    """The ``k`` nearest other vectors of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` selects the queries
    among its rows. The score is the Euclidean distance; ties go to the smaller
    id. Vectors that are null, zero, hold null or non-finite numbers, or have
    another size than most, take no part. Rows that repeat an id count once.

    The tree is fitted on at most ``sample`` vectors and has at most
    ``max_leaves`` leaves; ``calibrated`` vectors decide how many are visited.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).filter("vec_id is not null")
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().filter("size > 0").orderBy(F.desc("count"), "size").first()
    rows = rows.filter(_usable(F.col("embedding"), sizes["size"] if sizes else -1))
    # Of equal vectors, a query can only return the k + 1 smallest ids, its own among them.
    alike = Window.partitionBy("embedding").orderBy("vec_id")
    useful = stored(rows.withColumn("copy", F.dense_rank().over(alike)).filter(F.col("copy") <= k + 1).drop("copy"), "vectors")
    total = useful.count()
    result = "query_id long, rank int, vec_id long, score double"
    if not total:
        return vectors.sparkSession.createDataFrame([], result)
    hashed = useful.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toArrow()
    known = _matrix(hashed["embedding"])
    tree = fit_tree(known, max(1, min(max_leaves, total // leaf_size)))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = pa.array(tree.file(_matrix(batch["embedding"])), pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, leaf], names=["vec_id", "embedding", "leaf"])

    index = stored(useful.mapInArrow(file, "vec_id long, embedding array<double>, leaf int"), "vector-leaves")
    counts = dict(index.groupBy("leaf").count().collect())  # one row per leaf
    ids = hashed["vec_id"].to_pylist()[:calibrated]
    enough = _calibrate(index, tree, ids, known[:calibrated], k, recall)

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, leaves = [], []
            for row, query in enumerate(_matrix(batch["embedding"])):
                met = 0
                for n, leaf in enumerate(tree.visits(query)):
                    if n >= enough and met > k:
                        break
                    met += counts.get(leaf, 0)
                    owners.append(row)
                    leaves.append(leaf)
            taken = batch.take(pa.array(owners, pa.int64()))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(leaves, pa.int32())], names=["vec_id", "embedding", "leaf"])

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found: list[list] = [[], [], []]
        matrix, ids = _matrix(candidates["embedding"]), candidates["vec_id"].to_numpy()
        repeated = len(np.unique(ids)) < len(ids)
        for query_id, query in zip(queries["vec_id"].to_pylist(), _matrix(queries["embedding"]), strict=True):
            if len(ids):
                score = distances(matrix, query)
                score[ids == query_id] = np.inf
                best = np.lexsort((ids, score))
                if repeated:  # Each id counts once, with its nearest row.
                    best = best[np.sort(np.unique(ids[best], return_index=True)[1])]
                best = best[:k]
                best = best[np.isfinite(score[best])]
                for column, values in zip(found, (np.full(len(best), query_id), ids[best], score[best]), strict=True):
                    column.extend(values.tolist())
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table(list(map(pa.array, found, kinds)), names=["query_id", "vec_id", "score"])

    asked = stored(
        rows.filter(is_query).dropDuplicates(["vec_id"]).mapInArrow(plan, "vec_id long, embedding array<double>, leaf int"),
        "vector-queries",
    )
    parts, blocks = _parts(counts, tree), _parts(dict(asked.groupBy("leaf").count().collect()), tree)  # one row per leaf
    cell = ["leaf", "part", "block"]
    asked = asked.withColumn("block", _part_of(blocks)).filter(parts > 0).withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    filed = index.withColumn("part", _part_of(parts)).filter(blocks > 0).withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    met = asked.groupBy(*cell).cogroup(filed.groupBy(*cell)).applyInArrow(search, "query_id long, vec_id long, score double")
    place = Window.partitionBy("query_id").orderBy("score", "vec_id")
    nearest = met.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn("rank", F.row_number().over(place))
    return nearest.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _calibrate(index: DataFrame, tree: ClusterTree, ids: list[int], queries: np.ndarray, k: int, recall: float) -> int:
    """How many leaves to visit so that ``queries`` would meet a share of ``recall`` of their true neighbours."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix, own, leaf = _matrix(batch["embedding"]), batch["vec_id"].to_numpy(), batch["leaf"].to_numpy()
            for n, query in enumerate(queries if len(own) else ()):
                score = distances(matrix, query)
                score[own == ids[n]] = np.inf
                best = np.argsort(score)[:k]
                best = best[np.isfinite(score[best])]
                columns = [np.full(len(best), n), leaf[best], score[best]]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["query", "leaf", "score"])

    place = Window.partitionBy("query").orderBy("score")
    near = index.mapInArrow(compare, "query long, leaf int, score double").withColumn("place", F.row_number().over(place))
    truth = near.filter(F.col("place") <= k).select("query", "leaf").collect()  # k rows per calibrated query
    order = [{leaf: n for n, leaf in enumerate(tree.visits(query))} for query in queries]
    needed = np.array([order[row.query][row.leaf] for row in truth])
    visits = 1
    while len(needed) and (needed < visits).mean() < recall:
        visits += 1
    return visits


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The nearest neighbours of every hundredth stored vector among all others."""
    return nearest_vectors(read_corpus_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
