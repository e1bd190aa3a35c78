"""Text quality from weak labels: heuristics that vote, weighed without any human label.

Several simple labellers look at each text and vote for good, bad or neither.
Expectation-maximisation over the counts of all vote patterns estimates how
reliable each labeller is, and from that how likely each pattern means a good
text. These likelihoods then train a linear scorer over hashed text features,
which also judges texts on which the labellers are silent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from telemetra.llm.common import read_corpus_table, stored

BAD, SILENT, GOOD = 0, 1, 2
FEATURES = 1024
#: Each labeller: a measure, the limit up to which it speaks for a good text, and from which for a bad one.
LABELLERS = (
    ("symbols", 0.045, 0.08),  # share of characters that are neither letters, digits nor white space
    ("capitals", 0.05, 0.2),  # share of characters that are capital letters
    ("repeats", 0.02, 0.1),  # share of words that equal the word before
    ("sameness", 0.35, 0.5),  # share of words that occurred before, over stretches of 200 words
    ("word_length", 7.5, 8.5),  # mean characters per word, white space included
    ("flatness", 0.5, 0.97),  # share of words that no sentence end or comma follows, against 1
)


def measures(text: str) -> dict[str, float]:
    """What the labellers look at; all are 0 for a text without words."""
    words = text.split()
    if not words:
        return {name: 0.0 for name, *_ in LABELLERS}
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), "u1"), minlength=256)
    size = counts[:128].sum() + counts[192:].sum()  # bytes that begin a character
    digits, capitals, small = counts[48:58].sum(), counts[65:91].sum(), counts[97:123].sum()
    space = counts[9:14].sum() + counts[32]
    stretches = [words[i : i + 200] for i in range(0, len(words), 200)]
    ends = counts[list(b".,;:?")].sum()
    return {
        "symbols": (counts[:128].sum() - digits - capitals - small - space) / size,
        "capitals": capitals / size,
        "repeats": sum(map(eq, words, words[1:])) / len(words),
        "sameness": 1 - sum(len(set(part)) for part in stretches) / len(words),
        "word_length": size / len(words),
        "flatness": max(0.0, 1 - ends / len(words)),
    }


def votes(found: dict[str, float]) -> list[int]:
    return [GOOD if found[name] <= good else BAD if found[name] >= bad else SILENT for name, good, bad in LABELLERS]


def features(text: str, found: dict[str, float]) -> np.ndarray:
    """Hashed features: shares of byte triples, and each measure's range as a feature of its own."""
    data = np.frombuffer(text.encode("utf-8", "replace"), "u1")
    counts = np.zeros(FEATURES, "int64")
    for start in range(0, len(data), 1 << 20):
        part = data[start : start + (1 << 20) + 2].astype("uint32")
        triples = part[:-2] * 0x9E3779B1 + part[1:-1] * 0x85EBCA77 + part[2:] * 0xC2B2AE3D
        counts += np.bincount(triples >> 22, minlength=FEATURES)
    vector = np.sqrt(counts / max(1, counts.sum())).astype("float32")
    for name, good, bad in LABELLERS:
        step = int(np.clip(4 * (found[name] - good) / (bad - good), -2, 6))
        vector[xxh64_intdigest(f"{name}:{step}") % FEATURES] += 1
    return vector


def estimate_labellers(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote ``patterns`` (rows) and how often each occurs.

    Returns how likely each pattern means a good text, and the estimated
    probability of each vote (last axis) by class and labeller. Votes count as
    independent given the class. It starts from the share of good votes.
    """
    seen = np.stack([patterns == vote for vote in (BAD, SILENT, GOOD)], axis=2).astype(float)
    spoken = seen[:, :, BAD].sum(axis=1) + seen[:, :, GOOD].sum(axis=1)
    good = (seen[:, :, GOOD].sum(axis=1) + 0.5) / (spoken + 1)
    for _ in range(rounds):
        share = np.stack([1 - good, good]) * counts
        chances = np.einsum("cp,pkv->ckv", share, seen) + 1
        chances /= chances.sum(axis=2, keepdims=True)
        odds = np.log(share.sum(axis=1) + 1)[:, None] + np.einsum("pkv,ckv->cp", seen, np.log(chances))
        good = 1 / (1 + np.exp(np.clip(odds[0] - odds[1], -50, 50)))
    return good, chances


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, vectors: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(vectors @ self.weights + self.bias, -50, 50)))


def fit_scorer(vectors: np.ndarray, good: np.ndarray, rounds: int = 400, rate: float = 0.5) -> QualityModel:
    """A logistic scorer trained on likelihoods instead of labels; both classes weigh the same."""
    model = QualityModel(np.zeros(vectors.shape[1]), 0.0)
    weight = good / max(good.sum(), 1e-9) + (1 - good) / max((1 - good).sum(), 1e-9)
    for _ in range(rounds):
        error = (model.score(vectors) - good) * weight
        model.weights -= rate * (vectors.T @ error + 1e-4 * model.weights)
        model.bias -= rate * error.sum()
    return model


def train_quality_model(docs: DataFrame, sample: int = 4000) -> QualityModel:
    """Estimate the labellers over all documents, and fit the scorer on at most ``sample`` of them.

    The sample takes the documents with the smallest hashes, so it is the same in every run.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [votes(measures(text.as_py())) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(found, pa.list_(pa.int32()))], names=["key", "votes"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            found = [measures(text) for text in texts]
            columns = [[votes(m) for m in found], [features(t, m).tobytes() for t, m in zip(texts, found, strict=True)]]
            kinds = [pa.list_(pa.int32()), pa.binary()]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), names=["votes", "features"])

    texts = docs.filter(F.col("text").rlike(r"\S")).select(F.xxhash64("doc_id", "text").alias("key"), "text")
    voted = stored(texts.mapInArrow(vote, "key long, votes array<int>"), "quality-votes")
    # Each labeller votes in one of three ways, so there are few patterns at any scale.
    patterns = voted.groupBy("votes").count().orderBy("votes").collect()
    if not patterns:
        return QualityModel(np.zeros(FEATURES), 0.0)
    good, _ = estimate_labellers(np.array([row.votes for row in patterns]), np.array([row["count"] for row in patterns]))
    likely = {tuple(row.votes): chance for row, chance in zip(patterns, good, strict=True)}
    chosen = voted.select("key").distinct().orderBy("key").limit(sample)
    rows = texts.join(F.broadcast(chosen), "key", "left_semi").dropDuplicates(["key"]).mapInArrow(
        describe, "votes array<int>, features binary"
    )
    rows = sorted((bytes(row.features), tuple(row.votes)) for row in rows.collect())
    vectors = np.stack([np.frombuffer(vector, "float32") for vector, _ in rows])
    return fit_scorer(vectors, np.array([likely[vote] for _, vote in rows]))


def score_quality(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``keep`` (score of at least ``least``) of every document.

    A text that is null or has no words scores 0.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros(len(batch))
            for k, text in enumerate(batch["text"]):
                if (text := text.as_py() or "") and not text.isspace():
                    found[k] = model.score(features(text, measures(text)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found), pa.array((found >= least) & (found > 0))], names=["doc_id", "score", "keep"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double, keep boolean"
    )


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Score every stored document with a model trained on the same corpus, without human labels."""
    docs = read_corpus_table(spark, root, "documents")
    return score_quality(docs, train_quality_model(docs))
