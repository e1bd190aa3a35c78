"""Language identification by a small bidirectional recurrent network over bytes.

Texts are read as UTF-8 in windows of bytes. Two gated recurrent layers, one per
direction, label every byte of a window with a probability per language; a
document's probabilities are the means over all of its bytes. The network is
trained on the driver, from a bounded sample, by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra.llm.common import read_corpus_table

UNDETERMINED = "und"
WINDOW = 64
HIDDEN = 8
_BATCH = 2048


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _layer(inputs: np.ndarray, table: np.ndarray, weights: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States (time x batch x hidden) of one gated recurrent layer over byte ``inputs`` (time x batch)."""
    size = weights.shape[0]
    state = np.zeros((inputs.shape[1], size), "float32")
    states = np.empty((*inputs.shape, size), "float32")
    for t, symbols in enumerate(inputs):
        given, kept = table.take(symbols, axis=0), state @ weights
        gates = _sigmoid(given[:, : 2 * size] + kept[:, : 2 * size])
        update, reset = gates[:, :size], gates[:, size:]
        candidate = np.tanh(given[:, 2 * size :] + reset * kept[:, 2 * size :])
        if trace is not None:
            trace.append((state, update, reset, candidate, kept[:, 2 * size :]))
        state = state + update * (candidate - state)
        states[t] = state
    return states


def _layer_gradients(inputs: np.ndarray, weights: np.ndarray, trace: list, wanted: np.ndarray) -> list[np.ndarray]:
    """Gradients of ``table`` and ``weights``, given the loss's gradient ``wanted`` at every state."""
    size = weights.shape[0]
    by_table = np.empty((*inputs.shape, 3 * size), "float32")
    by_weights, back = np.zeros_like(weights), 0.0
    for t in reversed(range(len(inputs))):
        before, update, reset, candidate, kept = trace[t]
        back = back + wanted[t]
        by_candidate = back * update * (1 - candidate**2)
        by_update = back * (candidate - before) * update * (1 - update)
        by_reset = by_candidate * kept * reset * (1 - reset)
        by_table[t] = np.concatenate([by_update, by_reset, by_candidate], axis=1)
        by_kept = np.concatenate([by_update, by_reset, by_candidate * reset], axis=1)
        by_weights += before.T @ by_kept
        back = back * (1 - update) + by_kept @ weights.T
    one_hot = np.eye(256, dtype="float32")[inputs.ravel()]
    return [one_hot.T @ by_table.reshape(-1, 3 * size), by_weights]


@dataclass
class LanguageModel:
    """Languages and the network's parameters: a byte table and weights per direction, and the output layer."""

    languages: list[str]
    parameters: list[np.ndarray]

    def position_scores(self, windows: np.ndarray, traces: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray]:
        """States and language probabilities of every byte of ``windows`` (time x batch)."""
        forward, forward_weights, backward, backward_weights, output, bias = self.parameters
        ahead = _layer(windows, forward, forward_weights, traces[0])
        behind = _layer(windows[::-1], backward, backward_weights, traces[1])[::-1]
        states = np.concatenate([ahead, behind], axis=2)
        scores = np.exp(states @ output + bias)
        scores /= scores.sum(axis=2, keepdims=True)
        return states, scores

    def pooled_scores(self, texts: list[bytes]) -> np.ndarray:
        """Mean language probabilities over all bytes of each text."""
        sums = np.zeros((len(texts), len(self.languages)))
        for owners, windows in _batches(texts):
            _, scores = self.position_scores(windows)
            inside = scores * (windows != 0)[:, :, None]
            np.add.at(sums, owners, inside.sum(axis=0))
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)


def _batches(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows of all texts (time x batch, zeros after a text's end), each with its text's position."""
    owners, parts, count = [], [], 0
    for owner, text in enumerate(texts):
        for start in range(0, len(text), WINDOW * _BATCH):
            part = text[start : start + WINDOW * _BATCH]
            windows = -(-len(part) // WINDOW)
            owners.append(np.full(windows, owner))
            parts.append(part.ljust(windows * WINDOW, b"\0"))
            count += windows
            if count >= _BATCH:
                yield np.concatenate(owners), _columns(parts)
                owners, parts, count = [], [], 0
    if parts:
        yield np.concatenate(owners), _columns(parts)


def _columns(parts: list[bytes]) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(b"".join(parts), "u1").reshape(-1, WINDOW).T)


def _folded(text: str) -> bytes:
    """UTF-8 with small ASCII letters; zero bytes mark padding and are left out."""
    return text.encode("utf-8", "replace").lower().replace(b"\0", b"")


def fit_language_model(texts: list[str], languages: list[str], steps: int = 200, batch: int = 256, seed: int = 7) -> LanguageModel:
    """Train on labelled texts; every step takes random windows, as many of each language.

    Without any text the model knows no language and finds every text undetermined.
    """
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    shapes = [(256, 3 * HIDDEN), (HIDDEN, 3 * HIDDEN)] * 2 + [(2 * HIDDEN, len(names)), (len(names),)]
    parameters = [(rng.standard_normal(s) * (0.3 if len(s) > 1 else 0)).astype("float32") for s in shapes]
    model = LanguageModel(names, parameters)
    pools = [[_folded(t) for t, own in zip(texts, languages, strict=True) if own == name and t] for name in names]
    pools = [np.concatenate([_columns([t.ljust(-(-len(t) // WINDOW) * WINDOW, b"\0")]) for t in pool if t], axis=1) for pool in pools if any(pool)]
    first, second = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for step in range(1, steps + 1) if len(pools) > 1 else ():
        truth = rng.integers(len(pools), size=batch)
        windows = np.stack([pools[k][:, rng.integers(pools[k].shape[1])] for k in truth], axis=1)
        traces: tuple[list, list] = ([], [])
        states, scores = model.position_scores(windows, traces)
        error = scores.copy()
        error[:, np.arange(batch), truth] -= 1
        error *= (windows != 0)[:, :, None] / windows.size
        wanted = error @ parameters[4].T
        gradients = [
            *_layer_gradients(windows, parameters[1], traces[0], wanted[:, :, :HIDDEN]),
            *_layer_gradients(windows[::-1], parameters[3], traces[1], wanted[::-1, :, HIDDEN:]),
            np.tensordot(states, error, axes=([0, 1], [0, 1])),
            error.sum(axis=(0, 1)),
        ]
        rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
        for p, g, m, v in zip(parameters, gradients, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def train_language_model(labelled: DataFrame, per_language: int = 300, sample_chars: int = 2000) -> LanguageModel:
    """Fit a model on a sample of ``doc_id``, ``text``, ``lang``; null texts and labels are left out.

    The sample holds at most ``per_language`` rows of each language, chosen by a hash
    of id and text, and of each one stretch of ``sample_chars``. The hash thins out
    common languages where they are read, so few rows are ranked, and none is joined.
    """
    known = labelled.filter("text is not null and lang is not null")
    drawn = F.xxhash64("doc_id", "text")
    sizes = known.groupBy("lang").agg(F.count("*").alias("rows of language"))
    # Four times as many as needed pass, so that enough of them are sure to.
    passes = F.pmod(drawn, F.lit(1 << 40)) / (1 << 40) < 4 * per_language / F.col("rows of language")
    start = F.pmod(drawn, F.greatest(F.length("text") - sample_chars, F.lit(1))) + 1
    # The model has an output for every language, so there are few.
    thinned = known.join(F.broadcast(sizes), "lang").filter(passes).select(
        "lang", drawn.alias("drawn"), F.substring("text", start.cast("int"), F.lit(sample_chars)).alias("text")
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy("drawn", "text"))
    sample = thinned.withColumn("place", place).filter(F.col("place") <= per_language).select("lang", "text").collect()
    sample.sort()
    return fit_language_model([row.text for row in sample], [row.lang for row in sample])


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    columns: tuple[str, ...] = ("doc_id",),
    names: tuple[str, str] = ("lang_pred", "score"),
) -> DataFrame:
    """``columns`` of every document, and its language and score, called ``names``, from its whole text alone.

    The score is the share of the text's bytes, by probability, that speak for
    the language. A text that is null or has no letter is ``und`` with score 0.
    """
    given = docs.select(*(F.col(f"`{c}`") for c in columns), F.col("text").cast("string").alias("whole text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() or "" for text in batch.columns[-1]]
            texts = [_folded(text) if any(map(str.isalpha, text)) and model.languages else b"" for text in texts]
            scores = model.pooled_scores(texts) if model.languages else np.zeros((len(texts), 1))
            best = scores.argmax(axis=1)
            languages = [model.languages[k] if text else UNDETERMINED for k, text in zip(best, texts, strict=True)]
            found = [pa.array(languages, pa.string()), pa.array(scores.max(axis=1).clip(0, 1))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found], names=[*columns, *names])

    found = [T.StructField(names[0], T.StringType()), T.StructField(names[1], T.DoubleType())]
    return given.mapInArrow(predict, T.StructType([*given.schema.fields[:-1], *found]))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of all documents that no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def language_job(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every stored document with a model trained on three quarters of them."""
    docs = read_corpus_table(spark, root, "documents")
    model = train_language_model(docs.filter(~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
