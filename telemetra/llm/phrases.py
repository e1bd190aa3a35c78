"""Word phrases that occur together more often than their parts would by chance.

Phrases are counted without losing any. Words get numbers, so a phrase of two or three
words is one packed number. An invertible permutation spreads these evenly; its upper
bits, the quotient, choose a shard and a place in it, and its lower bits, the full
remainder, are stored there with a counter. That is a counting quotient filter. As the
permutation can be undone and no bit is dropped, counts are exact and phrases can be read
back. Each chunk of text gives one small sorted filter per shard; those of a shard are
merged in one task, and there are as many shards as the text needs.

Words that are rarer than the phrases looked for cannot be part of one, so only common
words get a number, and all others separate phrases.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from telemetra.llm.common import read_corpus_table, stored, totals_before, white_space_slices

MIN_COUNT = 10
PHRASES = 2000
#: A phrase goes if a longer one around it has at least this share of its occurrences.
COVERED_PERCENT = 50
#: Words of a chunk, about, how many of them are counted at once, and phrases of a shard before they are merged.
_CHUNK_WORDS = 1 << 21
_COUNTED_WORDS = 1 << 19
_SHARD_PHRASES = 1 << 21
#: Rows of words, about, of a part in which they are numbered.
_PART_WORDS = 500_000

_BREAK, _NOTHING = 0, -1
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\v\f\r\t", b"abcdefghijklmnopqrstuvwxyz\n\n\n\n\n\n\n\n\n ")


class _Numbers(dict):
    """Numbers words as they are met; the end of a piece and the gap between two spaces are no words."""

    def __init__(self, numbers: Iterator[int]):
        super().__init__({b"\n": _BREAK, b"": _NOTHING})
        self._numbers = numbers

    def __missing__(self, word: bytes) -> int:
        self[word] = number = next(self._numbers)
        return number


class _Chunk:
    """The words of some texts as numbers of its own."""

    def __init__(self) -> None:
        numbers = count(1)
        self.words: dict[str, _Numbers] = defaultdict(lambda: _Numbers(numbers))
        self.parts: list[np.ndarray] = []
        self.size = 0

    def add(self, text: bytes, lang: str) -> None:
        known = self.words[lang]
        for part in white_space_slices(text):
            words = part.translate(_LOWER).replace(b"\n", b" \n ").split(b" ")
            found = np.fromiter(map(known.__getitem__, words), "int32", len(words))
            self.parts.append(found[found != _NOTHING])
            self.size += len(self.parts[-1])
        self.parts.append(np.zeros(1, "int32"))

    def rows(self, number: int) -> Iterator[pa.RecordBatch]:
        """The chunk's tokens as one row, then each of its words with its number and how often it occurs."""
        tokens = np.concatenate(self.parts)
        yield _rows([number], tokens=[tokens.tobytes()])
        times = np.bincount(tokens)
        for lang, known in self.words.items():
            words, numbers = list(known)[2:], np.fromiter(known.values(), "int64", len(known))[2:]
            for start in range(0, len(words), 50_000):
                part = numbers[start : start + 50_000]
                yield _rows([number] * len(part), lang=[lang] * len(part), word=words[start : start + 50_000], number=part, times=times[part])


_ROWS = pa.schema([("chunk", pa.int64()), ("tokens", pa.binary()), ("lang", pa.string()), ("word", pa.binary()), ("number", pa.int64()), ("times", pa.int64())])


def _rows(chunks: list[int], **columns: list | np.ndarray) -> pa.RecordBatch:
    columns["chunk"] = chunks
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(len(chunks), f.type) for f in _ROWS], schema=_ROWS
    )


def _chunks(docs: DataFrame, chunk_words: int) -> DataFrame:
    """The corpus in chunks: a row with the numbered ``tokens`` of each, and a row for each of its words."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, chunk = count(TaskContext.get().partitionId() << 32), _Chunk()
        for batch in batches:
            for text, lang in zip(batch["text"].cast(pa.binary()), batch["lang"].to_pylist()):
                chunk.add(text.as_py(), lang)
                if chunk.size >= chunk_words:
                    yield from chunk.rows(next(numbers))
                    chunk = _Chunk()
        if chunk.parts:
            yield from chunk.rows(next(numbers))

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").filter("text is not null")
    return texts.mapInArrow(number, "chunk long, tokens binary, lang string, word binary, number long, times long")


def _common_words(met: DataFrame, min_count: int) -> DataFrame:
    """Rows of ``met`` whose word occurs ``min_count`` times in its language: ``f`` times, under an ``id`` from 1 on."""
    parts = 64 + met.count() // _PART_WORDS
    parted = met.withColumn("part", F.pmod(F.xxhash64("lang", "word"), F.lit(parts))).repartition("part")
    f = F.sum("times").over(Window.partitionBy("part", "lang", "word"))
    place = F.dense_rank().over(Window.partitionBy("part").orderBy("lang", "word"))
    common = stored(parted.withColumn("f", f).filter(F.col("f") >= min_count).withColumn("place", place), "phrase-words")
    sizes = common.groupBy("part").agg(F.max("place").alias("size"))
    # One row per part; a part holds hundreds of thousands of rows.
    before = F.broadcast(totals_before(sizes, "part", "size", "before").select("part", "before"))
    return common.join(before, "part").select("chunk", "number", "lang", "word", "f", (F.col("before") + F.col("place")).alias("id"))


def _spread(values: np.ndarray, bits: int, seed: int) -> np.ndarray:
    """A number of ``bits`` bits that depends on all bits of ``values``."""
    mixed = (values + np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed >> np.uint64(64 - bits)


def permuted(first: np.ndarray, rest: np.ndarray, bits: int, back: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Permute pairs of a number of ``bits`` bits and one of twice as many; ``back`` undoes it."""
    for step in (2, 1, 0) if back else (0, 1, 2):
        if step == 1:
            rest = rest ^ _spread(first, 2 * bits, step)
        else:
            first = first ^ _spread(rest, bits, step)
    return first, rest


def summed(quotients: np.ndarray, remainders: np.ndarray, counts: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One sorted entry for each pair of a quotient of ``bits`` bits and a remainder of twice as many, with its total count."""
    spare = max(0, 3 * bits - 64)
    order = np.argsort((quotients << np.uint64(2 * bits - spare)) | (remainders >> np.uint64(spare)))
    first, rest = quotients[order], remainders[order]
    if spare and ((first[1:] == first[:-1]) & (rest[1:] < rest[:-1])).any():
        # Pairs that differ in their last bits only; sort by all bits.
        order = np.lexsort((remainders, quotients))
        first, rest = quotients[order], remainders[order]
    starts = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (rest[1:] != rest[:-1]))[: len(order)])
    totals = np.add.reduceat(counts[order], starts) if len(starts) else counts
    return first[starts], rest[starts], totals


def packed(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs."""
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    return values.astype("<u8").view("u1").reshape(-1, 8)[:, :width].tobytes()


def unpacked(data: bytes, size: int) -> np.ndarray:
    """What ``packed`` made of ``size`` numbers."""
    wide = np.zeros((size, 8), "u1")
    wide[:, : len(data) // size] = np.frombuffer(data, "u1").reshape(size, -1)
    return wide.view("<u8").ravel()


_FILTER = "size int, gaps binary, remainders binary, counts binary"


def _filters(encoded: DataFrame, bits: int, shard_bits: int, counted_words: int) -> DataFrame:
    """Per chunk and ``shard``, a filter of its phrases: quotients as gaps from one to the next, remainders and counts."""
    names = ["shard", "size", "gaps", "remainders", "counts"]

    def counted(words: np.ndarray) -> Iterator[pa.RecordBatch]:
        """The filters of phrases that start at any but the last two of ``words``; 0 is no word."""
        first, second, third = words[:-2], words[1:-1], words[2:]
        pairs = (first > 0) & (second > 0)
        triples = pairs & (third > 0)
        rest = second << np.uint64(bits)
        first, rest = np.append(first[pairs], first[triples]), np.append(rest[pairs], (rest | third)[triples])
        quotients, remainders, counts = summed(*permuted(first, rest, bits), np.ones(len(first), "u8"), bits)
        shards = (quotients >> np.uint64(bits - shard_bits)).astype("int64")
        edges = np.append(np.flatnonzero(np.diff(shards, prepend=-1)), len(shards))
        rows = []
        for a, b in zip(edges, edges[1:]):
            base = np.uint64(int(shards[a]) << (bits - shard_bits))
            gaps = np.diff(quotients[a:b] - base, prepend=np.uint64(0))
            rows.append((int(shards[a]), b - a, packed(gaps), packed(remainders[a:b]), packed(counts[a:b])))
        if rows:
            kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens, numbers, ids in zip(batch["tokens"], batch["numbers"], batch["ids"]):
                tokens = np.frombuffer(tokens.as_buffer(), "int32")
                id_of = np.zeros(int(tokens.max()) + 1, "u8")
                id_of[numbers.values.to_numpy()] = ids.values.to_numpy()
                for start in range(0, len(tokens), counted_words):
                    part = id_of[tokens[start : start + counted_words + 2]]
                    # The chunk ends with a break, so two zeros after it change nothing.
                    missing = min(counted_words, len(tokens) - start) + 2 - len(part)
                    yield from counted(np.append(part, np.zeros(missing, "u8")))

    return encoded.mapInArrow(fill, f"shard long, {_FILTER}")


def _merged(filters: DataFrame, bits: int, shard_bits: int, min_count: int) -> DataFrame:
    """Merge the filters of each shard and read back phrases of at least ``min_count`` occurrences: ``w1, w2, w3, f``."""

    def merge(shard: pa.Table) -> pa.Table:
        base = np.uint64(shard["shard"][0].as_py() << (bits - shard_bits))
        columns: list[list[np.ndarray]] = [[], [], []]
        for size, *stored_parts in zip(*(shard[name].to_pylist() for name in ("size", "gaps", "remainders", "counts"))):
            gaps, remainders, counts = (unpacked(data, size) for data in stored_parts)
            for column, values in zip(columns, (np.cumsum(gaps, dtype="u8") + base, remainders, counts)):
                column.append(values)
        quotients, remainders, counts = summed(*map(np.concatenate, columns), bits)
        common = counts >= min_count
        first, rest = permuted(quotients[common], remainders[common], bits, back=True)
        words = [first, rest >> np.uint64(bits), rest & np.uint64((1 << bits) - 1), counts[common]]
        return pa.table([pa.array(column.astype("int64")) for column in words], names=["w1", "w2", "w3", "f"])

    return filters.groupBy("shard").applyInArrow(merge, "w1 long, w2 long, w3 long, f long")


def count_phrases(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    chunk_words: int = _CHUNK_WORDS,
    counted_words: int = _COUNTED_WORDS,
    shard_phrases: int = _SHARD_PHRASES,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Count words, and phrases of two and three words, of ``text`` by ``lang``.

    Returns three tables. Words: ``id, lang, word, f`` of those that occur at least
    ``min_count`` times. Phrases: ``w1, w2, w3, f`` with the words' ids (``w3`` is 0 in
    a phrase of two) and at least ``min_count`` occurrences. Languages: ``lang`` and
    ``n``, all its words.
    """
    chunks = stored(_chunks(docs, chunk_words), "phrase-chunks")
    met = chunks.filter("word is not null").drop("tokens")
    languages = met.groupBy("lang").agg(F.sum("times").alias("n"))
    common = _common_words(met, min_count)
    words = stored(common.select("id", "lang", "word", "f").distinct(), "phrase-vocabulary")
    size, occurrences = words.agg(F.max("id"), F.sum("f")).first()

    bits = max(1, (size or 0).bit_length())
    shard_bits = min(bits, (2 * (occurrences or 0) // shard_phrases).bit_length())
    known = common.groupBy("chunk").agg(F.collect_list(F.struct("number", "id")).alias("known"))
    tokens = chunks.filter("tokens is not null").select("chunk", "tokens")
    encoded = tokens.join(known, "chunk").select("tokens", F.col("known.number").alias("numbers"), F.col("known.id").alias("ids"))
    phrases = stored(_merged(_filters(encoded, bits, shard_bits, counted_words), bits, shard_bits, min_count), "phrases")
    return words, phrases, languages


def _score(a: Column, l: Column, r: Column) -> Column:
    """floor(1000000 a² / (l r)) in whole numbers of up to 38 digits."""
    a, l, r = (c.cast("decimal(19,0)") for c in (a, l, r))
    return F.call_function("div", (a * a).cast("decimal(38,0)") * F.lit(1_000_000).cast("decimal(7,0)"), l * r)


def collocations(docs: DataFrame, top: int = PHRASES, min_count: int = MIN_COUNT, covered_percent: int = COVERED_PERCENT, **chunking: int) -> DataFrame:
    """The ``top`` phrases of two and three words of every language, by how much they belong together.

    ASCII letters count as lower case. Texts are cut at punctuation marks and line
    ends; within a piece, spaces and tabs separate words, and every run of words is an
    occurrence. A phrase cut in two scores 1,000,000 a² / (l r), rounded down, for its own
    ``a`` occurrences and those of its parts, ``l`` and ``r``; its weakest cut counts,
    the earlier one of equal ones. A phrase goes if a longer one around it, with at least
    ``min_count`` occurrences, has ``covered_percent`` % of its own. Returns ``lang``
    (``und`` where there is none), ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all
    words of the language) and ``score``. Null and empty texts have no words.
    """
    words, phrases, languages = count_phrases(docs, min_count, **chunking)
    found = phrases
    for k in (1, 2, 3):
        known = words.select(F.col("id").alias(f"w{k}"), F.col("word").alias(f"t{k}"), F.col("f").alias(f"f{k}"), *(["lang"] if k == 1 else []))
        found = found.join(known, f"w{k}", "left" if k == 3 else "inner")
    pairs, triples = found.filter("w3 = 0"), found.filter("w3 > 0")
    pair_counts = phrases.filter("w3 = 0")

    around = triples.select(F.explode(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))).alias("pair"), "f")
    around = around.groupBy("pair.w1", "pair.w2").agg(F.max("f").alias("longer"))
    alone = pairs.join(around, ["w1", "w2"], "left").filter(F.coalesce(100 * F.col("longer") < covered_percent * F.col("f"), F.lit(True)))
    text = F.concat_ws(" ", *(F.col(f"t{k}").cast("string") for k in (1, 2, 3)))
    two = alone.select("lang", text.alias("phrase"), F.col("f").alias("a"), F.col("f1").alias("l"), F.col("f2").alias("r"))

    heads = pair_counts.select("w1", "w2", F.col("f").alias("head"))
    tails = pair_counts.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("f").alias("tail"))
    cuts = triples.join(heads, ["w1", "w2"]).join(tails, ["w2", "w3"])
    cut = [F.struct(_score(F.col("f"), F.col(l), F.col(r)).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r"))
           for k, (l, r) in enumerate((("f1", "tail"), ("head", "f3")))]
    three = cuts.select("lang", text.alias("phrase"), F.col("f").alias("a"), F.least(*cut).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r")

    scored = two.union(three).withColumn("score", _score(F.col("a"), F.col("l"), F.col("r")))
    best = scored
    # First within parts of a language, so that no task ranks all phrases of a common one.
    for part in (F.pmod(F.xxhash64("phrase"), F.lit(64)), F.lit(0)):
        place = Window.partitionBy("lang", part).orderBy(F.desc("score"), F.desc("a"), "phrase")
        best = best.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= top)
    return best.join(languages, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of every language in the stored documents."""
    return collocations(read_corpus_table(spark, root, "documents"))
