"""Packing documents into training sequences of a fixed length.

All documents' token ids are laid end to end and cut at every ``length`` ids.
Two passes make that parallel: the first encodes each partition and counts its
ids; running totals of those counts give every document its place in the whole;
the second cuts each document at the window edges, one piece per window.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.common import read_corpus_table, stored, tokenizer_file, totals_before
from telemetra.llm.tokens import word_encoder

SEQUENCE_LENGTH = 2048
_ENCODED = pa.schema(
    [("part", pa.int32()), ("doc_id", pa.int64()), ("start_in_part", pa.int64()), ("n", pa.int64()), ("ids", pa.binary())]
)
_PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("ids_crc32", pa.int64()),
        ("ids", pa.binary()),
    ]
)


def pack_documents(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH, end_id: int = 1) -> DataFrame:
    """Cut all documents into pieces that fill sequences of ``length`` token ids without gaps.

    One row per piece: ``doc_id``, ``start`` (the document's ids before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in that sequence,
    ``ids`` (little-endian unsigned 32-bit) and their checksum ``ids_crc32``.
    A null text is an empty one; every document ends with ``end_id``, so each
    has at least one piece. Only the last sequence can be short.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        kind = "<u2" if encoder.vocabulary_size <= 1 << 16 else "<u4"
        part, end, start = TaskContext.get().partitionId(), end_id.to_bytes(4, "little"), 0
        for batch in batches:
            ids = [np.frombuffer(encoder.encode(text.as_py()) + end, "<u4") for text in batch["text"]]
            counts = np.array([len(one) for one in ids], "int64")
            starts = start + np.cumsum(counts) - counts
            start += int(counts.sum())
            columns = [np.full(len(ids), part, "int32"), batch["doc_id"], starts, counts]
            packed = pa.array([one.astype(kind).tobytes() for one in ids], pa.binary())
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), packed], schema=_ENCODED)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            for doc_id, first, n, packed in zip(*(batch[c].to_pylist() for c in ("doc_id", "first", "n", "ids")), strict=True):
                ids = np.frombuffer(packed, f"<u{len(packed) // n}").astype("<u4")
                start = 0
                while start < n:
                    sequence, offset = divmod(first + start, length)
                    piece = ids[start : start + length - offset].tobytes()
                    size = len(piece) // 4
                    rows.append((doc_id, start, size, n, sequence, offset, zlib.crc32(piece), piece))
                    start, held = start + size, held + len(piece)
                if held > 16 << 20:
                    yield _pieces(rows)
                    rows, held = [], 0
            if rows:
                yield _pieces(rows)

    def _pieces(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), _PIECES.types, strict=True)]
        return pa.RecordBatch.from_arrays(columns, schema=_PIECES)

    encoded = stored(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            encode, "part int, doc_id long, start_in_part long, n long, ids binary"
        ),
        "packing",
    )
    parts = encoded.groupBy("part").agg(F.sum("n").alias("part_tokens"))
    before = totals_before(parts, "part", "part_tokens", "before").select("part", "before")
    # One row per task of the first pass: small enough to send everywhere at any scale.
    placed = encoded.join(F.broadcast(before), "part")
    return placed.select("doc_id", (F.col("before") + F.col("start_in_part")).alias("first"), "n", "ids").mapInArrow(
        cut,
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids_crc32 long, ids binary",
    )


def assemble_sequences(pieces: DataFrame, length: int = SEQUENCE_LENGTH, pad_id: int = 0) -> DataFrame:
    """One row per sequence: ``sequence_id``, ``n_tokens`` and its ``ids``, padded to ``length``.

    A short last sequence whose size is a power of two is left as it is: such
    shapes are already efficient for a trainer. A sequence has at most
    ``length`` pieces, so each group is small.
    """
    joined = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    ids = F.aggregate("parts", F.lit(b""), lambda whole, part: F.concat(whole, part["ids"]))
    missing = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(length - F.col("n_tokens")).cast("int")
    padding = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), missing))
    return joined.select("sequence_id", "n_tokens", F.concat(ids, padding).alias("ids"))


def packing_job(spark: SparkSession, root: str) -> DataFrame:
    """Pack the corpus into sequences and return a digest of every piece."""
    return pack_documents(read_corpus_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json")).drop("ids")
