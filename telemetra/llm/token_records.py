"""Token ids of a corpus as length-delimited binary records with an offset index.

A shard file is a sequence of records. Each record is::

    length of the payload     unsigned 64-bit
    masked checksum of length unsigned 32-bit
    payload                   document id (signed 64-bit), 1 if it has an id else 0,
                              bytes per token id (2 or 4), then the token ids
    masked checksum of payload unsigned 32-bit

All numbers are little-endian. Checksums are CRC-32, rotated and offset so that
a checksum stored inside other checksummed data does not weaken it. Training
jobs read shards from start to end, or fetch documents in any order through the
index, which is a Parquet table beside the shards.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.common import read_corpus_table, tokenizer_file, totals_before
from telemetra.llm.tokens import word_encoder
from telemetra.session import new_run_dir

INDEX_SCHEMA = "part int, shard string, offset long, bytes long, doc_id long, start_in_part long, n_tokens long"
_LENGTH = struct.Struct("<QI")
_HEADER = struct.Struct("<qBB")
_CHECK = struct.Struct("<I")


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return _LENGTH.pack(len(payload), masked_checksum(length)) + payload + _CHECK.pack(masked_checksum(payload))


def unframe(record: bytes) -> bytes:
    """The payload of one record; ValueError if the record is damaged."""
    if len(record) < _LENGTH.size + _CHECK.size:
        raise ValueError("the record is cut short")
    length, check = _LENGTH.unpack_from(record)
    if masked_checksum(record[:8]) != check or len(record) != _LENGTH.size + length + _CHECK.size:
        raise ValueError("the record's length is damaged")
    payload = record[_LENGTH.size : -_CHECK.size]
    if _CHECK.unpack(record[-_CHECK.size :])[0] != masked_checksum(payload):
        raise ValueError("the record's payload is damaged")
    return payload


def _payload(doc_id: int | None, ids: np.ndarray, width: int) -> bytes:
    return _HEADER.pack(doc_id or 0, doc_id is not None, width) + ids.astype(f"<u{width}").tobytes()


def _parse(payload: bytes) -> tuple[int | None, bytes]:
    doc_id, has_id, width = _HEADER.unpack_from(payload)
    ids = np.frombuffer(payload, f"<u{width}", offset=_HEADER.size)
    return doc_id if has_id else None, ids.astype("<u4").tobytes()


def write_token_records(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0) -> None:
    """Encode ``text`` of every document and write records in ascending ``doc_id`` order.

    A null text is encoded as an empty one; ``end_id`` ends every document.
    Documents without an id come first; rows that share an id stay together.
    Every task writes its own shard under a name that no other attempt uses, and
    the index names only the shards of attempts that Spark committed, so a task
    that is run again leaves at most an unused file.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        width = 2 if encoder.vocabulary_size <= 1 << 16 else 4
        part, shard = TaskContext.get().partitionId(), f"records-{uuid.uuid4().hex}.bin"
        end = end_id.to_bytes(4, "little")
        system, folder = fs.FileSystem.from_uri(path)
        at = start = 0
        out = None
        for batch in batches:
            rows = []
            out = out or system.open_output_stream(f"{folder}/{shard}")
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.frombuffer(encoder.encode(text.as_py()) + end, "<u4")
                record = frame(_payload(doc_id, ids, width))
                out.write(record)
                rows.append((part, shard, at, len(record), doc_id, start, len(ids)))
                at, start = at + len(record), start + len(ids)
            if rows:
                yield _batch(rows, INDEX_ARROW)
        if out:
            out.close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id").mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{path}/index")


INDEX_ARROW = pa.schema(
    [
        ("part", pa.int32()),
        ("shard", pa.string()),
        ("offset", pa.int64()),
        ("bytes", pa.int64()),
        ("doc_id", pa.int64()),
        ("start_in_part", pa.int64()),
        ("n_tokens", pa.int64()),
    ]
)
_READ_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), schema.types, strict=True)],
        schema=schema,
    )


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """The offset index, with each document's ``start`` among all token ids of the corpus."""
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = totals_before(parts, "part", "part_tokens", "before").select("part", "before")
    return index.join(before, "part").withColumn("start", F.col("before") + F.col("start_in_part")).drop("before")


def fetch_token_records(index: DataFrame, path: str) -> DataFrame:
    """Read the records that ``index`` rows name, in the order of those rows.

    Returns ``doc_id``, ``start`` and ``ids`` (little-endian unsigned 32-bit).
    Any selection or shuffle of the index will do; a damaged record is an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = fs.FileSystem.from_uri(path)
        name = source = None
        for batch in batches:
            rows, held = [], 0
            for row in batch.to_pylist():
                if row["shard"] != name:
                    if source:
                        source.close()
                    name = row["shard"]
                    source = system.open_input_file(f"{folder}/{name}")
                doc_id, ids = _parse(unframe(source.read_at(row["bytes"], row["offset"])))
                rows.append((doc_id, row["start"], ids))
                held += len(ids)
                if held > 16 << 20:
                    yield _batch(rows, _READ_ARROW)
                    rows, held = [], 0
            if rows:
                yield _batch(rows, _READ_ARROW)
        if source:
            source.close()

    wanted = index.select("shard", "offset", "bytes", "start")
    return wanted.mapInArrow(read, "doc_id long, start long, ids binary")


def read_token_records(spark: SparkSession, path: str) -> DataFrame:
    """Read every record back, each shard from start to end."""
    index = token_index(spark, path)
    shards = spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index").select("shard").distinct().count()
    by_shard = index.repartition(max(1, shards), "shard").sortWithinPartitions("shard", "offset")
    return fetch_token_records(by_shard, path)


def token_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token records and return a digest of each document read back."""
    path = new_run_dir(spark, "token-records")
    write_token_records(read_corpus_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    return read_token_records(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
