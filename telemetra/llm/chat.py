"""Chat records of different layouts, turned into one training format.

Sources name and nest their fields differently. The paths of all fields that the
known layouts use are hashed into a fingerprint of the source's schema, and the
fingerprint selects the mapping that reads the source into canonical turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN_END = "</turn>"
_HEADER = re.compile(r"### ((?:[^\\\n]|\\.)*+)\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def _said(*turns: tuple[str, str]) -> Column:
    """An array of turns from (role, field) pairs; absent answers and inputs are left out."""
    return F.filter(
        F.array(*(F.struct(F.lit(role).alias("role"), F.col(field).alias("text")) for role, field in turns)),
        lambda turn: turn["text"].isNotNull(),
    )


def _listed(field: str, role: str, text: str, names: dict[str, str] | None = None) -> Column:
    """The turns listed in ``field``; ``names`` gives the canonical names of roles called otherwise."""

    def canonical(said: Column) -> Column:
        for other, name in (names or {}).items():
            said = F.when(said == other, name).otherwise(said)
        return said

    return F.transform(field, lambda turn: F.struct(canonical(turn[role]).alias("role"), turn[text].alias("text")))


SPEAKERS = {"human": "user", "gpt": "assistant"}
#: Field paths of each known layout, and the turns they hold.
LAYOUTS = [
    (("role", "text", "turn"), lambda: F.array(F.struct("role", "text"))),
    (("messages[].content", "messages[].role"), lambda: _listed("messages", "role", "content")),
    (("conversations[].from", "conversations[].value"), lambda: _listed("conversations", "from", "value", SPEAKERS)),
    (("prompt", "response"), lambda: _said(("user", "prompt"), ("assistant", "response"))),
    (("completion", "prompt"), lambda: _said(("user", "prompt"), ("assistant", "completion"))),
    (("instruction", "output"), lambda: _said(("user", "instruction"), ("assistant", "output"))),
    (("input", "instruction", "output"), lambda: _said(("user", "instruction"), ("user", "input"), ("assistant", "output"))),
]


def field_paths(schema: T.DataType, prefix: str = "") -> list[str]:
    """The paths of all leaf fields, as in ``messages[].role``."""
    if isinstance(schema, T.ArrayType):
        return field_paths(schema.elementType, prefix + "[]")
    if isinstance(schema, T.StructType):
        dot = "." if prefix else ""
        return [path for f in schema.fields for path in field_paths(f.dataType, f"{prefix}{dot}{f.name}")]
    return [prefix]


def fingerprint(paths: list[str]) -> str:
    """A hash of the paths of the largest known layout among them; other fields make no difference."""
    fitting = [layout for layout, _ in LAYOUTS if set(layout) <= set(paths)]
    return hashlib.sha256("\n".join(sorted(max(fitting, key=len, default=()))).encode()).hexdigest()


def canonical_turns(source: DataFrame, key: str = "conv_id") -> DataFrame:
    """``conv_id``, ``turn``, ``place``, ``role`` and ``text`` of every turn of a source of any known layout.

    Turns are ordered by ``turn`` (null without such a column), then ``place`` in
    their record. Null roles and texts become empty. ValueError if no layout fits.
    """
    mappings = {fingerprint(list(paths)): turns for paths, turns in LAYOUTS}
    turns = mappings.get(fingerprint(field_paths(source.schema)))
    if turns is None:
        raise ValueError(f"no known chat layout has these fields: {field_paths(source.schema)}")
    number = F.col("turn").cast("long") if "turn" in source.columns else F.lit(None).cast("long")
    spread = source.select(F.col(key).alias("conv_id"), number.alias("turn"), F.posexplode(turns()).alias("place", "said"))
    said = [F.coalesce(f"said.{part}", F.lit("")).alias(part) for part in ("role", "text")]
    return spread.select("conv_id", "turn", "place", *said)


def escape(text: str) -> str:
    """Break up control strings with backslashes, and double the text's own backslashes."""
    return text.replace("\\", "\\\\").replace("###", "\\#\\#\\#").replace(TURN_END, "<\\/turn>")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_turns(turns: list[tuple[str, str]], learned: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """One training text from (role, text) turns, and the spans under the loss mask: the ``learned`` role's texts."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        header, body = "### " + escape(role).replace("\n", "\\\n") + "\n", escape(text)
        if role == learned:
            spans.append((at + len(header), at + len(header) + len(body)))
        parts += [header, body, TURN_END, "\n"]
        at += len(header) + len(body) + len(TURN_END) + 1
    return "".join(parts), spans


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted text, exactly as they were given."""
    turns = []
    for part in formatted.split(TURN_END + "\n")[:-1]:
        header = _HEADER.match(part)
        turns.append((unescape(header[1]), unescape(part[header.end() :])))
    return turns


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss_spans`` of every conversation of canonical turns.

    A conversation becomes one row, as trainers read it. Turns that share a
    number are ordered by their place, role and text.
    """
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            built = [format_turns([(turn["role"], turn["text"]) for turn in turns.as_py()]) for turns in batch["turns"]]
            spans = [[{"start": a, "end": b} for a, b in spans] for _, spans in built]
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array([text for text, _ in built], pa.string()), pa.array(spans, pa.list_(span))],
                names=["conv_id", "formatted", "loss_spans"],
            )

    ordered = F.sort_array(F.collect_list(F.struct("turn", "place", "role", "text")))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return turns.groupBy("conv_id").agg(ordered.alias("turns")).mapInArrow(
        build, f"conv_id {kind}, formatted string, loss_spans array<struct<start: long, end: long>>"
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """A digest of what formatted conversations hold, read from the formatted texts and loss spans alone."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["formatted"].to_pylist(), batch["loss_spans"].to_pylist(), strict=True):
                turns = parse_turns(text)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                learned = "".join(unescape(text[span["start"] : span["end"]]) for span in spans)
                hashes = [hashlib.sha256(part.encode("utf-8")).hexdigest() for part in (said, learned)]
                rows.append((len(turns), hashes[0], len(learned), hashes[1], len(text)))
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)]
            names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *columns], names=["conv_id", *names])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(
        digest,
        f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def chat_digest(source: DataFrame) -> DataFrame:
    """Format a source's conversations and report what the formatted texts hold."""
    return read_back(format_conversations(canonical_turns(source)))
