"""Personal data in texts: anchors found by one automaton, grown by small parsers.

An Aho-Corasick automaton finds every at-sign, plus sign, digit, address scheme
and identifier cue in one pass. Each anchor is handed to the parser of its kind,
which reads outwards from it and decides where the item begins and ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.common import read_corpus_table

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "login", "account")
BASE_KINDS = KINDS[:4]
#: Words that announce an account number, key or password.
CUES = ("account", "iban", "passport", "ssn", "token", "api key", "api_key", "apikey", "secret", "password")
SCHEMES = ("http://", "https://", "ftp://", "ssh://")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGITS = re.compile(r"[0-9]++")
_IP = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_USER = re.compile(r"[^\s/@:]{1,256}:[^\s/@]{1,256}@[^\s/]{1,256}")
_VALUE = re.compile(r"""(?: (?:number|no\.?|id))?[ ]?[:=#]?[ ]?["']?([A-Za-z0-9_-]{6,128})(?![A-Za-z0-9_-])""")


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign, kind in (("@", "email"), ("+", "phone"), *((digit, "digit") for digit in "0123456789")):
        found.add_word(sign, (kind, 1))
    for scheme in SCHEMES:
        found.add_word(scheme, ("login", len(scheme)))
    for cue in CUES:
        for form in {cue, cue.capitalize(), cue.upper()}:
            found.add_word(form, ("account", len(form)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _only_digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def find_personal_data(text: str) -> list[tuple[int, str, int]]:
    """All spans of a text as (start, kind, end), by start and then in the order of ``KINDS``.

    Spans of one kind never overlap. ``email``: a mailbox and a dotted domain;
    ``ip``: four numbers up to 255; ``card``: 12 to 19 digits with a right check
    digit; ``phone``: a plus sign and 9 to 15 digits; ``login``: user and
    password inside an address; ``account``: a value with a digit after a cue.
    """
    spans = []
    past = dict.fromkeys(KINDS, 0)  # up to where each kind has read
    for at, (kind, size) in _anchors().iter(text):
        if kind == "digit":
            if at >= past["ip"]:
                if match := _IP.match(text, at):
                    past["ip"] = match.end()
                    if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match.groups()):
                        spans.append((at, "ip", match.end()))
                else:
                    past["ip"] = _DIGITS.match(text, at).end()
            if at >= past["card"]:
                match = _CARD.match(text, at)
                past["card"] = match.end() if match else at + 1
                if match and match.end() - at >= 12:
                    digits = _only_digits(match[0])
                    if 12 <= len(digits) <= 19 and luhn(digits):
                        spans.append((at, "card", match.end()))
        elif kind == "email":
            if (match := _DOMAIN.match(text, at + 1)) and at >= past["email"]:
                start = at
                while start > past["email"] and text[start - 1] in _LOCAL:
                    start -= 1
                if start < at:
                    spans.append((start, "email", match.end()))
                    past["email"] = match.end()
        elif kind == "phone":
            if (match := _PHONE.match(text, at)) and 9 <= len(_only_digits(match[0])) <= 15:
                spans.append((at, "phone", match.end()))
        elif kind == "login":
            if (match := _USER.match(text, at + 1)) and at >= past["login"]:
                spans.append((at + 1 - size, "login", match.end()))
                past["login"] = match.end()
        elif at >= past["account"]:
            before = text[at - size] if at >= size else " "
            match = _VALUE.match(text, at + 1)
            if match and not before.isalnum() and _DIGITS.search(match[1]):
                spans.append((match.start(1), "account", match.end(1)))
                past["account"] = match.end(1)
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[1])))


def mask_personal_data(text: str) -> str:
    """The text with each stretch of personal data replaced by its kind, as in ``<EMAIL>``.

    Overlapping spans become one placeholder, named for the one that starts first.
    """
    parts, at = [], 0
    for start, kind, end in find_personal_data(text):
        if start >= at:
            parts += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def personal_data_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (start, kind, end in code points) of every document; null texts have none."""
    spans = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [dict(zip(("start", "kind", "end"), span, strict=True)) for span in find_personal_data(text.as_py() or "")]
                for text in batch["text"]
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, spans)], names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        find, "doc_id long, spans array<struct<start: long, kind: string, end: long>>"
    )


def without_personal_data(docs: DataFrame) -> DataFrame:
    """The same rows and columns with personal data masked in ``text``; ``n_chars``, if there, is counted anew."""
    place = docs.columns.index("text")

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if text is None else mask_personal_data(text) for text in batch.columns[place].to_pylist()]
            columns = [*batch.columns[:place], pa.array(texts, pa.string()), *batch.columns[place + 1 :]]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    masked = docs.mapInArrow(mask, docs.schema)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Count the personal data of every stored document and name where it stands."""
    found = personal_data_spans(read_corpus_table(spark, root, "documents"))
    base = F.filter("spans", lambda span: span["kind"].isin(*BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
