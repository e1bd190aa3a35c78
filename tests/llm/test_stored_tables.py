"""What the jobs return for stored tables, against plain code that shares nothing with them."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from telemetra.llm import chat, personal_data, simhash, token_records
from telemetra.llm.common import tokenizer_file
from tests.conftest import data_root
from tests.llm.test_simhash import plain_components, plain_fingerprint

TABLES = pytest.mark.parametrize("sf", ["sf0.001", "odd"])


def stored(spark, sf, name):
    return spark.read.parquet(os.path.join(data_root(sf), f"{name}.parquet")).collect()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@TABLES
def test_token_records(spark, sf):
    tokenizer, start, expected = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), 0, []
    for doc in sorted(stored(spark, sf, "documents"), key=lambda doc: doc.doc_id):
        ids = np.array([*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0], "<u4")
        expected.append((doc.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    found = token_records.token_records_job(spark, data_root(sf)).select("doc_id", "start", "n_tokens", "ids_crc32")
    assert sorted(map(tuple, found.collect())) == expected


def test_near_duplicates(spark):
    prints = [(doc.doc_id, plain_fingerprint(doc.text)) for doc in stored(spark, "sf0.001", "documents")]
    groups = plain_components(prints, 2)
    found = simhash.near_duplicates_job(spark, data_root("sf0.001")).select("doc_id", "fingerprint", "component_id")
    assert sorted(map(tuple, found.collect())) == sorted((doc_id, f"{value:016x}", groups[doc_id]) for doc_id, value in prints)


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text, digits: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda text, digits: all(int(part) <= 255 for part in text.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda text, digits: 12 <= len(digits) <= 19 and luhn(digits)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda text, digits: 9 <= len(digits) <= 15),
}


@TABLES
def test_personal_data(spark, sf):
    expected = {}
    for doc in stored(spark, sf, "documents"):
        spans, counts = [], []
        for place, (kind, (pattern, valid)) in enumerate(KINDS.items()):
            found = [m for m in re.finditer(pattern, doc.text or "") if valid(m[0], re.sub("[^0-9]", "", m[0]))]
            spans += [(m.start(), place, f"{kind}:{m.start()}:{m.end()}") for m in found]
            counts.append(len(found))
        expected[doc.doc_id] = (*counts, sha256(",".join(span for _, _, span in sorted(spans))))
    assert sum(row[0] for row in expected.values()) > 0
    found = personal_data.personal_data_job(spark, data_root(sf)).collect()
    assert {row.doc_id: (row.n_email, row.n_ip, row.n_card, row.n_phone, row.base_sha256) for row in found} == expected


def test_chat_digests(spark):
    turns = {}
    for row in sorted(stored(spark, "sf0.001", "conversations"), key=lambda row: (row.conv_id, row.turn)):
        turns.setdefault(row.conv_id, []).append((row.role, row.text or ""))
    expected = {}
    for conv, said in turns.items():
        answers = "".join(text for role, text in said if role == "assistant")
        expected[conv] = (len(said), sha256("".join(f"{role}\n{text}\n" for role, text in said)), len(answers), sha256(answers))
    found = chat.chat_digest(spark.read.parquet(os.path.join(data_root("sf0.001"), "conversations.parquet"))).collect()
    assert {row.conv_id: (row.n_turns, row.turns_sha256, row.loss_chars, row.loss_sha256) for row in found} == expected
