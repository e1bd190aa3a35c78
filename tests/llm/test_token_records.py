import os
import random
import subprocess
import sys
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from telemetra.llm import packing, token_records
from telemetra.llm.common import tokenizer_file
from telemetra.llm.tokens import WordEncoder
from telemetra.session import new_run_dir

# Made-up texts with odd white space, empty and missing values and a repeated row.
DOCS = [
    (5, "one two  three\n\n four."),
    (3, None),
    (9, ""),
    (1, "It's   here \x1c now, naïve façade 12.5 "),
    (7, "word " * 3000),
    (7, "word " * 3000),
    (None, "no id"),
]


def plain_ids(name, text, end):
    ids = Tokenizer.from_file(tokenizer_file(name)).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end], "<u4")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_by_word_ids_equal_whole_text_ids(name):
    rng = random.Random(3)
    parts = ["a", "b's", " ", "  ", "\n", "\t", "é", "1", "'ll", " ", "\x1c", "!?", "Word", ".", ",", " Ab", "<|endoftext|>", "́"]
    encoder = WordEncoder(tokenizer_file(name), max_words=50, slice_chars=40)
    whole = Tokenizer.from_file(tokenizer_file(name))
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(30)))
        assert list(np.frombuffer(encoder.encode(text), "<u4")) == whole.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_with_signs_and_line_breaks_equal_whole_text_ids(name):
    rng = random.Random(4)
    signs = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
    encoder = WordEncoder(tokenizer_file(name))
    whole = Tokenizer.from_file(tokenizer_file(name))
    for _ in range(3000):
        words = (rng.choice(["Word", "été", "s", "ll", "Straße"]) + "".join(rng.choices(signs, k=rng.randrange(5))) for _ in range(4))
        text = "".join(word + rng.choice(" \n") for word in words) + rng.choice(["", "end"])
        assert list(np.frombuffer(encoder.encode(text), "<u4")) == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_plain_words_skip_the_splitting_of_the_tokenizer():
    """Words with signs or after a line break are spelled directly; each sign run is encoded once."""
    encoder = WordEncoder(tokenizer_file("word_bpe_49k.json"))
    split = []
    plain, encoder._ids = encoder._ids, lambda texts: split.extend(texts) or plain(texts)
    encoder.encode("First (one)\nsecond?! third?! fourth")
    assert sorted(split) == [" (one)", "?!"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_starts_no_threads(name):
    """A task has one core, so threads of the tokenizer would take time from other tasks."""
    program = """
import os, sys
from telemetra.llm.tokens import word_encoder
before = len(os.listdir("/proc/self/task"))
word_encoder(sys.argv[1]).encode("one-two three-four five-six " * 10)
print(len(os.listdir("/proc/self/task")) - before)
"""
    environment = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"}
    command = [sys.executable, "-c", program, tokenizer_file(name)]
    folder = Path(__file__).parents[2]
    done = subprocess.run(command, env=environment, cwd=folder, capture_output=True, text=True, check=True, timeout=120)
    assert done.stdout.strip() == "0"


def test_records_round_trip_in_id_order(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in DOCS], "doc_id long, text string, start string")
    path = new_run_dir(spark, "records-test")
    token_records.write_token_records(docs, tokenizer_file("byte_bpe_50k.json"), path)
    rows = sorted(token_records.read_token_records(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 3, 5, 7, 7, 9]
    start, texts = 0, dict(DOCS)
    for row in rows:
        expected = plain_ids("byte_bpe_50k.json", texts[row.doc_id], 0)
        assert bytes(row.ids) == expected.tobytes()
        assert row.start == start
        start += len(expected)


def test_fetching_some_records_through_the_index(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    path = new_run_dir(spark, "records-test")
    token_records.write_token_records(docs, tokenizer_file("byte_bpe_50k.json"), path)
    some = token_records.token_index(spark, path).filter("doc_id in (9, 5)").orderBy("doc_id", ascending=False)
    assert {r.doc_id for r in token_records.fetch_token_records(some, path).collect()} == {5, 9}


def test_damaged_records_are_errors():
    record = token_records.frame(b"payload")
    assert token_records.unframe(record) == b"payload"
    for at in range(len(record)):
        with pytest.raises(ValueError):
            token_records.unframe(record[:at] + bytes([record[at] ^ 1]) + record[at + 1 :])


def test_empty_corpus(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = new_run_dir(spark, "records-test")
    token_records.write_token_records(docs, tokenizer_file("byte_bpe_50k.json"), path)
    assert token_records.read_token_records(spark, path).count() == 0
    assert packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json")).count() == 0


@pytest.mark.parametrize("length", [16, 2048])
def test_packed_sequences_hold_every_id_once(spark, length):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").repartition(3)
    pieces = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), length)
    rows = pieces.collect()
    assert all(zlib.crc32(bytes(r.ids)) == r.ids_crc32 and len(r.ids) == 4 * r.length for r in rows)
    rows.sort(key=lambda r: (r.sequence_id, r.offset))
    at = 0
    for row in rows:  # no gaps and no overlaps
        assert row.sequence_id * length + row.offset == at
        at += row.length
    texts = dict(DOCS)
    for doc_id in {r.doc_id for r in rows} - {7}:
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        assert b"".join(bytes(r.ids) for r in own) == plain_ids("word_bpe_49k.json", texts[doc_id], 1).tobytes()
        assert {r.doc_tokens for r in own} == {sum(r.length for r in own)}
    assert at == sum(len(plain_ids("word_bpe_49k.json", text, 1)) for _, text in DOCS)
    sequences = packing.assemble_sequences(pieces, length, pad_id=7).orderBy("sequence_id").collect()
    assert [s.n_tokens for s in sequences[:-1]] == [length] * (len(sequences) - 1)
    last = sequences[-1]
    assert len(last.ids) == 4 * (last.n_tokens if last.n_tokens.bit_count() == 1 else length)
    assert b"".join(bytes(s.ids) for s in sequences)[: 4 * at] == b"".join(bytes(r.ids) for r in rows)


def test_tokenizer_folder_is_set():
    assert os.path.isdir(os.environ["TOKENIZER_DIR"])
