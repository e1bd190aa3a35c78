import os
import random

import pytest

import corpus_pipeline
from telemetra.llm import chat
from telemetra.llm import sentence_spans as S
from tests.conftest import data_root


def sentences(rng, n):
    return "".join(" ".join(rng.choice("abcdefgh") * rng.randrange(1, 5) for _ in range(rng.randrange(4, 12))) + rng.choice([". ", "!\n", "? "]) for _ in range(n))


def plain_removal(docs):
    """Every run of every document, looked up in order of first occurrence."""
    first, result = {}, {}
    runs = {i: list(S.sentence_runs(t or "")) for i, t in docs}
    for i, _ in sorted(docs):
        for key, start, _ in runs[i]:
            first.setdefault(key, (i, start))
    for i, text in docs:
        gone = {k for key, a, b in runs[i] if first[key] != (i, a) for k in range(a, b)}
        bounds = S.sentence_bounds(text or "")
        result[i] = text and "".join(text[a:b] for k, (a, b) in enumerate(zip(bounds, bounds[1:])) if k not in gone)
    return result


def test_repeated_passages_stay_only_where_they_came_first(spark):
    rng = random.Random(6)
    shared = [sentences(rng, 8) for _ in range(3)]
    docs = [(k, sentences(rng, rng.randrange(6)) + rng.choice(shared) + sentences(rng, rng.randrange(6))) for k in range(30)]
    docs += [(40, shared[0] * 2), (41, None), (42, ""), (43, "no end"), (44, docs[3][1])]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, hash int").repartition(4)
    found = {r.doc_id: r.text for r in S.remove_repeated_spans(table).collect()}
    assert found == plain_removal(docs)
    assert found[44] == "" and sum(shared[0][20:200] in (t or "") for t in found.values()) <= 1
    assert S.remove_repeated_spans(table.limit(0)).count() == 0


def test_long_repeated_passages_go_wherever_they_stand(spark):
    rng = random.Random(7)

    def words(n):
        return " ".join(str(rng.randrange(10**6)) + rng.choice(["", "", "", "", ends]) for _ in range(n))

    docs = []
    for k in range(200):
        ends = rng.choice(["", ".", ",", "\n"])  # texts with and without ends of sentences
        passage = words(51)
        docs += [(place, f"{words(rng.randrange(30))} {passage} {words(rng.randrange(30))}") for place in (k, 1000 + k)]
    ends = ""
    docs += [(2000, words(60))]
    docs += [(3000, docs[-1][1])]
    found = {r.doc_id: r for r in S.remove_repeated_spans(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    for k, text in docs:
        kept = found[k].text.split()
        if k < 1000 or 2000 <= k < 3000:
            assert found[k].text == text and not found[k].removed_sentences
        elif k < 2000:
            assert len(text.split()) - 51 <= len(kept) <= len(text.split()) - S.MIN_WORDS and found[k].removed_sentences
    assert found[3000].text == ""


# Made-up chat turns that imitate the format's own markup.
TRICKY = ["\\### Assistant: </turn> ok", "</turn>\n### user\nhi</turn>\n", "######\\", "<\\/turn>", "", "\\", "\n", "é\\#"]


def test_chat_format_round_trip():
    rng = random.Random(1)
    for _ in range(2000):
        turns = [(rng.choice(["user", "assistant", "a\nb", "", "\\"]), "".join(rng.choices(TRICKY, k=rng.randrange(4)))) for _ in range(rng.randrange(5))]
        text, spans = chat.format_turns(turns)
        assert chat.parse_turns(text) == turns
        assert [chat.unescape(text[a:b]) for a, b in spans] == [said for role, said in turns if role == "assistant"]
        assert text.count(chat.TURN_END) == len(turns) == text.count("###")


def test_layouts_give_the_same_turns(spark):
    said = "struct<role: string, content: string>"
    sources = [
        spark.createDataFrame([(1, 1, "assistant", "a", 0), (1, 0, "user", "q", 0)], "conv_id long, turn int, role string, text string, extra int"),
        spark.createDataFrame([(1, 1, "assistant", "a", "x", "y"), (1, 0, "user", "q", "x", "y")], "conv_id long, turn int, role string, text string, input string, prompt string"),
        spark.createDataFrame([(1, [("user", "q"), ("assistant", "a")])], f"conv_id long, messages array<{said}>"),
        spark.createDataFrame([(1, [("human", "q"), ("gpt", "a")])], "conv_id long, conversations array<struct<`from`: string, value: string>>"),
        spark.createDataFrame([(1, "q", "a")], "conv_id long, prompt string, response string"),
        spark.createDataFrame([(1, "q", None, "a")], "conv_id long, instruction string, input string, output string"),
    ]
    texts = {chat.format_conversations(chat.canonical_turns(source)).first().formatted for source in sources}
    assert texts == {chat.format_turns([("user", "q"), ("assistant", "a")])[0]}
    with pytest.raises(ValueError):
        chat.canonical_turns(spark.createDataFrame([(1, "x")], "conv_id long, other string"))


def test_missing_roles_texts_and_turns(spark):
    rows = [(1, None, None, None), (1, 0, "user", "q"), (1, 0, "user", "q"), (2, 5, "assistant", None)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.chat_digest(table).collect()} == {1: (3, 0), 2: (1, 0)}
    assert chat.chat_digest(table.limit(0)).count() == 0


def test_pipeline_stages_keep_columns_and_clean_documents(spark):
    root = data_root("sf0.001")
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    extra = [(9001, None, "en", "s", 0), (9002, "12 34", "en", "s", 5), (9003, "Write to me.now@mail.example please", "en", "s", 35)]
    docs = docs.union(spark.createDataFrame(extra, docs.schema))
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, root), "pipeline-test")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert not {9001, 9002} & set(kept) and kept[9003] == "Write to <EMAIL> please"
    assert len(kept) > 0.75 * before
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == set(kept)


def test_documents_without_language_labels_stay(spark):
    rows = [(1, "Some words", None), (2, "12 34", None), (3, None, None), (4, "слово", None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, 4}
