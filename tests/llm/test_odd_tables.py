"""Every corpus operator and pipeline stage on empty tables, odd rows and clashing column names."""

import pytest

import corpus_pipeline
from telemetra.llm import decontamination, language, neighbours, packing, quality, sentence_spans, simhash
from telemetra.llm import personal_data as P
from telemetra.llm.common import tokenizer_file

# Columns that the operators use for themselves.
CLASHING = ["words", "key", "part", "row", "hash", "start", "n", "ids", "fingerprint", "component_id", "spans", "score", "lang_pred", "item_id"]
SCHEMA = ", ".join(["doc_id long, text string, lang string, n_chars int", *(f"{name} string" for name in CLASHING)])
LONG = "many words of a very long text " * 20000
# Made-up rows: nulls, an empty and a very long text, repeated rows and ids.
ROWS = [(None, None, None, None), (1, None, "en", 0), (2, "", None, 0), (3, LONG, "en", None), (4, "short", "en", 5), (4, "short", "en", 5), (4, "other", "de", 5), (None, "no id", "de", 5)]


@pytest.fixture(params=["odd", "empty"])
def docs(spark, request):
    rows = [(*row, *("x" for _ in CLASHING)) for row in ROWS] if request.param == "odd" else []
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def root(spark, tmp_path):
    spark.createDataFrame([(1, "x"), (None, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1], ids=[name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_the_columns(spark, docs, root, name, stage):
    found = stage(spark, docs, root)
    assert found.schema.names == docs.columns
    assert (found.count() > 0) == (docs.count() > 0)


def test_operators_return_every_document(docs):
    rows = docs.count()
    benchmark = docs.select("item_id", "text", "doc_id")
    assert language.identify_languages(docs, language.train_language_model(docs)).count() == rows
    assert quality.score_quality(docs, quality.train_quality_model(docs)).count() == rows
    assert simhash.near_duplicates(docs).count() == rows
    assert P.personal_data_spans(docs).count() == rows
    assert sentence_spans.remove_repeated_spans(docs).count() == rows
    assert packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json")).filter("start = 0").count() == rows
    assert decontamination.benchmark_overlaps(docs, benchmark).filter("doc_id = 3").count() == (rows > 0)


def test_no_vectors(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<double>, part int, leaf int")
    assert neighbours.nearest_vectors(table, neighbours.F.lit(True)).count() == 0
