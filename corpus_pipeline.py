"""From raw documents to packed training sequences.

Documents pass through the stages in order. Every stage is written as Parquet and
read again by the next, so a failure costs one stage at most:

* language: documents without a recognisable language go;
* near duplicates: one document of each group stays, the one with the smallest id;
* benchmark leaks: documents that hold a benchmark passage go;
* personal data: e-mail addresses, numbers and credentials are masked;
* packing: the rest becomes pieces of sequences of a fixed length.

Every stage but the last returns the columns it was given. Decisions are made by
``doc_id``: rows that share an id stay or go together, and a document without an
id is kept where it cannot be named.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.common import read_corpus_table, stored, tokenizer_file
from telemetra.llm.decontamination import benchmark_overlaps
from telemetra.llm.language import UNDETERMINED, identify_languages, train_language_model
from telemetra.llm.packing import pack_documents
from telemetra.llm.personal_data import without_personal_data
from telemetra.llm.simhash import MAX_DISTANCE, SHINGLE_WORDS, near_duplicates


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be recognised: those without a letter.

    Which language is recognised, and how surely, rejects nothing. Where no document
    has a language label, none can be learned, and all documents with letters stay.
    """
    names = ("language found", "language score")
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model, tuple(docs.columns), names)
    return found.filter(F.col(names[0]) != UNDETERMINED).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    groups = near_duplicates(docs, SHINGLE_WORDS, MAX_DISTANCE)
    return docs.join(groups.filter("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark stored beside them."""
    leaks = benchmark_overlaps(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def masked_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data in every text."""
    return without_personal_data(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark leaks", without_benchmark_leaks),
    ("personal data", masked_personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the stored documents through all stages."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
