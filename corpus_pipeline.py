"""From raw documents to training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a table that is written and
read again as the next one's documents. All but the last keep the columns of
`documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixrank.llm import queries
from mixrank.llm.common import small_side, table, written
from mixrank.llm.decontaminate import find_leaks
from mixrank.llm.language_id import UNKNOWN, identify_languages
from mixrank.llm.near_dup import near_duplicates
from mixrank.llm.packing import pack_documents
from mixrank.llm.pii import pseudonymise


def in_a_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is in some language; null texts and texts without letters go."""
    model = queries.language_model(spark, data_dir)
    found = identify_languages(docs, model, queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return found.where(F.col("lang_pred") != UNKNOWN).select(docs.columns)


def _without(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    return docs.join(small_side(written(ids.select("doc_id").distinct(), name)), "doc_id", "left_anti").select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    return _without(docs, near_duplicates(docs).where("not kept"), "duplicates")


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    return _without(docs, find_leaks(docs, table(spark, data_dir, "benchmark")), "leaks")


def with_pseudonyms(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The same documents with personal values replaced. n_chars follows the new text."""
    new = pseudonymise(docs, queries.pseudonym_key(spark))
    return new.withColumn("n_chars", F.when(F.col("n_replaced") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")).select(docs.columns)


def as_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 4,096."""
    return pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", in_a_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark items", without_benchmark_items),
    ("personal data", with_pseudonyms),
    ("packing", as_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the documents of a data folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
