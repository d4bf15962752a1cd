"""The text operators applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixrank.llm.common import table, written
from mixrank.llm.decontaminate import find_leaks
from mixrank.llm.filter_audit import audit_filters
from mixrank.llm.html_text import extract_text
from mixrank.llm.language_id import fit_languages, held_out, identify_languages
from mixrank.llm.near_dup import near_duplicates
from mixrank.llm.packing import pack_documents
from mixrank.llm.pii import pseudonymise
from mixrank.llm.sharding import EIGHT_SHARDS, place_documents, shard_of, with_new_shard
from mixrank.llm.substring_dedup import remove_repeats
from mixrank.llm.warc import read_archives, write_archives
from mixrank.session import scratch_path


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret behind pseudonyms, from the session setting spark.mixrank.pseudonymKey."""
    return spark.conf.get("spark.mixrank.pseudonymKey", "not secret: set your own")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur elsewhere."""
    cut = remove_repeats(table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda s, r: s + r["length"])
    return cut.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page."""
    return extract_text(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """A model fitted on the labelled documents that are not held out."""
    docs = table(spark, data_dir, "documents")
    return written(fit_languages(docs.where(~held_out(F.col("doc_id"))), tokenizer_file("byte_bpe_multi_50k.tiktoken")), "languages")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, by a model that has not seen a third of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = identify_languages(docs, language_model(spark, data_dir), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that occur in documents."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each piece of each document in sequences of 4,096 tokens, with a checksum of its ids."""
    pieces = pack_documents(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's near-duplicate group and whether it stays."""
    return near_duplicates(table(spark, data_dir, "documents"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal values replaced by pseudonyms."""
    return pseudonymise(table(spark, data_dir, "documents").select("doc_id", "text"), pseudonym_key(spark))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives and read back."""
    folder = scratch_path(spark, "warc")
    pages = table(spark, data_dir, "pages").select(F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").alias("payload"))
    records = read_archives(write_archives(pages, folder), folder, payloads=False)
    page = lambda c: F.regexp_extract(c, "^urn:record:(.*)$", 1).try_cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source in every order."""
    return audit_filters(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each document in eight shards, and its shard if there were nine.

    The id alone decides, so a ninth shard takes documents but moves none between the others.
    """
    placed = place_documents(table(spark, data_dir, "documents"), EIGHT_SHARDS)
    grown = shard_of("doc_id", with_new_shard(EIGHT_SHARDS))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown.alias("grown_shard"))
