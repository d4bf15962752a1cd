"""Test items that occur inside documents, with Spark expressions only.

An item is found in a document if at least 75 % of its distinct five-word
shingles are there, however long the document is. Items are partitioned by
size. The MinHash sketch of an item holds its smallest shingle hashes, just as
many as its size allows to be missing, plus one: a document that contains the
item then holds at least one of them. Looking those up gives all candidates,
and these are verified on the shingles themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixrank.llm.common import small_side, written

WIDTH = 5
#: Least share of an item's shingles, in percent.
CONTAINED = 75


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[\x20\x09-\x0D]+", -1), "")


def _places() -> Column:
    return F.expr(f"if(size(words) = 0, array(), sequence(0, greatest(size(words) - {WIDTH}, 0)))")


def _hashes() -> Column:
    """Hashes of the shingles of column words; fewer words than a shingle are one."""
    return F.transform(_places(), lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(WIDTH))))


def _shingles() -> Column:
    return F.array_distinct(F.transform(_places(), lambda i: F.array_join(F.slice("words", i + 1, WIDTH), " ")))


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a document and an item it contains: doc_id, item_id, n_shared, n_shingles, containment.

    `docs` has doc_id and text, `items` item_id and text; other columns are
    ignored. Words are lower-cased and parted by ASCII white space. An item of
    fewer than five words is only found in a document that consists of the same
    words; one without words is never found. Rows without doc_id or item_id are
    passed over. Of rows that share an id, each text counts, and the highest
    containment is returned.
    """
    tests = items.where("item_id is not null").select("item_id", _words("text").alias("words")).where("size(words) > 0")
    tests = tests.select("item_id", F.array_sort(F.array_distinct(_hashes())).alias("hashes"), _shingles().alias("shingles"))
    tests = written(tests.withColumn("n", F.size("shingles")), "items")
    missing = F.floor(F.col("n") * (100 - CONTAINED) / 100)
    sketches = tests.select("item_id", F.explode(F.slice("hashes", 1, (missing + 1).cast("int"))).alias("hash"))
    sketches = small_side(written(sketches, "sketches"))

    texts = docs.where("doc_id is not null").select("doc_id", "text")
    probes = texts.select("doc_id", _words("text").alias("words")).select("doc_id", F.explode(_hashes()).alias("hash"))
    pairs = written(probes.join(sketches, "hash").select("doc_id", "item_id").distinct(), "candidates")

    listed = written(pairs.groupBy("doc_id").agg(F.collect_set("item_id").alias("found")), "listed")
    rows = texts.join(small_side(listed, 64), "doc_id").select("doc_id", "found", _words("text").alias("words")) \
        .select("doc_id", "found", _shingles().alias("present"))
    rows = rows.select("doc_id", "present", F.explode("found").alias("item_id"))
    shared = F.size(F.array_intersect("shingles", "present"))
    return rows.join(small_side(tests, 4000), "item_id") \
        .select("doc_id", "item_id", shared.cast("long").alias("n_shared"), F.col("n").cast("long").alias("n_shingles")) \
        .where(100 * F.col("n_shared") >= CONTAINED * F.col("n_shingles")) \
        .groupBy("doc_id", "item_id").agg(F.max(F.struct(F.col("n_shared") / F.col("n_shingles"), "n_shared", "n_shingles")).alias("best")) \
        .select("doc_id", "item_id", "best.n_shared", "best.n_shingles", F.col("best.col1").alias("containment"))
