"""How text filters act together: what each one removes in every order they could run in.

A document is reduced to the set of filters it fails. Documents with equal sets
are counted as one cell, so a part of the corpus has at most 32 cells, and each
cell is folded through all 120 orders of the filters at once.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixrank.llm.common import written

#: Letter and meaning of each filter: what makes a document fail it.
FILTERS = {
    "A": "under 50 words",
    "B": "under 65 % of the words are distinct",
    "C": "over 5 % of the characters are capitals A to Z",
    "D": "holds one of # $ % & * |",
    "E": "its text is that of a document with a smaller doc_id",
}
ORDERS = ["".join(p) for p in itertools.permutations(FILTERS)]

#: What is counted for each order and step, besides the order, the step and its filter.
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def own_failures(text: Column) -> Column:
    """The letters of the filters A to D that a text fails."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    tests = {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 5 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }
    return F.concat(*[F.when(test, letter).otherwise("") for letter, test in tests.items()])


def failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each document's part, the letters of the filters it fails, and whether it is good or toxic."""
    text = F.coalesce("text", F.lit(""))
    rows = written(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), own_failures(text).alias("own"),
                               F.unhex(F.sha2(text, 256)).alias("digest")), "failures")
    known = rows.where("doc_id is not null")
    # The first document of each text is found by text and id together, so that copies of one text spread over all tasks.
    first = known.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = known.join(first, ["digest", "doc_id"], "left").join(marks, "doc_id", "left")
    copy = F.when(F.col("first").isNull(), "E").otherwise("")
    is_true = lambda c: F.coalesce(c, F.lit(False)).alias(c)
    return marked.select("part", F.concat("own", copy).alias("fails"), is_true("good"), is_true("toxic")).unionByName(
        rows.where("doc_id is null").select("part", F.col("own").alias("fails"), F.lit(False).alias("good"), F.lit(False).alias("toxic")))


def _steps(order: Column) -> Column:
    """What one cell adds to the counts of each step of one order."""
    none, no, good, toxic = F.lit(0).cast("long"), F.col("n"), F.col("good"), F.col("toxic")

    def step(state: Column, letter: Column) -> Column:
        fails, gone = F.col("fails").contains(letter), state["gone"]
        here = fails & ~gone
        row = F.struct(
            order.alias("filter_order"), (F.size(state["rows"]) + 1).alias("step"),
            F.when(gone | fails, none).otherwise(no).alias("kept"), F.when(here, no).otherwise(none).alias("removed"),
            F.when(fails & gone, no).otherwise(none).alias("redundant"), F.when(F.col("fails") == letter, no).otherwise(none).alias("unique_fails"),
            F.when(here, good).otherwise(none).alias("good_lost"), F.when(here, toxic).otherwise(none).alias("toxic_lost"))
        return F.struct((gone | fails).alias("gone"), F.concat(state["rows"], F.array(row)).alias("rows"))

    row_type = "array<struct<filter_order: string, step: int, " + ", ".join(f"{c}: bigint" for c in COUNTS) + ">>"
    start = F.struct(F.lit(False).alias("gone"), F.array().cast(row_type).alias("rows"))
    return F.aggregate(F.split(order, ""), start, step)["rows"]


def _added(a: Column, b: Column) -> Column:
    """Two cells' counts, summed step by step."""
    return F.zip_with(a, b, lambda x, y: F.struct(x["filter_order"].alias("filter_order"), x["step"].alias("step"),
                                                  *[(x[c] + y[c]).alias(c) for c in COUNTS]))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes at every step of every order, for each source.

    `docs` has doc_id, text and source, `labels` doc_id, quality and toxic; other
    columns are ignored. Returns a row per part (a source; null counts as
    empty), filter_order and step: how many documents are kept after the step,
    removed there, redundant (they fail its filter but went earlier), fail only
    its filter, and how many good and toxic ones it removes; shapley is what its
    filter removes in all 120 orders together.

    A null text is empty. Documents without doc_id are no copies and have none.
    Repeated rows count as often as they occur; rows that share doc_id and text
    are no copies of each other. A document is good or toxic if any of its
    labels says so. Without documents there are no rows.
    """
    cells = failures(docs, labels).groupBy("part", "fails").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    folded = cells.select("part", F.flatten(F.transform(F.lit(ORDERS), _steps)).alias("steps"))
    # A part has 32 cells at most.
    summed = folded.groupBy("part").agg(F.collect_list("steps").alias("cells")).select(
        "part", F.aggregate(F.slice("cells", 2, F.size("cells")), F.get("cells", F.lit(0)), _added).alias("steps"))
    steps = summed.select("part", F.explode("steps").alias("s")).select("part", "s.*")
    same_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return steps.withColumn("shapley", F.sum("removed").over(same_filter))
