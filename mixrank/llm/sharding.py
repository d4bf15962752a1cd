"""Documents dealt to storage shards by a tree of weighted hash draws.

A document goes down from regions to racks to shards. At each level the branches
draw by a hash of the document's id and the branch's name, and the best draw for
its weight wins. A draw depends on nothing else, so when weights change,
documents only move into branches that gained or out of branches that lost.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixrank.llm.common import written

#: Regions, their racks, and the weight of each rack's shards.
Tree = dict[str, dict[str, dict[int, float]]]

#: Two regions of two racks with two equal shards each.
EIGHT_SHARDS: Tree = {f"region {r}": {f"rack {k}": {4 * r + 2 * k + s: 1.0 for s in range(2)} for k in range(2)} for r in range(2)}

#: Rows whose places in a shard are numbered together, about.
BLOCK = 10_000


def with_new_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree and one more shard, in a region of its own, so that documents move into the new shard only."""
    shards = [s for racks in tree.values() for rack in racks.values() for s in rack]
    new = max(shards, default=-1) + 1
    return tree | {f"region of shard {new}": {"rack 0": {new: weight}}}


def _branches(tree: Tree) -> Column:
    """For each inner node its branches: name, weight, and the number of the node or shard there."""
    nodes: list[list[tuple[str, float, int]]] = [[]]

    def add(parent: int, name: str, below: dict) -> float:
        nodes.append([])
        own = len(nodes) - 1
        for key, value in below.items():
            path = f"{name}/{key}"
            if isinstance(value, dict):
                add(own, path, value)
            elif value > 0:
                nodes[own].append((path, float(value), key))
        weight = sum(w for _, w, _ in nodes[own])
        if weight > 0:
            nodes[parent].append((name, weight, own))
        return weight

    for region, racks in tree.items():
        add(0, region, racks)
    if not nodes[0]:
        raise ValueError("no shard has a weight above 0")
    branch = lambda b: F.struct(F.lit(b[0]).alias("name"), F.lit(b[1]).alias("weight"), F.lit(b[2]).alias("to"))
    empty = F.array().cast("array<struct<name: string, weight: double, to: int>>")
    return F.array(*[F.array(*map(branch, node)) if node else empty for node in nodes])


def shard_of(key: Column | str, tree: Tree) -> Column:
    """The shard of a document by its id. Shards without weight get none; a null id is an id like others."""
    key = F.col(key) if isinstance(key, str) else key
    branches = _branches(tree)

    def draw(branch: Column) -> Column:
        # An exponential draw with the weight as its rate: the smallest is each branch's with a chance in proportion to weight.
        share = (F.shiftrightunsigned(F.xxhash64(key, branch["name"]), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.log(share) / branch["weight"]).alias("draw"), branch["to"].alias("to"))

    return F.aggregate(F.array(*map(F.lit, ("region", "rack", "shard"))), F.lit(0),
                       lambda at, level: F.array_min(F.transform(F.get(branches, at), draw))["to"])


def place_documents(docs: DataFrame, tree: Tree = EIGHT_SHARDS) -> DataFrame:
    """The shard of each document and its slot there, numbered from 0 without gaps.

    `docs` has doc_id and text; other columns are ignored. Returns a row per row:
    doc_id, size (UTF-8 bytes of the text and 1 more), text_crc32, shard and slot. A null text
    is empty. Rows with equal ids share a shard, rows without id do too. Repeated
    rows have slots that follow each other. No documents give no rows.
    """
    text = F.coalesce("text", F.lit(""))
    row = ["doc_id", "size", "text_crc32"]
    rows = docs.select("doc_id", (F.octet_length(text) + F.lit(1).cast("long")).alias("size"), F.crc32(text).alias("text_crc32"))
    # Repeated rows travel as one with their number.
    distinct = written(rows.groupBy(row).agg(F.count("*").alias("n")).withColumn("shard", shard_of("doc_id", tree)), "shards")
    shards = sum(len(rack) for racks in tree.values() for rack in racks.values())
    blocks = max(1, math.ceil(distinct.count() / shards / BLOCK))
    distinct = distinct.withColumn("block", F.pmod(F.xxhash64(*row), F.lit(blocks)))
    place = ["shard", "block"]
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    sizes = distinct.groupBy(place).agg(F.sum("n").alias("rows"))
    starts = sizes.select(*place, F.coalesce(F.sum("rows").over(before(Window.partitionBy("shard").orderBy("block"))), F.lit(0)).alias("start"))
    inside = F.coalesce(F.sum("n").over(before(Window.partitionBy(*place).orderBy(*row))), F.lit(0))
    first = distinct.withColumn("inside", inside).join(starts, place).withColumn("first", F.col("start") + F.col("inside"))
    # A row that occurs very often is spelled out in several tasks.
    runs = first.select(*row, "shard", "first", "n", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(BLOCK).cast("long"))).alias("copy"))
    runs = runs.repartition("doc_id", "copy")
    copies = F.sequence("copy", F.least(F.col("copy") + BLOCK, F.col("n")) - 1)
    return runs.select(*row, "shard", "first", F.explode(copies).alias("copy")).select(*row, "shard", (F.col("first") + F.col("copy")).alias("slot"))
