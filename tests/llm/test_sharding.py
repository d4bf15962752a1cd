"""Sharding: whole rows, gapless slots, shares by weight, and what moves when weights change."""
from collections import Counter, defaultdict

import zlib

from pyspark.sql import functions as F

from mixrank.llm import sharding
from mixrank.llm.sharding import EIGHT_SHARDS, place_documents, shard_of, with_new_shard


def test_each_row_has_a_slot(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK", 7)
    rows = [(i, f"text {i}", 1) for i in range(500)] + [(3, "copy", 2)] * 100 + [(3, "text 3", 1), (None, None, None), (None, "ü", 0), (5, "", 0)]
    got = place_documents(spark.createDataFrame(rows, "doc_id long, text string, shard int")).collect()
    want = Counter((d, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for d, t, _ in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == want
    slots, shards = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        shards[r.doc_id].add(r.shard)
    assert set(slots) == set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())


def test_no_documents(spark):
    assert place_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_only_changed_branches_move_documents(spark):
    heavier = {**EIGHT_SHARDS, "region 1": {"rack 0": {4: 1.0, 5: 3.0}, "rack 1": {6: 1.0, 7: 1.0}}}
    drained = {**EIGHT_SHARDS, "region 0": {"rack 0": {0: 1.0, 1: 0.0}, "rack 1": {2: 1.0, 3: 1.0}}}
    trees = {"old": EIGHT_SHARDS, "grown": with_new_shard(EIGHT_SHARDS), "heavier": heavier, "drained": drained}
    rows = spark.range(40_000).select(*[shard_of("id", t).alias(n) for n, t in trees.items()]).groupBy(*trees).agg(F.count("*").alias("n")).collect()
    share = lambda name: Counter({s: sum(r.n for r in rows if r[name] == s) / 40_000 for s in {r[name] for r in rows}})
    assert all(abs(s - 1 / 8) < 0.01 for s in share("old").values())
    assert abs(share("grown")[8] - 1 / 9) < 0.01 and abs(share("heavier")[5] - 3 / 10) < 0.012 and share("drained")[1] == 0
    assert all(r.grown in (r.old, 8) for r in rows)
    # Region 0 is as it was: it only gives documents away.
    assert all(r.heavier == r.old or r.heavier >= 4 for r in rows)
    # Within region 1, rack 1 is as it was: its shards exchange nothing.
    assert not any(r.old in (6, 7) and r.heavier in (6, 7) and r.old != r.heavier for r in rows)
