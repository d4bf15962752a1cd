"""Repeated strings and near-duplicates against brute force. All texts are made up."""
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from mixrank.llm.near_dup import _paired_blocks, near_duplicates
from mixrank.llm.substring_dedup import WINDOW, remove_repeats

DOCS = "doc_id long, text string, id string, component int"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 8))) for _ in range(n)]


def expected_cut(texts: list[bytes]) -> list[bytes]:
    starts: dict[bytes, int] = {}
    for t in texts:
        for i in range(len(t) - WINDOW + 1):
            starts[t[i:i + WINDOW]] = starts.get(t[i:i + WINDOW], 0) + 1
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - WINDOW + 1):
            if starts[t[i:i + WINDOW]] > 1:
                gone[i:i + WINDOW] = [True] * WINDOW
        out.append(bytes(b for b, g in zip(t, gone) if not g))
    return out


@pytest.mark.parametrize("bucket_texts", [50_000, 1])
def test_repeated_strings_go_everywhere(spark, bucket_texts):
    rng = random.Random(3)
    shared, other = " ".join(words(rng, 150)), " ".join(words(rng, 90))
    texts = [None, "", "short", shared, shared, other[:WINDOW - 1], other, "ab" * 600, "x" * 399, "x" * 400,
             " ".join(words(rng, 60)) + shared[50:600] + " ".join(words(rng, 60)), shared[:450] + other + shared[300:],
             "é" + other[3:430] + "tail"]
    rows = [(i, t, "clash", i) for i, t in enumerate(texts)] + [(None, other[:410], None, None)]
    found = remove_repeats(spark.createDataFrame(rows, DOCS), bucket_texts).collect()
    want = expected_cut([(r[1] or "").encode() for r in rows])
    assert {r.doc_id: bytes(r.kept) for r in found} == {r[0]: w for r, w in zip(rows, want)}
    assert all(len(r.kept) + sum(s.length for s in r.removed) == len((rows[i][1] or "").encode())
               for r in found for i in [len(texts) if r.doc_id is None else r.doc_id])


def test_nothing_to_compare(spark):
    empty = spark.createDataFrame([], DOCS)
    assert remove_repeats(empty).count() == 0
    assert near_duplicates(empty).count() == 0


def shingles(text: str | None) -> set[tuple[str, ...]]:
    w = (text or "").lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicate_groups_are_those_of_brute_force(spark):
    rng = random.Random(5)
    texts: list[str | None] = [None, "", "  \n", "two words", "Two  WORDS", "other words"]
    for _ in range(4):
        base = words(rng, 120)
        for edits in (0, 0, 1, 2, 3, 4, 5, 6):
            copy = base[:]
            for _ in range(edits):
                copy[rng.randrange(120)] = "edit" + str(rng.random())
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(None, texts[0], None, None)]
    found = near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    named = {r.doc_id: r for r in found}
    assert len(found) == len(rows)
    assert [named[i].component_id for i in range(len(texts))] == group
    assert [named[i].n_shingles for i in range(len(texts))] == list(map(len, sets))
    assert all(r.kept == (r.doc_id == r.component_id) for r in found if r.doc_id is not None)
    assert named[None].component_id is None and named[None].kept


def test_many_short_documents_under_one_hub_are_spread(spark):
    n = 9_000
    spokes = spark.range(1, n + 1).selectExpr("id", "0L as hub")
    sets = spark.range(n + 1).selectExpr("id", "unhex(lpad(hex(id), 16, '0')) as shingles")
    cells = _paired_blocks(spokes, spark.createDataFrame([], "id long, component long"), sets).groupBy("hub", "i", "j") \
        .agg(F.count_if("left").alias("a"), F.count_if(~F.col("left")).alias("b")).collect()
    assert max(max(c.a, c.b) for c in cells) < 5_000
    assert sum(c.a * c.b for c in cells) == n * n
