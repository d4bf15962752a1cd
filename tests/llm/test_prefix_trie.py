"""The tree of common beginnings against one built turn by turn."""
import hashlib
import random
from collections import Counter, defaultdict

import pytest

from mixrank.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth int"


def turn_by_turn(conversations):
    members, children, ends = (defaultdict(list) for _ in range(3))
    for conv, turns in conversations:
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
        ends[turns].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)
    ids = lambda node: ",".join(map(str, sorted(ends[node])))
    return Counter((min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), leaves[node], saved[node],
                    hashlib.sha256(ids(node).encode()).hexdigest()) for node, m in members.items())


def made_up(seed: int, n: int, longest: int) -> list:
    """Conversations over few different turns, so that beginnings, whole conversations and ids repeat."""
    draw = random.Random(seed)
    turns = [("user", "a"), ("user", "bé"), ("assistant", "a"), ("", "")]
    return [(draw.randrange(-5, 3 * n), tuple(draw.choices(turns, weights=[8, 2, 1, 1], k=draw.randrange(longest + 1)))) for _ in range(n)]


@pytest.mark.parametrize("conversations", [
    made_up(1, 400, 6), made_up(2, 30, 40), [(7, ())], [(7, ()), (7, ()), (3, ())], [(1, (("user", "only"),) * 300)] * 5,
    [(i, (("user", "hello"), ("assistant", str(i % 3)))) for i in range(300)], []])
def test_nodes(spark, conversations):
    rows = [(c, list(t), 1) for c, t in conversations]
    assert Counter(map(tuple, prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect())) == turn_by_turn(conversations)


def test_nulls(spark):
    rows = [(1, [(None, None)], 1), (2, [("", "")], 1), (3, None, 1), (None, [("user", "x")], 1), (4, [None], 1)]
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in got) == [(1, 0, 4), (1, 1, 3)]
