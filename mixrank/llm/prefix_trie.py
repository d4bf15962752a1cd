"""The tree of all beginnings that conversations share.

Conversations become sequences of turn digests and are sorted. Two neighbours
share as many turns as their longest common prefix (LCP) is long, so the
conversations that begin with some prefix are an interval in which no LCP is
shorter than it. Each candidate prefix finds the left and right end of its
interval by binary search in a sparse table of LCP minima.

Spark sorts the sequences into ranges that a task can hold. A range also gets the
last sequence before it and the first one after it. An interval that reaches one of
them goes on in another range, and its parts are added up afterwards.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixrank.llm.common import small_side, text_bytes, with_code, written

#: Bytes of a turn in a sequence: a digest of its role and text, then the length of the text.
TURN = 24
#: Turns of the sequences that a task holds at once, about.
RANGE_TURNS = 500_000

COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODES = f"key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, {', '.join(c + ' long' for c in COUNTS)}, ends_sha256 string"


def _sequence(turns: Column) -> Column:
    """The turns as one binary value whose order is that of the turns' digests."""
    def digest(turn: Column) -> Column:
        role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
        return F.concat(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)), F.lpad(F.hex(F.octet_length(text)), 16, "0"))

    return F.coalesce(F.unhex(F.array_join(F.transform(turns, digest), "")), F.lit(b""))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of sorted ids of one sequence, written out with commas."""
    for batch in batches:
        keys = batch.column("key")
        if not len(keys):
            continue
        starts = np.flatnonzero(np.append(True, pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)))
        ends = np.append(starts[1:], len(keys))
        ids = batch.column("conv_id")
        runs = pa.ListArray.from_arrays(pa.array(np.append(starts, len(keys)), pa.int32()), ids.cast(pa.string()))
        yield pa.RecordBatch.from_arrays([keys.take(pa.array(starts)), ids.take(pa.array(starts)), ids.take(pa.array(ends - 1)), pc.binary_join(runs, ",")],
                                         ["key", "first", "last", "ids"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 digest of each sequence's ids, from their sorted runs."""
    key = state = None
    for batch in batches:
        keys, digests = [], []
        for new, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if new == key:
                state.update(b"," + ids.encode())
                continue
            if state:
                keys.append(key)
                digests.append(state.hexdigest())
            key, state = new, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(digests, pa.string())], ["key", "ends_sha256"])
    if state:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([state.hexdigest()])], ["key", "ends_sha256"])


def _id_digests(rows: DataFrame) -> DataFrame:
    """For each key the SHA-256 digest of its ids: ascending, in decimal, with commas between.

    Ids are sorted and written out in ranges, so the task that hashes a frequent
    key reads finished text.
    """
    runs = rows.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(
        _joined, "key binary, first long, last long, ids string")
    return runs.repartition("key").sortWithinPartitions("key", "first", "last").mapInArrow(_hashed, "key binary, ends_sha256 string")


class Minima:
    """Least values of any stretch of an array: one table row per power of two."""

    def __init__(self, values: np.ndarray):
        self.rows = [values]
        while 2 << len(self.rows) - 1 <= len(values):
            row, step = self.rows[-1], 1 << len(self.rows) - 1
            self.rows.append(np.minimum(row[:-step], row[step:]))

    def least(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The least value of each stretch, which must not be empty."""
        level = np.frexp(stop - start)[1] - 1
        out = np.empty(len(start), self.rows[0].dtype)
        for j, row in enumerate(self.rows):
            at = np.flatnonzero(level == j)
            out[at] = np.minimum(row[start[at]], row[stop[at] - (1 << j)])
        return out

    def extents(self, at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first and last sequence around each place `at` that share `depth` turns with it.

        The values are LCPs with the sequence before, and -1 at both ends.
        """
        left, right = at.copy(), at.copy()
        for j, row in reversed(list(enumerate(self.rows))):
            start = left - (1 << j) + 1
            ok = (start >= 0) & (row[np.maximum(start, 0)] >= depth)
            left = np.where(ok, start - 1, left)
            ok = (right + 1 < len(row)) & (row[np.minimum(right + 1, len(row) - 1)] >= depth)
            right = np.where(ok, right + (1 << j), right)
        return left, right


def _ragged(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of all the counted items, its group and its number in the group."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)


def _sums(values: np.ndarray) -> np.ndarray:
    """Running sums that start with 0."""
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def common_prefixes(turns: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The number of turns each sequence shares with the one before; -1 for the first and after the last."""
    size = np.diff(starts)
    lcp = np.full(len(size) + 1, -1)
    shorter = np.minimum(size[:-1], size[1:])
    pair, i = _ragged(shorter)
    differ = np.flatnonzero((turns[starts[pair] + i] != turns[starts[pair + 1] + i]).any(axis=1))
    first = differ[np.diff(pair[differ], prepend=-1) > 0]
    lcp[1:-1] = shorter
    lcp[pair[first] + 1] = i[first]
    return lcp


def range_nodes(table: pa.Table) -> pa.Table:
    """The nodes on the way to a range's sequences, with what these sequences add to them.

    Rows with n = 0 are the neighbours of the range. A node that they share has a key.
    """
    table = table.select(["sequence", "n", "conv_id", "ends_sha256"]).sort_by("sequence").combine_chunks()
    raw, at = text_bytes(table["sequence"].combine_chunks())
    raw, starts = raw.reshape(-1, TURN), at // TURN
    digests, sizes = (np.ascontiguousarray(x) for x in (raw[:, :16], raw[:, 16:]))
    n = table["n"].to_numpy()
    ids = np.where(n > 0, table["conv_id"].fill_null(0).to_numpy(), np.iinfo(np.int64).max)
    own, size, count = n > 0, np.diff(starts), len(n)

    lcp = common_prefixes(digests.view(np.uint64).reshape(-1, 2), starts)
    minima, lowest = Minima(lcp), Minima(ids)
    # Candidates: every sequence as a whole, and what it shares with the one before.
    inner = np.arange(1, count)
    place, depth = np.concatenate([np.flatnonzero(own), inner]), np.concatenate([size[own], lcp[inner]])
    left, right = minima.extents(place, depth)
    kept = np.unique(np.stack([left, depth]), axis=1, return_index=True)[1]
    left, right, deepest = left[kept], right[kept], depth[kept]
    above = np.maximum(lcp[left], lcp[right + 1])
    up_left, up_right = minima.extents(left, np.maximum(above, 0))

    passed = lambda a, b: (~own[0] & (a == 0)) | (~own[-1] & (b == count - 1))
    within = lambda sums: sums[right + 1] - sums[left]
    text = _sums(sizes.view(">i8").ravel())
    whole = text[starts[1:]] - text[starts[:-1]]
    fresh = np.where(own, whole - (text[starts[:-1] + np.maximum(lcp[:-1], 0)] - text[starts[:-1]]), 0)
    members, leaves = within(_sums(n)), within(_sums(own & (lcp[1:] < size)))
    # Texts of all members, less one copy of each different one, both counted from the first turn on.
    texts, once = within(_sums(n * whole)), _sums(fresh)[right + 1] - _sums(fresh)[left + 1]
    branch = np.sort(lcp[inner][own[inner]] * (count + 1) + inner[own[inner]])
    branches = np.searchsorted(branch, deepest * (count + 1) + right + 1) - np.searchsorted(branch, deepest * (count + 1) + left + 1)
    branches += own[left] & (size[left] > deepest)
    low, up_low = lowest.least(left, right + 1), lowest.least(up_left, up_right + 1)
    shared, up_shared = passed(left, right), passed(up_left, up_right)

    # All nodes between a branching and the next have the same members.
    node, i = _ragged(deepest - above)
    depth = above[node] + 1 + i
    first = left[node]
    before = text[starts[first] + np.maximum(depth - 1, 0)] - text[starts[first]]
    saved = texts[node] - members[node] * before - once[node] - np.where(own[first], whole[first] - before, 0)
    top = i == 0
    up_open = np.where(top, up_shared[node], shared[node]) & (depth > 0)
    up = np.where(top, up_low[node], low[node])

    keys, offset = [], np.zeros(count, np.int64)
    for edge, shares in ((0, lcp[1] if count > 1 else 0), (count - 1, lcp[count - 1])):
        offset[edge] = len(keys)
        if not own[edge]:
            state = hashlib.md5()
            keys.append(state.digest())
            for turn in raw[starts[edge]:starts[edge] + shares]:
                state.update(turn.tobytes())
                keys.append(state.digest())
    edge = np.where(~own[0] & (first == 0), 0, count - 1)
    up_edge = np.where(~own[0] & (np.where(top, up_left[node], first) == 0), 0, count - 1)
    key = lambda there, which, d: pa.array(keys, pa.binary()).take(pa.array(offset[which] + d, mask=~there))
    end = own[first] & (size[first] == depth)
    columns = [key(shared[node], edge, depth), key(up_open, up_edge, depth - 1), pa.array(low[node]), pa.array(depth),
               pa.array(up, mask=up_open | (depth == 0)), pa.array(members[node]),
               pa.array(np.where(depth == deepest[node], branches[node], own[first]).astype(np.int64)), pa.array(leaves[node]), pa.array(saved),
               table["ends_sha256"].combine_chunks().take(pa.array(first, mask=~end))]
    return pa.Table.from_arrays(columns, names=["key", "parent_key", "conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"])


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per different beginning of conversations, from the empty one down to whole conversations.

    `conversations` has conv_id and turns, an array of structs with role and text; other
    columns are ignored. A node is what conversations share in their first `depth`
    turns; its members are all that begin so. Returns conv_id (the smallest
    member), depth, parent_conv_id (null at the root), n_convs (members),
    n_children, n_leaves (nodes without children in its subtree, which includes itself), saved_tokens (bytes of
    last texts that need not be computed again if each node of the subtree is
    computed once), and ends_sha256 (digest of the ids of members that end here:
    ascending, in decimal, with commas between).

    A null role or text is empty, and so are null turns. Rows without conv_id are left out.
    Repeated rows are members of their own. Without conversations there is no node.
    """
    rows = written(conversations.where("conv_id is not null").select("conv_id", _sequence(F.col("turns")).alias("sequence")), "sequences")
    digest = F.unhex(F.md5("sequence"))
    ends = _id_digests(rows.select(digest.alias("key"), "conv_id"))
    different = rows.groupBy("sequence").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"))
    different = written(different.withColumn("key", digest).join(ends, "key").drop("key"), "different")

    turns = different.agg(F.coalesce(F.sum(F.octet_length("sequence")), F.lit(0))).first()[0] / TURN
    ranges = max(math.ceil(turns / RANGE_TURNS), rows.sparkSession.sparkContext.defaultParallelism)
    ranged = written(different.repartitionByRange(ranges, "sequence").withColumn("range", F.spark_partition_id()), "ranges")
    edges = ranged.groupBy("range").agg(F.min("sequence").alias("low"), F.max("sequence").alias("high"))
    in_turn = Window.orderBy("range")  # a row per range
    edges = edges.select("range", F.lag("high").over(in_turn).alias("before"), F.lead("low").over(in_turn).alias("after"))
    edges = edges.select("range", F.explode(F.array("before", "after")).alias("sequence")).where("sequence is not null")
    nodes = with_code(ranged.unionByName(edges.withColumn("n", F.lit(0).cast("long")), allowMissingColumns=True)).groupBy("range").applyInArrow(range_nodes, NODES)
    nodes = written(nodes, "nodes")

    shared = nodes.where("key is not null").groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"), *[F.sum(c).alias(c) for c in COUNTS], F.max("ends_sha256").alias("ends_sha256"))
    shared = written(shared, "shared-nodes")
    parents = small_side(shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent")), row_bytes=64)
    return nodes.where("key is null").unionByName(shared).join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "parent").alias("parent_conv_id"), *COUNTS,
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
