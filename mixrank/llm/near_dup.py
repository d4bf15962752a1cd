"""Near-duplicate documents by b-bit MinHash.

Documents are compared as sets of five-word shingles (see `shingles`). Those
whose sets reach a Jaccard similarity of 0.75 are linked, and each connected
group gets its smallest document id.

1. Every text is sketched once: 256 minima, of which the low two bits are
   packed into eight longs, and 51 band keys of five minima each. Two sets at
   0.75 miss each other in all bands about once in a million pairs.
2. Documents with identical sets are one node from here on.
3. In each band bucket, the member that meets the most others is the hub. Every
   member is compared with the hubs of its buckets only, so a bucket costs as
   many comparisons as it has members: first by bit counts, then on full sets.
4. Where the members of a hub are not yet all connected, the remaining pairs
   are compared on full sets, block by block, so that no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixrank.llm.common import slices, small_side, tidy, with_code, written
from mixrank.llm.components import connected_components
from mixrank.llm.shingles import distinct, mix, shingle_hashes

MINIMA, BANDS, ROWS = 256, 51, 5
#: Links need 100 * shared >= THRESHOLD * united shingles.
THRESHOLD = 75
#: Pairs whose estimate is lower are not links: five standard errors under the threshold.
SURE_BELOW = 0.58
#: Shingles of the two sides of one block comparison; bounds the memory of a task.
BLOCK_SHINGLES = 1_500_000
#: Documents of the two sides, about: short texts fill memory by their pairs, not by their shingles.
BLOCK_DOCUMENTS = 8_000

_SEEDS = np.random.default_rng(7).integers(1, 1 << 32, size=(2, MINIMA), dtype=np.uint64).astype(np.uint32)
_TIMES, _PLUS = _SEEDS[0] | np.uint32(1), _SEEDS[1]

SKETCH = "doc_id long, n_shingles long, set_id binary, signature array<long>, bands array<long>"


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a non-empty set under each of the hash functions."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 1024):
        np.minimum(out, (low[at:at + 1024, None] * _TIMES + _PLUS).min(axis=0), out=out)
    return out


def packed(least: np.ndarray) -> np.ndarray:
    """Two low bits of each (scrambled) minimum, 32 to a long."""
    bits = mix(least.astype(np.uint64) + (np.arange(MINIMA, dtype=np.uint64) << np.uint64(32))) & np.uint64(3)
    place = np.uint64(2) * np.arange(32, dtype=np.uint64)
    return np.bitwise_or.reduce(bits.reshape(*least.shape[:-1], -1, 32) << place, axis=-1).view(np.int64)


def band_keys(least: np.ndarray) -> np.ndarray:
    """One key for each band of minima."""
    parts = least[..., :BANDS * ROWS].astype(np.uint64).reshape(*least.shape[:-1], BANDS, ROWS)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:-1]).copy()
    for r in range(ROWS):
        key = mix(key ^ parts[..., r])
    return key.view(np.int64)


def _lists(values: np.ndarray, counts: np.ndarray, width: int) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(counts) * width]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.reshape(-1)))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import hashlib

    for whole in batches:
        for batch in slices(whole, "text", 4 << 20):
            sets = distinct(*shingle_hashes(batch.column("text")))
            some = np.array([len(s) > 0 for s in sets])
            least = np.array([minima(s) for s in sets if len(s)], np.uint32).reshape(-1, MINIMA)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets], pa.binary()),
                _lists(packed(least), some, MINIMA // 32), _lists(band_keys(least), some, BANDS)],
                ["doc_id", "n_shingles", "set_id", "signature", "bands"])


def estimate(a: str, b: str) -> Column:
    """Similarity from two packed signatures; equal bits by chance are corrected for."""
    odd = F.lit(0x5555555555555555)
    differ = F.lit(0)
    for i in range(MINIMA // 32):
        x = F.col(a)[i].bitwiseXOR(F.col(b)[i])
        differ = differ + F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(odd))
    return (1 - differ / MINIMA - 0.25) / 0.75


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text", 4 << 20):
            sets = distinct(*shingle_hashes(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([s.tobytes() for s in sets], pa.binary())],
                                             ["id", "shingles"])


def linked(shared, united):
    """Whether intersection and union sizes make a link."""
    return 100 * shared >= THRESHOLD * united


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
            a, b = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            both = np.concatenate([a, b])
            both.sort()
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            keep.append(linked(shared, len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def block_links(left: pd.DataFrame, right: pd.DataFrame) -> list[tuple[int, int]]:
    """Links between documents of two blocks that lie in different components.

    Both frames have id, component and shingles (bytes). For each document on
    the left, one link to each other component suffices.
    """
    a, b = ([np.frombuffer(s, np.uint64) for s in f["shingles"]] for f in (left, right))
    na, nb = (np.array([len(s) for s in side]) for side in (a, b))
    fa, fb = np.concatenate(a), np.concatenate(b)
    common = np.intersect1d(fa, fb)
    shared = np.zeros((len(a), len(b)), np.float32)
    rows = [np.repeat(np.arange(len(n)), n) for n in (na, nb)]
    place = [np.searchsorted(common, f) for f in (fa, fb)]
    held = [(p < len(common)) & (common[np.minimum(p, len(common) - 1)] == f) if len(common) else np.zeros(len(f), bool)
            for p, f in zip(place, (fa, fb), strict=True)]
    rows, place = ([v[h] for v, h in zip(side, held, strict=True)] for side in (rows, place))
    step = max(64, (16 << 20) // (len(a) + len(b)))
    for at in range(0, len(common), step):
        parts = []
        for r, p, n in zip(rows, place, (len(a), len(b)), strict=True):
            m = np.zeros((n, min(step, len(common) - at)), np.float32)
            inside = (p >= at) & (p < at + step)
            m[r[inside], p[inside] - at] = 1
            parts.append(m)
        shared += parts[0] @ parts[1].T
    ca, cb = left["component"].to_numpy(), right["component"].to_numpy()
    ia, ib = left["id"].to_numpy(), right["id"].to_numpy()
    out = []
    for i in range(len(a)):
        at = np.flatnonzero(linked(shared[i], na[i] + nb - shared[i]) & (ca[i] != cb))
        out += [(int(ia[i]), int(ib[j])) for j in at[np.unique(cb[at], return_index=True)[1]]]
    return out


def _cells(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compares the two sides of each cell. Rows arrive sorted by cell."""
    def compared(cell: pd.DataFrame) -> list[tuple[int, int]]:
        left = cell["left"].to_numpy(bool)
        return block_links(cell[left], cell[~left]) if left.any() and not left.all() else []

    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        same = (frame[["hub", "i", "j"]] == frame[["hub", "i", "j"]].iloc[-1]).all(axis=1)
        done, rest = frame[~same], frame[same]
        links = [x for _, cell in done.groupby(["hub", "i", "j"], sort=False) for x in compared(cell)]
        if links:
            yield pd.DataFrame(links, columns=["a", "b"])
    if rest is not None:
        yield pd.DataFrame(compared(rest), columns=["a", "b"], dtype="int64")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Each document's shingle count, group and whether it stays.

    `docs` has doc_id and text; other columns are ignored. Returns a row for
    each row of `docs`: doc_id, n_shingles (distinct shingles), component_id
    (smallest document id reachable over links, its own if it has none) and kept
    (whether that is its own id). Texts that are null, empty or without words
    link with nothing. Rows that share a doc_id count as one document for the
    links. A row without doc_id is compared with none: its component_id is null
    and it is kept.
    """
    docs = with_code(docs).select("doc_id", "text")
    sketches = written(docs.mapInArrow(tidy(_sketch), SKETCH), "sketches")
    nodes = written(sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_id")
                    .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"),
                         F.first("signature").alias("signature"), F.first("bands").alias("bands")), "nodes")
    members = nodes.select("id", F.explode("bands").alias("key"))
    crowd = members.groupBy("key").agg(F.count("*").alias("met")).where("met > 1")
    members = written(members.join(crowd, "key"), "buckets")
    fame = members.groupBy("id").agg(F.sum("met").alias("fame"))
    hubs = members.join(fame, "id").groupBy("key").agg(F.max(F.struct("fame", "id"))["id"].alias("hub"))
    spokes = written(members.join(hubs, "key").select("id", "hub").distinct(), "spokes")

    signed = nodes.select("id", "signature")
    near = (spokes.where("id != hub").join(signed.withColumnRenamed("signature", "x"), "id")
            .join(signed.select(F.col("id").alias("hub"), F.col("signature").alias("y")), "hub")
            .where(estimate("x", "y") >= SURE_BELOW).select(F.col("id").alias("a"), F.col("hub").alias("b")))
    near = written(near.distinct(), "near")
    wanted = small_side(written(spokes.select("id").distinct(), "wanted"))
    sets = written(docs.withColumnRenamed("doc_id", "id").join(wanted, "id", "left_semi")
                   .mapInArrow(tidy(_sets), "id long, shingles binary").distinct(), "sets")
    first = written(near.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
                    .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
                    .select("a", "b", "x", "y").mapInArrow(_confirm, "a long, b long"), "confirmed")
    labels = connected_components(first)
    more = _remaining_links(spokes, labels, sets)
    groups = labels if more.isEmpty() else connected_components(first.union(more))

    same = nodes.select("set_id", F.col("id").alias("node")).join(
        groups.select(F.col("id").alias("node"), "component"), "node", "left")
    found = sketches.select("doc_id", "n_shingles", "set_id").join(same, "set_id", "left")
    group = F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), group).alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _remaining_links(spokes: DataFrame, labels: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between members of one hub that are not yet in one component."""
    cells = _paired_blocks(spokes, labels, sets).repartition("hub", "i", "j").sortWithinPartitions("hub", "i", "j")
    return written(cells.mapInPandas(_cells, "a long, b long"), "links")


def _paired_blocks(spokes: DataFrame, labels: DataFrame, sets: DataFrame) -> DataFrame:
    """The documents to compare, by cell (hub, i, j) and side.

    Members outside the hub's component are compared with all members. Each
    side is cut into blocks by its shingles and its documents, and each pair of
    blocks is one cell.
    """
    known = labels.select("id", "component")
    placed = spokes.join(known, "id", "left").withColumn("component", F.coalesce("component", "id")) \
        .join(known.select(F.col("id").alias("hub"), F.col("component").alias("main")), "hub", "left") \
        .withColumn("other", F.col("component") != F.coalesce("main", "hub"))
    sizes = sets.select("id", F.expr("length(shingles) / 8").alias("n"))
    placed = written(placed.join(sizes, "id").select("hub", "id", "component", "other", "n"), "placed")
    blocks = lambda n: F.ceil(F.greatest(F.coalesce(F.sum(n), F.lit(0)) / (BLOCK_SHINGLES // 2), F.count(n) / (BLOCK_DOCUMENTS // 2))).cast("int")
    open_hubs = placed.where("id != hub").groupBy("hub").agg(
        F.count("*").alias("members"), F.max("other").alias("open"),
        blocks(F.when(F.col("other"), F.col("n"))).alias("left_blocks"), blocks(F.col("n")).alias("right_blocks")) \
        .where("open and members > 1").drop("members", "open")
    rows = placed.where("id != hub").join(open_hubs, "hub")
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    left = rows.where("other").select("hub", own("left_blocks").alias("i"), F.explode(F.expr("sequence(0, right_blocks - 1)")).alias("j"),
                                      "id", "component", F.lit(True).alias("left"))
    right = rows.select("hub", F.explode(F.expr("sequence(0, left_blocks - 1)")).alias("i"), own("right_blocks").alias("j"),
                        "id", "component", F.lit(False).alias("left"))
    return left.union(right).join(sets, "id")
