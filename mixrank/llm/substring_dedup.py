"""Removal of long byte strings that occur more than once in a corpus.

A byte goes if it lies in a string of `WINDOW` bytes that also starts anywhere
else, in the same or another document. Every start of such a string is a suffix
to be compared with all others, and a corpus has as many as bytes. So:

1. Each window is put in the bucket of its sample: the 32-byte string in it with
   the smallest hash, leftmost if it repeats. Equal windows have equal samples at the same place. Neighbouring
   windows nearly always share theirs, which makes one row for about 180 bytes.
2. A row carries the rank of its sample's whole surroundings (a hash). Rows that
   tie on it are repeats throughout, without a look at their text.
3. Where surroundings differ within a bucket, its distinct texts are fetched and
   their windows sorted, one bucket at a time. Buckets too large for a task are
   sorted by Spark instead, window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixrank.llm.common import slices, text_bytes, with_code, written
from mixrank.llm.shingles import mix, powers

WINDOW, SAMPLE = 400, 32
#: Window starts that are handled at once; also the range of a place within them.
PART_BITS = 20
#: Distinct texts of one bucket that a task sorts by itself.
BUCKET_TEXTS = 50_000

_BASE = 0x9E3779B97F4A7C15
_BYTES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(0xD1342543DE82EF95))
_UP = powers(np.uint64(_BASE), (1 << PART_BITS) + WINDOW + 1)
_DOWN = powers(np.uint64(pow(_BASE, -1, 1 << 64)), (1 << PART_BITS) + WINDOW + 1)

RUNS = "id long, mark int, sample long, around long, first int, last int"


def _sums(raw: np.ndarray) -> np.ndarray:
    out = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTES[raw] * _UP[:len(raw)], out=out[1:])
    return out


def _hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each byte string from start to end, equal for equal strings."""
    return mix((sums[end] - sums[start]) * _DOWN[start])


def sample_runs(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of window starts that share a sample: first, last, sample, surroundings.

    `raw` holds up to 2**PART_BITS + WINDOW bytes of whole texts or of a part of one; `ends`
    gives for each byte where its text ends.
    """
    none = np.zeros(0, np.int64)
    n = len(raw) - WINDOW + 1
    if n <= 0:
        return none, none, none, none
    sums, wide = _sums(raw), WINDOW - SAMPLE + 1
    at = np.arange(len(raw) - SAMPLE + 1)
    hashes = mix((sums[SAMPLE:] - sums[:-SAMPLE]) * _DOWN[:len(at)])
    low = np.uint64((1 << (PART_BITS + 1)) - 1)
    ranked = np.full(-(-len(at) // wide) * wide, np.iinfo(np.uint64).max, np.uint64)
    ranked[:len(at)] = (hashes & ~low) | at.astype(np.uint64)
    ahead = np.minimum.accumulate(ranked.reshape(-1, wide), axis=1).ravel()
    behind = np.minimum.accumulate(ranked.reshape(-1, wide)[:, ::-1], axis=1)[:, ::-1].ravel()
    sample = (np.minimum(behind[:n], ahead[wide - 1:wide - 1 + n]) & low).astype(np.int64)
    sample[ends[:n] - at[:n] < WINDOW] = -1
    first = np.flatnonzero(np.diff(sample, prepend=-2))
    last = np.append(first[1:], n) - 1
    real = sample[first] >= 0
    first, last = first[real], last[real]
    place = sample[first]
    around = mix(_hashes(sums, first, last + WINDOW) + ((place - first).astype(np.uint64) << np.uint64(20)) + (last - first).astype(np.uint64))
    return first, last, hashes[place].view(np.int64), around.view(np.int64)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    size = 1 << PART_BITS
    for whole in batches:
        for batch in slices(whole, "text", size):
            raw, starts = text_bytes(batch.column("text"))
            owner_end = np.repeat(starts[1:], np.diff(starts))
            for base in range(0, max(len(raw), 1), size):
                stop = min(len(raw), base + size + WINDOW - 1)
                first, last, sample, around = sample_runs(raw[base:stop], np.minimum(owner_end[base:stop], stop) - base)
                row = np.searchsorted(starts, first + base, "right") - 1
                local = lambda x: pa.array((x + base - starts[row]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(row)), batch.column("mark").take(pa.array(row)), pa.array(sample), pa.array(around),
                     local(first), local(last)], ["id", "mark", "sample", "around", "first", "last"])


def window_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each window of each text, and the number of windows of each."""
    parts = []
    for text in texts:
        sums = _sums(np.frombuffer(text, np.uint8))
        parts.append((sums[WINDOW:] - sums[:-WINDOW]) * _DOWN[:len(sums) - WINDOW])
    return mix(np.concatenate(parts)), np.array([len(p) for p in parts])


def _spans(table: pa.Table) -> pa.Table:
    """Runs of windows that another text of the same bucket has too."""
    hashes, counts = window_hashes(table.column("text").to_pylist())
    bucket = np.repeat(table.column("sample").to_numpy().view(np.uint64), counts)
    hashes = mix(hashes ^ bucket)
    order = np.argsort(hashes)
    ranked = hashes[order]
    same = ranked[1:] == ranked[:-1]
    again = np.zeros(len(hashes), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    start = np.cumsum(counts) - counts
    edge = again.copy()
    edge[1:] &= ~again[:-1]
    edge[start] = again[start]
    close = again.copy()
    close[:-1] &= ~again[1:]
    close[start[1:] - 1] = again[start[1:] - 1]
    a, b = np.flatnonzero(edge), np.flatnonzero(close)
    row = np.searchsorted(start, a, "right") - 1
    shift = table.column("first").to_numpy()[row] - start[row]
    taken = table.select(["id", "mark"]).combine_chunks().take(pa.array(row))
    return taken.append_column("first", pa.array((a + shift).astype(np.int32))).append_column("last", pa.array((b + shift).astype(np.int32)))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorts the windows of whole buckets. Rows arrive sorted by bucket, and once for each distinct text."""
    held: pa.Table | None = None
    for batch in batches:
        for part in slices(batch, "text", 4 << 20):
            held = pa.Table.from_batches([part]) if held is None else pa.concat_tables([held, pa.Table.from_batches([part])])
            bucket = held.column("sample").to_numpy()
            done = int(np.searchsorted(bucket, bucket[-1], "left"))
            if done:
                yield from _spans(held.slice(0, done)).to_batches()
                held = held.slice(done)
    if held is not None:
        yield from _spans(held).to_batches()


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text", 1 << 18):
            hashes, counts = window_hashes(batch.column("text").to_pylist())
            row = np.repeat(np.arange(len(counts)), counts)
            at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + batch.column("first").to_numpy()[row]
            take = lambda k: batch.column(k).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([take("id"), take("mark"), take("sample"), pa.array(hashes.view(np.int64)), pa.array(at.astype(np.int32))],
                                             ["id", "mark", "sample", "window", "first"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text", 8 << 20):
            kept, spans = [], []
            for text, runs in zip(batch.column("text"), batch.column("runs").to_pylist(), strict=True):
                raw, at, out, gone = (text.as_py() or "").encode(), 0, [], []
                for run in sorted((r["first"], r["last"] + WINDOW) for r in runs or ()):
                    if gone and run[0] <= gone[-1][1]:
                        gone[-1][1] = max(gone[-1][1], run[1])
                    else:
                        gone.append([*run])
                for a, b in gone:
                    out.append(raw[at:a])
                    at = b
                kept.append(b"".join([*out, raw[at:]]))
                spans.append([{"start": a, "length": b - a} for a, b in gone])
            span = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(kept, pa.binary()), pa.array(spans, span)], ["doc_id", "kept", "removed"])


def remove_repeats(docs: DataFrame, bucket_texts: int = BUCKET_TEXTS) -> DataFrame:
    """Each document without its repeated strings: doc_id, kept (bytes) and removed (start, length spans).

    `docs` has doc_id and text; other columns are ignored. Texts are taken as
    UTF-8; null is empty. What repeats is judged on the texts as given, all
    copies go, and texts shorter than a window stay whole. Repeated rows are
    copies of each other. `kept` may end or begin inside a character.
    """
    rows = with_code(docs).select(F.col("doc_id").alias("id"), F.hash("text").alias("mark"), "text")
    runs = written(rows.where(F.octet_length("text") >= WINDOW).mapInArrow(_runs, RUNS), "runs")
    texts = runs.groupBy("sample", "around").agg(F.count("*").alias("copies"), F.min(F.struct("id", "mark", "first", "last")).alias("one"))
    texts = written(texts, "surroundings")
    again = texts.where("copies > 1").select("sample", "around")
    repeated = runs.join(again, ["sample", "around"], "left_semi").select("id", "mark", "first", "last")

    mixed = texts.groupBy("sample").agg(F.count("*").alias("texts")).where("texts > 1")
    open_runs = texts.join(mixed, "sample").select("one.id", "one.mark", F.struct("sample", "texts", "one.first", "one.last").alias("run"))
    wanted = open_runs.groupBy("id", "mark").agg(F.collect_list("run").alias("runs"))
    same = lambda a, b: a["id"].eqNullSafe(b["id"]) & (a["mark"] == b["mark"])
    source = rows.join(wanted, same(rows, wanted)).select(rows["id"], rows["mark"], "text", "runs")
    piece = lambda r: F.struct(r["sample"].alias("sample"), r["texts"].alias("texts"), r["first"].alias("first"),
                               F.substring(F.col("text").cast("binary"), r["first"] + 1, r["last"] - r["first"] + WINDOW).alias("text"))
    pieces = source.select("id", "mark", F.transform("runs", piece).alias("runs")).select("id", "mark", F.inline("runs"))
    pieces = written(pieces, "pieces")

    compared = pieces.where(F.col("texts") <= bucket_texts).repartition("sample").sortWithinPartitions("sample") \
        .mapInArrow(_compared, "id long, mark int, first int, last int")
    windows = pieces.where(F.col("texts") > bucket_texts).mapInArrow(_windows, "id long, mark int, sample long, window long, first int")
    twice = windows.groupBy("sample", "window").count().where("count > 1")
    single = windows.join(twice, ["sample", "window"], "left_semi").select("id", "mark", "first", F.col("first").alias("last"))
    found = repeated.union(compared).union(single).groupBy("id", "mark").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    found = written(found, "repeats")
    return rows.join(found, same(rows, found), "left").select(rows["id"], "text", "runs") \
        .mapInArrow(_cut, "doc_id long, kept binary, removed array<struct<start: bigint, length: bigint>>")
