"""Document fingerprints by one-permutation MinHash.

Each shingle of a text is hashed once and falls into one of `BINS` bins; a bin
keeps its smallest hash. An empty bin takes over the value of another bin,
picked at random in an order fixed for each bin, which keeps equal texts equal
and the estimate unbiased. Of each value, four bits are stored.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from mixrank.llm.common import slices, with_code
from mixrank.llm.shingles import distinct, mix, shingle_hashes

BINS, BITS = 512, 4
_SHIFT = np.uint64(64 - BINS.bit_length() + 1)

#: For each bin, the turn in which it asks each other bin for a value.
_TURN = np.argsort(mix(np.arange(1, BINS * BINS + 1, dtype=np.uint64)).reshape(BINS, BINS), axis=1).astype(np.uint16)

#: The bin that each bin asks in each turn.
_ASKED = np.argsort(_TURN, axis=1).T.copy()

#: Scrambles each bin's bits on their own, so that bins that hold one value do not all collide with another at once.
_SALT = mix(np.arange(1, BINS + 1, dtype=np.uint64) << np.uint64(32))


def bin_values(shingles: np.ndarray) -> np.ndarray:
    """The stored bits of each bin for a sorted, non-empty set."""
    place = (shingles >> _SHIFT).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    full = place[first]
    least = np.zeros(BINS, np.uint64)
    least[full] = shingles[first]
    given = np.zeros(BINS, bool)
    given[full] = True
    empty, turn = np.flatnonzero(~given), 0
    if len(full) < 100:
        least[empty] = least[full[_TURN[np.ix_(empty, full)].argmin(axis=1)]] if len(empty) else 0
        empty = empty[:0]
    while len(empty):  # few turns, as many bins have a value
        asked = _ASKED[turn, empty]
        found = given[asked]
        least[empty[found]] = least[asked[found]]
        empty, turn = empty[~found], turn + 1
    return (mix(least + _SALT) & np.uint64((1 << BITS) - 1)).astype(np.uint8)


def fingerprints(texts: pa.Array) -> list[str]:
    """A base64 fingerprint of each text; empty for one without words, such as null."""
    out = []
    for shingles in distinct(*shingle_hashes(texts)):
        values = bin_values(shingles) if len(shingles) else np.zeros(0, np.uint8)
        out.append(base64.b64encode((values[::2] << BITS | values[1::2]).tobytes()).decode())
    return out


def likeness(a: str, b: str) -> float:
    """Estimated Jaccard similarity of two texts from their fingerprints.

    Unequal values share their stored bits by chance; that share is taken off.
    Two empty fingerprints are alike, an empty and another one are not.
    """
    if a == b or not a or not b:
        return float(a == b)
    x = np.frombuffer(base64.b64decode(a), np.uint8) ^ np.frombuffer(base64.b64decode(b), np.uint8)
    same = (np.count_nonzero(x >> BITS == 0) + np.count_nonzero(x & ((1 << BITS) - 1) == 0)) / BINS
    chance = 2.0 ** -BITS
    return max(0.0, (same - chance) / (1 - chance))


def compare_texts(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The fingerprints of texts and how like the first is to each other text of its row.

    `rows` has the named text columns; each gives way to fingerprint_NAME. Each
    but the first also adds likeness_NAME (0 to 1). Other columns stay. A null text is empty.
    """
    rest = [f for f in rows.schema.fields if f.name not in columns]
    schema = T.StructType([*rest, *[T.StructField(f"fingerprint_{c}", T.StringType()) for c in columns],
                           *[T.StructField(f"likeness_{c}", T.DoubleType()) for c in columns[1:]]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, columns[0], 4 << 20):
                # A text that occurs in several columns or rows is fingerprinted once.
                texts = pa.chunked_array([batch.column(c).fill_null("") for c in columns]).dictionary_encode().unify_dictionaries()
                found = fingerprints(texts.chunk(0).dictionary)
                prints = [[found[i] for i in part.indices.to_pylist()] for part in texts.chunks]
                near = [list(map(likeness, prints[0], other)) for other in prints[1:]]
                yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in rest], *[pa.array(p, pa.string()) for p in prints],
                                                  *[pa.array(n, pa.float64()) for n in near]], schema.names)

    return with_code(rows).mapInArrow(run, schema)
