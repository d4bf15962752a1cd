"""Word shingles of many texts at once, as 64-bit hashes.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z lower-cased. A text's shingles are its runs
of `width` words; a text with fewer words has its whole word sequence as one
shingle, and a text without words has none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from mixrank.llm.common import text_bytes

WIDTH = 5

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambler of 64-bit values."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values() -> np.ndarray:
    values = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _BASE)
    values[65:91] = values[97:123]
    values[[9, 10, 11, 12, 13, 32]] = 0
    return values


_VALUES = _byte_values()
_BLANK = _VALUES == 0


def powers(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base squared and so on, modulo 2**64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and the number of words of each text."""
    n = len(starts) - 1
    blank = _BLANK[raw]
    first = ~blank
    first[1:] &= blank[:-1]
    inner = starts[:-1][starts[:-1] < len(raw)]
    first[inner] = ~blank[inner]
    at = np.flatnonzero(first)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(n, np.int64)
    length = np.diff(np.append(at, len(raw)))
    place = np.arange(at[0], len(raw)) - np.repeat(at, length)
    values = _VALUES[raw[at[0]:]] * powers(_BASE, int(length.max()))[place]
    words = mix(np.add.reduceat(values, at - at[0]))
    owner = np.searchsorted(starts, at, "right") - 1
    return words, np.bincount(owner, minlength=n)


def shingle_hashes(texts: pa.Array, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of all texts in order (repeats included), and where each text's shingles start."""
    raw, starts = text_bytes(texts)
    words, counts = word_hashes(raw, starts)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    ends = np.cumsum(made)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    if not len(out):
        return out, offsets
    word_at = np.cumsum(counts) - counts
    owner = np.repeat(np.arange(len(counts)), made)
    begin = np.arange(len(out)) - offsets[owner] + word_at[owner]
    size = np.minimum(counts, width)[owner]
    for k in range(width):
        used = size > k
        if used.all():
            out = out * _STEP + words[begin + k]
        else:
            out[used] = out[used] * _STEP + words[begin[used] + k]
    return mix(out), offsets


def distinct(hashes: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct shingles of each text."""
    return [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
