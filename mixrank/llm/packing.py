"""Packing of tokenised documents into fixed-length training sequences.

Documents are tokenised and packed where they lie: a task reads its share of the
table in blocks and packs each block on its own, so nothing is shuffled and a
task holds one block. Within a block, documents longer than a sequence are first
cut into full sequences; what is left is placed by best fit in order of
decreasing length.
"""

from __future__ import annotations

import itertools
import json
import os
import re
import string
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mixrank.llm.common import slices, text_bytes, tidy, with_code

#: A sequence with more free room than this share of its length is cut at powers of two instead of padded.
LOOSE = 1 / 64
#: Tokens that are packed together, in one task's memory.
BLOCK_TOKENS = 4_000_000
#: Bytes of memory for the words a worker knows, and what a word takes besides its own bytes.
REMEMBERED = 96 << 20
WORD_BYTES = 180

_BYTES = np.arange(256)
#: By byte: ASCII white space, ASCII punctuation other than the apostrophe, small letters for capitals.
BLANK = np.isin(_BYTES, list(b" \t\n\r\v\f"))
MARK = np.isin(_BYTES, list(string.punctuation.replace("'", "").encode()))
SMALL = np.frombuffer(bytes(range(256)).lower(), np.uint8)
#: Whether a letter starts with this byte: a to z, U+00C0 to U+024F and U+0400 to U+047F in UTF-8.
LETTER = np.isin(_BYTES, [*string.ascii_letters.encode(), *range(0xC3, 0xCA), 0xD0, 0xD1])

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary")

_encoders: dict[str, "WordEncoder"] = {}


class WordEncoder:
    """Token ids of UTF-8 texts, as little-endian unsigned 32-bit values, with a memory of words.

    For tokenizers that never join text across a space, such as those that split
    at white space and drop it: the ids of a text are those of its words in turn.
    Where the tokenizer also ignores case or parts letters from punctuation, so
    does the memory, and a word is learned once for all its spellings.
    """

    def __init__(self, spec: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        parsed = json.loads(spec)
        steps = parsed.get("normalizer") or {}
        steps = [(s["type"], s.get("pattern")) for s in steps.get("normalizers", [steps] if steps else [])]
        self.ignores_case = ("Lowercase", None) in steps and set(map(str, steps)) <= set(
            map(str, [("NFC", None), ("Lowercase", None), ("Replace", {"Regex": r"\s+"})]))
        pairs = [pair for m in map(chr, np.flatnonzero(MARK)) for a in "aö" for pair in ((a, m), (m, a))]
        self.parts_marks = self._same(self.tokenizer, map("".join, pairs), map(" ".join, pairs))
        self.added = [t["content"].encode() for t in parsed.get("added_tokens") or []]
        # Small letters must not turn a text into an added token; parted from its punctuation it is none.
        self.ignores_case &= self.parts_marks and all(re.search(rb"[!-&(-/:-@\[-`{-~][A-Za-z]", t) for t in self.added)
        suffix = parsed["model"].get("end_of_word_suffix")
        tokens = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(tokens.values(), default=0) + 1, bool)
        self.ends[[i for t, i in tokens.items() if suffix and t.endswith(suffix)]] = True
        # Words of small letters need neither the normaliser nor the split pattern, which take most of the time.
        bytewise = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False}
        plain = {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, bytewise]}
        self.letters = Tokenizer.from_str(json.dumps(parsed | {"normalizer": None, "pre_tokenizer": plain}))
        probe = [w for w in (t.removesuffix(suffix or "") for t in sorted(tokens)[::20]) if w.isalpha() and w == w.lower()] + ["größe", "été"]
        if not (self.ignores_case and self._same(self.letters, probe, probe)):
            self.letters = self.tokenizer
        self.known: dict[bytes, bytes] = {}
        self.size = 0

    def _same(self, other, texts: Iterable[str], own: Iterable[str]) -> bool:
        return all(np.array_equal(a, b) for a, b in zip(_ids(other, list(texts)), _ids(self.tokenizer, list(own)), strict=True))

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of words. Those of letters alone are encoded fifty at a time and parted where words end."""
        plain, others = [], []
        for word in map(bytes.decode, words):
            (plain if word.isalpha() else others).append(word)
        groups = [" ".join(plain[i:i + 50]) for i in range(0, len(plain), 50)]
        small = [g for g in groups if g == g.lower() and unicodedata.is_normalized("NFC", g)]
        rest = set(groups).difference(small)
        for tokenizer, chosen in ((self.letters, small), (self.tokenizer, list(rest))):
            for group, found in zip(chosen, _ids(tokenizer, chosen), strict=True):
                cuts = (4 * np.flatnonzero(self.ends[found]) + 4).tolist()
                if len(cuts) == group.count(" ") + 1:
                    data = found.tobytes()
                    self.known.update(zip(group.encode().split(b" "), map(data.__getitem__, map(slice, [0, *cuts], cuts)), strict=False))
                else:
                    others += group.split(" ")
        self.known.update(zip(map(str.encode, others), map(np.ndarray.tobytes, _ids(self.tokenizer, others)), strict=True))
        self.size += sum(map(len, words)) + WORD_BYTES * len(words)

    def _as_is(self, raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The texts that are only split at white space.

        They hold an added token, or a combining mark (lead bytes CC and CD), before
        which case can decide how letters are composed.
        """
        data = raw.tobytes()
        added = [m.start() for t in self.added if t in data for m in re.finditer(re.escape(t), data)]
        places = np.concatenate([np.flatnonzero((raw == 0xCC) | (raw == 0xCD)), np.array(added, np.int64)])
        return np.unique(np.searchsorted(starts, places, "right") - 1)

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The words of all texts in turn, and where each text's words start (one more entry than texts)."""
        raw, starts = text_bytes(texts)
        as_is = self._as_is(raw, starts)
        if self.ignores_case:
            lower = SMALL[raw]
            for i in as_is:
                lower[starts[i]:starts[i + 1]] = raw[starts[i]:starts[i + 1]]
            raw = lower
        inked = ~BLANK[raw]
        first = inked.copy()
        first[1:] &= ~inked[:-1]
        inner = starts[:-1][starts[:-1] < len(raw)]
        first[inner] = inked[inner]
        if self.parts_marks:
            marks = np.flatnonzero(MARK[raw])
            if len(as_is):
                marks = marks[~np.isin(np.searchsorted(starts, marks, "right") - 1, as_is)]
            first[marks[_letter_ends(raw, marks - 1)]] = True
            after = marks[marks + 1 < len(raw)] + 1
            first[after[_letter_starts(raw, after)]] = True
        at = np.flatnonzero(first)
        places = np.cumsum(inked, dtype=np.int32)
        offsets = np.append(places[at] - 1, places[-1:] if len(at) else 0).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(raw[inked])])
        return words.dictionary_encode(), np.searchsorted(at, starts)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; null is empty."""
        found, bounds = self._words(texts)
        words = found.dictionary.to_pylist()
        if self.size > REMEMBERED:
            self.known, self.size = {}, 0
        self._learn([w for w in words if w not in self.known])
        ids = pa.array(list(map(self.known.__getitem__, words)), pa.large_binary()).take(found.indices)
        data, starts = text_bytes(ids)
        return [data[a:b].tobytes() for a, b in itertools.pairwise(starts[bounds].tolist())]


def _ids(tokenizer, texts: list[str]) -> list[np.ndarray]:
    return [np.array(x.ids, "<u4") for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _letter_starts(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether a Latin or Cyrillic letter starts at each place. Other letters are not looked for."""
    lead, trail = raw[at], raw[np.minimum(at + 1, len(raw) - 1)]
    # Not the signs for times and division, nor the dotted capital I, whose small form ends in a combining mark.
    signs = (lead == 0xC3) & ((trail == 0x97) | (trail == 0xB7)) | (lead == 0xC4) & (trail == 0xB0)
    return LETTER[lead] & ~signs


def _letter_ends(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether such a letter ends at each place; before the first byte none does."""
    start = np.where(raw[at] >= 0x80, at - 1, at)
    return (start >= 0) & _letter_starts(raw, np.maximum(start, 0))


class Room:
    """Open sequences by free room: a segment tree finds the tightest one that fits."""

    def __init__(self, length: int):
        self.size = 1 << length.bit_length()
        self.count = [0] * (2 * self.size)
        self.open: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, free: int, sequence: int) -> None:
        self.open[free].append(sequence)
        self._change(free, 1)

    def _change(self, free: int, by: int) -> None:
        at = free + self.size
        while at:
            self.count[at] += by
            at >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Removes and returns (free room, sequence) with the least room of at least `need`."""
        at = need + self.size
        if not self.count[at]:
            while at > 1 and (at & 1 or not self.count[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.size:
                at = 2 * at if self.count[2 * at] else 2 * at + 1
        free = at - self.size
        self._change(free, -1)
        return free, self.open[free].pop()


def pack(lengths: list[int], length: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document, start, tokens) pieces that hold every token of every document once."""
    full, rest = [], []
    for doc, n in enumerate(lengths):
        whole = n - n % length
        full += [[(doc, at, length)] for at in range(0, whole, length)]
        if n > whole:
            rest.append((n - whole, doc, whole))
    rest.sort(key=lambda x: -x[0])
    room, packed, free = Room(length), [], []
    for n, doc, start in rest:
        found = room.take(n)
        if found is None:
            found = length, len(packed)
            packed.append([])
            free.append(length)
        left, at = found[0] - n, found[1]
        packed[at].append((doc, start, n))
        free[at] = left
        if left:
            room.add(left, at)
    out = full
    for pieces, left in zip(packed, free, strict=True):
        out += [pieces] if left <= LOOSE * length else at_powers_of_two(pieces, length - left)
    return out


def at_powers_of_two(pieces: list[tuple[int, int, int]], total: int) -> list[list[tuple[int, int, int]]]:
    """The same pieces cut into sequences whose lengths are the binary digits of their sum."""
    out = []
    queue = pieces[::-1]
    for bit in reversed(range(total.bit_length())):
        need, sequence = total & (1 << bit), []
        while need:
            doc, start, n = queue.pop()
            if n > need:
                queue.append((doc, start + need, n - need))
                n = need
            sequence.append((doc, start, n))
            need -= n
        if sequence:
            out.append(sequence)
    return out


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Pieces of documents and their places in sequences of at most `length` tokens.

    `docs` has doc_id and text; other columns are ignored. A document is the ids
    of its text without special tokens, then `end_id`; a null or empty text is
    that id alone. Returns a row per piece: doc_id, start (tokens of the document
    before it), length, doc_tokens (of the whole document), sequence_id, offset
    (place in the sequence, gapless from 0) and tokens (the ids as little-endian
    unsigned 32-bit values). A sequence is nearly full, or its length is a power
    of two. Repeated rows are packed as often as they occur.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = _encoders.get(spec) or _encoders.setdefault(spec, WordEncoder(spec))
        sequence = TaskContext.get().partitionId() << 33
        ids, held, size = [], [], 0

        def rows() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            packed = pack([len(t) // 4 for t in held], length)
            for at in range(0, len(packed), 256):
                out = []
                for pieces in packed[at:at + 256]:
                    offset = 0
                    for doc, start, n in pieces:
                        out.append((ids[doc], start, n, len(held[doc]) // 4, sequence, offset, held[doc][4 * start:4 * (start + n)]))
                        offset += n
                    sequence += 1
                columns = list(zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:6]), pa.array(columns[6], pa.binary())],
                                                 ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"])

        for whole in batches:
            for batch in slices(whole, "text", 2 << 20):
                encoded = [x + end for x in encoder.encode(batch.column("text"))]
                ids += batch.column("doc_id").to_pylist()
                held += encoded
                size += sum(map(len, encoded)) // 4
                if size >= BLOCK_TOKENS:
                    yield from rows()
                    ids, held, size = [], [], 0
        if held:
            yield from rows()

    return with_code(docs).select("doc_id", "text").mapInArrow(tidy(run), PIECES)
