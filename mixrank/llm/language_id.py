"""Language identification by unigram pieces, summed over all segmentations.

Each language gives every piece of a fixed public vocabulary a probability. The
probability of a word is the sum over all ways to cut it into pieces, by a
forward pass over its bytes; a text is the product over its words. Piece
probabilities are fitted by expectation maximisation on labelled documents.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixrank.llm.common import slices, tidy, with_code

#: Longest piece in bytes; longer words are scored in stretches of WORD_BYTES.
PIECE_BYTES, WORD_BYTES = 8, 40
#: Labelled documents of each language that the model is fitted on, about.
FIT_DOCUMENTS = 2_000
FIT_ROUNDS = 5
#: Distinct words whose scores a worker remembers.
REMEMBERED = 400_000
UNKNOWN = "und"

_LETTERS = re.compile(r"[^\W\d_]+")


def vocabulary(rank_file: str) -> list[np.ndarray]:
    """Pieces of 1 to PIECE_BYTES bytes by length, each as a big-endian number, sorted.

    The file has a base64 token and its rank on each line. All 256 single bytes are added.
    """
    with open(rank_file, encoding="ascii") as file:
        tokens = {base64.b64decode(line.split()[0]) for line in file if line.strip()} | {bytes([b]) for b in range(256)}
    return [np.array(sorted(int.from_bytes(t, "big") for t in tokens if len(t) == n), np.uint64) for n in range(1, PIECE_BYTES + 1)]


class Lattice:
    """All segmentations of words of one byte length: piece numbers by place and piece length."""

    def __init__(self, words: np.ndarray, pieces: list[np.ndarray]):
        self.size = words.shape[1]
        self.at: list[np.ndarray] = []
        value, before = np.zeros((len(words), self.size), np.uint64), 0
        total = sum(map(len, pieces))
        for n, known in enumerate(pieces[:self.size], 1):
            value = (value[:, :self.size - n + 1] << np.uint64(8)) | words[:, n - 1:]
            place = np.minimum(np.searchsorted(known, value), max(len(known) - 1, 0))
            self.at.append(np.where(known[place] == value, place + before, total) if len(known) else np.full(value.shape, total))
            before += len(known)

    def forward(self, chance: np.ndarray) -> np.ndarray:
        """Probability of each prefix; `chance` has a row per piece, the last one zero, and a column per language."""
        out = np.zeros((len(self.at[0]), self.size + 1, chance.shape[1]))
        out[:, 0] = 1
        for end in range(1, self.size + 1):
            for n in range(1, min(end, len(self.at)) + 1):
                out[:, end] += out[:, end - n] * chance[self.at[n - 1][:, end - n]]
        return out

    def expected(self, chance: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all segmentations, for one language."""
        ahead = self.forward(chance[:, None])[:, :, 0]
        back = np.zeros_like(ahead)
        back[:, -1] = times / ahead[:, -1]
        used = np.zeros(len(chance))
        for start in reversed(range(self.size)):
            for n in range(1, min(self.size - start, len(self.at)) + 1):
                piece = self.at[n - 1][:, start]
                onward = chance[piece] * back[:, start + n]
                back[:, start] += onward
                used += np.bincount(piece, ahead[:, start] * onward, len(chance))
        return used


def stretches(words: list[str]) -> tuple[dict[int, tuple[np.ndarray, np.ndarray]], int]:
    """Byte matrices by length, each with the word that a row belongs to. Words start with a space."""
    groups: dict[int, tuple[list[bytes], list[int]]] = {}
    for i, word in enumerate(words):
        raw = b" " + word.encode("utf-8", "surrogatepass")
        for at in range(0, len(raw), WORD_BYTES):
            part = raw[at:at + WORD_BYTES]
            held = groups.setdefault(len(part), ([], []))
            held[0].append(part)
            held[1].append(i)
    return {n: (np.frombuffer(b"".join(parts), np.uint8).reshape(-1, n).astype(np.uint64), np.array(own)) for n, (parts, own) in groups.items()}, len(words)


def fit_pieces(words: list[str], times: np.ndarray, pieces: list[np.ndarray]) -> np.ndarray:
    """Piece probabilities of one language from its words and their counts."""
    total = sum(map(len, pieces))
    lattices = [(Lattice(rows, pieces), times[own]) for rows, own in stretches(words)[0].values()]
    chance = np.append(np.full(total, 1 / total), 0)
    for _ in range(FIT_ROUNDS):
        used = sum(lattice.expected(chance, n) for lattice, n in lattices)[:-1]
        used += 1e-3
        used[:256] += 0.1
        chance = np.append(used / used.sum(), 0)
    return chance[:-1]


def fit_languages(docs: DataFrame, rank_file: str, documents: int = FIT_DOCUMENTS) -> DataFrame:
    """Piece probabilities of each value of column lang: lang, chances.

    Of each language, all labelled texts or a hash sample of about `documents`
    of them are used. Rows without text or lang are passed over.
    """
    known = with_code(docs).where("lang is not null and text is not null").select("lang", "text")
    share = known.groupBy("lang").agg((F.lit(documents) / F.count("*")).alias("share"))
    part = F.pmod(F.xxhash64("text", F.lit(11)), F.lit(1 << 30)) / (1 << 30)
    chosen = known.join(F.broadcast(share), "lang").where(part < F.col("share"))
    words = chosen.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word")) \
        .groupBy("lang", "word").count()
    pieces = vocabulary(rank_file)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"lang": rows["lang"].iloc[:1], "chances": [fit_pieces(rows["word"].tolist(), rows["count"].to_numpy(float), pieces)]})

    return words.groupBy("lang").applyInPandas(fit, "lang string, chances array<double>")


class Scorer:
    """Log probabilities of words in each language, with a memory of words.

    The last column of the scores is 1 for a word with letters; ½ and ² pass for letters in a regular expression.
    """

    def __init__(self, chances: np.ndarray, pieces: list[np.ndarray]):
        self.chances, self.pieces = np.vstack([chances.T, np.zeros(len(chances))]), pieces
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(chances) + 1))

    def words(self, words: list[str]) -> np.ndarray:
        """Log probability of each word (row) in each language."""
        out = np.zeros((len(words), self.chances.shape[1]))
        for rows, own in stretches(words)[0].values():
            for at in range(0, len(rows), 20_000):
                np.add.at(out, own[at:at + 20_000], np.log(Lattice(rows[at:at + 20_000], self.pieces).forward(self.chances)[:, -1]))
        return out

    def texts(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each text in each language, and its number of words."""
        split = [_LETTERS.findall(t.lower()) if t else [] for t in texts]
        new = list(set().union(*split).difference(self.known))
        if len(self.known) + len(new) > REMEMBERED:
            self.known, self.scores = {}, self.scores[:0]
            new = list(set().union(*split))
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        letters = [w if w.isalpha() else "".join(filter(str.isalpha, w)) for w in new]
        some = np.array(list(map(bool, letters)), float).reshape(-1, 1)
        self.scores = np.concatenate([self.scores, np.hstack([self.words(letters) * some, some])])
        sums = np.array([self.scores[list(map(self.known.__getitem__, words))].sum(axis=0) for words in split]).reshape(len(texts), -1)
        return sums[:, :-1], sums[:, -1]


def identify_languages(docs: DataFrame, model: DataFrame, rank_file: str) -> DataFrame:
    """The same rows with columns lang_pred and score; columns of these names are replaced.

    Only text is read. lang_pred is the likeliest language of `model` and score
    its probability, with all languages equally likely beforehand. A text that is null or
    has no letter, or an empty model, gives `und` and 0. The model (a number for
    each piece and language) is sent to all executors.
    """
    fitted = sorted((r["lang"], r["chances"]) for r in model.collect())
    names, chances, pieces = [n for n, _ in fitted], np.array([c for _, c in fitted]), vocabulary(rank_file)
    rows = with_code(docs).drop("lang_pred", "score")
    schema = T.StructType([*rows.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(chances, pieces) if names else None
        for whole in batches:
            for batch in slices(whole, "text", 4 << 20):
                found, sure = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
                if scorer:
                    logs, words = scorer.texts(batch.column("text").to_pylist())
                    some = words > 0
                    best = logs.argmax(axis=1)
                    found[some] = np.array(names, object)[best[some]]
                    sure[some] = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)[some]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string()), pa.array(sure)],
                                                 [*batch.schema.names, "lang_pred", "score"])

    return rows.mapInArrow(tidy(run), schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from the fit: a third of all ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))
