"""Byte-pair encoding by dynamic programming over prefixes.

The encoding of a prefix ends in one certain token, whatever follows. So for each prefix of a
word one token is stored: the one that ends there and may follow the last token of the prefix
before it. A suffix automaton lists the tokens that end at each byte; following the stored
tokens back from the end gives the ids, the same that merging pair by pair would give.

Only one row of tokens that cover a word may all follow each other. Many words are therefore done
when the longest tokens from the left do; the others take the way over prefixes.
"""

from __future__ import annotations

import json
import re
from functools import cache, cached_property
from itertools import chain
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thetadesk.llm.batches import map_texts

#: Pieces of text that are encoded on their own.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same pieces of ASCII text, found faster.
ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
#: Pieces, and pairs of tokens, whose results a Python worker remembers. Half of the pieces are those
#: seen last, the others are older.
MOST_REMEMBERED, MOST_PAIRS = 200_000, 130_000


@cache
def common_pieces() -> re.Pattern:
    """``PIECES`` for texts of characters up to U+FFFF, found faster."""
    every = "".join(map(chr, range(0x10000)))
    runs = lambda kind: "".join(f"\\u{m.start():04x}-\\u{m.end() - 1:04x}" for m in regex.finditer(kind + "+", every))
    letters, digits, spaces = runs(r"\p{L}"), runs(r"\p{N}"), runs(r"\s")
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{digits}]+| ?[^{spaces}{letters}{digits}]+|[{spaces}]+(?![^{spaces}])|[{spaces}]+")


def split_pieces(text: str) -> list[str]:
    if text.isascii():
        return ASCII_PIECES.findall(text)
    return (common_pieces() if max(text) <= "\uffff" else PIECES).findall(text)


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in vocabulary files: printable Latin-1 signs stand for
    themselves, the other bytes for the letters from U+0100 on, in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Vocabulary:
    """Tokens of a byte-level BPE vocabulary file, ready to encode."""

    def __init__(self, text: str):
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        spec = json.loads(text)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: as_bytes(t) for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        ids = {t: i for i, t in self.bytes_of.items()}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        #: The rank at which two tokens merge, and the two parts of a merged token.
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        for rank, (a, b) in enumerate((as_bytes(x), as_bytes(y)) for x, y in pairs):
            self.rank[ids[a], ids[b]] = rank
            self.parts.setdefault(ids[a + b], (ids[a], ids[b]))

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k in ("special", "bytes_of", "rank", "parts")}

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stand at one side (0 left, 1 right) of a token while it is merged,
        each with the rank at which it is merged into the next larger one."""
        out, until = [(token, inf)], inf
        while token in self.parts:
            until = self.rank[self.parts[token]]
            token = self.parts[token][side]
            out.append((token, until))
        return out

    def crossed(self, a: int, b: int, but: tuple[int, int] | None = None) -> bool:
        """Whether a merge joins parts of two neighbouring tokens before both are complete. Of
        equal merges the one further left comes first."""
        lefts = self.edge(b, 0)
        for x, x_until in self.edge(a, 1):
            for y, y_until in lefts:
                rank = self.rank.get((x, y))
                if rank is not None and rank < x_until and rank <= y_until and (x, y) != but:
                    return True
        return False

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds the tokens that end at each byte; tokens that merging never yields are left out."""
        sound: dict[int, bool] = {}
        for token in sorted(self.bytes_of, key=lambda t: len(self.bytes_of[t])):
            a, b = self.parts.get(token, (None, None))
            sound[token] = a is None and len(self.bytes_of[token]) == 1 or a is not None and sound[a] and sound[b] and not self.crossed(a, b, but=(a, b))
        out = ahocorasick.Automaton()
        for token, good in sound.items():
            if good and token not in self.special.values():
                out.add_word(self.bytes_of[token].decode("latin-1"), (len(self.bytes_of[token]), token))
        out.make_automaton()
        return out

    @cached_property
    def fits(self) -> dict[tuple[int, int], bool]:
        return {}

    @cached_property
    def known(self) -> dict[str, tuple[int, ...]]:
        return {}

    @cached_property
    def older(self) -> dict[str, tuple[int, ...]]:
        return {}

    def fit(self, before: int, token: int) -> bool:
        """Whether a token may follow another one, kept in ``fits``."""
        if len(self.fits) >= MOST_PAIRS:
            self.fits.clear()
        good = self.fits[before, token] = not self.crossed(before, token)
        return good

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode("utf-8", "surrogatepass").decode("latin-1")
        return self.longest_tokens(data) or self.tokens_over_prefixes(data)

    def longest_tokens(self, data: str) -> tuple[int, ...] | None:
        """The longest tokens from the left, if they cover ``data`` and each may follow the one before."""
        out, covered, before, fits = [], 0, None, self.fits
        for _, (length, token) in self.automaton.iter_long(data):
            if covered:
                good = fits.get((before, token))
                if not (self.fit(before, token) if good is None else good):
                    return None
            out.append(token)
            before, covered = token, covered + length
        return tuple(out) if covered == len(data) else None

    def tokens_over_prefixes(self, data: str) -> tuple[int, ...]:
        starts, last, fits = [0] * (len(data) + 1), [-1] * (len(data) + 1), self.fits
        for at, (length, token) in self.automaton.iter(data):
            end = at + 1
            if last[end] < 0:
                if length <= at:
                    before = last[end - length]
                    if before < 0:
                        continue
                    good = fits.get((before, token))
                    if not (self.fit(before, token) if good is None else good):
                        continue
                starts[end], last[end] = end - length, token
        out, end = [], len(data)
        while end:
            out.append(last[end])
            end = starts[end]
        return tuple(out[::-1])

    def encode(self, text: str) -> list[int]:
        """The ids of a text. Special tokens that stand in it keep their own ids."""
        if any(s in text for s in self.special):
            parts = regex.split("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")", text)
            return [i for p in parts for i in ([self.special[p]] if p in self.special else self.encode_plain(p))]
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> list[int]:
        known, pieces = self.known, split_pieces(text)
        try:
            return list(chain.from_iterable(map(known.__getitem__, pieces)))
        except KeyError:
            if len(known) > MOST_REMEMBERED // 2:
                self.older, self.known = known, {}
                known = self.known
            older = self.older
            for piece in pieces:
                if piece not in known:
                    known[piece] = older.get(piece) or self.encode_piece(piece)
            return list(chain.from_iterable(map(known.__getitem__, pieces)))

    def decode(self, ids: list[int]) -> str:
        """The text of ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Read a vocabulary file from any store that Spark reads or from the driver's disk."""
    if "://" not in path:
        with open(path, encoding="utf-8") as f:
            return Vocabulary(f.read())
    return Vocabulary(spark.read.text(path, wholetext=True).first()[0])


def encode(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``ids`` (array of int) of each whole text, and ``decoded``, the text that they give back.

    A null text counts as empty and has no ids. Repeated rows are each encoded.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def compute(texts):
        words, ids, ends, decoded = shared.value, [], [0], []
        for text in texts:
            own = words.encode(text.as_py() or "")
            ids.append(np.array(own, np.int32))
            ends.append(ends[-1] + len(own))
            decoded.append(words.decode(own))
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids))), pa.array(decoded, pa.string())]

    return map_texts(docs, compute, "ids array<int>, decoded string", id_col, text_col)


def decode(encoded: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``text`` of each row of ids; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    kind = encoded.schema[id_col].dataType.simpleString()

    def run(batches):
        for batch in batches:
            texts = [shared.value.decode(ids or []) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=[id_col, "text"])

    return encoded.select(F.col(id_col), F.col(ids_col)).mapInArrow(run, f"`{id_col}` {kind}, text string")
