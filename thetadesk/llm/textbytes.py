"""Vectorised views of text columns inside Arrow batches.

``slices`` cuts a batch into pieces of bounded size (a longer text forms a piece of its own)
and ``Slice`` finds words in the UTF-8 bytes of all texts of a piece at once. Words and word
sequences are named by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
MIX = np.uint64(0xD6E8FEB86659FD93)
STEP = np.uint64(0xA0761D6478BD642F)

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32
#: Bytes of words that white space parts.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes of words of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: As before, without digits.
LETTERS = ALPHANUMERIC.copy()
LETTERS[0x30:0x3A] = False

_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", BASE), ("down", INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def forget_powers() -> None:
    """Free the room of the powers, which are soon computed anew."""
    _powers.clear()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * MIX
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(32))


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and where each begins; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, starts, data = column.buffers()
    offsets = np.frombuffer(starts, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class Slice:
    """Some texts as one byte array. ``first`` is the row of the batch where they begin."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int = 0):
        self.data, self.offsets, self.first = data, offsets, first
        self.rows = len(offsets) - 1

    def words(self, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs of ``member`` bytes, none across two texts,
        and for each text the number of words before it."""
        if not len(self.data):
            none = np.zeros(0, np.int64)
            return none, none, np.zeros(self.rows + 1, np.int64)
        inside = member[self.data]
        before = np.concatenate(([False], inside[:-1]))
        after = np.concatenate((inside[1:], [False]))
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        before[edges] = False
        after[edges - 1] = False
        starts = np.flatnonzero(inside & ~before)
        ends = np.flatnonzero(inside & ~after) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def sums(self, fold: np.ndarray = ASCII_LOWER) -> np.ndarray:
        """Prefix sums from which ``spans`` takes the hash of any byte span; ``fold`` maps bytes first."""
        up, _ = powers(len(self.data) + 1)
        terms = (fold[self.data].astype(np.uint64) + np.uint64(1)) * up[: len(self.data)]
        return np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))


def spans(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans from ``starts`` to ``ends``."""
    _, down = powers(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[Slice]:
    """Consecutive texts of a column in pieces of at most ``most`` bytes or one text."""
    data, offsets = utf8(column)
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, side="right")) - 1)
        yield Slice(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], i)
        i = j


def shingles(piece: Slice, member: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the ``size``-word sequences of each text in order, the number of them before
    each text, and the number of words of each text. A text with fewer words has its whole
    sequence as the only one; a text without words has none."""
    starts, ends, at = piece.words(member)
    counts = np.diff(at)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(piece.rows + 1, np.int64), counts
    words = spans(piece.sums(), starts, ends)
    lengths = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_at = np.concatenate(([0], np.cumsum(lengths)))
    long = counts >= size
    full = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for j in range(size):
        full = full * STEP + words[j : j + len(full)]
    source = np.repeat(at[:-1] - out_at[:-1], lengths) + np.arange(out_at[-1])
    out = np.zeros(out_at[-1], np.uint64)
    from_full = np.repeat(long, lengths)
    out[from_full] = full[source[from_full]]
    for row in np.flatnonzero((counts > 0) & ~long):
        h = np.uint64(counts[row])
        for word in words[at[row] : at[row + 1]]:
            h = np.uint64((int(h) * int(STEP) + int(word)) & 0xFFFFFFFFFFFFFFFF)
        out[out_at[row]] = h
    return mix(out), out_at, counts
