"""Counts byte-pair tokens without producing any.

A piece of text starts as one symbol for each byte, in a linked list. A heap hands out the
neighbouring pair of the lowest rank; the pair becomes one symbol and forms new pairs with its
neighbours. Every merge takes one symbol away, so the count is the bytes minus the merges.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from thetadesk.llm.batches import map_texts
from thetadesk.llm.bpe import ASCII_PIECES, PIECES, Vocabulary

#: Counts are remembered for so many pieces, of so many characters at most. Other pieces are
#: merged anew each time, which changes no count.
MOST_REMEMBERED, LONGEST_REMEMBERED = 200_000, 40


class PieceCounts(dict):
    """The number of tokens of a piece of text, by the merge rules of a vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        ids = {token: i for i, token in vocabulary.bytes_of.items() if i not in vocabulary.special.values()}
        self.symbols = [ids[bytes([b])] for b in range(256)]
        #: Rank and result of each pair that merges.
        self.rules = {(a, b): (rank, ids[vocabulary.bytes_of[a] + vocabulary.bytes_of[b]]) for (a, b), rank in vocabulary.rank.items()}

    def __missing__(self, piece: str) -> int:
        count = self.merge(piece.encode())
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= MOST_REMEMBERED:
                self.clear()
            self[piece] = count
        return count

    def merge(self, data: bytes) -> int:
        rules, left = self.rules, len(data)
        # One more entry at the end stands for the border on both sides: no pair holds it.
        symbols = [*map(self.symbols.__getitem__, data), -1]
        after, before = [*range(1, left + 1), -1], [-1, *range(left)]
        heap = [(rules[pair][0], at) for at, pair in enumerate(zip(symbols, symbols[1:])) if pair in rules]
        heapify(heap)
        while heap:
            rank, at = heappop(heap)
            gone = after[at]
            rule = rules.get((symbols[at], symbols[gone]))
            if rule is None or rule[0] != rank:
                continue  # one of the two has merged with another neighbour since
            symbols[at], symbols[gone] = rule[1], -1
            after[at] = following = after[gone]
            before[following] = at
            left -= 1
            for first, second in ((before[at], at), (at, following)):
                rule = rules.get((symbols[first], symbols[second]))
                if rule:
                    heappush(heap, (rule[0], first))
        return left


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of each whole text.

    A special token that stands in a text counts as one. A null text counts as empty: 0 bytes and
    0 tokens. Repeated rows are each counted; an empty table gives no rows.
    """
    special = "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True)))
    shared = docs.sparkSession.sparkContext.broadcast(PieceCounts(vocabulary))

    def compute(texts):
        counts, sizes, tokens = shared.value, [], []
        for text in texts:
            text = text.as_py() or ""
            sizes.append(len(text.encode()))
            parts = regex.split(special, text) if special else [text]
            found = len(parts) - 1
            for part in parts:
                found += sum(map(counts.__getitem__, (ASCII_PIECES if part.isascii() else PIECES).findall(part)))
            tokens.append(found)
        return [pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_())]

    return map_texts(docs, compute, "n_bytes long, n_tokens long, over_limit boolean", id_col, text_col)
