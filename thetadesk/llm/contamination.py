"""Finds benchmark items inside documents.

Items are short and documents may be long, so plain similarity says little; what counts is the
share of an item's word sequences that a document contains. Items are partitioned by size. In
each partition an item is known by its sequences with the smallest hashes, so many that a
document with enough of the item must hold one of them. Documents are read once; where one holds
such a sequence, the exact containment decides. An item of fewer than five words is one sequence of
all its words, so documents are also read in sequences of that length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thetadesk.llm.batches import filter_texts, give_back_memory, map_texts, pieces
from thetadesk.llm.textbytes import ALPHANUMERIC, shingles, slices
from thetadesk.sources.sinks import checkpointed

SIZE = 5
LEAST = 0.75


@dataclass(frozen=True)
class ItemIndex:
    """Items known by sequences of ``size`` words. ``sketch`` has the small hashes of all items in
    order and ``owner`` the item of each; ``sets`` has all hashes of each item."""

    size: int
    ids: list
    sets: list[np.ndarray]
    sketch: np.ndarray
    owner: np.ndarray
    least: float


def sketch_length(size: int, least: float) -> int:
    """How many of an item's hashes identify it: enough for the largest item of its partition,
    which holds the sizes from one power of two up to the next. If a document has at least the
    share ``least`` of the item, so many hashes can't all be missing from it."""
    largest = (1 << size.bit_length()) - 1
    return min(size, largest - int(np.ceil(least * largest)) + 1)


def build_index(items: list[tuple], size: int, least: float = LEAST) -> ItemIndex:
    """Index of (id, hashes) pairs."""
    found = [(i, np.unique(np.asarray(h, np.int64).view(np.uint64))) for i, h in items]
    small = [h[: sketch_length(len(h), least)] for _, h in found]
    keys = np.concatenate([*small, np.zeros(0, np.uint64)])
    owner = np.repeat(np.arange(len(found)), [len(s) for s in small])
    order = np.argsort(keys, kind="stable")
    return ItemIndex(size, [i for i, _ in found], [h for _, h in found], keys[order], owner[order], least)


def search(indexes: list[ItemIndex], texts: pa.Array) -> list[tuple]:
    """(row, item id, containment) for all items of which a text has enough."""
    out = []
    for piece in slices(texts):
        for index in indexes:
            hashes, at, _ = shingles(piece, ALPHANUMERIC, index.size)
            if not len(hashes):
                continue
            first = np.searchsorted(index.sketch, hashes)
            hits = np.flatnonzero(index.sketch[np.minimum(first, len(index.sketch) - 1)] == hashes)
            rows = np.searchsorted(at, hits, side="right") - 1
            last = np.searchsorted(index.sketch, hashes[hits], side="right")
            pairs = {(int(row), int(item)) for row, a, b in zip(rows, first[hits], last) for item in index.owner[a:b]}
            for row, item in sorted(pairs):
                share = np.isin(index.sets[item], hashes[at[row] : at[row + 1]]).mean()
                if share >= index.least:
                    out.append((piece.first + row, index.ids[item], float(share)))
    return out


def item_sequences(texts: pa.Array) -> list[pa.Array]:
    """For each item the length of its word sequences, at most five (0 without words), and their hashes."""
    sizes, found = [], []
    for piece in slices(texts):
        by_size = {size: shingles(piece, ALPHANUMERIC, size) for size in range(1, SIZE + 1)}
        for row, words in enumerate(by_size[SIZE][2]):
            size = min(int(words), SIZE)
            hashes, at, _ = by_size[max(size, 1)]
            sizes.append(size)
            found.append(hashes[at[row] : at[row + 1]].view(np.int64))
    return [pa.array(sizes, pa.int32()), pa.array(found, pa.list_(pa.int64()))]


def item_blocks(benchmark: DataFrame, block: int, least: float, id_col: str, text_col: str):
    """Lists of indexes, each with at most about ``block`` word sequences or one item, which
    together hold the whole benchmark."""
    named = benchmark.select(F.col(id_col).alias("item"), F.col(text_col).alias("text"))
    items = checkpointed(map_texts(named, item_sequences, "size int, hashes array<long>", "item"), required=True).filter("size > 0")
    parts = max(1, -(-(items.agg(F.sum(F.size("hashes"))).first()[0] or 0) // block))
    for part in range(parts):
        by_size: dict[int, list] = {}
        for item, size, hashes in items.filter(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).toLocalIterator():
            by_size.setdefault(size, []).append((item, hashes))
        yield [build_index(found, size, least) for size, found in sorted(by_size.items())]


def find_items(docs: DataFrame, benchmark: DataFrame, least: float = LEAST, block: int = 2_000_000, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row for each document and item of which the document has at least the share
    ``least`` of the five-word sequences, with that ``containment``.

    Case, signs and spacing don't matter. An item of fewer than five words is found wherever these
    words stand one after another. Null and empty texts match nothing. Larger benchmarks are
    searched in blocks of ``block`` word sequences, so an executor holds one block at a time. If
    both id columns have the same name, that of the item is returned as ``item_`` and that name.
    """
    parts = []
    doc_kind, item_kind = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    item_name = f"item_{item_col}" if item_col == id_col else item_col
    for indexes in item_blocks(benchmark, block, least, item_col, item_text_col):
        shared = docs.sparkSession.sparkContext.broadcast(indexes)

        def run(batches, shared=shared):
            for piece in (piece for batch in batches for piece in pieces(batch)):
                found = search(shared.value, piece.column(1))
                if found:
                    rows, items, shares = zip(*found)
                    yield pa.RecordBatch.from_arrays([piece.column(0).take(pa.array(rows)), pa.array(items), pa.array(shares)], names=[id_col, item_name, "containment"])
            give_back_memory()

        parts.append(docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(run, f"`{id_col}` {doc_kind}, `{item_name}` {item_kind}, containment double"))
    found = parts[0]
    for more in parts[1:]:
        found = found.unionByName(more)
    return found.groupBy(id_col, item_name).agg(F.max("containment").alias("containment"))


def keep_clean(docs: DataFrame, benchmark: DataFrame, least: float = LEAST, block: int = 2_000_000, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, that hold no item of the benchmark."""
    for indexes in item_blocks(benchmark, block, least, item_col, item_text_col):
        shared = docs.sparkSession.sparkContext.broadcast(indexes)

        def clean(texts, shared=shared):
            out = np.ones(len(texts), bool)
            out[[row for row, _, _ in search(shared.value, texts)]] = False
            return out

        docs = filter_texts(docs, clean, text_col)
    return docs
