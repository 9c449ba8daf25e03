"""Runs text functions over the Arrow batches of a DataFrame."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thetadesk.llm.textbytes import forget_powers


def give_back_memory() -> None:
    """Return freed memory to the system. Spark keeps a Python worker for later tasks, and what its
    allocators hold on to would add to the memory of every later stage."""
    forget_powers()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
    if trim:
        trim(0)


#: Bytes of text that are worked on at once; a longer text is taken alone.
PIECE_BYTES = 2_000_000


def pieces(batch: pa.RecordBatch, at: int = 1) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs of at most ``PIECE_BYTES`` of text (its column number ``at``)."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(at).cast(pa.string())), 0).to_numpy(), dtype=np.int64)
    begin = 0
    while begin < len(ends):
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + PIECE_BYTES, side="right")))
        yield batch.slice(begin, end - begin)
        begin = end


def map_texts(docs: DataFrame, compute: Callable[[pa.Array], list[pa.Array]], fields: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and the columns that ``compute`` makes of the texts of a
    batch. ``fields`` names and types them, as in ``"score double, n long"``."""
    own = T._parse_datatype_string(fields)
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), *own.fields])

    def run(batches):
        for batch in batches:
            for piece in pieces(batch):
                yield pa.RecordBatch.from_arrays([piece.column(0), *compute(piece.column(1))], names=schema.names)
        give_back_memory()

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(run, schema)


def filter_texts(docs: DataFrame, keep: Callable[[pa.Array], np.ndarray], text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, for whose texts ``keep`` says true."""
    at = docs.columns.index(text_col)

    def run(batches):
        for batch in batches:
            for piece in pieces(batch, at):
                yield piece.filter(pa.array(keep(piece.column(at))))
        give_back_memory()

    return docs.mapInArrow(run, docs.schema)


def fold(doc_id: Column | str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string"), F.lit(""))) % folds


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows, always the same ones: those whose key has the smallest hashes."""
    return rows.orderBy(F.xxhash64(key), key).limit(most)
