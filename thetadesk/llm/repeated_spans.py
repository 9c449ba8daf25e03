"""Removes byte strings that occurred before, anywhere in the corpus.

Only suffixes that can start a repeat need to be sorted. Every string of ``LENGTH`` bytes is filed
under one suffix in it, chosen by content alone, so equal strings are filed alike; these cover
suffixes are a few in a hundred. Those that occur once drop out. The others are sorted in buckets
by their first bytes, and one bucket at a time is resolved with the names of the strings filed
there, so a task holds one batch of suffixes and the names of one bucket.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thetadesk.llm.marking import part_by_ids
from thetadesk.llm.textbytes import Slice, slices, spans
from thetadesk.sources.sinks import checkpointed

LENGTH = 100
#: Bytes by which a cover suffix is chosen and its bucket named.
PREFIX = 32
PLACES = np.uint64((1 << 22) - 1)
SAME = np.arange(256, dtype=np.uint8)


def cover(piece: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The cover suffixes of some texts: the text of each, its bucket, and the first and last
    start of the strings filed under it. Of the suffixes that start in a string the one with the
    smallest hash is taken, of equal ones the first."""
    size = len(piece.data)
    if size < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.int64, np.int64))
    sums = piece.sums(SAME)
    at = np.arange(size - PREFIX + 1)
    buckets = spans(sums, at, at + PREFIX)
    owners, firsts, lasts, names = [], [], [], []
    step = int(PLACES) - LENGTH
    for begin in range(0, size - LENGTH + 1, step):
        part = buckets[begin : begin + step + LENGTH - PREFIX]
        least = (part & ~PLACES) | np.arange(len(part), dtype=np.uint64)
        width, reach = LENGTH - PREFIX + 1, 1
        while reach < width:
            jump = min(reach, width - reach)
            least = np.minimum(least[:-jump], least[jump:])
            reach += jump
        chosen = (least & PLACES).astype(np.int64) + begin
        start = np.arange(begin, begin + len(chosen))
        owner = np.repeat(np.arange(piece.rows), np.diff(np.clip(piece.offsets, begin, begin + len(chosen))))
        inside = start + LENGTH <= piece.offsets[owner + 1]
        chosen, start, owner = chosen[inside], start[inside], owner[inside]
        if len(start):
            new = np.flatnonzero(np.concatenate(([True], (np.diff(chosen) != 0) | (np.diff(owner) != 0))))
            end = np.append(new[1:], len(start)) - 1
            owners.append(owner[new])
            names.append(buckets[chosen[new]])
            firsts.append(start[new] - piece.offsets[owner[new]])
            lasts.append(start[end] - piece.offsets[owner[new]])
    if not owners:
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.int64, np.int64))
    return np.concatenate(owners), np.concatenate(names), np.concatenate(firsts), np.concatenate(lasts)


def cover_suffixes(docs: DataFrame) -> DataFrame:
    """``bucket``, ``doc``, ``first`` and ``last`` of all cover suffixes of the texts."""

    def run(batches):
        for batch in batches:
            ids = batch.column(0)
            for piece in slices(batch.column(1)):
                owner, bucket, first, last = cover(piece)
                yield pa.RecordBatch.from_arrays([pa.array(bucket.view(np.int64)), ids.take(pa.array(owner + piece.first)), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))], names=["bucket", "doc", "first", "last"])

    return docs.mapInArrow(run, "bucket long, doc long, first int, last int")


def shared_suffixes(suffixes: DataFrame) -> DataFrame:
    """The cover suffixes whose bucket holds more than one."""

    def run(batches):
        held, linked = None, False
        for batch in batches:
            rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            bucket = rows.column(0).to_numpy()
            same = bucket[1:] == bucket[:-1]
            shared = np.concatenate(([linked], same[:-1])) | same if len(same) else same
            yield from rows.slice(0, len(same)).filter(pa.array(shared, pa.bool_())).to_batches()
            linked = bool(same[-1]) if len(same) else linked
            held = rows.slice(len(same)).to_batches()[0]
        if linked:
            yield held

    return suffixes.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, suffixes.schema)


def contexts(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """The bytes of all strings filed under each shared cover suffix."""
    places = shared.groupBy("doc").agg(F.collect_list(F.struct("bucket", "first", "last")).alias("places"))

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                text = (batch.column(1)[row].as_py() or "").encode("utf-8", "surrogatepass")
                bucket, first, last = batch.column(2)[row].values.flatten()
                parts = [text[a : b + LENGTH] for a, b in zip(first.to_pylist(), last.to_pylist())]
                yield pa.RecordBatch.from_arrays([bucket, pa.repeat(batch.column(0)[row], len(parts)), first, pa.array(parts, pa.binary())], names=["bucket", "doc", "first", "bytes"])

    places = checkpointed(places, required=True)
    likely, _ = part_by_ids(docs, places.select("doc"), "id")
    joined = likely.join(places, F.col("id") == F.col("doc")).select("id", "text", "places")
    return joined.mapInArrow(run, "bucket long, doc long, first int, bytes binary")


def repeats(found: DataFrame) -> DataFrame:
    """``doc``, ``start`` and ``end`` of bytes covered by strings that also start earlier."""

    def run(batches):
        bucket, seen = None, np.zeros(0, np.uint64)
        for batch in batches:
            buckets, docs, first = (batch.column(k).to_numpy() for k in range(3))
            for piece in slices_of_bytes(batch.column(3)):
                rows = slice(piece.first, piece.first + piece.rows)
                counts = np.diff(piece.offsets) - LENGTH + 1
                before = np.cumsum(counts) - counts
                row = np.repeat(np.arange(piece.rows), counts)
                shift = np.arange(len(row)) - before[row]
                start = piece.offsets[row] + shift
                names = spans(piece.sums(SAME), start, start + LENGTH)
                order = np.argsort(names, kind="stable")
                again = np.zeros(len(names), bool)
                again[order[1:]] = names[order[1:]] == names[order[:-1]]
                own = buckets[rows]
                if own[0] == bucket and len(seen):
                    head = int(before[np.flatnonzero(own != bucket)[0]]) if (own != bucket).any() else len(names)
                    place = np.minimum(np.searchsorted(seen, names[:head]), len(seen) - 1)
                    again[:head] |= seen[place] == names[:head]
                tail = int(before[np.flatnonzero(own == own[-1])[0]])
                seen = np.unique(np.concatenate((seen, names[tail:])) if own[-1] == bucket else names[tail:])
                bucket = own[-1]
                hit = np.flatnonzero(again)
                if len(hit):
                    new = np.flatnonzero(np.concatenate(([True], (np.diff(hit) > 1) | (np.diff(row[hit]) > 0))))
                    end = np.append(new[1:], len(hit)) - 1
                    at = first[rows][row[hit[new]]]
                    yield pa.RecordBatch.from_arrays([pa.array(docs[rows][row[hit[new]]]), pa.array((at + shift[hit[new]]).astype(np.int32)), pa.array((at + shift[hit[end]] + LENGTH).astype(np.int32))], names=["doc", "start", "end"])

    return found.repartition("bucket").sortWithinPartitions("bucket", "doc", "first").mapInArrow(run, "doc long, start int, end int")


def slices_of_bytes(column: pa.Array):
    """As ``slices``, for binary values."""
    return slices(column.cast(pa.large_binary()).view(pa.large_string()))


def number_rows(texts: DataFrame) -> DataFrame:
    """``texts`` (``own``, ``text``) with a number ``id`` for each row, in the order of both columns.

    Rows are dealt by the beginnings of their texts, so that no whole text is sampled for the
    bounds. The numbers are stored before they are used, so that a recomputed task can't change them.
    """
    ordered = texts.repartitionByRange("own", F.substring("text", 1, 256)).sortWithinPartitions("own", "text")
    return checkpointed(ordered.withColumn("id", F.monotonically_increasing_id()), required=True)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Of each document ``n_bytes``, the ``removed`` spans of its UTF-8 bytes and the ``kept`` rest.

    A byte goes if a string of 100 bytes covers it that also starts earlier: in a document with a
    smaller id, or further ahead in the same one. Strings are judged on the texts as given. Null
    counts as empty; shorter texts lose nothing. Ids are whole numbers. Every row is a document:
    those without an id come first, those that share one follow each other in the order of their
    texts. Needs ``spark.checkpoint.dir``.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("own"), F.col(text_col).cast("string").alias("text"))
    unique = texts.groupBy("own").count().filter("count > 1 or own is null").isEmpty()
    texts = (texts.withColumn("id", F.col("own")) if unique else number_rows(texts)).select("id", "text", "own")
    shared = checkpointed(shared_suffixes(cover_suffixes(texts.select("id", "text"))), required=True)
    gone = checkpointed(repeats(contexts(texts, shared)), required=True)
    gone = checkpointed(gone.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("gone")), required=True)

    def run(batches):
        for batch in batches:
            removed, kept, sizes = [], [], []
            for text, spans_ in zip(batch.column(1), batch.column(2)):
                data, runs = (text.as_py() or "").encode("utf-8", "surrogatepass"), []
                for span in spans_.as_py() or []:
                    if runs and span["start"] <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], span["end"])
                    else:
                        runs.append(span)
                edges = [0, *(x for r in runs for x in (r["start"], r["end"])), len(data)]
                removed.append(runs)
                sizes.append(len(data))
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array(kept, pa.binary())], names=[id_col, "n_bytes", "removed", "kept"])

    likely, others = part_by_ids(texts, gone.select("doc"), "id")
    judged = likely.join(gone, F.col("id") == F.col("doc"), "left").select("own", "text", "gone")
    judged = judged.unionByName(others.select("own", "text", F.lit(None).cast(gone.schema["gone"].dataType).alias("gone")))
    return judged.mapInArrow(run, f"`{id_col}` long, n_bytes long, removed array<struct<start: int, end: int>>, kept binary")
