"""Tells what each filter of a corpus removes, alone and after others, in every order of the filters.

The documents are dealt into ranges of ids. Each range keeps, for every part of the corpus and
every filter, the sorted list of the ids that fail it. What a filter removes after others
is its list without the union of theirs; the sizes of these lists add up over all ranges.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256
from itertools import combinations, permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thetadesk.llm.batches import map_texts
from thetadesk.sources.sinks import checkpointed

CAPITALS = bytes(range(0x41, 0x5B))
SIGNS = b"#$%&*|"


def judge_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``short`` (under 100 words), ``repetitive`` (under 80 different words in 100), ``shouting``
    (over 10 capital letters A-Z in 100 characters), ``signs`` (holds one of ``#$%&*|``) and the
    ``digest`` of each whole text. White space parts words; a null text counts as empty."""

    def compute(texts):
        found = []
        for text in texts:
            text = text.as_py() or ""
            data = text.encode()
            words = data.split()
            capitals = len(data) - len(data.translate(None, CAPITALS))
            signs = len(data) > len(data.translate(None, SIGNS))
            found.append((len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * capitals > 10 * len(text), signs, sha256(data).digest()))
        return [pa.array([row[k] for row in found], kind) for k, kind in enumerate([*[pa.bool_()] * 4, pa.binary()])]

    return map_texts(docs, compute, "short boolean, repetitive boolean, shouting boolean, signs boolean, digest binary", id_col, text_col)


def mark_copies(judged: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``judged`` with ``copy`` in place of ``digest``: whether a smaller id has the same text. A null id
    is smaller than others; rows that share the smallest id are no copies."""
    place = F.struct(F.col(id_col).isNotNull(), F.col(id_col))
    first = judged.groupBy("digest").agg(F.min(place).alias("_first"), F.count("*").alias("_n")).filter("_n > 1").drop("_n")
    # Stored, so that the join can split the rows of a text with very many copies.
    found = judged.join(checkpointed(first, required=True), "digest", "left")
    return found.withColumn("copy", F.coalesce(place > F.col("_first"), F.lit(False))).drop("digest", "_first")


def union(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union of two sorted lists. The ids of the shorter one are searched in the longer one,
    whose runs between them are taken over whole."""
    short, long = sorted((a, b), key=len)
    at = np.searchsorted(long, short)
    new = at == len(long)
    new[~new] = long[at[~new]] != short[~new]
    return np.insert(long, at[new], short[new])


def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Ids that are in both sorted lists, found as in ``union``."""
    short, long = sorted((a, b), key=len)
    at = np.searchsorted(long, short)
    inside = at < len(long)
    inside[inside] = long[at[inside]] == short[inside]
    return short[inside]


def post(flagged: DataFrame, flags: list[str], part: str, id_col: str) -> DataFrame:
    """For each range of ids and each part of the corpus in it: ``n_docs`` and, for every flag, the
    sorted list of the documents that have it. A range is one batch of the documents in order of
    their ids, and a list names them by their place in the range, so repeated ids count each."""

    def run(batches):
        for batch in batches:
            names, which = np.unique(batch.column(0).to_numpy(zero_copy_only=False), return_inverse=True)
            columns = [column.to_numpy(zero_copy_only=False).astype(bool) for column in batch.columns[1:]]
            for k, name in enumerate(names):
                inside = which == k
                lists = pa.array([[np.flatnonzero(inside & column) for column in columns]], pa.list_(pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([inside.sum()], pa.int64()), lists], names=["part", "n_docs", "lists"])

    ranged = flagged.repartitionByRange(F.col(id_col)).sortWithinPartitions(id_col)
    known = [F.coalesce(flag, F.lit(False)).alias(flag) for flag in flags]
    return ranged.select(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), *known).mapInArrow(run, "part string, n_docs long, lists array<array<long>>")


def removals(failed: list[np.ndarray], marked: list[np.ndarray]) -> list[tuple[int, ...]]:
    """For each filter (its place) and each set of other filters (as bits): how many documents fail
    the filter, how many the others have removed, how many the filter then removes, and how many of
    those are in each ``marked`` list."""
    found, none = [], np.zeros(0, np.int64)
    for size in range(len(failed)):
        for others in combinations(range(len(failed)), size):
            gone = reduce(union, sorted((failed[k] for k in others), key=len), none)
            for own in set(range(len(failed))) - set(others):
                counts = [len(mine) - len(common(mine, gone)) for mine in (failed[own], *(common(failed[own], mark) for mark in marked))]
                found.append((own, sum(1 << k for k in others), len(failed[own]), len(gone), *counts))
    return found


def count_removals(posted: DataFrame, n_filters: int, marks: list[str]) -> DataFrame:
    """``removals`` of each part, summed over all ranges."""
    names = ["own", "others", "fails", "before", "removed", *marks]

    def run(batches):
        for batch in batches:
            for part, n_docs, lists in zip(*batch.columns):
                lists = [np.asarray(one.values, np.int64) for one in lists]
                counts = zip(*removals(lists[:n_filters], lists[n_filters:]))
                columns = [pa.array(column, pa.int64()) for column in counts]
                size = len(columns[0])
                yield pa.RecordBatch.from_arrays([pa.repeat(part, size), pa.repeat(n_docs, size), *columns], names=["part", "n_docs", *names])

    counted = posted.mapInArrow(run, f"part string, n_docs long, {', '.join(f'`{name}` long' for name in names)}")
    return counted.groupBy("part", "own", "others").agg(*[F.sum(name).alias(name) for name in ("n_docs", *names[2:])])


def audit(flagged: DataFrame, filters: dict[str, str], part: str, marks: list[str], id_col: str = "doc_id") -> DataFrame:
    """One row for each part, order of the filters (``filter_order``, their letters) and ``step`` from 1.

    ``flagged`` has a boolean column for each filter, true where a document fails, and for each mark;
    ``filters`` gives the letter and column of each filter. Counted are the documents ``kept`` after
    the step, ``removed`` in it, ``redundant`` (failing, but removed before), ``unique_fails`` (failing
    no other filter), those removed that have a mark (``<mark>_lost``), and ``shapley``, what the step's
    filter removes in all orders together. Null flags count as false, a null part as an empty
    name; repeated rows count each; an empty table gives no rows.
    """
    letters, n = list(filters), len(filters)
    counted = count_removals(post(flagged, [*filters.values(), *marks], part, id_col), n, marks)
    every = (1 << n) - 1
    alone = F.col("others") == F.lit(every) - F.call_function("shiftleft", F.lit(1), F.col("own").cast("int"))
    # So many orders begin with these others, in any order, followed by the filter.
    orders = F.element_at(F.array(*[F.lit(factorial(k) * factorial(n - 1 - k)) for k in range(n)]), F.bit_count("others") + 1)
    results = F.struct("n_docs", "fails", "before", "removed", *marks)
    by_filter = counted.groupBy("part", "own").agg(
        F.map_from_entries(F.collect_list(F.struct("others", results))).alias("after"),  # one entry for each set of others
        F.sum(F.when(alone, F.col("removed"))).alias("unique_fails"),
        F.sum(F.col("removed") * orders).alias("shapley"),
    )
    steps = [("".join(order), k + 1, letters.index(order[k]), sum(1 << letters.index(x) for x in order[:k])) for order in permutations(letters) for k in range(n)]
    steps = flagged.sparkSession.createDataFrame(steps, "filter_order string, step int, own long, others long")
    at = by_filter.join(F.broadcast(steps), "own").withColumn("now", F.element_at("after", F.col("others")))
    return at.select(
        "part",
        "filter_order",
        "step",
        (F.col("now.n_docs") - F.col("now.before") - F.col("now.removed")).alias("kept"),
        F.col("now.removed").alias("removed"),
        (F.col("now.fails") - F.col("now.removed")).alias("redundant"),
        "unique_fails",
        *[F.col("now")[mark].alias(f"{mark}_lost") for mark in marks],
        "shapley",
    )


#: The filters of a corpus by the letters that name them in an order.
FILTERS = {"A": "short", "B": "repetitive", "C": "shouting", "D": "signs", "E": "copy"}


def audit_texts(docs: DataFrame, labels: DataFrame, part: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``audit`` of the five text filters over whole documents. ``labels`` (the ids and boolean columns
    ``good`` and ``toxic``) tells what should stay and what should go; documents without a label have neither mark."""
    key = F.struct(F.col(id_col).alias("id"), F.col(part).alias("part")).alias("_key")
    judged = judge_texts(docs.select(key, text_col), "_key", text_col).select("_key.id", "_key.part", "short", "repetitive", "shouting", "signs", "digest")
    flagged = mark_copies(checkpointed(judged, required=True), "id")
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(F.bool_or("good").alias("good"), F.bool_or("toxic").alias("toxic"))
    return audit(flagged.join(marks, "id", "left"), FILTERS, "part", ["good", "toxic"], "id")
