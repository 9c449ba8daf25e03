"""Parts rows by whether their id may be among given ones, without moving them over the network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thetadesk.sources.sinks import checkpointed

#: Words of 64 bits in the map of marked ids. Every executor gets the map, which never has more rows.
WORDS = 1 << 20


def name_rows(rows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``rows`` with a name ``_row`` made of id and text, for tables in which different texts share
    an id or have none. It is never null and sorts as the id does; a null text counts as empty."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return rows.withColumn("_row", F.struct(F.col(id_col).alias("id"), F.sha2(text, 256).alias("digest")))


def part_by_ids(rows: DataFrame, ids: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    """Two parts of ``rows``: those whose ``id_col`` may be in ``ids``, and those where it isn't.

    Each id of ``ids`` (its first column, of the same type) marks one bit of a map of fixed size.
    Other ids seldom fall on a marked bit; the more ids are marked, the more of them land in the
    first part, so an exact join has to follow there. A null id is an id like others.
    """
    hashed = lambda name: F.xxhash64(F.col(name))
    word = lambda name: F.pmod(hashed(name), F.lit(WORDS))
    bit = lambda name: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftrightunsigned(hashed(name), 32), F.lit(64)).cast("int"))
    own = ids.columns[0]
    marks = ids.select(word(own).alias("_word"), bit(own).alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    marked = rows.join(F.broadcast(checkpointed(marks, required=True)), word(id_col) == F.col("_word"), "left")
    hit = F.coalesce(F.col("_bits").bitwiseAND(bit(id_col)), F.lit(0)) != 0
    return marked.filter(hit).drop("_word", "_bits"), marked.filter(~hit).drop("_word", "_bits")


def without_ids(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """``rows`` whose ``id_col`` isn't in the first column of ``ids``; only rows that may be in it are joined."""
    likely, others = part_by_ids(rows, ids, id_col)
    gone = ids.select(F.col(ids.columns[0]).alias("_gone"))
    return others.unionByName(likely.join(gone, F.col(id_col).eqNullSafe(F.col("_gone")), "left_anti"))
