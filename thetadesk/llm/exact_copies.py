"""Groups equal texts by naming their blocks with integers.

Texts are cut into blocks of fixed size. The distinct blocks are sorted and numbered, then the
distinct pairs of neighbouring numbers, then pairs of those, until each text has one number. Two
texts have the same length and number only if they are equal; no hash decides. A text whose
length and beginning no other text shares has its identity from the start and takes no part.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thetadesk.llm.batches import map_texts
from thetadesk.llm.marking import name_rows, part_by_ids, without_ids
from thetadesk.sources.sinks import checkpointed

#: Characters that don't count when texts are compared.
SPACE = b" \t\n\x0b\x0c\r"
HEAD = 64
BLOCK = 4096
DIGESTS = "n_points long, size long, head binary, text_sha256 string"


def digests(docs: DataFrame, id_col: str, text_col: str, with_text: bool) -> DataFrame:
    """Of each text: code points as written; length, beginning and digest without white space."""

    def compute(texts):
        raw = [(t.as_py() or "") for t in texts]
        plain = [t.encode("utf-8", "surrogatepass").translate(None, SPACE) for t in raw]
        out = [pa.array([len(t) for t in raw], pa.int64()), pa.array([len(t) for t in plain], pa.int64()), pa.array([t[:HEAD] for t in plain], pa.binary()), pa.array([sha256(t).hexdigest() for t in plain])]
        return [*out, pa.array(plain, pa.binary())] if with_text else out

    return map_texts(docs, compute, DIGESTS + ", plain binary" * with_text, id_col, text_col)


def number(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Replace the columns ``keys`` by ``name``: the place of their values among all distinct ones.

    The numbers are stored before they are used, so that a recomputed task can't change them.
    """
    names = checkpointed(rows.select(*keys).distinct().orderBy(*keys).withColumn("name", F.monotonically_increasing_id()), required=True)
    return rows.join(names, keys).drop(*keys)


def name_texts(rows: DataFrame, block: int = BLOCK) -> DataFrame:
    """``row`` and ``name`` of texts (``row``, ``size``, ``plain``): equal names mean equal texts
    among those of one size."""
    longest = rows.agg(F.max("size")).first()[0] or 0
    places = F.sequence(F.lit(0), ((F.col("size") - 1) / block).cast("int"))
    blocks = rows.select("row", F.posexplode(F.transform(places, lambda k: F.substring("plain", k * block + 1, F.lit(block)))).alias("place", "block"))
    named = number(blocks, ["block"])
    count = -(-longest // block)
    while count > 1:
        pairs = named.groupBy("row", F.floor(F.col("place") / 2).cast("int").alias("pair")).agg(
            F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("place") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
        )
        named = checkpointed(number(pairs.withColumnRenamed("pair", "place"), ["left", "right"]), required=True)
        count = -(-count // 2)
    return named.select("row", "name")


def group_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``keep_id`` (the copy that stays), ``group_size``, ``kept`` and
    ``text_sha256``.

    Texts are equal if they differ in white space only; null counts as empty. Of equal texts the
    longest as written stays, then the smallest id. Repeated rows count as copies; those that
    repeat the row that stays are all marked ``kept``. Needs ``spark.checkpoint.dir``.
    """
    seen = checkpointed(digests(docs, id_col, text_col, with_text=False), required=True)
    shared = checkpointed(seen.groupBy("size", "head").count().filter("count > 1").select("size", "head"), required=True)
    columns = [id_col, "n_points", "size", "text_sha256"]
    ids = checkpointed(seen.join(shared, ["size", "head"], "left_semi").select(id_col), required=True)
    likely, others = part_by_ids(seen, ids, id_col)
    alone = others.select(F.col(id_col), F.col(id_col).alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")
    short = likely.filter(F.col("size") <= HEAD).select(*columns, "head", F.lit(-1).cast("long").alias("name"))
    long = digests(part_by_ids(docs, ids, id_col)[0], id_col, text_col, with_text=True).filter(F.col("size") > HEAD)
    long = checkpointed(long.withColumn("row", F.monotonically_increasing_id()), required=True)
    named = long.select(*columns, "row").join(name_texts(long), "row").select(*columns, F.lit(b"").alias("head"), "name")
    members = checkpointed(short.unionByName(named), required=True)
    identity = ["size", "head", "name"]
    groups = checkpointed(members.groupBy(*identity).agg(F.min_by(id_col, F.struct(-F.col("n_points"), F.col(id_col))).alias("keep_id"), F.count("*").alias("group_size")), required=True)
    copies = members.join(groups, identity).select(id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    return alone.unionByName(copies)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, without copies of others. Different texts stay, also
    if they share an id or have none."""
    named = name_rows(docs, id_col, text_col)
    groups = checkpointed(group_copies(named, "_row", text_col), required=True)
    left = without_ids(named, groups.filter(~F.col("kept")).select("_row"), "_row")
    repeated = checkpointed(groups.filter("kept and group_size > 1").groupBy("_row").count().filter("count > 1").select("_row"), required=True)
    if not repeated.isEmpty():
        likely, others = part_by_ids(left, repeated, "_row")
        left = others.unionByName(likely.dropDuplicates(["_row"]))
    return left.drop("_row")
