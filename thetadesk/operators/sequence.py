"""Distributed numbering and ordered-sequence helpers.

``global_sequence`` numbers rows 1..n in a total order without funnelling the table into
one partition: rows are range-partitioned and sorted, each partition's row count is
aggregated (one small row per partition), and a running sum over those counts gives each
partition its offset. The offsets table has one row per shuffle partition, so it is
broadcast with a proven size bound. The sorted rows are stored before they are counted:
planned a second time, they would be cut at other boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thetadesk.sources.sinks import checkpointed


def global_sequence(df: DataFrame, order_cols: list[str], name: str = "seq", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in the order of ``order_cols``.

    The order columns must identify rows uniquely for the numbering to be stable. The numbered
    rows are stored in the session's checkpoint folder.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    tagged = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    )
    tagged = checkpointed(tagged, required=True)
    offsets = (
        tagged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ),
        )
        .select("_part", "_offset")
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_pos") + 1).cast("bigint"))
        .drop("_part", "_pos", "_offset")
    )


def first_by(keys: list[str], order: Column, cols: list[str], highest: bool = False) -> list[Column]:
    """Aggregate expressions that keep, per group, the columns of the row with the
    smallest (or largest) ``order``. ``order`` may be a struct for tie-breaks.

    Used with ``groupBy(keys).agg(...)``: partial aggregation collapses hot keys on the
    map side, unlike a window over the group.
    """
    pick = F.max_by if highest else F.min_by
    packed = pick(F.struct(*[F.col(c) for c in cols]), order).alias("_picked")
    return [packed]


def pick_row(df: DataFrame, keys: list[str], order: Column, highest: bool = False) -> DataFrame:
    """One row per ``keys``: the row with the smallest (or largest) ``order``.

    Implemented as an aggregation (``min_by``/``max_by`` of the whole row), so partial
    aggregation before the shuffle keeps a hot key from loading one task.
    """
    others = [c for c in df.columns if c not in keys]
    agg = first_by(keys, order, others, highest)
    out = df.groupBy(*keys).agg(*agg)
    return out.select(*keys, *[F.col("_picked").getField(c).alias(c) for c in others])
