"""Table access.

Every job reads its inputs as Parquet tables from one folder, one file or folder per
table (``<data_dir>/<name>.parquet``). Reading goes through Spark's Parquet scan, so
column pruning and filter pushdown reach the files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_NAMES = (
    "instruments",
    "ticks",
    "quote_snaps",
    "bars",
    "bar_requests",
    "fills",
    "order_events",
    "order_pairs",
    "baskets",
    "account_snapshots",
    "ledger_rows",
    "watchlist",
    "resting_orders",
    "export_files",
    "tick_files",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy handles on the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)


def latest_quote_time(quote_snaps: DataFrame):
    """Latest poll time in the quote table: the default valuation time of the batch jobs.

    A single global MAX with partial aggregation; it returns one scalar to the driver.
    """
    return quote_snaps.agg(F.max("fetched_at").alias("t")).first()["t"]


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def lit_ts(value) -> Column:
    """A TIMESTAMP_NTZ literal from a Python datetime or text (wall time, no zone).

    Goes through text so that neither the Python process zone nor the session zone
    shifts the wall time.
    """
    text = value if isinstance(value, str) else value.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def lit_date(value) -> Column:
    text = value if isinstance(value, str) else value.isoformat()
    return F.lit(text).cast("date")
