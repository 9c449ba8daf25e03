"""Bars from a stream of ticks, however late they arrive.

The stream keeps what bars need of every tick (see ``bar_ticks``) in a log by trading date, written
exactly once across restarts. Bars are made from the log when they are read: a late tick then
stands in its own bar and a repeat counts once, even hours apart, without a watermark or any state.
A reader of some dates touches only their part of the log.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thetadesk.operators.ticks import bar_ticks, bars_of
from thetadesk.sources.tables import lit_date


def start_tick_log_stream(spark: SparkSession, source_dir: str, log_path: str, checkpoint_path: str, max_files_per_trigger: int = 100, processing_time: str | None = None) -> StreamingQuery:
    """Log the tick files that arrive in ``source_dir``: those there are, or every ``processing_time`` the new ones."""
    reader = spark.readStream.schema(spark.read.parquet(source_dir).schema).option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = bar_ticks(reader.parquet(source_dir)).withColumn("date", F.to_date("exchange_timestamp"))
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    writer = rows.writeStream.format("parquet").partitionBy("date").option("checkpointLocation", checkpoint_path)
    return writer.trigger(**trigger).start(log_path)


def read_bars(spark: SparkSession, log_path: str, interval: str = "5minute", from_date: date | None = None, to_date: date | None = None) -> DataFrame:
    """The bars of one interval, of all dates or of those between two, both included."""
    rows = spark.read.parquet(log_path)
    if from_date is not None:
        rows = rows.filter(F.col("date") >= lit_date(from_date))
    if to_date is not None:
        rows = rows.filter(F.col("date") <= lit_date(to_date))
    return bars_of(rows.drop("date"), [interval])
