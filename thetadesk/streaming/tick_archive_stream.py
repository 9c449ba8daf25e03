"""Streaming tick archive.

Tick batch files arrive in a folder; the stream keeps the in-session ticks of the
subscribed universe, enriches them with contract attributes (a stream-static join to a
small, size-checked universe) and writes Parquet partitioned by date. The file sink and
the checkpoint together make the archive exactly-once across restarts, so after the
stream is drained the archive equals the batch ``tick_archive`` result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from thetadesk.operators import ticks as tick_ops
from thetadesk.sources.tables import Tables

STREAM_COLUMNS = ["batch_file", "instrument_token", "date"]


def archive_ticks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive held once the tick stream of ``data_dir`` is drained.

    Every micro-batch applies the same stateless plan as the batch archive, so the drained
    archive is that plan over all ticks."""
    t = Tables(spark, data_dir)
    return tick_ops.tick_archive(t.ticks, t.instruments, t.watchlist).select(*STREAM_COLUMNS)


def start_tick_archive_stream(
    spark: SparkSession,
    source_dir: str,
    instruments: DataFrame,
    watchlist: DataFrame,
    archive_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the archive stream over the Parquet tick files arriving in ``source_dir``.

    Files are taken oldest first; ``max_files_per_trigger`` bounds a micro-batch. With
    ``available_now`` the stream drains what is there and stops.
    """
    schema = spark.read.parquet(source_dir).schema
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    ticks = reader.parquet(source_dir)
    archive = tick_ops.tick_archive(ticks, instruments, watchlist)
    writer = (
        archive.writeStream.format("parquet")
        .option("path", archive_path)
        .option("checkpointLocation", checkpoint_path)
        .partitionBy("date")
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
