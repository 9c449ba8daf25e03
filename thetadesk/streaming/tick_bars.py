"""Streaming OHLC bars from ticks.

Ticks are de-duplicated and bucketed into event-time windows on their exchange time:
minutes and 5-minute bars align with the clock, hourly bars start at 09:15, daily bars at
midnight. The wall time is carried as an instant with the same digits in UTC, so window
alignment never depends on a session time zone. The aggregation runs in update mode
under a watermark: a late tick within the watermark updates its bar, and every trigger
appends the bars it changed to ``batch=<id>`` folders. ``read_stream_bars`` resolves each
bar to its newest version, which equals the batch ``ticks_to_bars`` result once the
stream is drained, for ticks that arrive within the watermark of the newest exchange
time seen. The default of 45 minutes covers the half hour by which archived ticks trail
their exchange time; later ticks are left to the batch form. The de-duplication state
holds the ticks of one watermark span. A restarted batch id rewrites only its own folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thetadesk.functions.timecols import epoch_micros, micros_of, time_of_day_micros
from thetadesk.params import SESSION, SessionHours

WINDOWS = {"minute": ("1 minute", None), "5minute": ("5 minutes", None), "60minute": ("60 minutes", "15 minutes"), "day": ("1 day", None)}
BAR_COLUMNS = ["instrument_token", "interval", "bar_start", "open", "high", "low", "close", "ticks"]


def _wall_time(instant: Column) -> Column:
    """TIMESTAMP_NTZ with the UTC digits of a TIMESTAMP (the inverse of the event time)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def _order(latest: bool):
    t = F.col("ts_us")
    return F.struct((-t if latest else t).alias("t"), F.col("batch_file").alias("b"), (-F.col("last_price")).alias("p"))


def bar_stream(ticks: DataFrame, interval: str = "minute", watermark_delay: str = "45 minutes", hours: SessionHours = SESSION) -> DataFrame:
    """Bars of one interval over a stream of ticks with exchange time in market hours."""
    length, start = WINDOWS[interval]
    tod = time_of_day_micros(F.col("exchange_timestamp"))
    kept = ticks.filter(
        F.col("exchange_timestamp").isNotNull() & tod.between(micros_of(hours.market_open), micros_of(hours.market_close))
    )
    ts_us = epoch_micros(F.col("exchange_timestamp"))
    ev = kept.select("*", ts_us.alias("ts_us"), F.timestamp_micros(ts_us).alias("event_time"))
    ev = ev.withWatermark("event_time", watermark_delay).dropDuplicates([*ticks.columns, "event_time"])
    win = F.window("event_time", length, startTime=start) if start else F.window("event_time", length)
    bars = ev.groupBy("instrument_token", win.alias("w")).agg(
        F.min_by("last_price", _order(False)).alias("open"),
        F.max("last_price").alias("high"),
        F.min("last_price").alias("low"),
        F.min_by("last_price", _order(True)).alias("close"),
        F.count(F.lit(1)).alias("ticks"),
    )
    bar_start = _wall_time(F.col("w.start"))
    return bars.select("instrument_token", F.lit(interval).alias("interval"), bar_start.alias("bar_start"), "open", "high", "low", "close", "ticks")


def start_bar_stream(
    spark: SparkSession,
    source_dir: str,
    out_path: str,
    checkpoint_path: str,
    interval: str = "minute",
    watermark_delay: str = "45 minutes",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Build ``interval`` bars from the tick files arriving in ``source_dir``."""
    schema = spark.read.parquet(source_dir).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    bars = bar_stream(reader.parquet(source_dir), interval, watermark_delay)

    def publish(updated: DataFrame, batch_id: int) -> None:
        updated.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    writer = bars.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path).foreachBatch(publish)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_stream_bars(spark: SparkSession, out_path: str) -> DataFrame:
    """Current bars of a bar stream: per (token, interval, bar_start) the newest version."""
    versions = spark.read.parquet(out_path)
    key = ["instrument_token", "interval", "bar_start"]
    values = [c for c in BAR_COLUMNS if c not in key]
    newest = versions.groupBy(*key).agg(F.max_by(F.struct(*values), "batch").alias("v"))
    return newest.select(*key, *[F.col("v").getField(c).alias(c) for c in values])
