"""Streamed bars equal the batch bars with late ticks, repeats far apart and a restart."""

from datetime import timedelta

from pyspark.sql import functions as F

from compare import diff, spark_rows
from thetadesk.operators.ticks import ticks_to_bars
from thetadesk.sources.tables import read_table
from thetadesk.streaming.tick_log_bars import read_bars, start_tick_log_stream

COLUMNS = ["instrument_token", "interval", "bar_start", "open", "high", "low", "close", "ticks"]


def test_streamed_bars_equal_batch_bars(spark, sf0001, tmp_path):
    ticks = read_table(spark, sf0001, "ticks")
    first = ticks.filter(F.hash("instrument_token", "exchange_timestamp") % 2 == 0)
    # Made up: the other half of the ticks arrives three hours after all of these, with repeats of
    # them and ticks that differ in a missing value only.
    late = ticks.exceptAll(first).withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 3 HOURS"))
    again = first.limit(50).unionByName(first.limit(50).withColumn("oi", F.lit(None).cast("bigint")).withColumn("total_buy_quantity", F.lit(7).cast("bigint")))
    again = again.unionByName(again.withColumn("oi", F.lit(7).cast("bigint")).withColumn("total_buy_quantity", F.lit(None).cast("bigint")))
    source, log = str(tmp_path / "in"), str(tmp_path / "log")
    for part in (first, late.unionByName(again)):  # the second stream starts from the first one's checkpoint
        part.write.mode("append").parquet(source)
        start_tick_log_stream(spark, source, log, str(tmp_path / "ck"), max_files_per_trigger=1).awaitTermination()
    want = ticks_to_bars(spark.read.parquet(source))
    for interval in ("5minute", "60minute"):
        rows = [spark_rows(df, COLUMNS) for df in (read_bars(spark, log, interval), want.filter(F.col("interval") == interval))]
        assert rows[0] and diff(*rows) == ([], [])
    day = want.agg(F.min("bar_start")).first()[0].date()
    assert {r["bar_start"].date() for r in read_bars(spark, log, from_date=day, to_date=day).collect()} == {day}
    assert read_bars(spark, log, to_date=day - timedelta(days=1)).count() == 0
