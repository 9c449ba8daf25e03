"""Live P&L: re-mark open ledger legs from streamed quotes every five minutes.

The latest quote per token is a streaming aggregation (``max_by`` with state in the
checkpoint). Each trigger's updated tokens are merged into the previous version of the
current-quote table (found by listing the version folders, not by scanning them) and
written as a new version per batch id; the open legs are re-marked against it, and the
refreshed positions are published as a snapshot for that batch id. Re-running a batch id rewrites
only its own folders, so a restart from the checkpoint neither loses nor duplicates a
snapshot, and no version is overwritten while it is read.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thetadesk.functions import marks
from thetadesk.operators import ledger as ledger_ops
from thetadesk.sources import sinks
from thetadesk.sources.ledger import load_position_grid
from thetadesk.sources.tables import Tables, latest_quote_time

LIVE_COLUMNS = ["account_id", "label", "entry_ts", "current_price", "spread_pnl"]


def open_leg_pnl(legs: DataFrame, instruments: DataFrame, quote_snaps: DataFrame, bars: DataFrame, as_of: datetime) -> DataFrame:
    refreshed = ledger_ops.refresh_positions(legs, instruments, quote_snaps, bars, as_of)
    return refreshed.filter(F.col("status") == "open").select(*LIVE_COLUMNS)


def live_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open legs and spread P&L once the quote stream of ``data_dir`` is drained: the
    ledger refresh at the latest quote time, restricted to open legs."""
    t = Tables(spark, data_dir)
    return open_leg_pnl(load_position_grid(t.ledger_rows), t.instruments, t.quote_snaps, t.bars, latest_quote_time(t.quote_snaps))


QUOTE_FIELDS = ["request_id", "fetched_at", "quote_key", "last_price", "buy_quantity", "sell_quantity", "depth"]


def latest_quote_stream(quotes: DataFrame) -> DataFrame:
    """Streaming latest quote per token (ties as in the batch lookup)."""
    books = quotes.select("*", marks.best_bid(F.col("depth")).alias("_bid"), marks.best_ask(F.col("depth")).alias("_ask"))
    order = F.struct("fetched_at", "request_id", "last_price", "quote_key", "buy_quantity", "sell_quantity", "_bid", "_ask")
    latest = books.groupBy("instrument_token").agg(F.max_by(F.struct(*QUOTE_FIELDS), order).alias("q"))
    return latest.select("instrument_token", *[F.col("q").getField(c).alias(c) for c in QUOTE_FIELDS])


def start_live_pnl_stream(
    spark: SparkSession,
    quotes_dir: str,
    ledger_rows: DataFrame,
    instruments: DataFrame,
    bars: DataFrame,
    out_root: str,
    checkpoint_path: str,
    processing_time: str = "5 minutes",
    available_now: bool = False,
) -> StreamingQuery:
    """Start the live P&L stream; snapshots land in ``out_root/snapshots/batch=<id>``."""
    schema = spark.read.parquet(quotes_dir).schema
    quotes = spark.readStream.schema(schema).parquet(quotes_dir)
    legs = load_position_grid(ledger_rows)

    def publish(updates: DataFrame, batch_id: int) -> None:
        # Stored once: every further use of the batch itself would run its aggregation again.
        updates = sinks.checkpointed(updates, required=True)
        if updates.isEmpty():
            return
        s = updates.sparkSession
        versions = f"{out_root}/quotes"
        prev_ids = [int(v) for v in sinks.partition_values(s, versions, "batch") if int(v) < batch_id]
        if prev_ids:
            last = s.read.parquet(f"{versions}/batch={max(prev_ids)}")
            current = last.join(updates.select("instrument_token"), "instrument_token", "left_anti").unionByName(updates)
        else:
            current = updates
        current.write.mode("overwrite").parquet(f"{versions}/batch={batch_id}")
        current = s.read.parquet(f"{versions}/batch={batch_id}")
        as_of = latest_quote_time(current)
        out = open_leg_pnl(legs, instruments, current, bars, as_of).withColumn("as_of", F.lit(str(as_of)).cast("timestamp_ntz"))
        out.write.mode("overwrite").parquet(f"{out_root}/snapshots/batch={batch_id}")

    writer = (
        latest_quote_stream(quotes)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def latest_snapshot(spark: SparkSession, out_root: str) -> DataFrame | None:
    """The newest published live P&L snapshot."""
    ids = [int(v) for v in sinks.partition_values(spark, f"{out_root}/snapshots", "batch")]
    if not ids:
        return None
    return spark.read.parquet(f"{out_root}/snapshots/batch={max(ids)}")
