"""Tick and contract-master jobs: universe selection, the tick archive, tick statistics,
bars from ticks and stale-feed alerts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from thetadesk.operators import contracts as contract_ops
from thetadesk.operators import ticks as tick_ops
from thetadesk.params import MONITOR, SESSION, MonitorParams, SessionHours
from thetadesk.plans.ledger import resolve_as_of
from thetadesk.sources import sinks, tick_imports
from thetadesk.sources.accounts import load_account_snapshots as _load_account_snapshots
from thetadesk.sources.market import load_instruments as _load_instruments
from thetadesk.sources.market import load_quotes as _load_quotes
from thetadesk.sources.market import load_tick_archive as _load_tick_archive
from thetadesk.sources.tables import Tables, lit_date
from thetadesk.sources.tick_files import read_tick_files


def load_instruments(spark: SparkSession, data_dir: str, exchange: str | None = None) -> DataFrame:
    """The contract master, one row per token."""
    return _load_instruments(Tables(spark, data_dir).instruments, exchange)


def load_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polled quotes with best bid and ask."""
    return _load_quotes(Tables(spark, data_dir).quote_snaps)


def load_tick_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived ticks with arrival time from the batch file name."""
    return _load_tick_archive(Tables(spark, data_dir).ticks)


def load_tick_batch_files(spark: SparkSession, path: str) -> DataFrame:
    """Ticks from a folder of raw pickled batch files, in the archive's arrival-time form."""
    return _load_tick_archive(read_tick_files(spark, path))


def load_account_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account snapshots flattened to one row per net position."""
    return _load_account_snapshots(Tables(spark, data_dir).account_snapshots)


def resolve_underlyings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash or index token of every derivative underlying."""
    return contract_ops.resolve_underlyings(Tables(spark, data_dir).instruments)


def futures_underlyings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Underlyings with listed futures."""
    return contract_ops.futures_underlyings(Tables(spark, data_dir).instruments)


def tick_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How complete the archived ticks of each subscribed instrument are on every trading day."""
    t = Tables(spark, data_dir)
    return tick_ops.tick_coverage(t.ticks, t.instruments, t.watchlist)


def classify_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every contract tagged by its role in the tick universe."""
    t = Tables(spark, data_dir)
    return contract_ops.classify_universe(t.instruments, t.watchlist)


def subscription_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens to subscribe to: index rows and watch-listed NSE equities."""
    t = Tables(spark, data_dir)
    return contract_ops.subscription_universe(t.instruments, t.watchlist).select("instrument_token")


def universe_snapshot(t: Tables, snapshot_date: date) -> DataFrame:
    u = contract_ops.subscription_universe(t.instruments, t.watchlist)
    return u.withColumn("snapshot_date", lit_date(snapshot_date))


def snapshot_universe(spark: SparkSession, data_dir: str, snapshot_date: date | None = None) -> DataFrame:
    """The day's subscription universe (default day: the date of the latest quote poll)."""
    t = Tables(spark, data_dir)
    day = snapshot_date or resolve_as_of(t, None).date()
    return universe_snapshot(t, day)


def write_universe_snapshot(snapshot: DataFrame, root: str) -> None:
    """Save a universe snapshot as CSV under one folder per snapshot_date, replacing only
    that date's folder."""
    sinks.overwrite_partitions(snapshot, root, ["snapshot_date"], fmt="csv", header="true")


def session_ticks(spark: SparkSession, data_dir: str, hours: SessionHours = SESSION) -> DataFrame:
    """Ticks received inside the capture window."""
    t = tick_ops.session_ticks(Tables(spark, data_dir).ticks, hours)
    return t.select("batch_file", "received_at", "feed_id", "instrument_token", "last_price")


def enrich_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks with their contract attributes."""
    t = Tables(spark, data_dir)
    return tick_ops.enrich_ticks(t.ticks, t.instruments).select(
        "batch_file", "instrument_token", "last_price_ticks", "last_price_instruments", "tradingsymbol", "instrument_type"
    )


def tick_batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct instruments per received tick batch."""
    return tick_ops.tick_batch_stats(Tables(spark, data_dir).ticks)


def ticks_to_bars(spark: SparkSession, data_dir: str, hours: SessionHours = SESSION) -> DataFrame:
    """Minute, 5-minute, hourly and daily OHLC bars built from ticks."""
    return tick_ops.ticks_to_bars(Tables(spark, data_dir).ticks, hours=hours)


def stale_feed_monitor(spark: SparkSession, data_dir: str, params: MonitorParams = MONITOR) -> DataFrame:
    """Silent-feed alerts with cool-down, per feed and trading day."""
    return tick_ops.stale_feed_alerts(Tables(spark, data_dir).ticks, params)


def tick_archive(spark: SparkSession, data_dir: str, hours: SessionHours = SESSION) -> DataFrame:
    """In-session ticks of the subscribed universe, enriched and dated."""
    t = Tables(spark, data_dir)
    return tick_ops.tick_archive(t.ticks, t.instruments, t.watchlist, hours)


def write_tick_archive(archive: DataFrame, root: str) -> None:
    """Persist archive rows as Parquet partitioned by date, replacing only the dates written."""
    sinks.overwrite_partitions(archive, root, ["date"])


def run_tick_archive(spark: SparkSession, data_dir: str, root: str, snapshot_date: date | None = None) -> None:
    """Batch archive job: write the archive by date under ``root/ticks`` and save the
    universe of ``snapshot_date`` (default: the latest quote date) under ``root/universe``."""
    t = Tables(spark, data_dir)
    write_tick_archive(tick_ops.tick_archive(t.ticks, t.instruments, t.watchlist), f"{root}/ticks")
    day = snapshot_date or resolve_as_of(t, None).date()
    write_universe_snapshot(universe_snapshot(t, day), f"{root}/universe")


def import_tick_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks from archived batch files, with the instrument token that the files lack."""
    t = Tables(spark, data_dir)
    return tick_imports.import_tick_files(t.tick_files, t.instruments)


def tick_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived batch files that are refused, with the reason."""
    return tick_imports.tick_file_rejects(Tables(spark, data_dir).tick_files)
