"""Ledger jobs: book call ratio spreads from trade exports, value them, refresh exported
ledgers and publish snapshots.

Each job function takes ``(spark, data_dir)`` plus keyword parameters and returns a lazy
DataFrame; nothing is collected. ``as_of`` defaults to the latest quote poll time in the
data, i.e. the valuation uses the newest market data available.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thetadesk.functions.labels import build_label, long_leg_of, parse_label, short_leg_of, spread_label
from thetadesk.operators import fills as fill_ops
from thetadesk.operators import ledger as ledger_ops
from thetadesk.operators.contracts import resolve_contracts
from thetadesk.operators.ledger_history import pnl_history
from thetadesk.operators import trade_profit
from thetadesk.operators.reconciliation import position_reconciliation as reconcile
from thetadesk.sources import sinks, trade_imports
from thetadesk.sources.exports import read_trade_exports
from thetadesk.sources.ledger import dedupe_trades, load_position_grid, load_spread_grid, load_spread_report, sheet_accounts, sheet_spread_numbers, sheet_update_stamps as _sheet_update_stamps
from thetadesk.sources.ledger import load_tradebooks as _load_tradebooks
from thetadesk.sources.tables import Tables, latest_quote_time, lit_ts


def resolve_as_of(t: Tables, as_of: datetime | None) -> datetime:
    return as_of if as_of is not None else latest_quote_time(t.quote_snaps)


# ---------------------------------------------------------------- loaders and fills


def load_tradebooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades of the broker exports, each once, numbered by export file and row."""
    return _load_tradebooks(Tables(spark, data_dir).fills)


def load_trade_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed trades, each once, from a folder of raw CSV/XLSX broker exports (rather than
    the ``fills`` table); the result feeds the same booking jobs."""
    return _load_tradebooks(read_trade_exports(spark, path))


def load_ledger_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed legs of the exported positions sheets."""
    return load_position_grid(Tables(spark, data_dir).ledger_rows)


def import_trade_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derivative trades from the broker's export files, workbooks and CSV alike, each once."""
    return trade_imports.import_trade_exports(Tables(spark, data_dir).export_files)


def export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export files and trade rows that can't be read, with the reason."""
    return trade_imports.export_rejects(Tables(spark, data_dir).export_files)


def signed_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derivative fills with sells negated."""
    return fill_ops.signed_fills(Tables(spark, data_dir).fills)


def net_daily_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fills netted per account, day and symbol."""
    return fill_ops.net_daily_fills(Tables(spark, data_dir).fills).select(*fill_ops.NET_COLUMNS)


def closed_trade_profit(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Profit of every closed quantity of derivative trades, first in, first out."""
    t = Tables(spark, data_dir)
    return trade_profit.closed_trade_profit(t.fills, t.instruments, t.bars, resolve_as_of(t, as_of))


def normalize_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill symbols decoded into contract columns, rejects flagged."""
    return fill_ops.normalize_contracts(Tables(spark, data_dir).fills)


def fill_symbol_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of the booking: trades (each once) whose symbol does not decode to an
    option contract, with the reason (not_option, bad_form, bad_underlying, bad_expiry)."""
    return fill_ops.symbol_rejects(dedupe_trades(Tables(spark, data_dir).fills, ["account_id", "symbol"]))


def match_ratio_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long/short call pairs of each account day that form a 2:1 ratio spread."""
    t = Tables(spark, data_dir)
    return fill_ops.match_ratio_spreads(fill_ops.decoded_net_fills(t.fills)).select(*fill_ops.MATCH_COLUMNS)


def classify_spread_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account trading day as none, booked or ambiguous."""
    t = Tables(spark, data_dir)
    matches = fill_ops.match_ratio_spreads(fill_ops.decoded_net_fills(t.fills))
    return fill_ops.classify_spread_days(t.fills, matches)


def _booked(t: Tables) -> DataFrame:
    matches = fill_ops.match_ratio_spreads(fill_ops.decoded_net_fills(t.fills))
    return fill_ops.booked_spreads(matches, t.instruments)


def book_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread and leg rows of every booked spread."""
    return fill_ops.book_spreads(_booked(Tables(spark, data_dir)))


def trade_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itemised round-trip charges of every matched leg pair."""
    t = Tables(spark, data_dir)
    return fill_ops.trade_costs(fill_ops.match_ratio_spreads(fill_ops.decoded_net_fills(t.fills)))


# ---------------------------------------------------------------- booked spread ledger

SPREAD_LEDGER_COLUMNS = ["account_id", "spread_number", "label", "units", "entry_ts", "max_loss", "status", "pnl"]


def spread_legs(spreads: DataFrame) -> DataFrame:
    """Long and short leg rows of booked spreads, with decoded contract columns."""
    legs = F.array(
        F.struct(
            F.lit("long").alias("role"),
            F.col("long_symbol").alias("symbol"),
            F.col("long_label").alias("leg_label"),
            F.col("long_contract_expiry").alias("expiry"),
            F.col("long_strike").alias("strike"),
            F.col("long_qty").alias("qty"),
            F.col("long_price").alias("entry_price"),
        ),
        F.struct(
            F.lit("short").alias("role"),
            F.col("short_symbol").alias("symbol"),
            F.col("short_label").alias("leg_label"),
            F.col("short_contract_expiry").alias("expiry"),
            F.col("short_strike").alias("strike"),
            F.col("short_qty").alias("qty"),
            F.col("short_price").alias("entry_price"),
        ),
    )
    return spreads.select(
        "account_id", "trade_date", "spread_number", "label", "underlying", "entry_ts", F.inline(legs)
    ).withColumn("opt_type", F.lit("CE"))


def numbered_spreads(fills: DataFrame, instruments: DataFrame) -> DataFrame:
    """Booked spreads numbered per account from 1 by (entry_ts, label), materialised in
    the checkpoint folder.

    The window is per account over booked spreads, at most one per account trading day,
    so its partitions stay small however many fills an account has. The result feeds the
    leg valuation in several branches (open contracts, expired underlyings, the legs
    themselves, the roll-up); materialising it keeps the netting and matching of the fill
    table to a single pass.
    """
    booked = fill_ops.booked_spreads(fill_ops.match_ratio_spreads(fill_ops.decoded_net_fills(fills)), instruments)
    w = Window.partitionBy("account_id").orderBy("entry_ts", "label")
    return sinks.checkpointed(booked.withColumn("spread_number", F.row_number().over(w).cast("int")))


def valued_spread_legs(
    numbered: DataFrame, instruments: DataFrame, quote_snaps: DataFrame, bars: DataFrame, as_of: datetime
) -> DataFrame:
    """Long and short legs of numbered spreads with status and current price at ``as_of``."""
    legs = ledger_ops.value_legs(spread_legs(numbered), instruments, quote_snaps, bars, as_of)
    return legs.withColumn("current_price", F.col("new_price"))


def roll_up_spreads(numbered: DataFrame, legs: DataFrame) -> DataFrame:
    """Spread status (the long leg's) and P&L = sum of qty x (current - entry) over both
    legs, NULL when a leg has no price."""
    per_spread = legs.groupBy("account_id", "trade_date").agg(
        F.count("current_price").alias("priced"),
        F.sum(ledger_ops.leg_pnl(F.col("qty"), F.col("current_price"), F.col("entry_price"))).alias("leg_pnl"),
        F.max(F.when(F.col("role") == "long", F.col("status"))).alias("status"),
    )
    return numbered.join(per_spread, ["account_id", "trade_date"], "left").withColumn(
        "pnl", F.when(F.col("priced") == 2, F.col("leg_pnl"))
    )


def spread_ledger(
    fills: DataFrame, instruments: DataFrame, quote_snaps: DataFrame, bars: DataFrame, as_of: datetime
) -> tuple[DataFrame, DataFrame]:
    """Booked spreads valued at ``as_of`` and their valued legs."""
    numbered = numbered_spreads(fills, instruments)
    legs = valued_spread_legs(numbered, instruments, quote_snaps, bars, as_of)
    return roll_up_spreads(numbered, legs), legs


def spread_ledger_from_exports(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Every account's booked call ratio spreads from its trade exports, valued at ``as_of``."""
    t = Tables(spark, data_dir)
    spreads, _ = spread_ledger(t.fills, t.instruments, t.quote_snaps, t.bars, resolve_as_of(t, as_of))
    return spreads.select(*SPREAD_LEDGER_COLUMNS)


def spread_pnl_after_costs(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Booked spread P&L net of the round-trip charges of the match that booked it."""
    t = Tables(spark, data_dir)
    spreads, _ = spread_ledger(t.fills, t.instruments, t.quote_snaps, t.bars, resolve_as_of(t, as_of))
    costs = fill_ops.match_costs()["total"]
    return spreads.select("account_id", "spread_number", "pnl", costs.alias("costs"), (F.col("pnl") - costs).alias("net_pnl"))


def ledger_pnl_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's profit curve, open spreads and drawdown at the close of each trading day."""
    t = Tables(spark, data_dir)
    legs = sinks.checkpointed(spread_legs(numbered_spreads(t.fills, t.instruments)))
    return pnl_history(legs, t.fills, t.instruments, t.quote_snaps, t.bars)


def position_reconciliation(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Open option quantities of each account in its ledger, at the broker and by its trades."""
    t = Tables(spark, data_dir)
    return reconcile(load_position_grid(t.ledger_rows), t.account_snapshots, t.fills, resolve_as_of(t, as_of))


LEG_SNAPSHOT_COLUMNS = [
    "account_id", "spread_number", "role", "leg_label", "symbol", "qty", "entry_price", "entry_ts", "status", "current_price",
]


def run_spread_ledger(spark: SparkSession, data_dir: str, root: str, as_of: datetime | None = None) -> str:
    """Book and value every account's spreads at ``as_of`` and write them as the snapshot
    ``root/as_of=<stamp>``: tables ``spreads`` and ``legs``, each stamped with ``as_of``,
    and ``rejects``, the trades whose symbol does not decode, with the reason.

    The legs are written first and read back, so the spread roll-up starts from stored
    rows instead of recomputing the netting, matching and quote lookups. A rerun with the
    same ``as_of`` replaces that snapshot only. Returns the snapshot folder.
    """
    t = Tables(spark, data_dir)
    a = resolve_as_of(t, as_of)
    folder = sinks.snapshot_path(root, a)
    sinks.guard_not_reading(folder, [data_dir])
    stamp = lit_ts(a).alias("as_of")
    numbered = numbered_spreads(t.fills, t.instruments)
    legs = valued_spread_legs(numbered, t.instruments, t.quote_snaps, t.bars, a)
    legs_path = sinks.write_snapshot(legs.select(*LEG_SNAPSHOT_COLUMNS, "trade_date", stamp), root, a, "legs")
    stored_legs = spark.read.parquet(legs_path)
    spreads = roll_up_spreads(numbered, stored_legs).select(*SPREAD_LEDGER_COLUMNS, stamp)
    sinks.write_snapshot(spreads, root, a, "spreads")
    sinks.write_snapshot(fill_ops.symbol_rejects(dedupe_trades(t.fills, ["account_id", "symbol"])), root, a, "rejects")
    return folder


# ---------------------------------------------------------------- exported ledger


def label_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct label of the ledgers parsed into contract columns and rebuilt.

    Spread labels take their expiry, and the other parsed fields, from the long leg.
    """
    t = Tables(spark, data_dir)
    legs = load_position_grid(t.ledger_rows).select("label")
    spreads = load_spread_grid(t.ledger_rows).select("label")
    labels = legs.unionByName(spreads).filter(F.col("label").isNotNull()).distinct()
    long_p = parse_label(long_leg_of(F.col("label")))
    short_p = parse_label(short_leg_of(F.col("label")))

    def rebuilt(p):
        return build_label(p.getField("underlying"), p.getField("expiry"), p.getField("strike"), p.getField("opt_type"))

    is_spread = short_leg_of(F.col("label")).isNotNull()
    relabel = F.when(is_spread, spread_label(rebuilt(long_p), rebuilt(short_p))).otherwise(rebuilt(long_p))
    return labels.select(
        "label",
        long_p.getField("underlying").alias("underlying"),
        long_p.getField("expiry").alias("expiry"),
        long_p.getField("strike").alias("strike"),
        long_p.getField("opt_type").alias("opt_type"),
        relabel.alias("relabel"),
    )


def position_status(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Each held contract open or expired at ``as_of``."""
    t = Tables(spark, data_dir)
    return ledger_ops.position_status(load_position_grid(t.ledger_rows), resolve_as_of(t, as_of))


def resolve_ledger_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token and lot size of every distinct contract held in the ledgers."""
    t = Tables(spark, data_dir)
    legs = ledger_ops.with_decoded_label(load_position_grid(t.ledger_rows))
    desc = legs.filter(F.col("expiry").isNotNull()).select(*ledger_ops.DESC).distinct()
    return resolve_contracts(desc, t.instruments).select("underlying", "expiry", "strike", "opt_type", "token", "lot_size")


def expiry_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settlement close of the underlying for every (underlying, expiry) held."""
    t = Tables(spark, data_dir)
    legs = ledger_ops.with_decoded_label(load_position_grid(t.ledger_rows)).filter(F.col("expiry").isNotNull())
    return ledger_ops.settlement_closes(legs, t.instruments, t.bars)


def settle_expired(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Expired legs at intrinsic value on the settlement close."""
    t = Tables(spark, data_dir)
    return ledger_ops.settle_expired(load_position_grid(t.ledger_rows), t.instruments, t.bars, resolve_as_of(t, as_of))


def settlement_close_series(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Daily closes spanning each underlying's expired expiries."""
    t = Tables(spark, data_dir)
    return ledger_ops.settlement_close_series(
        load_position_grid(t.ledger_rows), t.instruments, t.bars, resolve_as_of(t, as_of)
    )


def revalue_positions(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Ledger legs re-marked from current quotes, old price kept where there is none."""
    t = Tables(spark, data_dir)
    return ledger_ops.revalue_positions(load_position_grid(t.ledger_rows), t.instruments, t.quote_snaps, resolve_as_of(t, as_of))


def refreshed_ledger(t: Tables, as_of: datetime) -> DataFrame:
    return ledger_ops.refresh_positions(load_position_grid(t.ledger_rows), t.instruments, t.quote_snaps, t.bars, as_of)


def ledger_refresh(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Exported ledger legs re-marked at ``as_of`` with their spread's P&L."""
    t = Tables(spark, data_dir)
    return refreshed_ledger(t, resolve_as_of(t, as_of)).select(*ledger_ops.LEDGER_REFRESH_COLUMNS)


def spread_pnl(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Spreads-sheet rows with P&L rolled up from their re-marked legs."""
    t = Tables(spark, data_dir)
    refreshed = refreshed_ledger(t, resolve_as_of(t, as_of))
    return ledger_ops.spread_pnl(refreshed, load_spread_report(t.ledger_rows)).select("account_id", "spread_number", "label", "pnl")


SPREAD_REPORT_COLUMNS = ["account_id", "row_no", "label", "units", "entry_ts", "pnl", "max_loss", "spread_number"]


def ledger_refresh_spreads(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """The spreads report of a ledger refresh: every spread of the sheets with its new P&L."""
    t = Tables(spark, data_dir)
    a = resolve_as_of(t, as_of)
    report = ledger_ops.spread_pnl(refreshed_ledger(t, a), load_spread_report(t.ledger_rows))
    return report.select(*SPREAD_REPORT_COLUMNS, lit_ts(a).alias("updated_at"))


def open_risk(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Per account open max loss and minimum days to expiry."""
    t = Tables(spark, data_dir)
    return ledger_ops.open_risk(load_spread_grid(t.ledger_rows), resolve_as_of(t, as_of), sheet_accounts(t.ledger_rows))


def new_ledger_entries(t: Tables, as_of: datetime) -> DataFrame:
    spreads, _ = spread_ledger(t.fills, t.instruments, t.quote_snaps, t.bars, as_of)
    return ledger_ops.append_new_entries(load_spread_grid(t.ledger_rows), spreads)


def append_new_entries(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """The spreads ledger with newly booked spreads appended once."""
    t = Tables(spark, data_dir)
    return new_ledger_entries(t, resolve_as_of(t, as_of))


def append_booked_spreads(spark: SparkSession, data_dir: str, ledger_path: str, as_of: datetime | None = None) -> DataFrame:
    """Append the spreads booked from the trade exports to the ledger table at
    ``ledger_path``, each (account, label, entry time) once; returns the rows appended.

    Keys already in the exported spreads sheets or in the table are skipped, so running
    the job again with the same exports appends nothing.
    """
    t = Tables(spark, data_dir)
    a = resolve_as_of(t, as_of)
    sinks.guard_not_reading(ledger_path, [data_dir])
    spreads, _ = spread_ledger(t.fills, t.instruments, t.quote_snaps, t.bars, a)
    sheet = load_spread_grid(t.ledger_rows).select(*ledger_ops.ENTRY_KEYS)
    booked = spreads.select(*SPREAD_LEDGER_COLUMNS)
    fresh = booked.join(sheet.alias("sheet"), sinks.same_key("sheet", ledger_ops.ENTRY_KEYS, booked), "left_anti")
    return sinks.append_new_keys(fresh, ledger_path, ledger_ops.ENTRY_KEYS)


def sheet_update_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each exported sheet was last updated and how old it was at export."""
    return _sheet_update_stamps(Tables(spark, data_dir).ledger_rows)


def number_spreads(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Numbers for newly booked spreads after each ledger's existing ones."""
    t = Tables(spark, data_dir)
    return ledger_ops.number_spreads(new_ledger_entries(t, resolve_as_of(t, as_of)), sheet_spread_numbers(t.ledger_rows))


PUBLISHED_POSITION_COLUMNS = ["account_id", "label", "entry_ts", "current_price", "updated_at"]


def publish_ledger(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """The positions report rows of the snapshot published for ``as_of``."""
    t = Tables(spark, data_dir)
    a = resolve_as_of(t, as_of)
    return refreshed_ledger(t, a).withColumn("updated_at", lit_ts(a)).select(*PUBLISHED_POSITION_COLUMNS)


def publish_ledger_snapshot(
    spark: SparkSession, data_dir: str, root: str, as_of: datetime | None = None, ledger_dir: str | None = None
) -> str:
    """Re-mark the exported ledgers at ``as_of`` and publish the snapshot
    ``root/as_of=<stamp>`` with two reports stamped ``updated_at = as_of``:

    * ``positions``: one row per leg with its new current price and spread P&L;
    * ``spreads``: one row per spreads-sheet row with P&L rolled up from its legs.

    ``ledger_dir`` is the folder of the ``ledger_rows`` table to refresh (default
    ``data_dir``). The job refuses to write into any folder it reads, so the ledger being
    read is never overwritten. A rerun with the
    same ``as_of`` replaces its own snapshot only. Returns the snapshot folder.
    """
    t = Tables(spark, data_dir)
    a = resolve_as_of(t, as_of)
    rows_dir = ledger_dir or data_dir
    folder = sinks.snapshot_path(root, a)
    sinks.guard_not_reading(folder, [data_dir, rows_dir])
    ledger_rows = Tables(spark, rows_dir).ledger_rows
    refreshed = ledger_ops.refresh_positions(load_position_grid(ledger_rows), t.instruments, t.quote_snaps, t.bars, a)
    refreshed = sinks.checkpointed(refreshed.select(*ledger_ops.LEDGER_REFRESH_COLUMNS))
    stamp = lit_ts(a).alias("updated_at")
    sinks.write_snapshot(refreshed.select("*", stamp), root, a, "positions")
    spreads = ledger_ops.spread_pnl(refreshed, load_spread_report(ledger_rows))
    sinks.write_snapshot(spreads.select(*SPREAD_REPORT_COLUMNS, stamp), root, a, "spreads")
    return folder
