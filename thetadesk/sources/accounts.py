"""Loaders for account snapshots, order events and the order pair log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SNAPSHOT_POSITION_COLUMNS = [
    "snapshot_id",
    "pos",
    "account_id",
    "fetched_at",
    "live_balance",
    "tradingsymbol",
    "exchange",
    "quantity",
    "average_price",
    "last_price",
    "pnl",
]


def live_balance(equity: Column) -> Column:
    """equity.available.live_balance; NULL when any level is NULL."""
    return equity.getField("available").getField("live_balance")


def load_account_snapshots(account_snapshots: DataFrame) -> DataFrame:
    """One row per element of each snapshot's net position list, with its 1-based position
    and the snapshot's live balance. Snapshots with an empty list give no row."""
    exploded = account_snapshots.select(
        "snapshot_id",
        "account_id",
        "fetched_at",
        live_balance(F.col("equity")).alias("live_balance"),
        F.posexplode("net").alias("p", "e"),
    )
    return exploded.select(
        "snapshot_id",
        (F.col("p") + 1).cast("int").alias("pos"),
        "account_id",
        "fetched_at",
        "live_balance",
        *[F.col("e").getField(f).alias(f) for f in ("tradingsymbol", "exchange", "quantity", "average_price", "last_price", "pnl")],
    ).select(*SNAPSHOT_POSITION_COLUMNS)


def strip_ws(c: Column) -> Column:
    """Trim every kind of white space (spaces, tabs, newlines) at both ends."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_pair_lines(order_pairs: DataFrame) -> DataFrame:
    """All log lines with buy_order_id, sell_order_id and ``ok``.

    A line is well formed when, trimmed, it splits at exactly one comma into two non-empty
    ids (each trimmed). Malformed lines carry a reason; a null line counts as empty.
    """
    text = F.coalesce(strip_ws(F.col("line")), F.lit(""))
    parts = F.split(text, ",")
    buy = strip_ws(F.get(parts, 0))
    sell = strip_ws(F.get(parts, 1))
    reason = (
        F.when(text == "", F.lit("empty"))
        .when(F.size(parts) != 2, F.lit("not_two_ids"))
        .when((buy == "") | (sell == ""), F.lit("empty_id"))
    )
    return order_pairs.select(
        "line_id",
        "account_id",
        "logged_at",
        "line",
        F.when(reason.isNull(), buy).alias("buy_order_id"),
        F.when(reason.isNull(), sell).alias("sell_order_id"),
        reason.isNull().alias("ok"),
        reason.alias("reason"),
    )


def load_order_pairs(order_pairs: DataFrame) -> DataFrame:
    """Well-formed (buy id, sell id) pairs, one per line, repeats kept."""
    return (
        parse_pair_lines(order_pairs)
        .filter("ok")
        .select("line_id", "account_id", "logged_at", "buy_order_id", "sell_order_id")
    )


def malformed_pair_lines(order_pairs: DataFrame) -> DataFrame:
    """Quarantine of lines that are not two ids, with their line_id and a reason."""
    return parse_pair_lines(order_pairs).filter(~F.col("ok")).select("line_id", "account_id", "line", "reason")


def unify_order_events(order_events: DataFrame) -> DataFrame:
    """Both broker dialects in one vocabulary: upper-case status, BUY/SELL sides."""
    side = F.upper(F.trim(F.col("transaction_type")))
    return order_events.withColumn("status", F.upper(F.trim(F.col("status")))).withColumn(
        "side", F.when(side == "B", F.lit("BUY")).when(side == "S", F.lit("SELL")).otherwise(side)
    )
