"""Compares the open option quantities that different books hold of the same account."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thetadesk.functions.symbols import decode_symbol
from thetadesk.operators.fills import net_daily_fills
from thetadesk.operators.ledger import DESC, leg_status, with_decoded_label
from thetadesk.sources.tables import lit_ts, union_all

BOOKS = ["ledger_qty", "broker_qty", "fills_qty"]


def position_reconciliation(legs: DataFrame, account_snapshots: DataFrame, fills: DataFrame, as_of: datetime) -> DataFrame:
    """One row per account and option contract that is open at ``as_of`` and that at least one book
    holds: its quantity in the exported ledger, among the broker's positions and by the trade
    exports, and whether all three agree.

    A book without the contract counts 0, NULL quantities add nothing, and what does not decode to
    an option is left out. The books are added up side by side in one aggregation, so none has
    to hold a contract for the others to show.
    """
    at = lit_ts(as_of)
    ledger = with_decoded_label(legs.filter(F.col("entry_ts") <= at)).select("account_id", *DESC, F.col("qty").alias("ledger_qty"))
    latest = account_snapshots.filter(F.col("fetched_at") <= at).groupBy("account_id").agg(F.max_by("net", F.struct("fetched_at", "snapshot_id")).alias("net"))
    held = latest.select("account_id", F.explode("net").alias("p")).select("account_id", F.col("p.tradingsymbol").alias("symbol"), F.col("p.quantity").alias("broker_qty"))
    traded = net_daily_fills(fills).filter(F.col("trade_date") <= F.to_date(at)).select("account_id", "symbol", F.col("qty").alias("fills_qty"))
    by_symbol = held.unionByName(traded, allowMissingColumns=True).withColumn("c", decode_symbol(F.col("symbol")))
    books = union_all([by_symbol.select("account_id", *[f"c.{c}" for c in DESC], F.lit(None).cast("int").alias("ledger_qty"), "broker_qty", "fills_qty"), ledger.withColumns({c: F.lit(None).cast("int") for c in BOOKS[1:]})])
    total = books.filter(leg_status(F.col("expiry"), as_of) == "open").groupBy("account_id", *DESC).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in BOOKS])
    some = F.greatest(*[F.abs(c) for c in BOOKS]) != 0
    return total.filter(some).withColumn("agrees", (F.col("ledger_qty") == F.col("broker_qty")) & (F.col("broker_qty") == F.col("fills_qty")))
