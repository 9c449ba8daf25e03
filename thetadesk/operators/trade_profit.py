"""Profit of closed derivative trades, matched first in, first out.

Trades of an account in one symbol open and close units of the same queue. The queue only changes
its sign while it is empty, so the n-th unit that is ever opened is always closed by the n-th closing
unit. Opening and closing trades are therefore ranges on one axis, and each stretch where an opening
and a closing range overlap is one result row. Sorting the ranges' starts finds all stretches in one pass.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thetadesk.functions.timecols import at_time
from thetadesk.operators.fills import signed_trades
from thetadesk.operators.ledger import intrinsic_value, settlement_closes
from thetadesk.params import SESSION, SessionHours
from thetadesk.sources.tables import lit_ts

PROFIT_COLUMNS = ["account_id", "symbol", "open_trade_id", "close_trade_id", "qty", "entry_price", "exit_price", "pnl"]
QUEUE = ["account_id", "symbol"]


def split_trades(trades: DataFrame) -> DataFrame:
    """Signed trades with the units that each one ``closes`` and ``opens`` and the numbers of units
    closed and opened before it, ``closed`` and ``opened``."""
    order = Window.partitionBy(*QUEUE).orderBy("trade_date", F.col("executed_at").asc_nulls_last(), "trade_id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    total = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    held = trades.withColumn("units", F.col("qty").cast("bigint")).filter("units != 0").withColumn("held", total("units"))
    closes = F.when(F.signum("held") == -F.signum("units"), F.least(F.abs("held"), F.abs("units"))).otherwise(F.lit(0))
    split = held.withColumn("closes", closes.cast("bigint")).withColumn("opens", F.abs("units") - F.col("closes"))
    return split.withColumns({"closed": total("closes"), "opened": total("opens")})


def match_trades(trades: DataFrame) -> DataFrame:
    """One row per opening trade and trade that closes it, with the quantity and both prices.
    Quantities that no trade closes have a NULL ``close_trade_id``."""
    split = split_trades(trades)
    opening = split.filter("opens > 0").select(*QUEUE, F.col("opened").alias("at"), F.struct("trade_id", "price", F.signum("units").cast("int").alias("sign")).alias("entry"))
    closing = split.filter("closes > 0").select(*QUEUE, F.col("closed").alias("at"), F.struct("trade_id", "price").alias("exit"))
    ends = split.groupBy(*QUEUE).agg(F.sum("closes").alias("closed"), F.sum("opens").alias("opened"))
    none = F.struct(F.lit(None).cast("bigint").alias("trade_id"), F.lit(None).cast("double").alias("price"))
    unclosed = ends.select(*QUEUE, F.col("closed").alias("at"), none.alias("exit"))
    last = ends.select(*QUEUE, F.col("opened").alias("at"))
    starts = opening.unionByName(closing, allowMissingColumns=True).unionByName(unclosed, allowMissingColumns=True).unionByName(last, allowMissingColumns=True)
    # Rows of the same start give empty stretches, which drop out, but for the last of them.
    order = Window.partitionBy(*QUEUE).orderBy("at", F.col("entry.trade_id"), F.col("exit.trade_id"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = starts.select(*QUEUE, (F.lead("at").over(order) - F.col("at")).alias("units"), *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ("entry", "exit")])
    return stretches.filter("units > 0").select(
        *QUEUE,
        F.col("entry.trade_id").alias("open_trade_id"),
        F.col("exit.trade_id").alias("close_trade_id"),
        (F.col("units") * F.col("entry.sign")).cast("int").alias("qty"),
        F.col("entry.price").alias("entry_price"),
        F.col("exit.price").alias("exit_price"),
    )


def closed_trade_profit(fills: DataFrame, instruments: DataFrame, bars: DataFrame, as_of: datetime, hours: SessionHours = SESSION) -> DataFrame:
    """One row per closed quantity of an account's derivative trades up to the date of ``as_of``.

    What no trade closes is settled once its contract has expired by ``as_of``: options at
    intrinsic value, futures at the underlying's close. Without a stored close, exit price and P&L are
    NULL. Symbols that the contract master doesn't list never expire. Charges are not included.
    """
    trades = signed_trades(fills).filter(F.col("trade_date") <= F.to_date(lit_ts(as_of)))
    matched = match_trades(trades)
    listed = instruments.filter("exchange = 'NFO'").groupBy(F.col("tradingsymbol").alias("symbol")).agg(F.min_by(F.struct(F.col("name").alias("underlying"), "expiry", "strike", "instrument_type"), "instrument_token").alias("c"))
    expired = matched.filter("close_trade_id is null").drop("exit_price").join(listed, "symbol").select("*", "c.*").filter(at_time(F.col("expiry"), hours.market_close) <= lit_ts(as_of))
    ended = listed.select("c.underlying", "c.expiry").filter(at_time(F.col("expiry"), hours.market_close) <= lit_ts(as_of))
    closes = settlement_closes(ended, instruments, bars).select("underlying", "expiry", "close")
    value = F.when(F.col("instrument_type") == "FUT", F.col("close")).otherwise(intrinsic_value(F.col("close"), F.col("strike"), F.col("instrument_type")))
    settled = expired.join(closes, ["underlying", "expiry"], "left").withColumn("exit_price", value).select(*matched.columns)
    rows = matched.filter("close_trade_id is not null").unionByName(settled)
    return rows.withColumn("pnl", F.col("qty") * (F.col("exit_price") - F.col("entry_price"))).select(*PROFIT_COLUMNS)
