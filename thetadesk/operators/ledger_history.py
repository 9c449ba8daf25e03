"""The profit curve of booked spreads over all trading days.

A spread is valued day by day only while one of its legs is unexpired. From then on it adds its
settled value to a running sum, so the work grows with the days that spreads are alive, not
with their number times all later days.
"""

from __future__ import annotations

from datetime import time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thetadesk.functions import marks
from thetadesk.operators.contracts import option_contracts
from thetadesk.operators.daily_quotes import quotes_at
from thetadesk.operators.ledger import intrinsic_value, leg_pnl, settlement_closes
from thetadesk.params import SESSION, SessionHours

HISTORY_COLUMNS = ["account_id", "date", "open_spreads", "unpriced", "pnl", "drawdown"]


def settled_legs(legs: DataFrame, instruments: DataFrame, bars: DataFrame) -> DataFrame:
    """``legs`` with ``token``, the contract's, and ``settled``, its value at expiry (NULL without a close)."""
    contracts = option_contracts(instruments).select("underlying", "expiry", F.col("strike").alias("_strike"), "opt_type", F.col("m.instrument_token").alias("token"))
    closes = settlement_closes(legs, instruments, bars).select("underlying", "expiry", "close")
    found = legs.withColumn("_strike", F.col("strike").cast("double")).join(contracts, ["underlying", "expiry", "_strike", "opt_type"], "left").join(closes, ["underlying", "expiry"], "left")
    return found.withColumn("settled", intrinsic_value(F.col("close"), F.col("strike"), F.col("opt_type"))).drop("_strike", "close")


def live_values(legs: DataFrame, days: DataFrame, quote_snaps: DataFrame, at: time) -> DataFrame:
    """Per spread and trading day on which one of its legs is unexpired: its ``pnl`` and whether
    its long leg is ``open``. ``days`` holds the trading days, ``date``."""
    last = days.agg(F.max("date")).first()[0]
    alive = legs.filter((F.col("until") > F.col("trade_date")) & (F.col("trade_date") <= F.lit(last)))
    each = F.explode(F.sequence("trade_date", F.least(F.date_sub("until", 1), F.lit(last)))).alias("date")
    held = alive.select("*", each).join(days, "date", "left_semi")
    quotes = quotes_at(held.filter("date < expiry and token is not null").select(F.col("token").alias("instrument_token"), "date"), quote_snaps, at)
    mark = marks.two_sided(*[F.col(c) for c in ("bid", "ask", "last_price", "buy_quantity", "sell_quantity")])
    priced = held.join(quotes.select(F.col("instrument_token").alias("token"), "date", mark.alias("mark")), ["token", "date"], "left")
    price = F.when(F.col("date") < F.col("expiry"), F.col("mark")).otherwise(F.col("settled"))
    return spread_values(priced.withColumn("price", price), "date", F.max((F.col("role") == "long") & (F.col("date") < F.col("expiry"))).alias("open"))


def spread_values(priced: DataFrame, date: str, *more) -> DataFrame:
    """P&L of each spread from its legs' ``price``; NULL if a leg has none."""
    value = F.sum(leg_pnl(F.col("qty"), F.col("price"), F.col("entry_price")))
    return priced.groupBy("account_id", "trade_date", F.col(date).alias("date")).agg(F.when(F.count("price") == F.count("*"), value).alias("pnl"), *more)


def pnl_history(legs: DataFrame, days: DataFrame, instruments: DataFrame, quote_snaps: DataFrame, bars: DataFrame, hours: SessionHours = SESSION) -> DataFrame:
    """One row per account and trading day from its first booked spread on: how many spreads are
    open or have no price, the P&L of all spreads so far at the market close, and how far it is
    below its highest value so far (at least 0).

    ``legs`` are the legs of booked spreads, at most one spread per account and trade date. Rows of
    a day depend on nothing that arrives later.
    """
    until = F.max("expiry").over(Window.partitionBy("account_id", "trade_date"))
    legs = settled_legs(legs, instruments, bars).withColumn("until", until)
    days = days.select(F.col("trade_date").alias("date")).distinct()
    live = live_values(legs, days, quote_snaps, hours.market_close)
    ended = spread_values(legs.withColumn("price", F.col("settled")).withColumn("end", F.greatest("until", "trade_date")), "end")
    numbers = lambda rows, kind: rows.groupBy("account_id", "date").agg(F.coalesce(F.sum("pnl"), F.lit(0.0)).alias(f"{kind}_pnl"), F.count_if(F.col("pnl").isNull()).alias(f"{kind}_unpriced"), *([F.count_if("open").alias("open_spreads")] if kind == "live" else []))
    accounts = legs.groupBy("account_id").agg(F.min("trade_date").alias("first"))
    # Every account needs all days from its first one on: its row is repeated for each of them.
    last = F.lit(days.agg(F.max("date")).first()[0])
    grid = accounts.select("account_id", F.explode(F.sequence("first", F.greatest("first", last))).alias("date")).join(days, "date", "left_semi")
    rows = grid.withColumn("shown", F.lit(True)).unionByName(numbers(ended, "ended"), allowMissingColumns=True).unionByName(numbers(live, "live"), allowMissingColumns=True)
    sums = ["ended_pnl", "ended_unpriced", "live_pnl", "live_unpriced", "open_spreads"]
    daily = rows.groupBy("account_id", "date").agg(F.max("shown").alias("shown"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums])
    so_far = Window.partitionBy("account_id").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = daily.withColumns({"pnl": F.col("live_pnl") + F.sum("ended_pnl").over(so_far), "unpriced": F.col("live_unpriced") + F.sum("ended_unpriced").over(so_far)})
    shown = total.filter("shown").withColumn("drawdown", F.greatest(F.lit(0.0), F.max("pnl").over(so_far)) - F.col("pnl"))
    return shown.select("account_id", "date", F.col("open_spreads").cast("int"), F.col("unpriced").cast("int"), "pnl", "drawdown")
