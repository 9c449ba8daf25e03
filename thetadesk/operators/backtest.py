"""The screen for call ratio spreads, run for many past days at once and settled at expiry."""

from __future__ import annotations

from datetime import time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thetadesk.operators.contracts import index_rows
from thetadesk.operators.daily_quotes import quotes_at
from thetadesk.operators.ledger import intrinsic_value, settlement_closes
from thetadesk.operators.screening import premium_bands, tag_candidates, tightest_candidates
from thetadesk.params import INDEX, SCREEN, ScreenParams
from thetadesk.sources.market import contract_master
from thetadesk.sources.sinks import checkpointed


def front_future_spans(instruments: DataFrame) -> DataFrame:
    """Per underlying, the days (``since`` to ``until``) on which its nearest future is a single contract."""
    futures = contract_master(instruments).filter((F.col("instrument_type") == "FUT") & F.col("expiry").isNotNull())
    expiries = futures.groupBy(F.col("name").alias("underlying"), "expiry").agg(F.count("*").alias("n"))
    before = F.lag("expiry").over(Window.partitionBy("underlying").orderBy("expiry"))
    spans = expiries.select("underlying", F.date_add(before, 1).alias("since"), F.col("expiry").alias("until"), "n")
    return spans.filter("n = 1").drop("n")


def daily_bands(instruments: DataFrame, quote_snaps: DataFrame, days: DataFrame, at: time, params: ScreenParams) -> DataFrame:
    """Premium bands of every index underlying on each of the ``days`` on which it has a spot and a front future."""
    names = F.explode(F.array(*[F.lit(u) for u in INDEX.index_underlyings])).alias("underlying")
    asked = days.select("date", names).join(index_rows(instruments), "underlying")
    spots = asked.join(quotes_at(asked, quote_snaps, at), ["instrument_token", "date"]).filter("last_price is not null")
    spots = spots.groupBy("date", "underlying").agg(F.max_by("last_price", "instrument_token").alias("spot"))
    day = F.col("date")
    fronts = front_future_spans(instruments)
    known = spots.join(fronts, "underlying").filter((day <= F.col("until")) & (F.col("since").isNull() | (day >= F.col("since"))))
    return premium_bands(known, params.bands, ["date"])


def daily_candidates(instruments: DataFrame, quote_snaps: DataFrame, days: DataFrame, at: time, params: ScreenParams = SCREEN) -> DataFrame:
    """``tightest_candidates`` of every day (``date``) as they stood at the time ``at``."""
    bands = daily_bands(instruments, quote_snaps, days, at, params)
    calls = contract_master(instruments).filter((F.col("instrument_type") == "CE") & F.col("expiry").isNotNull())
    # A call is screened on a bounded number of days before its expiry.
    near = F.explode(F.sequence(F.date_sub("expiry", params.max_days), F.date_sub("expiry", params.min_days))).alias("date")
    calls = calls.select("instrument_token", "tradingsymbol", F.col("name").alias("underlying"), "expiry", "strike", "lot_size", near)
    wanted = checkpointed(calls.join(bands, ["date", "underlying"]))
    quoted = wanted.join(quotes_at(wanted, quote_snaps, at), ["instrument_token", "date"])
    return tightest_candidates(tag_candidates(quoted, params, ["date"]), params, ["date"])


def spread_cost(lot: Column, bought: Column, sold: Column, params: ScreenParams) -> Column:
    """What a ratio spread costs at the given prices of its two calls."""
    return lot * (params.buy_lots * bought - params.sell_lots * sold)


def backtest(instruments: DataFrame, quote_snaps: DataFrame, bars: DataFrame, at: time = time(15), params: ScreenParams = SCREEN) -> DataFrame:
    """Every pair of a buy and a sell candidate of one underlying and expiry, for each day with
    quotes: its cost at the marks of that day, its value at the settlement close and the profit.

    Quotes after ``at`` have no effect on a day's rows; a pair without a close has NULL value and
    profit. At most ``params.top_buys`` calls are bought per underlying and day, which bounds the pairs.
    """
    days = quote_snaps.select(F.to_date("fetched_at").alias("date")).distinct()
    found = checkpointed(daily_candidates(instruments, quote_snaps, days, at, params))
    group = ["date", "underlying", "expiry"]
    side = lambda name: found.filter(F.col("side") == name).select(*group, *[F.col(c).alias(f"{name}_{c}") for c in ("instrument_token", "mark", "strike", "lot_size")])
    pairs = side("buy").join(side("sell"), group).filter("buy_instrument_token != sell_instrument_token")
    closes = settlement_closes(pairs, instruments, bars).select("underlying", "expiry", "close")
    value = lambda name: intrinsic_value(F.col("close"), F.col(f"{name}_strike"), F.lit("CE"))
    lot = F.col("buy_lot_size")
    settled = pairs.join(closes, ["underlying", "expiry"], "left").select(
        *group,
        F.col("buy_instrument_token").alias("buy_token"),
        F.col("sell_instrument_token").alias("sell_token"),
        spread_cost(lot, F.col("buy_mark"), F.col("sell_mark"), params).alias("entry_cost"),
        spread_cost(lot, value("buy"), value("sell"), params).alias("exit_value"),
    )
    return settled.withColumn("pnl", F.col("exit_value") - F.col("entry_cost"))
