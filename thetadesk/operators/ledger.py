"""Ledger valuation: leg status, settlement closes, marks, P&L roll-up, open risk and
idempotent ledger appends.

A leg is open while ``as_of`` is before 15:30 on its expiry date. Open legs are marked at
the two-sided mark of their contract's current quote; expired legs settle at intrinsic
value on the underlying's daily close of the expiry date or the day before. Settlement
is NULL, never 0, when no close is stored.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thetadesk.functions import marks
from thetadesk.functions.labels import long_leg_of, parse_label
from thetadesk.functions.timecols import MICROS_PER_DAY, at_time
from thetadesk.operators.contracts import latest_quotes, resolve_contracts, resolve_underlyings
from thetadesk.params import SESSION, SessionHours
from thetadesk.sources.sinks import same_key
from thetadesk.sources.tables import lit_ts

DESC = ["underlying", "expiry", "strike", "opt_type"]


def with_decoded_label(df: DataFrame, label_col: str = "label") -> DataFrame:
    p = parse_label(F.col(label_col))
    return df.select("*", *[p.getField(c).alias(c) for c in DESC])


def leg_status(expiry: Column, as_of: datetime, hours: SessionHours = SESSION) -> Column:
    """``expired`` once ``as_of`` reaches 15:30 on the expiry date, else ``open``."""
    return F.when(expiry.isNull(), F.lit(None).cast("string")).when(
        lit_ts(as_of) >= at_time(expiry, hours.market_close), F.lit("expired")
    ).otherwise(F.lit("open"))


def intrinsic_value(close: Column, strike: Column, opt_type: Column) -> Column:
    """max(close - strike, 0) for calls, max(strike - close, 0) for puts; NULL without a close."""
    k = strike.cast("double")
    return F.when(close.isNull() | k.isNull(), F.lit(None).cast("double")).when(
        opt_type == "CE", F.greatest(close - k, F.lit(0.0))
    ).otherwise(F.greatest(k - close, F.lit(0.0)))


def daily_bars(bars: DataFrame) -> DataFrame:
    """Daily bars keyed by (token, date); repeated fetches keep the highest fetch_id."""
    day = daily_rows(bars)
    return day.groupBy("instrument_token", "bar_date").agg(F.max_by("close", "fetch_id").alias("close"))


def daily_rows(bars: DataFrame) -> DataFrame:
    """Daily bar rows as (token, bar_date, close, fetch_id), repeats not yet resolved."""
    return bars.filter(F.col("interval") == "day").select(
        "instrument_token", F.to_date("bar_ts").alias("bar_date"), "close", "fetch_id"
    )


def settlement_closes(pairs: DataFrame, instruments: DataFrame, bars: DataFrame) -> DataFrame:
    """Per (underlying, expiry): the underlying's daily close on the latest date within
    [expiry - 1 day, expiry]; the highest fetch_id wins among repeated fetches.

    The look-back window is exploded into its two candidate dates, so the bar lookup is a
    plain equi-join on (token, date) against the daily bar rows; repeated fetches are
    resolved after the join, so only the bars of wanted dates are aggregated.
    """
    tokens = resolve_underlyings(instruments)
    wanted = pairs.select("underlying", "expiry").distinct().join(tokens, "underlying", "left")
    cands = wanted.select(
        "underlying",
        "expiry",
        F.col("token").alias("instrument_token"),
        F.explode(F.array(F.date_sub("expiry", 1), F.col("expiry"))).alias("bar_date"),
    )
    found = cands.join(daily_rows(bars), ["instrument_token", "bar_date"])
    hits = found.groupBy("underlying", "expiry", "bar_date").agg(F.max_by("close", "fetch_id").alias("close"))
    best = hits.groupBy("underlying", "expiry").agg(
        F.max_by(F.struct(F.col("bar_date").alias("close_date"), "close"), F.col("bar_date")).alias("b")
    )
    return wanted.join(best, ["underlying", "expiry"], "left").select(
        "underlying", "expiry", F.col("b.close_date").alias("close_date"), F.col("b.close").alias("close")
    )


def value_legs(
    legs: DataFrame,
    instruments: DataFrame,
    quote_snaps: DataFrame,
    bars: DataFrame,
    as_of: datetime,
    hours: SessionHours = SESSION,
) -> DataFrame:
    """Add ``status``, ``mark``, ``close`` and ``new_price`` to legs carrying decoded
    (underlying, expiry, strike, opt_type).

    Only distinct open contracts are priced and only distinct expired (underlying, expiry)
    pairs settled; the results join back to the legs.
    """
    legs = legs.withColumn("status", leg_status(F.col("expiry"), as_of, hours)).withColumn(
        "_strike_d", F.col("strike").cast("double")
    )
    open_desc = legs.filter(F.col("status") == "open").select(*DESC).distinct()
    resolved = resolve_contracts(open_desc, instruments)
    quotes = latest_quotes(quote_snaps, as_of, resolved.select(F.col("token").alias("instrument_token")))
    priced = resolved.join(quotes, resolved["token"] == quotes["instrument_token"]).select(
        "underlying",
        "expiry",
        F.col("strike").alias("_strike_d"),
        "opt_type",
        marks.two_sided(F.col("bid"), F.col("ask"), F.col("last_price"), F.col("buy_quantity"), F.col("sell_quantity")).alias("mark"),
    )
    expired = legs.filter(F.col("status") == "expired").select("underlying", "expiry").distinct()
    closes = settlement_closes(expired, instruments, bars).select("underlying", "expiry", "close")
    out = legs.join(priced, ["underlying", "expiry", "_strike_d", "opt_type"], "left").join(
        closes, ["underlying", "expiry"], "left"
    )
    new_price = F.when(F.col("status") == "open", F.col("mark")).when(
        F.col("status") == "expired", intrinsic_value(F.col("close"), F.col("strike"), F.col("opt_type"))
    )
    return out.withColumn("new_price", new_price).drop("_strike_d")


def position_status(legs: DataFrame, as_of: datetime, hours: SessionHours = SESSION) -> DataFrame:
    """Per distinct (account, label) of decodable legs: expiry and open/expired status."""
    decoded = with_decoded_label(legs.select("account_id", "label")).filter(F.col("expiry").isNotNull())
    return decoded.select("account_id", "label", "expiry").distinct().withColumn(
        "status", leg_status(F.col("expiry"), as_of, hours)
    )


def settle_expired(legs: DataFrame, instruments: DataFrame, bars: DataFrame, as_of: datetime) -> DataFrame:
    """Expired (account, label) legs valued at intrinsic value on their settlement close."""
    decoded = with_decoded_label(legs.select("account_id", "label").distinct()).filter(F.col("expiry").isNotNull())
    expired = decoded.filter(leg_status(F.col("expiry"), as_of) == "expired")
    closes = settlement_closes(expired, instruments, bars)
    return expired.join(closes, ["underlying", "expiry"], "left").select(
        "account_id",
        "label",
        "close",
        intrinsic_value(F.col("close"), F.col("strike"), F.col("opt_type")).alias("value"),
    )


def settlement_close_series(legs: DataFrame, instruments: DataFrame, bars: DataFrame, as_of: datetime) -> DataFrame:
    """Per underlying with expired legs: its daily closes from the day before its earliest
    expired expiry to its latest, one per date (highest fetch_id).

    The bar lookup is an equi-join on the token with the date range as a residual filter
    (the range table has one row per underlying); repeated fetches are resolved after the
    join, so only bars inside the ranges are aggregated.
    """
    decoded = with_decoded_label(legs.select("label").distinct()).filter(F.col("expiry").isNotNull())
    expired = decoded.filter(leg_status(F.col("expiry"), as_of) == "expired")
    ranges = expired.groupBy("underlying").agg(F.min("expiry").alias("lo"), F.max("expiry").alias("hi"))
    tokens = resolve_underlyings(instruments)
    r = ranges.join(tokens, "underlying").filter(F.col("token").isNotNull())
    d = daily_rows(bars)
    inside = d.join(r, d["instrument_token"] == r["token"]).filter(F.col("bar_date").between(F.date_sub("lo", 1), F.col("hi")))
    return inside.groupBy("underlying", F.col("bar_date").alias("date")).agg(F.max_by("close", "fetch_id").alias("close"))


def revalue_positions(legs: DataFrame, instruments: DataFrame, quote_snaps: DataFrame, as_of: datetime) -> DataFrame:
    """Set each leg's current price to the two-sided mark of its contract's current quote,
    keeping the old price where there is no new one."""
    decoded = with_decoded_label(legs)
    desc = decoded.filter(F.col("expiry").isNotNull()).select(*DESC).distinct()
    resolved = resolve_contracts(desc, instruments)
    quotes = latest_quotes(quote_snaps, as_of, resolved.select(F.col("token").alias("instrument_token")))
    priced = resolved.join(quotes, resolved["token"] == quotes["instrument_token"]).select(
        "underlying",
        "expiry",
        F.col("strike").alias("_strike_d"),
        "opt_type",
        marks.two_sided(F.col("bid"), F.col("ask"), F.col("last_price"), F.col("buy_quantity"), F.col("sell_quantity")).alias("mark"),
    )
    out = decoded.withColumn("_strike_d", F.col("strike").cast("double")).join(
        priced, ["underlying", "expiry", "_strike_d", "opt_type"], "left"
    )
    return out.select(
        "account_id",
        "row_no",
        "label",
        F.col("current_price").alias("old_price"),
        F.coalesce(F.col("mark"), F.col("current_price")).alias("current_price"),
    )


def leg_pnl(qty: Column, price: Column, entry: Column) -> Column:
    return qty.cast("double") * (price - entry)


def spread_pnl_over(partition: list[str], qty: Column, price: Column, entry: Column) -> Column:
    """Sum of leg P&L over a spread's legs; NULL when any leg lacks a price.

    A window over (account, spread number): a spread has a bounded number of legs.
    """
    w = Window.partitionBy(*partition)
    priced = F.count(price).over(w) == F.count(F.lit(1)).over(w)
    return F.when(priced, F.sum(leg_pnl(qty, price, entry)).over(w))


def refresh_positions(
    legs: DataFrame,
    instruments: DataFrame,
    quote_snaps: DataFrame,
    bars: DataFrame,
    as_of: datetime,
    hours: SessionHours = SESSION,
) -> DataFrame:
    """Re-mark positions-sheet legs at ``as_of`` and roll prices up into spread P&L.

    Legs must carry label, qty, entry timestamp and entry price. current_price is the new
    price (mark or settlement), else the sheet's old price.
    """
    kept = legs.filter(
        F.col("label").isNotNull() & F.col("qty").isNotNull() & F.col("entry_ts").isNotNull() & F.col("entry_price").isNotNull()
    )
    valued = value_legs(with_decoded_label(kept), instruments, quote_snaps, bars, as_of, hours)
    cur = F.coalesce(F.col("new_price"), F.col("current_price"))
    out = valued.withColumn("current_price", cur)
    pnl = spread_pnl_over(["account_id", "spread_number"], F.col("qty"), F.col("current_price"), F.col("entry_price"))
    return out.withColumn("spread_pnl", F.when(F.col("spread_number").isNotNull(), pnl))


LEDGER_REFRESH_COLUMNS = ["account_id", "label", "entry_ts", "qty", "entry_price", "current_price", "spread_number", "spread_pnl"]


def spread_pnl(refreshed: DataFrame, spread_rows: DataFrame) -> DataFrame:
    """The spreads-sheet rows with ``pnl`` set to their legs' summed P&L, NULL if a leg has no price.
    A spread without legs or without a number keeps the sheet's P/L."""
    per_spread = refreshed.filter(F.col("spread_number").isNotNull()).groupBy("account_id", "spread_number").agg(
        F.count(F.lit(1)).alias("legs"),
        F.count("current_price").alias("priced"),
        F.sum(leg_pnl(F.col("qty"), F.col("current_price"), F.col("entry_price"))).alias("leg_pnl"),
    )
    s = spread_rows.join(per_spread, ["account_id", "spread_number"], "left")
    pnl = F.when(F.col("legs").isNull(), F.col("pnl")).when(F.col("priced") == F.col("legs"), F.col("leg_pnl"))
    return s.withColumn("pnl", pnl).select(*spread_rows.columns)


def days_to_expiry(expiry: Column, as_of: datetime) -> Column:
    """floor((midnight starting the expiry date - as_of) / 24 h)."""
    diff = F.timestamp_diff("MICROSECOND", lit_ts(as_of), expiry.cast("timestamp_ntz"))
    return F.floor(diff / F.lit(MICROS_PER_DAY)).cast("int")


def open_risk(spread_rows: DataFrame, as_of: datetime, accounts: DataFrame | None = None) -> DataFrame:
    """Per account in the spreads sheet: truncated total and mean max loss, and minimum
    days to expiry, over spreads with days > 0 (all 0 when none count).

    A spread's expiry is its long leg's. ``accounts`` (one ``account_id`` column) lists
    every account with a spreads sheet, so one without data rows still gets its zero row.
    """
    p = parse_label(long_leg_of(F.col("label")))
    s = spread_rows.withColumn("days", days_to_expiry(p.getField("expiry"), as_of))
    counted = F.col("days") > 0
    loss = F.when(counted, F.col("max_loss").cast("decimal(20,4)"))
    agg = s.groupBy("account_id").agg(
        F.sum(loss).alias("total"),
        F.avg(loss).alias("mean"),
        F.min(F.when(counted, F.col("days"))).alias("min_days"),
    )
    if accounts is not None:
        agg = accounts.select("account_id").distinct().join(agg, "account_id", "left")
    return agg.select(
        "account_id",
        F.coalesce(F.col("total").cast("bigint"), F.lit(0).cast("bigint")).alias("total_max_loss"),
        F.coalesce(F.col("mean").cast("bigint"), F.lit(0).cast("bigint")).alias("avg_max_loss"),
        F.coalesce(F.col("min_days"), F.lit(0)).cast("int").alias("min_days"),
    )


ENTRY_KEYS = ["account_id", "label", "entry_ts"]


def append_new_entries(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """The ledger's entries plus batch entries whose (account, label, entry_ts) is new.

    The batch is de-duplicated first, then anti-joined on the key, so appending the same
    batch twice adds nothing, entries without a time included.
    """
    have = existing.select(*ENTRY_KEYS).distinct()
    fresh = batch.select(*ENTRY_KEYS).distinct()
    new = fresh.join(have.alias("have"), same_key("have", ENTRY_KEYS, fresh), "left_anti")
    return have.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))


def number_spreads(entries: DataFrame, spread_rows: DataFrame) -> DataFrame:
    """Number new entries per account after the sheet's highest spread number, by
    (entry_ts, label). The window is per account over new entries only."""
    top = spread_rows.groupBy("account_id").agg(F.max("spread_number").alias("m"))
    new = entries.filter(F.col("is_new")).join(top, "account_id", "left")
    w = Window.partitionBy("account_id").orderBy("entry_ts", "label")
    return new.select(
        *ENTRY_KEYS, (F.coalesce(F.col("m"), F.lit(0)) + F.row_number().over(w)).cast("int").alias("spread_number")
    )
