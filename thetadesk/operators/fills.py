"""From trade exports to booked call ratio spreads.

Pipeline: de-duplicated trades -> signed derivative fills -> daily net per symbol ->
decoded contracts -> long/short matches -> day classification -> booked spreads.
The matching is an equi-join on (account, day, underlying, export expiry, quantity key)
with the price comparison as a residual, so no group is expanded into all its pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thetadesk.functions.costs import cost_items
from thetadesk.functions.labels import build_label, spread_label
from thetadesk.functions.symbols import decode_symbol
from thetadesk.operators.contracts import option_contracts
from thetadesk.params import COSTS, CostRates
from thetadesk.sources.ledger import dedupe_trades

SIGNED_COLUMNS = ["trade_id", "account_id", "symbol", "trade_date", "qty", "price", "executed_at", "expiry"]


def _signed(rows: DataFrame) -> DataFrame:
    qty = F.col("quantity").cast("decimal(18,4)").cast("int")
    return (
        rows.filter(F.col("segment") == "FO")
        .withColumn("qty", F.when(F.col("trade_type") == "sell", -qty).otherwise(qty))
        .withColumnRenamed("order_execution_time", "executed_at")
    )


def signed_fills(fills: DataFrame) -> DataFrame:
    """Derivative (segment FO) fill rows with signed integer quantity; repeats kept."""
    return _signed(fills).select(*SIGNED_COLUMNS)


def signed_trades(fills: DataFrame) -> DataFrame:
    """Derivative trades, each once, with signed integer quantity."""
    used = ["account_id", "symbol", "trade_date", "segment", "trade_type", "quantity", "price", "order_execution_time"]
    return _signed(dedupe_trades(fills, used))


NET_COLUMNS = ["account_id", "trade_date", "symbol", "qty", "price", "last_exec", "expiry", "side"]


def net_daily_fills(fills: DataFrame) -> DataFrame:
    """Per (account, trade_date, symbol): summed signed quantity, the unweighted mean price
    over buys and sells alike, the latest execution time, and the export expiry of the
    earliest export row. Side is sell below zero, else buy; rows netting to 0 stay.

    Prices are added up as decimals so that the mean does not depend on partition order.
    """
    used = ["account_id", "trade_date", "symbol", "segment", "trade_type", "quantity", "price", "order_execution_time", "expiry"]
    signed = _signed(dedupe_trades(fills, used))
    netted = signed.groupBy("account_id", "trade_date", "symbol").agg(
        F.sum("qty").cast("int").alias("qty"),
        F.avg(F.col("price").cast("decimal(18,4)")).alias("price_d"),
        (F.sum(F.col("price").cast("decimal(18,4)")).cast("double") / F.count("price")).alias("price"),
        F.max("executed_at").alias("last_exec"),
        F.min_by("expiry", F.struct("export_file", "row_no")).alias("expiry"),
    )
    return netted.select(
        "account_id",
        "trade_date",
        "symbol",
        "qty",
        "price",
        "last_exec",
        "expiry",
        F.when(F.col("qty") < 0, F.lit("sell")).otherwise(F.lit("buy")).alias("side"),
        "price_d",
    )


def decode_column(df: DataFrame, symbol_col: str = "symbol", prefix: str = "") -> DataFrame:
    d = decode_symbol(F.col(symbol_col))
    return df.select(
        "*",
        d.getField("underlying").alias(f"{prefix}underlying"),
        d.getField("expiry").alias(f"{prefix}contract_expiry"),
        d.getField("strike").alias(f"{prefix}strike"),
        d.getField("opt_type").alias(f"{prefix}opt_type"),
        d.getField("ok").alias(f"{prefix}ok"),
        d.getField("reason").alias(f"{prefix}reason"),
    )


def normalize_contracts(fills: DataFrame) -> DataFrame:
    """One row per distinct symbol: underlying, expiry, strike, opt_type and ok.

    Rejects (futures, cash, impossible dates) have ok false and NULL fields; see
    ``symbol_rejects`` for their reasons.
    """
    symbols = fills.select("symbol").distinct()
    return decode_column(symbols).select(
        "symbol",
        "underlying",
        F.col("contract_expiry").alias("expiry"),
        "strike",
        "opt_type",
        "ok",
    )


def symbol_rejects(fills: DataFrame) -> DataFrame:
    """Quarantine: fill rows whose symbol does not decode to an option, with a reason."""
    return decode_column(fills).filter(~F.col("ok")).select(
        "trade_id", "account_id", "export_file", "row_no", "symbol", "reason"
    )


MATCH_KEYS = ["account_id", "trade_date", "underlying", "expiry"]


def decoded_net_fills(fills: DataFrame) -> DataFrame:
    return decode_column(net_daily_fills(fills))


def match_ratio_spreads(netted: DataFrame) -> DataFrame:
    """Long and short call rows of the same account, day, underlying and export expiry with
    long qty = -2 x short qty and long mean price above short mean price.

    ``netted`` is ``decoded_net_fills``. Strikes are not compared. The join key carries the
    quantity relation, so only genuinely matching rows meet.
    """
    calls = netted.filter((F.col("opt_type") == "CE") & F.col("ok"))
    longs = calls.filter(F.col("qty") > 0).select(
        *MATCH_KEYS,
        F.col("qty").alias("long_qty"),
        F.col("symbol").alias("long_symbol"),
        F.col("price").alias("long_price"),
        F.col("price_d").alias("long_price_d"),
        F.col("last_exec").alias("long_last_exec"),
        F.col("contract_expiry").alias("long_contract_expiry"),
        F.col("strike").alias("long_strike"),
    )
    shorts = calls.filter(F.col("qty") < 0).select(
        *MATCH_KEYS,
        (F.col("qty") * -2).alias("long_qty"),
        F.col("qty").alias("short_qty"),
        F.col("symbol").alias("short_symbol"),
        F.col("price").alias("short_price"),
        F.col("price_d").alias("short_price_d"),
        F.col("contract_expiry").alias("short_contract_expiry"),
        F.col("strike").alias("short_strike"),
    )
    return longs.join(shorts, [*MATCH_KEYS, "long_qty"]).filter(F.col("long_price_d") > F.col("short_price_d"))


MATCH_COLUMNS = ["account_id", "trade_date", "long_symbol", "short_symbol", "long_qty", "short_qty", "long_price", "short_price"]


def classify_spread_days(fills: DataFrame, matches: DataFrame) -> DataFrame:
    """Every account day with an FO fill: number of matches across all underlyings and a
    status of none (0), booked (1) or ambiguous (more)."""
    days = fills.filter(F.col("segment") == "FO").select("account_id", "trade_date").distinct()
    counts = matches.groupBy("account_id", "trade_date").agg(F.count(F.lit(1)).alias("n"))
    out = days.join(counts, ["account_id", "trade_date"], "left").withColumn(
        "matches", F.coalesce(F.col("n"), F.lit(0)).cast("int")
    )
    status = F.when(F.col("matches") == 0, "none").when(F.col("matches") == 1, "booked").otherwise("ambiguous")
    return out.select("account_id", "trade_date", "matches", status.alias("status"))


def booked_matches(matches: DataFrame) -> DataFrame:
    """The single match of every day that has exactly one.

    A count window per account day (a day holds a handful of matches) keeps the match
    table referenced once, instead of counting and joining back."""
    n = F.count(F.lit(1)).over(Window.partitionBy("account_id", "trade_date"))
    return matches.withColumn("_n", n).filter(F.col("_n") == 1).drop("_n")


def booked_spreads(matches: DataFrame, instruments: DataFrame) -> DataFrame:
    """One row per booked spread with labels, lot size, units and max loss.

    units = long qty / (2 x lot size); max_loss = long qty x long price - |short qty| x short
    price, the net premium paid. The entry time of spread and legs is the long leg's
    latest execution. The long contract's lot size comes from a left join to the option
    contracts of the master (smallest token per contract).
    """
    booked = booked_matches(matches)
    contracts = option_contracts(instruments).filter(F.col("opt_type") == "CE").select(
        F.col("underlying"),
        F.col("expiry").alias("long_contract_expiry"),
        F.col("strike").alias("long_strike_d"),
        F.col("m.lot_size").alias("lot_size"),
    )
    b = booked.withColumn("long_strike_d", F.col("long_strike").cast("double")).join(
        contracts, ["underlying", "long_contract_expiry", "long_strike_d"], "left"
    )
    long_label = build_label(F.col("underlying"), F.col("long_contract_expiry"), F.col("long_strike"), F.lit("CE"))
    short_label = build_label(F.col("underlying"), F.col("short_contract_expiry"), F.col("short_strike"), F.lit("CE"))
    max_loss = F.col("long_qty") * F.col("long_price_d") - F.abs(F.col("short_qty")) * F.col("short_price_d")
    return b.select(
        "account_id",
        "trade_date",
        "underlying",
        "long_symbol",
        "short_symbol",
        "long_qty",
        "short_qty",
        "long_price",
        "short_price",
        "long_price_d",
        "short_price_d",
        "long_contract_expiry",
        "short_contract_expiry",
        "long_strike",
        "short_strike",
        long_label.alias("long_label"),
        short_label.alias("short_label"),
        spread_label(long_label, short_label).alias("label"),
        "lot_size",
        (F.col("long_qty") / (F.lit(2) * F.col("lot_size"))).cast("double").alias("units"),
        F.col("long_last_exec").alias("entry_ts"),
        max_loss.cast("double").alias("max_loss"),
    )


BOOK_COLUMNS = ["account_id", "trade_date", "role", "symbol", "qty", "entry_price", "current_price", "entry_ts", "units", "max_loss", "pnl"]


def book_spreads(spreads: DataFrame) -> DataFrame:
    """Spread, long-leg and short-leg rows of each booked spread.

    The spread row carries units and max loss; leg rows carry signed quantity and entry
    price. P&L starts at 0 and current prices start NULL (unpriced, not worthless).
    """
    rows = F.array(
        F.struct(
            F.lit("spread").alias("role"),
            F.concat_ws(" - ", "long_symbol", "short_symbol").alias("symbol"),
            F.lit(None).cast("int").alias("qty"),
            F.lit(None).cast("double").alias("entry_price"),
            F.col("units"),
            F.col("max_loss"),
        ),
        F.struct(
            F.lit("long").alias("role"),
            F.col("long_symbol").alias("symbol"),
            F.col("long_qty").alias("qty"),
            F.col("long_price").alias("entry_price"),
            F.lit(None).cast("double").alias("units"),
            F.lit(None).cast("double").alias("max_loss"),
        ),
        F.struct(
            F.lit("short").alias("role"),
            F.col("short_symbol").alias("symbol"),
            F.col("short_qty").alias("qty"),
            F.col("short_price").alias("entry_price"),
            F.lit(None).cast("double").alias("units"),
            F.lit(None).cast("double").alias("max_loss"),
        ),
    )
    booked = spreads.select("account_id", "trade_date", "entry_ts", F.lit(None).cast("double").alias("current_price"), F.inline(rows))
    return booked.withColumn("pnl", F.when(F.col("role") == "spread", 0.0)).select(*BOOK_COLUMNS)


COST_COLUMNS = ["brokerage", "stt", "exchange", "gst", "sebi", "stamp", "total"]


def match_costs(rates: CostRates = COSTS) -> dict[str, Column]:
    """Round-trip charges of a match by item: buy = long price, sell = short price,
    q = |short qty|."""
    return cost_items(F.col("long_price_d"), F.col("short_price_d"), F.col("short_qty"), rates)


def trade_costs(matches: DataFrame, rates: CostRates = COSTS) -> DataFrame:
    """Itemised round-trip charges per match."""
    items = match_costs(rates)
    return matches.select(
        "account_id", "trade_date", "long_symbol", "short_symbol", *[items[k].alias(k) for k in COST_COLUMNS]
    )
