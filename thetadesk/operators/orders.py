"""Order state, fill pairing and option baskets.

Fill pairing follows a simple state machine per account: a buy fill is held, a later buy
replaces it, a sell pairs with the held buy and clears it. The buy held at a sell is
therefore exactly the fill immediately before it, when that fill is a buy. That makes
pairing a ``lag`` over the account's fills. The lag is computed per account day, and the
first fill of a day takes the previous day's last fill from a per-day summary, so no
window ever spans an account's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thetadesk.operators.contracts import option_contracts
from thetadesk.sources.accounts import unify_order_events

STATE_COLUMNS = ["account_id", "order_id", "tradingsymbol", "side", "quantity", "status", "average_price", "ts", "is_fill"]


def latest_order_state(order_events: DataFrame) -> DataFrame:
    """Per (account, order): the event with the latest order_timestamp (ties to the highest
    event_id), in the unified dialect; re-delivered events change nothing."""
    ev = unify_order_events(order_events)
    cols = ["tradingsymbol", "side", "quantity", "status", "average_price", "order_timestamp", "exchange_timestamp"]
    latest = ev.groupBy("account_id", "order_id").agg(
        F.max_by(F.struct(*cols), F.struct("order_timestamp", "event_id")).alias("e")
    )
    return latest.select(
        "account_id",
        "order_id",
        *[F.col("e").getField(c).alias(c) for c in cols if c != "order_timestamp"],
        F.col("e.order_timestamp").alias("ts"),
    ).withColumn("is_fill", F.col("status") == "COMPLETE")


PAIR_COLUMNS = [
    "account_id",
    "sell_order_id",
    "buy_order_id",
    "buy_price",
    "buy_qty",
    "buy_ts",
    "sell_price",
    "sell_qty",
    "sell_ts",
]


def previous_in_sequence(df: DataFrame, account: str, ts: str, tie: str, value_cols: list[str]) -> DataFrame:
    """Add ``prev``: the struct of ``value_cols`` of the row immediately before each row in
    the per-account order of (ts, tie), across day boundaries.

    Windows run per (account, day); the carry from the previous non-empty day comes from a
    one-row-per-day summary with its own window per account.
    """
    packed = F.struct(*[F.col(c) for c in value_cols])
    d = df.withColumn("_day", F.to_date(ts)).withColumn("_v", packed)
    w_day = Window.partitionBy(account, "_day").orderBy(ts, tie)
    d = d.withColumn("_prev", F.lag("_v").over(w_day))
    last = d.groupBy(account, "_day").agg(F.max_by("_v", F.struct(ts, tie)).alias("_last"))
    carry = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(account).orderBy("_day"))).select(
        account, "_day", "_carry"
    )
    return d.join(carry, [account, "_day"]).withColumn("prev", F.coalesce("_prev", "_carry")).drop(
        "_day", "_v", "_prev", "_carry"
    )


def order_fill_pairing(states: DataFrame) -> DataFrame:
    """One row per sell fill with the buy fill it closes, or NULL buy columns for an orphan."""
    fills = states.filter(F.col("is_fill"))
    seq = previous_in_sequence(fills, "account_id", "ts", "order_id", ["side", "order_id", "average_price", "quantity", "ts"])
    held = F.col("prev.side") == "BUY"
    sells = seq.filter(F.col("side") == "SELL")
    return sells.select(
        "account_id",
        F.col("order_id").alias("sell_order_id"),
        F.when(held, F.col("prev.order_id")).alias("buy_order_id"),
        F.when(held, F.col("prev.average_price")).alias("buy_price"),
        F.when(held, F.col("prev.quantity")).alias("buy_qty"),
        F.when(held, F.col("prev.ts")).alias("buy_ts"),
        F.col("average_price").alias("sell_price"),
        F.col("quantity").alias("sell_qty"),
        F.col("ts").alias("sell_ts"),
    )


AUDIT_KEY = ["account_id", "buy_order_id", "sell_order_id"]


def pair_log_audit(pairs: DataFrame, logged: DataFrame) -> DataFrame:
    """Every (account, buy, sell) that completed or stands in the pair log: whether it completed, how
    many lines name it and when the first of them was written.

    Both sides are added up in one aggregation, so either may lack a pair.
    """
    done = pairs.filter("buy_order_id is not null").select(*AUDIT_KEY, F.lit(True).alias("done"))
    lines = logged.select(*AUDIT_KEY, "logged_at", F.lit(1).alias("line"))
    return done.unionByName(lines, allowMissingColumns=True).groupBy(*AUDIT_KEY).agg(
        F.coalesce(F.max("done"), F.lit(False)).alias("completed"), F.count("line").alias("times_logged"), F.min("logged_at").alias("first_logged_at")
    )


def order_fill_quality(order_events: DataFrame) -> DataFrame:
    """One row per order that is now complete: when it was placed and filled, how often its limit
    moved until then, and what the fill cost against the first limit (positive is a loss).

    Events delivered again count once. A first limit of 0 means a market order, which has no slippage.
    """
    same = [c for c in order_events.columns if c not in ("event_id", "received_at")]
    events = unify_order_events(order_events.groupBy(*same).agg(F.min("event_id").alias("event_id")))
    order = Window.partitionBy("account_id", "order_id").orderBy("order_timestamp", "event_id")
    complete = F.col("status") == "COMPLETE"
    filled_before = F.coalesce(F.max(complete).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))
    moved = (F.row_number().over(order) > 1) & ~F.col("price").eqNullSafe(F.lag("price").over(order)) & ~filled_before
    at = F.struct("order_timestamp", "event_id")
    orders = events.withColumn("moved", moved).groupBy("account_id", "order_id").agg(
        F.max_by(F.struct("tradingsymbol", "side", "quantity", "status", "average_price"), at).alias("now"),
        F.min("order_timestamp").alias("placed_at"),
        F.min(F.when(complete, F.col("order_timestamp"))).alias("filled_at"),
        F.count_if("moved").cast("int").alias("limit_changes"),
        F.nullif(F.min_by("price", at), F.lit(0.0)).alias("first_limit"),
    )
    against = F.col("now.average_price") - F.col("first_limit")
    return orders.filter("now.status = 'COMPLETE'").select(
        "account_id", "order_id", "now.tradingsymbol", "now.side", "now.quantity", "placed_at", "filled_at", "limit_changes", "first_limit",
        F.col("now.average_price").alias("fill_price"),
        (F.col("now.quantity") * F.when(F.col("now.side") == "BUY", against).when(F.col("now.side") == "SELL", -against)).alias("slippage"),
    )


LEG_KEY = r"^([0-9]+)(CE|PE)$"
BASKET_COLUMNS = ["basket_id", "leg_no", "instrument_token", "side", "quantity"]


def basket_legs(baskets: DataFrame, instruments: DataFrame) -> DataFrame:
    """Every basket leg with its contract and a reject reason (NULL when valid).

    Keys must be strike digits then CE or PE (case-sensitive) and lots non-zero; the
    contract is the master row of the basket's underlying and expiry with that strike and
    type, the smallest token if several.
    """
    legs = baskets.select(
        "basket_id", "account_id", "underlying", "expiry", "created_at", F.posexplode("legs").alias("pos", "leg")
    ).select(
        "*",
        F.col("leg.key").alias("key"),
        F.col("leg.lots").alias("lots"),
    )
    ok_key = F.coalesce(F.col("key").rlike(LEG_KEY), F.lit(False))
    legs = legs.withColumn("strike", F.when(ok_key, F.regexp_extract("key", LEG_KEY, 1).try_cast("double"))).withColumn(
        "opt_type", F.when(ok_key, F.regexp_extract("key", LEG_KEY, 2))
    )
    contracts = option_contracts(instruments)
    j = legs.join(contracts, ["underlying", "expiry", "strike", "opt_type"], "left")
    reason = (
        F.when(~ok_key, F.lit("bad_key"))
        .when(F.coalesce(F.col("lots"), F.lit(0)) == 0, F.lit("zero_lots"))
        .when(F.col("m.instrument_token").isNull(), F.lit("no_contract"))
    )
    return j.select(
        "basket_id",
        "account_id",
        "created_at",
        "pos",
        "key",
        "lots",
        "strike",
        "opt_type",
        F.col("m.instrument_token").alias("instrument_token"),
        F.col("m.tradingsymbol").alias("tradingsymbol"),
        F.col("m.lot_size").alias("lot_size"),
        reason.alias("reason"),
    )


def basket_orders(legs: DataFrame) -> DataFrame:
    """Valid basket legs as ordered market orders: calls before puts, each by signed lots
    descending, then strike ascending; BUY for positive lots; quantity = lot size x |lots|.

    The window is per basket, whose legs come from one row's array."""
    valid = legs.filter(F.col("reason").isNull())
    w = Window.partitionBy("basket_id").orderBy(
        F.when(F.col("opt_type") == "CE", 0).otherwise(1), F.col("lots").desc(), "strike", "pos"
    )
    return valid.select(
        "*",
        F.row_number().over(w).cast("int").alias("leg_no"),
        F.when(F.col("lots") > 0, F.lit("BUY")).otherwise(F.lit("SELL")).alias("side"),
        (F.col("lot_size") * F.abs(F.col("lots"))).cast("int").alias("quantity"),
    )


def basket_rejects(legs: DataFrame) -> DataFrame:
    """Quarantine of basket legs that cannot be placed, with the reason."""
    return legs.filter(F.col("reason").isNotNull()).select("basket_id", "pos", "key", "lots", "reason")


def basket_fill_report(orders: DataFrame, states: DataFrame) -> DataFrame:
    """Each placed basket leg with the first order of the same account, symbol, side and
    quantity placed at or after the basket's creation: its average price, status and
    exchange time (NULL when no such order exists).

    An as-of join written as a union of legs and orders, latest first (orders of the same time
    by order id), where each leg takes the last order row before it: one pass over a key's rows,
    and no leg is paired with every candidate order. Equal legs take the same order. The window spans one account's orders of one contract,
    side and size, which a contract's short life keeps small.
    """
    key = ["account_id", "tradingsymbol", "side", "quantity"]
    legs = orders.select(*key, F.col("created_at").alias("t"), F.lit(0).alias("kind"), "basket_id", "leg_no")
    ords = states.select(
        *key,
        F.col("ts").alias("t"),
        F.lit(1).alias("kind"),
        F.struct("order_id", "average_price", "status", "exchange_timestamp").alias("o"),
    )
    u = legs.unionByName(ords, allowMissingColumns=True)
    w = Window.partitionBy(*key).orderBy(F.desc("t"), F.desc("kind"), F.desc("o.order_id")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nxt = u.withColumn("next_order", F.last(F.when(F.col("kind") == 1, F.col("o")), ignorenulls=True).over(w))
    return nxt.filter(F.col("kind") == 0).select(
        "basket_id",
        "leg_no",
        "account_id",
        "tradingsymbol",
        "side",
        "quantity",
        F.col("next_order.order_id").alias("order_id"),
        F.col("next_order.average_price").alias("average_price"),
        F.col("next_order.status").alias("status"),
        F.col("next_order.exchange_timestamp").alias("exchange_time"),
    )
