"""Quote marks and limit prices, as column expressions.

Three mark policies are kept because they disagree on one-sided books:

* ``mid``: (bid + ask) / 2;
* ``mid_or_last``: the mid, or the last price when the mid is 0 (used for screening);
* ``two_sided``: the mid when both total buy and sell quantities are positive,
  otherwise the last price (used for valuation).

Missing bid or ask count as 0. Limit prices use exact decimals so that truncation to one
decimal never lands a step low because of binary floating point.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,4)"


def best_bid(depth: Column) -> Column:
    """Price of the first level of the buy side; NULL for NULL depth or an empty side."""
    return F.get(depth.getField("buy"), 0).getField("price")


def best_ask(depth: Column) -> Column:
    return F.get(depth.getField("sell"), 0).getField("price")


def mid(bid: Column, ask: Column) -> Column:
    return (F.coalesce(bid, F.lit(0.0)) + F.coalesce(ask, F.lit(0.0))) * F.lit(0.5)


def mid_or_last(bid: Column, ask: Column, last_price: Column) -> Column:
    m = mid(bid, ask)
    return F.when(m == 0, last_price).otherwise(m)


def two_sided(bid: Column, ask: Column, last_price: Column, buy_quantity: Column, sell_quantity: Column) -> Column:
    return F.when((buy_quantity > 0) & (sell_quantity > 0), mid(bid, ask)).otherwise(last_price)


def quoted_spread(bid: Column, ask: Column) -> Column:
    """Absolute ask minus bid."""
    return F.coalesce(ask, F.lit(0.0)) - F.coalesce(bid, F.lit(0.0))


def _money(c: Column) -> Column:
    return c.cast(MONEY)


def new_buy_limit(bid: Column, ask: Column) -> Column:
    """Mid truncated to one decimal: floor(10 x (bid + ask) / 2) / 10."""
    return (F.floor((_money(bid) + _money(ask)) * F.lit(Decimal("5"))) / F.lit(Decimal("10"))).cast("double")


def repriced_buy_limit(
    bid: Column, ask: Column, bid_weight: Decimal = Decimal("0.7"), ask_weight: Decimal = Decimal("0.3")
) -> Column:
    """floor(10 x (0.7 x bid + 0.3 x ask)) / 10, in exact decimals."""
    weighted = _money(bid) * F.lit(bid_weight) + _money(ask) * F.lit(ask_weight)
    return (F.floor(weighted * F.lit(Decimal("10"))) / F.lit(Decimal("10"))).cast("double")


def sell_limit(ask: Column) -> Column:
    """Best ask, untruncated."""
    return ask
