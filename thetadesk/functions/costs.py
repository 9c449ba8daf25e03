"""Round-trip trading charges of a bought and a sold option leg.

With q the absolute quantity and turnover = q x (buy + sell):

* brokerage: a flat fee per order, two orders;
* securities transaction tax on the sell premium;
* exchange transaction charge on turnover;
* GST on brokerage plus exchange charge;
* regulator fee on turnover;
* stamp duty on the buy premium.

Computed in double precision with the rates as parameters: the leg prices are daily
means, which no fixed decimal scale represents exactly, and long decimal chains would
lose scale in Spark's decimal arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from thetadesk.params import COSTS, CostRates


def cost_items(buy: Column, sell: Column, qty: Column, rates: CostRates = COSTS) -> dict[str, Column]:
    """Columns brokerage, stt, exchange, gst, sebi, stamp and total, as doubles."""
    b = buy.cast("double")
    s = sell.cast("double")
    q = F.abs(qty).cast("double")
    turnover = q * (b + s)
    brokerage = F.lit(float(rates.brokerage_per_order * rates.orders_per_round_trip))
    stt = F.lit(float(rates.securities_tax_on_sell)) * s * q
    exchange = F.lit(float(rates.exchange_on_turnover)) * turnover
    gst = F.lit(float(rates.gst_on_brokerage_and_exchange)) * (brokerage + exchange)
    sebi = F.lit(float(rates.regulator_on_turnover)) * turnover
    stamp = F.lit(float(rates.stamp_on_buy)) * b * q
    total = brokerage + stt + exchange + gst + sebi + stamp
    return {"brokerage": brokerage, "stt": stt, "exchange": exchange, "gst": gst, "sebi": sebi, "stamp": stamp, "total": total}
