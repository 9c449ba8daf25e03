"""Current quotes at the same time of many days, in one pass over the quote table."""

from __future__ import annotations

from datetime import time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thetadesk.functions.timecols import micros_of, time_of_day_micros
from thetadesk.operators.contracts import QUOTE_ORDER
from thetadesk.sources.market import with_best_prices

QUOTE_VALUES = ["last_price", "bid", "ask", "buy_quantity", "sell_quantity"]


def quotes_at(wanted: DataFrame, quote_snaps: DataFrame, at: time) -> DataFrame:
    """The current quote of each wanted (``instrument_token``, ``date``) at the time ``at`` of that
    day: the latest one up to then, whatever day it is from. Later quotes have no effect, and
    contracts without an earlier quote drop out.

    Each quote first counts for the day on whose ``at`` it is current for the first time, and only the last
    one of a token and day is kept, with map-side combine. What is left, one row per token and
    day, is carried forward to the wanted days.
    """
    late = time_of_day_micros(F.col("fetched_at")) > micros_of(at)
    day = F.date_add(F.to_date("fetched_at"), late.cast("int")).alias("date")
    wanted = wanted.select("instrument_token", "date").distinct()
    quotes = with_best_prices(quote_snaps.join(wanted.select("instrument_token").distinct(), "instrument_token", "left_semi"))
    daily = quotes.groupBy("instrument_token", day).agg(F.max_by(F.struct(*QUOTE_VALUES), F.struct(*QUOTE_ORDER)).alias("quote"))
    rows = daily.withColumn("asked", F.lit(False)).unionByName(wanted.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy("instrument_token").orderBy("date", "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = rows.withColumn("quote", F.last("quote", ignorenulls=True).over(so_far))
    return carried.filter("asked and quote is not null").select("instrument_token", "date", *[F.col(f"quote.{c}").alias(c) for c in QUOTE_VALUES])
