"""What option baskets would have cost as market orders, from the order book of their time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thetadesk.operators.contracts import QUOTE_ORDER
from thetadesk.sources.market import with_best_prices

COST_COLUMNS = ["basket_id", "leg_no", "instrument_token", "side", "quantity", "filled", "avg_price", "cash", "quoted_at"]
MOMENT = ["instrument_token", "at"]


def books_at(moments: DataFrame, quote_snaps: DataFrame) -> DataFrame:
    """The ``book`` (depth and ``fetched_at``) that is current for each wanted token and time ``at``;
    NULL where no quote is that old.

    Quotes are ordered within each token and day. What an earlier day left comes from one row per
    token and day, so no sort holds a contract's whole history.
    """
    wanted = moments.select(*MOMENT).distinct()
    quotes = with_best_prices(quote_snaps.join(wanted.select("instrument_token").distinct(), "instrument_token", "left_semi"))
    book = F.max_by(F.struct("fetched_at", "depth"), F.struct(*QUOTE_ORDER)).alias("book")
    polled = quotes.groupBy("instrument_token", F.col("fetched_at").alias("at")).agg(book).withColumn("asked", F.lit(False))
    rows = polled.unionByName(wanted.withColumn("asked", F.lit(True)), allowMissingColumns=True).withColumn("day", F.to_date("at"))
    that_day = Window.partitionBy("instrument_token", "day").orderBy("at", "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("instrument_token").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    closing = rows.groupBy("instrument_token", "day").agg(F.max_by("book", F.when(F.col("book").isNotNull(), F.col("at"))).alias("left"))
    carried = closing.select("instrument_token", "day", F.last("left", ignorenulls=True).over(earlier).alias("carried"))
    found = rows.withColumn("book", F.last("book", ignorenulls=True).over(that_day)).filter("asked").join(carried, ["instrument_token", "day"])
    return found.select(*MOMENT, F.coalesce("book", "carried").alias("book"))


def take_levels(levels: Column, quantity: Column) -> Column:
    """Struct of the quantity ``filled`` and its total ``value`` when an order takes ``levels`` one after another."""
    none = F.struct(F.lit(0).cast("bigint").alias("filled"), F.lit(0.0).alias("value"))

    def take(so_far: Column, level: Column) -> Column:
        more = F.least(level["quantity"], quantity - so_far["filled"])
        return F.struct((so_far["filled"] + more).alias("filled"), (so_far["value"] + more * level["price"]).alias("value"))

    return F.aggregate(F.coalesce(levels, F.array().cast("array<struct<price: double, quantity: bigint>>")), none, take)


def basket_cost_estimate(orders: DataFrame, quote_snaps: DataFrame) -> DataFrame:
    """Each basket leg with the quantity that the book at the basket's creation would have filled,
    its average price and the cash that moves (negative for a purchase).

    Buys take the offers from the cheapest up, sells the bids from the dearest down. Levels without a positive price
    and quantity are skipped, and every leg meets the full book. Later quotes have no effect.
    """
    legs = orders.withColumn("at", F.col("created_at"))
    found = legs.join(books_at(legs, quote_snaps), MOMENT, "left")
    good = lambda side: F.transform(F.filter(F.col(f"book.depth.{side}"), lambda v: (v["price"] > 0) & (v["quantity"] > 0)), lambda v: F.struct(v["price"].alias("price"), v["quantity"].cast("bigint").alias("quantity")))
    levels = F.when(F.col("side") == "BUY", F.sort_array(good("sell"))).otherwise(F.sort_array(good("buy"), asc=False))
    taken = found.withColumn("levels", levels).withColumn("t", take_levels(F.col("levels"), F.col("quantity").cast("bigint")))
    value = F.col("t.value")
    return taken.select(
        "basket_id", "leg_no", "instrument_token", "side", "quantity",
        F.col("t.filled").alias("filled"),
        F.when(F.col("t.filled") > 0, value / F.col("t.filled")).alias("avg_price"),
        F.when(F.col("t.filled") == 0, F.lit(0.0)).when(F.col("side") == "BUY", -value).otherwise(value).alias("cash"),
        F.col("book.fetched_at").alias("quoted_at"),
    )
