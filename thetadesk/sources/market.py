"""Loaders for market tables: contract master, polled quotes, stored bars and ticks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thetadesk.functions.marks import best_ask, best_bid
from thetadesk.sources.tables import lit_date

MASTER_COLUMNS = [
    "instrument_token",
    "tradingsymbol",
    "name",
    "exchange",
    "segment",
    "instrument_type",
    "expiry",
    "strike",
    "lot_size",
]


def contract_master(instruments: DataFrame) -> DataFrame:
    """One row per instrument_token.

    Rows that share a token are copies, so any one of them stands for the contract;
    ``dropDuplicates`` on the key is an aggregation with map-side combine.
    """
    return instruments.dropDuplicates(["instrument_token"])


def load_instruments(instruments: DataFrame, exchange: str | None = None) -> DataFrame:
    """The contract master, whole or for one exchange (exact match), one row per token.

    ``strike`` is NULL unless the row is an option, ``expiry`` NULL for cash and index rows.
    The exchange filter is pushed into the Parquet scan.
    """
    rows = instruments if exchange is None else instruments.filter(F.col("exchange") == exchange)
    return (
        contract_master(rows)
        .withColumn("strike", F.when(F.col("instrument_type").isin("CE", "PE"), F.col("strike")))
        .withColumn("expiry", F.when(F.col("instrument_type").isin("FUT", "CE", "PE"), F.col("expiry")))
        .select(*MASTER_COLUMNS)
    )


QUOTE_COLUMNS = [
    "request_id",
    "fetched_at",
    "quote_key",
    "instrument_token",
    "last_price",
    "bid",
    "ask",
    "buy_quantity",
    "sell_quantity",
]


def with_best_prices(quotes: DataFrame) -> DataFrame:
    """Add bid and ask, the first level of each depth side (NULL for no depth or an empty side)."""
    return quotes.withColumn("bid", best_bid(F.col("depth"))).withColumn("ask", best_ask(F.col("depth")))


def load_quotes(quote_snaps: DataFrame) -> DataFrame:
    """One row per polled quote with best bid, best ask and last price.

    Exactly repeated response rows count once. For index tokens depth is NULL and only the
    last price is meaningful.
    """
    return with_best_prices(quote_snaps.distinct()).select(*QUOTE_COLUMNS)


BAR_COLUMNS = [
    "instrument_token",
    "interval",
    "bar_ts",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "oi",
    "fetch_id",
]


def bar_date_range(from_date: date | None, to_date: date | None):
    """Filter on bar_ts for dates in [from_date, to_date], written as a range on the raw
    column so that Parquet row-group statistics can skip data."""
    cond = F.lit(True)
    if from_date is not None:
        cond = cond & (F.col("bar_ts") >= lit_date(from_date).cast("timestamp_ntz"))
    if to_date is not None:
        cond = cond & (F.col("bar_ts") < F.date_add(lit_date(to_date), 1).cast("timestamp_ntz"))
    return cond


def load_bars(
    bars: DataFrame,
    interval: str,
    from_date: date | None = None,
    to_date: date | None = None,
    tokens: list[int] | DataFrame | None = None,
    oi: bool = False,
) -> DataFrame:
    """Stored bars of one interval whose date lies in [from_date, to_date].

    ``None`` bounds are open. ``tokens`` is a list, a one-column DataFrame of
    ``instrument_token`` (semi-joined), or None for all. ``oi`` is NULL unless asked for.
    """
    if from_date is not None and to_date is not None and from_date > to_date:
        return bars.select(*BAR_COLUMNS).limit(0)
    rows = bars.filter((F.col("interval") == interval) & bar_date_range(from_date, to_date))
    if isinstance(tokens, DataFrame):
        rows = rows.join(tokens.select("instrument_token").distinct(), "instrument_token", "left_semi")
    elif tokens is not None:
        rows = rows.filter(F.col("instrument_token").isin(list(tokens)))
    if not oi:
        rows = rows.withColumn("oi", F.lit(None).cast("bigint"))
    return rows.select(*BAR_COLUMNS)


BATCH_FILE_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]{2})-([0-9]{2})-([0-9]{2})-([0-9]{6})\.pickle$"


def arrival_time(batch_file):
    """Arrival wall time encoded in a batch file name ``YYYY-MM-DD-HH-MM-SS-ffffff.pickle``."""
    text = F.regexp_replace(batch_file, BATCH_FILE_PATTERN, "$1 $2:$3:$4.$5")
    return F.when(batch_file.rlike(BATCH_FILE_PATTERN), text.try_cast("timestamp_ntz"))


TICK_ARCHIVE_COLUMNS = [
    "batch_file",
    "arrival_ts",
    "feed_id",
    "instrument_token",
    "mode",
    "last_price",
    "volume_traded",
    "oi",
    "exchange_timestamp",
]


def load_tick_archive(ticks: DataFrame) -> DataFrame:
    """Archived tick rows with the arrival time taken from their batch file name.

    Rows repeated in the archive stay repeated; fields absent for a tick's mode stay NULL.
    """
    return ticks.withColumn("arrival_ts", arrival_time(F.col("batch_file"))).select(*TICK_ARCHIVE_COLUMNS)
