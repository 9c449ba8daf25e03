"""History jobs: scan, merge, chunk, serve and store bar history.

``store_history`` is the production form of a backfill: it serves pending requests
from fetched bars, merges them into the stored series (partitioned by interval and
month, replacing only touched partitions), records served requests in a manifest and
reports the head and tail gaps left per request. Every write is idempotent.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thetadesk.operators import history as hist
from thetadesk.params import CHUNKS, SESSION, ChunkParams, SessionHours
from thetadesk.sources import sinks
from thetadesk.sources.market import contract_master
from thetadesk.sources.market import load_bars as _load_bars
from thetadesk.sources.tables import Tables


def load_bars(
    spark: SparkSession,
    data_dir: str,
    interval: str = "day",
    from_date: date | None = None,
    to_date: date | None = None,
    tokens: list[int] | None = None,
    oi: bool = True,
) -> DataFrame:
    """Stored bars of one interval in a date range (open bounds by default), all tokens."""
    return _load_bars(Tables(spark, data_dir).bars, interval, from_date, to_date, tokens, oi)


def merge_bars(spark: SparkSession, data_dir: str, policy: str | None = None) -> DataFrame:
    """Fetched bars merged to one bar per (token, interval, timestamp)."""
    return hist.merge_bars(Tables(spark, data_dir).bars.select(*hist.MERGED_COLUMNS, "fetch_id"), policy).select(
        *hist.MERGED_COLUMNS
    )


def chunk_requests(spark: SparkSession, data_dir: str, mode: str = "disjoint", params: ChunkParams = CHUNKS) -> DataFrame:
    """History requests split into bounded date ranges."""
    return hist.chunk_requests(Tables(spark, data_dir).bar_requests, mode, params)


def pending_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """History requests that still need a load."""
    return hist.pending_backfill(Tables(spark, data_dir).bar_requests)


def coverage_gaps(spark: SparkSession, data_dir: str, hours: SessionHours = SESSION) -> DataFrame:
    """Missing head and tail of the stored series of every request."""
    t = Tables(spark, data_dir)
    return hist.coverage_gaps(t.bar_requests, t.bars, hours)


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bar load request served from fetched history as one de-duplicated series."""
    t = Tables(spark, data_dir)
    return hist.serve_requests(t.bar_requests, t.bars).select(*hist.MERGED_COLUMNS)


def normalize_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars in exchange wall time: dates for daily bars, start times for intraday bars."""
    return hist.normalize_bar_times(Tables(spark, data_dir).bars)


def normalize_fill_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fills with their execution time cut to whole seconds (the fills part of the time
    normalisation), one row per fill row."""
    fills = hist.normalize_fill_times(Tables(spark, data_dir).fills)
    return fills.select("trade_id", "account_id", "export_file", "row_no", F.col("order_execution_time").alias("executed_at"))


def bars_to_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows ``write_bars`` stores for the merged history: one close per bar."""
    return merge_bars(spark, data_dir).select("instrument_token", "interval", "bar_ts", "close")


def backfill_rounds(requests: DataFrame, bars: DataFrame, hours: SessionHours = SESSION) -> tuple[DataFrame, int]:
    """Repeat gap detection and serving until a round adds no bar.

    Starts from an empty store, where every valid day or 5-minute request is one gap over
    its whole span, so the first round serves the requests themselves. Each later round
    turns the current gaps into date-range requests, serves them from ``bars`` and adds the
    bars not stored yet (so the store never holds a timestamp twice and needs no re-merge).
    Returns the gaps no stored bar can close and the number of rounds that added bars. Each
    round's additions are checkpointed when the session has a checkpoint folder.
    """
    valid = hist.valid_requests(requests)
    key = ["instrument_token", "interval", "bar_ts"]
    store = None
    rounds = 0
    while True:
        if store is None:
            new = hist.serve_requests(valid.filter(F.col("interval").isin("day", "5minute")), bars)
        else:
            wanted = hist.gap_requests(hist.coverage_gaps(valid, store, hours), valid)
            new = hist.serve_requests(wanted, bars).join(store.select(*key), key, "left_anti")
        new = sinks.checkpointed(new)
        if new.isEmpty():
            break
        rounds += 1
        store = new if store is None else store.unionByName(new)
    if store is None:
        store = bars.select(*hist.MERGED_COLUMNS, "fetch_id").limit(0)
    return hist.coverage_gaps(valid, store, hours), rounds


def history_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps inside the stored price series."""
    return hist.history_holes(Tables(spark, data_dir).bars)


def backfill_until_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps that remain after backfilling every request until nothing more can be served."""
    t = Tables(spark, data_dir)
    gaps, _ = backfill_rounds(t.bar_requests, t.bars)
    return gaps


def with_month(bars: DataFrame) -> DataFrame:
    return bars.withColumn("month", F.date_format("bar_ts", "yyyy-MM"))


#: Order of the stored bars: a load of few tokens reads few files of a month.
STORE_ORDER = ["interval", "month", "instrument_token", "bar_ts"]


def write_bars(merged: DataFrame, root: str, instruments: DataFrame | None = None, files: int | None = None) -> None:
    """Write merged bars as Parquet under ``root/bars`` partitioned by interval and month and
    sorted by token inside, replacing only the partitions present in ``merged``; optionally export
    CSV under ``root/csv`` with one folder per tradingsymbol. Empty input writes nothing.
    ``files`` sets how many ranges the bars are cut into."""
    rows = sinks.checkpointed(with_month(merged), required=True)
    sinks.overwrite_partitions(sinks.clustered(rows, STORE_ORDER, files), f"{root}/bars", ["interval", "month"])
    if instruments is not None:
        symbols = contract_master(instruments).select("instrument_token", "tradingsymbol")
        csv = rows.join(symbols, "instrument_token", "left").withColumn(
            "tradingsymbol", F.coalesce("tradingsymbol", F.col("instrument_token").cast("string"))
        )
        sinks.overwrite_partitions(csv, f"{root}/csv", ["tradingsymbol", "interval", "month"], fmt="csv", header="true")


def store_history(requests: DataFrame, bars: DataFrame, root: str, hours: SessionHours = SESSION) -> DataFrame:
    """Serve pending requests into the store at ``root`` and return the remaining gaps.

    * open interest is stored if any request of the same range asks for it;
    * served bars are merged with the stored rows of the partitions they touch, cut from
      their lineage, and written with dynamic partition overwrite;
    * served requests are appended once to ``root/manifest``;
    * a rerun finds nothing pending and adds no rows.
    """
    spark = requests.sparkSession
    manifest = sinks.read_if_exists(spark, f"{root}/manifest")
    key = ["instrument_token", "interval", "from_date", "to_date"]
    pending = hist.pending_backfill(requests).join(requests.select("request_id", "force"), "request_id")
    wants_oi = requests.groupBy(*key).agg(F.max("oi").alias("oi"))
    pending = pending.drop("oi").join(wants_oi, key)
    if manifest is not None:
        seen = manifest.select(*key).distinct().withColumn("_seen", F.lit(True))
        pending = pending.join(seen, key, "left").filter(F.col("force") | F.col("_seen").isNull()).drop("_seen")
    served = with_month(hist.serve_requests(pending, bars))
    stored = sinks.read_if_exists(spark, f"{root}/bars")
    if stored is not None:
        served = sinks.checkpointed(served, required=True)
        # (interval, month) pairs: at most four intervals per calendar month, so the list is
        # small whatever the data size; as literals they prune the stored partitions.
        part = F.concat_ws("|", "interval", "month")
        touched = [r["p"] for r in served.select(part.alias("p")).distinct().collect()]
        old = stored.filter(part.isin(touched)).select(*served.columns)
        served = hist.merge_bars(old.unionByName(served).drop("month")).transform(with_month)
    served = sinks.checkpointed(served, required=True)
    sinks.overwrite_partitions(sinks.clustered(served, STORE_ORDER), f"{root}/bars", ["interval", "month"])
    sinks.append_new_keys(pending.select("request_id", *key), f"{root}/manifest", key)
    current = spark.read.parquet(f"{root}/bars")
    return hist.coverage_gaps(requests, current, hours)


def cash_symbol_history(spark: SparkSession, data_dir: str, from_date: date | None = None, to_date: date | None = None) -> DataFrame:
    """Token and 5-minute bars of every watch-listed cash or ETF symbol."""
    t = Tables(spark, data_dir)
    return hist.cash_symbol_history(t.watchlist, t.instruments, t.bars, from_date, to_date)


def write_cash_histories(histories: DataFrame, root: str) -> None:
    """Write the bars of ``cash_symbol_history`` as Parquet under ``root/parquet`` and CSV under
    ``root/csv``, one folder per symbol, in place of its earlier ones. Symbols without bars write nothing."""
    rows = sinks.checkpointed(histories.filter("bar_ts is not null"), required=True)
    for fmt, options in (("parquet", {}), ("csv", {"header": "true"})):
        sinks.overwrite_partitions(rows, f"{root}/{fmt}", ["symbol"], fmt=fmt, **options)
