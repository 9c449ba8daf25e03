"""Bar history: request chunking, pending requests, coverage gaps, serving and merging.

Requests become per-date rows (``explode(sequence(...))``) so that every lookup against
the bar table is an equi-join on (token, interval, date). A heavily requested token is
then spread over its dates instead of landing on one task, and no range join is needed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thetadesk.functions.timecols import at_time, micros_of, time_of_day_micros
from thetadesk.operators.contracts import watch_symbols
from thetadesk.params import CHUNKS, SESSION, ChunkParams, SessionHours
from thetadesk.sources.market import load_bars

BAR_VALUE_COLUMNS = ["open", "high", "low", "close", "volume", "oi"]
MERGED_COLUMNS = ["instrument_token", "interval", "bar_ts", *BAR_VALUE_COLUMNS]


def _map_literal(pairs) -> Column:
    return F.create_map(*[x for k, v in pairs for x in (F.lit(k), F.lit(v))])


def valid_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(F.col("from_date") <= F.col("to_date"))


def merge_bars(bars: DataFrame, policy: str | None = None, finer_keys: tuple[str, ...] = ()) -> DataFrame:
    """One bar per (token, interval, bar_ts) from overlapping fetches.

    ``policy`` ``last`` keeps the repeat with the highest fetch_id, ``first`` the lowest;
    by default daily bars keep the last and intraday bars the first; ``all`` keeps every
    repeat (a plain union of the chunks). Extra columns (such as fetch_id) travel with the
    kept row. Merging merged output again changes nothing.

    ``finer_keys`` names columns determined by bar_ts (such as its date) to group by as
    well: the groups stay the same, and input already partitioned on (token, interval,
    <those columns>) needs no new shuffle.
    """
    if policy == "all":
        return bars
    keys = ["instrument_token", "interval", *finer_keys, "bar_ts"]
    others = [c for c in bars.columns if c not in keys]
    row = F.struct(*others)
    last = F.max_by(row, F.col("fetch_id"))
    first = F.min_by(row, F.col("fetch_id"))
    if policy == "last":
        pick = last
    elif policy == "first":
        pick = first
    elif policy is None:
        pick = F.when(F.col("interval") == "day", last).otherwise(first)
    else:
        raise ValueError(f"unknown merge policy {policy!r}")
    merged = bars.groupBy(*keys).agg(pick.alias("_r"))
    return merged.select(*keys, *[F.col("_r").getField(c).alias(c) for c in others])


def chunk_requests(requests: DataFrame, mode: str = "disjoint", params: ChunkParams = CHUNKS) -> DataFrame:
    """Split valid requests into bounded date ranges that cover them exactly.

    ``disjoint``: chunk i is [s, min(s + N, to)] and the next starts a day later, with N by
    interval. ``shared``: starts every ``shared_days`` days, each chunk ending on the next
    start (or ``to``), so neighbouring chunks share a boundary day.
    """
    r = valid_requests(requests)
    span = F.datediff("to_date", "from_date")
    if mode == "disjoint":
        n = F.element_at(_map_literal(params.disjoint_days), F.col("interval"))
        r = r.withColumn("_n", n).filter(F.col("_n").isNotNull())
        step = F.col("_n") + 1
        k = F.floor(span / step).cast("int")
        chunks = r.select("request_id", "to_date", "from_date", "_n", step.alias("_step"), F.posexplode(F.sequence(F.lit(0), k)).alias("_i", "_x"))
        start = F.date_add("from_date", (F.col("_i") * F.col("_step")).cast("int"))
        end = F.least(F.date_add(start, F.col("_n").cast("int")), F.col("to_date"))
    elif mode == "shared":
        step = F.lit(params.shared_days)
        k = F.greatest(F.ceil(span / step) - 1, F.lit(0)).cast("int")
        chunks = r.select("request_id", "to_date", "from_date", F.posexplode(F.sequence(F.lit(0), k)).alias("_i", "_x"))
        start = F.date_add("from_date", (F.col("_i") * step).cast("int"))
        end = F.least(F.date_add(start, params.shared_days), F.col("to_date"))
    else:
        raise ValueError(f"unknown chunk mode {mode!r}")
    return chunks.select(
        "request_id", (F.col("_i") + 1).cast("int").alias("chunk_no"), start.alias("chunk_from"), end.alias("chunk_to")
    )


def pending_backfill(requests: DataFrame) -> DataFrame:
    """Requests not already served under the same (token, interval, from, to), unless forced.

    The first request of each key (by requested_at, then request_id) is found with a
    ``min_by`` aggregation and joined back, which combines hot keys on the map side.
    """
    key = ["instrument_token", "interval", "from_date", "to_date"]
    first = requests.groupBy(*key).agg(
        F.min_by("request_id", F.struct("requested_at", "request_id")).alias("_first")
    )
    j = requests.join(first, key)
    return j.filter(F.col("force") | (F.col("request_id") == F.col("_first"))).select(
        "request_id", "instrument_token", "interval", "from_date", "to_date", "oi"
    )


def request_dates(requests: DataFrame) -> DataFrame:
    """One row per (request, date) of each valid request's range."""
    return valid_requests(requests).select(
        "*", F.explode(F.sequence(F.col("from_date"), F.col("to_date"))).alias("bar_date")
    )


def serve_requests(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Bars covered by at least one request, merged to one per timestamp, with oi kept
    only when a covering request asked for it.

    Overlapping requests are collapsed to one row per (token, interval, date) before the
    join, so repeated requests act once.
    """
    wanted = request_dates(requests).groupBy("instrument_token", "interval", "bar_date").agg(
        F.max(F.col("oi").cast("int")).alias("_want_oi")
    )
    b = bars.withColumn("bar_date", F.to_date("bar_ts"))
    served = b.join(wanted, ["instrument_token", "interval", "bar_date"])
    merged = merge_bars(served.select(*MERGED_COLUMNS, "bar_date", "fetch_id", "_want_oi"), finer_keys=("bar_date",))
    return merged.withColumn("oi", F.when(F.col("_want_oi") == 1, F.col("oi"))).drop("_want_oi", "bar_date")


def expected_span(hours: SessionHours = SESSION) -> tuple[Column, Column, Column]:
    """Expected first bar, last bar and bar length (micros) of day and 5-minute requests."""
    is_day = F.col("interval") == "day"
    first = F.when(is_day, F.col("from_date").cast("timestamp_ntz")).otherwise(at_time(F.col("from_date"), hours.market_open))
    last = F.when(is_day, F.col("to_date").cast("timestamp_ntz")).otherwise(at_time(F.col("to_date"), hours.last_5minute_bar))
    step = F.when(is_day, F.lit(86_400_000_000)).otherwise(F.lit(300_000_000)).cast("bigint")
    return first, last, step


def coverage_gaps(requests: DataFrame, stored: DataFrame, hours: SessionHours = SESSION) -> DataFrame:
    """Per valid day or 5-minute request: the missing head and tail of the stored series
    (``part`` head or tail), or one ``all`` gap when nothing is stored in its span.

    Stored bars are first summarised per (token, interval, date) with map-side combine; the
    exploded request dates join those summaries on equality.
    """
    reqs = requests.filter(F.col("interval").isin("day", "5minute"))
    b = stored.select("instrument_token", "interval", "bar_ts")
    tod = time_of_day_micros(F.col("bar_ts"))
    in_session = (F.col("interval") == "day") | tod.between(micros_of(hours.market_open), micros_of(hours.last_5minute_bar))
    days = (
        b.filter(in_session)
        .groupBy("instrument_token", "interval", F.to_date("bar_ts").alias("bar_date"))
        .agg(F.min("bar_ts").alias("d_first"), F.max("bar_ts").alias("d_last"))
    )
    dates = request_dates(reqs).select("request_id", "instrument_token", "interval", "bar_date")
    cover = dates.join(days, ["instrument_token", "interval", "bar_date"]).groupBy("request_id").agg(
        F.min("d_first").alias("first"), F.max("d_last").alias("last")
    )
    exp_first, exp_last, step = expected_span(hours)
    r = valid_requests(reqs).join(cover, "request_id", "left").select(
        "request_id", exp_first.alias("ef"), exp_last.alias("el"), step.alias("step"), "first", "last"
    )
    minus = F.timestamp_add("MICROSECOND", -F.col("step"), F.col("first"))
    plus = F.timestamp_add("MICROSECOND", F.col("step"), F.col("last"))
    gaps = F.array(
        F.when(F.col("first").isNull(), F.struct(F.lit("all").alias("part"), F.col("ef").alias("gap_from"), F.col("el").alias("gap_to"))),
        F.when(F.col("first") > F.col("ef"), F.struct(F.lit("head").alias("part"), F.col("ef").alias("gap_from"), minus.alias("gap_to"))),
        F.when(F.col("last") < F.col("el"), F.struct(F.lit("tail").alias("part"), plus.alias("gap_from"), F.col("el").alias("gap_to"))),
    )
    return r.select("request_id", F.explode(F.array_compact(gaps)).alias("g")).select(
        "request_id", "g.part", "g.gap_from", "g.gap_to"
    )


def gap_requests(gaps: DataFrame, requests: DataFrame) -> DataFrame:
    """Turn gaps back into date-range requests of the same token, interval and oi flag."""
    r = requests.select("request_id", "instrument_token", "interval", "oi", "force", "requested_at")
    return gaps.join(r, "request_id").select(
        "request_id",
        "instrument_token",
        "interval",
        F.to_date("gap_from").alias("from_date"),
        F.to_date("gap_to").alias("to_date"),
        "oi",
        "force",
        "requested_at",
    )


def normalize_bar_times(bars: DataFrame) -> DataFrame:
    """Daily bars as dates (NULL bar_time); intraday bars keep their start as bar_time."""
    is_day = F.col("interval") == "day"
    return bars.select(
        "instrument_token",
        "interval",
        "fetch_id",
        F.when(is_day, F.to_date("bar_ts")).alias("bar_date"),
        F.when(~is_day, F.col("bar_ts")).alias("bar_time"),
    )


def normalize_fill_times(fills: DataFrame) -> DataFrame:
    """Fill execution times cut to whole seconds."""
    return fills.withColumn(
        "order_execution_time", F.date_trunc("second", F.col("order_execution_time")).cast("timestamp_ntz")
    )


def history_holes(bars: DataFrame) -> DataFrame:
    """Gaps inside each stored series: the longest runs of expected times without a bar.

    Expected are the times at which any series of the interval has a bar. The calendar of an
    interval grows with the days traded, not with the instruments, so it is numbered with one
    window; a hole is then a step of more than one between neighbouring bars of a series.
    """
    series = bars.select("instrument_token", "interval", "bar_ts").distinct()
    times = bars.select("interval", "bar_ts").distinct()
    calendar = times.withColumn("k", F.row_number().over(Window.partitionBy("interval").orderBy("bar_ts")))
    w = Window.partitionBy("interval").orderBy("k")
    calendar = calendar.select("interval", "bar_ts", "k", F.lag("bar_ts").over(w).alias("before"), F.lead("bar_ts").over(w).alias("after"))
    own = Window.partitionBy("instrument_token", "interval").orderBy("k")
    steps = series.join(calendar, ["interval", "bar_ts"]).select("*", F.lag("k").over(own).alias("last_k"), F.lag("after").over(own).alias("hole_from"))
    return steps.filter(F.col("k") - F.col("last_k") > 1).select(
        "instrument_token", "interval", "hole_from", F.col("before").alias("hole_to"), (F.col("k") - F.col("last_k") - 1).cast("bigint").alias("missing")
    )


CASH_HISTORY_COLUMNS = ["symbol", "instrument_token", "bar_ts", "open", "high", "low", "close", "volume"]


def cash_symbol_history(watchlist: DataFrame, instruments: DataFrame, bars: DataFrame, from_date: date | None = None, to_date: date | None = None) -> DataFrame:
    """The stored 5-minute bars of every watch-listed symbol between two dates, both included.

    A symbol's token is that of the only NSE contract of exactly that name. A symbol without a token
    or without bars has one row with NULL bar columns. Of repeated fetches of a bar the first counts.
    """
    names = instruments.filter(F.col("exchange") == "NSE").groupBy(F.col("tradingsymbol").alias("symbol"))
    tokens = names.agg(F.min("instrument_token").alias("instrument_token"), F.max("instrument_token").alias("_most")).filter("instrument_token = _most").drop("_most")
    symbols = watch_symbols(watchlist).withColumnRenamed("tradingsymbol", "symbol").join(tokens, "symbol", "left")
    values = CASH_HISTORY_COLUMNS[3:]
    stored = load_bars(bars, "5minute", from_date, to_date, symbols.select("instrument_token"))
    series = stored.groupBy("instrument_token", "bar_ts").agg(F.min_by(F.struct(*values), "fetch_id").alias("bar"))
    return symbols.join(series, "instrument_token", "left").select("symbol", "instrument_token", "bar_ts", *[f"bar.{c}" for c in values])
