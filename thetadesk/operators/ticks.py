"""Tick operators: session filter, enrichment, batch statistics, OHLC bars, stale-feed
alerts and the tick archive.

Ticks are the largest table and one index token carries a large share of them, so every
tick operator is either a narrow transformation, a join to a small
side, or an aggregation with map-side combine. None needs a window over a
token's or feed's full history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thetadesk.functions.timecols import MICROS_PER_SECOND, micros_of, midnight, time_of_day_micros
from thetadesk.operators.contracts import subscription_universe
from thetadesk.params import INDEX, MONITOR, SESSION, IndexNames, MonitorParams, SessionHours
from thetadesk.sources.market import contract_master

def in_session(ts: Column, hours: SessionHours = SESSION) -> Column:
    """Time of day within the capture window, both bounds included."""
    return time_of_day_micros(ts).between(micros_of(hours.capture_open), micros_of(hours.capture_close))


def session_ticks(ticks: DataFrame, hours: SessionHours = SESSION) -> DataFrame:
    """Ticks that arrived from 09:15:00 to 15:45:00 inclusive, on any date; repeats kept."""
    return ticks.filter(in_session(F.col("received_at"), hours))


def enrich_ticks(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Left-join ticks to contract attributes on token. Names present on both sides take
    the suffixes ``_ticks`` and ``_instruments``; master copies count once."""
    master = contract_master(instruments)
    clash = (set(ticks.columns) & set(master.columns)) - {"instrument_token"}
    t = ticks.select(*[F.col(c).alias(f"{c}_ticks" if c in clash else c) for c in ticks.columns])
    m = master.select(*[F.col(c).alias(f"{c}_instruments" if c in clash else c) for c in master.columns])
    return t.join(m, "instrument_token", "left")


def tick_batch_stats(ticks: DataFrame) -> DataFrame:
    """Per received batch file: rows (repeats included), distinct tokens, arrival time."""
    return ticks.groupBy("batch_file").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("instrument_token").alias("symbols"),
    )


def tick_coverage(ticks: DataFrame, instruments: DataFrame, watchlist: DataFrame, hours: SessionHours = SESSION, slot_seconds: int = 300) -> DataFrame:
    """One row per trading day and subscribed token, also without ticks: its number of different
    arrival times, the first and last of them, and the longest stretch of the session without one
    (the earliest of equal ones).

    Arrivals are first reduced to slots of the day, so no sort holds a busy token's whole day. The
    watch list bounds the universe: its tokens are listed once, filter the scan, and are repeated
    for each day.
    """
    begin, end = micros_of(hours.capture_open), micros_of(hours.capture_close)
    inside = session_ticks(ticks, hours)
    universe = [r[0] for r in subscription_universe(instruments, watchlist).select("instrument_token").collect()]
    day = F.to_date("received_at").alias("date")
    at = inside.filter(F.col("instrument_token").isin(universe)).select("instrument_token", day, time_of_day_micros(F.col("received_at")).alias("at")).distinct()
    key = ["date", "instrument_token"]
    silence = lambda since, until: F.struct((until - since).alias("length"), (-since).alias("since"))
    in_slot = Window.partitionBy(*key, "slot").orderBy("at")
    each = at.withColumn("slot", F.floor(F.col("at") / (slot_seconds * MICROS_PER_SECOND))).withColumn("before", F.lag("at").over(in_slot))
    slots = each.groupBy(*key, "slot").agg(F.count("at").alias("n"), F.min("at").alias("first"), F.max("at").alias("last"), F.max(F.when(F.col("before").isNotNull(), silence(F.col("before"), F.col("at")))).alias("within"))
    since = F.coalesce(F.lag("last").over(Window.partitionBy(*key).orderBy("slot")), F.lit(begin).cast("bigint"))
    found = slots.withColumn("between", silence(since, F.col("first"))).groupBy(*key).agg(
        F.sum("n").alias("arrivals"), F.min("first").alias("first"), F.max("last").alias("last"), F.max("within").alias("within"), F.max("between").alias("between")
    )
    tokens = F.array(*map(F.lit, universe)).cast("array<bigint>")
    grid = inside.select(day).distinct().select("date", F.explode(tokens).alias("instrument_token")).join(found, key, "left")
    close = F.lit(end).cast("bigint")
    longest = F.greatest("within", "between", silence(F.coalesce("last", F.lit(begin).cast("bigint")), close))
    clock = lambda micros: F.timestamp_add("MICROSECOND", micros, F.col("date").cast("timestamp_ntz"))
    return grid.withColumn("longest", longest).select(
        *key,
        F.coalesce("arrivals", F.lit(0)).alias("arrivals"),
        clock(F.col("first")).alias("first_at"),
        clock(F.col("last")).alias("last_at"),
        clock(-F.col("longest.since")).alias("silence_from"),
        F.floor(F.col("longest.length") / MICROS_PER_SECOND).alias("silence_seconds"),
    )


BAR_INTERVALS = {"minute": 1, "5minute": 5, "60minute": 60}


def _price_order(ts_us: Column, latest: bool) -> Column:
    """Ordering for open (earliest) or close (latest): time, then the smaller batch file,
    then the higher price, as a struct usable with ``min_by``."""
    t = -ts_us if latest else ts_us
    return F.struct(t.alias("t"), F.col("batch_file").alias("b"), (-F.col("last_price")).alias("p"))


def bar_start_of(ts: Column, interval: str, hours: SessionHours = SESSION) -> Column:
    """Start of the ``interval`` bar holding wall time ``ts``: minutes and 5-minute bars
    align with the clock, hourly bars step from the market open (09:15, 10:15, ...),
    daily bars start at midnight."""
    if interval == "day":
        return midnight(ts)
    step = BAR_INTERVALS[interval] * 60 * MICROS_PER_SECOND
    anchor = micros_of(hours.market_open)
    off = time_of_day_micros(ts) - F.lit(anchor)
    return F.timestamp_add("MICROSECOND", F.lit(anchor) + F.floor(off / F.lit(step)) * F.lit(step), midnight(ts))


def row_digest(rows: DataFrame) -> Column:
    """A digest of all columns that only equal rows share: other than a hash over the columns,
    it depends on which of them are NULL."""
    return F.unhex(F.md5(F.to_json(F.struct(*sorted(rows.columns)))))


def ticks_to_bars(ticks: DataFrame, intervals=("minute", "5minute", "60minute", "day"), hours: SessionHours = SESSION) -> DataFrame:
    """OHLC bars of the requested intervals, keyed by (token, interval, bar_start), from
    de-duplicated ticks whose exchange time lies within 09:15:00-15:30:00.

    Ticks become minute bars that carry the order keys of their open and close; longer bars
    are rolled up from those, so the ticks are aggregated once. Exact repeats are told by a digest
    of the row as JSON, which names each field that has a value: only the columns that bars need are shuffled. A hot token is
    spread over its many minutes, never held by one task.
    """
    return bars_of(bar_ticks(ticks, hours), intervals, hours)


def bar_ticks(ticks: DataFrame, hours: SessionHours = SESSION) -> DataFrame:
    """What bars need of the ticks in market hours: four columns and a digest of the whole row."""
    ts = F.col("exchange_timestamp")
    inside = ticks.filter(ts.isNotNull() & time_of_day_micros(ts).between(micros_of(hours.market_open), micros_of(hours.market_close)))
    return inside.select("instrument_token", "batch_file", "last_price", "exchange_timestamp", row_digest(ticks).alias("_same"))


def bars_of(reduced: DataFrame, intervals, hours: SessionHours = SESSION) -> DataFrame:
    """Bars of ``bar_ticks`` rows, each tick once."""
    ts, kept = F.col("exchange_timestamp"), reduced.dropDuplicates()
    us = F.timestamp_diff("MICROSECOND", midnight(ts), ts)
    minutes = kept.groupBy("instrument_token", bar_start_of(ts, "minute", hours).alias("minute")).agg(
        F.min(_price_order(us, False)).alias("open"),
        F.min(_price_order(us, True)).alias("close"),
        F.max("last_price").alias("high"),
        F.min("last_price").alias("low"),
        F.count(F.lit(1)).alias("ticks"),
    )
    start = F.array(*[F.struct(F.lit(iv).alias("interval"), bar_start_of(F.col("minute"), iv, hours).alias("bar_start")) for iv in intervals])
    bars = minutes.select("*", F.explode(start).alias("k")).groupBy("instrument_token", F.col("k.interval").alias("interval"), F.col("k.bar_start").alias("bar_start"))
    return bars.agg(
        (-F.min("open")["p"]).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        (-F.min("close")["p"]).alias("close"),
        F.sum("ticks").alias("ticks"),
    )


ALERT_TYPE = "array<struct<at:bigint,seen:bigint>>"


def silent_gaps(ticks: DataFrame, params: MonitorParams = MONITOR) -> DataFrame:
    """Per (feed, trading date): the gaps between arrivals that may hold an alert.

    Arrivals are summarised per slot of ``silence_seconds`` (min and max arrival, with
    map-side combine). Two arrivals in one slot are closer than the silence threshold, so
    only the step from a slot's last arrival to the next non-empty slot's first arrival,
    or from the day's last arrival to the end of observation, can alert. A day has at
    most 86,400 / silence slots, which bounds every later per-day step.
    """
    silence = params.silence_seconds * MICROS_PER_SECOND
    tod = time_of_day_micros(F.col("received_at"))
    slots = ticks.select(
        "feed_id", F.to_date("received_at").alias("day"), tod.alias("us"), F.floor(tod / F.lit(silence)).alias("slot")
    ).groupBy("feed_id", "day", "slot").agg(F.min("us").alias("first_us"), F.max("us").alias("last_us"))
    w = Window.partitionBy("feed_id", "day").orderBy("slot")
    steps = slots.withColumn("next_us", F.lead("first_us").over(w))
    return steps.filter(F.col("next_us").isNull() | ((F.col("next_us") - F.col("last_us")) >= F.lit(silence))).select(
        "feed_id", "day", F.col("last_us").alias("start_us"), F.col("next_us").alias("end_us")
    )


def stale_feed_alerts(ticks: DataFrame, params: MonitorParams = MONITOR) -> DataFrame:
    """Alerts for feeds silent at least ``silence_seconds``, at most one per
    ``cooldown_seconds``, evaluated continuously from each feed's first arrival of the day
    until the end of observation (15:45:00 inclusive).

    Within a gap starting at arrival a, alerts fall at max(a + silence, previous alert +
    cool-down) and then every cool-down, while before the next arrival. The cool-down
    carries from gap to gap, so the gaps of a day are folded in time order with the SQL
    ``aggregate`` function over the day's bounded gap list.
    """
    silence = params.silence_seconds * MICROS_PER_SECOND
    cool = params.cooldown_seconds * MICROS_PER_SECOND
    end_obs = micros_of(params.observe_until)
    gaps = silent_gaps(ticks, params)
    per_day = gaps.groupBy("feed_id", "day").agg(
        F.array_sort(F.collect_list(F.struct("start_us", "end_us"))).alias("gaps")
    )
    init = F.struct(F.lit(None).cast("bigint").alias("last"), F.array().cast(ALERT_TYPE).alias("alerts"))

    def step(acc: Column, g: Column) -> Column:
        first = F.greatest(g["start_us"] + F.lit(silence), acc["last"] + F.lit(cool))
        hi = F.when(g["end_us"].isNull(), F.lit(end_obs)).otherwise(F.least(g["end_us"] - F.lit(1), F.lit(end_obs)))
        n = F.when(first <= hi, F.floor((hi - first) / F.lit(cool)) + 1).otherwise(F.lit(0)).cast("int")
        times = F.slice(
            F.transform(
                F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
                lambda i: F.struct((first + i.cast("bigint") * F.lit(cool)).alias("at"), g["start_us"].alias("seen")),
            ),
            1,
            n,
        )
        last = F.when(n > 0, first + (n - 1).cast("bigint") * F.lit(cool)).otherwise(acc["last"])
        return F.struct(last.alias("last"), F.concat(acc["alerts"], times).alias("alerts"))

    folded = per_day.select("feed_id", "day", F.aggregate("gaps", init, step)["alerts"].alias("alerts"))
    base = F.col("day").cast("timestamp_ntz")
    return folded.select("feed_id", "day", F.explode("alerts").alias("a")).select(
        "feed_id",
        F.timestamp_add("MICROSECOND", F.col("a.at"), base).alias("alert_at"),
        F.timestamp_add("MICROSECOND", F.col("a.seen"), base).alias("last_seen"),
    )


ARCHIVE_COLUMNS = [
    "batch_file",
    "received_at",
    "feed_id",
    "instrument_token",
    "last_price",
    "exchange_timestamp",
    "tradingsymbol",
    "name",
    "instrument_type",
    "segment",
    "exchange",
    "date",
]


def universe_attributes(instruments: DataFrame, watchlist: DataFrame, names: IndexNames = INDEX) -> DataFrame:
    """Tokens of the subscribed universe with the contract attributes archived with ticks."""
    uni = subscription_universe(instruments, watchlist, names, require_eq=False).select("instrument_token")
    attrs = contract_master(instruments).select("instrument_token", "name", "instrument_type", "segment", "exchange", "tradingsymbol")
    return attrs.join(uni, "instrument_token", "left_semi")


def tick_archive(ticks: DataFrame, instruments: DataFrame, watchlist: DataFrame, hours: SessionHours = SESSION) -> DataFrame:
    """In-session ticks of the subscribed universe, enriched with contract attributes and
    dated by arrival. Rows repeated in the input stay repeated.

    The universe is bounded by the watch list, whose size is fixed, plus the index rows, so it
    is broadcast into the join with the tick table.
    """
    uni = universe_attributes(instruments, watchlist)
    t = session_ticks(ticks, hours).select("batch_file", "received_at", "feed_id", "instrument_token", "last_price", "exchange_timestamp")
    return t.join(F.broadcast(uni), "instrument_token").withColumn("date", F.to_date("received_at")).select(*ARCHIVE_COLUMNS)
