"""Contract lookups: underlyings, option contracts, current quotes, futures and universes.

All lookups are equi-joins against the de-duplicated contract master (a dimension
table) or aggregations with map-side combine; none enumerates pairs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thetadesk.functions import marks
from thetadesk.params import INDEX, IndexNames
from thetadesk.sources.accounts import strip_ws
from thetadesk.sources.market import contract_master, with_best_prices
from thetadesk.sources.tables import lit_ts


def _map_literal(pairs) -> Column:
    return F.create_map(*[x for k, v in pairs for x in (F.lit(k), F.lit(v))])


def index_symbol_of(underlying: Column, names: IndexNames = INDEX) -> Column:
    """Tradingsymbol of the index row for an index underlying (NIFTY -> NIFTY 50)."""
    return F.element_at(_map_literal(names.index_rows), underlying)


def resolve_underlyings(instruments: DataFrame, names: IndexNames = INDEX) -> DataFrame:
    """Per underlying name of NFO rows, the token of its NSE cash or index row.

    A name matches NSE rows whose tradingsymbol equals it. Only when nothing matches are its
    aliases tried. The token is the single matching token; none or several give NULL.
    Master copies collapse in the distinct names and the distinct-token count, so the
    master needs no separate de-duplication here.
    """
    master = instruments
    wanted = master.filter(F.col("exchange") == "NFO").select(F.col("name").alias("underlying")).distinct()
    alias_map = F.create_map(
        *[x for k, v in names.aliases for x in (F.lit(k), F.array(*[F.lit(a) for a in v]))]
    )
    candidates = wanted.select(
        "underlying",
        F.explode(
            F.concat(
                F.array(F.struct(F.col("underlying").alias("symbol"), F.lit(0).alias("priority"))),
                F.transform(
                    F.coalesce(F.element_at(alias_map, F.col("underlying")), F.array().cast("array<string>")),
                    lambda a: F.struct(a.alias("symbol"), F.lit(1).alias("priority")),
                ),
            )
        ).alias("c"),
    ).select("underlying", F.col("c.symbol").alias("symbol"), F.col("c.priority").alias("priority"))
    nse = master.filter(F.col("exchange") == "NSE").select(
        F.col("tradingsymbol").alias("symbol"), "instrument_token"
    )
    hits = (
        candidates.join(nse, "symbol")
        .groupBy("underlying", "priority")
        .agg(F.countDistinct("instrument_token").alias("n"), F.min("instrument_token").alias("token"))
    )
    best = hits.groupBy("underlying").agg(F.min_by(F.struct("n", "token"), F.col("priority")).alias("b"))
    return wanted.join(best, "underlying", "left").select(
        "underlying", F.when(F.col("b.n") == 1, F.col("b.token")).alias("token")
    )


def option_contracts(instruments: DataFrame) -> DataFrame:
    """One row per (name, expiry, strike, type) of CE/PE master rows; the smallest token wins.

    Master copies (rows sharing a token) collapse in the same aggregation, so the master
    needs no separate de-duplication shuffle here.
    """
    opts = instruments.filter(F.col("instrument_type").isin("CE", "PE"))
    return opts.groupBy(
        F.col("name").alias("underlying"),
        "expiry",
        "strike",
        F.col("instrument_type").alias("opt_type"),
    ).agg(F.min_by(F.struct("instrument_token", "lot_size", "tradingsymbol"), F.col("instrument_token")).alias("m"))


def resolve_contracts(descriptions: DataFrame, instruments: DataFrame) -> DataFrame:
    """Left-join (underlying, expiry, strike, opt_type) descriptions to their token and lot size.

    ``strike`` may be integer or double; it is compared as double. Unmatched descriptions
    keep NULL token and lot_size.
    """
    contracts = option_contracts(instruments)
    d = descriptions.withColumn("strike", F.col("strike").cast("double"))
    return d.join(contracts, ["underlying", "expiry", "strike", "opt_type"], "left").select(
        *d.columns,
        F.col("m.instrument_token").alias("token"),
        F.col("m.lot_size").alias("lot_size"),
        F.col("m.tradingsymbol").alias("tradingsymbol"),
    )


#: Decides which of a token's quotes is current: the last in this order.
QUOTE_ORDER = ["fetched_at", "request_id", "last_price", "quote_key", "buy_quantity", "sell_quantity", "bid", "ask"]


def latest_quotes(quote_snaps: DataFrame, as_of: datetime, tokens: DataFrame | None = None) -> DataFrame:
    """Per token, the current quote: latest fetched_at at or before ``as_of``, ties to the
    higher request_id, then the higher last_price. One poll can list a token more than once
    (under its symbol key and its token key) with different books, so the remaining ties
    go to the higher quote_key (the symbol key), then the larger buy and sell quantities,
    bid and ask, which makes the pick deterministic. Adds bid and ask.

    The time filter is pushed into the scan; an optional token set is semi-joined before the
    aggregation so only wanted quotes are shuffled; ``max_by`` aggregates with map-side
    combine, so a heavily polled token does not load one task.
    """
    q = quote_snaps.filter(F.col("fetched_at") <= lit_ts(as_of))
    if tokens is not None:
        q = q.join(tokens.select("instrument_token").distinct(), "instrument_token", "left_semi")
    q = with_best_prices(q).drop("depth")
    others = [c for c in q.columns if c != "instrument_token"]
    latest = q.groupBy("instrument_token").agg(
        F.max_by(F.struct(*others), F.struct(*QUOTE_ORDER)).alias("q")
    )
    return latest.select("instrument_token", *[F.col("q").getField(c).alias(c) for c in others])


def quoted_chain(instruments: DataFrame, quote_snaps: DataFrame, as_of: datetime) -> DataFrame:
    """Master rows joined to their current quote; unquoted contracts drop out."""
    master = contract_master(instruments).select("instrument_token", "tradingsymbol")
    return latest_quotes(quote_snaps, as_of).join(master, "instrument_token").select(
        "instrument_token", "tradingsymbol", "fetched_at", "last_price", "bid", "ask", "buy_quantity", "sell_quantity"
    )


def index_rows(instruments: DataFrame, names: IndexNames = INDEX) -> DataFrame:
    """Tokens of the index rows (NIFTY 50, NIFTY BANK) with the underlying each prices."""
    by_symbol = _map_literal([(s, u) for u, s in names.index_rows])
    return (
        instruments.filter(F.col("tradingsymbol").isin(names.index_symbols))
        .select("instrument_token", F.element_at(by_symbol, F.col("tradingsymbol")).alias("underlying"))
        .distinct()
    )


def spots_from_quotes(index_tokens: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per index underlying, spot = last price of its index row's current quote."""
    spots = quotes.select("instrument_token", F.col("last_price").alias("spot"))
    per_name = index_tokens.join(spots, "instrument_token").filter(F.col("spot").isNotNull())
    return per_name.groupBy("underlying").agg(F.max_by("spot", "instrument_token").alias("spot"))


def index_spots(instruments: DataFrame, quote_snaps: DataFrame, as_of: datetime, names: IndexNames = INDEX) -> DataFrame:
    """Per index underlying, spot = last price of its index row's current quote."""
    wanted = index_rows(instruments, names)
    return spots_from_quotes(wanted, latest_quotes(quote_snaps, as_of, wanted))


def front_future_contracts(instruments: DataFrame, as_of: datetime) -> DataFrame:
    """Per underlying, the unexpired future with the earliest expiry, from the master only.

    Two distinct tokens sharing that expiry give no row.
    """
    futs = contract_master(instruments).filter(
        (F.col("instrument_type") == "FUT") & (F.col("expiry") >= F.to_date(lit_ts(as_of)))
    )
    per_expiry = futs.groupBy("name", "expiry").agg(
        F.count(F.lit(1)).alias("n"), F.min("instrument_token").alias("instrument_token")
    )
    return (
        per_expiry.groupBy("name")
        .agg(F.min_by(F.struct("n", "instrument_token", "expiry"), F.col("expiry")).alias("f"))
        .filter(F.col("f.n") == 1)
        .select(
            F.col("name").alias("underlying"),
            F.col("f.instrument_token").alias("instrument_token"),
            F.col("f.expiry").alias("expiry"),
        )
    )


def front_futures(instruments: DataFrame, quote_snaps: DataFrame, as_of: datetime) -> DataFrame:
    """Per underlying, the unexpired future with the earliest expiry and its mid_or_last mark;
    no quote gives a NULL mark."""
    front = front_future_contracts(instruments, as_of)
    quotes = latest_quotes(quote_snaps, as_of, front)
    return front.join(quotes, "instrument_token", "left").select(
        "underlying",
        "instrument_token",
        "expiry",
        marks.mid_or_last(F.col("bid"), F.col("ask"), F.col("last_price")).alias("mark"),
    )


def options_by_expiry(
    instruments: DataFrame, as_of_date, min_days: int, max_days: int, underlying: str | None = None
) -> DataFrame:
    """Calls and puts (of one underlying, or all) with calendar days to expiry in [min, max]."""
    opts = contract_master(instruments).filter(F.col("instrument_type").isin("CE", "PE"))
    if underlying is not None:
        opts = opts.filter(F.col("name") == underlying)
    days = F.datediff(F.col("expiry"), F.lit(str(as_of_date)).cast("date"))
    return opts.withColumn("days", days).filter(F.col("days").between(min_days, max_days)).select(
        "instrument_token",
        "tradingsymbol",
        F.col("name").alias("underlying"),
        "expiry",
        "strike",
        "instrument_type",
        "lot_size",
        F.col("days").cast("int").alias("days"),
    )


def strike_band(instruments: DataFrame, quote_snaps: DataFrame, as_of: datetime, width=None) -> DataFrame:
    """Index options whose strike is within +-10% of spot, bounds included, in exact decimals."""
    from decimal import Decimal

    w = width or Decimal("0.1")
    spots = index_spots(instruments, quote_snaps, as_of)
    opts = contract_master(instruments).filter(F.col("instrument_type").isin("CE", "PE"))
    spot_d = F.col("spot").cast("decimal(18,4)")
    strike_d = F.col("strike").cast("decimal(18,4)")
    return (
        opts.join(spots, opts["name"] == spots["underlying"])
        .filter(strike_d.between(spot_d * F.lit(Decimal(1) - w), spot_d * F.lit(Decimal(1) + w)))
        .select("instrument_token", "underlying", "strike", "spot")
    )


def futures_underlyings(instruments: DataFrame) -> DataFrame:
    """Distinct names of NFO rows whose tradingsymbol ends in FUT."""
    return (
        instruments.filter((F.col("exchange") == "NFO") & F.col("tradingsymbol").endswith("FUT"))
        .select(F.col("name").alias("underlying"))
        .distinct()
    )


def watch_symbols(watchlist: DataFrame) -> DataFrame:
    """Distinct watch-listed symbols, trimmed of white space and upper-cased; empty lines dropped."""
    sym = F.upper(strip_ws(F.col("symbol")))
    return watchlist.select(sym.alias("tradingsymbol")).filter(F.col("tradingsymbol") != "").distinct()


def subscription_universe(
    instruments: DataFrame, watchlist: DataFrame, names: IndexNames = INDEX, require_eq: bool = True
) -> DataFrame:
    """Index rows (NIFTY 50, NIFTY BANK) and watch-listed NSE equities, one row per token,
    with ``kind`` index or equity.

    The universe is bounded by the watch list plus the index rows, so it is broadcast into
    the tick joins.
    """
    master = contract_master(instruments)
    indices = master.filter(F.col("tradingsymbol").isin(names.index_symbols)).withColumn("kind", F.lit("index"))
    eq = master.filter(F.col("segment") == "NSE")
    if require_eq:
        eq = eq.filter(F.col("instrument_type") == "EQ")
    equities = eq.join(watch_symbols(watchlist), "tradingsymbol", "left_semi").withColumn("kind", F.lit("equity"))
    both = indices.unionByName(equities)
    return both.groupBy("instrument_token").agg(
        F.min_by(F.struct("tradingsymbol", "kind"), F.col("kind") != "index").alias("u")
    ).select("instrument_token", F.col("u.tradingsymbol").alias("tradingsymbol"), F.col("u.kind").alias("kind"))


def classify_universe(instruments: DataFrame, watchlist: DataFrame, names: IndexNames = INDEX) -> DataFrame:
    """Tag every contract: index, watch_equity, index_derivative, derivative or other."""
    master = contract_master(instruments)
    watch = watch_symbols(watchlist).withColumn("watched", F.lit(True))
    m = master.join(watch, "tradingsymbol", "left")
    cls = (
        F.when(F.col("tradingsymbol").isin(names.index_symbols), F.lit("index"))
        .when(
            (F.col("segment") == "NSE") & (F.col("instrument_type") == "EQ") & F.coalesce(F.col("watched"), F.lit(False)),
            F.lit("watch_equity"),
        )
        .when((F.col("exchange") == "NFO") & F.col("name").isin(names.index_underlyings), F.lit("index_derivative"))
        .when(F.col("exchange") == "NFO", F.lit("derivative"))
        .otherwise(F.lit("other"))
    )
    return m.select("instrument_token", "tradingsymbol", cls.alias("class"))
