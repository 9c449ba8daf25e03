"""Screening and account-gate jobs: option chains, candidates, proposed order pairs,
margin, risk admission and the daily entry gate.

``as_of`` defaults to the latest quote poll in the data; the trading day of the gate
is the date of ``as_of``.
"""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thetadesk.functions import marks
from thetadesk.operators import contracts as contract_ops
from thetadesk.operators import expiry_risk
from thetadesk.operators import ledger as ledger_ops
from thetadesk.operators import orders as order_ops
from thetadesk.operators import risk as risk_ops
from thetadesk.operators import screening as screen_ops
from thetadesk.operators.backtest import backtest
from thetadesk.params import RISK, SCREEN, RiskParams, ScreenParams
from thetadesk.plans.ledger import resolve_as_of
from thetadesk.sources import sinks
from thetadesk.sources.ledger import load_spread_grid, sheet_accounts
from thetadesk.sources.market import load_quotes as _load_quotes
from thetadesk.sources.market import with_best_prices
from thetadesk.functions.timecols import is_weekend
from thetadesk.sources.tables import Tables, lit_date, lit_ts, union_all


def quoted_chain(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Every contract with its current quote at ``as_of``."""
    t = Tables(spark, data_dir)
    return contract_ops.quoted_chain(t.instruments, t.quote_snaps, resolve_as_of(t, as_of))


def mark_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loaded quote with its marks under the three policies and ask - bid."""
    q = _load_quotes(Tables(spark, data_dir).quote_snaps)
    b, a, last = F.col("bid"), F.col("ask"), F.col("last_price")
    return q.select(
        "request_id",
        "quote_key",
        "instrument_token",
        marks.mid(b, a).alias("mid"),
        marks.mid_or_last(b, a, last).alias("mid_or_last"),
        marks.two_sided(b, a, last, F.col("buy_quantity"), F.col("sell_quantity")).alias("two_sided"),
        marks.quoted_spread(b, a).alias("spread"),
    )


def chain_mark_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per option contract and poll minute, the last two-sided mark and ask - bid.

    One aggregation keyed by (token, minute) with the ordering as a struct: hot contracts
    are combined on the map side. Exactly repeated quote rows cannot change which row is
    last, so the quotes are not de-duplicated first (which would shuffle the whole table).
    """
    t = Tables(spark, data_dir)
    opts = t.instruments.filter(F.col("instrument_type").isin("CE", "PE")).select("instrument_token").distinct()
    q = with_best_prices(t.quote_snaps).join(opts, "instrument_token", "left_semi")
    b, a, last = F.col("bid"), F.col("ask"), F.col("last_price")
    m = q.select(
        "instrument_token",
        "request_id",
        "fetched_at",
        F.date_trunc("minute", "fetched_at").alias("minute"),
        marks.two_sided(b, a, last, F.col("buy_quantity"), F.col("sell_quantity")).alias("mark"),
        marks.quoted_spread(b, a).alias("spread"),
    )
    out = m.groupBy("instrument_token", "minute").agg(
        F.max_by(F.struct("mark", "spread"), F.struct("fetched_at", "request_id", "mark", "spread")).alias("r")
    )
    return out.select("instrument_token", F.col("minute").cast("timestamp_ntz").alias("minute"), "r.mark", "r.spread")


def front_future(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Each underlying's nearest unexpired future and its mark."""
    t = Tables(spark, data_dir)
    return contract_ops.front_futures(t.instruments, t.quote_snaps, resolve_as_of(t, as_of))


def options_by_expiry(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    underlying: str | None = None,
    params: ScreenParams = SCREEN,
) -> DataFrame:
    """Calls and puts with calendar days to expiry in [min_days, max_days] (all underlyings
    unless one is named)."""
    t = Tables(spark, data_dir)
    a = resolve_as_of(t, as_of)
    return contract_ops.options_by_expiry(t.instruments, a.date(), params.min_days, params.max_days, underlying).select(
        "instrument_token", "tradingsymbol", "expiry", "strike", "instrument_type", "lot_size", "days"
    )


def strike_band(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Index options within +-10% of the index level."""
    t = Tables(spark, data_dir)
    return contract_ops.strike_band(t.instruments, t.quote_snaps, resolve_as_of(t, as_of))


def premium_bands(spark: SparkSession, data_dir: str, as_of: datetime | None = None, params: ScreenParams = SCREEN) -> DataFrame:
    """Buy and sell premium bands per index underlying."""
    t = Tables(spark, data_dir)
    spots = contract_ops.index_spots(t.instruments, t.quote_snaps, resolve_as_of(t, as_of))
    return screen_ops.premium_bands(spots, params.bands)


def _screened(t: Tables, as_of: datetime, params: ScreenParams) -> DataFrame:
    return screen_ops.screen_by_premium(t.instruments, t.quote_snaps, as_of, None, params)


def _candidates(t: Tables, as_of: datetime, params: ScreenParams) -> DataFrame:
    """Tightest candidates, materialised in the checkpoint folder: the pair pick reads
    them several times (buy count, buy list, sell lists), and they are a few rows per
    underlying, while recomputing them would rescan the quote table each time."""
    return sinks.checkpointed(screen_ops.tightest_candidates(_screened(t, as_of, params), params))


def screen_by_premium(spark: SparkSession, data_dir: str, as_of: datetime | None = None, params: ScreenParams = SCREEN) -> DataFrame:
    """Near-dated calls tagged as buy or sell candidates by their premium."""
    t = Tables(spark, data_dir)
    return _screened(t, resolve_as_of(t, as_of), params).select(
        "instrument_token", "expiry", "strike", "mark", "spread", "is_buy", "is_sell"
    )


def tightest_candidates(spark: SparkSession, data_dir: str, as_of: datetime | None = None, params: ScreenParams = SCREEN) -> DataFrame:
    """The tightest buy candidates and every positive-spread sell candidate."""
    t = Tables(spark, data_dir)
    c = screen_ops.tightest_candidates(_screened(t, resolve_as_of(t, as_of), params), params)
    return c.select("instrument_token", "side", "spread", "rank")


def pick_spread_pairs(spark: SparkSession, data_dir: str, as_of: datetime | None = None, params: ScreenParams = SCREEN) -> DataFrame:
    """One sized buy-sell call pair per account whose margin passes at ``as_of``."""
    t = Tables(spark, data_dir)
    a = resolve_as_of(t, as_of)
    cands = _candidates(t, a, params)
    accounts = risk_ops.margin_gate(t.account_snapshots, a).filter("passed")
    return screen_ops.pick_spread_pairs(cands, accounts, params)


def spread_order_screen(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    params: ScreenParams = SCREEN,
    risk: RiskParams = RISK,
) -> DataFrame:
    """Proposed priced order pairs for accounts that pass margin and have risk room.

    The pair is picked as in ``pick_spread_pairs``; the buy limit is the truncated mid and
    the sell limit the best ask. The entry probability of the account is attached.
    """
    t = Tables(spark, data_dir)
    a = resolve_as_of(t, as_of)
    margin = risk_ops.margin_gate(t.account_snapshots, a, risk).filter("passed").select("account_id")
    admit = risk_ops.risk_admission(_account_risk(t, a, margin), risk).filter(F.col("p") > 0)
    cands = _candidates(t, a, params)
    pairs = screen_ops.pick_spread_pairs(cands, admit.select("account_id"), params)
    return pairs.join(admit.select("account_id", F.col("p").alias("entry_p")), "account_id")


def price_working_orders(spark: SparkSession, data_dir: str, as_of: datetime | None = None, params: ScreenParams = SCREEN) -> DataFrame:
    """Limit prices, from the current book, of the orders that were open at ``as_of``."""
    t = Tables(spark, data_dir)
    a = resolve_as_of(t, as_of)
    events = union_all([t.order_events, t.resting_orders]).filter(F.col("order_timestamp") <= lit_ts(a))
    working = order_ops.latest_order_state(events).filter(F.col("status") == "OPEN")
    chain = contract_ops.quoted_chain(t.instruments.filter(F.col("exchange") == "NFO"), t.quote_snaps, a)
    return screen_ops.price_working_orders(working, chain, params)


def screen_backtest(spark: SparkSession, data_dir: str, at: time = time(15), params: ScreenParams = SCREEN) -> DataFrame:
    """What every spread that the screen would have allowed on past days earned by expiry."""
    t = Tables(spark, data_dir)
    return backtest(t.instruments, t.quote_snaps, t.bars, at, params)


# ---------------------------------------------------------------- accounts


def margin_gate(spark: SparkSession, data_dir: str, as_of: datetime | None = None, params: RiskParams = RISK) -> DataFrame:
    """Accounts whose latest live balance by ``as_of`` reaches the floor."""
    t = Tables(spark, data_dir)
    return risk_ops.margin_gate(t.account_snapshots, resolve_as_of(t, as_of), params)


def risk_admission(spark: SparkSession, data_dir: str, as_of: datetime | None = None, params: RiskParams = RISK) -> DataFrame:
    """Per account of the spreads sheet, the probability of entering on one attempt."""
    t = Tables(spark, data_dir)
    risk = ledger_ops.open_risk(load_spread_grid(t.ledger_rows), resolve_as_of(t, as_of), sheet_accounts(t.ledger_rows))
    return risk_ops.risk_admission(risk, params)


def entry_schedule(spark: SparkSession, data_dir: str, as_of: datetime | None = None, params: RiskParams = RISK, attempts: int = 4, seed: str = "entries") -> DataFrame:
    """Times and decisions of each account's entry attempts on the day of ``as_of`` (default:
    09:15 on the day of the latest ledger export)."""
    rows = Tables(spark, data_dir).ledger_rows
    if as_of is None:
        last = rows.agg(F.max("exported_at")).first()[0]
        if last is None:
            as_of = datetime(1970, 1, 1, 15)
        else:
            as_of = datetime.combine(last.date(), time(9, 15))
    risk = ledger_ops.open_risk(load_spread_grid(rows), as_of, sheet_accounts(rows))
    return risk_ops.entry_schedule(rows, risk_ops.risk_admission(risk, params), as_of, attempts, seed)


def expiry_worst_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """The worst result that each snapshot's option positions can have at expiry."""
    return expiry_risk.expiry_worst_case(Tables(spark, data_dir).account_snapshots)


def net_broker_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker-reported P&L per account snapshot."""
    return risk_ops.net_broker_pnl(Tables(spark, data_dir).account_snapshots)


def traded_today(spark: SparkSession, data_dir: str, day: date | None = None, as_of: datetime | None = None) -> DataFrame:
    """Whether each account already entered a spread on ``day`` (default: the date of as_of)."""
    t = Tables(spark, data_dir)
    a = resolve_as_of(t, as_of)
    return risk_ops.traded_today(t.order_pairs, day or a.date(), a)


def _all_accounts(t: Tables, with_pairs: bool = True) -> DataFrame:
    parts = [t.account_snapshots.select("account_id"), t.ledger_rows.select("account_id")]
    if with_pairs:
        parts.append(t.order_pairs.select("account_id"))
    return union_all(parts).distinct()


def account_gate(t: Tables, as_of: datetime, day: date, risk: RiskParams = RISK) -> DataFrame:
    """Per account in any of the snapshot, ledger and pair tables: live balance and margin
    check, traded flag, open risk of its spreads sheet (NULL without one), entry
    probability and the resulting permission. Each input is aggregated once per account,
    then joined on the account key.

    An account without a spreads sheet counts as having no open risk for the probability.
    """
    accounts = _all_accounts(t)
    margin = risk_ops.margin_gate(t.account_snapshots, as_of, risk).select(
        "account_id", "live_balance", F.col("passed").alias("margin_ok")
    )
    traded = risk_ops.traded_today(t.order_pairs, day, as_of)
    orisk = ledger_ops.open_risk(load_spread_grid(t.ledger_rows), as_of, sheet_accounts(t.ledger_rows))
    g = accounts.join(margin, "account_id", "left").join(traded, "account_id", "left").join(orisk, "account_id", "left")

    def zero(c: str, ty: str):
        return F.coalesce(F.col(c), F.lit(0)).cast(ty)

    admit = risk_ops.admission(zero("total_max_loss", "bigint"), zero("avg_max_loss", "bigint"), zero("min_days", "int"), risk)
    g = g.select(
        "account_id",
        "live_balance",
        "total_max_loss",
        "min_days",
        F.coalesce("margin_ok", F.lit(False)).alias("margin_ok"),
        F.coalesce("traded", is_weekend(lit_date(day))).alias("traded"),
        admit["p"].alias("risk_p"),
    )
    return g.withColumn("allowed", F.col("margin_ok") & ~F.col("traded") & F.coalesce(F.col("risk_p") > 0, F.lit(False)))


def entry_gate(t: Tables, as_of: datetime, day: date, risk: RiskParams = RISK) -> DataFrame:
    return account_gate(t, as_of, day, risk).select("account_id", "margin_ok", "traded", "risk_p", "allowed")


def _account_risk(t: Tables, as_of: datetime, accounts: DataFrame) -> DataFrame:
    """open_risk for the given accounts; an account without a spreads sheet has no open risk."""
    risk = ledger_ops.open_risk(load_spread_grid(t.ledger_rows), as_of)
    return accounts.join(risk, "account_id", "left").select(
        "account_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast(ty).alias(c) for c, ty in (("total_max_loss", "bigint"), ("avg_max_loss", "bigint"), ("min_days", "int"))],
    )


def daily_entry_gate(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, risk: RiskParams = RISK
) -> DataFrame:
    """Per account: may the bot attempt a new spread entry on the day of ``as_of``."""
    t = Tables(spark, data_dir)
    a = resolve_as_of(t, as_of)
    return entry_gate(t, a, a.date(), risk)


def account_risk_report(spark: SparkSession, data_dir: str, as_of: datetime | None = None, risk: RiskParams = RISK) -> DataFrame:
    """One line per account: open risk, live balance, latest broker P&L and entry permission."""
    t = Tables(spark, data_dir)
    a = resolve_as_of(t, as_of)
    pnl = (
        risk_ops.net_broker_pnl(t.account_snapshots.filter(F.col("fetched_at") <= lit_ts(a)))
        .groupBy("account_id")
        .agg(F.max_by("pnl", F.struct("fetched_at", "snapshot_id")).alias("broker_pnl"))
    )
    gate = account_gate(t, a, a.date(), risk)
    return gate.join(pnl, "account_id", "left").select(
        "account_id", "total_max_loss", "min_days", "live_balance", "broker_pnl", "allowed"
    )
