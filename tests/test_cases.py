"""Hand-computed cases over small rows built in the tests (made-up accounts, symbols and
prices), including odd rows: nulls, repeats, malformed symbols and impossible dates."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from thetadesk.functions import marks
from thetadesk.functions.costs import cost_items
from thetadesk.functions.labels import build_label, parse_label, spread_label
from thetadesk.operators import fills as fill_ops
from thetadesk.operators import ticks as tick_ops


def test_labels_round_trip_and_spread_label(spark):
    df = spark.createDataFrame(
        [("NIFTY", dt.date(2023, 2, 23), 17800, "CE"), ("M&M", dt.date(2024, 3, 7), 1500, "PE")],
        "underlying string, expiry date, strike int, opt_type string",
    )
    lab = df.select(build_label(F.col("underlying"), F.col("expiry"), F.col("strike"), F.col("opt_type")).alias("label"))
    assert sorted(r["label"] for r in lab.collect()) == ["M&M 07 MAR 2024 1500PE", "NIFTY 23 FEB 2023 17800CE"]
    back = lab.select(parse_label(F.col("label")).alias("p")).select("p.*").collect()
    assert {(r["underlying"], r["expiry"], int(r["strike"]), r["opt_type"]) for r in back} == {
        ("NIFTY", dt.date(2023, 2, 23), 17800, "CE"),
        ("M&M", dt.date(2024, 3, 7), 1500, "PE"),
    }
    lower = spark.createDataFrame([("NIFTY 23 feb 2023 17800CE",)], "label string")
    p = lower.select(parse_label(F.col("label")).alias("p")).select("p.*").first()
    assert p["expiry"] == dt.date(2023, 2, 23)
    s = spark.range(1).select(spread_label(F.lit("A"), F.lit("B")).alias("s")).first()["s"]
    assert s == "A - B"


def test_trade_costs_worked_example(spark):
    df = spark.createDataFrame([(Decimal("100"), Decimal("120"), -50)], "buy decimal(18,4), sell decimal(18,4), q int")
    items = cost_items(F.col("buy"), F.col("sell"), F.col("q"))
    total = df.select(items["total"].alias("t")).first()["t"]
    assert round(float(total), 4) == 57.2404


def test_order_limits_worked_example(spark):
    df = spark.createDataFrame([(100.05, 100.90)], "bid double, ask double")
    r = df.select(
        marks.new_buy_limit(F.col("bid"), F.col("ask")).alias("new"),
        marks.repriced_buy_limit(F.col("bid"), F.col("ask"), Decimal("0.7"), Decimal("0.3")).alias("re"),
        marks.sell_limit(F.col("ask")).alias("sell"),
    ).first()
    assert (float(r["new"]), float(r["re"]), float(r["sell"])) == (100.4, 100.3, 100.9)


def test_mark_policies_on_one_sided_books(spark):
    rows = [(100.0, 102.0, 101.5, 10, 10), (None, 102.0, 99.0, 0, 10), (None, None, 98.0, 0, 0)]
    df = spark.createDataFrame(rows, "bid double, ask double, last double, bq long, sq long")
    out = df.select(
        marks.mid(F.col("bid"), F.col("ask")).alias("mid"),
        marks.mid_or_last(F.col("bid"), F.col("ask"), F.col("last")).alias("mol"),
        marks.two_sided(F.col("bid"), F.col("ask"), F.col("last"), F.col("bq"), F.col("sq")).alias("two"),
    ).collect()
    assert float(out[0]["two"]) == 101.0
    assert float(out[1]["two"]) == 99.0
    assert float(out[2]["two"]) == 98.0


def _fills(spark, rows):
    schema = (
        "trade_id long, account_id long, export_file string, row_no int, symbol string, trade_date date, exchange string, "
        "segment string, trade_type string, quantity double, price double, order_id string, order_execution_time timestamp_ntz, expiry date"
    )
    return spark.createDataFrame(rows, schema)


def test_ratio_spread_matching_and_day_classes(spark):
    d1, d2, e = dt.date(2024, 1, 3), dt.date(2024, 1, 4), dt.date(2024, 1, 25)
    t = dt.datetime(2024, 1, 3, 11, 0, 0)
    rows = [
        # day 1, account 1: one ratio spread (300 long at 600, 150 short at 220), bought in two fills
        (1, 1, "a.csv", 1, "NIFTY24JAN21600CE", d1, "NFO", "FO", "buy", 200.0, 590.0, "240103001", t, e),
        (2, 1, "a.csv", 2, "NIFTY24JAN21600CE", d1, "NFO", "FO", "buy", 100.0, 610.0, "240103002", t, e),
        (3, 1, "a.csv", 3, "NIFTY24JAN21950CE", d1, "NFO", "FO", "sell", 150.0, 220.0, "240103003", t, e),
        # the same trade exported again in an overlapping file counts once
        (3, 1, "b.csv", 9, "NIFTY24JAN21950CE", d1, "NFO", "FO", "sell", 150.0, 220.0, "240103003", t, e),
        # a future and a cash trade on the same day
        (4, 1, "a.csv", 4, "NIFTY24JANFUT", d1, "NFO", "FO", "buy", 50.0, 21700.0, "240103004", None, e),
        (5, 1, "a.csv", 5, "INFY", d1, "NSE", "EQ", "buy", 10.0, 1500.0, "240103005", t, None),
        # day 2, account 1: two short legs match the same long leg -> ambiguous
        (6, 1, "a.csv", 6, "NIFTY24JAN21600CE", d2, "NFO", "FO", "buy", 100.0, 500.0, "240104001", t, e),
        (7, 1, "a.csv", 7, "NIFTY24JAN22000CE", d2, "NFO", "FO", "sell", 50.0, 100.0, "240104002", t, e),
        (8, 1, "a.csv", 8, "NIFTY24JAN22100CE", d2, "NFO", "FO", "sell", 50.0, 90.0, "240104003", t, e),
        # day 1, account 2: short priced above the long -> no spread
        (9, 2, "c.csv", 1, "NIFTY24JAN21600CE", d1, "NFO", "FO", "buy", 100.0, 100.0, "240103009", t, e),
        (10, 2, "c.csv", 2, "NIFTY24JAN21950CE", d1, "NFO", "FO", "sell", 50.0, 120.0, "240103010", t, e),
    ]
    fills = _fills(spark, rows)
    matches = fill_ops.match_ratio_spreads(fill_ops.decoded_net_fills(fills))
    got = {(r["account_id"], r["trade_date"], r["long_symbol"], r["short_symbol"], r["long_qty"], r["short_qty"]) for r in matches.collect()}
    assert got == {
        (1, d1, "NIFTY24JAN21600CE", "NIFTY24JAN21950CE", 300, -150),
        (1, d2, "NIFTY24JAN21600CE", "NIFTY24JAN22000CE", 100, -50),
        (1, d2, "NIFTY24JAN21600CE", "NIFTY24JAN22100CE", 100, -50),
    }
    classes = {(r["account_id"], r["trade_date"]): (r["matches"], r["status"]) for r in fill_ops.classify_spread_days(fills, matches).collect()}
    assert classes == {(1, d1): (1, "booked"), (1, d2): (2, "ambiguous"), (2, d1): (0, "none")}
    net = {r["symbol"]: r for r in fill_ops.net_daily_fills(fills).filter(F.col("trade_date") == d1).filter("account_id = 1").collect()}
    assert net["NIFTY24JAN21600CE"]["qty"] == 300 and net["NIFTY24JAN21600CE"]["price"] == 600.0
    assert net["NIFTY24JAN21950CE"]["qty"] == -150 and net["NIFTY24JAN21950CE"]["side"] == "sell"
    rejects = fill_ops.symbol_rejects(fills).collect()
    assert {(r["symbol"], r["reason"]) for r in rejects} == {("NIFTY24JANFUT", "not_option"), ("INFY", "not_option")}


def test_stale_feed_worked_example(spark):
    # arrivals at 0, 400 and 2,000 s before the end of observation (15:45:00)
    end = dt.datetime(2024, 1, 3, 15, 45, 0)
    start = end - dt.timedelta(seconds=2000)
    arrivals = [start, start + dt.timedelta(seconds=400), end, end]
    ticks = spark.createDataFrame([(7, a) for a in arrivals], "feed_id long, received_at timestamp_ntz")
    alerts = tick_ops.stale_feed_alerts(ticks).orderBy("alert_at").collect()
    assert [(r["alert_at"] - start).total_seconds() for r in alerts] == [300, 900, 1500]
    assert [(r["last_seen"] - start).total_seconds() for r in alerts] == [0, 400, 400]


def test_stale_feed_alert_at_end_of_observation_and_per_day(spark):
    # last arrival at 15:40:00 -> alert exactly at 15:45:00; a second day starts fresh
    rows = [(1, dt.datetime(2024, 1, 3, 15, 40, 0)), (1, dt.datetime(2024, 1, 4, 15, 44, 0))]
    ticks = spark.createDataFrame(rows, "feed_id long, received_at timestamp_ntz")
    alerts = tick_ops.stale_feed_alerts(ticks).collect()
    assert [r["alert_at"] for r in alerts] == [dt.datetime(2024, 1, 3, 15, 45, 0)]


def test_session_filter_bounds(spark):
    rows = [
        (dt.datetime(2024, 1, 3, 9, 14, 59, 999999),),
        (dt.datetime(2024, 1, 3, 9, 15, 0),),
        (dt.datetime(2024, 1, 3, 15, 45, 0),),
        (dt.datetime(2024, 1, 3, 15, 45, 0, 1),),
        (dt.datetime(2024, 1, 6, 12, 0, 0),),  # a Saturday is kept: no weekday test
    ]
    df = spark.createDataFrame(rows, "received_at timestamp_ntz")
    kept = [r["received_at"] for r in tick_ops.session_ticks(df).collect()]
    assert sorted(kept) == [dt.datetime(2024, 1, 3, 9, 15), dt.datetime(2024, 1, 3, 15, 45), dt.datetime(2024, 1, 6, 12, 0)]


def test_bars_from_ticks_ties_and_repeats(spark):
    t0 = dt.datetime(2024, 1, 3, 9, 15, 10)
    schema = "batch_file string, instrument_token long, last_price double, exchange_timestamp timestamp_ntz"
    rows = [
        ("b1", 1, 100.0, t0),
        ("b1", 1, 100.0, t0),  # exact repeat counts once
        ("b2", 1, 101.0, t0),  # same time, later batch: not the open
        ("b1", 1, 99.0, t0 + dt.timedelta(seconds=30)),
        ("b1", 1, 98.0, t0 + dt.timedelta(minutes=5)),  # next 5-minute bar
        ("b1", 1, 500.0, dt.datetime(2024, 1, 3, 15, 30, 0, 1)),  # after the close: dropped
        ("b1", 1, 1.0, None),
    ]
    bars = tick_ops.ticks_to_bars(spark.createDataFrame(rows, schema), intervals=("minute", "5minute", "60minute")).collect()
    by = {(r["interval"], r["bar_start"]): r for r in bars}
    m = by[("minute", dt.datetime(2024, 1, 3, 9, 15))]
    assert (m["open"], m["high"], m["low"], m["close"], m["ticks"]) == (100.0, 101.0, 99.0, 99.0, 3)
    f = by[("5minute", dt.datetime(2024, 1, 3, 9, 15))]
    assert (f["open"], f["close"], f["ticks"]) == (100.0, 99.0, 3)
    h = by[("60minute", dt.datetime(2024, 1, 3, 9, 15))]
    assert (h["open"], h["low"], h["close"], h["ticks"]) == (100.0, 98.0, 98.0, 4)


def brute_force_alerts(arrivals, silence=300.0, cool=600.0, end_of_day=dt.time(15, 45)):
    """Alerts of one feed by direct simulation: from the first arrival of each day, jump to
    the next instant where the silence and cool-down conditions can both hold, moving the
    last-seen time forward over any arrival passed on the way."""
    out = []
    by_day = {}
    for a in sorted(set(arrivals)):
        by_day.setdefault(a.date(), []).append(a)
    for day, times in by_day.items():
        end = dt.datetime.combine(day, end_of_day)
        i, last_alert = 0, None
        while True:
            seen = times[i]
            cand = seen + dt.timedelta(seconds=silence)
            if last_alert is not None:
                cand = max(cand, last_alert + dt.timedelta(seconds=cool))
            if cand > end:
                break
            if i + 1 < len(times) and times[i + 1] <= cand:
                i += 1
                continue
            out.append((cand, seen))
            last_alert = cand
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_stale_feed_alerts_match_brute_force(spark, data_root, folder):
    ticks = spark.read.parquet(f"{data_root}/{folder}/ticks.parquet").select("feed_id", "received_at")
    feeds = {}
    for r in ticks.collect():
        feeds.setdefault(r["feed_id"], []).append(r["received_at"])
    want = sorted((f, a, s) for f, times in feeds.items() for a, s in brute_force_alerts(times))
    got = sorted((r["feed_id"], r["alert_at"], r["last_seen"]) for r in tick_ops.stale_feed_alerts(ticks).collect())
    assert got == want


def test_screening_variants_of_earlier_strategy_versions(spark, sf001):
    from dataclasses import replace

    from thetadesk.params import SCREEN, SCREEN_FIXED_BANDS, SCREEN_WIDE_BANDS
    from thetadesk.plans import screening

    fixed = screening.premium_bands(spark, sf001, params=replace(SCREEN, **SCREEN_FIXED_BANDS)).collect()
    assert fixed and all((r["buy_min"], r["buy_max"], r["sell_min"], r["sell_max"]) == (750, 1000, 100, 300) for r in fixed)
    wide = replace(SCREEN, **SCREEN_WIDE_BANDS)
    loose = screening.tightest_candidates(spark, sf001, params=wide)
    assert loose.count() >= screening.tightest_candidates(spark, sf001, params=replace(wide, positive_spread_only=True)).count()
    two_sided = screening.screen_by_premium(spark, sf001, params=replace(SCREEN, mark_policy="two_sided"))
    assert set(two_sided.columns) == set(screening.screen_by_premium(spark, sf001).columns)


def test_open_risk_has_a_zero_row_for_a_sheet_without_spreads(spark):
    from thetadesk.operators.ledger import open_risk
    from thetadesk.sources.ledger import load_spread_grid, sheet_accounts

    # made-up spreads sheets: account 1 holds one spread expiring in 10 days, account 2 none
    title = ["Live Spreads", "", "Updated At: 2024-01-05 15:30:00"]
    header = ["Instrument", "Qty", "Entry Timestamp", "P/L", "Max Loss", "Spread Number"]
    spread = ["NIFTY 15 JAN 2024 21600CE - NIFTY 15 JAN 2024 21950CE", "2", "2024-01-03 11:27:35", "100.0", "95000.5", "1"]
    rows = [(1, 1, "spreads", 1, title), (2, 1, "spreads", 2, header), (3, 1, "spreads", 3, spread),
            (4, 2, "spreads", 1, title), (5, 2, "spreads", 2, header)]
    lr = spark.createDataFrame(rows, "row_id long, account_id long, sheet string, row_no int, cells array<string>")
    got = {r["account_id"]: r for r in open_risk(load_spread_grid(lr), dt.datetime(2024, 1, 5, 12, 0), sheet_accounts(lr)).collect()}
    assert (got[1]["total_max_loss"], got[1]["avg_max_loss"], got[1]["min_days"]) == (95000, 95000, 9)
    assert (got[2]["total_max_loss"], got[2]["avg_max_loss"], got[2]["min_days"]) == (0, 0, 0)
