"""Trade profit, order costs and worst cases against plain recomputation and hand-made rows."""

import datetime as dt
from collections import defaultdict, deque

import pytest

from compare import diff, duck, spark_rows
from thetadesk.operators.basket_costs import basket_cost_estimate
from thetadesk.operators.orders import order_fill_quality
from thetadesk.operators.trade_profit import PROFIT_COLUMNS, match_trades
from thetadesk.plans import ledger, ticks
from thetadesk.sources.tables import latest_quote_time, read_table


def fifo(trades):
    """(open id, close id, quantity, entry, exit) of trades in order; what stays open has no close."""
    held, out = deque(), []
    for trade, qty, price in trades:
        while qty and held and held[0][1] * qty < 0:
            first = held[0]
            size = min(abs(first[1]), abs(qty))
            part = size if first[1] > 0 else -size
            out.append((first[0], trade, part, first[2], price))
            first[1] -= part
            qty += part
            if not first[1]:
                held.popleft()
        if qty:
            held.append([trade, qty, price])
    return out + [(t, None, q, p, None) for t, q, p in held]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profit_equals_a_queue_of_trades(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    as_of = latest_quote_time(read_table(spark, data_dir, "quote_snaps"))
    con = duck(data_dir)
    queues = defaultdict(list)
    for account, symbol, *trade in con.sql(f"""
        SELECT account_id, symbol, trade_id, CAST(trunc(quantity) AS INTEGER) * CASE trade_type WHEN 'sell' THEN -1 ELSE 1 END, price
        FROM (SELECT * FROM fills QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY export_file, row_no) = 1)
        WHERE segment = 'FO' AND trade_date <= DATE '{as_of.date()}'
        ORDER BY account_id, symbol, trade_date, order_execution_time NULLS LAST, trade_id""").fetchall():
        queues[account, symbol].append(trade)
    listed = {s: c for s, *c in con.sql("SELECT tradingsymbol, min_by(name, instrument_token), min_by(expiry, instrument_token), min_by(strike, instrument_token), min_by(instrument_type, instrument_token) FROM instruments WHERE exchange = 'NFO' GROUP BY tradingsymbol").fetchall()}
    daily = {(t, d): c for t, d, c in con.sql("SELECT instrument_token, CAST(bar_ts AS DATE), max_by(close, fetch_id) FROM bars WHERE interval = 'day' GROUP BY ALL").fetchall()}
    tokens = {r["underlying"]: r["token"] for r in ticks.resolve_underlyings(spark, data_dir).collect()}
    want = []
    for (account, symbol), trades in queues.items():
        for opened, closed, qty, entry, price in fifo(trades):
            if closed is None:
                name, expiry, strike, kind = listed.get(symbol, [None] * 4)
                if expiry is None or dt.datetime.combine(expiry, dt.time(15, 30)) > as_of:
                    continue
                token = tokens.get(name)
                close = daily.get((token, expiry), daily.get((token, expiry - dt.timedelta(1))))
                price = None if close is None else close if kind == "FUT" else max(close - strike if kind == "CE" else strike - close, 0.0)
            want.append((account, symbol, opened, closed, qty, entry, price, None if price is None else qty * (price - entry)))
    got = spark_rows(ledger.closed_trade_profit(spark, data_dir), PROFIT_COLUMNS)
    assert got and diff(got, want) == ([], [])


def test_one_trade_can_close_several_and_turn_the_position(spark):
    # Made-up trades: bought 100 and 50, sold 200, bought 80.
    day = dt.date(2024, 1, 3)
    rows = [(i, 1, "X", day, None, q, float(i)) for i, q in enumerate([100, 50, -200, 80, 0], 1)]
    trades = spark.createDataFrame(rows, "trade_id long, account_id long, symbol string, trade_date date, executed_at timestamp_ntz, qty int, price double")
    got = spark_rows(match_trades(trades), ["open_trade_id", "close_trade_id", "qty"])
    assert sorted(got, key=str) == [(1, 3, 100), (2, 3, 50), (3, 4, -50), (4, None, 30)]


def test_orders_walk_the_book_of_their_time(spark):
    # Made-up book: an empty level, then 100 offered at 20.0 and 100 at 20.3, out of order.
    t = dt.datetime(2024, 1, 3, 10)
    later = t + dt.timedelta(minutes=1)
    asks = [(20.3, 100, 1), (0.0, 50, 1), (20.0, 100, 1)]
    quotes = spark.createDataFrame(
        [(1, t - dt.timedelta(days=2), "a", 7, 1.0, 0, 200, ([], asks)), (2, later, "a", 7, 1.0, 0, 200, ([], [(1.0, 999, 1)]))],
        "request_id long, fetched_at timestamp_ntz, quote_key string, instrument_token long, last_price double, buy_quantity long, sell_quantity long, "
        "depth struct<buy: array<struct<price: double, quantity: bigint, orders: int>>, sell: array<struct<price: double, quantity: bigint, orders: int>>>",
    )
    legs = [(1, 1, 7, "BUY", 150, t), (1, 2, 7, "SELL", 50, t), (1, 3, 8, "BUY", 50, t), (2, 1, 7, "BUY", 500, t), (3, 1, 7, "BUY", 10, later)]
    orders = spark.createDataFrame(legs, "basket_id long, leg_no int, instrument_token long, side string, quantity int, created_at timestamp_ntz")
    got = {(r["basket_id"], r["leg_no"]): (r["filled"], r["avg_price"] and round(r["avg_price"], 6), round(r["cash"], 6)) for r in basket_cost_estimate(orders, quotes).collect()}
    assert got == {(1, 1): (150, 20.1, -3015.0), (1, 2): (0, None, 0.0), (1, 3): (0, None, 0.0), (2, 1): (200, 20.15, -4030.0), (3, 1): (10, 1.0, -10.0)}


def test_limit_changes_count_until_the_fill(spark):
    # Made-up log: the second event is delivered twice, the limit moves once, a later event changes it again.
    t = [dt.datetime(2024, 1, 3, 10, m) for m in range(5)]
    log = [(1, "OPEN", 10.0, 0.0, t[0]), (2, "OPEN", 10.5, 0.0, t[1]), (3, "OPEN", 10.5, 0.0, t[1]), (4, "COMPLETE", 10.5, 10.4, t[2]), (5, "COMPLETE", 11.0, 10.4, t[3])]
    rows = [(i, 1, "a", "o", "X", "S", 50, s, avg, price, at, at) for i, s, price, avg, at in log]
    events = spark.createDataFrame(rows, "event_id long, account_id long, source string, order_id string, tradingsymbol string, transaction_type string, quantity int, status string, average_price double, price double, order_timestamp timestamp_ntz, received_at timestamp_ntz")
    (r,) = order_fill_quality(events).collect()
    assert (r["placed_at"], r["filled_at"], r["limit_changes"], r["first_limit"], round(r["slippage"], 6)) == (t[0], t[2], 1, 10.0, -20.0)
