"""Hand-computed cases for behaviours where a per-row script goes wrong and these jobs do
not: clamped chunks, real lot sizes, duplicate-safe appends, NULL (not zero) settlement,
no pair from empty candidates and rejected basket legs. All rows are made up in the test."""

import datetime as dt

from pyspark.sql import functions as F

from thetadesk.operators import fills as fill_ops
from thetadesk.operators import history as hist
from thetadesk.operators import orders as order_ops
from thetadesk.operators.ledger import append_new_entries, intrinsic_value
from thetadesk.sources.accounts import load_order_pairs, malformed_pair_lines

INSTRUMENT_SCHEMA = (
    "instrument_token long, exchange_token long, tradingsymbol string, name string, last_price double, expiry date, "
    "strike double, tick_size double, lot_size int, instrument_type string, segment string, exchange string"
)


def test_chunks_clamp_to_the_request_end(spark):
    req = spark.createDataFrame(
        [(1, 5, "5minute", dt.date(2023, 1, 1), dt.date(2023, 6, 30)), (2, 5, "day", dt.date(2023, 2, 1), dt.date(2023, 1, 1))],
        "request_id long, instrument_token long, interval string, from_date date, to_date date",
    )
    got = [(r["chunk_no"], r["chunk_from"], r["chunk_to"]) for r in hist.chunk_requests(req).orderBy("chunk_no").collect()]
    assert got == [
        (1, dt.date(2023, 1, 1), dt.date(2023, 3, 12)),
        (2, dt.date(2023, 3, 13), dt.date(2023, 5, 22)),
        (3, dt.date(2023, 5, 23), dt.date(2023, 6, 30)),
    ]
    shared = hist.chunk_requests(req, mode="shared").orderBy("chunk_no").collect()
    assert [(r["chunk_from"], r["chunk_to"]) for r in shared] == [
        (dt.date(2023, 1, 1), dt.date(2023, 4, 10)),
        (dt.date(2023, 4, 10), dt.date(2023, 6, 30)),
    ]


def test_units_use_the_real_lot_size(spark):
    d, e = dt.date(2024, 1, 3), dt.date(2024, 1, 25)
    t = dt.datetime(2024, 1, 3, 11, 0)
    fills = spark.createDataFrame(
        [
            (1, 1, "a", 1, "BANKNIFTY24JAN45700CE", d, "NFO", "FO", "buy", 60.0, 540.0, "1", t, e),
            (2, 1, "a", 2, "BANKNIFTY24JAN46700CE", d, "NFO", "FO", "sell", 30.0, 228.0, "2", t, e),
        ],
        "trade_id long, account_id long, export_file string, row_no int, symbol string, trade_date date, exchange string, "
        "segment string, trade_type string, quantity double, price double, order_id string, order_execution_time timestamp_ntz, expiry date",
    )
    master = spark.createDataFrame(
        [(9, 0, "BANKNIFTY24JAN45700CE", "BANKNIFTY", 0.0, e, 45700.0, 0.05, 15, "CE", "NFO-OPT", "NFO")] * 2, INSTRUMENT_SCHEMA
    )
    booked = fill_ops.booked_spreads(fill_ops.match_ratio_spreads(fill_ops.decoded_net_fills(fills)), master).first()
    assert (booked["lot_size"], booked["units"]) == (15, 2.0)
    assert booked["max_loss"] == 60 * 540.0 - 30 * 228.0
    assert booked["label"] == "BANKNIFTY 25 JAN 2024 45700CE - BANKNIFTY 25 JAN 2024 46700CE"


def test_appending_the_same_batch_twice_adds_nothing(spark):
    t = dt.datetime(2024, 1, 3, 11, 0)
    existing = spark.createDataFrame([(1, "A - B", t)], "account_id long, label string, entry_ts timestamp_ntz")
    batch = spark.createDataFrame([(1, "A - B", t), (1, "C - D", t), (1, "C - D", t)], "account_id long, label string, entry_ts timestamp_ntz")
    once = append_new_entries(existing, batch)
    assert sorted((r["label"], r["is_new"]) for r in once.collect()) == [("A - B", False), ("C - D", True)]
    twice = append_new_entries(once.select("account_id", "label", "entry_ts"), batch)
    assert all(not r["is_new"] for r in twice.collect()) and twice.count() == 2


def test_settlement_without_a_close_is_null_not_zero(spark):
    rows = [(None, 100.0, "CE"), (90.0, 100.0, "CE"), (90.0, 100.0, "PE"), (110.0, 100.0, "CE")]
    df = spark.createDataFrame(rows, "close double, strike double, opt_type string")
    got = [r["v"] for r in df.select(intrinsic_value(F.col("close"), F.col("strike"), F.col("opt_type")).alias("v")).collect()]
    assert got == [None, 0.0, 10.0, 10.0]


def test_basket_legs_with_bad_keys_zero_lots_or_unlisted_strikes_are_rejected(spark):
    e = dt.date(2024, 1, 25)
    master = spark.createDataFrame(
        [
            (1, 0, "NIFTY24JAN21500CE", "NIFTY", 0.0, e, 21500.0, 0.05, 50, "CE", "NFO-OPT", "NFO"),
            (2, 0, "NIFTY24JAN21500PE", "NIFTY", 0.0, e, 21500.0, 0.05, 50, "PE", "NFO-OPT", "NFO"),
            (3, 0, "NIFTY24JAN21600CE", "NIFTY", 0.0, e, 21600.0, 0.05, 50, "CE", "NFO-OPT", "NFO"),
        ],
        INSTRUMENT_SCHEMA,
    )
    legs = [("21500CE", 2), ("21500PE", -1), ("21600CE", -3), ("21500ce", 1), ("21500", 1), ("21700CE", 1), ("21600CE", 0)]
    baskets = spark.createDataFrame(
        [(7, 1, "NIFTY", e, legs, dt.datetime(2024, 1, 3, 10, 0))],
        "basket_id long, account_id long, underlying string, expiry date, legs array<struct<key: string, lots: int>>, created_at timestamp_ntz",
    )
    all_legs = order_ops.basket_legs(baskets, master)
    orders = [(r["leg_no"], r["instrument_token"], r["side"], r["quantity"]) for r in order_ops.basket_orders(all_legs).orderBy("leg_no").collect()]
    assert orders == [(1, 1, "BUY", 100), (2, 3, "SELL", 150), (3, 2, "SELL", 50)]
    rejects = sorted((r["key"], r["reason"]) for r in order_ops.basket_rejects(all_legs).collect())
    assert rejects == [("21500", "bad_key"), ("21500ce", "bad_key"), ("21600CE", "zero_lots"), ("21700CE", "no_contract")]


def test_log_lines_that_are_not_two_ids_are_set_aside(spark):
    lines = ["11,12", " 11 , 12 ", "11", "11,12,13", ",12", "", None]
    log = spark.createDataFrame([(k, 1, None, line) for k, line in enumerate(lines)], "line_id long, account_id long, logged_at timestamp_ntz, line string")
    got = {r["line_id"]: r["reason"] for r in malformed_pair_lines(log).collect()}
    assert got == {2: "not_two_ids", 3: "not_two_ids", 4: "empty_id", 5: "empty", 6: "empty"}
    assert [(r["buy_order_id"], r["sell_order_id"]) for r in load_order_pairs(log).collect()] == [("11", "12")] * 2
