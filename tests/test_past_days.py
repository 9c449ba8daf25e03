"""Jobs that value many past days at once, on quotes spread over the whole quarter, and with
later quotes and trades taken away."""

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from compare import  spark_rows
from thetadesk.plans import ledger, screening
from thetadesk.sources.tables import TABLE_NAMES, lit_date, table_path


@pytest.fixture(scope="module")
def spread_out(spark, sf001, tmp_path_factory):
    """The tables, with every poll moved back by up to 80 days."""
    folder = tmp_path_factory.mktemp("days")
    for name in TABLE_NAMES:
        if name != "quote_snaps":
            os.symlink(table_path(sf001, name), table_path(str(folder), name))
    quotes = spark.read.parquet(table_path(sf001, "quote_snaps"))
    back = F.make_dt_interval(days=(F.xxhash64("request_id") % 41 + 40).cast("int"))
    quotes.withColumn("fetched_at", F.col("fetched_at") - back).coalesce(1).write.parquet(str(folder / "written"))
    part = next((folder / "written").glob("*.parquet"))
    os.symlink(part, table_path(str(folder), "quote_snaps"))
    return str(folder)


def without_later(spark, data_dir, folder, day):
    """The tables as they stood on ``day``: no later quote, no later trade."""
    for name in TABLE_NAMES:
        rows = spark.read.parquet(table_path(data_dir, name))
        if name == "quote_snaps":
            rows = rows.filter(F.to_date("fetched_at") <= lit_date(day))
        if name == "fills":
            rows = rows.filter(F.col("trade_date") <= lit_date(day))
        rows.write.parquet(table_path(str(folder), name))
    return str(folder)


def test_later_quotes_and_trades_change_no_earlier_day(spark, spread_out, tmp_path):
    day = date(2024, 2, 15)
    earlier = without_later(spark, spread_out, tmp_path, day)
    for job in (ledger.ledger_pnl_history, screening.screen_backtest):
        rows = [sorted(map(str, spark_rows(job(spark, folder).filter(F.col("date") <= lit_date(day)).withColumn("pnl", F.round("pnl", 6)), ["date", "pnl"]))) for folder in (earlier, spread_out)]
        assert rows[0] and rows[0] == rows[1]


def test_each_book_may_lack_a_contract(spark):
    at = datetime(2024, 1, 10, 12)
    # Made-up books of one account; the fourth contract has expired.
    label = "NIFTY 25 JAN 2024 {}CE"
    legs = spark.createDataFrame([(1, label.format(100), 50, at), (1, label.format(100), None, at), (1, label.format(200), 50, at), (1, "no label", 5, at), (1, label.format(300), 10, datetime(2024, 1, 11)), (1, "NIFTY 04 JAN 2024 100CE", 7, at)], "account_id long, label string, qty int, entry_ts timestamp_ntz")
    nets = [(1, 1, at, [("NIFTY24JAN100CE", 50), ("NIFTY24JAN300CE", -25), ("NIFTY24JANFUT", 9)]), (2, 1, datetime(2024, 1, 12), [("NIFTY24JAN100CE", 1)]), (0, 1, at, [("NIFTY24JAN500CE", 1)])]
    snapshots = spark.createDataFrame(nets, "snapshot_id long, account_id long, fetched_at timestamp_ntz, net array<struct<tradingsymbol: string, quantity: int>>")
    trades = [(1, "NIFTY24JAN100CE", "buy", 50.0), (2, "NIFTY24JAN400CE", "sell", 75.0), (2, "NIFTY24JAN400CE", "sell", 75.0), (3, "NIFTY24JAN200CE", "buy", 50.0)]
    fills = spark.createDataFrame([(i, 1, "f", i, s, date(2024, 1, 9), "FO", t, q, 1.0, at, date(2024, 1, 25)) for i, s, t, q in trades], "trade_id long, account_id long, export_file string, row_no int, symbol string, trade_date date, segment string, trade_type string, quantity double, price double, order_execution_time timestamp_ntz, expiry date")
    got = ledger.reconcile(legs, snapshots, fills, at)
    assert sorted((r["strike"], r["ledger_qty"], r["broker_qty"], r["fills_qty"], r["agrees"]) for r in got.collect()) == [(100, 50, 50, 50, True), (200, 50, 0, 50, False), (300, 0, -25, 0, False), (400, 0, 0, -75, False)]
