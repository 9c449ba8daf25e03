"""Cases that the scaled tables do not hold. All rows here are made up for the tests."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from thetadesk.operators import orders
from thetadesk.operators.ledger import append_new_entries
from thetadesk.operators.sequence import global_sequence
from thetadesk.plans import history
from thetadesk.plans import screening as screening_jobs
from thetadesk.sources import sinks
from thetadesk.streaming import fill_pairing


def test_numbering_of_many_wide_rows_has_no_gap_or_repeat(spark):
    rows = spark.range(1_000_000).select((F.col("id") * 7919 % 1_000_003).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("filler")).repartition(13)
    got = global_sequence(rows, ["k"], partitions=9)
    low, high, distinct = got.agg(F.min("seq"), F.max("seq"), F.countDistinct("seq")).first()
    assert (low, high, distinct) == (1, 1_000_000, 1_000_000)
    falls = got.repartitionByRange(4, "seq").sortWithinPartitions("seq").select("k").rdd.mapPartitions(lambda p: [all(a < b for a, b in zip(x, x[1:])) for x in [[r[0] for r in p]]])
    assert all(falls.collect())


def test_entries_without_time_are_appended_once(spark, tmp_path):
    kind = "account_id long, label string, entry_ts timestamp_ntz"
    batch = spark.createDataFrame([(1, "a", None), (1, "a", None), (1, "b", datetime(2024, 1, 2))], kind)
    keys = ["account_id", "label", "entry_ts"]
    assert sinks.append_new_keys(batch, str(tmp_path / "ledger"), keys).count() == 2
    assert sinks.append_new_keys(batch, str(tmp_path / "ledger"), keys).count() == 0
    assert append_new_entries(batch, batch).filter("is_new").count() == 0


def test_many_orders_of_one_contract_are_reported_in_one_pass(spark):
    start = datetime(2024, 1, 2, 9, 15)
    legs = spark.createDataFrame([(7, 1, 1, "X", "BUY", 50, start + timedelta(seconds=k)) for k in range(3)], "basket_id long, leg_no int, account_id long, tradingsymbol string, side string, quantity int, created_at timestamp_ntz")
    states = spark.range(40_000).select(F.lit(1).cast("long").alias("account_id"), F.lit("X").alias("tradingsymbol"), F.lit("BUY").alias("side"), F.lit(50).alias("quantity"), F.timestamp_add("SECOND", F.col("id").cast("int") * 2, F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")).alias("ts"), F.lpad(F.col("id").cast("string"), 6, "0").alias("order_id"), F.lit(1.0).alias("average_price"), F.lit("COMPLETE").alias("status"), F.lit(None).cast("timestamp_ntz").alias("exchange_timestamp"))
    assert sorted(r["order_id"] for r in orders.basket_fill_report(legs, states).collect()) == ["000000", "000001", "000001"]


def test_entry_schedule_covers_every_account(spark, sf0001):
    accounts = spark.read.parquet(f"{sf0001}/ledger_rows.parquet").select("account_id").distinct().count()
    assert screening_jobs.entry_schedule(spark, sf0001).count() == 4 * accounts


def test_open_interest_is_stored_if_any_request_asks_for_it(spark, tmp_path):
    day = datetime(2024, 1, 2)
    bars = spark.createDataFrame([(1, "day", day, 1.0, 1.0, 1.0, 1.0, 5, 77, 1, day)], "instrument_token long, interval string, bar_ts timestamp_ntz, open double, high double, low double, close double, volume long, oi long, fetch_id long, fetched_at timestamp")
    requests = spark.createDataFrame([(k, 1, "day", day.date(), day.date(), k == 2, False, day + timedelta(hours=k)) for k in (1, 2)], "request_id long, instrument_token long, interval string, from_date date, to_date date, oi boolean, force boolean, requested_at timestamp")
    history.store_history(requests, bars, str(tmp_path))
    assert [r["oi"] for r in spark.read.parquet(f"{tmp_path}/bars").collect()] == [77]


def test_late_fill_is_recovered_when_pairs_are_read(spark, tmp_path, sf0001):
    schema = spark.read.parquet(f"{sf0001}/order_events.parquet").schema
    start = datetime(2024, 1, 2, 10)

    def event(number, side, minutes, delay, account=1):
        at = start + timedelta(minutes=minutes)
        values = dict(event_id=number, account_id=account, source="broker_a", order_id=f"240102{number}", tradingsymbol="X", transaction_type=side, quantity=50, status="COMPLETE", average_price=float(number), price=1.0, order_timestamp=at, exchange_timestamp=at, received_at=at + timedelta(minutes=delay))
        return tuple(values[name] for name in schema.names)

    first = [event(1, "BUY", 0, 0), event(2, "SELL", 5, 0), event(5, "BUY", 0, 0, 2), event(6, "SELL", 1, 0, 2)]
    files = [first, [event(3, "BUY", 90, 0), event(7, "BUY", 120, 0, 2)], [event(4, "BUY", 3, 90)], [event(8, "BUY", 300, 0, 3)]]
    for k, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/events/part{k}")
    fill_pairing.start_fill_pairing_stream(spark, f"{tmp_path}/events/part*", f"{tmp_path}/pairs", f"{tmp_path}/ck", max_files_per_trigger=1).awaitTermination()
    events = spark.read.parquet(f"{tmp_path}/events/part*")
    got = fill_pairing.read_pairs(spark, events, f"{tmp_path}/pairs").select("account_id", "sell_order_id", "buy_order_id")
    want = orders.order_fill_pairing(orders.latest_order_state(events)).select(*got.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())) == [(1, "2401022", "2401024"), (2, "2401026", "2401025")]
