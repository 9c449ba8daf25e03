"""Streams against their batch forms: the tables are split into files in arrival order,
streamed with a bounded number of files per micro-batch, and compared once drained,
including a restart from the checkpoint part-way."""

import datetime as dt
import time
from collections import Counter

from pyspark.sql import functions as F

from thetadesk.operators import ticks as tick_ops
from thetadesk.params import MonitorParams
from thetadesk.plans import ticks as tick_jobs
from thetadesk.sources.tables import Tables
from thetadesk.streaming import feed_monitor, fill_pairing, live_pnl, tick_archive_stream, tick_bars


def rows_of(df, cols):
    return Counter(map(tuple, df.select(*cols).collect()))


def split_in_arrival_order(df, order_col, root, parts):
    """Write ``df`` as ``parts`` folders in ``order_col`` order, one after another, so the
    file source takes them oldest first. Returns the folder names in order."""
    keys = [r[0] for r in df.select(order_col).distinct().orderBy(order_col).collect()]
    step = len(keys) // parts + 1
    names = []
    for i in range(parts):
        chunk = keys[i * step : (i + 1) * step]
        if not chunk:
            break
        name = f"{root}/p{i:03d}"
        df.filter(F.col(order_col).isin(chunk)).coalesce(1).write.parquet(name)
        names.append(name)
        time.sleep(0.02)
    return names


def test_tick_archive_stream_restarts_without_loss_or_duplicates(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    staged, src = tmp_path / "staged", tmp_path / "src"
    parts = split_in_arrival_order(t.ticks, "batch_file", str(staged), 6)
    src.mkdir()
    for p in parts[:3]:
        spark.read.parquet(p).coalesce(1).write.parquet(f"{src}/{p.rsplit('/', 1)[1]}")
    args = (spark, f"{src}/*", t.instruments, t.watchlist, str(tmp_path / "archive"), str(tmp_path / "ck"))
    tick_archive_stream.start_tick_archive_stream(*args, max_files_per_trigger=1).awaitTermination()
    for p in parts[3:]:
        spark.read.parquet(p).coalesce(1).write.parquet(f"{src}/{p.rsplit('/', 1)[1]}")
        time.sleep(0.02)
    tick_archive_stream.start_tick_archive_stream(*args, max_files_per_trigger=2).awaitTermination()
    archived = spark.read.parquet(str(tmp_path / "archive"))
    cols = tick_ops.ARCHIVE_COLUMNS
    assert rows_of(archived, cols) == rows_of(tick_jobs.tick_archive(spark, sf0001), cols)


def test_bar_stream_equals_batch_bars(spark, sf0001, tmp_path):
    ticks = Tables(spark, sf0001).ticks
    split_in_arrival_order(ticks, "batch_file", str(tmp_path / "src"), 5)
    for interval in ("minute", "60minute"):
        out, ck = str(tmp_path / f"out-{interval}"), str(tmp_path / f"ck-{interval}")
        tick_bars.start_bar_stream(spark, f"{tmp_path}/src/*", out, ck, interval, max_files_per_trigger=1).awaitTermination()
        got = tick_bars.read_stream_bars(spark, out)
        want = tick_ops.ticks_to_bars(ticks, intervals=(interval,))
        assert rows_of(got, tick_bars.BAR_COLUMNS) == rows_of(want, tick_bars.BAR_COLUMNS)


def test_fill_pairing_stream_equals_batch_across_a_restart(spark, sf001, tmp_path):
    events = Tables(spark, sf001).order_events
    parts = split_in_arrival_order(events, "received_at", str(tmp_path / "staged"), 6)
    src = tmp_path / "src"
    src.mkdir()

    def arrive(names):
        for p in names:
            spark.read.parquet(p).coalesce(1).write.parquet(f"{src}/{p.rsplit('/', 1)[1]}")
            time.sleep(0.02)

    def run():
        q = fill_pairing.start_fill_pairing_stream(spark, f"{src}/*", str(tmp_path / "out"), str(tmp_path / "ck"), max_files_per_trigger=1)
        q.awaitTermination()

    arrive(parts[:3])
    run()
    arrive(parts[3:])
    run()
    got = spark.read.parquet(str(tmp_path / "out"))
    cols = ["account_id", "sell_order_id", "buy_order_id"]
    assert rows_of(got, cols) == rows_of(fill_pairing.pair_fill_events(spark, sf001), cols)


def test_completed_orders_that_change_again_are_paired_once(spark, tmp_path):
    # Made-up log: account 1's sell is reported again 85 minutes later, account 2's is taken back.
    t = dt.datetime(2024, 1, 3, 10)
    later = [t + dt.timedelta(minutes=m) for m in (0, 5, 60, 90, 1500, 70)]
    log = [(1, 1, "b1", "BUY", "COMPLETE", 0), (2, 1, "s1", "SELL", "COMPLETE", 1), (3, 2, "b2", "BUY", "COMPLETE", 0), (4, 2, "s2", "SELL", "COMPLETE", 1), (5, 3, "b3", "BUY", "COMPLETE", 0), (6, 3, "s3", "SELL", "COMPLETE", 1)]
    log += [(7, 9, "x", "BUY", "OPEN", 2), (11, 9, "z", "BUY", "OPEN", 5), (8, 1, "s1", "SELL", "COMPLETE", 3), (9, 2, "s2", "SELL", "CANCELLED", 3), (10, 9, "y", "BUY", "OPEN", 4)]
    rows = [(i, a, o, "X", side, 50, s, 1.0, later[k], None, later[k]) for i, a, o, side, s, k in log]
    events = spark.createDataFrame(rows, "event_id long, account_id long, order_id string, tradingsymbol string, transaction_type string, quantity int, status string, average_price double, order_timestamp timestamp_ntz, exchange_timestamp timestamp_ntz, received_at timestamp_ntz")
    split_in_arrival_order(events, "received_at", str(tmp_path / "src"), 7)
    fill_pairing.start_fill_pairing_stream(spark, f"{tmp_path}/src/*", str(tmp_path / "out"), str(tmp_path / "ck"), max_files_per_trigger=1).awaitTermination()
    cols = ["account_id", "sell_order_id", "buy_order_id"]
    assert spark.read.parquet(str(tmp_path / "out")).count() == 4
    assert rows_of(fill_pairing.read_pairs(spark, events, str(tmp_path / "out")), cols) == {(1, "s1", "b1"): 1, (3, "s3", "b3"): 1}


def test_live_pnl_stream_matches_refresh_at_latest_quote(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    split_in_arrival_order(t.quote_snaps, "request_id", str(tmp_path / "src"), 4)
    q = live_pnl.start_live_pnl_stream(
        spark, f"{tmp_path}/src/*", t.ledger_rows, t.instruments, t.bars, str(tmp_path / "out"), str(tmp_path / "ck"), available_now=True
    )
    q.awaitTermination()
    snap = live_pnl.latest_snapshot(spark, str(tmp_path / "out"))
    cols = live_pnl.LIVE_COLUMNS
    assert rows_of(snap, cols) == rows_of(live_pnl.live_pnl(spark, sf0001), cols)


def test_live_monitor_alerts_during_total_outage(spark, tmp_path):
    # one made-up feed whose last tick arrived a second ago; no tick follows
    now_wall = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(minutes=330)
    rows = [(1, now_wall - dt.timedelta(seconds=1)), (1, now_wall - dt.timedelta(seconds=2))]
    spark.createDataFrame(rows, "feed_id long, received_at timestamp_ntz").write.parquet(str(tmp_path / "src"))
    params = MonitorParams(silence_seconds=2, cooldown_seconds=3, observe_until=dt.time(23, 59, 59, 999999))
    q = feed_monitor.start_stale_feed_stream(spark, str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck"), params, poll="1 second")
    try:
        time.sleep(10)
    finally:
        q.stop()
    alerts = spark.read.parquet(str(tmp_path / "out")).orderBy("alert_at").collect()
    if now_wall.date() != (now_wall + dt.timedelta(seconds=15)).date():
        return  # the run crossed midnight of the exchange day; alerts restart per day
    assert len(alerts) >= 2
    assert {r["last_seen"] for r in alerts} == {rows[0][1]}
    gaps = [(b["alert_at"] - a["alert_at"]).total_seconds() for a, b in zip(alerts, alerts[1:])]
    assert all(g >= 3 for g in gaps)
