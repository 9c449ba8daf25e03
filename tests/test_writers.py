"""Writers round-trip through a fresh temporary folder, replace only what they own and
add nothing when rerun."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from thetadesk.plans import history, ledger, orders, ticks
from thetadesk.sources import sinks
from thetadesk.sources.tables import Tables


def same_rows(a, b):
    """Equal as multisets of rows (the test tables are small enough to collect)."""
    cols = a.columns
    return Counter(map(tuple, a.collect())) == Counter(map(tuple, b.select(*cols).collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_spread_ledger_snapshot_round_trip(spark, data_root, tmp_path, folder):
    data = f"{data_root}/{folder}"
    snap = ledger.run_spread_ledger(spark, data, str(tmp_path))
    spreads = spark.read.parquet(f"{snap}/spreads")
    assert same_rows(ledger.spread_ledger_from_exports(spark, data), spreads.drop("as_of"))
    n = spreads.count()
    assert spark.read.parquet(f"{snap}/legs").count() == 2 * n
    rejects = spark.read.parquet(f"{snap}/rejects")
    assert rejects.filter(F.col("reason").isNull()).count() == 0
    ledger.run_spread_ledger(spark, data, str(tmp_path))
    assert spark.read.parquet(f"{snap}/spreads").count() == n
    assert len(os.listdir(tmp_path)) == 1


def test_published_ledger_reads_back_and_never_overwrites_its_input(spark, sf0001, tmp_path):
    snap = ledger.publish_ledger_snapshot(spark, sf0001, str(tmp_path))
    positions = spark.read.parquet(f"{snap}/positions")
    assert same_rows(ledger.publish_ledger(spark, sf0001), positions)
    spreads = spark.read.parquet(f"{snap}/spreads")
    assert same_rows(ledger.spread_pnl(spark, sf0001).withColumn("updated_at", F.lit(None)).drop("updated_at"), spreads.drop("updated_at"))
    with pytest.raises(ValueError):
        ledger.publish_ledger_snapshot(spark, sf0001, f"{snap}/..", ledger_dir=snap)
    with pytest.raises(ValueError):
        ledger.run_spread_ledger(spark, sf0001, sf0001)


def test_history_store_rerun_adds_nothing(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    root = str(tmp_path)
    gaps1 = history.store_history(t.bar_requests, t.bars, root)
    stored = spark.read.parquet(f"{root}/bars")
    n_bars, n_manifest = stored.count(), spark.read.parquet(f"{root}/manifest").count()
    assert stored.groupBy("instrument_token", "interval", "bar_ts").count().filter("count > 1").count() == 0
    assert same_rows(history.history_backfill(spark, sf0001), stored.drop("month"))
    gaps2 = history.store_history(t.bar_requests, t.bars, root)
    assert spark.read.parquet(f"{root}/bars").count() == n_bars
    assert spark.read.parquet(f"{root}/manifest").count() == n_manifest
    assert same_rows(gaps1, gaps2)


def test_pair_log_appends_each_pair_once(spark, sf0001, tmp_path):
    pairs = orders.order_fill_pairing(spark, sf0001)
    path = str(tmp_path / "pairs")
    first = orders.append_pairs_to_log(pairs, path).count()
    assert first == pairs.filter("buy_order_id IS NOT NULL").select("account_id", "buy_order_id", "sell_order_id").distinct().count()
    assert orders.append_pairs_to_log(pairs, path).count() == 0
    assert spark.read.parquet(path).count() == first


def test_tick_archive_by_date_and_universe_snapshot(spark, sf0001, tmp_path):
    root = str(tmp_path)
    ticks.run_tick_archive(spark, sf0001, root)
    archived = spark.read.parquet(f"{root}/ticks")
    assert same_rows(ticks.tick_archive(spark, sf0001), archived)
    n = archived.count()
    assert all(name.startswith("date=") for name in os.listdir(f"{root}/ticks") if not name.startswith(("_", ".")))
    universe = spark.read.option("header", "true").csv(f"{root}/universe")
    assert universe.count() == ticks.snapshot_universe(spark, sf0001).count()
    ticks.run_tick_archive(spark, sf0001, root)
    assert spark.read.parquet(f"{root}/ticks").count() == n


def test_bar_writer_replaces_only_touched_partitions(spark, sf0001, tmp_path):
    root = str(tmp_path)
    merged = history.merge_bars(spark, sf0001)
    history.write_bars(merged, root, Tables(spark, sf0001).instruments)
    stored = spark.read.parquet(f"{root}/bars")
    assert same_rows(merged, stored.drop("month"))
    month = stored.select("month").orderBy("month").first()["month"]
    others = stored.filter(F.col("month") != month).count()
    one = sinks.checkpointed(stored.filter(F.col("month") == month).drop("month").limit(1), required=True)
    history.write_bars(one, root)
    after = spark.read.parquet(f"{root}/bars")
    assert after.filter(F.col("month") == month).count() == 1
    assert after.filter(F.col("month") != month).count() == others
    assert os.path.isdir(f"{root}/csv")
    total = after.count()
    history.write_bars(merged.limit(0), root)
    assert spark.read.parquet(f"{root}/bars").count() == total


def test_one_token_lies_in_a_small_part_of_the_bar_store(spark, tmp_path):
    day = F.expr("timestampadd(DAY, id div 200, timestamp_ntz'2024-01-01')")
    merged = spark.range(60 * 200).select((F.col("id") % 200).alias("instrument_token"), F.lit("day").alias("interval"), day.alias("bar_ts"), F.rand(1).alias("close"))
    history.write_bars(merged, str(tmp_path), files=40)
    token = 77
    size = read = 0
    for path in tmp_path.glob("bars/*/*/*.parquet"):
        meta = pq.read_metadata(path)
        column = meta.schema.names.index("instrument_token")
        for group in map(meta.row_group, range(meta.num_row_groups)):
            held = group.column(column).statistics
            size += group.num_rows
            read += group.num_rows * (held.min <= token <= held.max)
    assert size == merged.count() and 60 <= read < size / 10


def test_append_new_keys_dedupes_batch(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "k long, v string")
    path = str(tmp_path / "t")
    assert sinks.append_new_keys(df, path, ["k"]).count() == 2
    assert sinks.append_new_keys(df, path, ["k"]).count() == 0
    assert spark.read.parquet(path).count() == 2


def test_booked_spreads_append_to_the_ledger_once(spark, sf0001, tmp_path):
    path = str(tmp_path / "ledger")
    first = ledger.append_booked_spreads(spark, sf0001, path)
    n = first.count()
    assert n == ledger.append_new_entries(spark, sf0001).filter("is_new").count()
    assert ledger.append_booked_spreads(spark, sf0001, path).count() == 0
    assert spark.read.parquet(path).count() == n
