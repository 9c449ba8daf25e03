"""Properties: merging merged bars changes nothing, chunks tile their range exactly, and
results do not depend on how the input is partitioned or ordered."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from thetadesk.operators import fills as fill_ops
from thetadesk.operators import history as hist
from thetadesk.operators import orders as order_ops
from thetadesk.operators import ticks as tick_ops
from thetadesk.params import CHUNKS


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_merging_merged_bars_changes_nothing(spark, data_root):
    bars = spark.read.parquet(f"{data_root}/odd/bars.parquet")
    once = hist.merge_bars(bars)
    assert rows(hist.merge_bars(once)) == rows(once)


@pytest.mark.parametrize("mode", ["disjoint", "shared"])
def test_chunks_tile_each_request_range(spark, mode):
    rnd = random.Random(7)
    intervals = ["day", "5minute", "minute", "60minute"]
    reqs = []
    for i in range(300):
        start = dt.date(2015, 1, 1) + dt.timedelta(days=rnd.randrange(0, 3000))
        reqs.append((i, 1, rnd.choice(intervals), start, start + dt.timedelta(days=rnd.choice([0, 1, 54, 55, 56, 98, 99, 100, 800, 4000]))))
    df = spark.createDataFrame(reqs, "request_id long, instrument_token long, interval string, from_date date, to_date date")
    chunks = {}
    for r in hist.chunk_requests(df, mode=mode).collect():
        chunks.setdefault(r["request_id"], []).append((r["chunk_no"], r["chunk_from"], r["chunk_to"]))
    limits = dict(CHUNKS.disjoint_days)
    for rid, _, interval, lo, hi in reqs:
        cs = sorted(chunks[rid])
        assert [c[0] for c in cs] == list(range(1, len(cs) + 1))
        assert cs[0][1] == lo and cs[-1][2] == hi
        for (_, a, b), (_, c, _d) in zip(cs, cs[1:]):
            assert c == (b + dt.timedelta(days=1) if mode == "disjoint" else b)
        span = limits[interval] if mode == "disjoint" else CHUNKS.shared_days
        assert all((b - a).days <= span for _, a, b in cs)


@pytest.mark.parametrize(
    "table,job",
    [
        ("fills", lambda df: fill_ops.net_daily_fills(df).select(*fill_ops.NET_COLUMNS)),
        ("fills", lambda df: fill_ops.match_ratio_spreads(fill_ops.decoded_net_fills(df)).select(*fill_ops.MATCH_COLUMNS)),
        ("order_events", lambda df: order_ops.order_fill_pairing(order_ops.latest_order_state(df)).select(*order_ops.PAIR_COLUMNS)),
        ("bars", lambda df: hist.merge_bars(df)),
        ("ticks", lambda df: tick_ops.ticks_to_bars(df)),
        ("ticks", lambda df: tick_ops.stale_feed_alerts(df)),
    ],
)
def test_partitioning_and_order_change_nothing(spark, sf001, table, job):
    df = spark.read.parquet(f"{sf001}/{table}.parquet")
    shuffled = df.withColumn("_r", F.rand(11)).repartition(13, "_r").sortWithinPartitions("_r").drop("_r")
    assert rows(job(df.coalesce(1))) == rows(job(shuffled))


def test_global_sequence_numbers_rows_in_order_without_gaps(spark):
    from thetadesk.operators.sequence import global_sequence

    rnd = random.Random(3)
    data = [(f"f{rnd.randrange(50):02d}", rnd.randrange(10_000), i) for i in range(5_000)]
    df = spark.createDataFrame(data, "file string, row int, id long").repartition(9)
    got = [(r["file"], r["row"], r["id"], r["seq"]) for r in global_sequence(df, ["file", "row", "id"], partitions=7).collect()]
    got.sort(key=lambda r: r[3])
    assert [r[3] for r in got] == list(range(1, len(data) + 1))
    assert [r[:3] for r in got] == sorted(data)
