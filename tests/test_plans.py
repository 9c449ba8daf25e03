"""Plan checks over every batch job: no Cartesian product or nested-loop join, no
row-at-a-time Python UDF, and filters and column pruning reach the Parquet scans."""

import inspect

import pytest

from thetadesk.plans import history, ledger, orders, screening, ticks
from thetadesk.streaming import fill_pairing, live_pnl, tick_archive_stream

MODULES = [history, ledger, orders, screening, ticks, fill_pairing, live_pnl, tick_archive_stream]


def jobs():
    out = {}
    for m in MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if fn.__module__ != m.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            if len(params) >= 2 and [p.name for p in params[:2]] == ["spark", "data_dir"]:
                if all(p.default is not inspect.Parameter.empty for p in params[2:]):
                    out[f"{m.__name__.rsplit('.', 1)[1]}.{name}"] = fn
    return out


JOBS = jobs()


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_every_job_is_checked():
    assert len(JOBS) >= 70


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_cartesian_product_or_python_udf(spark, sf0001, name):
    text = plan_text(JOBS[name](spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, f"{name} plans {bad}"


def test_tick_archive_scan_is_pruned(spark, sf0001):
    text = plan_text(ticks.tick_archive(spark, sf0001))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line and "ticks" in line]
    assert scan, text
    assert "depth" not in scan[0] and "oi" not in scan[0].split("ReadSchema")[1]


def test_bar_load_pushes_interval_filter(spark, sf0001):
    text = plan_text(history.load_bars(spark, sf0001))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line and "bars" in line]
    assert scan and "PushedFilters" in scan[0] and "interval" in scan[0].split("PushedFilters")[1]
