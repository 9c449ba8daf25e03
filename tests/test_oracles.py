"""Every job that has reference SQL returns exactly the rows of that SQL in DuckDB,
on the scaled tables and on the small table copy with nulls, repeats and repeated keys."""

import os

import pytest

from compare import assert_same, duck
from thetadesk.plans import history, ledger, orders, screening, ticks
from thetadesk.plans.oracles import oracle_queries

JOBS = {
    "pair_log_audit": orders.pair_log_audit,
    "order_fill_quality": orders.order_fill_quality,
    "basket_cost_estimate": orders.basket_cost_estimate,
    "tick_coverage": ticks.tick_coverage,
    "expiry_worst_case": screening.expiry_worst_case,
    "cash_symbol_history": history.cash_symbol_history,
    "ledger_refresh_spreads": ledger.ledger_refresh_spreads,
    "ledger_pnl_history": ledger.ledger_pnl_history,
    "screen_backtest": screening.screen_backtest,
    "position_reconciliation": ledger.position_reconciliation,
    "sheet_update_stamps": ledger.sheet_update_stamps,
    "history_holes": history.history_holes,
    "signed_fills": ledger.signed_fills,
    "load_tradebooks": ledger.load_tradebooks,
    "net_daily_fills": ledger.net_daily_fills,
    "normalize_contracts": ledger.normalize_contracts,
    "match_ratio_spreads": ledger.match_ratio_spreads,
    "classify_spread_days": ledger.classify_spread_days,
    "trade_costs": ledger.trade_costs,
    "spread_ledger_from_exports": ledger.spread_ledger_from_exports,
    "load_ledger_grids": ledger.load_ledger_grids,
    "open_risk": ledger.open_risk,
    "position_status": ledger.position_status,
    "label_ledger": ledger.label_ledger,
    "resolve_contracts": ledger.resolve_ledger_contracts,
    "expiry_closes": ledger.expiry_closes,
    "settle_expired": ledger.settle_expired,
    "settlement_close_series": ledger.settlement_close_series,
    "revalue_positions": ledger.revalue_positions,
    "spread_pnl": ledger.spread_pnl,
    "ticks_to_bars": ticks.ticks_to_bars,
    "chain_mark_history": screening.chain_mark_history,
    "strike_band": screening.strike_band,
    "basket_orders": orders.basket_orders,
    "daily_entry_gate": screening.daily_entry_gate,
    "spread_pnl_after_costs": ledger.spread_pnl_after_costs,
    "book_spreads": ledger.book_spreads,
    "publish_ledger": ledger.publish_ledger,
    "write_bars": history.bars_to_write,
    "backfill_until_complete": history.backfill_until_complete,
    "price_working_orders": screening.price_working_orders,
    "snapshot_universe": ticks.snapshot_universe,
    "append_new_entries": ledger.append_new_entries,
    "number_spreads": ledger.number_spreads,
    "screen_by_premium": screening.screen_by_premium,
    "tightest_candidates": screening.tightest_candidates,
    "account_risk_report": screening.account_risk_report,
    "ledger_refresh": ledger.ledger_refresh,
    "load_instruments": ticks.load_instruments,
    "load_quotes": ticks.load_quotes,
    "load_tick_archive": ticks.load_tick_archive,
    "load_account_snapshots": ticks.load_account_snapshots,
    "session_ticks": ticks.session_ticks,
    "tick_batch_stats": ticks.tick_batch_stats,
    "enrich_ticks": ticks.enrich_ticks,
    "futures_underlyings": ticks.futures_underlyings,
    "subscription_universe": ticks.subscription_universe,
    "classify_universe": ticks.classify_universe,
    "resolve_underlyings": ticks.resolve_underlyings,
    "tick_archive": ticks.tick_archive,
    "mark_quotes": screening.mark_quotes,
    "quoted_chain": screening.quoted_chain,
    "margin_gate": screening.margin_gate,
    "net_broker_pnl": screening.net_broker_pnl,
    "front_future": screening.front_future,
    "options_by_expiry": screening.options_by_expiry,
    "traded_today": screening.traded_today,
    "premium_bands": screening.premium_bands,
    "risk_admission": screening.risk_admission,
    "log_order_pairs": orders.log_order_pairs,
    "latest_order_state": orders.latest_order_state,
    "order_fill_pairing": orders.order_fill_pairing,
    "pending_backfill": history.pending_backfill,
    "merge_bars": history.merge_bars,
    "load_bars": history.load_bars,
    "normalize_times": history.normalize_times,
    "normalize_fill_times": history.normalize_fill_times,
    "chunk_requests": history.chunk_requests,
    "history_backfill": history.history_backfill,
    "coverage_gaps": history.coverage_gaps,
}

CASES = [(name, folder) for name in sorted(oracle_queries()) for folder in ("sf0.01", "odd")]


@pytest.mark.parametrize("name,folder", CASES)
def test_job_matches_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    assert name in JOBS, f"no job registered in the test for {name}"
    assert_same(JOBS[name](spark, data_dir), duck(data_dir), oracle_queries()[name])
