"""Jobs whose output is fixed only by their purpose, checked by properties and by direct
re-computation in Python over small tables."""

from decimal import ROUND_FLOOR, Decimal


from thetadesk.operators import orders as order_ops
from thetadesk.plans import orders, screening
from thetadesk.sources.tables import Tables


def test_basket_fill_report_takes_the_first_matching_order_at_or_after_creation(spark, sf001):
    t = Tables(spark, sf001)
    legs = order_ops.basket_orders(order_ops.basket_legs(t.baskets, t.instruments)).collect()
    states = order_ops.latest_order_state(t.order_events).collect()
    by_key = {}
    for s in states:
        by_key.setdefault((s["account_id"], s["tradingsymbol"], s["side"], s["quantity"]), []).append(s)
    want = {}
    for leg in legs:
        cands = [s for s in by_key.get((leg["account_id"], leg["tradingsymbol"], leg["side"], leg["quantity"]), []) if s["ts"] >= leg["created_at"]]
        first = min(cands, key=lambda s: (s["ts"], s["order_id"])) if cands else None
        want[(leg["basket_id"], leg["leg_no"])] = (first["order_id"], first["status"]) if first else (None, None)
    got = {(r["basket_id"], r["leg_no"]): (r["order_id"], r["status"]) for r in orders.basket_fill_report(spark, sf001).collect()}
    assert got == want


def test_spread_pairs_follow_the_candidates_and_sizing(spark, sf001):
    pairs = screening.pick_spread_pairs(spark, sf001).collect()
    again = screening.pick_spread_pairs(spark, sf001).collect()
    assert sorted(map(tuple, pairs)) == sorted(map(tuple, again))
    cands = screening.tightest_candidates(spark, sf001).collect()
    screened = {r["instrument_token"]: r for r in screening.screen_by_premium(spark, sf001).collect()}
    buys = {r["instrument_token"] for r in cands if r["side"] == "buy"}
    sells = {r["instrument_token"] for r in cands if r["side"] == "sell"}
    chain = {r["instrument_token"]: r for r in screening.quoted_chain(spark, sf001).collect()}
    lots = {r["instrument_token"]: r["lot_size"] for r in Tables(spark, sf001).instruments.collect()}
    margin = {r["account_id"] for r in screening.margin_gate(spark, sf001).filter("passed").collect()}
    assert len({p["account_id"] for p in pairs}) == len(pairs)
    for p in pairs:
        assert p["account_id"] in margin
        assert p["buy_token"] in buys and p["sell_token"] in sells
        assert screened[p["buy_token"]]["expiry"] == screened[p["sell_token"]]["expiry"] == p["expiry"]
        assert (p["buy_qty"], p["sell_qty"]) == (2 * lots[p["buy_token"]], lots[p["sell_token"]])
        b = chain[p["buy_token"]]
        mid = (Decimal(str(b["bid"])) + Decimal(str(b["ask"]))) * 5
        assert Decimal(str(p["buy_limit"])) == mid.quantize(Decimal(1), rounding=ROUND_FLOOR) / 10
        assert p["sell_limit"] == chain[p["sell_token"]]["ask"]


def test_order_screen_proposes_pairs_only_for_admitted_accounts(spark, sf001):
    screen = screening.spread_order_screen(spark, sf001).collect()
    gate = {r["account_id"]: r for r in screening.daily_entry_gate(spark, sf001).collect()}
    pairs = {r["account_id"]: r for r in screening.pick_spread_pairs(spark, sf001).collect()}
    for r in screen:
        assert 0 < r["entry_p"] <= 1
        assert gate[r["account_id"]]["margin_ok"]
        assert r["entry_p"] == gate[r["account_id"]]["risk_p"]
        assert r["buy_token"] == pairs[r["account_id"]]["buy_token"]
    admitted = [a for a, g in gate.items() if g["margin_ok"] and (g["risk_p"] or 0) > 0 and a in pairs]
    assert sorted(admitted) == sorted(r["account_id"] for r in screen)
