"""Order jobs: current order state, fill pairing, the pair log and option baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thetadesk.operators import basket_costs
from thetadesk.operators import orders as order_ops
from thetadesk.sources import sinks
from thetadesk.sources.accounts import load_order_pairs, malformed_pair_lines
from thetadesk.sources.tables import Tables


def latest_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current status, average price and time of every order of both broker dialects."""
    return order_ops.latest_order_state(Tables(spark, data_dir).order_events).select(*order_ops.STATE_COLUMNS)


def order_fill_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed buy-sell order pairs per account; sells with no held buy are orphans."""
    states = order_ops.latest_order_state(Tables(spark, data_dir).order_events)
    return order_ops.order_fill_pairing(states).select(*order_ops.PAIR_COLUMNS)


def append_pairs_to_log(pairs: DataFrame, log_path: str) -> DataFrame:
    """Append each completed (buy, sell) pair once to the pair log table at ``log_path``."""
    done = pairs.filter("buy_order_id IS NOT NULL").select("account_id", "buy_order_id", "sell_order_id")
    return sinks.append_new_keys(done, log_path, ["account_id", "buy_order_id", "sell_order_id"])


def log_order_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pair log read back as typed (buy id, sell id) pairs."""
    return load_order_pairs(Tables(spark, data_dir).order_pairs)


def malformed_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of pair log lines that are not two ids."""
    return malformed_pair_lines(Tables(spark, data_dir).order_pairs)


def _basket_legs(t: Tables) -> DataFrame:
    return order_ops.basket_legs(t.baskets, t.instruments)


def basket_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Option baskets expanded into ordered, sized market order legs."""
    return order_ops.basket_orders(_basket_legs(Tables(spark, data_dir))).select(*order_ops.BASKET_COLUMNS)


def basket_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket legs that cannot be placed, with the reason."""
    return order_ops.basket_rejects(_basket_legs(Tables(spark, data_dir)))


def basket_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each basket leg with the average price, status and exchange time of its order."""
    t = Tables(spark, data_dir)
    orders = order_ops.basket_orders(_basket_legs(t))
    states = order_ops.latest_order_state(t.order_events)
    return order_ops.basket_fill_report(orders, states)


def basket_cost_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each basket leg would have cost as a market order when its basket was created."""
    t = Tables(spark, data_dir)
    return basket_costs.basket_cost_estimate(order_ops.basket_orders(_basket_legs(t)), t.quote_snaps)


def pair_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order pair log checked against the order pairs that completed."""
    return order_ops.pair_log_audit(order_fill_pairing(spark, data_dir), log_order_pairs(spark, data_dir))


def order_fill_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time to fill, limit changes and slippage of every completed order."""
    t = Tables(spark, data_dir)
    return order_ops.order_fill_quality(t.order_events.unionByName(t.resting_orders))
