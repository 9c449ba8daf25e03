"""Streaming fill pairing with per-account state.

Order events arrive out of order and are re-delivered. Per account the state holds the
current event of each order that is not final yet and the last final fill. An order is final once
the event-time watermark has passed its current event; final fills are applied in
(order time, order id) order: a buy is held (a later buy replaces it), a sell pairs with
the held buy, or is an orphan, and clears it. The stream can't take back what it has emitted.
Events older than the watermark on arrival come too late for it, and a completed order may
change again after it was applied. ``read_pairs`` therefore takes the pairs of accounts with such
events from the batch form (``order_fill_pairing``) instead.

State is kept by ``applyInPandasWithState`` in the stream checkpoint, so a restart
resumes without re-emitting pairs.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from thetadesk.functions.timecols import epoch_micros
from thetadesk.operators import orders as order_ops
from thetadesk.sources.accounts import unify_order_events
from thetadesk.sources.tables import Tables

OUTPUT_SCHEMA = "account_id long, sell_order_id string, buy_order_id string, buy_price double, sell_price double"
OUTPUT_COLUMNS = [c.split()[0] for c in OUTPUT_SCHEMA.split(", ")]
STATE_SCHEMA = "held string, waiting string"
EVENT_FIELDS = ["event_id", "order_id", "side", "status", "average_price", "ts_us", "ev_ms"]


def pair_fill_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pairs the stream has emitted once every event is past the watermark: the batch
    pairing over the whole order log, orphans included."""
    states = order_ops.latest_order_state(Tables(spark, data_dir).order_events)
    return order_ops.order_fill_pairing(states).select("account_id", "sell_order_id", "buy_order_id")


def prepare_events(events: DataFrame) -> DataFrame:
    """Each event as one JSON text in the unified dialect, with the wall time in micros that orders
    events, beside its account and event time. Python gets every account's rows apart, which costs
    more the more columns they have."""
    ev = unify_order_events(events)
    event_time = F.col("order_timestamp").cast("timestamp")
    own = {"ts_us": epoch_micros(F.col("order_timestamp")), "ev_ms": F.unix_millis(event_time)}
    event = F.to_json(F.struct(*[own.get(c, F.col(c)).alias(c) for c in EVENT_FIELDS]), {"ignoreNullFields": "false"})
    return ev.select("account_id", event_time.alias("event_time"), event.alias("event"))


def _apply(key, pdfs, state):
    held, current = None, {}
    if state.exists:
        held, waiting = map(json.loads, state.get)
        current = {c["order_id"]: c for c in waiting}
    watermark = state.getCurrentWatermarkMs()
    for pdf in pdfs:
        for rec in map(json.loads, pdf["event"]):
            if watermark > 0 and rec["ev_ms"] < watermark:
                continue
            c = current.get(rec["order_id"])
            if c is None or (rec["ts_us"], rec["event_id"]) > (c["ts_us"], c["event_id"]):
                current[rec["order_id"]] = rec
    final = sorted(
        (c for c in current.values() if watermark > 0 and c["ev_ms"] < watermark),
        key=lambda c: (c["ts_us"], c["order_id"]),
    )
    out = []
    for c in final:
        del current[c["order_id"]]
        if c["status"] != "COMPLETE":
            continue
        if c["side"] == "BUY":
            held = c
        elif c["side"] == "SELL":
            buy = held or {}
            out.append((int(key[0]), c["order_id"], buy.get("order_id"), buy.get("average_price"), c["average_price"]))
            held = None
    state.update((json.dumps(held), json.dumps(list(current.values()))))
    if current:
        state.setTimeoutTimestamp(max(min(c["ev_ms"] for c in current.values()), watermark) + 1)
    if out:
        yield pd.DataFrame(out, columns=OUTPUT_COLUMNS)


def pair_stream(events: DataFrame, watermark_delay: str = "10 minutes") -> DataFrame:
    """The stateful pairing plan over a stream of raw order events."""
    prepared = prepare_events(events).withWatermark("event_time", watermark_delay)
    return prepared.groupBy("account_id").applyInPandasWithState(
        _apply, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )


def start_fill_pairing_stream(
    spark: SparkSession,
    source_dir: str,
    out_path: str,
    checkpoint_path: str,
    watermark_delay: str = "10 minutes",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Pair the order events arriving as Parquet files in ``source_dir`` into ``out_path``."""
    schema = spark.read.parquet(source_dir).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    pairs = pair_stream(reader.parquet(source_dir), watermark_delay)
    writer = pairs.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.outputMode("append").start()


def accounts_to_pair_again(events: DataFrame, watermark_delay: str) -> DataFrame:
    """Accounts whose streamed pairs may be wrong: an event arrived more than ``watermark_delay`` after
    its time, or an order has a later event than its first completion."""
    late = F.col("received_at") - F.col("order_timestamp") > F.expr(f"INTERVAL {watermark_delay}")
    completed = F.min(F.when(F.col("status") == "COMPLETE", F.col("order_timestamp")))
    orders = unify_order_events(events).groupBy("account_id", "order_id").agg(F.max(late).alias("late"), (F.max("order_timestamp") > completed).alias("changed"))
    return orders.filter("late or changed").select("account_id").distinct()


def read_pairs(spark: SparkSession, events: DataFrame, out_path: str, watermark_delay: str = "10 minutes") -> DataFrame:
    """The pairs that the stream has written to ``out_path``, corrected for late events and for
    completed orders that changed again.

    Accounts with such events get the pairs of the whole order log ``events``; only their
    events are paired for that.
    """
    again = accounts_to_pair_again(events, watermark_delay)
    pairs = order_ops.order_fill_pairing(order_ops.latest_order_state(events.join(again, "account_id", "left_semi")))
    written = spark.read.schema(OUTPUT_SCHEMA).parquet(out_path)
    return written.join(again, "account_id", "left_anti").select(*OUTPUT_COLUMNS).unionByName(pairs.select(*OUTPUT_COLUMNS))
