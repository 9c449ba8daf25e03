"""Live stale-feed monitor: alert on processing time, even during a total outage.

Per feed, the state holds the latest arrival (wall time) and the last alert. Every call
of the state function evaluates the alert rule at the current processing time converted
to exchange wall time: the feed is silent when now - last arrival >= silence, and an
alert fires when the previous alert of the same day is at least a cool-down old. Each
call sets a processing-time timeout for the next instant an alert could fire, and Spark
runs a no-data micro-batch on every trigger for operators with processing-time
timeouts, so alerts keep firing when no tick arrives at all. A feed that never produced
data has no state and never alerts.

The batch form over stored ticks is ``thetadesk.operators.ticks.stale_feed_alerts``;
it evaluates the same rule at every instant of the recorded day.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from thetadesk.functions.timecols import MICROS_PER_DAY, MICROS_PER_SECOND, epoch_micros, micros_of
from thetadesk.params import MONITOR, MonitorParams

ALERT_SCHEMA = "feed_id long, alert_at timestamp_ntz, last_seen timestamp_ntz"
STATE_SCHEMA = "last_seen long, last_alert long"


def monitor_function(params: MonitorParams = MONITOR):
    """The per-feed state function of the live monitor for ``params``."""
    silence = params.silence_seconds * MICROS_PER_SECOND
    cool = params.cooldown_seconds * MICROS_PER_SECOND
    end_of_day = micros_of(params.observe_until)
    offset = params.exchange_utc_offset_minutes * 60 * MICROS_PER_SECOND

    def evaluate(key, pdfs, state):
        feed = int(key[0])
        last_seen, last_alert = (None, None)
        if state.exists:
            last_seen, last_alert = state.get
        for pdf in pdfs:
            if len(pdf):
                newest = int(pdf["arrival_us"].max())
                last_seen = newest if last_seen is None else max(last_seen, newest)
        now = state.getCurrentProcessingTimeMs() * 1000 + offset
        out = []
        if last_seen is not None and now // MICROS_PER_DAY == last_seen // MICROS_PER_DAY:
            if last_alert is not None and last_alert // MICROS_PER_DAY != now // MICROS_PER_DAY:
                last_alert = None
            in_hours = now % MICROS_PER_DAY <= end_of_day
            due = now - last_seen >= silence and (last_alert is None or now - last_alert >= cool)
            if in_hours and due:
                out.append((feed, now, last_seen))
                last_alert = now
        if last_seen is not None:
            state.update((last_seen, last_alert))
            next_at = last_seen + silence if last_alert is None else max(last_seen + silence, last_alert + cool)
            state.setTimeoutDuration(max((next_at - now) // 1000, 1000))
        frame = pd.DataFrame(out, columns=["feed_id", "alert_us", "seen_us"])
        yield pd.DataFrame(
            {
                "feed_id": frame["feed_id"].astype("int64"),
                "alert_at": frame["alert_us"].astype("int64").to_numpy().astype("datetime64[us]"),
                "last_seen": frame["seen_us"].astype("int64").to_numpy().astype("datetime64[us]"),
            }
        )

    return evaluate


def alert_stream(ticks: DataFrame, params: MonitorParams = MONITOR) -> DataFrame:
    """Live alerts over a stream of ticks; only feed and arrival time reach Python."""
    arrivals = ticks.select("feed_id", epoch_micros(F.col("received_at")).alias("arrival_us"))
    return arrivals.groupBy("feed_id").applyInPandasWithState(
        monitor_function(params), ALERT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.ProcessingTimeTimeout
    )


def start_stale_feed_stream(
    spark: SparkSession,
    source_dir: str,
    out_path: str,
    checkpoint_path: str,
    params: MonitorParams = MONITOR,
    poll: str = "10 seconds",
) -> StreamingQuery:
    """Watch the tick files arriving in ``source_dir`` and append alerts to ``out_path``.

    The trigger interval is the poll period; alert state lives in the checkpoint.
    """
    schema = spark.read.parquet(source_dir).schema
    ticks = spark.readStream.schema(schema).parquet(source_dir)
    return (
        alert_stream(ticks, params)
        .writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(processingTime=poll)
        .start()
    )

