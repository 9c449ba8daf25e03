"""Reader of archived tick batch files (pickled lists of tick records) into the ticks table.

A tick capture writes each received batch as one file named by its arrival time,
``YYYY-MM-DD-HH-MM-SS-ffffff.pickle``, holding a list of tick dicts. Spark lists and reads
the files (``binaryFile``) and ``mapInPandas`` decodes each one on an executor.

Unpickling can run code, so the decoder only resolves an allow-list of globals: date and
time classes and the pandas and numpy helpers that rebuild timestamps and scalars. Any
other global (a function call smuggled into the file) fails the file, which is reported
in ``error`` instead of being executed. Nested values (the order-book depth) leave the
decoder as JSON text and are typed by Spark with ``from_json``.
"""

from __future__ import annotations

import datetime as dt
import io
import json
import pickle

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOWED_GLOBALS = {
    ("datetime", "datetime"),
    ("datetime", "date"),
    ("datetime", "time"),
    ("datetime", "timedelta"),
    ("datetime", "timezone"),
    ("pandas._libs.tslibs.timestamps", "_unpickle_timestamp"),
    ("pandas._libs.tslibs.timedeltas", "_timedelta_unpickle"),
    ("numpy", "dtype"),
    ("numpy.core.multiarray", "scalar"),
    ("numpy._core.multiarray", "scalar"),
}
SCALARS = [
    ("instrument_token", "bigint"),
    ("mode", "string"),
    ("tradable", "boolean"),
    ("last_price", "double"),
    ("last_traded_quantity", "int"),
    ("average_traded_price", "double"),
    ("volume_traded", "bigint"),
    ("total_buy_quantity", "bigint"),
    ("total_sell_quantity", "bigint"),
    ("oi", "bigint"),
]
TIMES = ["exchange_timestamp", "last_trade_time"]
DEPTH_SCHEMA = "struct<buy: array<struct<price: double, quantity: bigint, orders: int>>, sell: array<struct<price: double, quantity: bigint, orders: int>>>"
RAW_SCHEMA = "path string, batch_file string, record string, error string"


class AllowListUnpickler(pickle.Unpickler):
    """An unpickler that resolves only the allow-listed globals."""

    def find_class(self, module: str, name: str):
        if (module, name) not in ALLOWED_GLOBALS:
            raise pickle.UnpicklingError(f"global {module}.{name} is not allowed")
        return super().find_class(module, name)


def _plain(value):
    """JSON-ready form of a decoded value: timestamps as wall-clock text, numpy scalars as
    Python numbers."""
    if isinstance(value, dict):
        return {str(k): _plain(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [_plain(v) for v in value]
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return value.item()
    return value


def _decode(batches):
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            name = path.rsplit("/", 1)[-1]
            try:
                records = AllowListUnpickler(io.BytesIO(bytes(content))).load()
                if not isinstance(records, list):
                    raise pickle.UnpicklingError("a batch file holds a list of ticks")
                out.extend((path, name, json.dumps(_plain(r)), None) for r in records)
            except Exception as e:
                out.append((path, name, None, f"{type(e).__name__}: {e}"))
        yield pd.DataFrame(out, columns=["path", "batch_file", "record", "error"])


def decode_tick_files(spark: SparkSession, path: str, glob: str = "*.pickle") -> DataFrame:
    """One row per tick record (JSON text) or per file that failed to decode (error)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    return files.select(F.col("path"), "content").mapInPandas(_decode, RAW_SCHEMA)


def read_tick_files(spark: SparkSession, path: str, glob: str = "*.pickle") -> DataFrame:
    """Ticks of every batch file under ``path`` in the ticks table layout.

    ``received_at`` is the arrival time in the file name (wall time, to the microsecond);
    ``feed_id`` comes from a ``feed=<id>`` folder in the path when there is one. Files that
    fail to decode are left out; ``decode_tick_files`` lists them with the error.
    """
    raw = decode_tick_files(spark, path, glob).filter(F.col("error").isNull())
    fields = [f"{name}: {ty}" for name, ty in SCALARS] + [f"{name}: string" for name in TIMES] + [f"depth: {DEPTH_SCHEMA}"]
    rec = F.from_json(F.col("record"), f"struct<{', '.join(fields)}>", {"mode": "PERMISSIVE"}).alias("r")
    arrival = F.to_timestamp_ntz(F.regexp_extract("batch_file", r"^([0-9-]+)\.pickle$", 1), F.lit("yyyy-MM-dd-HH-mm-ss-SSSSSS"))
    feed = F.regexp_extract("path", r"feed=([0-9]+)", 1).try_cast("bigint").alias("feed_id")
    parsed = raw.select("batch_file", arrival.alias("received_at"), feed, rec)
    return parsed.select(
        "batch_file",
        "received_at",
        "feed_id",
        *[F.col(f"r.{name}").alias(name) for name, _ in SCALARS],
        *[F.col(f"r.{name}").try_cast("timestamp_ntz").alias(name) for name in TIMES],
        F.col("r.depth").alias("depth"),
    )
