"""Import of archived tick batches: pickled lists of records, each file a row of a table with its bytes.

Unpickling can run code, so a file's instructions are read first and nothing is built unless all
of them only make lists, maps, text, numbers, booleans, None and date-times.
"""

from __future__ import annotations

import io
import math
import pickle
import pickletools
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thetadesk.sources.market import arrival_time

#: Instructions that build plain values, by their names in ``pickletools``.
PLAIN = set(
    "PROTO FRAME STOP MARK POP POP_MARK DUP NONE NEWTRUE NEWFALSE INT BININT BININT1 BININT2 LONG LONG1 LONG4 FLOAT BINFLOAT "
    "UNICODE BINUNICODE SHORT_BINUNICODE BINUNICODE8 EMPTY_LIST LIST APPEND APPENDS EMPTY_DICT DICT SETITEM SETITEMS "
    "PUT BINPUT LONG_BINPUT MEMOIZE GET BINGET LONG_BINGET".split()
)
#: Instructions that date-times need besides: their class, called with one packed value.
DATE_TIME = set("GLOBAL STACK_GLOBAL SHORT_BINBYTES BINBYTES TUPLE1 REDUCE".split())
VALUES = (str, int, float, bool, type(None), datetime)
TEXTS, NUMBERS = ["exchange", "tradingsymbol", "mode"], ["last_price_ticks", "volume_traded"]
RAW_COLUMNS = ["file_id", "file_name", "record_no", *TEXTS, *NUMBERS, "exchange_timestamp", "reason"]
RAW_SCHEMA = "file_id long, file_name string, record_no int, exchange string, tradingsymbol string, mode string, last_price_ticks double, volume_traded string, exchange_timestamp string, reason string"
TICK_COLUMNS = ["file_id", "record_no", "arrival_ts", "instrument_token", "exchange", "tradingsymbol", "mode", "last_price", "volume_traded", "exchange_timestamp"]


class Refused(Exception):
    """A file that isn't a batch of plain records."""


class DateTimeUnpickler(pickle.Unpickler):
    def find_class(self, module: str, name: str):
        if (module, name) != ("datetime", "datetime"):
            raise Refused(f"object of kind {module}.{name}")
        return datetime


def check_plain(value) -> None:
    """Refuse any value of another kind, at any depth. Shared and circular parts are seen once."""
    seen, left = set(), [value]
    while left:
        one = left.pop()
        if type(one) in VALUES:
            continue
        if type(one) not in (list, dict):
            raise Refused(f"object of kind {type(one).__name__}")
        if id(one) not in seen:
            seen.add(id(one))
            left.extend(one if type(one) is list else [*one.keys(), *one.values()])


def load_records(content: bytes | None) -> list[dict]:
    """The records of a batch file; ``Refused`` says why there are none."""
    content = bytes(content or b"")
    try:
        end = 0
        for code, _, end in pickletools.genops(content):
            if code.name not in PLAIN and code.name not in DATE_TIME:
                raise Refused(f"instruction {code.name}")
        if end + 1 != len(content):
            raise Refused("data after the end")
        records = DateTimeUnpickler(io.BytesIO(content)).load()
    except Refused:
        raise
    except Exception as error:  # broken bytes fail in many ways
        raise Refused("unreadable") from error
    check_plain(records)
    if type(records) is not list or any(type(r) is not dict for r in records):
        raise Refused("not a list of records")
    return records


def field(record: dict, name: str):
    """A field's value if it has the right kind; text for whole numbers and times, which Spark types exactly."""
    value = record.get(name)
    if name in TEXTS:
        return value if isinstance(value, str) else None
    if name == "exchange_timestamp":
        return value.replace(tzinfo=None).isoformat(sep=" ") if isinstance(value, datetime) else None
    if isinstance(value, bool) or not isinstance(value, (int, float)) or math.isnan(value):
        return None
    return str(value) if name == "volume_traded" else float(value)


def decode_tick_files(files: DataFrame) -> DataFrame:
    """One row per record of each file (``file_id``, ``file_name``, ``content``), or one with a ``reason`` for a refused file."""

    def run(batches):
        for batch in batches:
            for file_id, name, content in zip(batch["file_id"], batch["file_name"], batch["content"]):
                try:
                    out = [(file_id, name, k, *(field(r, f) for f in RAW_COLUMNS[3:-1]), None) for k, r in enumerate(load_records(content), 1)]
                except Refused as refused:
                    out = [(file_id, name, None, *[None] * 6, str(refused))]
                yield pd.DataFrame(out, columns=RAW_COLUMNS, dtype=object).astype({"file_id": "int64", "record_no": "Int32", "last_price_ticks": "Float64"})

    return files.select("file_id", "file_name", "content").mapInPandas(run, RAW_SCHEMA)


def import_tick_files(files: DataFrame, instruments: DataFrame) -> DataFrame:
    """One row per record of the readable files, in the order of the file (``record_no`` from 1).

    The files hold no instrument token: it is that of the only contract with the record's exchange
    and tradingsymbol, NULL without one or with several. See ``tick_file_rejects`` for refused files.
    """
    records = decode_tick_files(files).filter("reason is null")
    known = instruments.groupBy("exchange", "tradingsymbol").agg(F.min("instrument_token").alias("instrument_token"), F.max("instrument_token").alias("_most"))
    known = known.filter("instrument_token = _most").drop("_most")
    return records.join(known, ["exchange", "tradingsymbol"], "left").withColumns(
        {
            "arrival_ts": arrival_time(F.col("file_name")),
            "last_price": F.col("last_price_ticks"),
            "volume_traded": F.col("volume_traded").try_cast("decimal(38,4)").try_cast("bigint"),
            "exchange_timestamp": F.col("exchange_timestamp").try_cast("timestamp_ntz"),
        }
    ).select(*TICK_COLUMNS)


def tick_file_rejects(files: DataFrame) -> DataFrame:
    """Quarantine: every refused file with the reason."""
    return decode_tick_files(files).filter("reason is not null").select("file_id", "file_name", "reason")
