"""Import of the broker's trade export files, each one a row of a table with its bytes.

A file is a CSV or a one-sheet workbook. Both become rows of text cells on the executors; typing
and quarantine follow in Spark, so the format of a file makes no difference to its trades.
"""

from __future__ import annotations

import csv
import io

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thetadesk.operators.sequence import pick_row
from thetadesk.sources.exports import _xlsx_rows

HEADER_NEEDS = {"Symbol", "Trade Date", "Trade ID"}
#: Headings of the cells that are read, with the names that they get.
HEADINGS = {
    "Symbol": "symbol",
    "Trade Date": "trade_date",
    "Segment": "segment",
    "Trade Type": "trade_type",
    "Quantity": "quantity",
    "Price": "price",
    "Trade ID": "trade_id",
    "Order ID": "order_id",
    "Order Execution Time": "executed_at",
}
#: The column right of this one is the expiry, whatever its heading.
BEFORE_EXPIRY = "Order Execution Time"
RAW_COLUMNS = ["file_id", "file_name", "row_no", "cells", "reason"]
RAW_SCHEMA = "file_id long, file_name string, row_no int, cells map<string,string>, reason string"
TRADE_COLUMNS = ["trade_id", "account_id", "symbol", "trade_date", "trade_type", "quantity", "price", "order_id", "executed_at", "expiry"]


def file_rows(name: str, content: bytes) -> list[list[str]]:
    if name.lower().endswith(".csv"):
        return list(csv.reader(io.StringIO(content.decode("utf-8-sig"), newline="")))
    return _xlsx_rows(content)


def file_trades(name: str, content: bytes | None) -> tuple[list[tuple[int, dict[str, str]]], str | None]:
    """The filled rows below the header, with their place in the file and their cells by name, or
    the reason why the whole file is refused."""
    if not content:
        return [], "empty file"
    try:
        rows = file_rows(name, bytes(content))
    except Exception as error:  # whatever is wrong with the bytes, only this file is refused
        return [], f"unreadable: {type(error).__name__}"
    header = next((at for at, row in enumerate(rows) if HEADER_NEEDS <= {cell.strip() for cell in row}), None)
    if header is None:
        return [], "no header" if any(map(any, rows)) else "empty file"
    headings = [cell.strip() for cell in rows[header]]
    places = {name: headings.index(heading) for heading, name in HEADINGS.items() if heading in headings}
    if BEFORE_EXPIRY in headings:
        places["expiry"] = headings.index(BEFORE_EXPIRY) + 1
    found = []
    for at, row in enumerate(rows[header + 1 :], header + 2):
        if any(cell.strip() for cell in row):
            found.append((at, {name: row[k] for name, k in places.items() if k < len(row) and row[k].strip()}))
    return found, None


def decode_export_files(files: DataFrame) -> DataFrame:
    """One row per filled row of each file (``file_id``, ``file_name``, ``content``), or one with a ``reason`` for a refused file."""

    def run(batches):
        for batch in batches:
            for file_id, name, content in zip(batch["file_id"], batch["file_name"], batch["content"]):
                rows, reason = file_trades(name, content)
                out = [(file_id, name, None, None, reason)] if reason else [(file_id, name, at, cells, None) for at, cells in rows]
                yield pd.DataFrame(out, columns=RAW_COLUMNS).astype({"row_no": "Int32"})

    return files.select("file_id", "file_name", "content").mapInPandas(run, RAW_SCHEMA)


def whole_number(text: Column, kind: str) -> Column:
    """The number of texts such as ``150`` and ``150.0``; NULL if it isn't whole or doesn't fit."""
    number = F.trim(text).try_cast("decimal(38,6)")
    return F.when(number == F.floor(number), number.cast("string").try_cast("decimal(38,0)").try_cast(kind))


def typed_trades(rows: DataFrame) -> DataFrame:
    """Derivative trades (segment exactly FO) with typed columns and, for those that can't be kept, a ``reason``."""
    cell = lambda name: F.col("cells")[name]
    day = lambda name: F.when(F.trim(cell(name)).rlike(r"^\d{4}-\d{2}-\d{2}$"), F.trim(cell(name)).try_cast("date"))
    price = F.trim(cell("price")).try_cast("double")
    typed = rows.filter(F.col("reason").isNull() & (cell("segment") == "FO")).select(
        "file_id",
        "file_name",
        "row_no",
        whole_number(cell("trade_id"), "bigint").alias("trade_id"),
        F.regexp_extract("file_name", r"AC(\d+)", 1).try_cast("bigint").alias("account_id"),
        cell("symbol").alias("symbol"),
        day("trade_date").alias("trade_date"),
        cell("trade_type").alias("trade_type"),
        whole_number(cell("quantity"), "int").alias("quantity"),
        F.when(F.abs(price) < float("inf"), price).alias("price"),
        cell("order_id").alias("order_id"),
        F.trim(cell("executed_at")).try_cast("timestamp_ntz").alias("executed_at"),
        day("expiry").alias("expiry"),
    )
    needed = ["trade_id", "trade_date", "quantity", "price"]
    missing = F.concat_ws(", ", *[F.when(F.col(c).isNull(), F.lit(c)) for c in needed])
    return typed.withColumn("reason", F.when(missing != "", F.concat(F.lit("unreadable "), missing)))


def import_trade_exports(files: DataFrame) -> DataFrame:
    """The derivative trades of all files, each trade id once: from the file with the smallest name,
    there from its first row. Unreadable times and expiries are NULL; see ``export_rejects`` for
    what is left out."""
    kept = typed_trades(decode_export_files(files)).filter("reason is null")
    return pick_row(kept, ["trade_id"], F.struct("file_name", "row_no", "file_id")).select(*TRADE_COLUMNS)


def export_rejects(files: DataFrame) -> DataFrame:
    """Quarantine: refused files (``row_no`` NULL) and trade rows without a readable id, date, quantity or price."""
    rows = decode_export_files(files)
    columns = ["file_id", "file_name", "row_no", "reason"]
    return rows.filter("reason is not null").select(*columns).unionByName(typed_trades(rows).filter("reason is not null").select(*columns))
