"""Reader of raw broker trade exports (CSV or XLSX files) into the ``fills`` table shape.

An export starts with a preamble (account details, report period), then a header row
whose cells name the columns (Symbol, Trade Date, Exchange, Segment, Trade Type,
Quantity, Price, Trade ID, Order ID, Order Execution Time) and whose last column is the
expiry, whatever its header says. The header is found by content, not by position.

Files are listed and read by Spark (``binaryFile``), and each file is decoded on an
executor by ``mapInPandas``: one file is one small document, so decoding stays per file
and in parallel across files. XLSX workbooks are read with ``zipfile`` and
``xml.etree`` (first worksheet, shared strings, inline strings and numbers); cells leave
the decoder as text, and all typing happens afterwards in Spark expressions. Dates
stored as spreadsheet serial numbers (days since 1899-12-30) are recognised there.
"""

from __future__ import annotations

import csv
import io
import re
import zipfile
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_SCHEMA = "export_file string, row_no int, cells map<string,string>"
HEADER_NAMES = {
    "symbol": "symbol",
    "trade date": "trade_date",
    "exchange": "exchange",
    "segment": "segment",
    "trade type": "trade_type",
    "quantity": "quantity",
    "price": "price",
    "trade id": "trade_id",
    "order id": "order_id",
    "order execution time": "order_execution_time",
}
REQUIRED = {"symbol", "trade_type", "quantity", "price"}
NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _column_index(ref: str) -> int:
    letters = CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _xlsx_rows(content: bytes) -> list[list[str]]:
    """Cell texts of the first worksheet, row by row, with empty cells as ''."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t")))
        sheets = sorted(n for n in names if re.fullmatch(r"xl/worksheets/sheet[0-9]+\.xml", n))
        if not sheets:
            return []
        root = ElementTree.fromstring(z.read(sheets[0]))
    rows: list[list[str]] = []
    for row in root.iter(f"{{{NS['m']}}}row"):
        # Rows without cells are left out of the sheet; row numbers count them.
        rows.extend([] for _ in range(int(row.get("r", len(rows) + 1)) - 1 - len(rows)))
        cells: dict[int, str] = {}
        for c in row.findall("m:c", NS):
            kind = c.get("t")
            v = c.find("m:v", NS)
            if kind == "s" and v is not None:
                text = shared[int(v.text)]
            elif kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{NS['m']}}}t"))
            else:
                text = v.text if v is not None and v.text is not None else ""
            cells[_column_index(c.get("r"))] = text
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i, "") for i in range(width)])
    return rows


def _csv_rows(content: bytes) -> list[list[str]]:
    text = content.decode("utf-8-sig", errors="replace")
    return [list(r) for r in csv.reader(io.StringIO(text))]


def _header_at(rows: list[list[str]]) -> int | None:
    for i, row in enumerate(rows):
        names = {HEADER_NAMES.get(c.strip().lower()) for c in row}
        if REQUIRED <= names:
            return i
    return None


def _records(path: str, content: bytes) -> list[tuple[str, int, dict[str, str]]]:
    rows = _xlsx_rows(content) if path.lower().endswith(".xlsx") else _csv_rows(content)
    h = _header_at(rows)
    if h is None:
        return []
    header = rows[h]

    def used(row: list[str]) -> int:
        return max((i + 1 for i, c in enumerate(row) if c.strip()), default=0)

    width = max([used(header), *[used(r) for r in rows[h + 1 :]]])
    keys = []
    for i in range(width):
        name = header[i].strip().lower() if i < len(header) else ""
        keys.append("expiry" if i == width - 1 else HEADER_NAMES.get(name))
    out = []
    for n, row in enumerate(rows[h + 1 :], start=1):
        if not any(c.strip() for c in row):
            continue
        values = {k: (row[i].strip() if i < len(row) else "") for i, k in enumerate(keys) if k}
        out.append((path, n, values))
    return out


def _decode(batches):
    for pdf in batches:
        recs = []
        for path, content in zip(pdf["path"], pdf["content"]):
            recs.extend(_records(path, bytes(content)))
        yield pd.DataFrame(recs, columns=["export_file", "row_no", "cells"])


def _serial_or_text_date(text: Column) -> Column:
    """A date from spreadsheet serial days or from yyyy-MM-dd / dd-MM-yyyy / dd-MMM-yyyy text."""
    t = F.trim(text)
    serial = F.date_add(F.lit("1899-12-30").cast("date"), F.floor(t.try_cast("double")).cast("int"))
    return F.when(t.rlike(r"^[0-9]+(\.[0-9]+)?$"), serial).otherwise(
        F.coalesce(
            F.try_to_date(t, "yyyy-MM-dd"),
            F.try_to_date(t, "dd-MM-yyyy"),
            F.try_to_date(t, "dd-MMM-yyyy"),
            F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"),
        )
    )


def _serial_or_text_time(text: Column) -> Column:
    """A wall-clock timestamp from spreadsheet serial days (with fraction) or ISO-like text."""
    t = F.trim(text)
    micros = (t.try_cast("double") * F.lit(86_400_000_000.0)).cast("bigint")
    serial = F.timestamp_add("MICROSECOND", micros, F.lit("1899-12-30 00:00:00").cast("timestamp_ntz"))
    iso = F.regexp_replace(t, "T", " ")
    return F.when(t.rlike(r"^[0-9]+(\.[0-9]+)?$"), serial).otherwise(iso.try_cast("timestamp_ntz"))


def read_trade_exports(spark: SparkSession, path: str, glob: str = "*.{csv,xlsx,CSV,XLSX}") -> DataFrame:
    """Trade rows of every export under ``path``, in the ``fills`` column layout.

    ``account_id`` comes from an ``account=<id>`` folder in the file path (NULL without
    one); ``row_no`` is the row's position after the header. Missing or unparsable cells
    are NULL; rows without a symbol are dropped.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    raw = files.select("path", "content").mapInPandas(_decode, RAW_SCHEMA)
    c = F.col("cells")
    trades = raw.select(
        F.element_at(c, "trade_id").try_cast("bigint").alias("trade_id"),
        F.regexp_extract("export_file", r"account=([0-9]+)", 1).try_cast("bigint").alias("account_id"),
        "export_file",
        "row_no",
        F.upper(F.trim(F.element_at(c, "symbol"))).alias("symbol"),
        _serial_or_text_date(F.element_at(c, "trade_date")).alias("trade_date"),
        F.trim(F.element_at(c, "exchange")).alias("exchange"),
        F.trim(F.element_at(c, "segment")).alias("segment"),
        F.lower(F.trim(F.element_at(c, "trade_type"))).alias("trade_type"),
        F.trim(F.element_at(c, "quantity")).try_cast("double").alias("quantity"),
        F.trim(F.element_at(c, "price")).try_cast("double").alias("price"),
        F.trim(F.element_at(c, "order_id")).alias("order_id"),
        _serial_or_text_time(F.element_at(c, "order_execution_time")).alias("order_execution_time"),
        _serial_or_text_date(F.element_at(c, "expiry")).alias("expiry"),
    )
    return trades.filter(F.col("symbol").isNotNull() & (F.col("symbol") != ""))
