"""Loaders for trade exports and exported ledger sheets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thetadesk.operators.sequence import global_sequence, pick_row

TRADE_COLUMNS = [
    "trade_id",
    "account_id",
    "symbol",
    "trade_date",
    "segment",
    "trade_type",
    "quantity",
    "price",
    "executed_at",
    "expiry",
]


def dedupe_trades(fills: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each trade once: a trade_id exported in several rows keeps the row with the smallest
    (export_file, row_no). Exact repeats collapse with it.

    ``columns`` limits the kept columns (trade_id, export_file and row_no are always kept),
    so the scan reads and the shuffle moves only what the caller uses.
    """
    if columns is not None:
        keep = ["trade_id", "export_file", "row_no"]
        fills = fills.select(*keep, *[c for c in columns if c not in keep])
    return pick_row(fills, ["trade_id"], F.struct("export_file", "row_no"))


def load_tradebooks(fills: DataFrame) -> DataFrame:
    """Typed trades, each once, with ``seq`` = 1-based position by (export_file, row_no).

    The numbering is a distributed range-partitioned count (see ``global_sequence``), not a
    window over the whole table.
    """
    trades = (
        dedupe_trades(fills, [c if c != "executed_at" else "order_execution_time" for c in TRADE_COLUMNS])
        .withColumn("quantity", F.col("quantity").cast("decimal(18,4)").cast("int"))
        .withColumnRenamed("order_execution_time", "executed_at")
    )
    numbered = global_sequence(trades, ["export_file", "row_no", "trade_id"])
    return numbered.select(*TRADE_COLUMNS, "seq")


def _is_blank(c: Column) -> Column:
    return F.coalesce(F.trim(c), F.lit("")) == ""


def cut_at_first_blank(cells: Column) -> Column:
    """The cells before the first empty (or NULL) cell."""
    first_blank = F.array_position(F.transform(cells, _is_blank), True)
    return F.when(first_blank > 0, F.slice(cells, F.lit(1), first_blank - 1)).otherwise(cells)


TS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_int(text: Column) -> Column:
    """Integer from text such as ``100`` or ``100.0``; NULL when unparsable."""
    return F.trim(text).try_cast("decimal(20,4)").cast("bigint").cast("int")


def parse_number(text: Column) -> Column:
    return F.trim(text).try_cast("double")


def parse_wall_ts(text: Column) -> Column:
    t = F.trim(text)
    return F.when(t.rlike(TS_TEXT), t.try_cast("timestamp_ntz"))


UPDATED_AT = r"(?i)updated at:\s*([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})"


def sheet_rows(ledger_rows: DataFrame, sheet: str, first_data_row: int) -> DataFrame:
    rows = ledger_rows.filter((F.col("sheet") == sheet) & (F.col("row_no") >= first_data_row))
    return rows.withColumn("cut", cut_at_first_blank(F.col("cells"))).filter(F.size("cut") >= 4)


def load_position_grid(ledger_rows: DataFrame) -> DataFrame:
    """Typed legs of the positions sheet: every row after the header row (row 1).

    Columns label, qty, entry_ts, entry_price, current_price, spread_number; a row is cut at
    its first empty cell and dropped when fewer than four cells remain.
    """
    rows = sheet_rows(ledger_rows, "positions", 2)
    c = F.col("cut")
    return rows.select(
        "account_id",
        "row_no",
        F.get(c, 0).alias("label"),
        parse_int(F.get(c, 1)).alias("qty"),
        parse_wall_ts(F.get(c, 2)).alias("entry_ts"),
        parse_number(F.get(c, 3)).alias("entry_price"),
        parse_number(F.get(c, 4)).alias("current_price"),
        parse_int(F.get(c, 5)).alias("spread_number"),
    )


def load_spread_grid(ledger_rows: DataFrame) -> DataFrame:
    """Typed rows of the spreads sheet, after its title row (1) and header row (2).

    Columns label, units, entry_ts, pnl, max_loss, spread_number.
    """
    rows = sheet_rows(ledger_rows, "spreads", 3)
    c = F.col("cut")
    return rows.select(
        "account_id",
        "row_no",
        F.get(c, 0).alias("label"),
        parse_int(F.get(c, 1)).alias("units"),
        parse_wall_ts(F.get(c, 2)).alias("entry_ts"),
        parse_number(F.get(c, 3)).alias("pnl"),
        parse_number(F.get(c, 4)).alias("max_loss"),
        parse_int(F.get(c, 5)).alias("spread_number"),
    )


def load_spread_report(ledger_rows: DataFrame) -> DataFrame:
    """The columns of ``load_spread_grid`` for every row of the spreads sheet whose first cell is not
    empty. An empty cell is NULL and does not hide those after it, so a spread without a P/L stays."""
    rows = ledger_rows.filter((F.col("sheet") == "spreads") & (F.col("row_no") >= 3))
    cell = lambda k: F.get("cells", F.lit(k))
    return rows.filter(~_is_blank(cell(0))).select(
        "account_id",
        "row_no",
        cell(0).alias("label"),
        parse_int(cell(1)).alias("units"),
        parse_wall_ts(cell(2)).alias("entry_ts"),
        parse_number(cell(3)).alias("pnl"),
        parse_number(cell(4)).alias("max_loss"),
        parse_int(cell(5)).alias("spread_number"),
    )


def sheet_spread_numbers(ledger_rows: DataFrame) -> DataFrame:
    """Every spread number that stands in a spreads sheet, also on rows with empty cells before it."""
    rows = ledger_rows.filter((F.col("sheet") == "spreads") & (F.col("row_no") >= 3))
    return rows.select("account_id", parse_int(F.get("cells", F.lit(5))).alias("spread_number")).filter("spread_number is not null")


def sheet_accounts(ledger_rows: DataFrame, sheet: str = "spreads") -> DataFrame:
    """Accounts that exported the given sheet, with or without data rows."""
    return ledger_rows.filter(F.col("sheet") == sheet).select("account_id").distinct()


def sheet_update_stamps(ledger_rows: DataFrame) -> DataFrame:
    """Per account and sheet: the time in the ``Updated At:`` cell (the ninth) of its first row,
    NULL without a readable one, the latest export time, and the whole seconds between them."""
    text = F.regexp_extract(F.get("cells", F.lit(8)), UPDATED_AT, 1).try_cast("timestamp_ntz")
    found = ledger_rows.groupBy("account_id", "sheet").agg(F.max(F.when(F.col("row_no") == 1, text)).alias("updated_at"), F.max("exported_at").alias("exported_at"))
    micros = F.timestamp_diff("MICROSECOND", F.col("updated_at"), F.col("exported_at"))
    return found.withColumn("age_seconds", F.floor(micros / F.lit(1_000_000)).cast("bigint"))
