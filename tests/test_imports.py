"""Importers of export and tick files, on files made up here."""

import datetime as dt
import io
import pickle
import zipfile
from types import SimpleNamespace

from test_exports import HEADER, sheet_xml

from thetadesk.plans import history
from thetadesk.sources import tick_imports, trade_imports

FILES = "file_id long, file_name string, content binary"
#: Rows of a made-up export: symbol, date, segment, side, quantity, price, trade id, order id, time, expiry.
TRADES = [
    ("NIFTY24JAN21600CE", "2024-01-03", "FO", "buy", "150.0", "599.24", "11", "a1", "2024-01-03T11:27:35", "2024-01-25"),
    ("NIFTY24JAN21600CE", "2024-01-03", "FO", "sell", "50", "1.5", "12", "a2", "soon", ""),
    ("INFY", "2024-01-03", "EQ", "buy", "n/a", "1500", "13", "a3", "", ""),
    ("", "", "", "", "", "", "", "", "", ""),
    ("X", "2024-01-03", "FO", "buy", "n/a", "2", "14", "", "", ""),
    ("X", "2024-01-03", "FO", "buy", "1.5", "", "15", "", "", ""),
    ("X", "2024-13-03", "FO", "buy", "1", "2", "", "", "", ""),
]


def sheet_of(trades):
    rows = [[""] * 14, ["Client ID", "AC7", *[""] * 12], HEADER]
    return rows + [[s, "", d, "NFO", g, "", t, "false", q, p, i, o, at, e] for s, d, g, t, q, p, i, o, at, e in trades]


def as_csv(trades, mark=b""):
    return mark + "\r\n".join(",".join(row) for row in sheet_of(trades)).encode()


def as_workbook(trades):
    numbers = lambda k, cell: (None if not cell else "n" if k in (8, 9) and cell[0].isdigit() else "inline", cell)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/worksheets/sheet1.xml", sheet_xml([[numbers(k, c) for k, c in enumerate(row)] for row in sheet_of(trades)]))
    return out.getvalue()


def test_workbooks_and_csv_files_give_the_same_trades(spark):
    want = [
        (11, 7, "NIFTY24JAN21600CE", dt.date(2024, 1, 3), "buy", 150, 599.24, "a1", dt.datetime(2024, 1, 3, 11, 27, 35), dt.date(2024, 1, 25)),
        (12, 7, "NIFTY24JAN21600CE", dt.date(2024, 1, 3), "sell", 50, 1.5, "a2", None, None),
    ]
    for name, content in (("t-AC7-x.csv", as_csv(TRADES, b"\xef\xbb\xbf")), ("t-AC7-x.xlsx", as_workbook(TRADES))):
        files = spark.createDataFrame([(1, name, content)], FILES)
        assert sorted(map(tuple, trade_imports.import_trade_exports(files).collect())) == want
        rejects = sorted(tuple(r) for r in trade_imports.export_rejects(files).collect())
        assert rejects == [(1, name, 8, "unreadable quantity"), (1, name, 9, "unreadable quantity, price"), (1, name, 10, "unreadable trade_id, trade_date")]


def test_repeated_trades_count_once_and_broken_files_are_set_aside(spark):
    first, again = TRADES[0], (*TRADES[0][:5], "700", *TRADES[0][6:])
    whole = as_workbook(TRADES)
    files = [(1, "b-AC7.csv", as_csv([again])), (2, "a-AC8.xlsx", as_workbook([TRADES[1], first, again])), (3, "c-AC7.xlsx", whole[: len(whole) // 2]), (4, "d.csv", b""), (5, "e.csv", None), (6, "f.csv", b"Symbol,Price\r\nX,1"), (7, "g.csv", b"\xff\xfe\x00"), (8, "h.csv", b",,\r\n")]
    files = spark.createDataFrame(files, FILES)
    got = trade_imports.import_trade_exports(files).collect()
    assert sorted((r["trade_id"], r["account_id"], r["price"]) for r in got) == [(11, 8, 599.24), (12, 8, 1.5)]
    assert {(r["file_id"], r["reason"].split(":")[0]) for r in trade_imports.export_rejects(files).collect()} == {(3, "unreadable"), (4, "empty file"), (5, "empty file"), (6, "no header"), (7, "unreadable"), (8, "empty file")}
    assert trade_imports.import_trade_exports(files.limit(0)).count() == 0


class Runs:
    """Made up: unpickling it would call ``print``."""

    def __reduce__(self):
        return print, ("must not run",)


def test_tick_files_are_read_or_refused_whole(spark, capfd):
    name, at = "2024-01-03-09-15-00-000123.pickle", dt.datetime(2024, 1, 3, 9, 14, 59, 5)
    tick = {"mode": "full", "last_price_ticks": 10.5, "volume_traded": 2**60 + 1, "exchange_timestamp": at, "tradingsymbol": "INFY", "exchange": "NSE"}
    circle = [{}]
    circle[0]["self"] = circle
    good = [tick, tick, {"tradingsymbol": float("nan"), "exchange": "NSE", "volume_traded": float("nan"), "last_price_ticks": True}, {"exchange": "NSE", "tradingsymbol": "TWO"}]
    bad = [Runs(), [SimpleNamespace(a=1)], [{"a": (1, 2)}], [{"a": b"x"}], [dt.datetime], {"a": 1}, [dt.date(2024, 1, 1)], [1]]
    files = [(0, name, pickle.dumps(good)), (1, "other", pickle.dumps([])), (2, name, pickle.dumps(good)[:-20]), (3, name, None), (4, name, pickle.dumps(circle))]
    files = spark.createDataFrame(files + [(10 + k, name, pickle.dumps(value)) for k, value in enumerate(bad)], FILES)
    master = spark.createDataFrame([(1, "NSE", "INFY"), (1, "NSE", "INFY"), (2, "BSE", "INFY"), (3, "NSE", "TWO"), (4, "NSE", "TWO")], "instrument_token long, exchange string, tradingsymbol string")
    got = sorted((tuple(r) for r in tick_imports.import_tick_files(files, master).collect()), key=lambda r: r[:2])
    arrival = dt.datetime(2024, 1, 3, 9, 15, 0, 123)
    first = (arrival, 1, "NSE", "INFY", "full", 10.5, 2**60 + 1, at)
    assert got == [(0, 1, *first), (0, 2, *first), (0, 3, arrival, None, "NSE", *[None] * 5), (0, 4, arrival, None, "NSE", "TWO", *[None] * 4), (4, 1, arrival, *[None] * 7)]
    refused = {r["file_id"]: r["reason"] for r in tick_imports.tick_file_rejects(files).collect()}
    assert set(refused) == {2, 3, *range(10, 10 + len(bad))} and all(refused.values())
    assert "must not run" not in "".join(capfd.readouterr())


def test_cash_histories_replace_earlier_output_and_leave_out_symbols_without_bars(spark, tmp_path):
    row = lambda symbol, minute, close: (symbol, 1, minute and dt.datetime(2024, 1, 3, 9, minute), close, close, close, close, 5)
    schema = "symbol string, instrument_token long, bar_ts timestamp_ntz, open double, high double, low double, close double, volume long"
    root = str(tmp_path)
    history.write_cash_histories(spark.createDataFrame([row("A", 15, 1.0), row("B", 15, 2.0), row("C", None, None)], schema), root)
    history.write_cash_histories(spark.createDataFrame([row("A", 20, 3.0)], schema), root)
    for rows in (spark.read.parquet(f"{root}/parquet"), spark.read.csv(f"{root}/csv", header=True, inferSchema=True)):
        assert sorted((r["symbol"], r["close"]) for r in rows.collect()) == [("A", 3.0), ("B", 2.0)]
