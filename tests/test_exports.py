"""Raw trade exports (made-up CSV and XLSX files built in the test) load into the fills
layout, with the header found by content and the last column read as the expiry."""

import datetime as dt
import zipfile

from thetadesk.sources.exports import read_trade_exports

HEADER = ["Symbol", "ISIN", "Trade Date", "Exchange", "Segment", "Series", "Trade Type", "Auction", "Quantity", "Price",
          "Trade ID", "Order ID", "Order Execution Time", ""]


def write_csv(path):
    lines = [
        "Client ID,XX0000",  # made-up preamble
        "Tradebook for Equity and F&O,",
        "",
        ",".join(HEADER),
        "NIFTY24JAN21600CE,,2024-01-03,NFO,FO,,buy,,300,599.24,111,240103001,2024-01-03T11:27:35,2024-01-25",
        "NIFTY24JAN21950CE,,2024-01-03,NFO,FO,,sell,,150.0,224.67,112,240103002,2024-01-03 11:27:40,2024-01-25",
        ",,,,,,,,,,,,,",
        "INFY,INE009A01021,2024-01-03,NSE,EQ,EQ,buy,,10,1500,113,240103003,,",
    ]
    path.write_text("\n".join(lines) + "\n")


def sheet_xml(rows):
    def col(i):
        return chr(65 + i) if i < 26 else chr(64 + i // 26) + chr(65 + i % 26)

    out = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for i, (kind, v) in enumerate(row):
            if kind is None:
                continue
            ref = f"{col(i)}{r}"
            if kind == "s":
                cells.append(f'<c r="{ref}" t="s"><v>{v}</v></c>')
            elif kind == "inline":
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
        out.append(f'<row r="{r}">{"".join(cells)}</row>')
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    return f'<?xml version="1.0"?><worksheet xmlns="{ns}"><sheetData>{"".join(out)}</sheetData></worksheet>'


def write_xlsx(path):
    strings = [*HEADER[:-1], "Expiry", "NIFTY24FEB22000CE", "FO", "buy", "NFO"]
    idx = {s: i for i, s in enumerate(strings)}
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    sst = f'<?xml version="1.0"?><sst xmlns="{ns}">' + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>"
    header = [("s", idx[h]) for h in HEADER[:-1]] + [("s", idx["Expiry"])]
    # 45295 is 2024-01-04 as a spreadsheet serial day (45292 is 2024-01-01); .5 is noon
    row = [("s", idx["NIFTY24FEB22000CE"]), (None, None), ("n", 45295), ("s", idx["NFO"]), ("s", idx["FO"]), (None, None),
           ("s", idx["buy"]), (None, None), ("n", 50), ("n", 101.5), ("n", 221), ("inline", "240104009"), ("n", 45295.5),
           ("n", 45351)]
    rows = [[("inline", "Client ID")], [], header, row]
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/sharedStrings.xml", sst)
        z.writestr("xl/worksheets/sheet1.xml", sheet_xml(rows))


def test_csv_and_xlsx_exports_load_as_fills(spark, tmp_path):
    folder = tmp_path / "account=7"
    folder.mkdir()
    write_csv(folder / "week1.csv")
    write_xlsx(folder / "week2.xlsx")
    (folder / "notes.txt").write_text("not an export")
    rows = {(r["symbol"], r["trade_id"]): r for r in read_trade_exports(spark, str(tmp_path)).collect()}
    assert set(rows) == {("NIFTY24JAN21600CE", 111), ("NIFTY24JAN21950CE", 112), ("INFY", 113), ("NIFTY24FEB22000CE", 221)}
    a = rows[("NIFTY24JAN21600CE", 111)]
    assert (a["account_id"], a["row_no"], a["trade_date"], a["segment"], a["trade_type"]) == (7, 1, dt.date(2024, 1, 3), "FO", "buy")
    assert (a["quantity"], a["price"], a["order_id"]) == (300.0, 599.24, "240103001")
    assert a["order_execution_time"] == dt.datetime(2024, 1, 3, 11, 27, 35)
    assert a["expiry"] == dt.date(2024, 1, 25)
    assert rows[("INFY", 113)]["expiry"] is None and rows[("INFY", 113)]["order_execution_time"] is None
    assert rows[("INFY", 113)]["row_no"] == 4
    x = rows[("NIFTY24FEB22000CE", 221)]
    assert (x["trade_date"], x["expiry"], x["order_execution_time"]) == (dt.date(2024, 1, 4), dt.date(2024, 2, 29), dt.datetime(2024, 1, 4, 12, 0))
    assert x["export_file"].endswith("week2.xlsx") and x["order_id"] == "240104009"
