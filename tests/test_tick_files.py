"""Pickled tick batch files (made up in the test) load into the ticks layout, and a file
that asks the unpickler for any other global is reported, never run."""

import datetime as dt
import os
import pickle

import numpy as np
import pandas as pd

from thetadesk.sources.tick_files import decode_tick_files, read_tick_files


class Hostile:
    """Made-up hostile payload: unpickling it would create a marker file."""

    def __init__(self, marker):
        self.marker = marker

    def __reduce__(self):
        return (os.makedirs, (self.marker,))


def test_tick_batches_decode_and_hostile_files_are_refused(spark, tmp_path):
    folder = tmp_path / "feed=3"
    folder.mkdir()
    ticks = [
        {
            "tradable": True, "mode": "full", "instrument_token": np.int64(256265), "last_price": 21500.5,
            "last_traded_quantity": 50, "average_traded_price": 21490.0, "volume_traded": 1000, "total_buy_quantity": 10,
            "total_sell_quantity": 20, "oi": 5, "exchange_timestamp": dt.datetime(2024, 1, 3, 10, 0, 1),
            "last_trade_time": pd.Timestamp("2024-01-03 10:00:00"),
            "depth": {"buy": [{"price": 21500.0, "quantity": 75, "orders": 2}], "sell": []},
        },
        {"tradable": False, "mode": "ltp", "instrument_token": 256265, "last_price": 21501.0},
    ]
    (folder / "2024-01-03-10-00-02-123456.pickle").write_bytes(pickle.dumps(ticks))
    marker = tmp_path / "ran"
    (folder / "2024-01-03-10-00-03-000000.pickle").write_bytes(pickle.dumps([Hostile(str(marker))]))
    rows = read_tick_files(spark, str(tmp_path)).orderBy("mode").collect()
    assert not marker.exists()
    assert [r["mode"] for r in rows] == ["full", "ltp"]
    full, ltp = rows
    assert full["received_at"] == dt.datetime(2024, 1, 3, 10, 0, 2, 123456) and full["feed_id"] == 3
    assert (full["instrument_token"], full["last_price"], full["volume_traded"], full["oi"]) == (256265, 21500.5, 1000, 5)
    assert full["exchange_timestamp"] == dt.datetime(2024, 1, 3, 10, 0, 1)
    assert full["last_trade_time"] == dt.datetime(2024, 1, 3, 10, 0, 0)
    assert full["depth"]["buy"][0]["quantity"] == 75 and full["depth"]["sell"] == []
    assert ltp["volume_traded"] is None and ltp["depth"] is None
    errors = decode_tick_files(spark, str(tmp_path)).filter("error IS NOT NULL").collect()
    assert [r["batch_file"] for r in errors] == ["2024-01-03-10-00-03-000000.pickle"]
    assert "not allowed" in errors[0]["error"]


def test_tick_batch_files_feed_the_archive_loader(spark, tmp_path):
    from thetadesk.plans.ticks import load_tick_batch_files

    ticks = [{"tradable": True, "mode": "ltp", "instrument_token": 1, "last_price": 10.5}]
    (tmp_path / "2024-01-03-10-00-02-000001.pickle").write_bytes(pickle.dumps(ticks))
    row = load_tick_batch_files(spark, str(tmp_path)).first()
    assert row["arrival_ts"] == dt.datetime(2024, 1, 3, 10, 0, 2, 1) and row["last_price"] == 10.5
