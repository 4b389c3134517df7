"""Small hand-made tables written as a tables root for the jobs to read.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

HEADER = "time,open,high,low,close,tick_volume,spread,real_volume"

INSTRUMENTS_SCHEMA = (
    "symbol string, root string, description string, exchange string, market_tz string, tick_size double, "
    "point_value double, currency string, first_trade_date date, expiry_date date"
)
FILES_SCHEMA = "file_id bigint, symbol string, timeframe string, path string, header string, size_bytes bigint, landed_at timestamp_ntz"
ROWS_SCHEMA = (
    "seq bigint, file_id bigint, line_no int, symbol string, timeframe string, time bigint, open double, high double, "
    "low double, close double, tick_volume bigint, spread bigint, real_volume bigint"
)
TICKS_SCHEMA = (
    "tick_id bigint, symbol string, time bigint, time_msc bigint, bid double, ask double, last double, volume bigint, "
    "volume_real double, flags int, received_at timestamp_ntz"
)

# Unsorted M5 lines with a duplicate, an intraday gap, a zero close, the
# 18:25 boundary and a new session (time, o, h, l, c, tick_volume, spread, real_volume).
GAP_LINES = [
    (1704186300, 105, 115, 100, 110, 20, 5, 200),
    (1704186000, 100, 110, 95, 105, 10, 5, 100),
    (1704186300, 110, 120, 105, 115, 25, 5, 250),
    (1704187200, 110, 115, 0, 0, 30, 10, 0),
    (1704219900, 100, 105, 95, 100, 5, 5, 50),
    (1704220200, 100, 100, 100, 100, 1, 0, 10),
    (1704272400, 120, 125, 115, 120, 40, 5, 400),
]

# Dirty lines; unparseable cells of the landed file are nulls here.
DIRTY_LINES = [
    (1704186000, 100, 110, 95, 105, 10, 5, 100),
    (1704186000, 100, 110, 95, 105, 10, 5, 100),
    (1704186300, 100, 90, 95, 92, 0, -1, 0),
    (1704187200, None, 110, 95, 120, 10, 5, None),
    (None, 100, 110, 95, 105, 10, 5, 100),
    (None, 0, 110, 0, 105, 10, 10, 100),
]


def _f(v):
    return None if v is None else float(v)


def lines_of(values, symbol="X", timeframe="M5", file_id=1, first_seq=0):
    out = []
    for i, (t, o, h, lo, c, tv, sp, rv) in enumerate(values):
        out.append((first_seq + i, file_id, i + 1, symbol, timeframe, t, _f(o), _f(h), _f(lo), _f(c), tv, sp, rv))
    return out


def file_row(file_id, symbol="X", timeframe="M5", header=HEADER, landed=dt.datetime(2024, 2, 1)):
    return (file_id, symbol, timeframe, f"landing/{symbol}_{timeframe}.csv", header, 1000, landed)


def instrument(symbol="X", first=dt.date(2024, 1, 1), expiry=dt.date(2024, 1, 31), tick_size=1.0):
    return (symbol, symbol[:3], "made up", "EX", "America/Sao_Paulo", tick_size, 1.0, "BRL", first, expiry)


def write_root(spark, instruments=(), files=(), rows=(), ticks=()) -> str:
    root = tempfile.mkdtemp(prefix="barwise-fixture-")
    for name, data, schema in (
        ("instruments", instruments, INSTRUMENTS_SCHEMA),
        ("candle_files", files, FILES_SCHEMA),
        ("candle_rows", rows, ROWS_SCHEMA),
        ("ticks", ticks, TICKS_SCHEMA),
    ):
        spark.createDataFrame(list(data), schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root
