"""Frames that cross borders, and decisions that later bars never change, on made-up bars."""

import random

import pytest
from pyspark.sql import functions as F

from barwise.operators.sequence import with_row_frames
from barwise.plans.decisions import barrier_outcomes, last_closed_bars, snapshots_of
from tests import fixtures

BARS = "symbol string, timeframe string, time long, open double, high double, low double, close double, real_volume long"
START = 1704186000 - 1704186000 % 86400 + 9 * 3600


@pytest.mark.parametrize("rows_before", [1, 4, 11])
def test_frames_cross_the_borders_of_blocks(spark, rows_before):
    rng = random.Random(rows_before)
    times = {s: sorted(rng.sample(range(4000), 80)) for s in "AB"}
    rows = [(s, t, t // 50, rng.randint(0, 9)) for s in times for t in times[s]]
    df = spark.createDataFrame(rows, "s string, t long, segment long, v long")
    values = {"total": F.sum("v"), "n": F.count(F.lit(1))}
    got = with_row_frames(df, ["s"], "t", "segment", rows_before, values, block_rows=13)
    found = {(r["s"], r["t"]): (r["total"], r["n"]) for r in got.collect()}
    assert got.count() == len(rows)
    for s in times:
        of = [r for r in rows if r[0] == s]
        for i, r in enumerate(of):
            frame = [x[3] for x in of[max(0, i - rows_before) : i + 1]]
            assert found[s, r[1]] == (sum(frame), len(frame))


def made_up_bars():
    rng = random.Random(6)
    bars = []
    for day in range(25):
        for timeframe, minutes in (("M5", 5), ("M15", 15), ("H1", 60), ("D1", 1440)):
            start = START + day * 86400 - (9 * 3600 if timeframe == "D1" else 0)
            for i in range(0, 540 if timeframe != "D1" else 1, minutes):
                if rng.random() < 0.9:
                    low = rng.uniform(90, 100)
                    prices = [rng.uniform(low, low + 9) for _ in range(2)]
                    bars.append(("A", timeframe, start + 60 * i, prices[0], low + 9, low, prices[1], rng.randint(0, 50)))
    return bars


def test_later_bars_never_change_a_row(spark):
    bars = made_up_bars()
    length = {"M5": 300, "M15": 900, "H1": 3600, "D1": 86400}
    now = START + 20 * 86400 + 4 * 3600
    changed = [b if b[2] + length[b[1]] <= now else (*b[:3], 1.0, 999.0, 0.5, 500.0, 7777) for b in bars]

    def known(rows):
        frame = spark.createDataFrame(rows, BARS)
        moments = snapshots_of(frame.where("timeframe in ('M5', 'M15')")).where(F.col("time") + 900 <= now)
        context = last_closed_bars(frame, "M5", ("H1", "D1")).where(F.col("time") <= now - 300)
        return sorted(map(tuple, moments.collect())), sorted(map(tuple, context.collect()), key=str)

    before, after = known(bars), known(changed)
    assert before == after and len(before[0]) > 400 and len(before[1]) > 1800


def test_context_at_the_end_of_a_bar(spark):
    bars = [("A", "M15", START + 900 * i, 1.0, 1.0, 1.0, 1.0, 1) for i in range(2, 5)]
    bars += [("A", "H1", START + 3600 * i, 1.0, 1.0, 1.0, 10.0 + i, 1) for i in range(2)]
    found = last_closed_bars(spark.createDataFrame(bars, BARS), "M15", ("H1",), at_end=True)
    assert {r.time - START: r.h1_close for r in found.collect()} == {1800: None, 2700: 10.0, 3600: 10.0}


def test_decisions_after_the_last_bar_of_a_day_have_no_outcome(spark):
    last = START + 24 * 86400 + 4 * 3600
    bars = [b for b in made_up_bars() if b[1] == "M15" or b[1] == "M5" and b[2] <= last]
    rows = []
    for file_id, timeframe in enumerate(("M5", "M15")):
        values = [(t, o, h, low, c, 1, 1, v) for _, tf, t, o, h, low, c, v in bars if tf == timeframe]
        values = [(t, min(o, h), h, low, min(c, h), *rest) for t, o, h, low, c, *rest in values]
        rows += fixtures.lines_of(values, "A", timeframe, file_id, len(rows))
    files = [fixtures.file_row(i, "A", timeframe) for i, timeframe in enumerate(("M5", "M15"))]
    root = fixtures.write_root(spark, files=files, rows=rows)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # joins of large tables test their conditions in another order
    try:
        times = [r.time for r in barrier_outcomes(spark, root).where("label is not null").select("time").collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(times) > 400 and last - 1800 <= max(times) <= last - 900
