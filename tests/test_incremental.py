"""Merging batches into the processed layer: results equal one run over all lines, other time ranges keep their files."""

import os
import random

import pytest

from barwise.plans.incremental import IncrementalLayer, stored_layer
from barwise.plans.preprocess import process_lines

HEADER = "time,open,high,low,close,tick_volume,spread,real_volume"
LINES = "seq long, file_id long, symbol string, timeframe string, time long, open double, high double, low double, close double, tick_volume long, spread long, real_volume long"
DAY = 86400


def line(seq, time, close, symbol="A"):
    return (seq, 1, symbol, "M5", time, close - 1.0, close + 2.0, close - 2.0, float(close), 1, 1, 1)


def files_of(layer):
    found = {}
    for folder, _, names in os.walk(layer):
        for name in names:
            if name.endswith(".parquet"):
                path = os.path.join(folder, name)
                found[path] = os.stat(path).st_mtime_ns
    return found


@pytest.fixture()
def files(spark):
    return spark.createDataFrame([(1, "A", "M5", HEADER), (2, "A", "M5", "time,open")], "file_id long, symbol string, timeframe string, header string")


def test_random_batches_equal_one_run_over_all_lines(spark, tmp_out, files):
    # Made-up bars over four months with revisions, late bars, gaps of weeks and a bar without a time.
    rng = random.Random(2)
    lines = [line(i, rng.choice([None, *(300 * rng.randint(0, 30000) for _ in range(60))]), rng.randint(5, 99), rng.choice("AB")) for i in range(240)]
    batches = [lines[:100], lines[100:101], [], lines[101:200], lines[200:]]
    layer = IncrementalLayer(spark, tmp_out)
    assert layer.current().count() == 0
    done = []
    for k, batch in enumerate(batches):
        assert layer.merge(k, spark.createDataFrame(batch, LINES), files)
        done += batch
        want = process_lines(spark.createDataFrame(done, LINES))
        got = stored_layer(spark, layer.layer).select(*want.columns)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty(), k
    assert not layer.merge(len(batches) - 1, spark.createDataFrame(lines, LINES), files)


def test_one_bar_leaves_other_time_ranges_untouched(spark, tmp_out, files):
    layer = IncrementalLayer(spark, tmp_out)
    bars = [line(i, i * DAY, 50 + i % 7) for i in range(100)]
    layer.merge(0, spark.createDataFrame(bars, LINES), files)
    before = files_of(layer.layer)
    assert len(before) > 5
    layer.merge(1, spark.createDataFrame([line(500, 50 * DAY, 77)], LINES), files)
    after = files_of(layer.layer)
    assert len(after) == len(before) and len(set(before.items()) - set(after.items())) == 1
    # The last bar of a range also changes the first one of the next range.
    ends = stored_layer(spark, layer.layer).groupBy("time_range").agg({"time": "max"}).collect()
    last = next(r["max(time)"] for r in ends if r["time_range"] == 2)
    layer.merge(2, spark.createDataFrame([line(501, last, 99)], LINES), files)
    assert len(set(after.items()) - set(files_of(layer.layer).items())) == 2
    following = stored_layer(spark, layer.layer).where(f"time = {last + DAY}").first()
    assert following["gap_points"] == following["open"] - 99


def test_lines_of_rejected_files_are_left_out(spark, tmp_out, files):
    layer = IncrementalLayer(spark, tmp_out)
    rejected = [(0, 2, "A", "M5", 0, 1.0, 1.0, 1.0, 1.0, 1, 1, 1)]
    layer.merge(0, spark.createDataFrame(rejected, LINES), files)
    assert layer.current().count() == 0
