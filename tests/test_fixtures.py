import datetime as dt

import pytest

from barwise.plans import candles, preprocess, quality, raw_audit
from tests import fixtures as fx


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


@pytest.fixture(scope="module")
def gap_root(spark):
    return fx.write_root(spark, [fx.instrument()], [fx.file_row(1)], fx.lines_of(fx.GAP_LINES))


@pytest.fixture(scope="module")
def dirty_root(spark):
    return fx.write_root(spark, [fx.instrument()], [fx.file_row(1)], fx.lines_of(fx.DIRTY_LINES))


@pytest.fixture(scope="module")
def summaries(spark, gap_root, dirty_root):
    def m5(root):
        return quality.raw_timeframe_summary(spark, root).where("timeframe = 'M5'").collect()[0]

    return {"clean": m5(gap_root), "dirty": m5(dirty_root)}


def test_gap_features_of_unsorted_lines(spark, gap_root):
    got = preprocess.processed_candles(spark, gap_root).orderBy("time").collect()
    assert [str(r["datetime_market"]) for r in got] == [
        "2024-01-02 09:00:00", "2024-01-02 09:05:00", "2024-01-02 09:20:00",
        "2024-01-02 18:25:00", "2024-01-02 18:30:00", "2024-01-03 09:00:00",
    ]
    assert [r["minutes_since_prev"] for r in got] == [None, 5, 15, 545, 5, 870]
    assert [r["has_time_gap"] for r in got] == [False, False, True, True, False, True]
    assert [r["is_session_start"] for r in got] == [True, False, False, False, False, True]
    assert [r["gap_points"] for r in got] == [None, 5, -5, 100, 0, 20]
    assert got[1]["gap_pct"] == pytest.approx(5 / 105) and got[2]["gap_pct"] == pytest.approx(-5 / 115)
    assert got[3]["gap_pct"] is None and got[5]["gap_pct"] == pytest.approx(0.2)
    assert [r["gap_abs"] for r in got] == [None, 5, 5, 100, 0, 20]
    assert [r["gap_direction"] for r in got] == [0, 1, -1, 1, 0, 1]
    # The revision (higher seq) of the repeated 09:05 bar wins.
    assert got[1]["close"] == 115
    assert got[0]["datetime_utc_to_market"] == dt.datetime(2024, 1, 2, 6, 0)


@pytest.mark.parametrize(
    "metric, clean, dirty",
    [
        ("rows", 7, 6), ("valid_time_rows", 7, 4), ("duplicate_time_rows", 1, 2),
        ("normalized_unique_time_rows", 6, 3), ("unique_days_raw_clock", 2, 1),
        ("raw_clock_official_pct", 85.7143, 100.0), ("utc_market_official_pct", 28.5714, 0.0),
        ("gap_rows", 3, 1), ("gap_rows_pct", 42.8571, 25.0), ("max_minutes_since_prev", 870.0, 15.0),
        ("real_volume_zero_pct", 14.2857, 33.3333), ("tick_volume_zero_pct", 0.0, 16.6667),
        ("spread_mean", 5.0, 4.8333), ("spread_p95", 8.5, 8.75), ("spread_max", 10.0, 10.0),
        ("spread_negative_rows", 0, 1), ("high_low_anomalies", 0, 1), ("high_price_anomalies", 0, 2),
        ("low_price_anomalies", 0, 1), ("non_positive_price_rows", 1, 1),
    ],
)
def test_raw_summary_of_clean_and_dirty_lines(summaries, metric, clean, dirty):
    assert summaries["clean"][metric] == pytest.approx(clean)
    assert summaries["dirty"][metric] == pytest.approx(dirty)


def test_dirty_lines_are_profiled_leniently(spark, dirty_root):
    assert _one(raw_audit.time_key_profile(spark, dirty_root))["duplicate_time_rows"] == 2


def test_missing_close_column_rejects_series_and_fires_rule(spark):
    header = "time,open,high,low,Close,tick_volume,spread,real_volume"
    root = fx.write_root(spark, [fx.instrument()], [fx.file_row(1, header=header)], fx.lines_of(fx.GAP_LINES))
    assert preprocess.processed_candles(spark, root).count() == 0
    rules = {r["rule"] for r in quality.quality_findings(spark, root).where("symbol = 'X'").collect()}
    assert "missing_columns" in rules
    missing = _one(candles.schema_check(spark, root))["missing"]
    assert missing == ["close"]
    with pytest.raises(ValueError, match="close"):
        candles.load_series_strict(spark, root, "X", "M5")


def test_reordered_and_extra_columns_give_the_same_layer(spark, gap_root):
    header = "time,close,open,low,high,spread,real_volume,tick_volume,comment"
    root = fx.write_root(spark, [fx.instrument()], [fx.file_row(1, header=header)], fx.lines_of(fx.GAP_LINES))
    a = preprocess.processed_candles(spark, root).orderBy("time").collect()
    b = preprocess.processed_candles(spark, gap_root).orderBy("time").collect()
    assert a == b


def test_header_only_file_gives_empty_layer_and_zero_profile(spark):
    root = fx.write_root(spark, [fx.instrument()], [fx.file_row(1)], [])
    assert preprocess.processed_candles(spark, root).count() == 0
    p = _one(raw_audit.time_key_profile(spark, root))
    assert (p["rows"], p["valid_time_rows"], p["duplicate_time_rows"], p["normalized_unique_time_rows"]) == (0, 0, 0, 0)


def test_missing_raw_timeframe_blocks(spark, gap_root):
    s = quality.raw_timeframe_summary(spark, gap_root).where("timeframe = 'D1'").collect()[0]
    assert s["raw_exists"] is False and s["rows"] == 0 and s["decision"] == "block_missing_raw"
    assert s["valid_time_rows"] is None
    v = _one(quality.quality_verdict(spark, gap_root))
    assert v["verdict"] == "blocked"
    fired = {r["rule"]: r["timeframes"] for r in quality.quality_findings(spark, gap_root).collect()}
    assert fired["missing_raw"] == sorted(["D1", "H1", "H4", "M15", "M30"])
    assert fired["missing_processed"] == sorted(["D1", "H1", "H4", "M15", "M30"])


def test_unknown_timeframe_raises(spark):
    root = fx.write_root(spark, [fx.instrument()], [fx.file_row(1, timeframe="M1")], fx.lines_of(fx.GAP_LINES, timeframe="M1"))
    with pytest.raises(Exception, match="unknown timeframe"):
        preprocess.processed_candles(spark, root).collect()


def test_overlapping_extracts_first_versus_last(spark, gap_root):
    first = {r["time"]: r["close"] for r in candles.dedup_keep_first(spark, gap_root).collect()}
    last = {r["time"]: r["close"] for r in candles.dedup_keep_last(spark, gap_root).collect()}
    assert first[1704186300] == 110 and last[1704186300] == 115


def test_session_window_boundaries(spark):
    base = 1704153600  # 2024-01-02 00:00:00 on the market clock
    times = [base + 8 * 3600 + 59 * 60 + 59, base + 9 * 3600, base + 18 * 3600 + 25 * 60, base + 18 * 3600 + 25 * 60 + 1]
    lines = fx.lines_of([(t, 1, 1, 1, 1, 1, 1, 1) for t in times])
    root = fx.write_root(spark, [fx.instrument()], [fx.file_row(1)], lines)
    kept = sorted(r["time"] for r in candles.session_window_filter(spark, root).collect())
    assert kept == times[1:3]


@pytest.mark.parametrize("raw, utc, want", [(95, 80, "raw_clock"), (95, 80.0001, "review"), (80, 95, "utc_to_market")])
def test_clock_interpretation_thresholds(spark, raw, utc, want):
    from pyspark.sql import functions as F

    from barwise.operators.raw_metrics import interpretation

    df = spark.createDataFrame([("M5", float(raw), float(utc))], "timeframe string, r double, u double")
    assert df.select(interpretation(F.col("timeframe"), F.col("r"), F.col("u"))).first()[0] == want


def test_zero_real_volume_exactly_twenty_percent_does_not_warn(spark):
    values = [(1704186000 + 300 * i, 1, 1, 1, 1, 1, 1, 0 if i == 0 else 5) for i in range(5)]
    root = fx.write_root(spark, [fx.instrument()], [fx.file_row(1)], fx.lines_of(values))
    s = quality.raw_timeframe_summary(spark, root).where("timeframe = 'M5'").first()
    assert s["real_volume_zero_pct"] == 20.0
    rules = {r["rule"] for r in quality.quality_findings(spark, root).collect()}
    assert "zero_real_volume" not in rules


def test_lookback_start_on_leap_day():
    assert candles.lookback_start(dt.datetime(2024, 2, 29), 1) == dt.datetime(2023, 2, 28)
    assert candles.lookback_start(dt.datetime(2024, 2, 29), 4) == dt.datetime(2020, 2, 29)


def test_more_than_limit_equal_gaps_keep_the_earliest(spark):
    values = [(1704186000 + 600 * i, 1, 1, 1, 1, 1, 1, 1) for i in range(40)]
    root = fx.write_root(spark, [fx.instrument()], [fx.file_row(1)], fx.lines_of(values))
    got = raw_audit.gap_extremes(spark, root).orderBy("datetime_raw_clock").collect()
    assert len(got) == 25
    assert got[0]["datetime_raw_clock"] == dt.datetime(2024, 1, 2, 9, 10)
    assert got[-1]["datetime_raw_clock"] == dt.datetime(2024, 1, 2, 13, 10)


def test_null_time_row_is_kept_once_and_sorted_last(spark, dirty_root):
    from pyspark.sql import functions as F

    got = preprocess.processed_candles(spark, dirty_root).orderBy(F.col("time").asc_nulls_last()).collect()
    assert got[-1]["time"] is None and got[-1]["is_session_start"] is True
    assert got[-1]["minutes_since_prev"] is None and got[-1]["has_time_gap"] is False
    assert sum(1 for r in got if r["time"] is None) == 1
    c = quality.raw_processed_comparison(spark, dirty_root).where("timeframe = 'M5'").first()
    assert c["row_delta_vs_raw_unique"] == 1


def _bars(closes_flat, start=1704186000, step=300):
    """Made-up M5 bars: (close, flat) pairs; a non-flat bar gets a high above its close."""
    out = []
    for i, (c, flat) in enumerate(closes_flat):
        t = start + i * step
        out.append((t, c, c if flat else c + 1, c, c, 1, 1, 1))
    return out


def test_stale_price_runs(spark):
    series = [(10, True), (10, True), (10, True), (11, True), (11, True), (11, True), (11, True),
              (12, False), (12, True), (12, True), (13, True), (13, True), (13, True)]
    root = fx.write_root(spark, [fx.instrument()], [fx.file_row(1)], fx.lines_of(_bars(series)))
    got = sorted((r["run_start"], r["run_end"], r["bars"], r["price"]) for r in candles.stale_price_runs(spark, root).collect())
    t = [1704186000 + 300 * i for i in range(len(series))]
    assert got == [(t[0], t[2], 3, 10.0), (t[3], t[6], 4, 11.0), (t[10], t[12], 3, 13.0)]
    longer = candles.stale_price_runs(spark, root, min_bars=4).collect()
    assert [(r["run_start"], r["bars"]) for r in longer] == [(t[3], 4)]


def test_zero_volume_runs_prefer_the_earliest_longest(spark):
    vols = [0, 0, 5, 0, 0, 5, None, 0, 0, 5]
    values = [(1704186000 + 300 * i, 1, 1, 1, 1, 1, 1, v) for i, v in enumerate(vols)]
    root = fx.write_root(spark, [fx.instrument()], [fx.file_row(1)], fx.lines_of(values))
    r = _one(candles.zero_volume_runs(spark, root))
    assert (r["run_bars"], r["run_start"], r["run_end"], r["series_bars"]) == (3, 1704186000 + 1800, 1704186000 + 2400, 10)
