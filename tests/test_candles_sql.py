import pytest

from barwise.plans import candles, preprocess
from tests.compare import assert_same

CASES = {
    "preprocess_candles": (preprocess.processed_candles, preprocess.PREPROCESS_CANDLES_SQL),
    "bar_clocks": (candles.bar_clocks, candles.BAR_CLOCKS_SQL),
    "session_window_filter": (candles.session_window_filter, candles.SESSION_WINDOW_FILTER_SQL),
    "lookback_filter": (candles.lookback_filter, candles.LOOKBACK_FILTER_SQL),
    "dedup_keep_last": (candles.dedup_keep_last, candles.DEDUP_KEEP_LAST_SQL),
    "dedup_keep_first": (candles.dedup_keep_first, candles.DEDUP_KEEP_FIRST_SQL),
    "time_gaps": (candles.time_gaps, candles.TIME_GAPS_SQL),
    "session_starts": (candles.session_starts, candles.SESSION_STARTS_SQL),
    "session_open_gaps": (candles.session_open_gaps, candles.SESSION_OPEN_GAPS_SQL),
    "opening_gap_fill": (candles.opening_gap_fill, candles.OPENING_GAP_FILL_SQL),
    "session_summary": (candles.session_summary, candles.SESSION_SUMMARY_SQL),
    "clock_offset_profile": (candles.clock_offset_profile, candles.CLOCK_OFFSET_PROFILE_SQL),
    "out_of_session_bars": (candles.out_of_session_bars, candles.OUT_OF_SESSION_BARS_SQL),
    "hourly_gap_spread_profile": (candles.hourly_gap_spread_profile, candles.HOURLY_GAP_SPREAD_PROFILE_SQL),
    "weekly_coverage_trend": (candles.weekly_coverage_trend, candles.WEEKLY_COVERAGE_TREND_SQL),
    "missing_bar_counts": (candles.missing_bar_counts, candles.MISSING_BAR_COUNTS_SQL),
    "misaligned_bars": (candles.misaligned_bars, candles.MISALIGNED_BARS_SQL),
    "common_period": (candles.common_period, candles.COMMON_PERIOD_SQL),
    "contract_life_coverage": (candles.contract_life_coverage, candles.CONTRACT_LIFE_COVERAGE_SQL),
    "duplicate_conflicts": (candles.duplicate_conflicts, candles.DUPLICATE_CONFLICTS_SQL),
    "zero_volume_runs": (candles.zero_volume_runs, candles.ZERO_VOLUME_RUNS_SQL),
    "stale_price_runs": (candles.stale_price_runs, candles.STALE_PRICE_RUNS_SQL),
    "series_freshness": (candles.series_freshness, candles.SERIES_FRESHNESS_SQL),
    "candle_file_manifest": (candles.candle_file_manifest, candles.CANDLE_FILE_MANIFEST_SQL),
    "schema_check": (candles.schema_check, candles.SCHEMA_CHECK_SQL),
    "cross_timeframe_consistency": (candles.cross_timeframe_consistency, candles.CROSS_TIMEFRAME_CONSISTENCY_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, data_dir, scale, name):
    query, sql = CASES[name]
    root = f"{data_dir}/{scale}"
    assert_same(query(spark, root), root, sql)
