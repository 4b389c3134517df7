import pytest

from barwise.plans import raw_audit
from tests.compare import assert_same

CASES = {
    "time_key_profile": (raw_audit.time_key_profile, raw_audit.TIME_KEY_PROFILE_SQL),
    "time_coverage": (raw_audit.time_coverage, raw_audit.TIME_COVERAGE_SQL),
    "session_coverage": (raw_audit.session_coverage, raw_audit.SESSION_COVERAGE_SQL),
    "time_interpretation": (raw_audit.time_interpretation, raw_audit.TIME_INTERPRETATION_SQL),
    "gap_stats": (raw_audit.gap_stats, raw_audit.GAP_STATS_SQL),
    "zero_volume_rates": (raw_audit.zero_volume_rates, raw_audit.ZERO_VOLUME_RATES_SQL),
    "spread_stats": (raw_audit.spread_stats, raw_audit.SPREAD_STATS_SQL),
    "ohlc_anomalies": (raw_audit.ohlc_anomalies, raw_audit.OHLC_ANOMALIES_SQL),
    "daily_counts": (raw_audit.daily_counts, raw_audit.DAILY_COUNTS_SQL),
    "daily_counts_summary": (raw_audit.daily_counts_summary, raw_audit.DAILY_COUNTS_SUMMARY_SQL),
    "hourly_profile": (raw_audit.hourly_profile, raw_audit.HOURLY_PROFILE_SQL),
    "gap_extremes": (raw_audit.gap_extremes, raw_audit.GAP_EXTREMES_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, data_dir, scale, name):
    query, sql = CASES[name]
    root = f"{data_dir}/{scale}"
    assert_same(query(spark, root), root, sql)
