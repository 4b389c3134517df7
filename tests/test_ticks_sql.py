import pytest

from barwise.plans import ticks
from tests.compare import assert_same

CASES = {
    "tick_dedup": (ticks.tick_dedup, ticks.TICK_DEDUP_SQL),
    "tick_bar_build": (ticks.tick_bar_build, ticks.TICK_BAR_BUILD_SQL),
    "bar_tick_reconciliation": (ticks.bar_tick_reconciliation, ticks.BAR_TICK_RECONCILIATION_SQL),
    "tick_quality_profile": (ticks.tick_quality_profile, ticks.TICK_QUALITY_PROFILE_SQL),
    "late_tick_report": (ticks.late_tick_report, ticks.LATE_TICK_REPORT_SQL),
    "tick_spread_profile": (ticks.tick_spread_profile, ticks.TICK_SPREAD_PROFILE_SQL),
    "price_spike_ticks": (ticks.price_spike_ticks, ticks.PRICE_SPIKE_TICKS_SQL),
    "tick_session_coverage": (ticks.tick_session_coverage, ticks.TICK_SESSION_COVERAGE_SQL),
    "tick_time_consistency": (ticks.tick_time_consistency, ticks.TICK_TIME_CONSISTENCY_SQL),
    "trade_side_volume": (ticks.trade_side_volume, ticks.TRADE_SIDE_VOLUME_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, data_dir, scale, name):
    query, sql = CASES[name]
    root = f"{data_dir}/{scale}"
    assert_same(query(spark, root), root, sql)


def test_busiest_minutes_are_the_top_exact_counts(spark, data_dir):
    from tests.compare import duckdb_rows

    root = f"{data_dir}/sf0.01"
    got = ticks.approx_busiest_minutes(spark, root).collect()
    _, exact = duckdb_rows(
        root,
        "SELECT symbol, time - time % 60 AS minute, count(DISTINCT tick_id) AS n FROM ticks "
        "WHERE last > 0 AND volume > 0 GROUP BY ALL ORDER BY n DESC",
    )
    counts = {(s, m): n for s, m, n in exact}
    assert len(got) == min(20, len(exact))
    twentieth = exact[min(20, len(exact)) - 1][2]
    for r in got:
        assert r["approx_trades"] == counts[(r["symbol"], r["minute"])]
        assert r["approx_trades"] >= twentieth
