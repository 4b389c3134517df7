import pytest

from barwise.plans import auctions, decisions, market_calendar, recovery, research, rollovers, schema_audit
from tests.compare import assert_same

CASES = {
    "processed_schema_audit": (schema_audit.processed_schema_audit, schema_audit.PROCESSED_SCHEMA_AUDIT_SQL),
    "auction_print_report": (auctions.auction_print_report, auctions.AUCTION_PRINT_REPORT_SQL),
    "market_clock_rebuild": (market_calendar.market_clock_rebuild, market_calendar.MARKET_CLOCK_REBUILD_SQL),
    "exchange_calendar": (market_calendar.exchange_calendar, market_calendar.EXCHANGE_CALENDAR_SQL),
    "higher_timeframe_context": (decisions.higher_timeframe_context, decisions.HIGHER_TIMEFRAME_CONTEXT_SQL),
    "session_vwap_profile": (decisions.session_vwap_profile, decisions.SESSION_VWAP_PROFILE_SQL),
    "decision_snapshots": (decisions.decision_snapshots, decisions.DECISION_SNAPSHOTS_SQL),
    "breakout_event_study": (decisions.breakout_event_study, decisions.BREAKOUT_EVENT_STUDY_SQL),
    "triple_barrier_labels": (decisions.triple_barrier_labels, decisions.TRIPLE_BARRIER_LABELS_SQL),
    "rollover_gaps": (rollovers.rollover_gaps, rollovers.ROLLOVER_GAPS_SQL),
    "continuous_series_build": (rollovers.continuous_series_build, rollovers.CONTINUOUS_SERIES_BUILD_SQL),
    "history_recovery": (recovery.history_recovery, recovery.HISTORY_RECOVERY_SQL),
    "slippage_study": (research.slippage_study, research.SLIPPAGE_STUDY_SQL),
    "baseline_backtest": (research.baseline_backtest, research.BASELINE_BACKTEST_SQL),
    "research_dataset_build": (research.research_dataset_build, research.RESEARCH_DATASET_BUILD_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, data_dir, scale, name):
    query, sql = CASES[name]
    root = f"{data_dir}/{scale}"
    assert_same(query(spark, root), root, sql)
