import pytest

from barwise.plans import exports, quality
from tests.compare import assert_same

CASES = {
    "raw_timeframe_summary": (quality.raw_timeframe_summary, quality.RAW_TIMEFRAME_SUMMARY_SQL),
    "raw_processed_comparison": (quality.raw_processed_comparison, quality.RAW_PROCESSED_COMPARISON_SQL),
    "quality_findings": (quality.quality_findings, quality.QUALITY_FINDINGS_SQL),
    "quality_verdict": (quality.quality_verdict, quality.QUALITY_VERDICT_SQL),
    "verdict_rollup_by_root": (quality.verdict_rollup_by_root, quality.VERDICT_ROLLUP_BY_ROOT_SQL),
    "quality_audit_run": (exports.quality_audit_run, quality.QUALITY_VERDICT_SQL),
    "operational_window_coverage": (quality.operational_window_coverage, quality.OPERATIONAL_WINDOW_COVERAGE_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, data_dir, scale, name):
    query, sql = CASES[name]
    root = f"{data_dir}/{scale}"
    assert_same(query(spark, root), root, sql)
