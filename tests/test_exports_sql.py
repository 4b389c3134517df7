import pytest

from barwise.plans import exports
from tests.compare import assert_same

CASES = {
    "history_backfill": (exports.history_backfill, exports.HISTORY_BACKFILL_SQL),
    "candle_ingest_validation": (exports.candle_ingest_validation, exports.CANDLE_INGEST_VALIDATION_SQL),
    "processed_layer_readback": (exports.processed_layer_readback, exports.PROCESSED_LAYER_READBACK_SQL),
    "report_tables_export": (exports.report_tables_export, exports.REPORT_TABLES_EXPORT_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, data_dir, scale, name):
    query, sql = CASES[name]
    root = f"{data_dir}/{scale}"
    assert_same(query(spark, root), root, sql)
