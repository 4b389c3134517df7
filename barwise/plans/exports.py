"""Jobs that write layers and reports: raw backfill, ingest validation,
processed read-back, report export and the full audit run.

Each writes under ``out_dir`` (by default a fresh folder under the session
checkpoint root) and returns frames read back from what it wrote, so later
steps and callers start from the written tables instead of recomputing.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise import config, context
from barwise.operators.dedup import keep_first
from barwise.plans import quality, raw_audit
from barwise.plans.candles import lookback_rows
from barwise.plans.preprocess import PREPROCESS_CANDLES_SQL, prepare_candles, prepared_clocks, preprocess_candles
from barwise.sources import layers, reports, tables

BACKFILL_COLUMNS = ["symbol", "timeframe", "time", "open", "high", "low", "close", "tick_volume", "spread", "real_volume", "seq"]
BACKFILL_SCHEMA = T.StructType(
    [f for f in layers.RAW_SCHEMA.fields]
    + [T.StructField("seq", T.LongType()), T.StructField("timeframe", T.StringType()), T.StructField("symbol", T.StringType())]
)


def backfill_rows(rows: DataFrame, as_of: dt.datetime, years: int = config.LOOKBACK_YEARS) -> DataFrame:
    """Duplicate-free trailing history: the first line seen per bar time inside the window."""
    return keep_first(lookback_rows(rows, as_of, years).select(*tables.RAW_LINE_COLUMNS)).select(*BACKFILL_COLUMNS)


def history_backfill(
    spark: SparkSession,
    root: str,
    as_of: dt.datetime = dt.datetime(2025, 7, 1),
    years: int = config.LOOKBACK_YEARS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the trailing ``years`` of history before ``as_of`` as a headered raw CSV layer."""
    out = out_dir or context.run_dir(spark, "raw-layer")
    history = backfill_rows(tables.candle_rows(spark, root), as_of, years)
    layers.write_series_layer(history.select(*BACKFILL_SCHEMA.fieldNames()), out, fmt="csv")
    return layers.read_series_layer(spark, out, BACKFILL_SCHEMA, fmt="csv").select(*BACKFILL_COLUMNS)


def ingest_reasons() -> Column:
    """Sorted names of the validation rules a raw line breaks (empty when sound)."""
    o, h, lo, c = F.col("open"), F.col("high"), F.col("low"), F.col("close")
    rules = [
        ("null_time", F.col("time").isNull()),
        ("null_price", o.isNull() | h.isNull() | lo.isNull() | c.isNull()),
        ("high_below_low", h < lo),
        ("high_below_body", h < F.greatest(o, c)),
        ("low_above_body", lo > F.least(o, c)),
        ("non_positive_price", (o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0)),
        ("negative_spread", F.col("spread") < 0),
    ]
    fired = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return F.array_sort(F.filter(fired, lambda x: x.isNotNull()))


def candle_ingest_validation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine raw lines that break a rule (with reasons); pass the rest on as validated lines."""
    out = out_dir or context.run_dir(spark, "ingest")
    checked = tables.candle_rows(spark, root).withColumn("reasons", ingest_reasons())
    bad = F.size("reasons") > 0
    checked.where(bad).write.mode("overwrite").parquet(f"{out}/quarantine")
    checked.where(~bad).drop("reasons").write.mode("overwrite").parquet(f"{out}/validated")
    return spark.read.parquet(f"{out}/quarantine").select("seq", "symbol", "timeframe", "time", "reasons")


def processed_layer_readback(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the processed layer as headered CSV, read it back by header name, leniently.

    If every series was rejected, there are no rows.
    """
    out = out_dir or context.run_dir(spark, "processed-csv")
    processed = prepare_candles(tables.candle_rows(spark, root), tables.candle_files(spark, root))
    layers.write_series_layer(processed, out, fmt="csv")
    raw = layers.read_csv_by_header(spark, out, processed.columns)
    clock_name = "datetime_market" if "datetime_market" in raw.columns else "datetime"
    return raw.select(
        F.col("symbol").cast("string").alias("symbol"),
        F.col("timeframe").cast("string").alias("timeframe"),
        F.col("time").try_cast("bigint").alias("time"),
        F.col(clock_name).try_cast("timestamp_ntz").alias("clock"),
        F.col("close").try_cast("double").alias("close"),
        F.col("gap_points").try_cast("double").alias("gap_points"),
    )


REPORT_TABLES = (
    "raw_timeframe_summary",
    "daily_counts",
    "daily_counts_summary",
    "hourly_profile",
    "gap_extremes",
    "raw_processed_comparison",
    "operational_windows",
    "quality_findings",
)


def write_report(
    spark: SparkSession,
    instruments: DataFrame,
    files: DataFrame,
    rows: DataFrame,
    processed: DataFrame,
    out: str,
    columns: Sequence[str] | None = None,
) -> dict[str, DataFrame]:
    """Write the seven audit tables and the findings under ``out``; return them read back.

    Findings are computed from the written summary and comparison, so the raw
    lines are aggregated once for the whole report.  ``columns`` are those of
    the processed layer, if ``processed`` has only some of them.
    """
    written: dict[str, DataFrame] = {}

    def put(name: str, df: DataFrame) -> DataFrame:
        path = f"{out}/{name}"
        reports.write_table(df, path)
        written[name] = reports.read_table(spark, path, df.schema)
        return written[name]

    summary = put("raw_timeframe_summary", quality.summarize_raw(instruments, files, rows))
    daily = put("daily_counts", raw_audit.daily_counts_of(rows))
    put("daily_counts_summary", raw_audit.daily_counts_summary_of(daily))
    put("hourly_profile", raw_audit.hourly_profile_of(rows))
    put("gap_extremes", raw_audit.gap_extremes_of(rows))
    counts = summary.select(
        "symbol", "timeframe", F.col("rows").alias("raw_rows"),
        F.col("normalized_unique_time_rows").alias("raw_unique_time_rows"),
    )
    compared = quality.compare_layers(instruments, files, rows, processed, counts, columns)
    comparison = put("raw_processed_comparison", compared)
    put("operational_windows", quality.operational_windows(spark))
    put("quality_findings", quality.findings_of(summary, comparison))
    return written


def report_tables_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the report tables as CSV and list each with its row and column counts."""
    out = out_dir or context.run_dir(spark, "report")
    ins, files, rows = tables.instruments(spark, root), tables.candle_files(spark, root), tables.candle_rows(spark, root)
    written = write_report(spark, ins, files, rows, prepared_clocks(rows, files), out, config.PROCESSED_COLUMNS)
    parts = [
        written[name].agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("name"), "rows", F.lit(len(written[name].columns)).cast("int").alias("columns")
        )
        for name in REPORT_TABLES
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def quality_audit_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Preprocess, write the full report, and return one quality verdict per symbol.

    A blocked verdict is data, never an exception.
    """
    out = out_dir or context.run_dir(spark, "audit")
    ins, files, rows = tables.instruments(spark, root), tables.candle_files(spark, root), tables.candle_rows(spark, root)
    processed = preprocess_candles(spark, root, f"{out}/processed")
    written = write_report(spark, ins, files, rows, processed, f"{out}/report")
    return quality.verdict_of(quality.audited_symbols(ins, files), written["quality_findings"])


# ---------------------------------------------------------------- the same results as DuckDB SQL


HISTORY_BACKFILL_SQL = """
SELECT symbol, timeframe, time, arg_min_null(open, seq) AS open, arg_min_null(high, seq) AS high,
       arg_min_null(low, seq) AS low, arg_min_null(close, seq) AS close, arg_min_null(tick_volume, seq) AS tick_volume,
       arg_min_null(spread, seq) AS spread, arg_min_null(real_volume, seq) AS real_volume, min(seq) AS seq
FROM candle_rows
WHERE make_timestamp(time * 1000000) >= TIMESTAMP '2021-07-01 00:00:00'
  AND make_timestamp(time * 1000000) < TIMESTAMP '2025-07-01 00:00:00'
GROUP BY symbol, timeframe, time
"""

CANDLE_INGEST_VALIDATION_SQL = """
WITH r AS (
  SELECT seq, symbol, timeframe, time, list_sort(list_filter([
           CASE WHEN time IS NULL THEN 'null_time' END,
           CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'null_price' END,
           CASE WHEN high < low THEN 'high_below_low' END,
           CASE WHEN high < greatest(open, close) THEN 'high_below_body' END,
           CASE WHEN low > least(open, close) THEN 'low_above_body' END,
           CASE WHEN coalesce(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0, false) THEN 'non_positive_price' END,
           CASE WHEN spread < 0 THEN 'negative_spread' END], lambda x: x IS NOT NULL)) AS reasons
  FROM candle_rows)
SELECT * FROM r WHERE len(reasons) > 0
"""

PROCESSED_LAYER_READBACK_SQL = f"""
SELECT symbol, timeframe, time, datetime_market AS clock, close, gap_points FROM ({PREPROCESS_CANDLES_SQL})
"""

_REPORT_PARTS = (
    ("raw_timeframe_summary", quality.RAW_TIMEFRAME_SUMMARY_SQL, 34),
    ("daily_counts", raw_audit.DAILY_COUNTS_SQL, 4),
    ("daily_counts_summary", raw_audit.DAILY_COUNTS_SUMMARY_SQL, 6),
    ("hourly_profile", raw_audit.HOURLY_PROFILE_SQL, 9),
    ("gap_extremes", raw_audit.GAP_EXTREMES_SQL, 10),
    ("raw_processed_comparison", quality.RAW_PROCESSED_COMPARISON_SQL, 15),
    ("operational_windows", "SELECT * FROM (VALUES (1), (2), (3), (4), (5), (6)) v(x)", 6),
    ("quality_findings", quality.QUALITY_FINDINGS_SQL, 4),
)

REPORT_TABLES_EXPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS name, count(*)::bigint AS rows, {cols}::int AS columns FROM ({sql})" for name, sql, cols in _REPORT_PARTS
)
