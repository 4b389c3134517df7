"""The quality gate: per-series summary, raw-versus-processed reconciliation,
rule findings and a verdict per symbol.

Expected series are every instrument times every timeframe plus any series
that has a file, so missing data shows up as rows (left joins from the
expected list) instead of disappearing from a group-by.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise import config
from barwise.functions.clocks import in_window, seconds_of_day
from barwise.functions.stats import pct
from barwise.operators import raw_metrics as rm
from barwise.operators.manifest import expected_series, missing_required
from barwise.plans import raw_audit as _ra
from barwise.plans.preprocess import PREPROCESS_CANDLES_SQL as _P
from barwise.plans.preprocess import prepared_clocks
from barwise.sources import tables

KEY = ["symbol", "timeframe"]

SUMMARY_METRICS = [
    "valid_time_rows",
    "missing_columns",
    "duplicate_time_rows",
    "normalized_unique_time_rows",
    "first_utc_to_market",
    "last_utc_to_market",
    "first_raw_clock",
    "last_raw_clock",
    "unique_days_raw_clock",
    "utc_market_official_pct",
    "raw_clock_official_pct",
    "utc_market_decision_pct",
    "raw_clock_decision_pct",
    "recommended_time_interpretation",
    "gap_rows",
    "gap_rows_pct",
    "max_minutes_since_prev",
    "real_volume_zero_pct",
    "tick_volume_zero_pct",
    "spread_mean",
    "spread_p95",
    "spread_max",
    "spread_negative_rows",
    "high_low_anomalies",
    "high_price_anomalies",
    "low_price_anomalies",
    "non_positive_price_rows",
]


def file_summary(files: DataFrame, rows: DataFrame, tz: str = config.MARKET_TZ) -> DataFrame:
    """Every metric of the raw summary for each landed file."""
    joined = rm.per_file(files, rm.line_metrics(rows, tz), rm.time_metrics(rows))
    staged = joined.select(
        *KEY,
        F.col("path").alias("raw_file"),
        F.col("size_bytes").alias("file_size_bytes"),
        F.array_join(missing_required(F.col("header")), ";").alias("missing_columns"),
        *rm.time_key_columns(),
        *rm.clock_range_columns(),
        F.coalesce(F.col("unique_days_raw_clock"), F.lit(0)).cast("bigint").alias("unique_days_raw_clock"),
        *rm.coverage_columns(),
        *rm.gap_columns(),
        *rm.volume_columns(),
        *rm.spread_columns(),
        *rm.anomaly_columns(),
    )
    return staged.withColumn(
        "recommended_time_interpretation",
        rm.interpretation(F.col("timeframe"), F.col("raw_clock_official_pct"), F.col("utc_market_official_pct")),
    )


def summarize_raw(instruments: DataFrame, files: DataFrame, rows: DataFrame, tz: str = config.MARKET_TZ) -> DataFrame:
    """One row per expected series: file facts and every raw metric, or a missing-raw block."""
    summary = file_summary(files, rows, tz).withColumn("_landed", F.lit(True))
    out = expected_series(instruments, files).join(summary, KEY, "left")
    exists = F.coalesce(F.col("_landed"), F.lit(False))
    return out.select(
        *KEY,
        exists.alias("raw_exists"),
        "raw_file",
        F.col("file_size_bytes").cast("bigint").alias("file_size_bytes"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        *[F.col(c) for c in SUMMARY_METRICS],
        F.when(exists, F.lit("review")).otherwise(F.lit("block_missing_raw")).alias("decision"),
    )


def raw_timeframe_summary(spark: SparkSession, root: str) -> DataFrame:
    """One audit row per expected series combining file facts and all raw metrics."""
    return summarize_raw(
        tables.instruments(spark, root), tables.candle_files(spark, root), tables.candle_rows(spark, root)
    )


def processed_metrics(processed: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per-series facts of a processed layer, counting repeated datetimes null-safely.

    ``columns`` are those of the layer, if ``processed`` has only some of them.
    """
    columns = [c for c in columns or processed.columns if c != "symbol"]
    missing = [c for c in config.PROCESSED_COLUMNS if c not in columns]
    clock = F.col("datetime_market")
    per_clock = processed.groupBy(*KEY, clock.alias("_clock")).agg(F.count(F.lit(1)).alias("_n"))
    sod = seconds_of_day(F.col("_clock"))
    timed = F.col("_clock").isNotNull()
    intraday = F.col("timeframe") != "D1"
    agg = per_clock.groupBy(*KEY).agg(
        F.sum("_n").alias("processed_rows"),
        F.min("_clock").alias("first_processed_datetime"),
        F.max("_clock").alias("last_processed_datetime"),
        F.sum(F.when(timed, F.col("_n")).otherwise(0)).alias("_timed"),
        F.sum(F.when(timed & in_window(sod, *config.OFFICIAL_SESSION), F.col("_n")).otherwise(0)).alias("_official"),
        F.sum(F.when(timed & in_window(sod, *config.DECISION_WINDOW), F.col("_n")).otherwise(0)).alias("_decision"),
        F.sum(F.col("_n") - 1).alias("duplicate_datetime_rows"),
    )
    return agg.select(
        *KEY,
        F.lit(True).alias("processed_exists"),
        F.col("processed_rows").cast("bigint").alias("processed_rows"),
        F.lit(len(columns)).cast("int").alias("processed_columns"),
        F.lit(";".join(missing)).alias("missing_processed_columns"),
        "first_processed_datetime",
        "last_processed_datetime",
        F.lit("datetime_market").alias("processed_datetime_column"),
        F.when(intraday, pct(F.col("_official"), F.col("_timed"))).alias("processed_official_pct"),
        F.when(intraday, pct(F.col("_decision"), F.col("_timed"))).alias("processed_decision_pct"),
        F.col("duplicate_datetime_rows").cast("bigint").alias("duplicate_datetime_rows"),
    )


def raw_counts(rows: DataFrame) -> DataFrame:
    """Lines and distinct non-null times per series (two-level, no count-distinct)."""
    per_time = rows.groupBy(*KEY, "time").agg(F.count(F.lit(1)).alias("_n"))
    return per_time.groupBy(*KEY).agg(
        F.sum("_n").cast("bigint").alias("raw_rows"),
        F.count("time").cast("bigint").alias("raw_unique_time_rows"),
    )


def _row_delta(exists: Column, raw_unique: Column) -> Column:
    return F.when(exists, F.col("processed_rows") - F.coalesce(raw_unique, F.lit(0))).cast("bigint")


def compare_layers(
    instruments: DataFrame,
    files: DataFrame,
    rows: DataFrame,
    processed: DataFrame,
    counts: DataFrame | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Reconcile a processed layer with the raw lines per expected series.

    ``counts`` (symbol, timeframe, raw_rows, raw_unique_time_rows) may be
    passed when already computed, as the full audit does from its summary.
    ``columns`` are those of the layer, if ``processed`` has only some of them.
    """
    counts = counts if counts is not None else raw_counts(rows)
    out = (
        expected_series(instruments, files)
        .join(processed_metrics(processed, columns), KEY, "left")
        .join(counts, KEY, "left")
    )
    exists = F.coalesce(F.col("processed_exists"), F.lit(False))
    raw_unique = F.coalesce(F.col("raw_unique_time_rows"), F.lit(0)).cast("bigint")
    return out.select(
        *KEY,
        exists.alias("processed_exists"),
        "processed_rows",
        "processed_columns",
        "missing_processed_columns",
        F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint").alias("raw_rows"),
        raw_unique.alias("raw_unique_time_rows"),
        _row_delta(exists, raw_unique).alias("row_delta_vs_raw_unique"),
        "first_processed_datetime",
        "last_processed_datetime",
        "processed_datetime_column",
        "processed_official_pct",
        "processed_decision_pct",
        "duplicate_datetime_rows",
    )


def raw_processed_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile the processed layer built from the tables with their raw lines."""
    ins, files, rows = tables.instruments(spark, root), tables.candle_files(spark, root), tables.candle_rows(spark, root)
    return compare_layers(ins, files, rows, prepared_clocks(rows, files), columns=config.PROCESSED_COLUMNS)


# Audit rules: (rule, severity), in evaluation order.
RULES: tuple[tuple[str, str], ...] = (
    ("missing_raw", "blocker"),
    ("low_session_coverage", "blocker"),
    ("missing_columns", "blocker"),
    ("high_below_low", "blocker"),
    ("duplicate_times", "warning"),
    ("zero_real_volume", "warning"),
    ("missing_processed", "warning"),
    ("row_count_mismatch", "warning"),
)


def _rule_conditions() -> dict[str, Column]:
    return {
        "missing_raw": ~F.col("raw_exists"),
        "low_session_coverage": F.col("timeframe").isin(*config.COVERAGE_RULE_TIMEFRAMES)
        & (F.coalesce(F.col("processed_official_pct"), F.lit(0.0)) < config.SESSION_COVERAGE_BLOCK_PCT),
        "missing_columns": F.coalesce(F.col("missing_columns"), F.lit("")) != "",
        "high_below_low": F.coalesce(F.col("high_low_anomalies"), F.lit(0)) > 0,
        "duplicate_times": F.coalesce(F.col("duplicate_time_rows"), F.lit(0)) > 0,
        "zero_real_volume": F.coalesce(F.col("real_volume_zero_pct"), F.lit(0.0)) > config.ZERO_REAL_VOLUME_WARN_PCT,
        "missing_processed": ~F.col("processed_exists"),
        "row_count_mismatch": F.coalesce(F.col("row_delta_vs_raw_unique"), F.lit(0)) != 0,
    }


def findings_of(summary: DataFrame, comparison: DataFrame) -> DataFrame:
    """One row per (symbol, rule) that fires, with its severity and sorted timeframes."""
    return _fired_rules(summary.join(comparison.drop("raw_rows"), KEY, "left"))


def _fired_rules(series: DataFrame) -> DataFrame:
    conds = _rule_conditions()
    fired = F.filter(
        F.array(
            *[F.when(conds[name], F.struct(F.lit(name).alias("rule"), F.lit(sev).alias("severity"))) for name, sev in RULES]
        ),
        lambda x: x.isNotNull(),
    )
    exploded = series.select("symbol", "timeframe", F.explode(fired).alias("f"))
    return exploded.groupBy("symbol", F.col("f.rule").alias("rule"), F.col("f.severity").alias("severity")).agg(
        F.array_sort(F.collect_set("timeframe")).alias("timeframes")
    )


def verdict_of(symbols: DataFrame, findings: DataFrame) -> DataFrame:
    """Three-valued verdict per symbol; symbols without findings are approved."""
    counts = findings.groupBy("symbol").agg(
        F.count_if(F.col("severity") == "blocker").alias("blockers"),
        F.count_if(F.col("severity") == "warning").alias("warnings"),
    )
    out = symbols.join(counts, "symbol", "left")
    blockers = F.coalesce(F.col("blockers"), F.lit(0)).cast("bigint")
    warnings = F.coalesce(F.col("warnings"), F.lit(0)).cast("bigint")
    verdict = (
        F.when(blockers > 0, F.lit("blocked"))
        .when(warnings > 0, F.lit("approved_with_caveats"))
        .otherwise(F.lit("approved"))
    )
    return out.select("symbol", verdict.alias("verdict"), blockers.alias("blockers"), warnings.alias("warnings"))


def audited_symbols(instruments: DataFrame, files: DataFrame) -> DataFrame:
    return instruments.select("symbol").unionByName(files.select("symbol")).distinct()


def audit_findings(instruments: DataFrame, files: DataFrame, rows: DataFrame) -> DataFrame:
    """Rules that fire for raw lines and the bars that ``prepare_candles`` would build from them.

    The summary of the raw lines is the base that the bars' row counts join, so it is planned once.
    """
    summary = summarize_raw(instruments, files, rows)
    built = processed_metrics(prepared_clocks(rows, files), config.PROCESSED_COLUMNS)
    exists = F.coalesce(F.col("processed_exists"), F.lit(False))
    return _fired_rules(
        summary.join(built, KEY, "left").withColumns(
            {
                "processed_exists": exists,
                "row_delta_vs_raw_unique": _row_delta(exists, F.col("normalized_unique_time_rows")),
            }
        )
    )


def _tables(spark: SparkSession, root: str):
    return tables.instruments(spark, root), tables.candle_files(spark, root), tables.candle_rows(spark, root)


def quality_findings(spark: SparkSession, root: str) -> DataFrame:
    """Audit rules that fire per symbol, with severity and timeframes."""
    return audit_findings(*_tables(spark, root))


def quality_verdict(spark: SparkSession, root: str) -> DataFrame:
    """blocked / approved_with_caveats / approved per symbol."""
    instruments, files, rows = _tables(spark, root)
    return verdict_of(audited_symbols(instruments, files), audit_findings(instruments, files, rows))


def verdict_rollup_by_root(spark: SparkSession, root: str) -> DataFrame:
    """Verdict counts per product root (null root for symbols not in instruments)."""
    ins = tables.instruments(spark, root)
    joined = quality_verdict(spark, root).join(ins.select("symbol", "root"), "symbol", "left")
    return joined.groupBy("root").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.count_if(F.col("verdict") == "blocked").alias("blocked"),
        F.count_if(F.col("verdict") == "approved_with_caveats").alias("approved_with_caveats"),
        F.count_if(F.col("verdict") == "approved").alias("approved"),
    )


def operational_windows(spark: SparkSession) -> DataFrame:
    """The named time-of-day windows of the market clock, as a small dimension table."""
    rows = [(n, d, s, e, s, e) for n, d, s, e in config.OPERATIONAL_WINDOWS]
    return spark.createDataFrame(
        rows,
        "name string, description string, market_time_start string, market_time_end string, "
        "datetime_market_start string, datetime_market_end string",
    )


def window_bounds(start: str, end: str) -> tuple[int, int | None]:
    """Seconds-of-day bounds of an operational window; an empty end means open until midnight."""
    from barwise.functions.clocks import hhmmss_to_seconds

    return hhmmss_to_seconds(start), (hhmmss_to_seconds(end) if end else None)


def operational_window_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Processed bars per series inside each named operational window of the market clock.

    A bar counts for a window when its start time of day lies in it, both ends
    included; a window without an end runs to midnight.  ``pct`` is the share
    of the series' timed bars (4 decimals); null for D1, whose bars start at
    midnight.  One aggregation per series, then an unpivot to one row per window.
    """
    from barwise.functions.clocks import epoch_seconds_of_day

    bars = prepared_clocks(tables.candle_rows(spark, root), tables.candle_files(spark, root)).where(
        F.col("time").isNotNull()
    )
    sod = epoch_seconds_of_day(F.col("time"))
    counts = []
    for name, _, start, end in config.OPERATIONAL_WINDOWS:
        lo, hi = window_bounds(start, end)
        inside = sod >= lo if hi is None else sod.between(lo, hi)
        counts.append(F.count_if(inside).alias(name))
    agg = bars.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_bars"), *counts)
    names = [w[0] for w in config.OPERATIONAL_WINDOWS]
    long = agg.unpivot([*KEY, "_bars"], names, "window_name", "bars")
    return long.select(
        *KEY,
        "window_name",
        F.col("bars").cast("bigint"),
        F.when(F.col("timeframe") != "D1", pct(F.col("bars"), F.col("_bars"))).alias("pct"),
    )



# ---------------------------------------------------------------- the same results as DuckDB SQL

_EXPECTED_SQL = """
SELECT symbol, tf AS timeframe FROM instruments, unnest(['D1', 'H4', 'H1', 'M30', 'M15', 'M5']) u(tf)
UNION SELECT symbol, timeframe FROM candle_files
"""

RAW_TIMEFRAME_SUMMARY_SQL = f"""
WITH e AS ({_EXPECTED_SQL}),
f AS (SELECT symbol, timeframe, path, size_bytes,
             array_to_string(list_filter(['time', 'open', 'high', 'low', 'close', 'tick_volume', 'spread', 'real_volume'],
                                         lambda x: NOT list_contains(string_split(header, ','), x)), ';') AS missing_columns
      FROM candle_files),
k AS ({_ra.TIME_KEY_PROFILE_SQL}), c AS ({_ra.TIME_COVERAGE_SQL}), s AS ({_ra.SESSION_COVERAGE_SQL}),
i AS ({_ra.TIME_INTERPRETATION_SQL}), g AS ({_ra.GAP_STATS_SQL}), z AS ({_ra.ZERO_VOLUME_RATES_SQL}),
sp AS ({_ra.SPREAD_STATS_SQL}), o AS ({_ra.OHLC_ANOMALIES_SQL})
SELECT e.symbol, e.timeframe, f.path IS NOT NULL AS raw_exists, f.path AS raw_file, f.size_bytes AS file_size_bytes,
       coalesce(k.rows, 0)::bigint AS rows, k.valid_time_rows, f.missing_columns, k.duplicate_time_rows,
       k.normalized_unique_time_rows, c.first_utc_to_market, c.last_utc_to_market, c.first_raw_clock, c.last_raw_clock,
       c.unique_days_raw_clock, s.utc_market_official_pct, s.raw_clock_official_pct, s.utc_market_decision_pct,
       s.raw_clock_decision_pct, i.recommended_time_interpretation, g.gap_rows, g.gap_rows_pct, g.max_minutes_since_prev,
       z.real_volume_zero_pct, z.tick_volume_zero_pct, sp.spread_mean, sp.spread_p95, sp.spread_max, sp.spread_negative_rows,
       o.high_low_anomalies, o.high_price_anomalies, o.low_price_anomalies, o.non_positive_price_rows,
       CASE WHEN f.path IS NOT NULL THEN 'review' ELSE 'block_missing_raw' END AS decision
FROM e LEFT JOIN f USING (symbol, timeframe) LEFT JOIN k USING (symbol, timeframe) LEFT JOIN c USING (symbol, timeframe)
LEFT JOIN s USING (symbol, timeframe) LEFT JOIN i USING (symbol, timeframe) LEFT JOIN g USING (symbol, timeframe)
LEFT JOIN z USING (symbol, timeframe) LEFT JOIN sp USING (symbol, timeframe) LEFT JOIN o USING (symbol, timeframe)
"""

RAW_PROCESSED_COMPARISON_SQL = f"""
WITH e AS ({_EXPECTED_SQL}),
p AS (SELECT symbol, timeframe, count(*) AS n, min(datetime_market) AS first_dt, max(datetime_market) AS last_dt,
             count(datetime_market) AS timed,
             count_if(hour(datetime_market) * 3600 + minute(datetime_market) * 60 + second(datetime_market) BETWEEN 32400 AND 66300) AS off,
             count_if(hour(datetime_market) * 3600 + minute(datetime_market) * 60 + second(datetime_market) BETWEEN 36000 AND 59400) AS dec,
             count(*) - count(DISTINCT datetime_market) - CASE WHEN count(*) > count(datetime_market) THEN 1 ELSE 0 END AS dups
      FROM ({_P}) GROUP BY ALL),
r AS (SELECT symbol, timeframe, count(*) AS raw_rows, count(DISTINCT time) AS u FROM candle_rows GROUP BY ALL)
SELECT e.symbol, e.timeframe, p.n IS NOT NULL AS processed_exists, p.n::bigint AS processed_rows,
       CASE WHEN p.n IS NOT NULL THEN 20 END::int AS processed_columns,
       CASE WHEN p.n IS NOT NULL THEN '' END AS missing_processed_columns,
       coalesce(r.raw_rows, 0)::bigint AS raw_rows, coalesce(r.u, 0)::bigint AS raw_unique_time_rows,
       (p.n - coalesce(r.u, 0))::bigint AS row_delta_vs_raw_unique, p.first_dt AS first_processed_datetime,
       p.last_dt AS last_processed_datetime, CASE WHEN p.n IS NOT NULL THEN 'datetime_market' END AS processed_datetime_column,
       CASE WHEN p.n IS NOT NULL AND e.timeframe <> 'D1' THEN coalesce(round(p.off / nullif(p.timed, 0) * 100, 4), 0.0) END AS processed_official_pct,
       CASE WHEN p.n IS NOT NULL AND e.timeframe <> 'D1' THEN coalesce(round(p.dec / nullif(p.timed, 0) * 100, 4), 0.0) END AS processed_decision_pct,
       p.dups::bigint AS duplicate_datetime_rows
FROM e LEFT JOIN p USING (symbol, timeframe) LEFT JOIN r USING (symbol, timeframe)
"""

QUALITY_FINDINGS_SQL = f"""
WITH rs AS ({RAW_TIMEFRAME_SUMMARY_SQL}), pc AS ({RAW_PROCESSED_COMPARISON_SQL}),
j AS (SELECT rs.symbol, rs.timeframe, rs.raw_exists, rs.missing_columns, rs.high_low_anomalies, rs.duplicate_time_rows,
             rs.real_volume_zero_pct, pc.processed_exists, pc.processed_official_pct, pc.row_delta_vs_raw_unique
      FROM rs LEFT JOIN pc USING (symbol, timeframe)),
f AS (
  SELECT symbol, timeframe, 'missing_raw' AS rule, 'blocker' AS severity FROM j WHERE NOT raw_exists
  UNION ALL SELECT symbol, timeframe, 'low_session_coverage', 'blocker' FROM j
    WHERE timeframe IN ('H1', 'M30', 'M15', 'M5') AND coalesce(processed_official_pct, 0) < 95
  UNION ALL SELECT symbol, timeframe, 'missing_columns', 'blocker' FROM j WHERE coalesce(missing_columns, '') <> ''
  UNION ALL SELECT symbol, timeframe, 'high_below_low', 'blocker' FROM j WHERE coalesce(high_low_anomalies, 0) > 0
  UNION ALL SELECT symbol, timeframe, 'duplicate_times', 'warning' FROM j WHERE coalesce(duplicate_time_rows, 0) > 0
  UNION ALL SELECT symbol, timeframe, 'zero_real_volume', 'warning' FROM j WHERE coalesce(real_volume_zero_pct, 0) > 20
  UNION ALL SELECT symbol, timeframe, 'missing_processed', 'warning' FROM j WHERE NOT processed_exists
  UNION ALL SELECT symbol, timeframe, 'row_count_mismatch', 'warning' FROM j WHERE coalesce(row_delta_vs_raw_unique, 0) <> 0)
SELECT symbol, rule, severity, list_sort(list(DISTINCT timeframe)) AS timeframes FROM f GROUP BY ALL
"""

QUALITY_VERDICT_SQL = f"""
WITH f AS ({QUALITY_FINDINGS_SQL}),
s AS (SELECT symbol FROM instruments UNION SELECT symbol FROM candle_files),
c AS (SELECT symbol, count_if(severity = 'blocker') AS b, count_if(severity = 'warning') AS w FROM f GROUP BY symbol)
SELECT s.symbol, CASE WHEN coalesce(b, 0) > 0 THEN 'blocked' WHEN coalesce(w, 0) > 0 THEN 'approved_with_caveats' ELSE 'approved' END AS verdict,
       coalesce(b, 0)::bigint AS blockers, coalesce(w, 0)::bigint AS warnings
FROM s LEFT JOIN c USING (symbol)
"""

OPERATIONAL_WINDOW_COVERAGE_SQL = f"""
WITH b AS (SELECT DISTINCT symbol, timeframe, time FROM candle_rows
           WHERE time IS NOT NULL AND file_id IN (SELECT file_id FROM candle_files
             WHERE list_has_all(string_split(header, ','), ['time', 'open', 'high', 'low', 'close', 'tick_volume', 'spread', 'real_volume']))),
s AS (SELECT *, ((time % 86400) + 86400) % 86400 AS sod FROM b),
w AS (SELECT * FROM (VALUES ('official_session', 32400, 66300), ('opening_block', 32400, 36000),
                            ('decision_window', 36000, 59400), ('stop_new_entries', 59400, NULL),
                            ('flat_deadline', 61200, NULL), ('settlement_window', 61200, 62100)) v(window_name, lo, hi)),
n AS (SELECT symbol, timeframe, count(*) AS total FROM s GROUP BY ALL)
SELECT n.symbol, n.timeframe, w.window_name,
       count(s.time) FILTER (WHERE s.sod >= w.lo AND (w.hi IS NULL OR s.sod <= w.hi))::bigint AS bars,
       CASE WHEN n.timeframe <> 'D1' THEN round(count(s.time) FILTER (WHERE s.sod >= w.lo AND (w.hi IS NULL OR s.sod <= w.hi)) / n.total * 100, 4) END AS pct
FROM n CROSS JOIN w LEFT JOIN s ON s.symbol = n.symbol AND s.timeframe = n.timeframe
GROUP BY n.symbol, n.timeframe, w.window_name, n.total
"""

VERDICT_ROLLUP_BY_ROOT_SQL = f"""
SELECT i.root, count(*)::bigint AS symbols, count_if(v.verdict = 'blocked')::bigint AS blocked,
       count_if(v.verdict = 'approved_with_caveats')::bigint AS approved_with_caveats,
       count_if(v.verdict = 'approved')::bigint AS approved
FROM ({QUALITY_VERDICT_SQL}) v LEFT JOIN instruments i USING (symbol) GROUP BY i.root
"""
