"""Per-series audit queries over landed raw candle files.

Each query returns one row per landed file (``candle_files`` row), header-only
files included, so a series with no usable lines is still reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise import config
from barwise.functions.clocks import (
    epoch_date,
    epoch_seconds_of_day,
    market_clock,
    utc_to_market,
)
from barwise.functions.stats import exact_p95, pct, round4, zero_or_null
from barwise.operators import raw_metrics as rm
from barwise.operators.dedup import keep_last
from barwise.operators.gaps import with_previous_bar
from barwise.sources import tables

KEY = ["symbol", "timeframe"]


def _inputs(spark: SparkSession, root: str):
    return tables.candle_files(spark, root), tables.candle_rows(spark, root)


def time_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Lines, timed lines, repeated times and distinct times per landed series."""
    files, rows = _inputs(spark, root)
    joined = rm.per_file(files, rm.line_metrics(rows), rm.time_metrics(rows))
    return joined.select(*KEY, *rm.time_key_columns())


def time_coverage(spark: SparkSession, root: str) -> DataFrame:
    """First and last bar on both clocks, and distinct market dates, per landed series."""
    files, rows = _inputs(spark, root)
    joined = rm.per_file(files, rm.line_metrics(rows), rm.time_metrics(rows))
    return joined.select(
        *KEY,
        *rm.clock_range_columns(),
        F.coalesce(F.col("unique_days_raw_clock"), F.lit(0)).cast("bigint").alias("unique_days_raw_clock"),
    )


def session_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of timed lines inside the official and decision windows, on both clocks."""
    files, rows = _inputs(spark, root)
    return rm.per_file(files, rm.line_metrics(rows)).select(*KEY, *rm.coverage_columns())


def time_interpretation(spark: SparkSession, root: str) -> DataFrame:
    """Whether each series' epochs read as market clock or as true UTC."""
    cov = session_coverage(spark, root)
    return cov.select(
        *KEY,
        "raw_clock_official_pct",
        "utc_market_official_pct",
        rm.interpretation(F.col("timeframe"), F.col("raw_clock_official_pct"), F.col("utc_market_official_pct")).alias(
            "recommended_time_interpretation"
        ),
    )


def gap_stats(spark: SparkSession, root: str) -> DataFrame:
    """Bars after a time gap, their share, and the longest gap per landed series."""
    files, rows = _inputs(spark, root)
    joined = rm.per_file(files, rm.line_metrics(rows), rm.time_metrics(rows))
    return joined.select(*KEY, *rm.gap_columns())


def zero_volume_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of lines with zero or missing real and tick volume per landed series."""
    files, rows = _inputs(spark, root)
    return rm.per_file(files, rm.line_metrics(rows)).select(*KEY, *rm.volume_columns())


def spread_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, exact p95, max and negative count of spreads per landed series."""
    files, rows = _inputs(spark, root)
    return rm.per_file(files, rm.line_metrics(rows)).select(*KEY, *rm.spread_columns())


def ohlc_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Counts of inconsistent OHLC lines per landed series."""
    files, rows = _inputs(spark, root)
    return rm.per_file(files, rm.line_metrics(rows)).select(*KEY, *rm.anomaly_columns())


def daily_counts_of(rows: DataFrame) -> DataFrame:
    return (
        rows.where(F.col("time").isNotNull())
        .groupBy("symbol", "timeframe", epoch_date(F.col("time")).alias("date"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Timed lines per series and raw-clock date; dates without bars give no row."""
    return daily_counts_of(tables.candle_rows(spark, root))


def daily_counts_summary_of(daily: DataFrame) -> DataFrame:
    return daily.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("days"),
        F.min("rows").alias("min_rows_per_day"),
        F.median("rows").cast("double").alias("median_rows_per_day"),
        F.max("rows").alias("max_rows_per_day"),
    )


def daily_counts_summary(spark: SparkSession, root: str) -> DataFrame:
    """Dates and min, median, max bars per date of each series."""
    return daily_counts_summary_of(daily_counts(spark, root))


def hourly_profile_of(rows: DataFrame, tz: str = config.MARKET_TZ) -> DataFrame:
    timed = rows.where(F.col("time").isNotNull())
    clocks = F.array(
        F.struct(F.lit("raw_clock").alias("interpretation"), (epoch_seconds_of_day(F.col("time")) / 3600).cast("int").alias("hour")),
        F.struct(F.lit("utc_to_market").alias("interpretation"), F.hour(utc_to_market(F.col("time"), tz)).alias("hour")),
    )
    exploded = timed.select("symbol", "timeframe", "spread", "tick_volume", "real_volume", F.explode(clocks).alias("c"))
    return exploded.groupBy("symbol", "timeframe", F.col("c.interpretation").alias("interpretation"), F.col("c.hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        round4(F.avg("spread")).alias("spread_mean"),
        round4(exact_p95(F.col("spread"))).alias("spread_p95"),
        round4(F.avg("tick_volume")).alias("tick_volume_mean"),
        pct(F.count_if(zero_or_null(F.col("real_volume"))), F.count(F.lit(1))).alias("real_volume_zero_pct"),
    )


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Bars, spread mean and p95, tick volume mean and zero real-volume share by hour, both clocks."""
    return hourly_profile_of(tables.candle_rows(spark, root))


def gap_extremes_of(rows: DataFrame, limit: int = config.GAP_EXTREMES_LIMIT, tz: str = config.MARKET_TZ) -> DataFrame:
    lines = rows.where(F.col("time").isNotNull()).select("seq", "symbol", "timeframe", "time", "open", "close")
    scanned = with_previous_bar(keep_last(lines), ["time", "close"], strict=False, lines=lines)
    minutes = ((F.col("time") - F.col("prev_time")) / 60.0).cast("double")
    gaps = scanned.withColumn("minutes_since_prev", minutes).where(
        F.col("minutes_since_prev") > F.col("expected_minutes")
    )
    rank_w = Window.partitionBy(*KEY).orderBy(F.col("minutes_since_prev").desc(), F.col("time").asc())
    top = gaps.withColumn("_rank", F.row_number().over(rank_w)).where(F.col("_rank") <= limit)
    return top.select(
        *KEY,
        market_clock("time").alias("datetime_raw_clock"),
        utc_to_market("time", tz).alias("datetime_utc_to_market"),
        market_clock("prev_time").alias("prev_datetime_raw_clock"),
        "minutes_since_prev",
        F.col("expected_minutes").cast("int").alias("expected_minutes"),
        "open",
        F.col("prev_close").alias("prev_close"),
        (F.col("open") - F.col("prev_close")).alias("gap_points"),
    )


def gap_extremes(spark: SparkSession, root: str, limit: int = config.GAP_EXTREMES_LIMIT) -> DataFrame:
    """The longest time gaps of each series (top ``limit``), with both clocks and the price jump."""
    return gap_extremes_of(tables.candle_rows(spark, root), limit)


# ---------------------------------------------------------------- the same results as DuckDB SQL
# Each statement reads the tables as views named after them and returns what
# the query of the same name returns; tests compare the two.

RAW_CLOCK_SQL = "make_timestamp(time * 1000000)"
UTC_CLOCK_SQL = "timezone('America/Sao_Paulo', to_timestamp(time))"
RAW_SOD_SQL = "(((time % 86400) + 86400) % 86400)"
UTC_SOD_SQL = f"(hour({UTC_CLOCK_SQL}) * 3600 + minute({UTC_CLOCK_SQL}) * 60 + second({UTC_CLOCK_SQL}))"
TF_MINUTES_SQL = "(CASE timeframe WHEN 'D1' THEN 1440 WHEN 'H4' THEN 240 WHEN 'H1' THEN 60 WHEN 'M30' THEN 30 WHEN 'M15' THEN 15 WHEN 'M5' THEN 5 END)"


def _pct_sql(num: str, den: str) -> str:
    return f"coalesce(round(({num})::double / nullif({den}, 0) * 100, 4), 0.0)"


TIME_KEY_PROFILE_SQL = """
WITH l AS (
  SELECT file_id, count(*) AS n, count(time) AS v, count(DISTINCT time) AS u,
         CASE WHEN count(*) > count(time) THEN 1 ELSE 0 END AS has_null
  FROM candle_rows GROUP BY file_id)
SELECT f.symbol, f.timeframe, coalesce(n, 0)::bigint AS rows, coalesce(v, 0)::bigint AS valid_time_rows,
       (coalesce(n, 0) - coalesce(u, 0) - coalesce(has_null, 0))::bigint AS duplicate_time_rows,
       coalesce(u, 0)::bigint AS normalized_unique_time_rows
FROM candle_files f LEFT JOIN l USING (file_id)
"""

TIME_COVERAGE_SQL = f"""
SELECT f.symbol, f.timeframe,
       min(timezone('America/Sao_Paulo', to_timestamp(r.time))) AS first_utc_to_market,
       max(timezone('America/Sao_Paulo', to_timestamp(r.time))) AS last_utc_to_market,
       min(make_timestamp(r.time * 1000000)) AS first_raw_clock,
       max(make_timestamp(r.time * 1000000)) AS last_raw_clock,
       count(DISTINCT CAST(make_timestamp(r.time * 1000000) AS DATE))::bigint AS unique_days_raw_clock
FROM candle_files f LEFT JOIN candle_rows r ON r.file_id = f.file_id AND r.time IS NOT NULL
GROUP BY f.file_id, f.symbol, f.timeframe
"""

SESSION_COVERAGE_SQL = f"""
WITH l AS (
  SELECT file_id, count(time) AS v,
         count_if(time IS NOT NULL AND {UTC_SOD_SQL} BETWEEN 32400 AND 66300) AS uo,
         count_if(time IS NOT NULL AND {RAW_SOD_SQL} BETWEEN 32400 AND 66300) AS ro,
         count_if(time IS NOT NULL AND {UTC_SOD_SQL} BETWEEN 36000 AND 59400) AS ud,
         count_if(time IS NOT NULL AND {RAW_SOD_SQL} BETWEEN 36000 AND 59400) AS rd
  FROM candle_rows GROUP BY file_id)
SELECT f.symbol, f.timeframe,
       CASE WHEN f.timeframe <> 'D1' THEN {_pct_sql('coalesce(uo, 0)', 'coalesce(v, 0)')} END AS utc_market_official_pct,
       CASE WHEN f.timeframe <> 'D1' THEN {_pct_sql('coalesce(ro, 0)', 'coalesce(v, 0)')} END AS raw_clock_official_pct,
       CASE WHEN f.timeframe <> 'D1' THEN {_pct_sql('coalesce(ud, 0)', 'coalesce(v, 0)')} END AS utc_market_decision_pct,
       CASE WHEN f.timeframe <> 'D1' THEN {_pct_sql('coalesce(rd, 0)', 'coalesce(v, 0)')} END AS raw_clock_decision_pct
FROM candle_files f LEFT JOIN l USING (file_id)
"""

TIME_INTERPRETATION_SQL = f"""
WITH c AS ({SESSION_COVERAGE_SQL})
SELECT symbol, timeframe, raw_clock_official_pct, utc_market_official_pct,
       CASE WHEN timeframe = 'D1' THEN 'raw_clock_daily'
            WHEN coalesce(raw_clock_official_pct, 0) >= 95 AND coalesce(raw_clock_official_pct, 0) - coalesce(utc_market_official_pct, 0) >= 15 THEN 'raw_clock'
            WHEN coalesce(utc_market_official_pct, 0) >= 95 AND coalesce(utc_market_official_pct, 0) - coalesce(raw_clock_official_pct, 0) >= 15 THEN 'utc_to_market'
            ELSE 'review' END AS recommended_time_interpretation
FROM c
"""

GAP_STATS_SQL = f"""
WITH t AS (
  SELECT r.file_id, f.timeframe, r.time, time - lag(time) OVER (PARTITION BY r.file_id ORDER BY time) AS d
  FROM candle_rows r JOIN candle_files f USING (file_id) WHERE time IS NOT NULL),
g AS (
  SELECT file_id, count(*) AS v, count_if(d / 60.0 > {TF_MINUTES_SQL}) AS gaps, max(d / 60.0) AS mx
  FROM t GROUP BY file_id, timeframe)
SELECT f.symbol, f.timeframe, coalesce(gaps, 0)::bigint AS gap_rows,
       {_pct_sql('coalesce(gaps, 0)', 'coalesce(v, 0)')} AS gap_rows_pct,
       round(mx, 4) AS max_minutes_since_prev
FROM candle_files f LEFT JOIN g USING (file_id)
"""

ZERO_VOLUME_RATES_SQL = f"""
WITH l AS (
  SELECT file_id, count(*) AS n, count_if(coalesce(real_volume, 0) = 0) AS rz, count_if(coalesce(tick_volume, 0) = 0) AS tz
  FROM candle_rows GROUP BY file_id)
SELECT f.symbol, f.timeframe,
       CASE WHEN list_contains(string_split(f.header, ','), 'real_volume') THEN {_pct_sql('coalesce(rz, 0)', 'coalesce(n, 0)')} ELSE 0.0 END AS real_volume_zero_pct,
       CASE WHEN list_contains(string_split(f.header, ','), 'tick_volume') THEN {_pct_sql('coalesce(tz, 0)', 'coalesce(n, 0)')} ELSE 0.0 END AS tick_volume_zero_pct
FROM candle_files f LEFT JOIN l USING (file_id)
"""

SPREAD_STATS_SQL = """
WITH l AS (
  SELECT file_id, avg(spread) AS m, quantile_cont(spread, 0.95) AS p, max(spread) AS mx, count_if(spread < 0) AS neg
  FROM candle_rows GROUP BY file_id)
SELECT f.symbol, f.timeframe, round(m, 4) AS spread_mean, round(p, 4) AS spread_p95,
       round(mx::double, 4) AS spread_max, coalesce(neg, 0)::bigint AS spread_negative_rows
FROM candle_files f LEFT JOIN l USING (file_id)
"""

OHLC_ANOMALIES_SQL = """
WITH l AS (
  SELECT file_id,
         count_if(high < low) AS a, count_if(high < greatest(open, close)) AS b,
         count_if(low > least(open, close)) AS c,
         count_if(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0) AS d
  FROM candle_rows GROUP BY file_id)
SELECT f.symbol, f.timeframe, coalesce(a, 0)::bigint AS high_low_anomalies, coalesce(b, 0)::bigint AS high_price_anomalies,
       coalesce(c, 0)::bigint AS low_price_anomalies, coalesce(d, 0)::bigint AS non_positive_price_rows
FROM candle_files f LEFT JOIN l USING (file_id)
"""

DAILY_COUNTS_SQL = """
SELECT symbol, timeframe, CAST(make_timestamp(time * 1000000) AS DATE) AS date, count(*)::bigint AS rows
FROM candle_rows WHERE time IS NOT NULL GROUP BY ALL
"""

DAILY_COUNTS_SUMMARY_SQL = f"""
SELECT symbol, timeframe, count(*)::bigint AS days, min(rows)::bigint AS min_rows_per_day,
       median(rows)::double AS median_rows_per_day, max(rows)::bigint AS max_rows_per_day
FROM ({DAILY_COUNTS_SQL}) GROUP BY ALL
"""

HOURLY_PROFILE_SQL = f"""
WITH c AS (
  SELECT symbol, timeframe, 'raw_clock' AS interpretation, hour(make_timestamp(time * 1000000)) AS hour, spread, tick_volume, real_volume
  FROM candle_rows WHERE time IS NOT NULL
  UNION ALL
  SELECT symbol, timeframe, 'utc_to_market', hour({UTC_CLOCK_SQL}), spread, tick_volume, real_volume
  FROM candle_rows WHERE time IS NOT NULL)
SELECT symbol, timeframe, interpretation, hour::int AS hour, count(*)::bigint AS rows,
       round(avg(spread), 4) AS spread_mean, round(quantile_cont(spread, 0.95), 4) AS spread_p95,
       round(avg(tick_volume), 4) AS tick_volume_mean,
       {_pct_sql('count_if(coalesce(real_volume, 0) = 0)', 'count(*)')} AS real_volume_zero_pct
FROM c GROUP BY ALL
"""

GAP_EXTREMES_SQL = f"""
WITH b AS (
  SELECT symbol, timeframe, time, arg_max_null(open, seq) AS open, arg_max_null(close, seq) AS close
  FROM candle_rows WHERE time IS NOT NULL GROUP BY ALL),
l AS (
  SELECT *, lag(time) OVER w AS pt, lag(close) OVER w AS pc
  FROM b WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY time)),
g AS (
  SELECT *, (time - pt) / 60.0 AS m,
         row_number() OVER (PARTITION BY symbol, timeframe ORDER BY (time - pt) DESC, time) AS rk
  FROM l WHERE (time - pt) / 60.0 > {TF_MINUTES_SQL})
SELECT symbol, timeframe, make_timestamp(time * 1000000) AS datetime_raw_clock,
       {UTC_CLOCK_SQL} AS datetime_utc_to_market, make_timestamp(pt * 1000000) AS prev_datetime_raw_clock,
       m AS minutes_since_prev, {TF_MINUTES_SQL}::int AS expected_minutes, open, pc AS prev_close, open - pc AS gap_points
FROM g WHERE rk <= 25
"""
