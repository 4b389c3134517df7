"""Raw candle lines to the processed layer.

Plan: drop lines of files whose header lacks a required column (semi join on
the small accepted-file list), keep the highest-seq line per bar time (hash
aggregate with map-side combine), then one segmented window per series for
the lag features.  No Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise import config, context
from barwise.functions.clocks import market_clock, utc_to_market
from barwise.operators.dedup import keep_last
from barwise.operators.gaps import add_gap_features
from barwise.operators.manifest import accepted_files, schema_violations
from barwise.sources import layers, tables

RAW_LINE_COLUMNS = list(tables.RAW_LINE_COLUMNS)
PROCESSED_OUTPUT = ["symbol", *config.PROCESSED_COLUMNS]


def with_clocks(df: DataFrame, tz: str = config.MARKET_TZ) -> DataFrame:
    """Add datetime, datetime_market and datetime_utc_to_market from ``time``."""
    return (
        df.withColumn("datetime_market", market_clock("time"))
        .withColumn("datetime", F.col("datetime_market"))
        .withColumn("datetime_utc_to_market", utc_to_market("time", tz))
    )


def process_lines(lines: DataFrame, tz: str = config.MARKET_TZ) -> DataFrame:
    """Deduplicate raw lines (latest seq wins) and add clocks and gap features."""
    lines = lines.select(*RAW_LINE_COLUMNS)
    bars = keep_last(lines)
    return with_clocks(add_gap_features(bars, lines=lines), tz).select(*PROCESSED_OUTPUT)


def prepare_candles(rows: DataFrame, files: DataFrame, tz: str = config.MARKET_TZ) -> DataFrame:
    """The processed layer of every series whose file carries all required columns."""
    ok = accepted_files(files).select("file_id")
    lines = rows.join(ok, "file_id", "left_semi")
    return process_lines(lines, tz)


def prepared_clocks(rows: DataFrame, files: DataFrame) -> DataFrame:
    """The (symbol, timeframe, time, datetime_market) projection of ``prepare_candles``.

    One row per kept bar, as in the processed layer, from the same accepted
    lines and the same dedup key, without computing the gap features: enough
    for reconciling row counts, time ranges and session coverage.
    """
    ok = accepted_files(files).select("file_id")
    kept = rows.join(ok, "file_id", "left_semi").groupBy("symbol", "timeframe", "time").agg(F.lit(1).alias("_kept"))
    return kept.select("symbol", "timeframe", "time", market_clock("time").alias("datetime_market"))


def rejected_series(files: DataFrame) -> DataFrame:
    """Series refused by strict validation, with the missing column names."""
    return schema_violations(files)


def preprocess_candles(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build the processed layer of the tables at ``root``, write it, and return it.

    The layer is written partitioned by timeframe and symbol under ``out_dir``
    (by default a fresh folder under the session checkpoint root), replacing
    only the series it rewrites; rejected series are written beside it.  The
    returned frame reads the written layer, so its lineage is cut.
    """
    out = out_dir or context.run_dir(spark, "processed")
    files = tables.candle_files(spark, root)
    processed = prepare_candles(tables.candle_rows(spark, root), files)
    layers.write_series_layer(processed, f"{out}/layer")
    rejected_series(files).write.mode("overwrite").parquet(f"{out}/rejected")
    return layers.read_series_layer(spark, f"{out}/layer", layers.PROCESSED_SCHEMA)


def processed_candles(spark: SparkSession, root: str) -> DataFrame:
    """The processed layer as a lazy frame, without writing it."""
    return prepare_candles(tables.candle_rows(spark, root), tables.candle_files(spark, root))


# ---------------------------------------------------------------- the same results as DuckDB SQL

_TF = "(CASE timeframe WHEN 'D1' THEN 1440 WHEN 'H4' THEN 240 WHEN 'H1' THEN 60 WHEN 'M30' THEN 30 WHEN 'M15' THEN 15 WHEN 'M5' THEN 5 END)"
_REQUIRED_LIST = "[" + ", ".join(f"'{c}'" for c in config.REQUIRED_COLUMNS) + "]"

# Deduplicated bars (latest seq per time, null times as one) of accepted files.
KEPT_BARS_SQL = f"""
SELECT symbol, timeframe, time,
       arg_max_null(open, seq) AS open, arg_max_null(high, seq) AS high, arg_max_null(low, seq) AS low,
       arg_max_null(close, seq) AS close, arg_max_null(tick_volume, seq) AS tick_volume,
       arg_max_null(spread, seq) AS spread, arg_max_null(real_volume, seq) AS real_volume
FROM candle_rows
WHERE file_id IN (SELECT file_id FROM candle_files WHERE list_has_all(string_split(header, ','), {_REQUIRED_LIST}))
GROUP BY symbol, timeframe, time
"""

PREPROCESS_CANDLES_SQL = f"""
WITH b AS ({KEPT_BARS_SQL}),
w AS (
  SELECT *, lag(time) OVER w AS pt, lag(close) OVER w AS pc,
         lag(CAST(make_timestamp(time * 1000000) AS DATE)) OVER w AS pd
  FROM b WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY time ASC NULLS LAST))
SELECT symbol, time, make_timestamp(time * 1000000) AS datetime, make_timestamp(time * 1000000) AS datetime_market,
       timezone('America/Sao_Paulo', to_timestamp(time)) AS datetime_utc_to_market, timeframe,
       open, high, low, close, tick_volume, spread, real_volume,
       (time - pt) / 60.0 AS minutes_since_prev, {_TF}::int AS expected_minutes,
       coalesce((time - pt) / 60.0 > {_TF}, false) AS has_time_gap,
       coalesce(CAST(make_timestamp(time * 1000000) AS DATE) <> pd, true) AS is_session_start,
       open - pc AS gap_points, (open - pc) / nullif(pc, 0) AS gap_pct, abs(open - pc) AS gap_abs,
       coalesce(sign(open - pc)::int, 0) AS gap_direction
FROM w
"""
