"""Per-series metrics over raw candle lines, duplicates included.

Two aggregations feed all of them:

* ``line_metrics`` is one hash aggregate per file over its lines (counts,
  coverage shares, volume rates, spread statistics, price anomalies);
* ``time_metrics`` works on the distinct times of each file (collapsed
  map-side first), ordered with a segmented scan, for distinct counts, gaps
  and covered dates.

Both are keyed by ``file_id``; each landed file holds one series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise import config
from barwise.functions.clocks import (
    epoch_date,
    epoch_seconds_of_day,
    in_window,
    market_clock,
    seconds_of_day,
    timeframe_minutes,
    utc_to_market,
)
from barwise.functions.stats import exact_p95, pct, round4, zero_or_null
from barwise.operators.gaps import bar_segment
from barwise.operators.manifest import has_field
from barwise.operators.sequence import with_previous

FILE_KEY = ["file_id", "symbol", "timeframe"]


def _official(day_seconds: Column) -> Column:
    return in_window(day_seconds, *config.OFFICIAL_SESSION)


def _decision(day_seconds: Column) -> Column:
    return in_window(day_seconds, *config.DECISION_WINDOW)


def line_metrics(rows: DataFrame, tz: str = config.MARKET_TZ) -> DataFrame:
    """One row per file_id with the line-level metrics (raw, unrounded where noted)."""
    t = F.col("time")
    raw_sod = epoch_seconds_of_day(t)
    utc_sod = seconds_of_day(utc_to_market(t, tz))
    timed = t.isNotNull()
    hi, lo, op, cl = F.col("high"), F.col("low"), F.col("open"), F.col("close")
    spread = F.col("spread")
    return rows.groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(t).alias("valid_time_rows"),
        F.min(t).alias("_min_time"),
        F.max(t).alias("_max_time"),
        F.min(utc_to_market(t, tz)).alias("first_utc_to_market"),
        F.max(utc_to_market(t, tz)).alias("last_utc_to_market"),
        F.count_if(timed & _official(utc_sod)).alias("_utc_official"),
        F.count_if(timed & _official(raw_sod)).alias("_raw_official"),
        F.count_if(timed & _decision(utc_sod)).alias("_utc_decision"),
        F.count_if(timed & _decision(raw_sod)).alias("_raw_decision"),
        F.count_if(zero_or_null(F.col("real_volume"))).alias("_real_zero"),
        F.count_if(zero_or_null(F.col("tick_volume"))).alias("_tick_zero"),
        round4(F.avg(spread)).alias("spread_mean"),
        round4(exact_p95(spread)).alias("spread_p95"),
        round4(F.max(spread).cast("double")).alias("spread_max"),
        F.count_if(spread < 0).alias("spread_negative_rows"),
        F.count_if(hi < lo).alias("high_low_anomalies"),
        F.count_if(hi < F.greatest(op, cl)).alias("high_price_anomalies"),
        F.count_if(lo > F.least(op, cl)).alias("low_price_anomalies"),
        F.count_if((op <= 0) | (hi <= 0) | (lo <= 0) | (cl <= 0)).alias("non_positive_price_rows"),
    )


def time_metrics(rows: DataFrame) -> DataFrame:
    """One row per file_id with distinct-time metrics: unique times, gaps, covered dates."""
    timed = rows.where(F.col("time").isNotNull()).select(*FILE_KEY, "time")
    minutes = F.coalesce(timeframe_minutes(F.col("timeframe")), F.lit(1))

    def stage(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_minutes", minutes)
            .withColumn("_seg", bar_segment(F.col("time"), F.col("_minutes")))
            .withColumn("_date", epoch_date(F.col("time")))
        )

    distinct_times = timed.groupBy(*FILE_KEY, "time").agg(F.lit(1).alias("_n"))
    # Segment tails are the largest time per segment: taken from the raw lines
    # with a map-side partial aggregate, not from a second distinct.
    scanned = with_previous(stage(distinct_times), FILE_KEY, "time", "_seg", ["time", "_date"], tail_source=stage(timed))
    elapsed = (F.col("time") - F.col("prev_time")) / 60.0
    return scanned.groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("normalized_unique_time_rows"),
        F.count_if(elapsed > F.col("_minutes")).alias("gap_rows"),
        F.max(elapsed).alias("_max_gap"),
        F.count_if(F.coalesce(F.col("_date") != F.col("prev__date"), F.lit(True))).alias("unique_days_raw_clock"),
    )


def time_key_columns(lines: Column | None = None) -> list[Column]:
    """Columns of the time-key profile from joined line and time metrics (0 when absent)."""
    rows = F.coalesce(F.col("rows"), F.lit(0))
    valid = F.coalesce(F.col("valid_time_rows"), F.lit(0))
    unique = F.coalesce(F.col("normalized_unique_time_rows"), F.lit(0))
    null_group = F.when(rows > valid, 1).otherwise(0)
    return [
        rows.cast("bigint").alias("rows"),
        valid.cast("bigint").alias("valid_time_rows"),
        (rows - unique - null_group).cast("bigint").alias("duplicate_time_rows"),
        unique.cast("bigint").alias("normalized_unique_time_rows"),
    ]


def coverage_columns() -> list[Column]:
    """Session coverage percentages; null for D1."""
    intraday = F.col("timeframe") != "D1"
    valid = F.coalesce(F.col("valid_time_rows"), F.lit(0))

    def share(name: str) -> Column:
        return F.when(intraday, pct(F.coalesce(F.col(name), F.lit(0)), valid))

    return [
        share("_utc_official").alias("utc_market_official_pct"),
        share("_raw_official").alias("raw_clock_official_pct"),
        share("_utc_decision").alias("utc_market_decision_pct"),
        share("_raw_decision").alias("raw_clock_decision_pct"),
    ]


def interpretation(timeframe: Column, raw_pct: Column, utc_pct: Column) -> Column:
    """Which clock reading the epochs follow, from rounded official coverages (null as 0)."""
    raw = F.coalesce(raw_pct, F.lit(0.0))
    utc = F.coalesce(utc_pct, F.lit(0.0))
    lead = config.MIN_LEAD_PCT
    floor = config.MIN_COVERAGE_PCT
    return (
        F.when(timeframe == "D1", F.lit("raw_clock_daily"))
        .when((raw >= floor) & (raw - utc >= lead), F.lit("raw_clock"))
        .when((utc >= floor) & (utc - raw >= lead), F.lit("utc_to_market"))
        .otherwise(F.lit("review"))
    )


def gap_columns() -> list[Column]:
    valid = F.coalesce(F.col("valid_time_rows"), F.lit(0))
    return [
        F.coalesce(F.col("gap_rows"), F.lit(0)).cast("bigint").alias("gap_rows"),
        pct(F.coalesce(F.col("gap_rows"), F.lit(0)), valid).alias("gap_rows_pct"),
        F.when(valid >= 2, round4(F.coalesce(F.col("_max_gap"), F.lit(0.0)))).alias("max_minutes_since_prev"),
    ]


def volume_columns() -> list[Column]:
    rows = F.coalesce(F.col("rows"), F.lit(0))

    def rate(name: str, column: str) -> Column:
        present = has_field(F.col("header"), column)
        return F.when(present, pct(F.coalesce(F.col(name), F.lit(0)), rows)).otherwise(F.lit(0.0))

    return [rate("_real_zero", "real_volume").alias("real_volume_zero_pct"),
            rate("_tick_zero", "tick_volume").alias("tick_volume_zero_pct")]


def clock_range_columns() -> list[Column]:
    return [
        F.col("first_utc_to_market"),
        F.col("last_utc_to_market"),
        market_clock(F.col("_min_time")).alias("first_raw_clock"),
        market_clock(F.col("_max_time")).alias("last_raw_clock"),
    ]


def anomaly_columns() -> list[Column]:
    return [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
            ("high_low_anomalies", "high_price_anomalies", "low_price_anomalies", "non_positive_price_rows")]


def spread_columns() -> list[Column]:
    return [
        F.col("spread_mean"),
        F.col("spread_p95"),
        F.col("spread_max"),
        F.coalesce(F.col("spread_negative_rows"), F.lit(0)).cast("bigint").alias("spread_negative_rows"),
    ]


def per_file(files: DataFrame, *metrics: DataFrame) -> DataFrame:
    """Landed files (all of them, header-only included) with the given metric tables."""
    out = files.select("file_id", "symbol", "timeframe", "header", "path", "size_bytes", "landed_at")
    for m in metrics:
        out = out.join(m.drop("symbol", "timeframe"), "file_id", "left")
    return out
