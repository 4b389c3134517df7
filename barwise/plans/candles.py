"""Row-level and per-series candle queries: clocks, filters, dedup rules,
sessions, runs, alignment, coverage and consistency checks.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise import config
from barwise.functions.clocks import (
    epoch_date,
    epoch_seconds_of_day,
    hhmmss_to_seconds,
    market_clock,
    timeframe_minutes,
    utc_to_market,
)
from barwise.functions.stats import pct
from barwise.operators.dedup import keep_first, keep_last
from barwise.operators.gaps import bar_segment, with_previous_bar
from barwise.operators.manifest import file_manifest, missing_required, schema_violations
from barwise.operators.runs import runs_of
from barwise.operators.sequence import with_running_max
from barwise.plans.preprocess import PREPROCESS_CANDLES_SQL as _P
from barwise.plans.preprocess import prepared_clocks, processed_candles
from barwise.sources import tables

KEY = ["symbol", "timeframe"]
LINE = list(tables.RAW_LINE_COLUMNS)


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return tables.candle_rows(spark, root)


def _timed_bars(rows: DataFrame) -> DataFrame:
    """Timed lines, one per bar time (highest seq wins)."""
    return keep_last(rows.where(F.col("time").isNotNull()).select(*LINE))


# ---------------------------------------------------------------- clocks and filters


def bar_clocks(spark: SparkSession, root: str, tz: str = config.MARKET_TZ) -> DataFrame:
    """Both clock readings of every timed raw line."""
    rows = _rows(spark, root).where(F.col("time").isNotNull())
    clock = market_clock("time")
    return rows.select(
        "seq",
        "symbol",
        "timeframe",
        "time",
        clock.alias("datetime_market"),
        utc_to_market("time", tz).alias("datetime_utc_to_market"),
        F.to_date(clock).alias("market_date"),
        F.hour(clock).alias("market_hour"),
    )


def session_window_filter(
    spark: SparkSession, root: str, start: str = config.OFFICIAL_SESSION[0], end: str = config.OFFICIAL_SESSION[1]
) -> DataFrame:
    """Timed lines whose bar start lies in [start, end] on the market clock."""
    rows = _rows(spark, root).where(F.col("time").isNotNull())
    sod = epoch_seconds_of_day(F.col("time"))
    return rows.where(sod.between(hhmmss_to_seconds(start), hhmmss_to_seconds(end))).select(
        "seq", "symbol", "timeframe", "time"
    )


def lookback_start(as_of: dt.datetime, years: int) -> dt.datetime:
    """The same day and time ``years`` earlier, or the month's last day where that day does not exist."""
    year = as_of.year - years
    return as_of.replace(year=year, day=min(as_of.day, calendar.monthrange(year, as_of.month)[1]))


def _epoch(ts: dt.datetime) -> int:
    return int((ts - dt.datetime(1970, 1, 1)).total_seconds())


def lookback_rows(rows: DataFrame, as_of: dt.datetime, years: int = config.LOOKBACK_YEARS) -> DataFrame:
    """Lines with start <= market clock < as_of; the bounds are pushed to the scan as epoch values."""
    lo, hi = _epoch(lookback_start(as_of, years)), _epoch(as_of)
    return rows.where((F.col("time") >= lo) & (F.col("time") < hi))


def lookback_filter(
    spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2025, 7, 1), years: int = config.LOOKBACK_YEARS
) -> DataFrame:
    """Lines of the trailing ``years`` calendar years before ``as_of``."""
    return lookback_rows(_rows(spark, root), as_of, years).select("seq", "symbol", "timeframe", "time")


def dedup_keep_last(spark: SparkSession, root: str) -> DataFrame:
    """The highest-seq line per (symbol, timeframe, time); null times form one group."""
    return keep_last(_rows(spark, root).select(*LINE))


def dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """The lowest-seq line per timed (symbol, timeframe, time)."""
    return keep_first(_rows(spark, root).select(*LINE))


def time_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Processed bars that open after a time gap."""
    return processed_candles(spark, root).where("has_time_gap").select(
        "symbol", "timeframe", "time", "datetime_market", "minutes_since_prev", "expected_minutes", "gap_points"
    )


# ---------------------------------------------------------------- sessions


def _session_bars(rows: DataFrame) -> DataFrame:
    lines = rows.where(F.col("time").isNotNull()).select(*LINE).withColumn("session_date", epoch_date(F.col("time")))
    bars = keep_last(lines, keys=("symbol", "timeframe", "time", "session_date"))
    out = with_previous_bar(bars, ["time", "close", "session_date"], strict=False, lines=lines)
    return out.withColumn(
        "_starts", F.coalesce(F.col("session_date") != F.col("prev_session_date"), F.lit(True))
    )


def session_starts(spark: SparkSession, root: str) -> DataFrame:
    """First bar of each market date of every series."""
    bars = _session_bars(_rows(spark, root)).where("_starts")
    return bars.select(
        *KEY,
        "time",
        "session_date",
        ((F.col("time") - F.col("prev_time")) / 60.0).cast("double").alias("minutes_since_prev"),
    )


def session_open_gaps_of(rows: DataFrame) -> DataFrame:
    bars = _session_bars(rows).where(F.col("_starts") & ~F.col("_is_first"))
    gap = F.col("open") - F.col("prev_close")
    return bars.select(
        *KEY,
        "time",
        "session_date",
        "open",
        "prev_close",
        gap.alias("gap_points"),
        F.try_divide(gap, F.col("prev_close")).alias("gap_pct"),
        F.coalesce(F.signum(gap).cast("int"), F.lit(0)).alias("gap_direction"),
    )


def session_open_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Gap between each session's opening bar and the previous bar's close."""
    return session_open_gaps_of(_rows(spark, root))


def opening_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """Whether and when each opening gap trades back to the previous close within its session.

    One pass: a window per session (at most a day of bars) carries the opening
    bar's previous close to every bar of the session, and one aggregation per
    session finds the first bar whose range contains it.
    """
    bars = _session_bars(_rows(spark, root))
    session = Window.partitionBy(*KEY, "session_date").orderBy("time")
    staged = bars.withColumn("_pos", F.row_number().over(session) - 1).withColumn(
        "_target", F.first("prev_close").over(session)
    )
    touches = (F.col("low") <= F.col("_target")) & (F.col("_target") <= F.col("high"))
    per_session = staged.groupBy(*KEY, "session_date").agg(
        F.min("time").alias("time"),
        F.min_by(F.col("open") - F.col("prev_close"), F.col("time")).alias("gap_points"),
        F.min_by(F.col("_is_first"), F.col("time")).alias("_opens_series"),
        F.min(F.when(touches, F.col("time"))).alias("fill_time"),
        F.min(F.when(touches, F.col("_pos"))).alias("bars_to_fill"),
    )
    gaps = per_session.where(
        ~F.col("_opens_series") & F.col("gap_points").isNotNull() & (F.col("gap_points") != 0)
    )
    return gaps.select(*KEY, "time", "gap_points", F.col("bars_to_fill").cast("int"), "fill_time")


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per processed series and market date with session OHLCV and inner gaps."""
    p = processed_candles(spark, root).where(F.col("datetime_market").isNotNull())
    return p.groupBy(*KEY, F.to_date("datetime_market").alias("session_date")).agg(
        F.count(F.lit(1)).alias("bars"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.min_by("open", "time").alias("session_open"),
        F.max("high").alias("session_high"),
        F.min("low").alias("session_low"),
        F.max_by("close", "time").alias("session_close"),
        F.sum("real_volume").alias("real_volume"),
        F.count_if(F.col("has_time_gap") & ~F.col("is_session_start")).alias("inner_gaps"),
    )


# ---------------------------------------------------------------- clock and session audits


def clock_offset_profile(spark: SparkSession, root: str, tz: str = config.MARKET_TZ) -> DataFrame:
    """Difference between the market and UTC-to-market readings, per series and offset."""
    rows = _rows(spark, root).where(F.col("time").isNotNull())
    clock = market_clock("time")
    offset = F.timestamp_diff("MINUTE", utc_to_market("time", tz), clock).cast("int")
    return rows.groupBy(*KEY, offset.alias("offset_minutes")).agg(
        F.count(F.lit(1)).alias("bars"), F.min(F.to_date(clock)).alias("first_date"), F.max(F.to_date(clock)).alias("last_date")
    )


def out_of_session_bars(spark: SparkSession, root: str) -> DataFrame:
    """Processed intraday bars starting before the open or after the close."""
    start, end = (hhmmss_to_seconds(x) for x in config.OFFICIAL_SESSION)
    # Only the bars' clocks matter here, not their gap features.
    clocks = prepared_clocks(_rows(spark, root), tables.candle_files(spark, root))
    p = clocks.where(F.col("datetime_market").isNotNull() & (F.col("timeframe") != "D1"))
    sod = epoch_seconds_of_day(F.col("time"))
    position = F.when(sod < start, F.lit("before_open")).when(sod > end, F.lit("after_close"))
    minutes = F.when(sod < start, (F.lit(start) - sod) / 60.0).otherwise((sod - F.lit(end)) / 60.0)
    return (
        p.withColumn("position", position)
        .where(F.col("position").isNotNull())
        .select(*KEY, "time", "datetime_market", "position", minutes.cast("double").alias("minutes_outside"))
    )


def hourly_gap_spread_profile(spark: SparkSession, root: str) -> DataFrame:
    """Processed bars by market hour: count, gap bars, max spread, mean absolute gap."""
    p = processed_candles(spark, root).where(F.col("datetime_market").isNotNull())
    return p.groupBy(*KEY, F.hour("datetime_market").alias("hour")).agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if("has_time_gap").alias("gap_bars"),
        F.max("spread").alias("spread_max"),
        F.avg("gap_abs").alias("gap_abs_mean"),
    )


def weekly_coverage_trend(spark: SparkSession, root: str) -> DataFrame:
    """Bars, dates and official-session share per series and week (Monday start)."""
    rows = _rows(spark, root).where(F.col("time").isNotNull())
    date = epoch_date(F.col("time"))
    sod = epoch_seconds_of_day(F.col("time"))
    start, end = (hhmmss_to_seconds(x) for x in config.OFFICIAL_SESSION)
    per_day = rows.groupBy(*KEY, date.alias("date")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(sod.between(start, end)).alias("_in")
    )
    week = F.date_sub(F.col("date"), F.pmod(F.dayofweek("date") + 5, 7))
    agg = per_day.groupBy(*KEY, week.alias("week_start")).agg(
        F.sum("_n").alias("bars"), F.count(F.lit(1)).alias("dates"), F.sum("_in").alias("_in")
    )
    return agg.select(
        *KEY,
        "week_start",
        F.col("bars").cast("bigint"),
        F.col("dates").cast("bigint"),
        F.when(F.col("timeframe") != "D1", pct(F.col("_in"), F.col("bars"))).alias("official_pct"),
    )


def missing_bar_counts(spark: SparkSession, root: str) -> DataFrame:
    """Empty official-session slots per intraday series and date, without filling them."""
    start, end = (hhmmss_to_seconds(x) for x in config.OFFICIAL_SESSION)
    rows = _rows(spark, root).where(F.col("time").isNotNull() & F.col("timeframe").isin(*config.INTRADAY_TIMEFRAMES))
    times = rows.groupBy(*KEY, "time").agg(F.lit(1).alias("_one"))
    step = timeframe_minutes(F.col("timeframe")) * 60
    sod = epoch_seconds_of_day(F.col("time"))
    on_slot = (F.pmod(sod, step) == 0) & sod.between(start, end)
    expected = (F.floor(F.lit(end) / step) - F.ceil(F.lit(start) / step) + 1).cast("int")
    per_date = times.groupBy(*KEY, epoch_date(F.col("time")).alias("date")).agg(
        F.count_if(on_slot).alias("present"), F.count_if(~on_slot).alias("off_grid")
    )
    return per_date.select(
        *KEY,
        "date",
        expected.alias("expected_slots"),
        "present",
        (expected - F.col("present")).cast("bigint").alias("missing"),
        "off_grid",
    )


def misaligned_bars(spark: SparkSession, root: str) -> DataFrame:
    """Distinct bar times off the timeframe's grid from midnight, per series."""
    rows = _rows(spark, root).where(F.col("time").isNotNull())
    times = rows.groupBy(*KEY, "time").agg(F.lit(1).alias("_one"))
    off = F.pmod(F.col("time"), timeframe_minutes(F.col("timeframe")) * 60) != 0
    return times.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("times"),
        F.count_if(off).alias("misaligned"),
        F.min(F.when(off, F.col("time"))).alias("first_misaligned"),
    )


def common_period(spark: SparkSession, root: str) -> DataFrame:
    """Period covered by both the M15 and M5 series of each symbol, with bars inside it."""
    rows = _rows(spark, root).where(F.col("time").isNotNull() & F.col("timeframe").isin("M15", "M5"))
    times = rows.groupBy("symbol", "timeframe", "time").agg(F.lit(1).alias("_one"))
    ranges = times.groupBy("symbol").agg(
        F.min(F.when(F.col("timeframe") == "M15", F.col("time"))).alias("_f15"),
        F.max(F.when(F.col("timeframe") == "M15", F.col("time"))).alias("_l15"),
        F.min(F.when(F.col("timeframe") == "M5", F.col("time"))).alias("_f5"),
        F.max(F.when(F.col("timeframe") == "M5", F.col("time"))).alias("_l5"),
    ).where(F.col("_f15").isNotNull() & F.col("_f5").isNotNull())
    ranges = ranges.select(
        "symbol", F.greatest("_f15", "_f5").alias("_start"), F.least("_l15", "_l5").alias("_end")
    )
    inside = times.join(ranges, "symbol").where(F.col("time").between(F.col("_start"), F.col("_end")))
    counts = inside.groupBy("symbol").agg(
        F.count_if(F.col("timeframe") == "M15").alias("m15_bars"),
        F.count_if(F.col("timeframe") == "M5").alias("m5_bars"),
    )
    out = ranges.join(counts, "symbol", "left")
    return out.select(
        "symbol",
        market_clock("_start").alias("common_start"),
        market_clock("_end").alias("common_end"),
        F.coalesce(F.col("m15_bars"), F.lit(0)).cast("bigint").alias("m15_bars"),
        F.coalesce(F.col("m5_bars"), F.lit(0)).cast("bigint").alias("m5_bars"),
    )


def contract_life_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Weekdays without M5 bars inside each dated contract's life, and bars outside it."""
    ins = tables.instruments(spark, root).where(F.col("expiry_date").isNotNull())
    life = ins.select(
        "symbol",
        "first_trade_date",
        "expiry_date",
        F.size(
            F.filter(F.sequence("first_trade_date", "expiry_date"), lambda d: ~F.dayofweek(d).isin(1, 7))
        ).cast("bigint").alias("life_weekdays"),
    )
    rows = _rows(spark, root).where(F.col("time").isNotNull() & (F.col("timeframe") == "M5"))
    per_date = rows.groupBy("symbol", epoch_date(F.col("time")).alias("date")).agg(F.count(F.lit(1)).alias("_lines"))
    joined = life.join(per_date, "symbol", "left")
    inside = F.col("date").between(F.col("first_trade_date"), F.col("expiry_date"))
    weekday = ~F.dayofweek("date").isin(1, 7)
    agg = joined.groupBy("symbol", "life_weekdays").agg(
        F.count_if(inside).alias("bar_dates"),
        F.count_if(inside & weekday).alias("_weekday_dates"),
        F.coalesce(F.sum(F.when(F.col("date").isNotNull() & ~inside, F.col("_lines"))), F.lit(0)).alias("bars_outside"),
    )
    return agg.select(
        "symbol",
        "life_weekdays",
        F.col("bar_dates").cast("bigint"),
        (F.col("life_weekdays") - F.col("_weekday_dates")).cast("bigint").alias("missing_weekdays"),
        F.col("bars_outside").cast("bigint"),
    )


# ---------------------------------------------------------------- repeated lines and runs


def duplicate_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Every repeated bar time with its line count and whether the lines disagree."""
    values = ["open", "high", "low", "close", "tick_volume", "spread", "real_volume"]
    rows = _rows(spark, root).where(F.col("time").isNotNull())
    per_value = rows.groupBy(*KEY, "time", *values).agg(
        F.count(F.lit(1)).alias("_n"), F.min("seq").alias("_lo"), F.max("seq").alias("_hi")
    )
    agg = per_value.groupBy(*KEY, "time").agg(
        F.sum("_n").alias("versions"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.min("_lo").alias("first_seq"),
        F.max("_hi").alias("last_seq"),
        F.min_by("close", "_lo").alias("first_close"),
        F.max_by("close", "_hi").alias("last_close"),
    )
    return agg.where(F.col("versions") >= 2).select(
        *KEY,
        "time",
        F.col("versions").cast("bigint"),
        "distinct_values",
        (F.col("distinct_values") > 1).alias("conflicting"),
        "first_seq",
        "last_seq",
        "first_close",
        "last_close",
    )


def zero_volume_runs(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of consecutive bars with zero or missing real volume, per series.

    A run is keyed by the time of the latest earlier bar that has volume (a
    running maximum, one segmented scan); bars sharing that key and lacking
    volume are consecutive.  Two aggregations then give the runs and, per
    series, the longest one (earliest on ties) and the bar count.
    """
    bars = _timed_bars(_rows(spark, root)).select(*KEY, "time", "real_volume")
    zero = F.coalesce(F.col("real_volume"), F.lit(0)) == 0
    minutes = F.coalesce(timeframe_minutes(F.col("timeframe")), F.lit(1))
    staged = bars.withColumn("_zero", zero).withColumn("_seg", bar_segment(F.col("time"), minutes))
    keyed = with_running_max(staged, KEY, "time", "_seg", F.when(~F.col("_zero"), F.col("time")), "_key")
    runs = keyed.groupBy(*KEY, "_key").agg(
        F.count(F.lit(1)).alias("_bars"),
        F.count_if("_zero").alias("run_bars"),
        F.min(F.when(F.col("_zero"), F.col("time"))).alias("run_start"),
        F.max(F.when(F.col("_zero"), F.col("time"))).alias("run_end"),
    )
    best = runs.groupBy(*KEY).agg(
        F.sum("_bars").cast("bigint").alias("series_bars"),
        F.max_by(
            F.struct("run_bars", "run_start", "run_end"),
            F.when(F.col("run_bars") > 0, F.struct(F.col("run_bars"), -F.col("run_start"))),
        ).alias("_best"),
    )
    return best.where(F.col("_best").isNotNull()).select(
        *KEY,
        F.col("_best.run_bars").cast("bigint").alias("run_bars"),
        F.col("_best.run_start").alias("run_start"),
        F.col("_best.run_end").alias("run_end"),
        "series_bars",
    )


def stale_price_runs(spark: SparkSession, root: str, min_bars: int = 3) -> DataFrame:
    """Runs of at least ``min_bars`` consecutive flat bars at one unchanged close."""
    bars = _timed_bars(_rows(spark, root))
    o, h, lo, c = F.col("open"), F.col("high"), F.col("low"), F.col("close")
    flat = o.isNotNull() & (o == h) & (h == lo) & (lo == c)
    runs = runs_of(bars, flat, ["close"], lambda prev: prev("close") == F.col("close"))
    return runs.where(F.col("bars") >= min_bars).select(
        *KEY, "run_start", "run_end", F.col("bars").cast("bigint"), F.col("first_close").alias("price")
    )


# ---------------------------------------------------------------- files and manifest


def series_freshness(spark: SparkSession, root: str) -> DataFrame:
    """How long after the end of its last bar each file landed."""
    files = tables.candle_files(spark, root)
    last = _rows(spark, root).groupBy("file_id").agg(F.max("time").alias("_last"))
    out = files.join(last, "file_id", "left")
    end = market_clock(F.col("_last") + timeframe_minutes(F.col("timeframe")) * 60)
    return out.select(
        "file_id",
        *KEY,
        "landed_at",
        end.alias("last_bar_end"),
        (F.timestamp_diff("MICROSECOND", end, F.col("landed_at")) / 6e7).cast("double").alias("landing_lag_minutes"),
    )


def candle_file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every expected series with its landed-file facts and missing required columns."""
    return file_manifest(tables.instruments(spark, root), tables.candle_files(spark, root), _rows(spark, root))


def schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Files lacking required raw columns, naming the missing ones in schema order."""
    return schema_violations(tables.candle_files(spark, root))


def load_series_strict(spark: SparkSession, root: str, symbol: str, timeframe: str) -> DataFrame:
    """Lines of one series; raises naming the file and columns if its header is incomplete."""
    files = tables.candle_files(spark, root).where((F.col("symbol") == symbol) & (F.col("timeframe") == timeframe))
    problems = files.select("path", missing_required(F.col("header")).alias("missing")).where(F.size("missing") > 0)
    bad = problems.limit(1).collect()
    if bad:
        raise ValueError(f"{bad[0]['path']} lacks required columns: {', '.join(bad[0]['missing'])}")
    rows = _rows(spark, root)
    return rows.where((F.col("symbol") == symbol) & (F.col("timeframe") == timeframe))


# ---------------------------------------------------------------- content checks


def series_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """Counts, time range and an order-independent content digest per series."""
    values = ["time", "open", "high", "low", "close", "tick_volume", "spread", "real_volume"]
    rows = _rows(spark, root)
    null_mask = sum((F.col(c).isNull().cast("int") * (1 << i) for i, c in enumerate(values)), F.lit(0))
    h1 = F.xxhash64(null_mask, *[F.col(c) for c in values]).cast("decimal(20,0)")
    h2 = F.xxhash64(F.lit("second"), null_mask, *[F.col(c) for c in values]).cast("decimal(20,0)")
    per_time = rows.groupBy(*KEY, "time").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2")
    )
    agg = per_time.groupBy(*KEY).agg(
        F.sum("_n").alias("rows"),
        F.count("time").alias("distinct_times"),
        F.min("time").alias("min_time"),
        F.max("time").alias("max_time"),
        F.sum("_h1").alias("_h1"),
        F.sum("_h2").alias("_h2"),
    )
    digest = F.sha2(F.concat_ws(":", F.col("rows").cast("string"), F.col("_h1").cast("string"), F.col("_h2").cast("string")), 256)
    return agg.select(*KEY, F.col("rows").cast("bigint"), "distinct_times", "min_time", "max_time", digest.alias("digest"))


def cross_timeframe_consistency(
    spark: SparkSession, root: str, coarse: str = "H1", fine: str = "M5"
) -> DataFrame:
    """Whether each coarse bar agrees with the fine bars in [time, time + coarse length)."""
    span = config.TIMEFRAME_MINUTES[coarse] * 60
    rows = _rows(spark, root).where(F.col("time").isNotNull())
    big = _timed_bars(rows.where(F.col("timeframe") == coarse)).withColumn("_bucket", F.floor(F.col("time") / span))
    small = _timed_bars(rows.where(F.col("timeframe") == fine))
    # A fine bar at f belongs to coarse bars starting in (f - span, f]: at most
    # the bucket of f and the one before, so the range join is an equi-join
    # on (symbol, bucket) with a fan-out of two.
    small = small.select(
        "symbol",
        F.col("time").alias("f_time"),
        F.col("open").alias("f_open"),
        F.col("high").alias("f_high"),
        F.col("low").alias("f_low"),
        F.col("close").alias("f_close"),
        F.col("tick_volume").alias("f_tv"),
        F.explode(F.array(F.floor(F.col("time") / span), F.floor(F.col("time") / span) - 1)).alias("_bucket"),
    )
    pairs = big.join(small, ["symbol", "_bucket"]).where(
        (F.col("f_time") >= F.col("time")) & (F.col("f_time") < F.col("time") + span)
    )
    agg = pairs.groupBy("symbol", "time").agg(
        F.first("open").alias("open"),
        F.first("high").alias("high"),
        F.first("low").alias("low"),
        F.first("close").alias("close"),
        F.first("tick_volume").alias("tick_volume"),
        F.count(F.lit(1)).alias("fine_bars"),
        F.min_by("f_open", "f_time").alias("_open"),
        F.max_by("f_close", "f_time").alias("_close"),
        F.max("f_high").alias("_high"),
        F.min("f_low").alias("_low"),
        F.sum("f_tv").alias("_tv"),
    )

    def same(a: str, b: str) -> Column:
        return F.coalesce(F.col(a) == F.col(b), F.lit(False))

    return agg.select(
        "symbol",
        "time",
        "fine_bars",
        same("open", "_open").alias("open_match"),
        same("high", "_high").alias("high_match"),
        same("low", "_low").alias("low_match"),
        same("close", "_close").alias("close_match"),
        same("tick_volume", "_tv").alias("volume_match"),
    )


# ---------------------------------------------------------------- the same results as DuckDB SQL

_TF = "(CASE timeframe WHEN 'D1' THEN 1440 WHEN 'H4' THEN 240 WHEN 'H1' THEN 60 WHEN 'M30' THEN 30 WHEN 'M15' THEN 15 WHEN 'M5' THEN 5 END)"
_RAW = "make_timestamp(time * 1000000)"
_DATE = f"CAST({_RAW} AS DATE)"
_SOD = "(((time % 86400) + 86400) % 86400)"
_UTC = "timezone('America/Sao_Paulo', to_timestamp(time))"
_VALUES = "open, high, low, close, tick_volume, spread, real_volume"
_TIMED_BARS = f"""
SELECT symbol, timeframe, time, max(seq) AS seq,
       arg_max_null(open, seq) AS open, arg_max_null(high, seq) AS high, arg_max_null(low, seq) AS low,
       arg_max_null(close, seq) AS close, arg_max_null(tick_volume, seq) AS tick_volume,
       arg_max_null(spread, seq) AS spread, arg_max_null(real_volume, seq) AS real_volume
FROM candle_rows WHERE time IS NOT NULL GROUP BY symbol, timeframe, time
"""
_SESSION_BARS = f"""
SELECT *, {_DATE} AS session_date,
       lag(time) OVER w AS pt, lag(close) OVER w AS pc, lag({_DATE}) OVER w AS pd
FROM ({_TIMED_BARS}) WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY time)
"""

BAR_CLOCKS_SQL = f"""
SELECT seq, symbol, timeframe, time, {_RAW} AS datetime_market, {_UTC} AS datetime_utc_to_market,
       {_DATE} AS market_date, hour({_RAW})::int AS market_hour
FROM candle_rows WHERE time IS NOT NULL
"""

SESSION_WINDOW_FILTER_SQL = f"""
SELECT seq, symbol, timeframe, time FROM candle_rows
WHERE time IS NOT NULL AND {_SOD} BETWEEN 32400 AND 66300
"""

LOOKBACK_FILTER_SQL = f"""
SELECT seq, symbol, timeframe, time FROM candle_rows
WHERE {_RAW} >= TIMESTAMP '2021-07-01 00:00:00' AND {_RAW} < TIMESTAMP '2025-07-01 00:00:00'
"""

DEDUP_KEEP_LAST_SQL = f"""
SELECT max(seq) AS seq, symbol, timeframe, time,
       arg_max_null(open, seq) AS open, arg_max_null(high, seq) AS high, arg_max_null(low, seq) AS low,
       arg_max_null(close, seq) AS close, arg_max_null(tick_volume, seq) AS tick_volume,
       arg_max_null(spread, seq) AS spread, arg_max_null(real_volume, seq) AS real_volume
FROM candle_rows GROUP BY symbol, timeframe, time
"""

DEDUP_KEEP_FIRST_SQL = f"""
SELECT min(seq) AS seq, symbol, timeframe, time,
       arg_min_null(open, seq) AS open, arg_min_null(high, seq) AS high, arg_min_null(low, seq) AS low,
       arg_min_null(close, seq) AS close, arg_min_null(tick_volume, seq) AS tick_volume,
       arg_min_null(spread, seq) AS spread, arg_min_null(real_volume, seq) AS real_volume
FROM candle_rows WHERE time IS NOT NULL GROUP BY symbol, timeframe, time
"""

TIME_GAPS_SQL = f"""
SELECT symbol, timeframe, time, datetime_market, minutes_since_prev, expected_minutes, gap_points
FROM ({_P}) WHERE has_time_gap
"""

SESSION_STARTS_SQL = f"""
SELECT symbol, timeframe, time, session_date, (time - pt) / 60.0 AS minutes_since_prev
FROM ({_SESSION_BARS}) WHERE pd IS NULL OR pd <> session_date
"""

SESSION_OPEN_GAPS_SQL = f"""
SELECT symbol, timeframe, time, session_date, open, pc AS prev_close, open - pc AS gap_points,
       (open - pc) / nullif(pc, 0) AS gap_pct, coalesce(sign(open - pc)::int, 0) AS gap_direction
FROM ({_SESSION_BARS}) WHERE pt IS NOT NULL AND (pd IS NULL OR pd <> session_date)
"""

OPENING_GAP_FILL_SQL = f"""
WITH g AS ({SESSION_OPEN_GAPS_SQL}),
b AS (SELECT *, row_number() OVER (PARTITION BY symbol, timeframe, session_date ORDER BY time) - 1 AS pos
      FROM ({_SESSION_BARS})),
f AS (SELECT g.symbol, g.timeframe, g.time, min(b.time) AS fill_time, arg_min(b.pos, b.time) AS bars_to_fill
      FROM g JOIN b ON b.symbol = g.symbol AND b.timeframe = g.timeframe AND b.session_date = g.session_date
      WHERE b.low <= g.prev_close AND g.prev_close <= b.high GROUP BY ALL)
SELECT g.symbol, g.timeframe, g.time, g.gap_points, f.bars_to_fill::int AS bars_to_fill, f.fill_time
FROM g LEFT JOIN f USING (symbol, timeframe, time)
WHERE g.gap_points IS NOT NULL AND g.gap_points <> 0
"""

SESSION_SUMMARY_SQL = f"""
SELECT symbol, timeframe, CAST(datetime_market AS DATE) AS session_date, count(*)::bigint AS bars,
       min(time) AS first_time, max(time) AS last_time, arg_min_null(open, time) AS session_open,
       max(high) AS session_high, min(low) AS session_low, arg_max_null(close, time) AS session_close,
       sum(real_volume)::bigint AS real_volume, count_if(has_time_gap AND NOT is_session_start)::bigint AS inner_gaps
FROM ({_P}) WHERE datetime_market IS NOT NULL GROUP BY ALL
"""

CLOCK_OFFSET_PROFILE_SQL = f"""
SELECT symbol, timeframe, (date_diff('minute', {_UTC}, {_RAW}))::int AS offset_minutes, count(*)::bigint AS bars,
       min({_DATE}) AS first_date, max({_DATE}) AS last_date
FROM candle_rows WHERE time IS NOT NULL GROUP BY ALL
"""

OUT_OF_SESSION_BARS_SQL = f"""
SELECT symbol, timeframe, time, datetime_market,
       CASE WHEN {_SOD} < 32400 THEN 'before_open' ELSE 'after_close' END AS position,
       CASE WHEN {_SOD} < 32400 THEN (32400 - {_SOD}) / 60.0 ELSE ({_SOD} - 66300) / 60.0 END AS minutes_outside
FROM ({_P}) WHERE datetime_market IS NOT NULL AND timeframe <> 'D1' AND ({_SOD} < 32400 OR {_SOD} > 66300)
"""

HOURLY_GAP_SPREAD_PROFILE_SQL = f"""
SELECT symbol, timeframe, hour(datetime_market)::int AS hour, count(*)::bigint AS bars,
       count_if(has_time_gap)::bigint AS gap_bars, max(spread) AS spread_max, avg(gap_abs) AS gap_abs_mean
FROM ({_P}) WHERE datetime_market IS NOT NULL GROUP BY ALL
"""

WEEKLY_COVERAGE_TREND_SQL = f"""
SELECT symbol, timeframe, CAST(date_trunc('week', {_DATE}) AS DATE) AS week_start, count(*)::bigint AS bars,
       count(DISTINCT {_DATE})::bigint AS dates,
       CASE WHEN timeframe <> 'D1' THEN round(count_if({_SOD} BETWEEN 32400 AND 66300) / count(*) * 100, 4) END AS official_pct
FROM candle_rows WHERE time IS NOT NULL GROUP BY symbol, timeframe, week_start
"""

MISSING_BAR_COUNTS_SQL = f"""
WITH t AS (SELECT DISTINCT symbol, timeframe, time FROM candle_rows
           WHERE time IS NOT NULL AND timeframe IN ('H4', 'H1', 'M30', 'M15', 'M5')),
s AS (SELECT *, {_DATE} AS date, ({_SOD} % ({_TF} * 60) = 0 AND {_SOD} BETWEEN 32400 AND 66300) AS on_slot,
             (floor(66300 / ({_TF} * 60)) - ceil(32400 / ({_TF} * 60)) + 1)::int AS expected_slots FROM t)
SELECT symbol, timeframe, date, expected_slots, count_if(on_slot)::bigint AS present,
       (expected_slots - count_if(on_slot))::bigint AS missing, count_if(NOT on_slot)::bigint AS off_grid
FROM s GROUP BY symbol, timeframe, date, expected_slots
"""

MISALIGNED_BARS_SQL = f"""
WITH t AS (SELECT DISTINCT symbol, timeframe, time FROM candle_rows WHERE time IS NOT NULL)
SELECT symbol, timeframe, count(*)::bigint AS times, count_if(time % ({_TF} * 60) <> 0)::bigint AS misaligned,
       min(CASE WHEN time % ({_TF} * 60) <> 0 THEN time END) AS first_misaligned
FROM t GROUP BY ALL
"""

COMMON_PERIOD_SQL = f"""
WITH t AS (SELECT DISTINCT symbol, timeframe, time FROM candle_rows WHERE time IS NOT NULL AND timeframe IN ('M15', 'M5')),
r AS (SELECT symbol,
             greatest(min(time) FILTER (WHERE timeframe = 'M15'), min(time) FILTER (WHERE timeframe = 'M5')) AS s,
             least(max(time) FILTER (WHERE timeframe = 'M15'), max(time) FILTER (WHERE timeframe = 'M5')) AS e
      FROM t GROUP BY symbol
      HAVING count(*) FILTER (WHERE timeframe = 'M15') > 0 AND count(*) FILTER (WHERE timeframe = 'M5') > 0)
SELECT r.symbol, make_timestamp(r.s * 1000000) AS common_start, make_timestamp(r.e * 1000000) AS common_end,
       count_if(t.timeframe = 'M15' AND t.time BETWEEN r.s AND r.e)::bigint AS m15_bars,
       count_if(t.timeframe = 'M5' AND t.time BETWEEN r.s AND r.e)::bigint AS m5_bars
FROM r JOIN t USING (symbol) GROUP BY r.symbol, r.s, r.e
"""

CONTRACT_LIFE_COVERAGE_SQL = f"""
WITH i AS (SELECT symbol, first_trade_date, expiry_date,
                  (SELECT count(*) FROM generate_series(first_trade_date, expiry_date, INTERVAL 1 DAY) g(d)
                   WHERE isodow(d) < 6) AS life_weekdays
           FROM instruments WHERE expiry_date IS NOT NULL),
d AS (SELECT symbol, {_DATE} AS date, count(*) AS n FROM candle_rows
      WHERE timeframe = 'M5' AND time IS NOT NULL GROUP BY ALL)
SELECT i.symbol, i.life_weekdays::bigint AS life_weekdays,
       coalesce(count_if(d.date BETWEEN i.first_trade_date AND i.expiry_date), 0)::bigint AS bar_dates,
       (i.life_weekdays - coalesce(count_if(d.date BETWEEN i.first_trade_date AND i.expiry_date AND isodow(d.date) < 6), 0))::bigint AS missing_weekdays,
       coalesce(sum(CASE WHEN d.date < i.first_trade_date OR d.date > i.expiry_date THEN d.n END), 0)::bigint AS bars_outside
FROM i LEFT JOIN d USING (symbol) GROUP BY i.symbol, i.life_weekdays
"""

DUPLICATE_CONFLICTS_SQL = f"""
SELECT symbol, timeframe, time, count(*)::bigint AS versions,
       count(DISTINCT ({_VALUES}))::bigint AS distinct_values, count(DISTINCT ({_VALUES})) > 1 AS conflicting,
       min(seq) AS first_seq, max(seq) AS last_seq, arg_min_null(close, seq) AS first_close, arg_max_null(close, seq) AS last_close
FROM candle_rows WHERE time IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
"""

ZERO_VOLUME_RUNS_SQL = f"""
WITH b AS (SELECT *, coalesce(real_volume, 0) = 0 AS z FROM ({_TIMED_BARS})),
g AS (SELECT *, sum(CASE WHEN NOT z THEN 1 ELSE 0 END) OVER (PARTITION BY symbol, timeframe ORDER BY time) AS grp FROM b),
r AS (SELECT symbol, timeframe, grp, count(*) AS n, min(time) AS s, max(time) AS e FROM g WHERE z GROUP BY ALL),
best AS (SELECT *, row_number() OVER (PARTITION BY symbol, timeframe ORDER BY n DESC, s) AS rk FROM r),
sz AS (SELECT symbol, timeframe, count(*) AS series_bars FROM b GROUP BY ALL)
SELECT symbol, timeframe, n::bigint AS run_bars, s AS run_start, e AS run_end, series_bars::bigint AS series_bars
FROM best JOIN sz USING (symbol, timeframe) WHERE rk = 1
"""

STALE_PRICE_RUNS_SQL = f"""
WITH b AS (SELECT *, coalesce(open = high AND high = low AND low = close, false) AS flat FROM ({_TIMED_BARS})),
l AS (SELECT *, lag(flat) OVER w AS pf, lag(close) OVER w AS pcl FROM b WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY time)),
s AS (SELECT *, flat AND NOT coalesce(pf AND pcl = close, false) AS starts FROM l),
g AS (SELECT *, sum(starts::int) OVER (PARTITION BY symbol, timeframe ORDER BY time) AS grp FROM s)
SELECT symbol, timeframe, min(time) AS run_start, max(time) AS run_end, count(*)::bigint AS bars, arg_min(close, time) AS price
FROM g WHERE flat GROUP BY symbol, timeframe, grp HAVING count(*) >= 3
"""

SERIES_FRESHNESS_SQL = f"""
WITH m AS (SELECT file_id, max(time) AS t FROM candle_rows GROUP BY file_id)
SELECT f.file_id, f.symbol, f.timeframe, f.landed_at,
       make_timestamp((m.t + {_TF.replace('timeframe', 'f.timeframe')} * 60) * 1000000) AS last_bar_end,
       (epoch_us(f.landed_at) - (m.t + {_TF.replace('timeframe', 'f.timeframe')} * 60) * 1000000) / 6e7 AS landing_lag_minutes
FROM candle_files f LEFT JOIN m USING (file_id)
"""

CANDLE_FILE_MANIFEST_SQL = """
WITH e AS (SELECT symbol, tf AS timeframe FROM instruments, unnest(['D1', 'H4', 'H1', 'M30', 'M15', 'M5']) u(tf)
           UNION SELECT symbol, timeframe FROM candle_files),
n AS (SELECT file_id, count(*) AS n FROM candle_rows GROUP BY file_id),
f AS (SELECT symbol, timeframe, path, size_bytes, len(string_split(header, ','))::int AS file_columns,
             array_to_string(list_filter(['time', 'open', 'high', 'low', 'close', 'tick_volume', 'spread', 'real_volume'],
                                         lambda x: NOT list_contains(string_split(header, ','), x)), ';') AS missing_columns,
             coalesce(n.n, 0) AS n
      FROM candle_files LEFT JOIN n USING (file_id))
SELECT e.symbol, e.timeframe, f.path IS NOT NULL AS raw_exists, f.path AS raw_file, f.size_bytes AS file_size_bytes,
       f.file_columns, f.missing_columns, coalesce(f.n, 0)::bigint AS rows
FROM e LEFT JOIN f USING (symbol, timeframe)
"""

SCHEMA_CHECK_SQL = """
SELECT file_id, symbol, timeframe,
       list_filter(['time', 'open', 'high', 'low', 'close', 'tick_volume', 'spread', 'real_volume'],
                   lambda x: NOT list_contains(string_split(header, ','), x)) AS missing
FROM candle_files
WHERE len(list_filter(['time', 'open', 'high', 'low', 'close', 'tick_volume', 'spread', 'real_volume'],
                      lambda x: NOT list_contains(string_split(header, ','), x))) > 0
"""

CROSS_TIMEFRAME_CONSISTENCY_SQL = f"""
WITH c AS ({_TIMED_BARS.replace('WHERE time IS NOT NULL', "WHERE time IS NOT NULL AND timeframe = 'H1'")}),
f AS ({_TIMED_BARS.replace('WHERE time IS NOT NULL', "WHERE time IS NOT NULL AND timeframe = 'M5'")}),
j AS (SELECT c.symbol, c.time, any_value(c.open) AS o, any_value(c.high) AS h, any_value(c.low) AS l,
             any_value(c.close) AS cl, any_value(c.tick_volume) AS tv, count(*) AS n,
             arg_min_null(f.open, f.time) AS fo, max(f.high) AS fh, min(f.low) AS fl,
             arg_max_null(f.close, f.time) AS fc, sum(f.tick_volume) AS ftv
      FROM c JOIN f ON f.symbol = c.symbol AND f.time >= c.time AND f.time < c.time + 3600 GROUP BY c.symbol, c.time)
SELECT symbol, time, n::bigint AS fine_bars, coalesce(o = fo, false) AS open_match, coalesce(h = fh, false) AS high_match,
       coalesce(l = fl, false) AS low_match, coalesce(cl = fc, false) AS close_match, coalesce(tv = ftv, false) AS volume_match
FROM j
"""
