"""Time-gap and price-gap features of a deduplicated bar series.

Missing bars are never filled in: a gap is a property of the bar that follows
it.  Lags cross sessions, so nights and weekends count as gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise import config
from barwise.functions.clocks import epoch_date, strict_timeframe_minutes, timeframe_minutes
from barwise.operators.sequence import time_segment, with_previous

SERIES_KEY = ["symbol", "timeframe"]


def bar_segment(time: Column, minutes: Column, segment_bars: int = config.SEGMENT_BARS) -> Column:
    """Window segment of a bar: spans of ``segment_bars`` bar lengths; null times last."""
    return time_segment(time, minutes * (60 * segment_bars))


def _stage(df: DataFrame, strict: bool, minutes: dict[str, int] | None) -> DataFrame:
    tf_minutes = (strict_timeframe_minutes if strict else timeframe_minutes)(F.col("timeframe"), minutes)
    return df.withColumn("expected_minutes", tf_minutes).withColumn(
        "_seg", bar_segment(F.col("time"), F.coalesce(F.col("expected_minutes"), F.lit(1)))
    )


def with_previous_bar(
    bars: DataFrame,
    columns: list[str],
    strict: bool = True,
    minutes: dict[str, int] | None = None,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Add prev_<c> from the previous bar of the same series in time order (nulls last).

    ``lines``, when given, are the raw lines ``bars`` were deduplicated from
    (latest ``seq`` per time): the segment boundaries are then stitched from
    them with a map-side partial aggregate, instead of deduplicating twice.
    """
    staged = _stage(bars, strict, minutes)
    if lines is None:
        return with_previous(staged, SERIES_KEY, "time", "_seg", columns).drop("_seg")
    source = _stage(lines, strict, minutes)
    latest = F.struct(F.coalesce(F.col("time"), F.lit(2**63 - 1)), F.col("seq"))
    out = with_previous(staged, SERIES_KEY, "time", "_seg", columns, tail_source=source, tail_order=latest)
    return out.drop("_seg")


def add_gap_features(
    bars: DataFrame, minutes: dict[str, int] | None = None, lines: DataFrame | None = None
) -> DataFrame:
    """Add minutes_since_prev, expected_minutes, has_time_gap, is_session_start and price gaps.

    ``bars`` must hold one row per (symbol, timeframe, time), at most one of them
    with a null time; ``lines`` may give the raw lines they were deduplicated
    from (see ``with_previous_bar``).  An unknown timeframe raises at run time.
    """
    staged = bars.withColumn("_date", epoch_date(F.col("time")))
    source = lines.withColumn("_date", epoch_date(F.col("time"))) if lines is not None else None
    out = with_previous_bar(staged, ["time", "close", "_date"], strict=True, minutes=minutes, lines=source)
    minutes_since_prev = (F.col("time") - F.col("prev_time")) / 60.0
    gap_points = F.col("open") - F.col("prev_close")
    return (
        out.withColumn("minutes_since_prev", minutes_since_prev.cast("double"))
        .withColumn("has_time_gap", F.coalesce(F.col("minutes_since_prev") > F.col("expected_minutes"), F.lit(False)))
        .withColumn("is_session_start", F.coalesce(F.col("_date") != F.col("prev__date"), F.lit(True)))
        .withColumn("gap_points", gap_points)
        .withColumn("gap_pct", F.try_divide(F.col("gap_points"), F.col("prev_close")))
        .withColumn("gap_abs", F.abs(F.col("gap_points")))
        .withColumn("gap_direction", F.coalesce(F.signum(F.col("gap_points")).cast("int"), F.lit(0)))
        .drop("_date", "prev_time", "prev_close", "prev__date", "_is_first")
    )
