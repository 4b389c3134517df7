"""Deterministic removal of repeated bar times and redelivered ticks.

Both candle rules are hash aggregations on the bar key, so repeated copies of a
bar are collapsed map-side before any shuffle (no window has to sort a hot
group of copies).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERIES_KEY = ("symbol", "timeframe")
BAR_KEY = ("symbol", "timeframe", "time")


def _pick(df: DataFrame, keys: Sequence[str], order: str, highest: bool) -> DataFrame:
    # One max_by/min_by per column rather than over a struct: the order column
    # is unique, so all of them pick the same row, and fixed-width buffers let
    # Spark use a hash aggregate with map-side combine instead of sorting.
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    chooser = F.max_by if highest else F.min_by
    aggs = [(F.max if highest else F.min)(F.col(c)).alias(c) if c == order else chooser(F.col(c), F.col(order)).alias(c) for c in rest]
    return df.groupBy(*keys).agg(*aggs).select(*df.columns)


def keep_last(df: DataFrame, keys: Sequence[str] = BAR_KEY, order: str = "seq") -> DataFrame:
    """One row per key: the one with the highest ``order``; null keys equal each other."""
    return _pick(df, keys, order, highest=True)


def keep_first(df: DataFrame, keys: Sequence[str] = BAR_KEY, order: str = "seq") -> DataFrame:
    """One row per key with non-null ``time``: the one with the lowest ``order``."""
    return _pick(df.where(F.col("time").isNotNull()), keys, order, highest=False)


def distinct_ticks(ticks: DataFrame) -> DataFrame:
    """One row per tick_id.

    Redeliveries are exact copies, so a whole-row distinct is enough: a hash
    aggregate on all columns that collapses copies map-side and spreads the
    shuffle by tick content, however many copies one tick has.  Select
    ``tick_id`` and the needed columns first: all that are there are shuffled.
    """
    return ticks.distinct()
