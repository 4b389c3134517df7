"""OHLCV bars from trade ticks.

Bars are built once at the finest timeframe (M5) from the ticks and then
rolled up to the coarser timeframes from the M5 bars, which is exact because
every timeframe is a whole number of M5 buckets aligned from midnight.  The
expensive pass over ticks therefore happens once, with map-side partial
aggregation, and the roll-up reads about one row per M5 bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise import config

BAR_COLUMNS = ["symbol", "timeframe", "time", "open", "high", "low", "close", "tick_volume", "spread", "real_volume", "seq"]


def _bucket(time_col, minutes: int):
    return time_col - F.pmod(time_col, F.lit(60 * minutes))


def spread_points(ticks_with_size: DataFrame) -> DataFrame:
    return ticks_with_size.withColumn(
        "_spread", F.round((F.col("ask") - F.col("bid")) / F.col("tick_size")).cast("bigint")
    )


def base_bars(trades: DataFrame, instruments: DataFrame, base: str = "M5") -> DataFrame:
    """Bars of timeframe ``base`` from distinct trade ticks."""
    minutes = config.TIMEFRAME_MINUTES[base]
    sized = spread_points(trades.join(instruments.select("symbol", "tick_size"), "symbol", "left"))
    order = F.struct("time_msc", "tick_id")
    return sized.groupBy("symbol", _bucket(F.col("time"), minutes).alias("time")).agg(
        F.min_by("last", order).alias("open"),
        F.max("last").alias("high"),
        F.min("last").alias("low"),
        F.max_by("last", order).alias("close"),
        F.count(F.lit(1)).alias("tick_volume"),
        F.max("_spread").alias("spread"),
        F.sum("volume").alias("real_volume"),
        F.min("tick_id").alias("seq"),
    ).select(
        "symbol",
        F.lit(base).alias("timeframe"),
        "time",
        "open",
        "high",
        "low",
        "close",
        F.col("tick_volume").cast("bigint"),
        "spread",
        F.col("real_volume").cast("bigint"),
        "seq",
    )


def roll_up(bars: DataFrame, timeframes: Sequence[str]) -> DataFrame:
    """Coarser bars from finer ones of one timeframe (unique per symbol and time)."""
    targets = F.array(
        *[F.struct(F.lit(t).alias("tf"), F.lit(60 * config.TIMEFRAME_MINUTES[t]).alias("span")) for t in timeframes]
    )
    exploded = bars.select("*", F.explode(targets).alias("_t"))
    bucket = F.col("time") - F.pmod(F.col("time"), F.col("_t.span"))
    return exploded.groupBy("symbol", F.col("_t.tf").alias("timeframe"), bucket.alias("_bucket")).agg(
        F.min_by("open", "time").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "time").alias("close"),
        F.sum("tick_volume").alias("tick_volume"),
        F.max("spread").alias("spread"),
        F.sum("real_volume").alias("real_volume"),
        F.min("seq").alias("seq"),
    ).select(
        "symbol",
        "timeframe",
        F.col("_bucket").alias("time"),
        "open",
        "high",
        "low",
        "close",
        F.col("tick_volume").cast("bigint"),
        "spread",
        F.col("real_volume").cast("bigint"),
        "seq",
    )


def bars_from_trades(
    trades: DataFrame, instruments: DataFrame, timeframes: Sequence[str] = config.TIMEFRAMES
) -> DataFrame:
    """Bars at every timeframe in ``timeframes`` (all must be whole multiples of M5).

    The ticks are aggregated once, into M5 bars; every requested timeframe,
    M5 included (as an identity roll-up), then comes from those bars in one
    aggregation, so the plan scans and shuffles the ticks a single time.
    """
    base = base_bars(trades, instruments, "M5")
    if tuple(timeframes) == ("M5",):
        return base.select(*BAR_COLUMNS)
    return roll_up(base, timeframes).select(*BAR_COLUMNS)
