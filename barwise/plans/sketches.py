"""Approximate statistics for very long histories.

Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``) with a
rank error far below 1%, distinct counts use HyperLogLog++; both keep a
bounded buffer per group and merge map-side partials, so a group of any size
costs the same memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.plans.preprocess import processed_candles
from barwise.sources import tables

QUANTILE_ACCURACY = 10_000  # rank error about 1 / accuracy of n


def approx_spread_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, p95 and p99 of spreads per series within a small rank error; n is exact."""
    rows = tables.candle_rows(spark, root).where(F.col("spread").isNotNull())
    q = F.percentile_approx("spread", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    agg = rows.groupBy("symbol", "timeframe").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "symbol", "timeframe", "n", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p95", "p99"])]
    )


def approx_distinct_times(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Line count and a HyperLogLog estimate of distinct times per series (never above rows)."""
    rows = tables.candle_rows(spark, root)
    agg = rows.groupBy("symbol", "timeframe").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("time", rsd).alias("_est")
    )
    return agg.select("symbol", "timeframe", "rows", F.least("_est", "rows").cast("bigint").alias("approx_distinct_times"))


def approx_gap_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, p90 and p99 of gap lengths per timeframe across all series."""
    gaps = processed_candles(spark, root).where("has_time_gap")
    q = F.percentile_approx("minutes_since_prev", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = gaps.groupBy("timeframe").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "timeframe",
        "n",
        *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p50_minutes", "p90_minutes", "p99_minutes"])],
    )
