"""Auction prints among the trades, and what they do to the opens of bars built from ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise import config
from barwise.functions.clocks import epoch_date
from barwise.sources import tables


def auction_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the ticks that were reported as auction prints, once each."""
    reports = tables.read_table(spark, root, "trade_conditions")
    return reports.where(F.lower(F.trim("condition")) == "auction").select("tick_id").distinct()


def auction_print_report(spark: SparkSession, root: str, timeframe: str = "M5") -> DataFrame:
    """Auction prints of every symbol and date that has any, and how far they move the opens of bars.

    A bar keeps its first trade and its first ordinary one side by side, so
    both opens come from one pass over the trades.
    """
    auctions = auction_ticks(spark, root).withColumn("auction", F.lit(True))
    trades = tables.ticks(spark, root).where("last > 0 and volume > 0")
    trades = trades.select("tick_id", "symbol", "time", "time_msc", "last", "volume").distinct()
    marked = trades.join(auctions, "tick_id", "left").fillna(False, ["auction"])

    order = F.struct("time_msc", "tick_id")
    ordinary = F.when(~F.col("auction"), order)
    span = 60 * config.TIMEFRAME_MINUTES[timeframe]
    bars = marked.groupBy("symbol", (F.col("time") - F.pmod("time", F.lit(span))).alias("bar")).agg(
        F.count_if("auction").alias("prints"),
        F.sum(F.when(F.col("auction"), F.col("volume"))).alias("volume"),
        F.min_by("auction", order).alias("opened"),
        F.min_by("last", order).alias("open"),
        F.min_by("last", ordinary).alias("ordinary_open"),
    )
    shift = F.when(F.col("opened"), F.abs(F.col("open") - F.col("ordinary_open")))
    return (
        bars.groupBy("symbol", epoch_date("bar").alias("date"))
        .agg(
            F.sum("prints").alias("auction_prints"),
            F.sum("volume").alias("auction_volume"),
            F.count_if("opened").alias("bars_opened"),
            F.count_if(F.col("ordinary_open").isNull()).alias("bars_only_auction"),
            F.avg(shift).alias("open_shift_mean"),
            F.max(shift).alias("open_shift_max"),
        )
        .where("auction_prints > 0")
    )


# The same result as DuckDB SQL.
AUCTION_PRINT_REPORT_SQL = """
WITH trades AS (
  SELECT DISTINCT tick_id, symbol, time, time_msc, last, volume,
         tick_id IN (SELECT tick_id FROM trade_conditions WHERE lower(trim(condition)) = 'auction') AS auction
  FROM ticks WHERE last > 0 AND volume > 0),
bars AS (
  SELECT symbol, time - time % 300 AS bar, count_if(auction) AS prints, sum(volume) FILTER (auction) AS volume,
         first(auction ORDER BY time_msc, tick_id) AS opened, first(last ORDER BY time_msc, tick_id) AS open,
         first(last ORDER BY time_msc, tick_id) FILTER (NOT auction) AS ordinary_open
  FROM trades GROUP BY ALL)
SELECT symbol, make_timestamp(bar * 1000000)::DATE AS date, sum(prints)::BIGINT AS auction_prints, sum(volume)::BIGINT AS auction_volume,
       count_if(opened) AS bars_opened, count_if(ordinary_open IS NULL) AS bars_only_auction,
       avg(abs(open - ordinary_open)) FILTER (opened) AS open_shift_mean, max(abs(open - ordinary_open)) FILTER (opened) AS open_shift_max
FROM bars GROUP BY ALL HAVING sum(prints) > 0
"""
