"""Candle history completed from what else is known: trades for missing fine bars, fine bars for missing coarse ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise import config, context
from barwise.operators.bars import base_bars, roll_up
from barwise.plans.auctions import auction_ticks
from barwise.plans.decisions import timed_bars
from barwise.plans.preprocess import KEPT_BARS_SQL
from barwise.plans.ticks import PRICE_SPIKE_TICKS_SQL, TICK_BAR_BUILD_SQL, is_spike, trades_of, with_minute_median
from barwise.sources import layers, reports, tables

BAR = ["symbol", "timeframe", "time", "open", "high", "low", "close", "tick_volume", "spread", "real_volume"]
BASE = "M5"
SOURCES = ("landed", "ticks", "m5")


def bars_that_never_landed(spark: SparkSession, root: str, landed: DataFrame) -> DataFrame:
    """M5 bars from trades, for the times at which a symbol has none in ``landed``.

    Trades inside landed bars are left out first, so only those of the missing
    bars are searched for copies, auction prints and stray prices.  A minute
    lies in one bar, so its median price still comes from all of its trades.
    """
    ticks = tables.ticks(spark, root).select("tick_id", "symbol", "time", "time_msc", "bid", "ask", "last", "volume")
    ticks = ticks.withColumn("bar", F.col("time") - F.pmod("time", F.lit(60 * config.TIMEFRAME_MINUTES[BASE])))
    present = landed.where(F.col("timeframe") == BASE).select("symbol", F.col("time").alias("bar"))
    missing = trades_of(ticks.join(present, ["symbol", "bar"], "left_anti"))
    sound = with_minute_median(missing).where(~is_spike()).join(auction_ticks(spark, root), "tick_id", "left_anti")
    return base_bars(sound, tables.instruments(spark, root), BASE).select(*BAR)


def history_recovery(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every landed bar, and those that can be built where none landed; ``source`` says where a bar comes from.

    Missing M5 bars come from trades.  Missing coarser bars come from all M5
    bars inside them.  Nothing is built for a time without a trade or an M5
    bar.  Writes the history as a raw layer by timeframe, and a report of the
    bars of each series by source.
    """
    out = out_dir or context.run_dir(spark, "recovered-history")
    landed = context.reuse(timed_bars(spark, root, *config.TIMEFRAMES).select(*BAR))
    built = context.reuse(bars_that_never_landed(spark, root, landed))
    fine = landed.where(F.col("timeframe") == BASE).union(built)
    coarse = roll_up(fine.withColumn("seq", F.col("time")), [t for t in config.TIMEFRAMES if t != BASE])
    coarse = coarse.select(*BAR).join(landed.select("symbol", "timeframe", "time"), ["symbol", "timeframe", "time"], "left_anti")
    parts = [df.select(*BAR, F.lit(source).alias("source")) for df, source in zip((landed, built, coarse), SOURCES, strict=True)]
    history = parts[0].union(parts[1]).union(parts[2])

    layers.write_series_layer(history, f"{out}/raw", partition_by=("timeframe",), order=("symbol", "time"))
    written = spark.read.schema(history.schema).parquet(f"{out}/raw").select(*history.columns)
    counts = [F.count_if(F.col("source") == source).alias(source) for source in SOURCES]
    reports.write_table(written.groupBy("symbol", "timeframe").agg(*counts), f"{out}/bars_by_source")
    return written


# The same result as DuckDB SQL.
HISTORY_RECOVERY_SQL = f"""
WITH landed AS (SELECT {", ".join(BAR)} FROM ({KEPT_BARS_SQL}) WHERE time IS NOT NULL),
bad AS (SELECT tick_id FROM trade_conditions WHERE lower(trim(condition)) = 'auction' UNION SELECT tick_id FROM ({PRICE_SPIKE_TICKS_SQL})),
built AS (
  SELECT {", ".join(BAR)} FROM ({TICK_BAR_BUILD_SQL.replace("FROM s, tf", "FROM s, tf WHERE tick_id NOT IN (FROM bad)")}) b
  WHERE timeframe = 'M5' AND NOT EXISTS (FROM landed l WHERE l.timeframe = 'M5' AND l.symbol = b.symbol AND l.time = b.time)),
fine AS (SELECT * FROM landed WHERE timeframe = 'M5' UNION ALL FROM built),
coarse AS (
  SELECT symbol, t.name AS timeframe, time - time % (60 * t.minutes) AS time, arg_min_null(open, f.time) AS open, max(high) AS high,
         min(low) AS low, arg_max_null(close, f.time) AS close, sum(tick_volume)::BIGINT AS tick_volume, max(spread) AS spread,
         sum(real_volume)::BIGINT AS real_volume
  FROM fine f, (VALUES ('D1', 1440), ('H4', 240), ('H1', 60), ('M30', 30), ('M15', 15)) t(name, minutes)
  GROUP BY symbol, t.name, f.time - f.time % (60 * t.minutes))
SELECT *, 'landed' AS source FROM landed
UNION ALL SELECT *, 'ticks' FROM built
UNION ALL SELECT *, 'm5' FROM coarse c ANTI JOIN landed l USING (symbol, timeframe, time)
"""
