"""All symbols on one clock, and the exchange's trading days inferred from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise import config, context
from barwise.functions.clocks import epoch_date, epoch_seconds_of_day, utc_to_market
from barwise.operators.bars import roll_up
from barwise.plans.decisions import timed_bars
from barwise.plans.preprocess import KEPT_BARS_SQL
from barwise.plans.raw_audit import TIME_INTERPRETATION_SQL, time_interpretation
from barwise.sources import layers, tables

REBUILT = ["symbol", "timeframe", "time", "open", "high", "low", "close", "tick_volume", "spread", "real_volume", "moved"]


def on_market_clock(spark: SparkSession, root: str, tz: str = config.MARKET_TZ) -> DataFrame:
    """Timed M5 bars with ``time`` on the market clock; ``moved`` says that a symbol's feed stores UTC.

    Where two bars of a symbol meet on one clock value, the later one stays.
    """
    utc = F.col("recommended_time_interpretation") == "utc_to_market"
    feeds = time_interpretation(spark, root).where("timeframe = 'M5'").groupBy("symbol").agg(F.max(utc).alias("moved"))
    bars = timed_bars(spark, root, "M5").drop("timeframe").join(feeds, "symbol", "left").fillna(False, ["moved"])
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    clock = F.when(F.col("moved"), F.timestamp_diff("SECOND", epoch, utc_to_market("time", tz))).otherwise(F.col("time"))
    others = [c for c in bars.columns if c not in ("symbol", "time")]
    kept = bars.withColumn("_clock", clock).groupBy("symbol", "_clock").agg(*[F.max_by(c, "time").alias(c) for c in others])
    return kept.withColumnRenamed("_clock", "time")


def market_clock_rebuild(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write bars of all timeframes, rebuilt from M5 bars on the market clock, as a raw layer.

    Landed coarse bars of a feed in UTC lie on another grid, so they are not used.
    """
    out = out_dir or context.run_dir(spark, "market-clock")
    fine = context.reuse(on_market_clock(spark, root))
    feeds = fine.select("symbol", "moved").distinct()
    # Rebuilt bars come from one M5 bar a moment, so its time stands for the source order.
    rebuilt = roll_up(fine.withColumn("seq", F.col("time")), config.TIMEFRAMES).join(feeds, "symbol").select(*REBUILT)
    layers.write_series_layer(rebuilt, out, fmt="csv")
    return layers.read_series_layer(spark, out, rebuilt.schema, fmt="csv")


def exchange_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Every weekday of any symbol's history: how many symbols should trade and do, and when they stop.

    A day is a session if at least half of the symbols in their history trade.
    Histories are counted by their first and last days alone, not day by day.
    """
    minute = F.floor(epoch_seconds_of_day("time") / 60)
    last = on_market_clock(spark, root).groupBy("symbol", epoch_date("time").alias("date")).agg(F.max(minute).alias("minute"))
    last = context.reuse(last)
    histories = last.groupBy("symbol").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    starts = histories.select(F.col("first").alias("date"), F.lit(1).alias("change"))
    ends = histories.select(F.date_add("last", 1).alias("date"), F.lit(-1).alias("change"))
    days = starts.union(ends).groupBy("date").agg(F.sum("change").alias("change"))
    span = histories.agg(F.min("first").alias("a"), F.max("last").alias("b")).where("a is not null")
    weekdays = span.select(F.explode(F.sequence("a", "b")).alias("date"))
    # One row for each calendar day, so a single window holds them all.
    running = F.sum(F.coalesce("change", F.lit(0))).over(Window.orderBy("date"))
    expected = context.reuse(weekdays.join(days, "date", "left").select("date", running.alias("symbols_expected")))
    trading = last.groupBy("date").agg(F.count("*").alias("symbols_trading"), F.median("minute").alias("median_last_minute"))
    found = expected.where((F.weekday("date") < 5) & (F.col("symbols_expected") > 0)).join(trading, "date", "left")
    return found.fillna(0, ["symbols_trading"]).select(
        "date",
        "symbols_expected",
        "symbols_trading",
        (F.col("symbols_trading") * 2 >= F.col("symbols_expected")).alias("is_session"),
        "median_last_minute",
    )


# ---------------------------------------------------------------- the same results as DuckDB SQL

_CLOCKED = f"""
feeds AS (SELECT symbol, bool_or(recommended_time_interpretation = 'utc_to_market') AS moved
          FROM ({TIME_INTERPRETATION_SQL}) WHERE timeframe = 'M5' GROUP BY ALL),
shifted AS (
  SELECT b.*, coalesce(moved, false) AS moved,
         CASE WHEN moved THEN epoch(timezone('{config.MARKET_TZ}', to_timestamp(time)))::BIGINT ELSE time END AS clock
  FROM ({KEPT_BARS_SQL}) b LEFT JOIN feeds USING (symbol) WHERE timeframe = 'M5' AND time IS NOT NULL),
fine AS (SELECT * FROM shifted QUALIFY row_number() OVER (PARTITION BY symbol, clock ORDER BY time DESC) = 1)
"""

MARKET_CLOCK_REBUILD_SQL = f"""
WITH {_CLOCKED}
SELECT symbol, t.name AS timeframe, clock - clock % (60 * t.minutes) AS time, arg_min_null(open, clock) AS open, max(high) AS high,
       min(low) AS low, arg_max_null(close, clock) AS close, sum(tick_volume)::BIGINT AS tick_volume, max(spread) AS spread,
       sum(real_volume)::BIGINT AS real_volume, bool_or(moved) AS moved
FROM fine, (VALUES ('D1', 1440), ('H4', 240), ('H1', 60), ('M30', 30), ('M15', 15), ('M5', 5)) t(name, minutes)
GROUP BY symbol, t.name, clock - clock % (60 * t.minutes)
"""

EXCHANGE_CALENDAR_SQL = f"""
WITH {_CLOCKED},
days AS (SELECT symbol, make_timestamp(clock * 1000000)::DATE AS date, max(clock % 86400 // 60) AS minute FROM fine GROUP BY ALL),
histories AS (SELECT symbol, min(date) AS first, max(date) AS last FROM days GROUP BY ALL),
calendar AS (SELECT unnest(generate_series((SELECT min(date) FROM days), (SELECT max(date) FROM days), INTERVAL 1 DAY))::DATE AS date),
expected AS (SELECT date, count(*) AS n FROM calendar JOIN histories ON date BETWEEN first AND last WHERE isodow(date) < 6 GROUP BY ALL)
SELECT e.date, n AS symbols_expected, count(symbol) AS symbols_trading, count(symbol) * 2 >= n AS is_session, median(minute) AS median_last_minute
FROM expected e LEFT JOIN days d USING (date) GROUP BY e.date, n
"""
