"""Tick-feed queries: deduplication, bar building, feed quality, lateness,
spreads, price spikes, clock inference, id order and aggressor volume.

Redelivered ticks are exact copies, so ``distinct()`` (a hash aggregate on all
columns, shuffled evenly by tick content) removes them; a hot symbol never
lands in one task because every later aggregation combines map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise import config, context
from barwise.functions.clocks import (
    epoch_date,
    epoch_seconds_of_day,
    hhmmss_to_seconds,
    market_clock_ms,
    seconds_of_day,
    utc_to_market,
)
from barwise.functions.stats import exact_p95, pct, round4
from barwise.operators.bars import BAR_COLUMNS, bars_from_trades
from barwise.operators.dedup import distinct_ticks, keep_last
from barwise.operators.sequence import with_previous
from barwise.operators import raw_metrics as rm
from barwise.sources import layers, tables

def is_trade():
    """A tick that carries a trade: a price and a volume."""
    return (F.col("last") > 0) & (F.col("volume") > 0)


def trades_of(ticks: DataFrame) -> DataFrame:
    return distinct_ticks(ticks.where(is_trade()))


def tick_dedup(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Ticks without redeliveries, written as a table and returned from it."""
    out = out_dir or context.run_dir(spark, "ticks-dedup")
    distinct_ticks(tables.ticks(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def tick_bars(spark: SparkSession, root: str, timeframes=config.TIMEFRAMES) -> DataFrame:
    """Bars at ``timeframes`` built from the trade ticks at ``root``."""
    ticks = tables.ticks(spark, root).select("tick_id", "symbol", "time", "time_msc", "bid", "ask", "last", "volume")
    return bars_from_trades(trades_of(ticks), tables.instruments(spark, root), timeframes)


def tick_bar_build(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Bars at the six timeframes from trade ticks, written as a raw layer by timeframe."""
    out = out_dir or context.run_dir(spark, "tick-bars")
    bars = tick_bars(spark, root)
    layers.write_series_layer(bars, out, fmt="parquet", partition_by=("timeframe",), order=("symbol", "time"))
    # The given schema also holds for a feed without trades, which leaves no file to take it from.
    return spark.read.schema(bars.schema).parquet(out).select(*BAR_COLUMNS)


def bar_tick_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Landed M5 bars against M5 bars built from ticks: shared, one-sided and equal-close times."""
    rows = tables.candle_rows(spark, root).where((F.col("timeframe") == "M5") & F.col("time").isNotNull())
    landed = keep_last(rows.select("seq", "symbol", "timeframe", "time", "close")).select(
        "symbol", "time", F.col("close").alias("_landed_close"), F.lit(True).alias("_landed")
    )
    built = tick_bars(spark, root, ("M5",)).select(
        "symbol", "time", F.col("close").alias("_built_close"), F.lit(True).alias("_built")
    )
    both_sides = landed.join(built, ["symbol", "time"], "full_outer")
    on_both = F.col("_landed").isNotNull() & F.col("_built").isNotNull()
    return both_sides.groupBy("symbol").agg(
        F.count_if(on_both).alias("both"),
        F.count_if(F.col("_built").isNull()).alias("landed_only"),
        F.count_if(F.col("_landed").isNull()).alias("ticks_only"),
        F.count_if(on_both & (F.col("_landed_close") == F.col("_built_close"))).alias("close_equal"),
    )


def tick_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Feed quality per symbol and market date over distinct ticks, with redelivery counts."""
    ticks = tables.ticks(spark, root)
    cols = [c for c in ticks.columns]
    per_tick = ticks.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    late = F.col("received_at") > market_clock_ms(F.col("time_msc")) + F.expr("INTERVAL 60 SECONDS")
    return per_tick.groupBy("symbol", epoch_date(F.col("time")).alias("date")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count_if(is_trade()).alias("trades"),
        F.count_if((F.col("last") == 0) & (F.col("volume") == 0)).alias("quote_only"),
        F.count_if(F.col("bid") > F.col("ask")).alias("crossed"),
        F.count_if(F.col("bid").isNull() | F.col("ask").isNull()).alias("null_quotes"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("redelivered"),
        F.count_if(late).alias("late"),
    )


def delay_seconds(received: str = "received_at", event_ms: str = "time_msc"):
    return F.timestamp_diff("MICROSECOND", market_clock_ms(F.col(event_ms)), F.col(received)) / 1e6


def late_tick_report(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ticks per symbol by arrival-delay band, with the largest delay of each band."""
    ticks = tables.ticks(spark, root).select("tick_id", "symbol", "time_msc", "received_at")
    d = distinct_ticks(ticks).withColumn("_delay", delay_seconds())
    band = (
        F.when(F.col("_delay") < 1, "under_1s")
        .when(F.col("_delay") < 60, "1s_1m")
        .when(F.col("_delay") < 3600, "1m_1h")
        .when(F.col("_delay") < 86400, "1h_1d")
        .otherwise("over_1d")
    )
    return d.groupBy("symbol", band.alias("band")).agg(
        F.count(F.lit(1)).alias("ticks"), F.max("_delay").cast("double").alias("max_delay_seconds")
    )


def tick_spread_profile(spark: SparkSession, root: str) -> DataFrame:
    """Quoted spread in instrument ticks per symbol and market hour; null for symbols without an instrument."""
    ticks = tables.ticks(spark, root).select("tick_id", "symbol", "time", "bid", "ask")
    d = distinct_ticks(ticks.where(F.col("bid").isNotNull() & F.col("ask").isNotNull()))
    sized = d.join(tables.instruments(spark, root).select("symbol", "tick_size"), "symbol", "left")
    spread = F.round((F.col("ask") - F.col("bid")) / F.col("tick_size")).cast("bigint")
    staged = sized.select("symbol", (epoch_seconds_of_day(F.col("time")) / 3600).cast("int").alias("hour"), spread.alias("s"))
    return staged.groupBy("symbol", "hour").agg(
        F.count(F.lit(1)).alias("ticks"),
        round4(F.avg("s")).alias("spread_mean"),
        exact_p95(F.col("s")).alias("spread_p95"),
        F.max("s").alias("spread_max"),
        F.count_if(F.col("s") < 0).alias("crossed"),
    )


def with_minute_median(trades: DataFrame) -> DataFrame:
    """Distinct trades with ``median``, the median price of their symbol and minute."""
    trades = trades.withColumn("minute", F.col("time") - F.pmod(F.col("time"), 60))
    medians = trades.groupBy("symbol", "minute").agg(F.median("last").alias("median"))
    return trades.join(medians, ["symbol", "minute"])


def is_spike(factor: float = 5.0):
    """Whether a trade's price is more than ``factor`` times away from ``median``."""
    return (F.col("last") > factor * F.col("median")) | (F.col("last") < F.col("median") / factor)


def price_spike_ticks(spark: SparkSession, root: str, factor: float = 5.0) -> DataFrame:
    """Trades priced more than ``factor`` times away from their symbol-minute median.

    Copies are removed first (shuffled by tick content, so a busy minute is
    spread over many tasks); the exact median per minute is a partial
    aggregation that buffers distinct prices only; trades then join their
    minute's median, which AQE broadcasts when small or sort-merges with
    skewed partitions split.
    """
    trades = trades_of(tables.ticks(spark, root).select("tick_id", "symbol", "time", "time_msc", "last", "volume"))
    spikes = with_minute_median(trades).where(is_spike(factor))
    return spikes.select("tick_id", "symbol", "time_msc", "last", "median", (F.col("last") / F.col("median")).alias("ratio"))


def tick_session_coverage(spark: SparkSession, root: str, tz: str = config.MARKET_TZ) -> DataFrame:
    """Share of trades inside the official session on both clocks, and the inferred clock."""
    start, end = (hhmmss_to_seconds(x) for x in config.OFFICIAL_SESSION)
    trades = trades_of(tables.ticks(spark, root).select("tick_id", "symbol", "time", "last", "volume"))
    raw_in = epoch_seconds_of_day(F.col("time")).between(start, end)
    utc_in = seconds_of_day(utc_to_market(F.col("time"), tz)).between(start, end)
    agg = trades.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"), F.count_if(raw_in).alias("_raw"), F.count_if(utc_in).alias("_utc")
    )
    staged = agg.select(
        "symbol", "trades", pct(F.col("_raw"), F.col("trades")).alias("raw_official_pct"),
        pct(F.col("_utc"), F.col("trades")).alias("utc_official_pct"),
    )
    return staged.withColumn(
        "interpretation",
        rm.interpretation(F.lit("intraday"), F.col("raw_official_pct"), F.col("utc_official_pct")),
    )


TICK_SEGMENT = 1 << 20  # ticks per id segment of the order scan


def tick_time_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Seconds agreeing with milliseconds, and tick ids increasing with event time, per symbol.

    Copies are removed by a map-side-combined distinct (safe however many
    copies a tick has); the id-order scan takes its segment tails from the raw
    ticks, whose copies are identical, so the distinct runs once.
    """
    raw = tables.ticks(spark, root).select("tick_id", "symbol", "time", "time_msc")
    raw = raw.withColumn("_seg", F.floor(F.col("tick_id") / TICK_SEGMENT))
    distinct = with_previous(distinct_ticks(raw), ["symbol"], "tick_id", "_seg", ["time_msc"], tail_source=raw)
    return distinct.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count_if(F.col("time") != F.floor(F.col("time_msc") / 1000)).alias("second_mismatch"),
        F.count_if(F.col("time_msc") < F.col("prev_time_msc")).alias("id_order_breaks"),
        F.min("time_msc").alias("first_time_msc"),
        F.max("time_msc").alias("last_time_msc"),
    )


def trade_side_volume(spark: SparkSession, root: str) -> DataFrame:
    """Buy, sell and unknown traded volume per symbol and market date from tick flags."""
    trades = trades_of(tables.ticks(spark, root).select("tick_id", "symbol", "time", "last", "volume", "flags"))
    buy = (F.col("flags").bitwiseAND(32)) != 0
    sell = ((F.col("flags").bitwiseAND(64)) != 0) & ~buy
    agg = trades.groupBy("symbol", epoch_date(F.col("time")).alias("date")).agg(
        F.coalesce(F.sum(F.when(buy, F.col("volume"))), F.lit(0)).alias("buy_volume"),
        F.coalesce(F.sum(F.when(sell, F.col("volume"))), F.lit(0)).alias("sell_volume"),
        F.coalesce(F.sum(F.when(~buy & ~sell, F.col("volume"))), F.lit(0)).alias("unknown_volume"),
    )
    return agg.withColumn("imbalance", F.col("buy_volume") - F.col("sell_volume"))


def approx_busiest_minutes(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The ``top`` busiest (symbol, minute) trade buckets.

    Counts are exact: copies are removed by tick content (an even shuffle),
    bucket counts combine map-side, and a top-k keeps ``top`` rows per task,
    so even a bucket holding a large share of all trades costs one counter.
    """
    trades = trades_of(tables.ticks(spark, root).select("tick_id", "symbol", "time", "last", "volume"))
    minute = F.col("time") - F.pmod(F.col("time"), 60)
    counts = trades.groupBy("symbol", minute.alias("minute")).agg(F.count(F.lit(1)).alias("approx_trades"))
    return counts.orderBy(F.col("approx_trades").desc(), "symbol", "minute").limit(top)


# ---------------------------------------------------------------- the same results as DuckDB SQL

_TRADES = "(SELECT DISTINCT * FROM ticks WHERE last > 0 AND volume > 0)"
_EVENT = "make_timestamp(time_msc * 1000)"
_DATE = "CAST(make_timestamp(time * 1000000) AS DATE)"
_SOD = "(((time % 86400) + 86400) % 86400)"
_UTC = "timezone('America/Sao_Paulo', to_timestamp(time))"

TICK_DEDUP_SQL = "SELECT DISTINCT * FROM ticks"

TICK_BAR_BUILD_SQL = f"""
WITH s AS (SELECT t.*, round((t.ask - t.bid) / i.tick_size)::bigint AS sp
           FROM {_TRADES} t LEFT JOIN instruments i USING (symbol)),
tf AS (SELECT * FROM (VALUES ('D1', 1440), ('H4', 240), ('H1', 60), ('M30', 30), ('M15', 15), ('M5', 5)) v(timeframe, m))
SELECT symbol, timeframe, time - time % (60 * m) AS time,
       arg_min(last, [time_msc, tick_id]) AS open, max(last) AS high, min(last) AS low,
       arg_max(last, [time_msc, tick_id]) AS close, count(*)::bigint AS tick_volume, max(sp) AS spread,
       sum(volume)::bigint AS real_volume, min(tick_id) AS seq
FROM s, tf GROUP BY symbol, timeframe, time - time % (60 * m)
"""

BAR_TICK_RECONCILIATION_SQL = f"""
WITH landed AS (SELECT symbol, time, arg_max_null(close, seq) AS c FROM candle_rows
                WHERE timeframe = 'M5' AND time IS NOT NULL GROUP BY ALL),
built AS (SELECT symbol, time, close AS c FROM ({TICK_BAR_BUILD_SQL}) WHERE timeframe = 'M5'),
j AS (SELECT coalesce(l.symbol, b.symbol) AS symbol, l.time IS NOT NULL AS on_l, b.time IS NOT NULL AS on_b, l.c AS lc, b.c AS bc
      FROM landed l FULL OUTER JOIN built b ON l.symbol = b.symbol AND l.time = b.time)
SELECT symbol, count_if(on_l AND on_b)::bigint AS both, count_if(on_l AND NOT on_b)::bigint AS landed_only,
       count_if(on_b AND NOT on_l)::bigint AS ticks_only, count_if(on_l AND on_b AND lc = bc)::bigint AS close_equal
FROM j GROUP BY symbol
"""

TICK_QUALITY_PROFILE_SQL = f"""
WITH c AS (SELECT *, count(*) AS copies FROM ticks GROUP BY ALL)
SELECT symbol, {_DATE} AS date, count(*)::bigint AS ticks, count_if(last > 0 AND volume > 0)::bigint AS trades,
       count_if(last = 0 AND volume = 0)::bigint AS quote_only, count_if(bid > ask)::bigint AS crossed,
       count_if(bid IS NULL OR ask IS NULL)::bigint AS null_quotes, (sum(copies) - count(*))::bigint AS redelivered,
       count_if(received_at > {_EVENT} + INTERVAL 60 SECOND)::bigint AS late
FROM c GROUP BY 1, 2
"""

LATE_TICK_REPORT_SQL = f"""
WITH d AS (SELECT symbol, (epoch_us(received_at) - time_msc * 1000) / 1e6 AS delay FROM (SELECT DISTINCT * FROM ticks))
SELECT symbol, CASE WHEN delay < 1 THEN 'under_1s' WHEN delay < 60 THEN '1s_1m' WHEN delay < 3600 THEN '1m_1h'
                    WHEN delay < 86400 THEN '1h_1d' ELSE 'over_1d' END AS band,
       count(*)::bigint AS ticks, max(delay)::double AS max_delay_seconds
FROM d GROUP BY 1, 2
"""

TICK_SPREAD_PROFILE_SQL = f"""
WITH d AS (SELECT t.symbol, (({_SOD.replace('time', 't.time')}) // 3600)::int AS hour, round((t.ask - t.bid) / i.tick_size)::bigint AS s
           FROM (SELECT DISTINCT * FROM ticks WHERE bid IS NOT NULL AND ask IS NOT NULL) t LEFT JOIN instruments i USING (symbol))
SELECT symbol, hour, count(*)::bigint AS ticks, round(avg(s), 4) AS spread_mean, quantile_cont(s, 0.95) AS spread_p95,
       max(s) AS spread_max, count_if(s < 0)::bigint AS crossed
FROM d GROUP BY 1, 2
"""

PRICE_SPIKE_TICKS_SQL = f"""
WITH t AS (SELECT *, time - time % 60 AS minute FROM {_TRADES}),
m AS (SELECT symbol, minute, median(last) AS median FROM t GROUP BY ALL)
SELECT tick_id, symbol, time_msc, last, median, last / median AS ratio
FROM t JOIN m USING (symbol, minute) WHERE last > 5 * median OR last < median / 5
"""

TICK_SESSION_COVERAGE_SQL = f"""
WITH a AS (SELECT symbol, count(*) AS trades,
                  coalesce(round(count_if({_SOD} BETWEEN 32400 AND 66300) / count(*) * 100, 4), 0.0) AS r,
                  coalesce(round(count_if(hour({_UTC}) * 3600 + minute({_UTC}) * 60 + second({_UTC}) BETWEEN 32400 AND 66300) / count(*) * 100, 4), 0.0) AS u
           FROM {_TRADES} GROUP BY symbol)
SELECT symbol, trades::bigint AS trades, r AS raw_official_pct, u AS utc_official_pct,
       CASE WHEN r >= 95 AND r - u >= 15 THEN 'raw_clock' WHEN u >= 95 AND u - r >= 15 THEN 'utc_to_market' ELSE 'review' END AS interpretation
FROM a
"""

TICK_TIME_CONSISTENCY_SQL = """
WITH d AS (SELECT *, lag(time_msc) OVER (PARTITION BY symbol ORDER BY tick_id) AS p FROM (SELECT DISTINCT * FROM ticks))
SELECT symbol, count(*)::bigint AS ticks, count_if(time <> floor(time_msc / 1000))::bigint AS second_mismatch,
       count_if(time_msc < p)::bigint AS id_order_breaks, min(time_msc) AS first_time_msc, max(time_msc) AS last_time_msc
FROM d GROUP BY symbol
"""

TRADE_SIDE_VOLUME_SQL = f"""
WITH t AS (SELECT *, (flags & 32) <> 0 AS buy, (flags & 64) <> 0 AND (flags & 32) = 0 AS sell FROM {_TRADES})
SELECT symbol, {_DATE} AS date, coalesce(sum(volume) FILTER (WHERE buy), 0)::bigint AS buy_volume,
       coalesce(sum(volume) FILTER (WHERE sell), 0)::bigint AS sell_volume,
       coalesce(sum(volume) FILTER (WHERE NOT buy AND NOT sell), 0)::bigint AS unknown_volume,
       (coalesce(sum(volume) FILTER (WHERE buy), 0) - coalesce(sum(volume) FILTER (WHERE sell), 0))::bigint AS imbalance
FROM t GROUP BY 1, 2
"""
