"""What decisions are worth: the cost of entering, simple baselines, and the data set that models learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise import context
from barwise.functions.clocks import epoch_date, epoch_seconds_of_day
from barwise.functions.stats import exact_p95
from barwise.plans.decisions import (
    COSTS,
    DECISION_SNAPSHOTS_SQL,
    DECISION_TIMEFRAME,
    TRIPLE_BARRIER_LABELS_SQL,
    barrier_outcomes,
    last_closed_bars,
    net_result,
    timed_bars,
    triple_barrier_labels,
)
from barwise.plans.preprocess import KEPT_BARS_SQL
from barwise.plans.quality import QUALITY_VERDICT_SQL, quality_verdict
from barwise.sources import layers, reports, tables

QUOTE_SECONDS = 300  # how long after its time an entry waits for a quote
DATASET = [
    "symbol",
    "time",
    "decision_time",
    "minute_of_day",
    "vwap_distance",
    "prev_close_distance",
    "opening_range",
    "h1_distance",
    "range_position",
    "relative_volume",
    "label",
    "verdict",
]


def first_quotes(entries: DataFrame, ticks: DataFrame, seconds: int = QUOTE_SECONDS) -> DataFrame:
    """The first sound quote of each entry's symbol within ``seconds`` after ``entry_time``, if there is one.

    Entries meet ticks in blocks of time.  A window touches two blocks at most,
    so a busy symbol is spread over as many groups as its history has blocks.
    """
    first = F.floor(F.col("entry_time") / seconds)
    last = F.floor((F.col("entry_time") + seconds - 1) / seconds)
    waiting = entries.select("symbol", "entry_time", F.explode(F.sequence(first, last)).alias("block"))
    quotes = ticks.where("bid <= ask").select(
        "symbol", "time", F.floor(F.col("time") / seconds).alias("block"), F.struct("time_msc", "tick_id", "bid", "ask").alias("quote")
    )
    inside = (F.col("time") >= F.col("entry_time")) & (F.col("time") < F.col("entry_time") + seconds)
    return waiting.join(quotes, ["symbol", "block"]).where(inside).groupBy("symbol", "entry_time").agg(F.min("quote").alias("quote"))


def slippage_study(spark: SparkSession, root: str) -> DataFrame:
    """What entries cost beyond the open of their bar, by symbol and hour, measured on the quotes of that moment.

    Each entry counts as a purchase at the ask and as a sale at the bid.  The
    last columns give the share of fills within the slippage of each cost scenario.
    """
    contracts = tables.instruments(spark, root).select("symbol", "tick_size")
    entries = triple_barrier_labels(spark, root).select("symbol", "entry_time", "entry_price").distinct()
    entries = context.reuse(entries.join(contracts, "symbol"))
    quoted = entries.join(first_quotes(entries, tables.ticks(spark, root)), ["symbol", "entry_time"], "left")
    sides = F.array(F.col("quote.ask") - F.col("entry_price"), F.col("entry_price") - F.col("quote.bid"))
    fills = quoted.select(
        "symbol", (epoch_seconds_of_day("entry_time") / 3600).cast("int").alias("hour"), "tick_size", F.explode(sides).alias("points")
    ).withColumn("slippage", F.round(F.col("points") / F.col("tick_size")))
    within = [
        F.avg((F.col("slippage") <= steps).cast("int")).alias(name.replace("net", "within")) for name, (_, steps) in COSTS.items()
    ]
    return fills.groupBy("symbol", "hour").agg(
        (F.count("*") / 2).cast("long").alias("entries"),  # two fills for each entry
        (F.count("slippage") / 2).cast("long").alias("quoted"),
        F.avg("slippage").alias("slippage_mean"),
        exact_p95(F.col("slippage")).alias("slippage_p95"),
        *within,
    )


def one_at_a_time(signals: Column) -> Column:
    """The signals that are taken, in order, if each must enter after the one taken before it has ended."""

    def take(taken: Column, signal: Column) -> Column:
        free = signal["entry_time"] > F.try_element_at(taken, F.lit(-1))["exit_time"]
        return F.when(F.coalesce(free, F.lit(True)), F.concat(taken, F.array(signal))).otherwise(taken)

    return F.aggregate(signals, F.slice(signals, 1, 0), take)


def baseline_trades(outcomes: DataFrame, contracts: DataFrame) -> DataFrame:
    """Trades of one contract that each baseline takes, with their result after the costs that decide approval.

    A trade ends on the day of its signal, so the choice is made day by day,
    among the few signals of one symbol and day.
    """
    side = F.signum(F.round(F.col("known.close") - F.col("known.session_vwap"), 6)).cast("int")
    directions = {"long": F.lit(1), "short": F.lit(-1), "with_vwap": side}
    baselines = F.array(*[F.struct(F.lit(name).alias("baseline"), d.alias("direction")) for name, d in directions.items()])
    signals = outcomes.withColumn("way", F.explode(baselines)).where("way.direction != 0")
    losing = F.when(F.col("way.direction") == 1, F.col("lower")).otherwise(F.col("upper"))
    signal = F.struct(
        "time",
        "entry_time",
        "exit_time",
        "way.direction",
        "entry_price",
        F.when(F.col("label").isNull(), losing).otherwise(F.col("exit_price")).alias("exit_price"),
    )
    days = signals.groupBy("way.baseline", "symbol", epoch_date("time").alias("date")).agg(F.array_sort(F.collect_list(signal)).alias("signals"))
    taken = days.select("baseline", "symbol", F.inline(one_at_a_time(F.col("signals"))))
    gross = F.col("direction") * (F.col("exit_price") - F.col("entry_price"))
    taken = taken.withColumn("gross_points", gross).join(contracts.select("symbol", "point_value", "tick_size"), "symbol")
    return taken.withColumn("net", F.round(net_result("net_approval"), 6)).drop("point_value", "tick_size")


def baseline_backtest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Results of always buying, always selling and following the average price at every decision, by symbol.

    One position at a time.  Where one bar reaches both barriers, the trade
    ends at the one that loses.  Writes the table of trades taken.
    """
    out = out_dir or context.run_dir(spark, "baseline-trades")
    trades = baseline_trades(barrier_outcomes(spark, root), tables.instruments(spark, root))
    trades.write.mode("overwrite").parquet(out)
    trades = spark.read.schema(trades.schema).parquet(out)

    # A symbol has a few trades a day, so one window holds its whole history.
    so_far = Window.partitionBy("baseline", "symbol").orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = trades.withColumn("total", F.sum("net").over(so_far))
    running = running.withColumn("peak", F.greatest(F.lit(0.0), F.max("total").over(so_far)))
    return running.groupBy("baseline", "symbol").agg(
        F.count("*").alias("trades"),
        F.count_if(F.col("net") > 0).alias("profitable"),
        F.sum("gross_points").alias("gross_points"),
        F.sum("net").alias("net_total"),
        F.max(F.col("peak") - F.col("total")).alias("max_drawdown"),
    )


def features_of(outcomes: DataFrame, hours: DataFrame, verdicts: DataFrame) -> DataFrame:
    """One row for each labelled decision: features in units of the true range, the label and the symbol's verdict.

    ``hours`` gives the close of the last H1 bar that had ended at each decision.
    """
    known = outcomes.where("label is not null").select("label", "known.*")
    rows = known.join(hours, ["symbol", "time"], "left").join(verdicts.select("symbol", "verdict"), "symbol", "left")

    def ranges(points: Column) -> Column:
        return points / F.col("atr")

    minute = F.hour("decision_time") * 60 + F.minute("decision_time")
    day = F.col("high_so_far") - F.col("low_so_far")
    return rows.withColumns(
        {
            "minute_of_day": minute,
            "vwap_distance": ranges(F.col("close") - F.col("session_vwap")),
            "prev_close_distance": ranges(F.col("close") - F.col("prev_session_close")),
            "opening_range": ranges(F.col("opening_high") - F.col("opening_low")),
            "h1_distance": ranges(F.col("close") - F.col("h1_close")),
            "range_position": F.try_divide(F.col("close") - F.col("low_so_far"), day),
        }
    ).select(*DATASET)


def month_manifest(dataset: DataFrame) -> DataFrame:
    """Rows and a content digest for each month; the digest does not depend on the order of rows."""
    row = F.to_json(F.struct(*DATASET))  # names each value, so nulls cannot change places unnoticed
    sums = [F.sum(F.xxhash64(F.lit(seed), row).cast("decimal(20,0)")).cast("string") for seed in (1, 2)]
    return dataset.groupBy("month").agg(F.count("*").alias("rows"), F.sha2(F.concat_ws(":", *sums), 256).alias("digest"))


def research_dataset_build(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The frozen data set for models: every labelled decision with what was known at that moment.

    Bars that end after a decision change only its label and verdict.  Blocked
    symbols stay in, marked by their verdict.  Writes the rows by calendar month
    and a manifest whose digests stay the same while the input does.
    """
    out = out_dir or context.run_dir(spark, "research-dataset")
    hours = last_closed_bars(timed_bars(spark, root, DECISION_TIMEFRAME, "H1"), DECISION_TIMEFRAME, ("H1",), at_end=True)
    rows = features_of(barrier_outcomes(spark, root), hours.select("symbol", "time", "h1_close"), quality_verdict(spark, root))
    rows = rows.withColumn("month", F.date_format("decision_time", "yyyy-MM"))
    layers.write_series_layer(rows, f"{out}/decisions", partition_by=("month",), order=("symbol", "time"))
    written = spark.read.schema(rows.schema).parquet(f"{out}/decisions")
    reports.write_table(month_manifest(written), f"{out}/manifest")
    return written.select(*DATASET)


# ---------------------------------------------------------------- the same results as DuckDB SQL

SLIPPAGE_STUDY_SQL = f"""
WITH entries AS (SELECT DISTINCT symbol, entry_time, entry_price, tick_size FROM ({TRIPLE_BARRIER_LABELS_SQL}) JOIN instruments USING (symbol)),
quoted AS (
  SELECT e.*, bid, ask
  FROM entries e LEFT JOIN ticks q ON q.symbol = e.symbol AND bid <= ask AND q.time >= entry_time AND q.time < entry_time + 300
  QUALIFY row_number() OVER (PARTITION BY e.symbol, entry_time ORDER BY time_msc, tick_id) = 1),
fills AS (
  SELECT symbol, (entry_time % 86400 // 3600)::INT AS hour,
         unnest([round((ask - entry_price) / tick_size), round((entry_price - bid) / tick_size)]) AS slippage FROM quoted)
SELECT symbol, hour, count(*) // 2 AS entries, count(slippage) // 2 AS quoted, avg(slippage) AS slippage_mean,
       quantile_cont(slippage, 0.95) AS slippage_p95, avg((slippage <= 1)::INT) AS within_optimistic, avg((slippage <= 2)::INT) AS within_base,
       avg((slippage <= 4)::INT) AS within_approval
FROM fills GROUP BY ALL
"""

BASELINE_BACKTEST_SQL = f"""
WITH RECURSIVE outcomes AS MATERIALIZED (
  SELECT l.*, sign(round(close - session_vwap, 6)) AS side
  FROM ({TRIPLE_BARRIER_LABELS_SQL}) l JOIN ({DECISION_SNAPSHOTS_SQL}) s USING (symbol, time)),
signals AS MATERIALIZED (
  SELECT baseline, symbol, time, entry_time, exit_time, direction,
         direction * (CASE WHEN label IS NOT NULL THEN exit_price WHEN direction = 1 THEN lower ELSE upper END - entry_price) AS gross
  FROM (SELECT 'long' AS baseline, 1 AS direction, * FROM outcomes UNION ALL SELECT 'short', -1, * FROM outcomes
        UNION ALL SELECT 'with_vwap', side, * FROM outcomes WHERE side <> 0)),
taken AS (
  (SELECT * FROM signals QUALIFY row_number() OVER (PARTITION BY baseline, symbol ORDER BY time) = 1)
  UNION ALL
  (SELECT s.* FROM taken t JOIN signals s ON s.baseline = t.baseline AND s.symbol = t.symbol AND s.time > t.time AND s.entry_time > t.exit_time
   QUALIFY row_number() OVER (PARTITION BY s.baseline, s.symbol ORDER BY s.time) = 1)),
results AS (
  SELECT t.*, round(gross * point_value - 2 - 8 * tick_size * point_value, 6) AS net FROM taken t JOIN instruments i ON i.symbol = t.symbol),
totals AS (SELECT *, sum(net) OVER (PARTITION BY baseline, symbol ORDER BY time) AS total FROM results),
peaks AS (SELECT *, greatest(0, max(total) OVER (PARTITION BY baseline, symbol ORDER BY time)) AS peak FROM totals)
SELECT baseline, symbol, count(*) AS trades, count_if(net > 0)::BIGINT AS profitable, sum(gross) AS gross_points, sum(net) AS net_total,
       max(peak - total) AS max_drawdown
FROM peaks GROUP BY ALL
"""

RESEARCH_DATASET_BUILD_SQL = f"""
WITH hours AS (SELECT symbol, time + 3600 AS ended, close AS h1_close FROM ({KEPT_BARS_SQL}) WHERE timeframe = 'H1' AND time IS NOT NULL),
decisions AS (SELECT s.*, label FROM ({TRIPLE_BARRIER_LABELS_SQL}) l JOIN ({DECISION_SNAPSHOTS_SQL}) s USING (symbol, time) WHERE label IS NOT NULL)
SELECT d.symbol, d.time, decision_time, (hour(decision_time) * 60 + minute(decision_time))::INT AS minute_of_day,
       (close - session_vwap) / atr AS vwap_distance, (close - prev_session_close) / atr AS prev_close_distance,
       (opening_high - opening_low) / atr AS opening_range, (close - h1_close) / atr AS h1_distance,
       (close - low_so_far) / nullif(high_so_far - low_so_far, 0) AS range_position, relative_volume, label, verdict
FROM decisions d
ASOF LEFT JOIN hours h ON h.symbol = d.symbol AND d.time + 900 >= h.ended
LEFT JOIN ({QUALITY_VERDICT_SQL}) v ON v.symbol = d.symbol
"""
