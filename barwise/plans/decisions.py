"""What was known at each moment of decision, and what followed: context bars, session profiles, breakouts.

No value of a row depends on a bar that ends after the row's moment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise import config
from barwise.functions.clocks import epoch_date, epoch_seconds_of_day, hhmmss_to_seconds, in_window, market_clock
from barwise.operators.dedup import keep_last
from barwise.operators.gaps import bar_segment
from barwise.operators.manifest import accepted_files
from barwise.operators.sequence import time_segment, with_previous, with_row_frames, with_running_max
from barwise.plans.exports import ingest_reasons
from barwise.plans.preprocess import KEPT_BARS_SQL
from barwise.sources import tables

PRICES = ("open", "high", "low", "close")
DECISION_TIMEFRAME = "M15"
RANGE_BARS = 14  # bars of an average true range
VOLUME_DAYS = 20  # earlier bars at the same time of day that a volume is compared with

# Cost scenarios of one contract: fixed cost in currency, slippage for each side in price steps.
COSTS = {"net_optimistic": (1.0, 1), "net_base": (1.0, 2), "net_approval": (2.0, 4)}


def timed_bars(spark: SparkSession, root: str, *timeframes: str) -> DataFrame:
    """Bars of the processed layer that have a time, without their gap features."""
    ok = accepted_files(tables.candle_files(spark, root)).select("file_id")
    lines = tables.candle_rows(spark, root).where(F.col("timeframe").isin(*timeframes) & F.col("time").isNotNull())
    return keep_last(lines.join(ok, "file_id", "left_semi").select(*tables.RAW_LINE_COLUMNS)).drop("seq")


def _seconds(timeframe: str) -> int:
    return 60 * config.TIMEFRAME_MINUTES[timeframe]


def last_closed_bars(bars: DataFrame, fine: str, coarse: tuple[str, ...], at_end: bool = False) -> DataFrame:
    """Bars of timeframe ``fine`` with the latest bar of each ``coarse`` one that has closed when they start.

    With ``at_end``, the moment that counts is the end of the fine bar.

    All bars of a symbol become one sequence, coarse ones placed at their close
    and before a fine bar that counts from that moment.  The latest coarse bar is
    then a running maximum, taken in time segments, so no join pairs bars.
    """
    length = F.lit(_seconds(fine) if at_end else 0)
    for timeframe in coarse:
        length = F.when(F.col("timeframe") == timeframe, _seconds(timeframe)).otherwise(length)
    moment = F.col("time") + length
    is_fine = F.col("timeframe") == fine
    staged = bars.withColumn("_segment", time_segment(moment, F.lit(_seconds(fine) * config.SEGMENT_BARS)))
    staged = staged.withColumn("_moment", moment * 2 + is_fine.cast("int"))
    for timeframe in coarse:
        bar = F.when(F.col("timeframe") == timeframe, F.struct("time", *PRICES))
        staged = with_running_max(staged, ["symbol"], "_moment", "_segment", bar, timeframe)
    found = [F.col(t)[c].alias(f"{t.lower()}_{c}") for t in coarse for c in ("time", *PRICES)]
    return staged.where(is_fine).select("symbol", "time", "close", *found)


def higher_timeframe_context(spark: SparkSession, root: str) -> DataFrame:
    """Every M5 bar with the last H1 and D1 bars of its symbol that had closed when it started."""
    return last_closed_bars(timed_bars(spark, root, "M5", "H1", "D1"), "M5", ("H1", "D1"))


def _value_and_volume() -> tuple[Column, Column]:
    """Traded value and volume of a bar at its typical price; null if a part of either is missing."""
    value = (F.col("high") + F.col("low") + F.col("close")) / 3 * F.col("real_volume")
    return value, F.when(value.isNotNull(), F.col("real_volume"))


def _vwap(value: Column, volume: Column) -> Column:
    return F.when(volume > 0, value / volume)


def _in_opening(time: Column) -> Column:
    """Whether a bar starts in the first hour of the session."""
    start, end = (hhmmss_to_seconds(config.OFFICIAL_SESSION[0]), hhmmss_to_seconds(config.DECISION_WINDOW[0]))
    return epoch_seconds_of_day(time).between(start, end - 1)


def session_vwap_profile(spark: SparkSession, root: str) -> DataFrame:
    """Volume-weighted average price and opening range of every symbol and session."""
    value, volume = _value_and_volume()
    opening = _in_opening(F.col("time"))
    found = timed_bars(spark, root, "M5").groupBy("symbol", epoch_date("time").alias("session_date")).agg(
        F.count("*").alias("bars"),
        _vwap(F.sum(value), F.sum(volume)).alias("vwap"),
        F.max(F.when(opening, F.col("high"))).alias("opening_high"),
        F.min(F.when(opening, F.col("low"))).alias("opening_low"),
    )
    return found.withColumn("opening_range", F.col("opening_high") - F.col("opening_low"))


def _with_ranges(bars: DataFrame) -> DataFrame:
    """Decision bars with ``atr``, the mean true range of the latest bars, null until there are enough."""
    minutes = F.lit(config.TIMEFRAME_MINUTES[DECISION_TIMEFRAME])
    staged = bars.withColumn("_segment", bar_segment(F.col("time"), minutes))
    staged = with_previous(staged, ["symbol"], "time", "_segment", ["close"])
    reach = F.greatest("high", "prev_close") - F.least("low", "prev_close")
    staged = staged.withColumn("_range", reach).drop("_is_first", "prev_close")
    frames = {"_mean": F.avg("_range"), "_rows": F.count(F.lit(1))}
    framed = with_row_frames(staged, ["symbol"], "time", "_segment", RANGE_BARS - 1, frames)
    return framed.withColumn("atr", F.when(F.col("_rows") == RANGE_BARS, F.col("_mean"))).drop("_mean", "_rows", "_range", "_segment")


def _with_relative_volume(bars: DataFrame) -> DataFrame:
    """Decision bars with their volume relative to earlier ones at the same time of day (one row a day in a window)."""
    earlier = Window.partitionBy("symbol", epoch_seconds_of_day("time")).orderBy("time").rowsBetween(-VOLUME_DAYS, -1)
    return bars.withColumn("relative_volume", F.try_divide("real_volume", F.avg("real_volume").over(earlier)))


def snapshots_of(bars: DataFrame) -> DataFrame:
    """Snapshots at the end of each decision bar, from M5 and M15 bars; see ``decision_snapshots``."""
    is_fine = F.col("timeframe") == "M5"
    deciding = _with_relative_volume(_with_ranges(bars.where(F.col("timeframe") == DECISION_TIMEFRAME)))
    fine = bars.where(is_fine)
    both = deciding.unionByName(fine, allowMissingColumns=True).withColumn("date", epoch_date("time"))

    # A symbol's day is one short sequence of bars by their end, M5 bars first.
    end = F.col("time") + F.when(is_fine, _seconds("M5")).otherwise(_seconds(DECISION_TIMEFRAME))
    so_far = Window.partitionBy("symbol", "date").orderBy("_end", F.col("timeframe") == DECISION_TIMEFRAME)
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    value, volume = _value_and_volume()
    opening = is_fine & _in_opening(F.col("time"))
    staged = both.withColumn("_end", end).withColumns(
        {
            "session_vwap": _vwap(F.sum(F.when(is_fine, value)).over(so_far), F.sum(F.when(is_fine, volume)).over(so_far)),
            "high_so_far": F.max(F.when(is_fine, F.col("high"))).over(so_far),
            "low_so_far": F.min(F.when(is_fine, F.col("low"))).over(so_far),
            "opening_high": F.max(F.when(opening, F.col("high"))).over(so_far),
            "opening_low": F.min(F.when(opening, F.col("low"))).over(so_far),
        }
    )
    # The last M5 bar of each day, and from it the last one before each day: one row a day.
    last = F.max(F.when(is_fine, F.struct("time", "close")))
    days = both.groupBy("symbol", "date").agg(last.alias("last"))
    before = Window.partitionBy("symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("symbol", "date", F.max("last").over(before)["close"].alias("prev_session_close"))
    moments = staged.where((F.col("timeframe") == DECISION_TIMEFRAME) & in_window(epoch_seconds_of_day("_end"), *config.DECISION_WINDOW))
    return moments.join(days, ["symbol", "date"]).select(
        "symbol",
        "time",
        market_clock("_end").alias("decision_time"),
        "close",
        "session_vwap",
        "high_so_far",
        "low_so_far",
        "opening_high",
        "opening_low",
        "prev_session_close",
        "atr",
        "relative_volume",
    )


def decision_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The market as known at the end of every M15 bar of the decision window.

    From the M5 bars of the day that have ended: average price, range, opening
    range; besides, the last close of an earlier day, the average true range
    and the volume relative to earlier days.
    """
    return snapshots_of(timed_bars(spark, root, "M5", DECISION_TIMEFRAME))


def _deadlines() -> tuple[int, int]:
    """Seconds of the day from which no position is opened, and by which all are closed."""
    starts = {name: hhmmss_to_seconds(start) for name, _, start, _ in config.OPERATIONAL_WINDOWS}
    return starts["stop_new_entries"], starts["flat_deadline"]


def net_result(scenario: str) -> Column:
    """What one contract earns after the costs of a scenario, from its points, ``point_value`` and ``tick_size``."""
    fixed, steps = COSTS[scenario]
    return F.col("gross_points") * F.col("point_value") - fixed - 2 * steps * F.col("tick_size") * F.col("point_value")


def breakout_event_study(spark: SparkSession, root: str) -> DataFrame:
    """The first close beyond the opening range of every session, and the result of following it until the flat deadline."""
    direction = F.when(F.col("close") > F.col("opening_high"), 1).when(F.col("close") < F.col("opening_low"), -1)
    moments = decision_snapshots(spark, root).withColumn("direction", direction).where("direction is not null")
    level = F.when(F.col("direction") == 1, F.col("opening_high")).otherwise(F.col("opening_low"))
    first = F.min(F.struct("decision_time", "direction", level.alias("level"), (F.col("time") + _seconds(DECISION_TIMEFRAME)).alias("from")))
    events = moments.groupBy("symbol", epoch_date("time").alias("session_date")).agg(first.alias("event"))

    bars = timed_bars(spark, root, "M5").select("symbol", "time", "open", "close", epoch_date("time").alias("session_date"))
    no_entry, flat = _deadlines()
    entry = F.min(F.when(F.col("time") >= F.col("event.from"), F.struct("time", "open")))
    leave = F.max(F.when(epoch_seconds_of_day("time") < flat, F.struct("time", "close")))
    trades = (
        bars.join(events, ["symbol", "session_date"])
        .groupBy("symbol", "session_date", "event")
        .agg(entry.alias("entry"), leave.alias("leave"))
        .where(epoch_seconds_of_day("entry.time") < no_entry)
    )
    contracts = tables.instruments(spark, root).select("symbol", "point_value", "tick_size")
    gross = F.col("direction") * (F.col("exit_price") - F.col("entry_price"))
    beyond = F.col("direction") * (F.col("exit_price") - F.col("level")) > 0
    nets = [net_result(name).alias(name) for name in COSTS]
    return (
        trades.select(
            "symbol",
            "session_date",
            "event.decision_time",
            "event.direction",
            "event.level",
            F.col("entry.open").alias("entry_price"),
            F.col("leave.close").alias("exit_price"),
        )
        .withColumns({"gross_points": gross, "held": beyond})
        .join(contracts, "symbol", "left")
        .select("symbol", "session_date", "decision_time", "direction", "entry_price", "exit_price", "gross_points", "held", *nets)
    )


def triple_barrier_labels(spark: SparkSession, root: str) -> DataFrame:
    """What the price reaches first after each decision: the upper barrier, the lower one or the deadline."""
    return barrier_outcomes(spark, root).drop("known")


def barrier_outcomes(spark: SparkSession, root: str, width: float = 2.0) -> DataFrame:
    """What the price reaches first after each decision: a barrier ``width`` true ranges above or below, or the deadline.

    ``known`` holds the decision's snapshot.

    Only bars without a price or volume error count.  ``label`` is 1 for the
    upper barrier, -1 for the lower one, 0 for neither, and null if one bar
    reaches both and does not open beyond one.  The bars of a day travel as one
    array to its decisions, so no join multiplies bars.
    """
    no_entry, flat = _deadlines()
    bars = timed_bars(spark, root, "M5").where(F.size(ingest_reasons()) == 0)
    in_time = bars.where(epoch_seconds_of_day("time") < flat)
    day = F.array_sort(F.collect_list(F.struct("time", *PRICES))).alias("bars")
    days = in_time.groupBy("symbol", epoch_date("time").alias("date")).agg(day)

    start = F.col("time") + _seconds(DECISION_TIMEFRAME)
    moments = decision_snapshots(spark, root).where("atr > 0")
    moments = moments.select("symbol", "time", "decision_time", "atr", epoch_date("time").alias("date"), F.struct("*").alias("known"))
    ahead = moments.join(days, ["symbol", "date"]).withColumn("start", start)
    ahead = ahead.withColumn("bars", F.filter("bars", lambda bar: bar["time"] >= F.col("start"))).where(F.size("bars") > 0)
    # Conditions may be tested in any order, so taking a bar has to bear days without one.
    entry = F.try_element_at("bars", F.lit(1))
    ahead = ahead.select(
        "symbol",
        "time",
        "decision_time",
        "known",
        "bars",
        entry["time"].alias("entry_time"),
        entry["open"].alias("entry_price"),
        F.round(entry["open"] + width * F.col("atr"), 6).alias("upper"),
        F.round(entry["open"] - width * F.col("atr"), 6).alias("lower"),
    ).where(epoch_seconds_of_day("entry_time") < no_entry)

    def reached(bar: Column) -> Column:
        return (bar["high"] >= F.col("upper")) | (bar["low"] <= F.col("lower"))

    found = ahead.withColumn("hit", F.try_element_at(F.filter("bars", reached), F.lit(1))).withColumn("end", F.try_element_at("bars", F.lit(-1)))
    up, down = F.col("hit.high") >= F.col("upper"), F.col("hit.low") <= F.col("lower")
    opened_up, opened_down = F.col("hit.open") >= F.col("upper"), F.col("hit.open") <= F.col("lower")
    label = F.when(F.col("hit").isNull(), 0).when(up & (~down | opened_up), 1).when(down & (~up | opened_down), -1)
    price = (
        F.when(F.col("label") == 0, F.col("end.close"))
        .when(F.col("label") == 1, F.greatest("upper", "hit.open"))
        .when(F.col("label") == -1, F.least("lower", "hit.open"))
    )
    return found.withColumn("label", label).select(
        "symbol",
        "time",
        "decision_time",
        "entry_time",
        "entry_price",
        "upper",
        "lower",
        "label",
        F.coalesce("hit.time", "end.time").alias("exit_time"),
        price.alias("exit_price"),
        "known",
    )


# ---------------------------------------------------------------- the same results as DuckDB SQL

_BARS = f"bars AS (SELECT *, make_timestamp(time * 1000000) AS clock FROM ({KEPT_BARS_SQL}) WHERE time IS NOT NULL)"


def _closed_bar(timeframe: str, prefix: str) -> str:
    columns = ", ".join(f"{c} AS {prefix}_{c}" for c in ("time", *PRICES))
    return f"(SELECT symbol AS {prefix}, time + {_seconds(timeframe)} AS {prefix}_closed, {columns} FROM bars WHERE timeframe = '{timeframe}')"


HIGHER_TIMEFRAME_CONTEXT_SQL = f"""
WITH {_BARS}
SELECT symbol, time, close, h1_time, h1_open, h1_high, h1_low, h1_close, d1_time, d1_open, d1_high, d1_low, d1_close
FROM (SELECT symbol, time, close FROM bars WHERE timeframe = 'M5') m
ASOF LEFT JOIN {_closed_bar('H1', 'h1')} h ON m.symbol = h.h1 AND m.time >= h.h1_closed
ASOF LEFT JOIN {_closed_bar('D1', 'd1')} d ON m.symbol = d.d1 AND m.time >= d.d1_closed
"""

_VALUE = "(high + low + close) / 3 * real_volume"
_PROFILE = f"""
SELECT symbol, clock::DATE AS session_date, count(*) AS bars,
       CASE WHEN sum(real_volume) FILTER ({_VALUE} IS NOT NULL) > 0
            THEN sum({_VALUE}) / sum(real_volume) FILTER ({_VALUE} IS NOT NULL) END AS vwap,
       max(high) FILTER (clock::TIME >= '09:00:00' AND clock::TIME < '10:00:00') AS opening_high,
       min(low) FILTER (clock::TIME >= '09:00:00' AND clock::TIME < '10:00:00') AS opening_low
FROM bars WHERE timeframe = 'M5' GROUP BY ALL
"""

SESSION_VWAP_PROFILE_SQL = f"WITH {_BARS} SELECT *, opening_high - opening_low AS opening_range FROM ({_PROFILE})"

DECISION_SNAPSHOTS_SQL = f"""
WITH {_BARS},
profile AS ({_PROFILE}),
m15 AS (
  SELECT *, CASE WHEN count(*) OVER f = {RANGE_BARS} THEN avg(reach) OVER f END AS atr, real_volume / nullif(usual, 0) AS relative_volume
  FROM (SELECT *, greatest(high, lag(close) OVER s) - least(low, lag(close) OVER s) AS reach,
               avg(real_volume) OVER (PARTITION BY symbol, time % 86400 ORDER BY time ROWS BETWEEN {VOLUME_DAYS} PRECEDING AND 1 PRECEDING) AS usual
        FROM bars WHERE timeframe = 'M15' WINDOW s AS (PARTITION BY symbol ORDER BY time))
  WINDOW f AS (PARTITION BY symbol ORDER BY time ROWS BETWEEN {RANGE_BARS - 1} PRECEDING AND CURRENT ROW)),
moments AS (
  SELECT *, clock + INTERVAL 15 MINUTE AS decision_time FROM m15
  WHERE (clock + INTERVAL 15 MINUTE)::TIME BETWEEN '10:00:00' AND '16:30:00'),
known AS (
  SELECT d.symbol, d.time, sum((b.high + b.low + b.close) / 3 * b.real_volume) AS value,
         sum(b.real_volume) FILTER (b.high + b.low + b.close IS NOT NULL) AS volume, max(b.high) AS high_so_far, min(b.low) AS low_so_far
  FROM moments d JOIN bars b ON b.timeframe = 'M5' AND b.symbol = d.symbol AND b.clock::DATE = d.clock::DATE AND b.time + 300 <= d.time + 900
  GROUP BY ALL),
days AS (SELECT symbol, clock::DATE AS day, arg_max_null(close, time) AS last_close FROM bars WHERE timeframe = 'M5' GROUP BY ALL)
SELECT d.symbol, d.time, decision_time, close, CASE WHEN volume > 0 THEN value / volume END AS session_vwap, high_so_far, low_so_far,
       opening_high, opening_low, last_close AS prev_session_close, atr, relative_volume
FROM moments d LEFT JOIN known k USING (symbol, time)
LEFT JOIN profile p ON p.symbol = d.symbol AND p.session_date = d.clock::DATE
ASOF LEFT JOIN days e ON e.symbol = d.symbol AND e.day < d.clock::DATE
"""

BREAKOUT_EVENT_STUDY_SQL = f"""
WITH {_BARS},
events AS (
  SELECT symbol, decision_time::DATE AS session_date, min(decision_time) AS decision_time,
         arg_min(CASE WHEN close > opening_high THEN 1 ELSE -1 END, decision_time) AS direction,
         arg_min(CASE WHEN close > opening_high THEN opening_high ELSE opening_low END, decision_time) AS level
  FROM ({DECISION_SNAPSHOTS_SQL}) WHERE close > opening_high OR close < opening_low GROUP BY ALL),
trades AS (
  SELECT e.symbol, e.session_date, e.decision_time, e.direction, e.level,
         arg_min_null(open, clock) FILTER (clock >= decision_time) AS entry_price,
         arg_max_null(close, clock) FILTER (clock::TIME < '17:00:00') AS exit_price
  FROM events e JOIN bars b ON b.timeframe = 'M5' AND b.symbol = e.symbol AND b.clock::DATE = e.session_date
  GROUP BY ALL HAVING min(clock) FILTER (clock >= decision_time)::TIME < '16:30:00')
SELECT t.symbol, session_date, decision_time, direction, entry_price, exit_price,
       direction * (exit_price - entry_price) AS gross_points, direction * (exit_price - level) > 0 AS held,
       direction * (exit_price - entry_price) * point_value - 1 - 2 * tick_size * point_value AS net_optimistic,
       direction * (exit_price - entry_price) * point_value - 1 - 4 * tick_size * point_value AS net_base,
       direction * (exit_price - entry_price) * point_value - 2 - 8 * tick_size * point_value AS net_approval
FROM trades t LEFT JOIN instruments i ON i.symbol = t.symbol
"""

TRIPLE_BARRIER_LABELS_SQL = f"""
WITH {_BARS},
sound AS (
  SELECT * FROM bars WHERE timeframe = 'M5' AND clock::TIME < '17:00:00' AND least(open, high, low, close) > 0
     AND open + high + low + close IS NOT NULL AND high >= greatest(open, close, low) AND low <= least(open, close) AND coalesce(spread, 0) >= 0),
moments AS (SELECT symbol, time, decision_time, atr FROM ({DECISION_SNAPSHOTS_SQL}) WHERE atr > 0),
entries AS (
  SELECT m.*, b.time AS entry_time, b.open AS entry_price, round(b.open + 2 * atr, 6) AS upper, round(b.open - 2 * atr, 6) AS lower
  FROM moments m JOIN sound b ON b.symbol = m.symbol AND b.clock::DATE = m.decision_time::DATE AND b.clock >= m.decision_time
  QUALIFY row_number() OVER (PARTITION BY m.symbol, m.time ORDER BY b.time) = 1 AND b.clock::TIME < '16:30:00'),
ends AS (
  SELECT e.*, b.time AS exit_time, b.open, b.high, b.low, b.close, high >= upper AS up, low <= lower AS down
  FROM entries e JOIN sound b ON b.symbol = e.symbol AND b.clock::DATE = e.decision_time::DATE AND b.time >= e.entry_time
  QUALIFY row_number() OVER (PARTITION BY e.symbol, e.time ORDER BY NOT (high >= upper OR low <= lower),
                             CASE WHEN high >= upper OR low <= lower THEN b.time ELSE -b.time END) = 1),
labels AS (
  SELECT *, CASE WHEN NOT up AND NOT down THEN 0 WHEN up AND (NOT down OR open >= upper) THEN 1
                 WHEN down AND (NOT up OR open <= lower) THEN -1 END AS label FROM ends)
SELECT symbol, time, decision_time, entry_time, entry_price, upper, lower, label, exit_time,
       CASE label WHEN 0 THEN close WHEN 1 THEN greatest(upper, open) WHEN -1 THEN least(lower, open) END AS exit_price
FROM labels
"""
