"""Runs (gaps-and-islands) of consecutive bars within a series.

A run starts where a bar qualifies and the bar before it does not continue the
run; a running count of starts numbers the runs.  Both steps are segmented
scans, so a series is never sorted by one task as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.clocks import timeframe_minutes
from barwise.operators.gaps import bar_segment
from barwise.operators.sequence import with_previous, with_running_sum

KEY = ["symbol", "timeframe"]


def runs_of(bars: DataFrame, member: Column, carry: list[str], continues) -> DataFrame:
    """Runs of consecutive member bars: one row per run with start, end and length.

    ``continues(prev)`` receives a function giving the previous bar's column and
    returns a boolean column: whether a member bar continues the previous
    bar's run (the previous bar being a member is checked here).
    """
    minutes = F.coalesce(timeframe_minutes(F.col("timeframe")), F.lit(1))
    staged = bars.withColumn("_member", F.coalesce(member, F.lit(False))).withColumn(
        "_seg", bar_segment(F.col("time"), minutes)
    )
    scanned = with_previous(staged, KEY, "time", "_seg", ["_member", *carry])
    def prev(c: str) -> Column:
        return F.col(f"prev_{c}")

    starts = F.col("_member") & ~F.coalesce(prev("_member") & continues(prev), F.lit(False))
    numbered = with_running_sum(scanned, KEY, "time", "_seg", starts.cast("int"), "_run")
    members = numbered.where(F.col("_member"))
    return members.groupBy(*KEY, "_run").agg(
        F.min("time").alias("run_start"),
        F.max("time").alias("run_end"),
        F.count(F.lit(1)).alias("bars"),
        F.min_by(F.col("close"), F.col("time")).alias("first_close"),
    )
