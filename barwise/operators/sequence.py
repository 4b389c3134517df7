"""Order-dependent scans over long series without one task per series.

A series (for example one symbol and timeframe of candles, or one symbol of
ticks) can be far longer than one task should sort.  These helpers window each
series in *segments* (``segment`` column, e.g. the bar time divided by a fixed
span) and stitch the segments together with a small per-segment summary:

* ``with_previous`` gives every row the values of the row before it in the
  series, crossing segment boundaries;
* ``with_running_sum`` gives a cumulative sum over the series.

The big data is shuffled on ``keys + [segment]`` for the window.  The stitching
tables hold one row per segment and are joined back on the same keys: AQE
broadcasts them when their measured size allows; a larger one costs another
shuffle of the big side, since the null-safe join keys do not match the
window's partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LAST_SEGMENT = 2**62  # segment of rows whose order value is null: after all others
_MAX_LONG = 2**63 - 1


def time_segment(time: Column, span_seconds: Column) -> Column:
    """Segment number of an epoch value for spans of ``span_seconds``; null times go last."""
    return F.coalesce(F.floor(time / span_seconds), F.lit(LAST_SEGMENT)).cast("long")


def _order_key(order: str) -> Column:
    # Non-null sort key equal to the window order (ascending, nulls last).
    return F.coalesce(F.col(order), F.lit(_MAX_LONG))


def _join_links(df: DataFrame, links: DataFrame, on: list[str]) -> DataFrame:
    # Null-safe equality: no IsNotNull filters are inferred on either side, so
    # both branches keep identical plans and Spark reuses their exchange.
    renamed = links.select(*[F.col(c).alias(f"_k_{c}") for c in on], *[c for c in links.columns if c not in on])
    cond = [df[c].eqNullSafe(renamed[f"_k_{c}"]) for c in on]
    return df.join(renamed, on=cond, how="left").drop(*[f"_k_{c}" for c in on])


def _window(keys: Sequence[str], segment: str, order: str):
    return Window.partitionBy(*keys, segment).orderBy(F.col(order).asc_nulls_last())


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    segment: str,
    columns: Sequence[str],
    prefix: str = "prev_",
    first_flag: str = "_is_first",
    tail_source: DataFrame | None = None,
    tail_order: Column | None = None,
) -> DataFrame:
    """Add ``prefix + c`` = value of ``c`` on the previous row of the series.

    Rows are ordered by ``order`` (ascending, nulls last; it must be unique
    within a series).  ``first_flag`` is true on the first row
    of each series, where every previous value is null.

    ``tail_source`` may give the segment tails from another frame with the
    same last row per segment, for example the raw rows before removing exact
    copies; its per-segment aggregate combines map-side, so the stitching
    does not repeat an expensive step that produced ``df``.  ``tail_order``
    then says which source row is last (default: ``order``), for example the
    latest revision among repeated times.
    """
    keys = list(keys)
    w = _window(keys, segment, order)
    marker = "_prev_marker"
    lagged = df.withColumn(marker, F.lag(F.lit(True)).over(w))
    for c in columns:
        lagged = lagged.withColumn(f"_in_{c}", F.lag(F.col(c)).over(w))

    # Last row of each segment, one max_by per column (hash-aggregatable).
    key = tail_order if tail_order is not None else _order_key(order)
    tails = (tail_source if tail_source is not None else df).groupBy(*keys, segment).agg(
        F.lit(True).alias("_tail_present"), *[F.max_by(F.col(c), key).alias(f"_tail_{c}") for c in columns]
    )
    seg_w = Window.partitionBy(*keys).orderBy(segment)
    links = tails.select(
        *keys,
        segment,
        F.lag("_tail_present").over(seg_w).alias("_has_prev_segment"),
        *[F.lag(f"_tail_{c}").over(seg_w).alias(f"_link_{c}") for c in columns],
    )

    out = _join_links(lagged, links, keys + [segment])
    starts_segment = F.col(marker).isNull()
    for c in columns:
        out = out.withColumn(
            prefix + c, F.when(starts_segment, F.col(f"_link_{c}")).otherwise(F.col(f"_in_{c}"))
        )
    out = out.withColumn(first_flag, starts_segment & F.col("_has_prev_segment").isNull())
    return out.drop(marker, "_has_prev_segment", *[f"_in_{c}" for c in columns], *[f"_link_{c}" for c in columns])


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    segment: str,
    value: Column,
    out: str,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the series up to and including each row."""
    keys = list(keys)
    w = _window(keys, segment, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = df.withColumn("_v", value.cast("long"))
    local = staged.withColumn("_local", F.sum("_v").over(w))
    totals = staged.groupBy(*keys, segment).agg(F.sum("_v").alias("_total"))
    seg_w = Window.partitionBy(*keys).orderBy(segment).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, segment, F.coalesce(F.sum("_total").over(seg_w), F.lit(0)).alias("_offset"))
    result = _join_links(local, offsets, keys + [segment])
    return result.withColumn(out, F.col("_local") + F.col("_offset")).drop("_v", "_local", "_offset")


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    segment: str,
    value: Column,
    out: str,
) -> DataFrame:
    """Add ``out`` = largest non-null ``value`` over the series up to and including each row."""
    keys = list(keys)
    w = _window(keys, segment, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = df.withColumn("_v", value)
    local = staged.withColumn("_local", F.max("_v").over(w))
    totals = staged.groupBy(*keys, segment).agg(F.max("_v").alias("_total"))
    seg_w = Window.partitionBy(*keys).orderBy(segment).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, segment, F.max("_total").over(seg_w).alias("_offset"))
    result = _join_links(local, offsets, keys + [segment])
    return result.withColumn(out, F.greatest("_local", "_offset")).drop("_v", "_local", "_offset")


def with_row_frames(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    segment: str,
    rows_before: int,
    values: dict[str, Column],
    block_rows: int = 4096,
) -> DataFrame:
    """Add ``values``, window aggregates over frames that reach at most ``rows_before`` rows back.

    Give the aggregates without a window; each is taken over the row and
    the ``rows_before`` rows before it in its series.  Rows are numbered first,
    and then windowed in blocks of ``block_rows`` of them.  The last rows of a
    block are copied to the next one, so frames cross the borders of blocks
    however sparse a series is.
    """
    numbered = with_running_sum(df, keys, order, segment, F.lit(1), "_row")
    block = F.floor(F.col("_row") / block_rows)
    lends = F.floor((F.col("_row") + rows_before) / block_rows) > block
    blocks = F.when(lends, F.array(block, block + 1)).otherwise(F.array(block))
    copied = numbered.withColumn("_home", block).withColumn("_block", F.explode(blocks))
    frame = Window.partitionBy(*keys, "_block").orderBy("_row").rowsBetween(-rows_before, Window.currentRow)
    framed = copied.withColumns({name: value.over(frame) for name, value in values.items()})
    return framed.where("_block = _home").drop("_row", "_home", "_block")
