"""Keep the processed layer current as batches of candle lines land.

The layer is partitioned by series and time range.  A batch is merged into the
ranges that its bars fall in: they are read, the latest revision of each bar is
kept, features are computed anew, and only these ranges are written again.  The
range before lends its last bar; the range after is written again only if the
bar before its first one has changed.  So a batch costs what it touches, not the
length of the history.

Merging a batch twice gives the same layer.  A progress record written after
the layer names the last merged batch, so a finished batch is skipped, and one
that was interrupted before its record is simply done again.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise import context
from barwise.functions.clocks import timeframe_minutes
from barwise.operators.dedup import keep_last
from barwise.operators.gaps import add_gap_features, bar_segment
from barwise.operators.manifest import accepted_files
from barwise.plans.preprocess import PROCESSED_OUTPUT, with_clocks
from barwise.sources import layers, tables
from barwise.streaming import keyed_table

SERIES = ["timeframe", "symbol"]
RANGE = [*SERIES, "time_range"]
STORED_SCHEMA = T.StructType(
    [*layers.PROCESSED_SCHEMA.fields, T.StructField("seq", T.LongType()), T.StructField("time_range", T.LongType())]
)
MERGE_COLUMNS = [
    "symbol", "timeframe", "time", "datetime_market", "close", "minutes_since_prev", "has_time_gap",
    "is_session_start", "gap_points", "gap_direction",
]


def _ranged(bars: DataFrame) -> DataFrame:
    minutes = F.coalesce(timeframe_minutes("timeframe"), F.lit(1))
    return bars.withColumn("time_range", bar_segment(F.col("time"), minutes))


def _last_time() -> Column:
    """The last time of a group of bars; a null time is after all others."""
    return F.max(F.coalesce("time", F.lit(2**63 - 1)))


def _ranges_to_write(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Time ranges that a merge reads, with ``rewrite`` for those that it also writes."""
    changed = fresh.groupBy(*RANGE).agg(_last_time().alias("new_last"))
    last = stored.join(changed.select(*RANGE), RANGE, "left_semi").groupBy(*RANGE).agg(_last_time().alias("old_last"))
    end_changed = F.col("old_last").isNull() | (F.col("new_last") >= F.col("old_last"))
    changed = changed.join(last, RANGE, "left").select(*RANGE, F.lit(True).alias("changed"), end_changed.alias("end_changed"))
    # Only folder names are read of the other ranges of a touched series.
    known = stored.join(fresh.select(*SERIES).distinct(), SERIES, "left_semi").select(*RANGE).distinct()
    in_series = Window.partitionBy(*SERIES).orderBy("time_range")
    ranges = known.join(changed, RANGE, "full").select(
        *RANGE, (F.coalesce("changed", F.lit(False)) | F.coalesce(F.lag("end_changed").over(in_series), F.lit(False))).alias("rewrite")
    )
    lends = F.coalesce(F.lead("rewrite").over(in_series), F.lit(False))
    return ranges.withColumn("lends", lends).where("rewrite or lends").select(*RANGE, "rewrite")


def upsert_lines(spark: SparkSession, layer: str, lines: DataFrame) -> None:
    """Merge raw candle lines into the processed layer at ``layer``; the highest ``seq`` of a bar wins."""
    fresh = context.reuse(_ranged(keep_last(lines.select(*tables.RAW_LINE_COLUMNS))))
    if fresh.isEmpty():
        return
    bars = fresh.drop("time_range")
    if keyed_table.has_batches(spark, layer):
        stored = stored_layer(spark, layer)
        ranges = context.reuse(_ranges_to_write(stored, fresh))
        kept = stored.join(ranges.select(*RANGE), RANGE, "left_semi")
        bars = keep_last(bars.union(kept.select(*bars.columns)))
        featured = _ranged(with_clocks(add_gap_features(bars))).join(ranges.where("rewrite"), RANGE, "left_semi")
    else:
        featured = _ranged(with_clocks(add_gap_features(bars)))
    # Finished before the ranges that it was read from are replaced.
    merged = context.reuse(featured.select(*PROCESSED_OUTPUT, "seq", "time_range"))
    layers.write_partitions(merged.repartition(*RANGE), layer, partition_by=RANGE)


def stored_layer(spark: SparkSession, layer: str) -> DataFrame:
    return layers.read_series_layer(spark, layer, STORED_SCHEMA)


class IncrementalLayer:
    """A processed layer under ``root`` that merges batches of raw lines."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layer = f"{self.root}/layer"
        self.progress = f"{self.root}/progress"

    def last_batch(self) -> int:
        """Id of the last merged batch, -1 if none."""
        if not keyed_table.has_batches(self.spark, self.progress):
            return -1
        rows = self.spark.read.json(self.progress).agg(F.max("batch_id").alias("b")).collect()
        return -1 if rows[0]["b"] is None else int(rows[0]["b"])

    def merge(self, batch_id: int, lines: DataFrame, files: DataFrame) -> bool:
        """Merge one batch; returns False when the batch was merged before."""
        if batch_id <= self.last_batch():
            return False
        upsert_lines(self.spark, self.layer, lines.join(accepted_files(files).select("file_id"), "file_id", "left_semi"))
        record = json.dumps({"batch_id": batch_id})
        self.spark.createDataFrame([(record,)], "value string").write.mode("overwrite").text(
            f"{self.progress}/batch={batch_id}"
        )
        return True

    def current(self) -> DataFrame:
        """The layer as merged so far; without rows if no batch had any."""
        if not keyed_table.has_batches(self.spark, self.layer):
            return self.spark.createDataFrame([], STORED_SCHEMA).select(*MERGE_COLUMNS)
        return stored_layer(self.spark, self.layer).select(*MERGE_COLUMNS)
