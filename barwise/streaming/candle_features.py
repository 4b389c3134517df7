"""Gap features kept current while candle lines stream in.

Each micro-batch is merged into a processed layer partitioned by series and
time range: its bars and the ones after them get their features anew, and other
ranges stay as they are.  A revision or a late bar therefore also corrects the
bar after it, and a micro-batch that is replayed changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barwise.plans.incremental import stored_layer, upsert_lines
from barwise.sources import tables

FEATURE_COLUMNS = [
    "symbol", "timeframe", "time", "close", "minutes_since_prev", "has_time_gap", "is_session_start", "gap_points",
]


def start_candle_features(
    lines_stream: DataFrame, layer: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream that maintains the processed layer at ``layer``."""
    timed = lines_stream.where(F.col("time").isNotNull()).select(*tables.RAW_LINE_COLUMNS)

    def update(batch: DataFrame, batch_id: int) -> None:
        upsert_lines(batch.sparkSession, layer, batch)

    writer = timed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_features(spark: SparkSession, layer: str) -> DataFrame:
    """Features of every bar as merged so far."""
    return stored_layer(spark, layer).select(*FEATURE_COLUMNS)
