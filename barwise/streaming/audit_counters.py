"""Running audit counters per series while candle lines stream in.

A stateful aggregation keyed by (series, time) counts lines and high-below-low
lines per bar time (null times form one key); its updated keys are upserted
into a per-time table, and the counters of the touched series are then
recomputed from that table into a counters table keyed by series.  State
holds one entry per bar time, and a restart from the checkpoint neither loses
nor double counts lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barwise.streaming import keyed_table

SERIES = ["symbol", "timeframe"]
COUNTER_COLUMNS = ["symbol", "timeframe", "rows", "valid_time_rows", "duplicate_time_rows", "high_low_anomalies"]


def per_time_counts(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*SERIES, "time").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("high") < F.col("low")).alias("high_low")
    )


def counters_from(per_time: DataFrame) -> DataFrame:
    """Series counters from per-time line counts: lines beyond the first of a time are repeats."""
    return per_time.groupBy(*SERIES).agg(
        F.sum("lines").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("time").isNotNull(), F.col("lines")).otherwise(0)).cast("bigint").alias("valid_time_rows"),
        F.sum(F.col("lines") - 1).cast("bigint").alias("duplicate_time_rows"),
        F.sum("high_low").cast("bigint").alias("high_low_anomalies"),
    )


def start_audit_counters(
    lines_stream: DataFrame, times_path: str, counters_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream maintaining the counters table under ``counters_path``."""
    updates = per_time_counts(lines_stream)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keyed_table.write_batch(batch, times_path, batch_id)
        touched = spark.read.parquet(f"{times_path}/batch={batch_id}").select(*SERIES).distinct()
        current = keyed_table.read_latest(spark, times_path, [*SERIES, "time"]).join(touched, SERIES, "left_semi")
        keyed_table.write_batch(counters_from(current), counters_path, batch_id)

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_counters(spark: SparkSession, counters_path: str) -> DataFrame:
    return keyed_table.read_latest(spark, counters_path, SERIES).select(*COUNTER_COLUMNS)
