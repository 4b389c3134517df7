"""Divert ticks that arrive later than an allowed lateness into a quarantine table.

Late ticks are not dropped: each micro-batch writes its on-time ticks to the
onward table and its late ticks, with their delay, to the quarantine table,
both under per-batch folders so a replayed batch rewrites the same files.
Bar building reads the onward table as a stream of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from barwise.functions.clocks import market_clock_ms
from barwise.streaming import keyed_table
from barwise.streaming.tick_bars import dedup_ticks


def with_delay(ticks: DataFrame) -> DataFrame:
    """Add delay_seconds = arrival minus event time (1970-01-01 plus time_msc ms)."""
    delay = F.timestamp_diff("MICROSECOND", market_clock_ms(F.col("time_msc")), F.col("received_at")) / 1e6
    return ticks.withColumn("delay_seconds", delay.cast("double"))


def start_quarantine(
    ticks_stream: DataFrame,
    onward_path: str,
    quarantine_path: str,
    checkpoint: str,
    allowed_lateness_seconds: float = 3600.0,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream splitting distinct ticks into onward and quarantined tables."""
    staged = with_delay(dedup_ticks(ticks_stream))

    def route(batch: DataFrame, batch_id: int) -> None:
        late = F.col("delay_seconds") > allowed_lateness_seconds
        batch.persist()  # written to two tables, computed once
        try:
            keyed_table.write_batch(batch.where(~late).drop("delay_seconds"), onward_path, batch_id)
            keyed_table.write_batch(
                batch.where(late).select("tick_id", "symbol", "time_msc", "received_at", "delay_seconds"),
                quarantine_path,
                batch_id,
            )
        finally:
            batch.unpersist()

    writer = staged.writeStream.option("checkpointLocation", checkpoint).foreachBatch(route)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def on_time_ticks(spark: SparkSession, onward_path: str, schema: T.StructType) -> DataFrame:
    """The onward table as a stream of ticks for ``tick_bars.start_tick_bars``.

    A replayed batch writes its ticks again under new file names; bar building
    counts every tick id once, so that changes nothing.
    """
    batches = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    return spark.readStream.schema(batches).parquet(onward_path).drop("batch")


def quarantined(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The quarantine table; a tick appears once even if it was redelivered."""
    return keyed_table.read_latest(spark, quarantine_path, ["tick_id"]).select(
        "tick_id", "symbol", "time_msc", "received_at", "delay_seconds"
    )
