"""Readers for the landed market-data tables.

A *tables root* is a folder holding ``instruments``, ``candle_files``,
``candle_rows`` and ``ticks`` as Parquet.  Readers select only the columns the
caller names, so Parquet scans prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def instruments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "instruments")


def candle_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "candle_files")


def candle_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "candle_rows")


def ticks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ticks")


RAW_VALUE_COLUMNS = ("time", "open", "high", "low", "close", "tick_volume", "spread", "real_volume")
RAW_LINE_COLUMNS = ("seq", "symbol", "timeframe") + RAW_VALUE_COLUMNS
