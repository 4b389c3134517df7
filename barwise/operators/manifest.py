"""File manifest: which series landed, with what header, and what it lacks.

Column names are matched exactly (case and surrounding spaces count), as the
raw CSV readers bind columns by header name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise import config


def header_fields(header: Column) -> Column:
    """The comma-separated fields of a header line, untrimmed."""
    return F.split(header, ",", -1)


def missing_required(header: Column, required: tuple[str, ...] = config.REQUIRED_COLUMNS) -> Column:
    """Required names absent from the header, in schema order."""
    fields = header_fields(header)
    return F.filter(F.array(*[F.lit(c) for c in required]), lambda name: ~F.array_contains(fields, name))


def has_field(header: Column, name: str) -> Column:
    return F.array_contains(header_fields(header), name)


def schema_violations(files: DataFrame, required: tuple[str, ...] = config.REQUIRED_COLUMNS) -> DataFrame:
    """One row per file lacking a required column: file_id, symbol, timeframe, missing."""
    return (
        files.select("file_id", "symbol", "timeframe", missing_required(F.col("header"), required).alias("missing"))
        .where(F.size("missing") > 0)
    )


def accepted_files(files: DataFrame, required: tuple[str, ...] = config.REQUIRED_COLUMNS) -> DataFrame:
    """Files whose header carries every required column."""
    return files.where(F.size(missing_required(F.col("header"), required)) == 0)


def expected_series(
    instruments: DataFrame, files: DataFrame, timeframes: tuple[str, ...] = config.TIMEFRAMES
) -> DataFrame:
    """Every instrument times every timeframe, plus any series that has a file."""
    tfs = F.array(*[F.lit(t) for t in timeframes])
    listed = instruments.select("symbol", F.explode(tfs).alias("timeframe"))
    return listed.unionByName(files.select("symbol", "timeframe")).distinct()


def file_manifest(instruments: DataFrame, files: DataFrame, rows: DataFrame) -> DataFrame:
    """Every expected series with its file facts, missing columns and line count."""
    line_counts = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("_lines"))
    facts = files.join(line_counts, "file_id", "left").select(
        "symbol",
        "timeframe",
        F.lit(True).alias("raw_exists"),
        F.col("path").alias("raw_file"),
        F.col("size_bytes").alias("file_size_bytes"),
        F.size(header_fields(F.col("header"))).alias("file_columns"),
        F.array_join(missing_required(F.col("header")), ";").alias("missing_columns"),
        F.coalesce(F.col("_lines"), F.lit(0)).alias("rows"),
    )
    out = expected_series(instruments, files).join(facts, ["symbol", "timeframe"], "left")
    return out.select(
        "symbol",
        "timeframe",
        F.coalesce(F.col("raw_exists"), F.lit(False)).alias("raw_exists"),
        "raw_file",
        F.col("file_size_bytes").cast("bigint").alias("file_size_bytes"),
        F.col("file_columns").cast("int").alias("file_columns"),
        "missing_columns",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )
