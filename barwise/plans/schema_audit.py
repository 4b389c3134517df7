"""Audit a written processed layer by the columns that its files really have."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise import config, context
from barwise.operators.manifest import header_fields
from barwise.plans.preprocess import process_lines
from barwise.sources import layers, tables
from barwise.sources.raw_csv import file_headers, text_lines

SERIES = ["symbol", "timeframe"]
# Folders of a layer whose files hold the columns symbol and timeframe themselves.
FOLDERS = {"of_timeframe": "timeframe", "of_symbol": "symbol"}


def write_with_own_columns(rows: DataFrame, files: DataFrame, path: str) -> None:
    """Write every landed series processed, as CSV, without the raw columns that none of its files has.

    No series is rejected.  Series that lack the same columns are written
    together; there are at most as many writes as sets of raw columns.
    """
    raw = F.array(*map(F.lit, config.REQUIRED_COLUMNS))
    named = F.flatten(F.collect_set(header_fields(F.col("header"))))
    lacking = files.groupBy(*SERIES).agg(F.array_except(raw, named).alias("lacking"))
    processed = context.reuse(process_lines(rows).join(lacking, SERIES))
    for (missing,) in processed.select("lacking").distinct().collect():
        same = processed.where(F.col("lacking") == F.array(*map(F.lit, missing)).cast("array<string>"))
        kept = [c for c in config.PROCESSED_COLUMNS if c not in missing]
        folders = [F.col(c).alias(folder) for folder, c in FOLDERS.items()]
        order = [c for c in ("time", "datetime_market") if c in kept][:1]
        layers.write_series_layer(same.select("symbol", *kept, *folders), path, "csv", tuple(FOLDERS), order)


def audit_columns(spark: SparkSession, path: str) -> DataFrame:
    """Rows and columns of every series of a CSV layer, taken from its files alone.

    A column exists if any file of the series names it; ``missing_processed_columns``
    lists the others in their usual order.
    """
    lines = text_lines(spark, path)
    counts = lines.groupBy("path").agg((F.count("*") - 1).alias("rows"))

    def folder(name: str):
        value = F.regexp_extract("path", f"/{name}=([^/]*)/", 1)
        return F.url_decode(F.replace(value, F.lit("+"), F.lit("%2B")))

    found = F.flatten(F.collect_set(header_fields(F.col("header"))))
    series = (
        counts.join(file_headers(lines), "path")
        .groupBy(*[folder(name).alias(c) for name, c in FOLDERS.items()])
        .agg(F.sum("rows").alias("processed_rows"), found.alias("found"))
    )
    missing = F.array_except(F.array(*map(F.lit, config.PROCESSED_COLUMNS)), F.col("found"))
    return series.select(
        *SERIES,
        "processed_rows",
        (len(config.PROCESSED_COLUMNS) - F.size(missing)).alias("processed_columns"),
        F.array_join(missing, ";").alias("missing_processed_columns"),
    )


def processed_schema_audit(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the processed layer with each series' own columns, and report those that its files lack."""
    out = out_dir or context.run_dir(spark, "own-columns")
    write_with_own_columns(tables.candle_rows(spark, root), tables.candle_files(spark, root), out)
    return audit_columns(spark, out)


# The same result as DuckDB SQL.
_RAW = "[" + ", ".join(f"'{c}'" for c in config.REQUIRED_COLUMNS) + "]"
_EXPECTED = "[" + ", ".join(f"'{c}'" for c in config.PROCESSED_COLUMNS) + "]"
PROCESSED_SCHEMA_AUDIT_SQL = f"""
WITH named AS (SELECT symbol, timeframe, flatten(list(string_split(header, ','))) AS fields FROM candle_files GROUP BY ALL),
bars AS (SELECT symbol, timeframe, count(*) AS n FROM (SELECT DISTINCT symbol, timeframe, time FROM candle_rows) GROUP BY ALL),
missing AS (
  SELECT symbol, timeframe, n, list_filter({_EXPECTED}, lambda c: list_contains({_RAW}, c) AND NOT list_contains(fields, c)) AS lacking
  FROM bars JOIN named USING (symbol, timeframe))
SELECT symbol, timeframe, n AS processed_rows, 20 - len(lacking) AS processed_columns,
       coalesce(array_to_string(lacking, ';'), '') AS missing_processed_columns
FROM missing
"""
