"""Audit report tables as headered UTF-8 CSV, one folder per table.

Arrays are written as ';'-joined text; reading back binds columns by header
name and casts them to the table's schema, turning that text back into arrays.
Null and empty strings stay distinct (an empty string is written as ``""``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TS = "yyyy-MM-dd HH:mm:ss"


def write_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df`` as headered CSV."""
    cols = [
        F.array_join(F.col(f.name), ";").alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f.name)
        for f in df.schema.fields
    ]
    (
        df.select(*cols)
        .write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("timestampNTZFormat", _TS)
        .csv(path)
    )


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by ``write_table``, binding columns by header name."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`") if f.name in raw.columns else F.lit(None).cast("string")
        if isinstance(f.dataType, T.ArrayType):
            c = F.when(c.isNull() | (c == ""), F.array().cast(f.dataType)).otherwise(F.split(c, ";"))
        elif isinstance(f.dataType, T.StringType):
            pass
        elif isinstance(f.dataType, T.BooleanType):
            c = F.lower(c).try_cast("boolean")
        else:
            c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return raw.select(*cols)
