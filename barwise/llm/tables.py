"""Tables that operators keep between their steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barwise.context import run_dir


def written(df: DataFrame) -> DataFrame:
    """Write a frame to the shared checkpoint folder as Parquet and read it back.

    Later steps, and tasks that are run again after an executor is lost, read
    the table.  Unlike a checkpoint, it carries no conditions of earlier steps
    along, which a loop would pile up for the optimizer.
    """
    spark = df.sparkSession
    path = run_dir(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
