"""Clean, deduplicate and pack a table of documents for training, stage by stage.

Each stage is a (name, function) of ``STAGES``.  A function takes the session,
the documents that the stage before kept, and the folder of tables; ``run``
writes what it returns as Parquet and hands it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm import contamination, lines, near_copies, packing, rule_ensemble, tokenizing
from barwise.llm.jobs import read_table
from barwise.llm.tables import written

MIN_QUALITY = 0.7


def good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents whose estimated chance of being labelled good is at least ``MIN_QUALITY``."""
    scored = rule_ensemble.with_quality_score(docs, read_table(spark, tables, "labels"), name="__score")
    # A condition on a row number stays above the scores.  Otherwise the optimizer would move it into
    # them and compute the statistics of a text again for every rule.
    numbered = scored.withColumn("__row", F.monotonically_increasing_id())
    return numbered.where((F.col("__score") >= MIN_QUALITY) & (F.col("__row") >= 0)).select(*docs.columns)


def without_shared_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop lines that several documents hold from all but one of them."""
    return lines.drop_shared_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = near_copies.group_near_copies(docs)
    others = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = contamination.find_test_passages(docs, read_table(spark, tables, "benchmark"))
    hit = found.where(F.size("spans") > 0).select("doc_id").distinct()
    return docs.join(hit, "doc_id", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the documents' tokens into training windows."""
    path = tokenizing.tokenizer_path("word_bpe_49k.json")
    return packing.merge_unfilled(packing.pack_tokens(docs.select("doc_id", "text"), path, end_id=2))


STAGES = [
    ("quality", good_quality),
    ("shared lines", without_shared_lines),
    ("near copies", one_of_near_copies),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in the folder ``tables``."""
    docs = read_table(spark, tables, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, tables))
    return docs
