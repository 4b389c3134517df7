"""Corpus jobs over a folder of tables: ``documents``, ``labels`` and ``benchmark``.

Each job takes (spark, root), applies one operator to the whole table and
returns one row per document (or piece), with digests in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm import (
    contamination,
    fill_in_middle,
    language,
    language_model,
    lines,
    long_repeats,
    near_copies,
    packing,
    quality_rules,
    rule_ensemble,
    shards,
    text_frames,
    tokenizing,
)
from barwise.llm.tables import written


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def token_counts(spark: SparkSession, root: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    path = tokenizing.tokenizer_path("byte_bpe_50k.json")
    return tokenizing.with_token_counts(docs, path).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def packed_windows(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document in windows of 4096 tokens, with a checksum of its ids."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    path = tokenizing.tokenizer_path("word_bpe_49k.json")
    pieces = packing.pack_tokens(docs, path, end_id=2).withColumn("ids_crc32", F.crc32("ids"))
    columns = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    return packing.merge_unfilled(pieces.select(*columns))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every document, those dropped because other documents hold them, and a digest of the rest."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return lines.drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in ten-word passages of benchmark items, and those items."""
    found = contamination.find_test_passages(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    )
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def rule_verdicts(spark: SparkSession, root: str, min_words: int = 50, max_repeat_pct: int = 50) -> DataFrame:
    """Text statistics of every document, and whether it passes the base limits and all quality rules."""
    docs = quality_rules.with_rule_statistics(read_table(spark, root, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words"))
    return quality_rules.apply_rules(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & F.col("broken_rule").isNull()).alias("kept"),
        "broken_rule",
    )


def held_out(doc_id: str = "doc_id", parts: int = 4) -> Column:
    """Whether a document is kept apart from what models learn from; a null id is not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == 2, F.lit(False))


def quality_scores(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Quality score of every document, learned from labels of documents that are not held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(~held_out())
    return rule_ensemble.with_quality_score(docs, labels).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the languages of documents that are not held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    predicted = language.with_language(docs.drop("lang"), docs.where(~held_out()))
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_copy_groups(spark: SparkSession, root: str, width: int = 4) -> DataFrame:
    """Group of near copies of every document, and whether it is the one of its group that stays."""
    groups = near_copies.group_near_copies(read_table(spark, root, "documents"), width=width)
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a language model of those that are not held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    apart = held_out(parts=7)
    columns = ("doc_id", apart.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
    return language_model.with_model_scores(docs, docs.where(~apart)).select(*columns)


def without_long_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document that lie in strings of 400 bytes found elsewhere, and a digest of the rest."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    columns = ("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
    return long_repeats.drop_long_repeats(docs).select(*columns)


def documents_to_fill(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged for filling in its middle, as digests of the new text and of the one restored from it."""
    store = written(fill_in_middle.store_documents(read_table(spark, root, "documents")))
    made = fill_in_middle.fill_in_middle(store)
    return made.select(
        "doc_id",
        F.col("n_lines").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        text_frames.frames_sha256(F.col("output")).alias("output_sha256"),
        text_frames.frames_sha256(fill_in_middle.restored_frames(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )


def document_shards(spark: SparkSession, root: str, count: int = 40) -> DataFrame:
    """The shard of every document and its slot there; shards are about equal in bytes.

    Documents are alike in a shard by length, language, source and id; equal
    texts stay together where sizes allow.
    """
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long")
    docs = read_table(spark, root, "documents").select(
        "doc_id", "lang", "source", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    )
    dimensions = [F.log2("size"), F.crc32("lang"), F.crc32("source"), F.col("doc_id")]
    return shards.with_shards(docs, F.col("size"), dimensions, F.col("text_crc32"), count).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
