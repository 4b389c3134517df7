"""Group spelling variants of a corpus's words.

Words one edit apart are found by walking a trie of all words, kept as a table
of edges.  A frontier of (word, position, node, edits) is joined with the edges
level by level; what arrives at the end of another word after one edit is near
it.  The edit lies in the second half of a word or, read backwards, in the
second half of the reversed one, so walks start in the middle, where few words
share a node.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.tables import written
from barwise.llm.words import slices_by_bytes

MIN_LETTERS = 6
MIN_COUNT = 5
# A form occurs at least so many times as often as its variant.
RATIO = 5
# The trie needs a join for every second letter of the longest word; longer ones are compared by their deletions.
TRIE_LETTERS = 40

_ODD = 0x9E3779B97F4A7C15  # base of a polynomial hash modulo 2**64


def count_words(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """(word, n): maximal runs of A-Z, a-z and U+00C0 to U+00FF in whole texts, with A-Z lower-cased."""
    run = re.compile(f"[a-zÀ-ÿ]{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices_by_bytes(batch.column(0)):
                found = Counter(run.findall("\n".join(pc.ascii_lower(texts.drop_null()).to_pylist())))
                yield pa.record_batch([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _node(path: Column | str, depth: Column) -> Column:
    return F.xxhash64(F.substring(path, F.lit(1), depth))


def _or_skipped(states: DataFrame) -> DataFrame:
    """All states, and those without an edit also with their next letter left out."""
    stay = F.struct("position", "edits")
    skip = F.struct((F.col("position") + 1).alias("position"), F.lit(1).alias("edits"))
    ways = F.when((F.col("edits") == 0) & (F.col("position") < F.col("length")), F.array(stay, skip)).otherwise(F.array(stay))
    return states.withColumn("way", F.explode(ways)).select("word", "path", "length", "node", "way.*")


def near_in_trie(words: DataFrame) -> DataFrame:
    """Pairs (word, near) one edit apart among distinct words.  A path is a word read in one direction, behind a mark."""
    both = F.array(F.concat(F.lit(">"), "word"), F.concat(F.lit("<"), F.reverse("word")))
    paths = written(words.select("word", F.explode(both).alias("path")).withColumn("length", F.length("path")))
    # No walk of a word that is one letter shorter starts before this depth.
    depths = F.sequence(F.floor(F.col("length") / 2).cast("int"), F.col("length") - 1)
    edges = written(
        paths.select("path", F.explode(depths).alias("depth"))
        .select(
            _node("path", F.col("depth")).alias("node"),
            F.substring("path", F.col("depth") + 1, F.lit(1)).alias("letter"),
            _node("path", F.col("depth") + 1).alias("child"),
        )
        .distinct()
    )
    ends = paths.select(_node("path", F.col("length")).alias("node"), F.col("word").alias("near"))
    middle = F.floor((F.col("length") + 1) / 2).cast("int")
    start = paths.select("word", "path", "length", _node("path", middle).alias("node"), middle.alias("position"), F.lit(0).alias("edits"))
    states = written(_or_skipped(start))
    arrived = ends.select(F.col("near").alias("word"), "node").limit(0)
    while not states.isEmpty():
        arrived = arrived.union(states.where("edits = 1 and position = length").select("word", "node"))
        own = F.substring("path", F.col("position") + 1, F.lit(1))
        edited = F.greatest("edits", (F.col("letter") != own).cast("int"))
        onward = F.struct((F.col("position") + 1).alias("position"), edited.alias("edits"))
        added = F.struct(F.col("position").alias("position"), F.lit(1).alias("edits"))
        steps = F.when(F.col("edits") == 1, F.array(onward)).otherwise(F.array(onward, added))
        moved = states.join(edges, "node").where((F.col("edits") == 0) | (F.col("letter") == own))
        moved = moved.select("word", "path", "length", F.col("child").alias("node"), F.explode(steps).alias("to"))
        states = written(_or_skipped(moved.select("word", "path", "length", "node", "to.*").where("position <= length")))
    return arrived.join(ends, "node").select("word", "near")


def _powers(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


def near_by_deletions(words: DataFrame) -> DataFrame:
    """Pairs (word, near) that agree once a letter is left out, for words of any length.

    A word has a hash for each letter left out, all from two running sums.
    Pairs are candidates: different texts may share a hash.
    """

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        back = np.uint64(pow(_ODD, -1, 1 << 64))
        for batch in batches:
            for word in batch.column(0):
                codes = np.frombuffer(word.as_py().encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * _powers(_ODD, len(codes)))])
                without = sums[:-1] + (sums[-1] - sums[1:]) * back
                hashes = np.concatenate([sums[-1:], without]).view(np.int64)
                # Place -1 is the whole word.
                places = pa.array(np.arange(-1, len(codes)), pa.int64())
                names = pa.DictionaryArray.from_arrays(np.zeros(len(hashes), np.int32), pa.array([word.as_py()])).cast(pa.string())
                yield pa.record_batch([names, places, pa.array(hashes)], ["word", "place", "hash"])

    hashed = written(words.select("word").mapInArrow(shorten, "word string, place long, hash long"))
    without, whole = hashed.where("place >= 0"), hashed.where("place < 0")
    shorter = without.select("word", "hash").distinct().join(whole.select(F.col("word").alias("near"), "hash"), "hash")
    replaced = without.join(without.withColumnRenamed("word", "near"), ["hash", "place"]).where("word < near")
    one_way = shorter.select("word", "near").union(replaced.select("word", "near"))
    return one_way.union(one_way.select("near", "word"))


def near_words(words: DataFrame, trie_letters: int = TRIE_LETTERS) -> DataFrame:
    """All pairs (word, near), in both directions, that differ by one code point put in, left out or replaced."""
    length = F.length("word")
    found = near_in_trie(words.where(length <= trie_letters))
    long = words.where(length >= trie_letters)
    if not long.isEmpty():
        found = found.union(near_by_deletions(long))
    return found.distinct().where(F.levenshtein("word", "near", 1) == 1)


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): where the forms lead, at twice the distance in each round."""
    roots = written(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.toDF("root", "next")
        joined = written(roots.join(onward, "root", "left").select("word", "root", "next"))
        if joined.where("next is not null").isEmpty():
            return roots
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))


def group_variants(
    docs: DataFrame,
    text: str = "text",
    min_letters: int = MIN_LETTERS,
    min_count: int = MIN_COUNT,
    ratio: int = RATIO,
) -> DataFrame:
    """The words of a corpus with the more common spelling that each is likely meant to be.

    Columns: ``word``; ``form``, its most frequent near word (the first in
    code-point order among equals) if that occurs at least ``ratio`` times as
    often, else null; ``root``, where following the forms ends; ``n`` and
    ``form_n``, their occurrences in all texts; ``n_near``.  Words have at least
    ``min_letters`` code points and ``min_count`` occurrences.  Repeated rows
    count again, null texts have no words.
    """
    words = written(count_words(docs, text, min_letters).where(F.col("n") >= min_count))
    near = near_words(words).join(words.toDF("near", "near_n"), "near")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("best")
    found = words.join(near.groupBy("word").agg(F.count("*").alias("n_near"), best), "word", "left")
    has_form = -F.col("best.order") >= ratio * F.col("n")
    found = written(
        found.select(
            "word",
            F.when(has_form, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(has_form, -F.col("best.order")).alias("form_n"),
        )
    )
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
