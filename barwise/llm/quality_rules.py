"""Heuristic quality rules, applied as a short-circuit cascade of column expressions.

A document is rejected by the first rule that it breaks, and the rules after
that one are not evaluated for it.  What each rule costs and how often it
rejects is measured on a sample; rules that reject most per cost come first.
The order changes the speed and the reported reason, never the verdict.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.context import reuse
from barwise.llm import text_stats as st

SYMBOLS = "#*$%&|<>"
SAMPLE_ROWS = 2000


def with_rule_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add word and line statistics of whole texts.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` with a word,
    ``n_dup_lines`` that equal an earlier one, and ``n_repeat_words``: words
    inside three-word windows that occur at least twice in the text.  Null and
    blank texts have 0 of each.  Columns of these names are replaced.  Windows
    are compared by 64-bit hashes within one text.
    """
    column = F.col(text)
    # Each step reads arrays that an earlier select made, so none is built twice.
    steps = docs.withColumns({"__words": st.words(column), "__lines": st.filled_lines(column)})
    steps = steps.withColumns(
        {
            "n_words": F.size("__words").cast("long"),
            "word_chars": st.word_characters(column),
            "n_symbols": st.count_of(column, SYMBOLS),
            "n_lines": F.size("__lines").cast("long"),
            "n_dup_lines": st.repeats(F.col("__lines")),
            "__windows": st.window_hashes(F.col("__words")),
        }
    )
    repeated = F.size(F.array_distinct(F.transform("__windows", lambda w: w["h"]))) < F.size("__windows")
    steps = steps.withColumn("__windows", F.when(repeated, F.array_sort("__windows")))
    pairs = F.arrays_zip(
        F.col("__windows").alias("a"), F.slice("__windows", F.lit(2), F.size("__windows")).alias("b")
    )
    equal = F.filter(pairs, lambda p: p["a"]["h"] == p["b"]["h"])
    covered = F.flatten(
        F.transform(equal, lambda p: F.array(*[p[side]["i"] + k for side in ("a", "b") for k in range(3)]))
    )
    repeat_words = F.when(F.col("__windows").isNull(), 0).otherwise(F.size(F.array_distinct(covered)))
    return steps.withColumn("n_repeat_words", repeat_words.cast("long")).drop("__words", "__lines", "__windows")


def standard_rules(text: str = "text") -> dict[str, Column]:
    """Name and condition of breaking each rule, over the columns of ``with_rule_statistics``."""
    column = F.col(text)
    words = F.col("n_words")
    return {
        "symbols": F.col("n_symbols") > 0.2 * words,
        "word length": ~F.col("word_chars").between(2 * words, 15 * words),
        "repeated lines": F.col("n_dup_lines") > 0.5 * F.col("n_lines"),
        "upper case": st.upper_letters(column) > 0.5 * F.col("word_chars"),
        "letters": F.length(F.regexp_replace(column, r"[^\p{L}\p{M}]+", "")) < 0.5 * F.col("word_chars"),
        "bullets": F.size(F.filter(F.split(column, "\n"), lambda x: x.rlike(r"^\s*[-*•]"))) > 0.9 * F.col("n_lines"),
    }


def by_rejection_per_cost(docs: DataFrame, rules: dict[str, Column], rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules, those that reject most documents per second of work first.

    Measured on at most ``rows`` rows; only the order of evaluation depends on them.
    """
    sample = reuse(docs.limit(rows))

    def timed(counted: Column) -> tuple[float, int]:
        start = time.perf_counter()
        found = sample.agg(counted).first()[0]
        return time.perf_counter() - start, found

    timed(F.count("*"))
    base, _ = timed(F.count("*"))
    value = {}
    for name, broken in rules.items():
        seconds, rejected = timed(F.count_if(broken))
        value[name] = rejected / max(seconds - base, 1e-3)
    return sorted(rules, key=lambda name: -value[name])


def apply_rules(docs: DataFrame, rules: dict[str, Column] | None = None, text: str = "text") -> DataFrame:
    """Add ``broken_rule``: a rule that the document breaks, or null if it passes them all.

    ``docs`` needs the columns of ``with_rule_statistics``.  A rule whose
    condition is null, as on a text without words, does not reject.
    """
    rules = rules or standard_rules(text)
    cascade = F
    for name in by_rejection_per_cost(docs, rules):
        cascade = cascade.when(rules[name], F.lit(name))
    return docs.withColumn("broken_rule", cascade)
