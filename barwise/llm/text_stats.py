"""Statistics of whole texts as Spark column expressions."""

from __future__ import annotations

from string import ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
_SPACES = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Stretches between ASCII white space; none for a null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SPACES))


def filled_lines(text: Column) -> Column:
    """Lines that hold a word."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    return F.filter(lines, lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")


def count_of(text: Column, characters: str) -> Column:
    """How many characters of a text are among the given ones; 0 for null."""
    rest = F.length(F.translate(text, characters, ""))
    return F.coalesce(F.length(text) - rest, F.lit(0)).cast("long")


def word_characters(text: Column) -> Column:
    """Characters outside ASCII white space."""
    return F.coalesce(F.length(F.translate(text, WHITE_SPACE, "")), F.lit(0)).cast("long")


def upper_letters(text: Column) -> Column:
    return count_of(text, ascii_uppercase)


def repeats(items: Column) -> Column:
    """How many items of an array equal an earlier one."""
    return (F.size(items) - F.size(F.array_distinct(items))).cast("long")


def window_hashes(items: Column) -> Column:
    """64-bit hashes of all three consecutive items, each with its position."""
    n = F.size(items)
    triples = F.arrays_zip(
        items.alias("a"), F.slice(items, F.lit(2), n).alias("b"), F.slice(items, F.lit(3), n).alias("c")
    )
    hashes = F.transform(triples, lambda t, i: F.struct(F.xxhash64(t["a"], t["b"], t["c"]).alias("h"), i.alias("i")))
    return F.slice(hashes, F.lit(1), F.greatest(n - 2, F.lit(0)))
