"""Word expressions shared by the operators that stay in Spark's own functions.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"


def unused_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not have yet, in any letter case."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` refers to it.

    Inside an array function, an expression of the row is evaluated again for every element; a
    lambda's argument is not.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def word_array(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def word_count(text: Column) -> Column:
    """Number of words (0 for a null text), without keeping the words."""
    return F.size(word_array(text)).cast("bigint")


def window_hashes(words: Column, width: int) -> Column:
    """64-bit hashes of all runs of ``width`` words, repeats included.

    Fewer words than ``width`` give one hash of them all; no words give none.
    """
    def joined(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(w) - (width - 1), F.lit(1)))
        return F.when(F.size(w) > 0, F.transform(
            starts, lambda i: F.xxhash64(F.array_join(F.slice(w, i, width), " ")))
        ).otherwise(F.array().cast("array<bigint>"))

    return let(words, joined)
