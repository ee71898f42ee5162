"""Word lists used for membership tests on token arrays.

A word list (opinion lexicon, stop list) is a hand-kept table that does not grow
with the feed, so it is put into the plan as a literal set: the test runs per row
without any shuffle, in batches and streams alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class WordSet:
    words: frozenset

    def contains(self, word: Column) -> Column:
        if not self.words:
            return F.lit(False)
        return word.isin(sorted(self.words))


def word_set(words: DataFrame, column: str = "word") -> WordSet:
    """The distinct words of a list."""
    distinct = words.select(F.col(column).alias("word")).where(F.col("word").isNotNull()).distinct()
    return WordSet(frozenset(r["word"] for r in distinct.collect()))
