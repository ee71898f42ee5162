"""Opinion word files and the stop list as tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.wordsets import WordSet, word_set


def lexicon_entries(opinion_lexicon: DataFrame, revision: int | None = None) -> DataFrame:
    """Word-file lines of one revision that are entries: no ';' comments, no blank lines.

    Columns list_name, line_no, word; the word is exactly as written.  Without a
    revision the latest one is taken, inside the plan (a join with the one-row
    maximum), so no job runs before the lexicon is used.
    """
    lines = opinion_lexicon
    if revision is None:
        latest = opinion_lexicon.agg(F.max("revision").alias("_latest"))
        lines = lines.join(latest, F.col("revision") == F.col("_latest")).drop("_latest")
    else:
        lines = lines.where(F.col("revision") == F.lit(revision))
    return (lines
            .where(~F.col("line").startswith(";") & ~F.col("line").rlike(r"^\s*$"))
            .select("list_name", "line_no", F.col("line").alias("word")))


def load_lexicon(opinion_lexicon: DataFrame, revision: int | None = None) -> DataFrame:
    """One row per distinct (word, polarity): +1 for the positive list, -1 for the negative one."""
    entries = lexicon_entries(opinion_lexicon, revision)
    polarity = F.when(F.col("list_name") == "positive", 1).when(F.col("list_name") == "negative", -1)
    return (entries.select("word", polarity.cast("int").alias("polarity"))
            .where(F.col("polarity").isNotNull()).distinct())


@dataclass(frozen=True)
class Lexicon:
    positive: WordSet
    negative: WordSet


def lexicon_sets(lexicon: DataFrame) -> Lexicon:
    """Word sets of both polarities of a (word, polarity) table, collected in one job."""
    rows = lexicon.select("word", "polarity").where(F.col("word").isNotNull()).distinct().collect()
    positive, negative = (WordSet(frozenset(r["word"] for r in rows if r["polarity"] == p)) for p in (1, -1))
    return Lexicon(positive, negative)


def stop_word_set(stop_words: DataFrame) -> WordSet:
    return word_set(stop_words, "word")
