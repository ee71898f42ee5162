"""Term-level views of the hashtag and keyword facts, and the term panels.

A term panel counts posts, not occurrences: each fact row contributes each of
its distinct lower-cased terms once.  Counting is a grouped count with map-side
partial aggregation, so a hot tag spread over many partitions is pre-summed
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import distinct_lower_terms


def row_terms(facts: DataFrame, field: str) -> DataFrame:
    """One row per fact row and distinct lower-cased term: id, time, term."""
    return facts.select("id", "time", F.explode(distinct_lower_terms(F.col(field))).alias("term"))


def post_terms(hashtags: DataFrame, keywords: DataFrame) -> DataFrame:
    """field, id, time, term for every stored hashtag and keyword row."""
    return (row_terms(hashtags, "hashtags").select(F.lit("hashtags").alias("field"), "id", "time", "term")
            .unionByName(row_terms(keywords, "keywords")
                         .select(F.lit("keywords").alias("field"), "id", "time", "term")))


def top_k(counts: DataFrame, key: str, k: int, count_col: str = "post_count") -> DataFrame:
    """The k rows with the highest count, ties by key ascending."""
    return counts.orderBy(F.desc(count_col), F.asc(key)).limit(k)


def term_counts(terms: DataFrame) -> DataFrame:
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("post_count"))


def top_terms(facts: DataFrame, field: str, k: int) -> DataFrame:
    return top_k(term_counts(row_terms(facts, field)), "term", k)


def daily_term_counts(facts: DataFrame, field: str) -> DataFrame:
    return (row_terms(facts, field)
            .groupBy(F.to_date("time").alias("post_date"), "term")
            .agg(F.count(F.lit(1)).alias("post_count")))


def trending_terms(daily: DataFrame, k: int = 10) -> DataFrame:
    """Per date, the k terms whose count grew most over the calendar day before (growth > 0)."""
    prev = daily.select(F.date_add("post_date", 1).alias("post_date"), "term",
                        F.col("post_count").alias("prev_count"))
    growth = (daily.join(prev, ["post_date", "term"], "left")
              .withColumn("prev_count", F.coalesce("prev_count", F.lit(0)).cast("bigint"))
              .withColumn("growth", F.col("post_count") - F.col("prev_count"))
              .where(F.col("growth") > 0))
    rank = F.row_number().over(Window.partitionBy("post_date").orderBy(F.desc("growth"), F.asc("term")))
    return (growth.withColumn("_rank", rank).where(F.col("_rank") <= k)
            .select("post_date", "term", "post_count", "prev_count", "growth"))


def term_pairs(facts: DataFrame, field: str = "hashtags") -> DataFrame:
    """Rows per unordered pair of different terms used in one fact row: term_a < term_b, post_count."""
    terms = F.array_sort(distinct_lower_terms(F.col(field)))
    with_terms = facts.select(terms.alias("t")).where(F.size("t") > 1)
    pairs = with_terms.select(F.explode(F.filter(
        F.flatten(F.transform("t", lambda a, i: F.transform(
            F.slice("t", i + 2, F.size("t")), lambda b: F.struct(a.alias("term_a"), b.alias("term_b"))))),
        lambda p: p["term_a"].isNotNull() & p["term_b"].isNotNull())).alias("p"))
    return (pairs.groupBy(F.col("p")["term_a"].alias("term_a"), F.col("p")["term_b"].alias("term_b"))
            .agg(F.count(F.lit(1)).alias("post_count")))


def case_variants(facts: DataFrame, field: str = "hashtags") -> DataFrame:
    """Terms written in more than one spelling: variants, variant_count, post_count."""
    spellings = (facts.select(F.explode(F.array_distinct(F.col(field))).alias("spelling"))
                 .where(F.col("spelling").isNotNull())
                 .groupBy(F.lower("spelling").alias("term"))
                 .agg(F.array_sort(F.collect_set("spelling")).alias("variants")))
    spellings = spellings.where(F.size("variants") > 1)
    posts = term_counts(row_terms(facts, field))
    return (spellings.join(posts, "term")
            .select("term", "variants", F.size("variants").cast("int").alias("variant_count"), "post_count"))
