"""Bounded-memory estimates: distinct authors, heavy-hitter hashtags, engagement percentiles.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and percentiles
Greenwald-Khanna (``percentile_approx``), both mergeable partial aggregates.
Heavy hitters use Misra-Gries summaries: each partition keeps at most
``capacity`` counters, and the per-partition summaries are summed in one small
aggregation.  Every count is then an underestimate by at most n / (capacity + 1).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .terms import top_k

DISTINCT_RSD = 0.01
PERCENTILE_ACCURACY = 10_000
HEAVY_HITTER_CAPACITY = 2_000
ENGAGEMENT_PROBABILITIES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_by(df: DataFrame, key, value: str, out: str) -> DataFrame:
    return df.where(F.col(value).isNotNull()).groupBy(key).agg(
        F.approx_count_distinct(value, DISTINCT_RSD).alias(out))


def misra_gries(terms: DataFrame, column: str = "term", capacity: int = HEAVY_HITTER_CAPACITY) -> DataFrame:
    """Per-partition Misra-Gries summaries of ``column``: rows (term, count), at most ``capacity`` per partition."""

    def summarize(batches):
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[column].dropna().value_counts()
            summary = summary.add(counts, fill_value=0)
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary - cut
                summary = summary[summary > 0]
        yield pd.DataFrame({"term": summary.index.astype(str), "count": summary.values.astype("int64")})

    return terms.select(column).mapInPandas(summarize, "term string, count long")


def heavy_hitters(terms: DataFrame, k: int, column: str = "term",
                  capacity: int = HEAVY_HITTER_CAPACITY) -> DataFrame:
    """Estimated top k of ``column`` with post_count, from merged Misra-Gries summaries."""
    merged = misra_gries(terms, column, capacity).groupBy("term").agg(F.sum("count").alias("post_count"))
    return top_k(merged, "term", k)


def quantiles(df: DataFrame, column: str, probabilities=ENGAGEMENT_PROBABILITIES) -> DataFrame:
    """One row per probability with an actual value of ``column`` at about that rank."""
    probs = [float(p) for p in probabilities]
    values = df.agg(F.percentile_approx(column, probs, PERCENTILE_ACCURACY).alias("v"))
    return values.select(F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("probability"),
                                               F.col("v").alias(column))))
