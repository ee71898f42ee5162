"""Engagement, influence and sentiment scoring expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label thresholds of the original scoring: both are +0.3, so a score of 0 is
# Negative and Neutral never occurs.  Pass negative_below=-0.3 for three labels.
POSITIVE_ABOVE = 0.3
NEGATIVE_BELOW = 0.3


def engagement(retweets: Column, favorites: Column) -> Column:
    """Reposts plus likes in 64-bit integers, a missing counter read as 0."""
    return F.coalesce(retweets, F.lit(0)).cast("bigint") + F.coalesce(favorites, F.lit(0)).cast("bigint")


def influence(followers: Column, engagement_col: Column) -> Column:
    """sqrt((1 + followers) * (1 + engagement)) in double precision."""
    f = F.coalesce(followers, F.lit(0)).cast("double")
    e = F.coalesce(engagement_col, F.lit(0)).cast("double")
    return F.sqrt((F.lit(1.0) + f) * (F.lit(1.0) + e))


def sentiment_score(pos_hits: Column, neg_hits: Column) -> Column:
    return F.tanh((pos_hits - neg_hits).cast("double"))


def sentiment_label(score: Column, positive_above: float = POSITIVE_ABOVE,
                    negative_below: float = NEGATIVE_BELOW) -> Column:
    return (F.when(score > F.lit(positive_above), "Positive")
            .when(score < F.lit(negative_below), "Negative")
            .otherwise("Neutral"))
