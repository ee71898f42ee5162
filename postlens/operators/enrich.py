"""Per-post enrichment: keywords, lexicon sentiment, location, engagement, influence.

All of it is narrow (no shuffle): the word lists are part of the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import geo, scores, text
from ..functions.wordsets import WordSet
from ..sources.lexicon import Lexicon


def with_keywords(posts: DataFrame, stop: WordSet, out: str = "keywords") -> DataFrame:
    """Add the post's keywords: ASCII letter runs of the cleaned text minus stop words, in order."""
    candidates = text.keyword_candidates(F.col("text"))
    return posts.withColumn(out, F.filter(candidates, lambda w: ~stop.contains(w)))


def _count_in(tokens: Column, words: WordSet) -> Column:
    return F.size(F.filter(tokens, lambda w: (w != F.lit("")) & words.contains(w))).cast("int")


def with_lexicon_hits(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add pos_hits and neg_hits: sentiment tokens found in each opinion list, repeats counted."""
    tokens = text.sentiment_tokens(F.col("text"))
    return (posts.withColumn("_tokens", tokens)
            .withColumn("pos_hits", _count_in(F.col("_tokens"), lexicon.positive))
            .withColumn("neg_hits", _count_in(F.col("_tokens"), lexicon.negative))
            .drop("_tokens"))


def with_sentiment(posts: DataFrame, lexicon: Lexicon, positive_above: float = scores.POSITIVE_ABOVE,
                   negative_below: float = scores.NEGATIVE_BELOW) -> DataFrame:
    """Add pos_hits, neg_hits, score = tanh(pos - neg) and the sentiment label."""
    hit = with_lexicon_hits(posts, lexicon)
    return (hit.withColumn("score", scores.sentiment_score(F.col("pos_hits"), F.col("neg_hits")))
            .withColumn("sentiment", scores.sentiment_label(F.col("score"), positive_above, negative_below)))


def with_place_center(posts: DataFrame) -> DataFrame:
    """Add place_lat, place_lon: the plain vertex mean of the post's bounding ring."""
    center = geo.ring_center(F.col("ring"))
    return posts.withColumn("place_lat", center["lat"]).withColumn("place_lon", center["lon"])


def with_coordinates(posts: DataFrame) -> DataFrame:
    """Add geo_lat, geo_lon, geo_source: the exact point, else the place centre, else nulls.

    Both axes always come from the same source.
    """
    center = geo.ring_center(F.col("ring"))
    point = F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(),
                   F.struct(F.col("lat").alias("la"), F.col("lon").alias("lo"), F.lit("point").alias("src")))
    place = F.when(center["lat"].isNotNull() & center["lon"].isNotNull(),
                   F.struct(center["lat"].alias("la"), center["lon"].alias("lo"), F.lit("place").alias("src")))
    located = F.coalesce(point, place)
    return (posts.withColumn("_geo", located)
            .withColumn("geo_lat", F.col("_geo")["la"])
            .withColumn("geo_lon", F.col("_geo")["lo"])
            .withColumn("geo_source", F.col("_geo")["src"])
            .drop("_geo"))


def with_engagement(posts: DataFrame) -> DataFrame:
    return posts.withColumn("engagement", scores.engagement(F.col("retweets"), F.col("favorites")))


def with_influence(posts: DataFrame) -> DataFrame:
    """Add engagement (if missing) and influence = sqrt((1 + followers) * (1 + engagement))."""
    if "engagement" not in posts.columns:
        posts = with_engagement(posts)
    return posts.withColumn("influence", scores.influence(F.col("followers"), F.col("engagement")))


def enrich(posts: DataFrame, lexicon: Lexicon, stop: WordSet, *keep: str) -> DataFrame:
    """Every enrichment of a valid post, as one wide row per delivery, with the columns ``keep`` beside it."""
    out = with_coordinates(posts)
    out = with_keywords(out, stop)
    out = with_influence(out)
    out = with_sentiment(out, lexicon)
    return out.select(
        F.col("post_id").alias("id"), F.col("created_at").alias("time"), "author_id", "is_retweet",
        "country", F.col("geo_lat").alias("lat"), F.col("geo_lon").alias("lon"), "hashtags", "keywords",
        "engagement", "influence", "score", "sentiment", *keep)
