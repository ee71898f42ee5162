"""Countries of places and posts, whatever language or spelling a place comes with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import session
from . import graph
from .nearest import nearest_label
from .terms import top_k


def _spelled(country: Column) -> Column:
    """Whether a country says anything: neither null nor blank."""
    return F.coalesce(country.rlike(r"\S"), F.lit(False))


def _folded(name: Column) -> Column:
    return F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))


def canonical_spellings(counts: DataFrame) -> DataFrame:
    """(node, canonical_country) of every place id and spelling, from (place_id, country, post_count).

    Spellings of one place name one country, also through a chain of places and spellings.  The country goes by its
    spelling in most posts, ties by code point.  Place ids are nodes ``p:ID`` and spellings nodes ``c:NAME``.
    """
    spellings = counts.where(_spelled(F.col("country"))).select(
        F.concat(F.lit("p:"), "place_id").alias("a"), F.concat(F.lit("c:"), "country").alias("b"), "country", "post_count")
    nodes = spellings.select(F.col("b").alias("node")).union(spellings.where("a is not null").select("a"))
    groups = graph.connected_components(spellings.where("a is not null").select("a", "b"), nodes)
    totals = spellings.groupBy("b", "country").agg(F.sum("post_count").alias("posts"))
    names = (totals.join(groups, F.col("b") == F.col("node")).groupBy("component")
             .agg(F.min_by("country", F.struct(-F.col("posts"), F.col("country"))).alias("canonical_country")))
    return groups.join(names, "component").select("node", "canonical_country")


def country_names(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per place and country as written: place_id, country, canonical_country and post_count; and ``canonical_spellings``."""
    counts = (posts.where(F.col("place_id").isNotNull() | F.col("country").isNotNull())
              .groupBy("place_id", "country").agg(F.count(F.lit(1)).alias("post_count")))
    counts = session.stored(counts, "country_counts")
    names = canonical_spellings(counts)
    node = F.when(_spelled(F.col("country")), F.concat(F.lit("c:"), "country")).otherwise(F.concat(F.lit("p:"), "place_id"))
    return counts.withColumn("of", node).join(names, F.col("of") == F.col("node"), "left").select(
        "place_id", "country", "canonical_country", "post_count"), names


def top_canonical_countries(names: DataFrame, k: int = 10) -> DataFrame:
    """The country panel with each country counted once: (bucket, post_count) of the ``k`` largest."""
    counts = names.where(F.col("canonical_country").isNotNull()).groupBy(F.col("canonical_country").alias("bucket"))
    return top_k(counts.agg(F.sum("post_count").alias("post_count")), "bucket", k)


def post_countries(posts: DataFrame) -> DataFrame:
    """The most likely country of every post: post_id, country and the source that gave it.

    Sources in order: 'point', the country of the known place with the corner nearest to the post's exact point;
    'place', its place's country; 'profile', the country that its author's profile names.  Without any, both are null.
    """
    names = country_names(posts)[1]
    places = names.where(F.col("node").startswith("p:")).select(
        F.substring("node", 3, 1 << 30).alias("known_place"), F.col("canonical_country").alias("place_country"))
    profiles = (names.where(F.col("node").startswith("c:"))
                .groupBy(_folded(F.substring("node", 3, 1 << 30)).alias("profile"))
                .agg(F.min("canonical_country").alias("profile_country")))
    corners = (posts.where(F.col("place_id").isNotNull()).select("place_id", F.explode("ring").alias("corner")).distinct()
               .join(places, F.col("place_id") == F.col("known_place"))
               .select(F.get("corner", F.lit(0)).alias("lon"), F.get("corner", F.lit(1)).alias("lat"),
                       F.col("place_country").alias("label")))
    near = nearest_label(posts.select("lon", "lat"), corners).select(
        F.col("lon").alias("at_lon"), F.col("lat").alias("at_lat"), F.col("label").alias("point_country"))
    found = (posts.select("post_id", "lon", "lat", "place_id", _folded(F.col("profile_location")).alias("location"))
             .join(near, (F.col("lon") == F.col("at_lon")) & (F.col("lat") == F.col("at_lat")), "left")
             .join(places, F.col("place_id") == F.col("known_place"), "left")
             .join(profiles, F.col("location") == F.col("profile"), "left"))
    source = (F.when(F.col("point_country").isNotNull(), "point").when(F.col("place_country").isNotNull(), "place")
              .when(F.col("profile_country").isNotNull(), "profile"))
    return found.select("post_id", F.coalesce("point_country", "place_country", "profile_country").alias("country"),
                        source.alias("source"))
