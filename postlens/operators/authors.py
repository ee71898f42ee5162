"""Author-level views: activity, reach, follower growth, reposted originals and campaigns.

Every per-author result is a grouped aggregate of algebraic pieces (counts,
minimum and maximum of ordering structs), so map-side partial aggregation
pre-sums the hot author before the shuffle.  Inputs are distinct posts, so a
post id occurs once and posts are counted with a plain count of ids rather
than a distinct count, which would add a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text
from .terms import top_k


def author_follower_growth(distinct: DataFrame) -> DataFrame:
    counted = distinct.where(F.col("author_id").isNotNull() & F.col("followers").isNotNull())
    point = F.struct("created_at", "post_id", "followers")
    agg = counted.groupBy("author_id").agg(F.min(point).alias("first"), F.max(point).alias("last"),
                                           F.max("followers").alias("peak_followers"))
    return agg.select(
        "author_id", F.col("first")["created_at"].alias("first_time"), F.col("last")["created_at"].alias("last_time"),
        F.col("first")["followers"].alias("first_followers"), F.col("last")["followers"].alias("last_followers"),
        (F.col("last")["followers"] - F.col("first")["followers"]).alias("change"), "peak_followers")


def top_authors_by_posts(distinct: DataFrame, k: int = 20) -> DataFrame:
    agg = (distinct.where(F.col("author_id").isNotNull()).groupBy("author_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("is_retweet"), 1)).alias("retweets"),
        F.max(F.struct("created_at", "post_id", "screen_name")).alias("latest")))
    ranked = agg.orderBy(F.desc("posts"), F.asc("author_id")).limit(k)
    return ranked.select("author_id", F.col("latest")["screen_name"].alias("screen_name"), "posts", "retweets")


def top_influencers(scored: DataFrame, k: int = 20) -> DataFrame:
    """``scored`` holds distinct posts with ``influence``."""
    agg = (scored.where(F.col("author_id").isNotNull()).groupBy("author_id")
           .agg(F.max("influence").alias("max_influence"), F.count(F.lit(1)).alias("posts")))
    return top_k(agg, "author_id", k, "max_influence")


def top_engaged_posts(scored: DataFrame, k: int = 20) -> DataFrame:
    """``scored`` holds distinct posts with ``engagement``."""
    chosen = scored.orderBy(F.desc("engagement"), F.asc("post_id")).limit(k)
    return chosen.select("post_id", "author_id", F.col("created_at").alias("time"), "engagement")


def top_retweeted_originals(distinct: DataFrame, k: int = 20) -> DataFrame:
    reposts = distinct.where(F.col("is_retweet") & F.col("retweeted_id").isNotNull())
    agg = reposts.groupBy(F.col("retweeted_id").alias("original_id")).agg(
        F.count("post_id").alias("retweets"),
        F.min(F.struct("post_id", "retweeted_author_id")).alias("first"))
    ranked = agg.orderBy(F.desc("retweets"), F.asc("original_id")).limit(k)
    return ranked.select("original_id", F.col("first")["retweeted_author_id"].alias("original_author_id"), "retweets")


def copy_paste_campaigns(distinct: DataFrame, min_authors: int = 3) -> DataFrame:
    """Identical normalised texts posted by at least ``min_authors`` different accounts."""
    originals = distinct.where(~F.col("is_retweet")).select(
        text.normalized_text(F.col("text")).alias("norm_text"), "author_id", "post_id", "created_at")
    agg = originals.where(F.col("norm_text") != "").groupBy("norm_text").agg(
        F.countDistinct("author_id").alias("authors"), F.count("post_id").alias("posts"),
        F.min("created_at").alias("first_time"), F.max("created_at").alias("last_time"))
    return agg.where(F.col("authors") >= min_authors)


def top_mentioned_accounts(distinct: DataFrame, k: int = 20) -> DataFrame:
    handles = distinct.select("post_id", F.explode(F.array_distinct(text.mention_handles(F.col("text")))).alias("handle"))
    counts = handles.groupBy("handle").agg(F.count("post_id").alias("posts"))
    return top_k(counts, "handle", k, "posts")


def _islands(rows: DataFrame, keys: list[str], start: str, end: str, gap_micros: int) -> DataFrame:
    """Number the runs of rows (ordered by ``start`` within ``keys``) whose start is at most
    ``gap_micros`` after the greatest ``end`` seen before it; adds ``_island``."""
    w = Window.partitionBy(*keys).orderBy(start, end)
    prev_end = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(prev_end.isNull() | (F.unix_micros(start) - F.unix_micros(prev_end) > F.lit(gap_micros)), 1)
    return (rows.withColumn("_new", new.otherwise(0))
            .withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .drop("_new"))


def author_sessions(distinct: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 3600) -> DataFrame:
    """Maximal runs of an author's posts, each at most ``gap_seconds`` after the previous.

    Runs are first found within (author, time bucket), so one very active author
    is spread over many tasks; the bucket-local runs, at most one per gap of
    time, are then joined across bucket edges per author.
    """
    gap = gap_seconds * 1_000_000
    timed = (distinct.where(F.col("author_id").isNotNull())
             .select("author_id", "created_at",
                     F.floor(F.unix_seconds("created_at") / F.lit(bucket_seconds)).alias("_bucket")))
    local = (_islands(timed.withColumn("_end", F.col("created_at")), ["author_id", "_bucket"], "created_at", "_end", gap)
             .groupBy("author_id", "_bucket", "_island")
             .agg(F.min("created_at").alias("s"), F.max("created_at").alias("e"), F.count(F.lit(1)).alias("n")))
    return merge_sessions(local.select("author_id", F.col("s").alias("session_start"), F.col("e").alias("session_end"),
                                       F.col("n").alias("posts")), gap_seconds)


def merge_sessions(sessions: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of different posts put together: those at most ``gap_seconds`` apart, or overlapping, become one."""
    merged = _islands(sessions, ["author_id"], "session_start", "session_end", gap_seconds * 1_000_000)
    return (merged.groupBy("author_id", "_island").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("posts").alias("posts"))
        .select("author_id", "session_start", "session_end", "posts"))
