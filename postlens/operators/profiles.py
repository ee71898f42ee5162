"""One current profile row per posting author, merged batch by batch into stored tables.

Two tables live under the profile root:

* ``author_posts``: the distinct (author_id, post_id) pairs seen so far, so that
  the distinct post count stays exact whatever the batch split;
* ``profiles/v=N``: the profile table, one new version per merge.

A merge adds the batch's new pairs, combines the batch's per-author summary with
the current profiles (latest delivery wins, least and greatest post time) and
writes the next version.  Merging the same batch again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import store
from ..sources.search_store import _versions

PROFILE_COLUMNS = ["author_id", "screen_name", "followers", "first_seen", "last_seen", "posts"]
_LATEST = ["created_at", "broker_ts", "part_no", "msg_offset"]


def batch_summary(valid: DataFrame) -> DataFrame:
    """Per author in one batch: latest delivery (as a struct), first and last post time."""
    authored = valid.where(F.col("author_id").isNotNull())
    return authored.groupBy("author_id").agg(
        F.max(F.struct(*_LATEST, "screen_name", "followers")).alias("latest"),
        F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen"))


def merge_profiles(spark: SparkSession, valid: DataFrame, root: str) -> DataFrame:
    """Merge one batch of valid posts into the profile tables under ``root``; returns the profiles.

    Version N is committed once ``profiles/v=N`` is complete; the pairs of version
    N are written first and ignored until then, so a merge that stops half-way
    is simply redone.
    """
    pairs_root, profiles_root = f"{root}/author_posts", f"{root}/profiles"
    versions = _versions(spark, profiles_root)
    version = (versions[-1] + 1) if versions else 1
    batch_pairs = valid.where(F.col("author_id").isNotNull()).select("author_id", "post_id").distinct()
    if versions:
        known = spark.read.parquet(pairs_root).where(F.col("v") < version).select("author_id", "post_id")
        batch_pairs = batch_pairs.join(known, ["author_id", "post_id"], "left_anti")
    store.overwrite_table(batch_pairs, f"{pairs_root}/v={version}")
    new_pairs = spark.read.parquet(f"{pairs_root}/v={version}")
    added = new_pairs.groupBy("author_id").agg(F.count(F.lit(1)).alias("new_posts"))
    batch = (batch_summary(valid).join(added, "author_id", "left")
             .withColumn("new_posts", F.coalesce("new_posts", F.lit(0))))
    if versions:
        current = spark.read.parquet(f"{profiles_root}/v={versions[-1]}")
        merged = current.join(batch, "author_id", "full_outer").select(
            "author_id",
            F.greatest(F.col("current_latest"), F.col("latest")).alias("latest"),
            F.least(current["first_seen"], batch["first_seen"]).alias("first_seen"),
            F.greatest(current["last_seen"], batch["last_seen"]).alias("last_seen"),
            (F.coalesce(F.col("posts"), F.lit(0)) + F.coalesce(F.col("new_posts"), F.lit(0))).alias("posts"))
    else:
        merged = batch.select("author_id", "latest", "first_seen", "last_seen", F.col("new_posts").alias("posts"))
    store.overwrite_table(merged.withColumnRenamed("latest", "current_latest"), f"{profiles_root}/v={version}")
    return read_profiles(spark, root)


def read_profiles(spark: SparkSession, root: str) -> DataFrame:
    versions = _versions(spark, f"{root}/profiles")
    current = spark.read.parquet(f"{root}/profiles/v={versions[-1]}")
    return current.select("author_id", F.col("current_latest")["screen_name"].alias("screen_name"),
                          F.col("current_latest")["followers"].alias("followers"),
                          "first_seen", "last_seen", F.col("posts").cast("bigint").alias("posts"))
