"""Delivery checks on the topic: lateness, per-partition health, repeated posts, daily volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MICROS = 1_000_000


def late_posts(valid: DataFrame, threshold_seconds: int = 600) -> DataFrame:
    """Deliveries whose broker time is more than ``threshold_seconds`` after the post time."""
    lag_micros = F.unix_micros("broker_ts") - F.unix_micros("created_at")
    return (valid.where(lag_micros > F.lit(threshold_seconds * _MICROS))
            .select("part_no", "msg_offset", "post_id", "created_at", "broker_ts",
                    F.floor(lag_micros / F.lit(float(_MICROS))).cast("bigint").alias("lag_seconds")))


def partition_delivery_stats(posts: DataFrame) -> DataFrame:
    """Per topic partition: messages, distinct offsets, repeats, keyless and rejected rows, time range.

    ``posts`` is the parsed feed carrying ``msg_key``.
    """
    rejected = F.col("created_at").isNull() | F.col("text").isNull()
    stats = posts.groupBy("part_no").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("msg_offset").alias("distinct_offsets"),
        F.count(F.when(F.col("msg_key").isNull(), 1)).alias("null_key_rows"),
        F.count(F.when(rejected, 1)).alias("rejected_rows"),
        F.min("broker_ts").alias("first_broker_ts"),
        F.max("broker_ts").alias("last_broker_ts"))
    return stats.select("part_no", "messages", "distinct_offsets",
                        (F.col("messages") - F.col("distinct_offsets")).alias("repeated_rows"),
                        "null_key_rows", "rejected_rows", "first_broker_ts", "last_broker_ts")


def duplicate_post_ids(valid: DataFrame) -> DataFrame:
    """Posts delivered more than once; distinct_messages > 1 means the producer sent it again."""
    return (valid.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.countDistinct("part_no", "msg_offset").alias("distinct_messages"),
        F.min("broker_ts").alias("first_broker_ts"),
        F.max("broker_ts").alias("last_broker_ts"))
        .where(F.col("deliveries") > 1))


def posts_per_day(valid: DataFrame) -> DataFrame:
    """Deliveries, distinct posts and distinct reposts per UTC day of post time."""
    return valid.groupBy(F.to_date("created_at").alias("post_date")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.countDistinct("post_id").alias("distinct_posts"),
        F.countDistinct(F.when(F.col("is_retweet"), F.col("post_id"))).alias("retweets"))


def retweet_share(distinct: DataFrame) -> DataFrame:
    """Per UTC day of post time: distinct posts, reposts among them and their share."""
    daily = distinct.groupBy(F.to_date("created_at").alias("post_date")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("is_retweet"), 1)).alias("retweets"))
    return daily.withColumn("share", F.col("retweets") / F.col("posts"))
