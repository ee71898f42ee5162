"""The streaming jobs run over a folder of input tables until the landed feed is consumed.

Each call starts its stream with a fresh checkpoint under the session's
checkpoint root, lets it consume everything available, and returns what the
stream stored.  In production the same ``postlens.streaming`` functions run
with a Kafka source and a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import session, tables
from ..operators import panels
from ..streaming import feed_stream as fs
from .inputs import Inputs


def feed_to_fact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the four fact tables; rows stored per table."""
    inputs = Inputs(spark, data_dir)
    root = session.new_work_dir(spark, "ingest")
    query = fs.feed_to_fact_tables(spark, tables.table_path(data_dir, "tweet_feed"), None, f"{root}/facts",
                                   f"{root}/checkpoint", inputs.opinion_lexicon, inputs.table("stop_words"))
    fs.await_all(query)
    return fs.stored_row_counts(spark, f"{root}/facts")


def stream_sentiment_fixed_lexicon(spark: SparkSession, data_dir: str, start_revision: int = 1) -> DataFrame:
    """Streamed sentiment labels with the lexicon revision captured at first start."""
    inputs = Inputs(spark, data_dir)
    root = session.new_work_dir(spark, "fixed_lexicon")
    query = fs.stream_sentiment_fixed_lexicon(spark, tables.table_path(data_dir, "tweet_feed"), None,
                                              f"{root}/labels", f"{root}/checkpoint", inputs.opinion_lexicon,
                                              start_revision)
    fs.await_all(query)
    return spark.read.parquet(f"{root}/labels").select("id", "time", "score", "sentiment")


def live_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dashboard panel kept current by streaming queries; the answers after the whole feed."""
    inputs = Inputs(spark, data_dir)
    panel_list = panels.read_panels(inputs.table("panel_catalog"))
    root = session.new_work_dir(spark, "live_panels")
    queries = fs.live_panels(spark, tables.table_path(data_dir, "tweet_feed"), None, f"{root}/answers",
                             f"{root}/checkpoint", panel_list, inputs.opinion_lexicon, inputs.table("stop_words"))
    fs.await_all(queries)
    return fs.read_live_panels(spark, f"{root}/answers", panel_list)


def windowed_sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment counts per 10-minute window of post time, from a stream."""
    inputs = Inputs(spark, data_dir)
    root = session.new_work_dir(spark, "windowed_sentiment")
    query = fs.windowed_sentiment_stream(spark, tables.table_path(data_dir, "tweet_feed"), None, f"{root}/counts",
                                         f"{root}/checkpoint", inputs.opinion_lexicon)
    fs.await_all(query)
    latest = fs.latest_rows(spark, f"{root}/counts", ["window_start", "sentiment"])
    return latest.select("window_start", "window_end", "sentiment", "post_count")


def windowed_hashtag_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per hashtag and hour of post time, from a stream."""
    root = session.new_work_dir(spark, "windowed_hashtags")
    query = fs.windowed_hashtag_stream(spark, tables.table_path(data_dir, "tweet_feed"), None, f"{root}/counts",
                                       f"{root}/checkpoint")
    fs.await_all(query)
    return fs.latest_rows(spark, f"{root}/counts", ["window_start", "term"]).select(
        "window_start", "term", "post_count")


def stream_dedupe_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid post once, from a stream that redelivers and resends."""
    root = session.new_work_dir(spark, "dedupe")
    query = fs.stream_dedupe_posts(spark, tables.table_path(data_dir, "tweet_feed"), None, f"{root}/posts",
                                   f"{root}/checkpoint")
    fs.await_all(query)
    return spark.read.parquet(f"{root}/posts").select("post_id", "created_at", "author_id", "part_no",
                                                      "msg_offset", "broker_ts")


def author_session_bursts(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Each author's bursts: runs of posts at most ``gap_seconds`` apart, kept current by a stream."""
    root = session.new_work_dir(spark, "author_sessions")
    query = fs.author_session_stream(spark, tables.table_path(data_dir, "tweet_feed"), None, f"{root}/sessions",
                                     f"{root}/checkpoint", gap_seconds)
    fs.await_all(query)
    return fs.read_author_sessions(spark, f"{root}/sessions", gap_seconds)
