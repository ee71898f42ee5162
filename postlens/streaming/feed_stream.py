"""Structured Streaming jobs over the post topic.

Every job here is restartable from its checkpoint without loss or duplicates:

* sinks that append rows write each micro-batch into its own ``batch_id=N``
  folder with overwrite, so a batch replayed after a stop replaces its own
  earlier partial output instead of adding to it;
* running aggregates keep their state in Spark's state store and publish each
  trigger's changed keys under ``batch_id=N``; readers take the latest row per key.

The feed source is Kafka or a folder of landed feed files (see
``postlens.sources.feed.read_feed_stream``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import distinct_lower_terms
from ..functions.wordsets import WordSet
from ..operators import authors, enrich, facts, panels
from ..sources import feed, lexicon, store
from ..sources.lexicon import Lexicon

BATCH = "batch_id"


def _batch_path(root: str, table: str, batch_id: int) -> str:
    return f"{root}/{table}/{BATCH}={batch_id}"


def _start(stream_writer, checkpoint: str, available_now: bool, processing_time: str | None):
    writer = stream_writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


# ---------------------------------------------------------------- topic to fact tables


def write_fact_batch(batch: DataFrame, batch_id: int, output_root: str, lexicon_sets: Lexicon,
                     stop: WordSet, on_table_written: Callable[[int, str], None] | None = None) -> None:
    """Parse and enrich one micro-batch once and store its four fact tables and its rejected messages.

    The enriched rows are cached (memory, then disk) for the four writes; a lost
    block is recomputed from the batch, which the source can replay.
    """
    checked = feed.checked_posts(feed.spread_feed(batch))
    messages = enrich.enrich(checked, lexicon_sets, stop, *feed.REJECT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    enriched = messages.where(F.col("reason").isNull())
    try:
        for name, rows in facts.fact_tables(enriched).items():
            store.overwrite_table(rows.withColumn("post_date", F.to_date("time")),
                                  _batch_path(output_root, name, batch_id), ["post_date"])
            if on_table_written:
                on_table_written(batch_id, name)
        rejected = messages.where(F.col("reason").isNotNull()).select(*feed.REJECT_COLUMNS)
        store.overwrite_table(rejected, _batch_path(output_root, "rejected", batch_id))
    finally:
        messages.unpersist()


def feed_to_fact_tables(spark: SparkSession, source: str, topic: str | None, output_root: str,
                        checkpoint: str, opinion_lexicon: DataFrame, stop_words: DataFrame,
                        revision: int | None = None, available_now: bool = True,
                        processing_time: str | None = None, max_files_per_trigger: int | None = None,
                        kafka_options: dict | None = None,
                        on_table_written: Callable[[int, str], None] | None = None):
    """Start the ingest stream: topic in, four fact tables and a quarantine out.

    Returns the streaming query; with ``available_now`` it stops by itself once
    everything available has been stored.
    """
    lexicon_sets = lexicon.lexicon_sets(lexicon.load_lexicon(opinion_lexicon, revision))
    stop = lexicon.stop_word_set(stop_words)
    stream = feed.read_feed_stream(spark, source, topic, max_files_per_trigger, kafka_options)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_fact_batch(batch, batch_id, output_root, lexicon_sets, stop, on_table_written)

    return _start(stream.writeStream.foreachBatch(each_batch), checkpoint, available_now, processing_time)


def read_fact_table(spark: SparkSession, output_root: str, name: str) -> DataFrame:
    """A stored fact table without its storage columns."""
    table = spark.read.schema(facts.FACT_SCHEMAS[name]).parquet(f"{output_root}/{name}")
    return table.drop(BATCH, "post_date")


def stored_row_counts(spark: SparkSession, output_root: str) -> DataFrame:
    """table_name, row_count of the four stored fact tables."""
    counts = None
    for name in facts.FACT_TABLES:
        path = f"{output_root}/{name}"
        if store.exists(spark, path):
            part = read_fact_table(spark, output_root, name).agg(F.count(F.lit(1)).alias("row_count"))
        else:
            part = spark.range(1).select(F.lit(0).cast("bigint").alias("row_count"))
        part = part.select(F.lit(name).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return counts


# ---------------------------------------------------------------- lexicon fixed at first start


def captured_lexicon(spark: SparkSession, checkpoint: str, opinion_lexicon: DataFrame,
                     start_revision: int | None) -> DataFrame:
    """The lexicon saved beside the checkpoint at first start; read back on every restart."""
    path = f"{checkpoint}/captured_lexicon"
    if not store.exists(spark, f"{path}/_SUCCESS"):
        store.overwrite_table(lexicon.load_lexicon(opinion_lexicon, start_revision), path)
    return spark.read.parquet(path)


def stream_sentiment_fixed_lexicon(spark: SparkSession, source: str, topic: str | None, output: str,
                                   checkpoint: str, opinion_lexicon: DataFrame, start_revision: int | None = None,
                                   available_now: bool = True, processing_time: str | None = None,
                                   max_files_per_trigger: int | None = None, kafka_options: dict | None = None):
    """Label streamed posts with the lexicon captured at first start (id, time, score, sentiment)."""
    lexicon_sets = lexicon.lexicon_sets(captured_lexicon(spark, checkpoint, opinion_lexicon, start_revision))
    stream = feed.read_feed_stream(spark, source, topic, max_files_per_trigger, kafka_options)
    valid = feed.valid_posts(feed.parse_posts(stream))
    labelled = enrich.with_sentiment(valid, lexicon_sets).select(
        F.col("post_id").alias("id"), F.col("created_at").alias("time"), "score", "sentiment")
    writer = labelled.writeStream.format("parquet").option("path", output).outputMode("append")
    return _start(writer, f"{checkpoint}/query", available_now, processing_time)


# ---------------------------------------------------------------- running aggregates


def publish_updates(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                    processing_time: str | None = None):
    """Run a streaming aggregate in update mode; each trigger's changed rows go to ``root/batch_id=N``."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        store.overwrite_table(batch, f"{root}/{BATCH}={batch_id}")

    writer = stream.writeStream.outputMode("update").foreachBatch(each_batch)
    return _start(writer, checkpoint, available_now, processing_time)


def latest_rows(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """Current value of a published aggregate: per key, the row of the latest batch."""
    rows = spark.read.parquet(root)
    value_cols = [c for c in rows.columns if c not in keys and c != BATCH]
    latest = rows.groupBy(*keys).agg(F.max(F.struct(BATCH, *value_cols)).alias("_r"))
    return latest.select(*keys, *[F.col("_r")[c].alias(c) for c in value_cols])


def _valid_stream(spark, source, topic, max_files_per_trigger, kafka_options) -> DataFrame:
    return feed.valid_posts(feed.parse_posts(feed.read_feed_stream(spark, source, topic, max_files_per_trigger,
                                                                   kafka_options)))


def windowed_sentiment_stream(spark: SparkSession, source: str, topic: str | None, output: str, checkpoint: str,
                              opinion_lexicon: DataFrame, window: str = "10 minutes", available_now: bool = True,
                              processing_time: str | None = None, max_files_per_trigger: int | None = None,
                              kafka_options: dict | None = None):
    """Sentiment counts per tumbling window of post time; late posts count in their own window."""
    lexicon_sets = lexicon.lexicon_sets(lexicon.load_lexicon(opinion_lexicon))
    valid = _valid_stream(spark, source, topic, max_files_per_trigger, kafka_options)
    labelled = enrich.with_sentiment(valid, lexicon_sets)
    counts = labelled.groupBy(F.window("created_at", window).alias("w"), "sentiment").agg(
        F.count(F.lit(1)).alias("post_count"))
    shaped = counts.select(F.col("w")["start"].alias("window_start"), F.col("w")["end"].alias("window_end"),
                           "sentiment", "post_count")
    return publish_updates(shaped, output, checkpoint, available_now, processing_time)


def windowed_hashtag_stream(spark: SparkSession, source: str, topic: str | None, output: str, checkpoint: str,
                            window: str = "1 hour", available_now: bool = True, processing_time: str | None = None,
                            max_files_per_trigger: int | None = None, kafka_options: dict | None = None):
    """Posts per lower-cased hashtag and tumbling hour of post time; late posts count in their own hour."""
    valid = _valid_stream(spark, source, topic, max_files_per_trigger, kafka_options)
    tagged = valid.where(F.size("hashtags") > 0).select(
        "created_at", F.explode(distinct_lower_terms(F.col("hashtags"))).alias("term"))
    counts = tagged.groupBy(F.window("created_at", window).alias("w"), "term").agg(
        F.count(F.lit(1)).alias("post_count"))
    shaped = counts.select(F.col("w")["start"].alias("window_start"), "term", "post_count")
    return publish_updates(shaped, output, checkpoint, available_now, processing_time)


# ---------------------------------------------------------------- live dashboard panels


def _panel_slug(panel: panels.Panel) -> str:
    return "_".join(str(p) for p in panel.query_key).replace(" ", "")


def live_panels(spark: SparkSession, source: str, topic: str | None, output_root: str, checkpoint_root: str,
                panel_list: list[panels.Panel], opinion_lexicon: DataFrame, stop_words: DataFrame,
                available_now: bool = True, processing_time: str | None = None,
                max_files_per_trigger: int | None = None, kafka_options: dict | None = None):
    """One streaming query keeping every panel's answer current.

    The topic is parsed and enriched once; each post's long fact rows feed one
    running count per (panel question, bucket) in the state store (complete
    mode).  Each trigger replaces every question's answer folder with its
    current rows, trimmed to the top buckets for term panels.  Returns the query.
    """
    lexicon_sets = lexicon.lexicon_sets(lexicon.load_lexicon(opinion_lexicon))
    stop = lexicon.stop_word_set(stop_words)
    distinct, _ = panels.questions(panel_list)
    valid = _valid_stream(spark, source, topic, max_files_per_trigger, kafka_options)
    counted = panels.bucket_counts(distinct, facts.fact_rows(enrich.enrich(valid, lexicon_sets, stop)))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for key, panel in distinct.items():
                answer = panels.question_answer(batch, key, panel).select("bucket", "post_count", "lat", "lon")
                store.overwrite_table(answer.withColumn(BATCH, F.lit(batch_id)),
                                      f"{output_root}/{_panel_slug(panel)}")
        finally:
            batch.unpersist()

    writer = counted.writeStream.outputMode("complete").foreachBatch(each_batch)
    return [_start(writer, f"{checkpoint_root}/panels", available_now, processing_time)]


def read_live_panels(spark: SparkSession, output_root: str, panel_list: list[panels.Panel]) -> DataFrame:
    """Current answers of every panel: panel_id, bucket, post_count, lat, lon."""
    result = None
    for panel in panel_list:
        path = f"{output_root}/{_panel_slug(panel)}"
        answer = spark.read.parquet(path).select(F.lit(panel.panel_id).alias("panel_id"), "bucket", "post_count",
                                                 "lat", "lon")
        result = answer if result is None else result.unionByName(answer)
    return result


# ---------------------------------------------------------------- each post once


SEEN_COLUMNS = ["post_id", "created_at", "author_id", "part_no", "msg_offset", "broker_ts"]


def new_posts(valid: DataFrame, columns: list[str]) -> DataFrame:
    """Of a stream of valid deliveries, each post in the batch that first holds it, by its earliest delivery there.

    Seen ids live in the state store, so a batch costs as much as its own posts, however many came before.
    To be run in update mode: a post seen before comes up again with an earlier first batch, and is left out.
    """
    order = ["broker_ts", "part_no", "msg_offset"]
    rest = [c for c in columns if c not in order and c != "post_id"]
    # The time of a batch is kept with its offsets, so a batch that is run again passes on the same posts.
    stamped = valid.withColumn("batch_time", F.current_timestamp())
    first = stamped.groupBy("post_id").agg(F.min(F.struct(*order, *rest)).alias("d"), F.min("batch_time").alias("first_batch"),
                                           F.max("batch_time").alias("this_batch"))
    return first.where(F.col("first_batch") == F.col("this_batch")).select(
        *[F.col("post_id") if c == "post_id" else F.col("d")[c].alias(c) for c in columns])


def stream_dedupe_posts(spark: SparkSession, source: str, topic: str | None, output: str, checkpoint: str,
                        available_now: bool = True, processing_time: str | None = None,
                        max_files_per_trigger: int | None = None, kafka_options: dict | None = None):
    """Pass on each valid post the first time its post_id is seen, also across restarts."""
    valid = _valid_stream(spark, source, topic, max_files_per_trigger, kafka_options)
    return publish_updates(new_posts(valid, SEEN_COLUMNS), output, checkpoint, available_now, processing_time)


# ---------------------------------------------------------------- author sessions


def author_session_stream(spark: SparkSession, source: str, topic: str | None, output: str, checkpoint: str,
                          gap_seconds: int = 1800, available_now: bool = True, processing_time: str | None = None,
                          max_files_per_trigger: int | None = None, kafka_options: dict | None = None):
    """Keep every author's runs of posts at most ``gap_seconds`` apart, however late posts arrive.

    Each batch stores the sessions of the posts that are new in it.  ``read_author_sessions`` joins those that
    belong together, so a late post extends or merges sessions without any being rewritten.
    """
    valid = _valid_stream(spark, source, topic, max_files_per_trigger, kafka_options)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        store.overwrite_table(authors.author_sessions(batch, gap_seconds), f"{output}/{BATCH}={batch_id}")

    stream = new_posts(valid, ["post_id", "author_id", "created_at"])
    return _start(stream.writeStream.outputMode("update").foreachBatch(each_batch), checkpoint, available_now, processing_time)


def read_author_sessions(spark: SparkSession, output: str, gap_seconds: int = 1800) -> DataFrame:
    """All sessions so far: author_id, session_start, session_end, posts."""
    schema = "author_id bigint, session_start timestamp, session_end timestamp, posts bigint"
    return authors.merge_sessions(spark.read.schema(schema).parquet(output), gap_seconds)


def await_all(queries) -> None:
    for query in queries if isinstance(queries, (list, tuple)) else [queries]:
        query.awaitTermination()

