"""Streams equal batch results across several micro-batches, stops, failures and restarts."""

import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from postlens.operators import authors, enrich, panels
from postlens.plans import queries
from postlens.plans.inputs import Inputs
from postlens.sources import lexicon
from postlens.streaming import feed_stream as fs
from tests.helpers import data_dir, normalized_rows, spark_frame

PARTS = 3


def split_feed(folder: str, target: str, parts: int = PARTS) -> list[str]:
    """Write the feed as ``parts`` files in broker-time order, oldest file first."""
    table = pq.read_table(os.path.join(folder, "tweet_feed.parquet"))
    order = pc.sort_indices(table, sort_keys=[("broker_ts", "ascending"), ("part_no", "ascending"),
                                              ("msg_offset", "ascending")])
    table = table.take(order)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(target, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (time.time() - 100 + i, time.time() - 100 + i))
        paths.append(path)
    return paths


def feed_source(scratch: str, folder: str, files: int = PARTS) -> str:
    """A source folder holding the first ``files`` pieces of the feed."""
    source = os.path.join(scratch, "source")
    staged = os.path.join(scratch, "staged")
    os.makedirs(source, exist_ok=True)
    os.makedirs(staged, exist_ok=True)
    pieces = split_feed(folder, staged)
    for piece in pieces[:files]:
        add_piece(piece, source)
    return source


def add_piece(piece: str, source: str) -> None:
    target = os.path.join(source, os.path.basename(piece))
    if not os.path.exists(target):
        os.link(piece, target)


def rows(df):
    return normalized_rows(spark_frame(df))


def test_ingest_survives_failure_between_table_writes(spark, data_root, scratch):
    folder = data_dir("odd")
    inputs = Inputs(spark, folder)
    source = feed_source(scratch, folder)
    out, ckpt = os.path.join(scratch, "facts"), os.path.join(scratch, "ckpt")

    def fail_in_second_batch(batch_id, table):
        if batch_id == 1 and table == "sentiments":
            raise RuntimeError("stop between two table writes")

    with pytest.raises(StreamingQueryException):
        fs.await_all(fs.feed_to_fact_tables(spark, source, None, out, ckpt, inputs.opinion_lexicon,
                                            inputs.table("stop_words"), max_files_per_trigger=1,
                                            on_table_written=fail_in_second_batch))
    fs.await_all(fs.feed_to_fact_tables(spark, source, None, out, ckpt, inputs.opinion_lexicon,
                                        inputs.table("stop_words"), max_files_per_trigger=1))
    batches = spark.read.parquet(f"{out}/sentiments").select("batch_id").distinct().count()
    assert batches == PARTS
    for name, expected in inputs.facts.items():
        stored = fs.read_fact_table(spark, out, name).select(*expected.columns)
        assert rows(stored) == rows(expected), name
    rejected = spark.read.parquet(f"{out}/rejected").drop("batch_id")
    assert rows(rejected) == rows(queries.rejected_messages(spark, folder))


def test_dedupe_emits_each_post_once_across_restarts(spark, data_root, scratch):
    folder = data_dir("odd")
    source = feed_source(scratch, folder, files=1)
    out, ckpt = os.path.join(scratch, "posts"), os.path.join(scratch, "ckpt")
    fs.await_all(fs.stream_dedupe_posts(spark, source, None, out, ckpt))
    for piece in sorted(os.listdir(os.path.join(scratch, "staged")))[1:]:
        add_piece(os.path.join(scratch, "staged", piece), source)
        fs.await_all(fs.stream_dedupe_posts(spark, source, None, out, ckpt))
    emitted = spark.read.parquet(out).drop("batch_id")
    expected = Inputs(spark, folder).distinct.select(*emitted.columns)
    assert rows(emitted) == rows(expected)
    assert emitted.count() == emitted.select("post_id").distinct().count()


def test_sessions_merge_late_posts_across_restarts(spark, data_root, scratch):
    """The feed's pieces arrive in reverse, so nearly every post is late."""
    folder = data_dir("odd")
    source = feed_source(scratch, folder, files=0)
    out, ckpt = os.path.join(scratch, "sessions"), os.path.join(scratch, "ckpt")
    for piece in sorted(os.listdir(os.path.join(scratch, "staged")), reverse=True):
        add_piece(os.path.join(scratch, "staged", piece), source)
        fs.await_all(fs.author_session_stream(spark, source, None, out, ckpt))
    assert rows(fs.read_author_sessions(spark, out)) == rows(authors.author_sessions(Inputs(spark, folder).distinct))


def test_fixed_lexicon_survives_restart_with_new_revision(spark, data_root, scratch):
    folder = data_dir("odd")
    inputs = Inputs(spark, folder)
    source = feed_source(scratch, folder, files=1)
    out, ckpt = os.path.join(scratch, "labels"), os.path.join(scratch, "ckpt")
    fs.await_all(fs.stream_sentiment_fixed_lexicon(spark, source, None, out, ckpt, inputs.opinion_lexicon, 1))
    for piece in sorted(os.listdir(os.path.join(scratch, "staged")))[1:]:
        add_piece(os.path.join(scratch, "staged", piece), source)
    newer = inputs.opinion_lexicon.where(F.col("revision") == 2)
    fs.await_all(fs.stream_sentiment_fixed_lexicon(spark, source, None, out, ckpt, newer, 2))
    got = spark.read.parquet(out).select("id", "time", "score", "sentiment")
    revision_one = lexicon.lexicon_sets(lexicon.load_lexicon(inputs.opinion_lexicon, 1))
    expected = enrich.with_sentiment(inputs.valid, revision_one).select(
        F.col("post_id").alias("id"), F.col("created_at").alias("time"), "score", "sentiment")
    assert rows(got) == rows(expected)


def test_windowed_counts_and_live_panels_equal_batch(spark, data_root, scratch):
    folder = data_dir("odd")
    inputs = Inputs(spark, folder)
    source = feed_source(scratch, folder, files=2)
    counts, ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")
    panel_list = panels.read_panels(inputs.table("panel_catalog"))
    answers, pckpt = os.path.join(scratch, "answers"), os.path.join(scratch, "pckpt")

    def run():
        fs.await_all(fs.windowed_sentiment_stream(spark, source, None, counts, ckpt, inputs.opinion_lexicon,
                                                  max_files_per_trigger=1))
        fs.await_all(fs.live_panels(spark, source, None, answers, pckpt, panel_list, inputs.opinion_lexicon,
                                    inputs.table("stop_words"), max_files_per_trigger=1))

    run()
    add_piece(os.path.join(scratch, "staged", f"part-{PARTS - 1}.parquet"), source)
    run()
    got = fs.latest_rows(spark, counts, ["window_start", "sentiment"]).select(
        "window_start", "window_end", "sentiment", "post_count")
    expected = (inputs.facts["sentiments"].groupBy(F.window("time", "10 minutes").alias("w"), "sentiment")
                .agg(F.count(F.lit(1)).alias("post_count"))
                .select(F.col("w")["start"].alias("window_start"), F.col("w")["end"].alias("window_end"),
                        "sentiment", "post_count"))
    assert rows(got) == rows(expected)
    assert rows(fs.read_live_panels(spark, answers, panel_list)) == rows(queries.dashboard(spark, folder))
