"""Physical layout helpers keep results exact: feed spreading and the long fact rows."""

from types import SimpleNamespace

from pyspark.sql import functions as F

from postlens.functions.wordsets import WordSet
from postlens.operators import facts
from postlens.plans import backfill
from postlens.plans.inputs import Inputs
from postlens.sources import feed
from postlens.sources.lexicon import Lexicon
from postlens.streaming import feed_stream
from tests.helpers import data_dir


def _feed_rows(spark):
    # Made-up topic messages for the test: a post, a resend, cut-off JSON, a null payload and a delete notice.
    post = ('{"created_at": "Wed Mar 04 21:08:30 +0000 2026", "id": 7, "text": "Love it #One", '
            '"entities": {"hashtags": [{"text": "One"}]}, "user": {"id": 3}}')
    rows = [("t", 0, 1, "2026-03-04 21:08:31", "3", post), ("t", 1, 5, "2026-03-04 21:09:00", "3", post),
            ("t", 0, 2, "2026-03-04 21:08:32", None, '{"created_at": "Wed Mar'),
            ("t", 2, 9, "2026-03-04 21:08:33", None, None),
            ("t", 2, 10, "2026-03-04 21:08:34", None, '{"delete": {"status": {"id": 1}}}')]
    df = spark.createDataFrame(rows, "topic string, part_no int, msg_offset bigint, broker_ts string, "
                                     "msg_key string, payload string")
    return df.withColumn("broker_ts", F.to_timestamp("broker_ts"))


def test_spread_feed_follows_its_setting_and_keeps_rows(spark):
    narrow = _feed_rows(spark).coalesce(1)
    assert feed.spread_feed(narrow) is narrow
    spark.conf.set(feed.FEED_PARTITIONS, "3")
    try:
        spread = feed.spread_feed(narrow)
    finally:
        spark.conf.unset(feed.FEED_PARTITIONS)
    assert spread.rdd.getNumPartitions() == 3
    assert sorted(map(tuple, feed.parse_posts(spread).collect()), key=repr) == \
        sorted(map(tuple, feed.parse_posts(narrow).collect()), key=repr)


def test_long_fact_rows_equal_the_four_tables(spark, data_root):
    enriched = Inputs(spark, data_dir("odd")).enriched
    long_rows = facts.fact_rows(enriched).cache()
    for name, table in facts.fact_tables(enriched).items():
        columns = [F.col("terms").alias(c) if c in facts.TERM_FIELDS else F.col(c) for c in table.columns]
        from_long = long_rows.where(F.col("table_name") == name).select(*columns)
        assert from_long.exceptAll(table).count() == 0, name
        assert table.exceptAll(from_long).count() == 0, name


def test_long_rows_of_separate_tables_match_the_single_pass(spark, data_root):
    enriched = Inputs(spark, data_dir("odd")).enriched
    single = facts.fact_rows(enriched)
    separate = facts.long_fact_rows(facts.fact_tables(enriched))
    assert single.exceptAll(separate).count() == 0
    assert separate.exceptAll(single).count() == 0


def test_fact_tables_without_rows_are_stored_and_counted(spark, scratch):
    inputs = SimpleNamespace(feed=_feed_rows(spark), stop_words=WordSet(frozenset()),
                             lexicon_sets=Lexicon(WordSet(frozenset({"love"})), WordSet(frozenset())))
    feed_stream.write_fact_batch(inputs.feed, 0, f"{scratch}/ingest", inputs.lexicon_sets, inputs.stop_words)
    counts = {r["table_name"]: r["row_count"] for r in feed_stream.stored_row_counts(spark, f"{scratch}/ingest").collect()}
    assert counts == {"locations": 0, "sentiments": 2, "hashtags": 2, "keywords": 2}
    backfill.backfill(inputs, f"{scratch}/backfill")
    dated = {(r["table_name"], str(r["post_date"]), r["row_count"])
             for r in backfill.date_counts(spark, f"{scratch}/backfill").collect()}
    assert dated == {(name, "2026-03-04", 2) for name in ("sentiments", "hashtags", "keywords")}
