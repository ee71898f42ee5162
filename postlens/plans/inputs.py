"""Shared building blocks of the jobs, read lazily from one folder of input tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from .. import tables
from ..operators import enrich, facts, posts
from ..sources import feed, lexicon


class Inputs:
    """The feed, its parsed and valid posts, word lists, enrichment and fact tables."""

    def __init__(self, spark: SparkSession, data_dir: str, revision: int | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.revision = revision

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, name)

    @cached_property
    def feed(self) -> DataFrame:
        return feed.spread_feed(self.table("tweet_feed"))

    @cached_property
    def posts(self) -> DataFrame:
        return feed.parse_posts(self.feed)

    @cached_property
    def valid(self) -> DataFrame:
        return feed.valid_posts(self.posts)

    @cached_property
    def distinct(self) -> DataFrame:
        return posts.distinct_posts(self.valid)

    @cached_property
    def opinion_lexicon(self) -> DataFrame:
        return self.table("opinion_lexicon")

    @cached_property
    def lexicon(self) -> DataFrame:
        return lexicon.load_lexicon(self.opinion_lexicon, self.revision)

    @cached_property
    def lexicon_sets(self) -> lexicon.Lexicon:
        return lexicon.lexicon_sets(self.lexicon)

    @cached_property
    def stop_words(self):
        return lexicon.stop_word_set(self.table("stop_words"))

    @cached_property
    def enriched(self) -> DataFrame:
        return enrich.enrich(self.valid, self.lexicon_sets, self.stop_words)

    @cached_property
    def facts(self) -> dict[str, DataFrame]:
        return facts.fact_tables(self.enriched)
