"""The daily run: add what landed on a day to the lasting fact tables, and answer the dashboard from them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..operators import enrich, facts, panels
from ..sources import feed, store
from ..sources.fact_store import FactStore
from .inputs import Inputs

ANSWERS = "run_date date, panel_id string, bucket string, post_count bigint, lat double, lon double, turn bigint"
DAY = dt.timedelta(days=1)


def store_days(inputs: Inputs, stored: FactStore, days: list[dt.date]) -> None:
    """Add the facts of landed days in one pass over their messages, in place of what earlier runs stored for them."""
    landed = inputs.table("tweet_feed").where((F.col("broker_ts") >= F.lit(min(days)).cast("timestamp"))
                                              & (F.col("broker_ts") < F.lit(max(days) + DAY).cast("timestamp")))
    landed = landed.where(F.to_date("broker_ts").isin(days))
    valid = feed.valid_posts(feed.parse_posts(feed.spread_feed(landed)))
    rows = facts.fact_rows(enrich.enrich(valid, inputs.lexicon_sets, inputs.stop_words, "broker_ts"), "broker_ts")
    stored.replace_days(rows.withColumn("run_date", F.to_date("broker_ts")).drop("broker_ts"), days)


def _answers(stored: FactStore) -> DataFrame:
    path = f"{stored.root}/answers"
    if not store.exists(stored.spark, path):
        return stored.spark.createDataFrame([], ANSWERS)
    return stored.spark.read.schema(ANSWERS).parquet(path)


def report_days(stored: FactStore, panel_list: list[panels.Panel], runs: list[dt.date], days: int = 7) -> None:
    """Answer every panel, for each run over the ``days`` up to it, from the stored tables; keep the answers.

    A run counts what it and earlier days added, so that repeating it later gives the same answers.
    """
    rows = stored.fact_rows(min(runs) - (days - 1) * DAY, max(runs) + DAY)
    first, last = F.greatest("post_date", "run_date"), F.date_add("post_date", days - 1)
    counting = F.filter(F.when(first <= last, F.sequence(first, last)), lambda run: run.isin(runs))
    answers = panels.dashboards(panel_list, rows, runs, "run_date", ["post_date", "run_date"], counting)
    turn = (_answers(stored).agg(F.max("turn")).first()[0] or 0) + 1
    store.append_table(answers.withColumn("turn", F.lit(turn)).coalesce(1), f"{stored.root}/answers", ["turn"])


def reports(stored: FactStore) -> DataFrame:
    """The kept answers of all days, each from its latest run."""
    answers = _answers(stored)
    latest = answers.groupBy("run_date").agg(F.max("turn").alias("turn"))
    return answers.join(latest, ["run_date", "turn"]).select("run_date", *panels.PANEL_COLUMNS)


def daily_store_and_report(spark: SparkSession, data_dir: str, output_root: str | None = None,
                           dates: Iterable[dt.date] | None = None) -> DataFrame:
    """Run all landed days (or ``dates``); return the answers of every run that the store has seen.

    Several days take one pass and give the answers of runs one by one.  A post that lands late is missing from
    earlier answers and counted in later ones.
    """
    inputs = Inputs(spark, data_dir)
    stored = FactStore(spark, output_root or session.new_work_dir(spark, "fact_store"))
    panel_list = panels.read_panels(inputs.table("panel_catalog"))
    if dates is None:
        landed = inputs.table("tweet_feed").select(F.to_date("broker_ts").alias("day")).distinct()
        dates = [row["day"] for row in landed.collect()]
    if days := sorted(dates):
        store_days(inputs, stored, days)
        report_days(stored, panel_list, days)
    return reports(stored)


def delete_notices(messages: DataFrame) -> DataFrame:
    """The ids (post_id) that delete notices in a feed name."""
    notice = F.from_json("payload", "delete struct<status: struct<id: string>>")
    return messages.select(notice["delete"]["status"]["id"].try_cast("bigint").alias("post_id")).where(
        F.col("post_id").isNotNull())


def purge_deleted_posts(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Store the whole feed as one load, then take out every post that a delete notice of either feed names.

    With ``output_root``, the tables that daily runs keep there are purged instead.
    """
    inputs = Inputs(spark, data_dir)
    stored = FactStore(spark, output_root or session.new_work_dir(spark, "fact_store"))
    if output_root is None:
        today = dt.date.today()
        stored.replace_days(facts.fact_rows(inputs.enriched).withColumn("run_date", F.lit(today)), [today])
    notices = [delete_notices(inputs.table(name)) for name in ("tweet_feed", "reply_feed")]
    return stored.delete_posts(notices[0].union(notices[1]))
