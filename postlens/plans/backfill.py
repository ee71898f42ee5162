"""Batch rebuild of the four fact tables from the landed feed, a load for each post date.

Reruns replace the dates they cover, all dates or chosen ones, so they never duplicate rows, and a date
that has lost all its posts ends up empty.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..operators import enrich, facts
from ..sources import feed, store
from ..sources.fact_store import FactStore
from .inputs import Inputs


def backfill(inputs: Inputs, output_root: str, dates: Iterable[str] | None = None) -> None:
    """Rebuild the fact tables under ``output_root`` and the quarantine of rejected messages beside them.

    Chosen ``dates`` are post dates for the facts and broker dates for rejected messages.  Every message is parsed
    once: the enriched rows are cached (memory, then disk) for the two writes and released afterwards.
    """
    checked = feed.checked_posts(inputs.feed)
    messages = enrich.enrich(checked, inputs.lexicon_sets, inputs.stop_words, *feed.REJECT_COLUMNS)
    messages = messages.withColumn("run_date", F.to_date(F.when(F.col("reason").isNull(), F.col("time"))
                                                         .otherwise(F.col("broker_ts"))))
    days = None
    if dates is not None:
        days = [dt.date.fromisoformat(str(day)) for day in dates]
        messages = messages.where(F.col("run_date").isin(days))
    messages = messages.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = facts.fact_rows(messages.where(F.col("reason").isNull()), "run_date")
        FactStore(messages.sparkSession, output_root).replace_days(rows, days)
        rejected = messages.where(F.col("reason").isNotNull()).select(*feed.REJECT_COLUMNS, F.col("run_date").alias("broker_date"))
        store.replace_partitions(rejected.repartitionByRange("broker_date", "part_no", "msg_offset"),
                                 f"{output_root}/rejected", ["broker_date"])
    finally:
        messages.unpersist()


def date_counts(spark: SparkSession, output_root: str) -> DataFrame:
    """table_name, post_date, row_count of the stored tables."""
    return FactStore(spark, output_root).fact_rows().groupBy("table_name", "post_date").agg(
        F.count(F.lit(1)).alias("row_count"))


def backfill_fact_tables(spark: SparkSession, data_dir: str, output_root: str | None = None,
                         dates: Iterable[str] | None = None) -> DataFrame:
    """Rebuild the fact tables (all dates, or ``dates``) and return rows per table and date."""
    root = output_root or f"{session.new_work_dir(spark, 'backfill')}/facts"
    backfill(Inputs(spark, data_dir), root, dates)
    return date_counts(spark, root)
