"""Reading the input tables from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import session


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table, e.g. ``tweet_feed`` or ``opinion_lexicon``."""
    session.configure(spark)
    return spark.read.parquet(table_path(data_dir, name))
