"""Lasting fact tables that grow by one load a day.

A load holds what one day of the topic adds to the four fact tables, written in one pass under
``facts/load=L/table_name=T/post_date=D``.  The list of loads names the current one of each day, and it
gains a row only after a load is written whole.  Readers therefore never see half a load,
a day loaded again replaces its earlier rows, and a load that was cut off counts for nothing.

Posts that their authors deleted are taken out by new loads of just the days that held them.  Their ids
are kept, so later deliveries stay out too.  Replaced loads are no longer read, but their files stay until
someone removes them.  One job at a time may write to a store.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import facts
from . import store

LOADS = "run_date date, load string, turn long"
FACT_ROWS = ("id bigint, time timestamp, country string, lat double, lon double, sentiment string, "
             "terms array<string>, load string, table_name string, post_date date")


class FactStore:
    """The fact tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ------------------------------------------------------------ loads

    def _table(self, name: str, schema: str) -> DataFrame:
        if not store.exists(self.spark, f"{self.root}/{name}"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")

    def loads(self) -> dict[dt.date, str]:
        """The current load of every stored day."""
        latest = self._table("loads", LOADS).groupBy("run_date").agg(F.max_by("load", "turn").alias("load"))
        return {row["run_date"]: row["load"] for row in latest.collect()}

    def _write(self, rows: DataFrame) -> None:
        """Store long fact rows that have a ``load``; large tables and dates are spread over several files."""
        dated = rows.withColumn("post_date", F.to_date("time"))
        store.append_table(dated.hint("rebalance", "load", "table_name", "post_date"), f"{self.root}/facts",
                           ["load", "table_name", "post_date"])

    def _make_current(self, loads: dict[dt.date, str]) -> None:
        turn = (self._table("loads", LOADS).agg(F.max("turn")).first()[0] or 0) + 1
        rows = [(day, load, turn) for day, load in loads.items()]
        store.append_table(self.spark.createDataFrame(rows, LOADS).coalesce(1), f"{self.root}/loads")

    def deleted(self) -> DataFrame:
        """The ids (post_id) of all posts that were taken out."""
        return self._table("deleted", "post_id bigint").distinct()

    def replace_days(self, rows: DataFrame, days: list[dt.date] | None = None) -> None:
        """Make these fact rows, each with its ``run_date``, the only ones that the days have added.

        ``rows`` are in the long form of ``facts.fact_rows``.  Of ``days``, those without rows end up empty;
        without ``days``, all days that the store holds are replaced.
        """
        run = uuid.uuid4().hex[:12]
        if store.exists(self.spark, f"{self.root}/deleted"):
            rows = rows.join(self.deleted(), rows["id"] == F.col("post_id"), "left_anti")
        self._write(rows.withColumn("load", F.concat_ws("-", "run_date", F.lit(run))).drop("run_date"))
        if days is None:
            written = self._table("facts", FACT_ROWS).where(F.col("load").endswith(run)).select("load").distinct()
            days = {dt.date.fromisoformat(row["load"][:10]) for row in written.collect()} | set(self.loads())
        if days:
            self._make_current({day: f"{day}-{run}" for day in days})

    # ------------------------------------------------------------ reading

    def fact_rows(self, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
        """All fact tables in long form, of posts created from ``start`` to before ``end``; other dates are not read.

        ``run_date`` is the day that added a row.
        """
        paths = [f"{self.root}/facts/load={load}" for load in sorted(self.loads().values())]
        paths = [path for path in paths if store.exists(self.spark, path)]  # a day without facts has no folder
        if not paths:
            return self.spark.createDataFrame([], f"{FACT_ROWS}, run_date date")
        rows = self.spark.read.schema(FACT_ROWS).option("basePath", f"{self.root}/facts").parquet(*paths).withColumn(
            "run_date", F.to_date(F.substring("load", 1, 10)))
        if start is not None:
            rows = rows.where(F.col("post_date") >= F.lit(start))
        return rows if end is None else rows.where(F.col("post_date") < F.lit(end))

    def table(self, name: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
        """One of the four fact tables."""
        columns = [column.split()[0] for column in facts.FACT_SCHEMAS[name].split(", ")]
        return self.fact_rows(start, end).where(F.col("table_name") == name).select(
            *[F.col("terms").alias(c) if c in facts.TERM_FIELDS else F.col(c) for c in columns])

    # ------------------------------------------------------------ deletions

    def delete_posts(self, ids: DataFrame) -> DataFrame:
        """Take posts (post_id) out of all tables and keep later deliveries out.

        Returns one row per id: post_id and the rows removed from each table.
        """
        ids = ids.select("post_id").where(F.col("post_id").isNotNull()).distinct()
        store.append_table(ids, f"{self.root}/deleted")
        ids = self.deleted()
        rows = self.fact_rows()
        found = rows.join(ids, rows["id"] == ids["post_id"])
        counts = found.groupBy("post_id", "load").agg(
            *[F.count(F.when(F.col("table_name") == name, 1)).alias(name) for name in facts.FACT_TABLES])
        removed = f"{self.root}/removed/purge={uuid.uuid4().hex[:12]}"
        store.append_table(counts, removed)
        counts = self.spark.read.schema(counts.schema).parquet(removed)
        held = {row["load"] for row in counts.select("load").distinct().collect()}
        changed = {day: (load, f"{day}-{uuid.uuid4().hex[:12]}") for day, load in self.loads().items() if load in held}
        if changed:
            renamed = self.spark.createDataFrame(list(changed.values()), "load string, new_load string")
            kept = rows.where(F.col("load").isin([old for old, _ in changed.values()])).join(
                ids, rows["id"] == ids["post_id"], "left_anti")
            self._write(kept.join(F.broadcast(renamed), "load").drop("load", "run_date")
                        .withColumnRenamed("new_load", "load"))
            self._make_current({day: new for day, (_, new) in changed.items()})
        totals = counts.groupBy("post_id").agg(*[F.sum(name).alias(name) for name in facts.FACT_TABLES])
        return ids.join(totals, "post_id", "left").select(
            "post_id", *[F.coalesce(name, F.lit(0).cast("bigint")).alias(name) for name in facts.FACT_TABLES])
