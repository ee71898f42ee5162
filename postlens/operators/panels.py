"""Dashboard panels over the stored fact tables.

A panel is a saved aggregation: a row count, a terms bucket list (top-k by rows)
or a geohash grid with the mean point per cell.  ``dashboard`` answers every
saved panel of a catalog under one optional time range; panels that ask the same
question (the dot map and the heat map) share one computation, and all panels
are answered by one grouped aggregate over the long fact rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import session
from ..functions.geo import geohash
from ..functions.text import distinct_lower_terms
from .terms import top_k

PANEL_COLUMNS = ["panel_id", "bucket", "post_count", "lat", "lon"]


def in_time_range(facts: DataFrame, start=None, end=None) -> DataFrame:
    """Rows with start <= time < end; either bound may be omitted."""
    if start is not None:
        facts = facts.where(F.col("time") >= F.lit(start).cast("timestamp"))
    if end is not None:
        facts = facts.where(F.col("time") < F.lit(end).cast("timestamp"))
    return facts


def row_count(facts: DataFrame) -> DataFrame:
    return facts.agg(F.count(F.lit(1)).alias("post_count"))


def value_counts(facts: DataFrame, field: str, k: int | None = None) -> DataFrame:
    """Rows per exact value of ``field`` as (bucket, post_count); the top k if given."""
    counts = facts.groupBy(F.col(field).alias("bucket")).agg(F.count(F.lit(1)).alias("post_count"))
    return top_k(counts, "bucket", k) if k is not None else counts


def geo_grid(locations: DataFrame, precision: int = 2) -> DataFrame:
    """geohash, post_count and the mean lat, lon of the points in each occupied cell."""
    return (locations.groupBy(geohash(F.col("lat"), F.col("lon"), precision).alias("geohash"))
            .agg(F.count(F.lit(1)).alias("post_count"), F.avg("lat").alias("lat"), F.avg("lon").alias("lon")))


@dataclass(frozen=True)
class Panel:
    panel_id: str
    index_name: str
    agg_type: str
    agg_field: str | None
    bucket_size: int | None
    geo_precision: int | None

    @property
    def query_key(self) -> tuple:
        """Panels with equal keys ask the same question."""
        if self.agg_type == "count":
            return (self.index_name, "count")
        if self.agg_type == "terms":
            return (self.index_name, "terms", self.agg_field, self.bucket_size)
        return (self.index_name, "geohash_grid", self.geo_precision or 2)


def read_panels(panel_catalog: DataFrame) -> list[Panel]:
    """The saved panels of the whole catalog, which people keep by hand."""
    rows = panel_catalog.select("panel_id", "index_name", "agg_type", "agg_field", "bucket_size",
                                "geo_precision").collect()
    return [Panel(r["panel_id"], r["index_name"], r["agg_type"], r["agg_field"], r["bucket_size"],
                  r["geo_precision"]) for r in rows]


def _panel_buckets(panel: Panel) -> tuple[Column, bool]:
    """The buckets one fact row adds to a panel, and whether the panel averages the points."""
    if panel.agg_type == "count":
        return F.array(F.lit(None).cast("string")), False
    if panel.agg_type == "terms":
        if panel.agg_field in ("hashtags", "keywords"):
            return distinct_lower_terms(F.col("terms")), False
        return F.array(F.col(panel.agg_field).cast("string")), False
    if panel.agg_type == "geohash_grid":
        return F.array(geohash(F.col("lat"), F.col("lon"), panel.geo_precision or 2)), True
    raise ValueError(f"unknown panel aggregation {panel.agg_type!r}")


def _fed_row(key: str, lat: Column, lon: Column):
    def row(bucket: Column) -> Column:
        return F.struct(F.lit(key).alias("_query"), bucket.alias("bucket"), lat.alias("lat"), lon.alias("lon"))
    return row


def questions(panels: list[Panel]) -> tuple[dict[str, Panel], list[tuple[str, str]]]:
    """The distinct panel questions by key, and (panel_id, key) for every panel."""
    distinct, keys = {}, []
    for panel in panels:
        key = repr(panel.query_key)
        distinct.setdefault(key, panel)
        keys.append((panel.panel_id, key))
    return distinct, keys


def _fed_buckets(distinct: dict[str, Panel], fact_rows: DataFrame, *by: str) -> DataFrame:
    """Long fact rows expanded into one (question, bucket) row per question they feed, with the columns ``by``."""
    no_point = F.lit(None).cast("double")
    feeds = []
    for key, panel in distinct.items():
        buckets, with_point = _panel_buckets(panel)
        lat, lon = (F.col("lat"), F.col("lon")) if with_point else (no_point, no_point)
        feeds.append(F.when(F.col("table_name") == panel.index_name,
                            F.transform(buckets, _fed_row(key, lat, lon))))
    return fact_rows.select(*by, F.inline(F.flatten(F.filter(F.array(*feeds), lambda f: f.isNotNull()))))


def bucket_counts(distinct: dict[str, Panel], fact_rows: DataFrame) -> DataFrame:
    """_query, bucket, post_count, lat, lon for every panel question, from one pass over long fact rows.

    One grouped aggregate, partially aggregated before its shuffle, counts all questions.
    Works on batch and streaming rows alike.
    """
    return _fed_buckets(distinct, fact_rows).groupBy("_query", "bucket").agg(
        F.count(F.lit(1)).alias("post_count"), F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))


def question_answer(counted: DataFrame, key: str, panel: Panel) -> DataFrame:
    """One question's rows out of ``bucket_counts``: the top k for term panels, a row even for an empty count."""
    rows = counted.where(F.col("_query") == key)
    if panel.agg_type == "count":
        zero = counted.sparkSession.createDataFrame([(key, None, 0, None, None)], counted.schema)
        return (rows.unionByName(zero).groupBy("_query", "bucket")
                .agg(F.sum("post_count").alias("post_count"), F.first("lat").alias("lat"),
                     F.first("lon").alias("lon")))
    if panel.agg_type == "terms" and panel.bucket_size is not None:
        return top_k(rows, "bucket", panel.bucket_size)
    return rows


def dashboard(panels: list[Panel], fact_rows: DataFrame, start=None, end=None) -> DataFrame:
    """Every panel's rows, under one optional time range: panel_id, bucket, post_count, lat, lon.

    ``fact_rows`` holds the fact tables in long form (see ``facts.fact_rows``).
    All questions are counted in one pass (``bucket_counts``); that aggregate,
    one row per panel bucket, is written once to the checkpoint folder, and
    term panels then keep their top k with a distributed top-k over it.
    """
    spark = fact_rows.sparkSession
    session.checkpoint_root(spark)
    distinct, keys = questions(panels)
    counted = bucket_counts(distinct, in_time_range(fact_rows, start, end)).checkpoint()
    answers = [question_answer(counted, key, panel) for key, panel in distinct.items()]
    union = answers[0]
    for answer in answers[1:]:
        union = union.unionByName(answer)
    catalog = spark.createDataFrame(keys, "panel_id string, _query string")
    return union.join(catalog, "_query").select(*PANEL_COLUMNS)


def dashboards(panels: list[Panel], fact_rows: DataFrame, runs: list, by: str, groups: list[str],
               counting: Column) -> DataFrame:
    """Every panel's rows for each of several runs in one pass: ``by``, panel_id, bucket, post_count, lat, lon.

    ``counting`` is the array of runs (values of ``by``) that count a fact row, and follows from its columns
    ``groups``.  Each row is counted once, within its group; only these counts are repeated for the runs.
    Term panels rank their counted buckets with a limit, so that each task passes on only as many as a panel shows.
    """
    spark = fact_rows.sparkSession
    distinct, keys = questions(panels)
    counted = _fed_buckets(distinct, fact_rows, *groups).groupBy(*groups, "_query", "bucket").agg(
        F.count(F.lit(1)).alias("post_count"), F.count("lat").alias("points"),
        F.sum("lat").alias("lat"), F.sum("lon").alias("lon"))
    counted = counted.select(F.explode(counting).alias(by), "_query", "bucket", "post_count", "points", "lat", "lon")
    # A count panel has a row even where nothing was counted.
    nothing = [(run, key, None, 0, 0, None, None)
               for run in runs for key, panel in distinct.items() if panel.agg_type == "count"]
    points = F.nullif(F.sum("points"), F.lit(0))
    counted = counted.unionByName(spark.createDataFrame(nothing, counted.schema)).groupBy(by, "_query", "bucket").agg(
        F.sum("post_count").alias("post_count"), (F.sum("lat") / points).alias("lat"), (F.sum("lon") / points).alias("lon"))
    counted = session.stored(counted, "panel_buckets")
    sizes = {key: panel.bucket_size for key, panel in distinct.items()
             if panel.agg_type == "terms" and panel.bucket_size is not None}
    answers = counted.where(~F.col("_query").isin(*sizes))
    if sizes:
        shown = spark.createDataFrame(list(sizes.items()), "_query string, shown int")
        order = Window.partitionBy(by, "_query").orderBy(F.desc("post_count"), "bucket")
        answers = answers.unionByName(
            counted.where(F.col("_query").isin(*sizes)).withColumn("place", F.row_number().over(order))
            .where(F.col("place") <= max(sizes.values())).join(F.broadcast(shown), "_query")
            .where(F.col("place") <= F.col("shown")).drop("place", "shown"))
    catalog = spark.createDataFrame(keys, "panel_id string, _query string")
    return answers.join(F.broadcast(catalog), "_query").select(by, *PANEL_COLUMNS)
