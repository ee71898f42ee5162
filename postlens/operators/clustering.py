"""K-means refinement of located posts from fixed starting points (Lloyd's iterations).

The k centres are a handful of numbers, so they travel with the plan as
literals; each round is one narrow assignment and one grouped aggregate that
returns k rows.  Points at the same coordinates always fall in the same
cluster, and located posts share few coordinates (every post of a place
without an exact point sits on the place centre), so the rounds run over the
distinct coordinates weighted by their number of points.  That table is
checkpointed once and cached over the checkpoint files: rounds never re-parse
the feed, and a lost cache block is re-read from durable files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import session


def _nearest(lat: Column, lon: Column, centers: list[tuple[float, float]]) -> Column:
    """Index of the centre with the least squared distance; ties go to the smaller index.

    The distances form one array and the answer is the first position of its
    minimum, so the expression grows linearly with k.
    """
    distances = F.array(*[(lat - F.lit(clat)) * (lat - F.lit(clat)) + (lon - F.lit(clon)) * (lon - F.lit(clon))
                          for clat, clon in centers])
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def kmeans(points: DataFrame, k: int = 8, max_rounds: int = 100) -> DataFrame:
    """Cluster (id, lat, lon) points; centre j starts at the point of the (j+1)-th smallest id.

    Returns cluster, lat, lon (final centre) and posts (points assigned).
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = points.sparkSession
    session.checkpoint_root(spark)
    points = points.select("id", "lat", "lon").checkpoint()
    seeds = points.orderBy("id").limit(k).collect()
    schema = "cluster int, lat double, lon double, posts bigint"
    if len(seeds) < k:
        return spark.createDataFrame([(j, r["lat"], r["lon"], 1) for j, r in enumerate(seeds)], schema)
    weighted = points.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("w")).checkpoint().persist()
    centers = [(r["lat"], r["lon"]) for r in seeds]
    previous = None
    counts = [0] * k
    for _ in range(max_rounds):
        current = _nearest(F.col("lat"), F.col("lon"), centers)
        changed = F.lit(1) if previous is None else (current != _nearest(F.col("lat"), F.col("lon"), previous)).cast("int")
        rows = (weighted.select(current.alias("cluster"), "lat", "lon", "w", changed.alias("changed"))
                .groupBy("cluster").agg((F.sum(F.col("lat") * F.col("w")) / F.sum("w")).alias("lat"),
                                        (F.sum(F.col("lon") * F.col("w")) / F.sum("w")).alias("lon"),
                                        F.sum("w").alias("posts"), F.sum("changed").alias("changed"))
                .collect())
        moved = list(centers)
        counts = [0] * k
        for r in rows:
            moved[r["cluster"]] = (r["lat"], r["lon"])
            counts[r["cluster"]] = r["posts"]
        any_change = sum(r["changed"] for r in rows) > 0
        previous, centers = centers, moved
        if not any_change:
            break
    weighted.unpersist()
    return spark.createDataFrame([(j, centers[j][0], centers[j][1], counts[j]) for j in range(k)], schema)
