"""Graph jobs on DataFrames: weighted PageRank and connected components.

Each round is written to the session's checkpoint folder, which cuts the lineage:
a lost executor recomputes one round from durable files.  A PageRank round is
written keyed by node, in the same partitioning as the edge table, so the join of
the next round leaves the edges in place; only the rank flowing along them is
shuffled, after map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from .. import session

DAMPING = 0.85


def _partitioned_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a hash-partitioned frame so that its partitioning is kept.

    Written under adaptive execution the checkpoint forgets how it was
    partitioned, and every later join on the key would shuffle it again; written
    without it, joins with frames partitioned the same way leave it in place.
    """
    conf = df.sparkSession.conf
    adaptive = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df.checkpoint()
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)


def _checkpoint_round(df: DataFrame, *metrics: Column) -> tuple[DataFrame, Row]:
    """Write one round durably, keeping its partitioning, and return it with ``metrics`` over its rows."""
    observation = Observation()
    written = _partitioned_checkpoint(df.observe(observation, *metrics))
    return written, Row(**observation.get)


def pagerank(edges: DataFrame, damping: float = DAMPING, tol: float = 1e-12) -> DataFrame:
    """PageRank of a weighted directed graph given as (src, dst, w); returns (node, rank).

    Rank flows along edges in proportion to weight; rank of nodes without an
    outgoing edge is spread evenly over all nodes.  Iterates until the L1 change
    is below ``tol``; each round shrinks it by at least the factor ``damping``.
    """
    if not (0 <= damping < 1 and tol > 0):
        raise ValueError("damping must be at least 0 and below 1, and tol above 0")
    spark = edges.sparkSession
    session.checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The one pass over the input: summed weight per edge, written durably.
    weights = edges.groupBy("src", "dst").agg(F.sum("w").alias("w")).checkpoint()
    out_weight = weights.groupBy("src").agg(F.sum("w").alias("total"))
    nodes = (weights.select(F.col("src").alias("node")).union(weights.select(F.col("dst").alias("node")))
             .distinct()
             .join(out_weight.select(F.col("src").alias("node"), F.lit(False).alias("dangling")), "node", "left")
             .select("node", F.coalesce("dangling", F.lit(True)).alias("dangling"))
             .checkpoint())
    # Every node also links to itself with share 0, marked ``own``: one join per
    # round then carries each node's previous rank and its dangling flag along with
    # the rank flowing in, so a round reads the previous ranks only once.
    links = (weights.join(out_weight, "src")
             .select("src", "dst", (F.col("w") / F.col("total")).alias("p"), F.lit(False).alias("own"))
             .unionByName(nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"),
                                       F.lit(0.0).alias("p"), F.lit(True).alias("own")))
             .repartition(parts, "src"))
    links = _partitioned_checkpoint(links)
    sizes = nodes.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("dangling"), 1)).alias("d")).first()
    n = sizes["n"]
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    ranks = nodes.withColumn("rank", F.lit(1.0 / n))
    dangling_mass = sizes["d"] / n
    while True:
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = (links.join(ranks.select(F.col("node").alias("src"), "rank", "dangling"), "src")
               .groupBy(F.col("dst").alias("node"))
               .agg(F.max(F.when(F.col("own"), F.col("dangling"))).alias("dangling"),
                    F.max(F.when(F.col("own"), F.col("rank"))).alias("old"),
                    F.sum(F.col("rank") * F.col("p")).alias("inflow"))
               .select("node", "dangling", "old", (F.lit(base) + damping * F.col("inflow")).alias("rank")))
        written, stats = _checkpoint_round(
            new, F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
            F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0)).alias("dm"))
        ranks = written.select("node", "dangling", "rank")
        dangling_mass = stats["dm"] or 0.0
        if stats["delta"] < tol:
            return ranks.select("node", "rank")


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Smallest node of each node's component, by local contraction; returns (node, component).

    ``edges`` (a, b) are undirected; ``nodes`` (node) may hold isolated nodes.
    Each round, every node joins the neighbour (or itself) that comes first in an
    order drawn anew, and the groups become the nodes of the next round.  The
    graph shrinks by a constant factor, so long chains take a logarithmic number
    of rounds.
    """
    nodes = nodes.select("node").distinct()
    links = edges.where(F.col("a") != F.col("b")).select("a", "b")
    links = session.stored(links.union(links.select("b", "a")).distinct(), "links")
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        def place(node: str, turn: int = len(rounds)) -> Column:
            return F.struct(F.xxhash64(node, F.lit(turn)).alias("order"), F.col(node).alias("node"))

        joined = session.stored(
            links.groupBy("a").agg(F.min(place("b")).alias("first"))
            .select(F.col("a").alias("node"), F.least("first", place("a"))["node"].alias("into")), "groups")
        rounds.append(joined)
        links = session.stored(
            links.join(joined.select(F.col("node").alias("a"), F.col("into").alias("ia")), "a")
            .join(joined.select(F.col("node").alias("b"), F.col("into").alias("ib")), "b")
            .where(F.col("ia") != F.col("ib"))
            .select(F.col("ia").alias("a"), F.col("ib").alias("b")).distinct(), "links")
    if not rounds:
        return nodes.select("node", F.col("node").alias("component"))
    groups = rounds.pop()
    while rounds:
        later = groups.select(F.col("node").alias("into"), F.col("into").alias("last"))
        groups = (rounds.pop().join(later, "into", "left")
                  .select("node", F.coalesce("last", "into").alias("into")))
    groups = session.stored(groups, "groups")
    smallest = session.stored(groups.groupBy("into").agg(F.min("node").alias("component")), "components")
    members = groups.join(smallest, "into").select("node", "component")
    return nodes.join(members, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
