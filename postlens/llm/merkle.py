"""Merkle manifest of a data set: one digest that changes with any row, and a proof for every row.

Rows are leaves.  Within each group (a source, say) leaves lie in a fixed order, and runs of
16 neighbours are hashed into a parent until one node is left; the groups' top nodes, in
order, are hashed into the root in the same way.  A parent's children are spread into 16
columns by conditional aggregates: all columns together give its digest, and all but a
child's own column are that child's siblings.  No task ever holds more than one run of a
group, however large the group is.

A proof is the path of siblings from a leaf to the root.  Folding a row's digest with it
gives the root only if the row is unchanged, so a copy of the data can be checked row by row.

Null values hash differently from empty ones.  A null group is a group of its own and comes
first.  Rows that repeat an id are ordered by their digest.  An empty table has no root and no proofs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import session
from .numbering import numbered

FANOUT = 16
STEP = "struct<before: string, after: string>"


def row_digest(values: list[Column]) -> Column:
    """Lower-case hex SHA-256 of a row: each value as its UTF-8 length, ``:`` and text, or ``-`` if null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]).cast("binary"), 256)


def _slot(i: int) -> Column:
    return F.col(f"slot{i}")


def _joined(slots: range) -> Column:
    """The digests of some slots in one string; slots without a child add nothing."""
    return F.concat(F.lit(""), *[F.coalesce(_slot(i)["digest"], F.lit("")) for i in slots])


def _parents(nodes: DataFrame, name: str) -> DataFrame:
    """One row per run of children: (group, place, places, node) of the parent, and the children in slot columns."""
    children = [F.first(F.when(F.col("place") % FANOUT == i, F.col("node")), ignorenulls=True).alias(f"slot{i}")
                for i in range(FANOUT)]
    runs = (nodes.where(F.col("places") > 1)
            .groupBy("group", F.floor(F.col("place") / FANOUT).alias("place"))
            .agg(F.ceil(F.max("places") / FANOUT).alias("places"), *children))
    digest = F.sha2(_joined(range(FANOUT)).cast("binary"), 256)
    return session.stored(runs.withColumn("node", F.struct(digest.alias("digest"))), name)


def _levels(nodes: DataFrame, name: str) -> tuple[list[DataFrame], DataFrame]:
    """The parents of each level above ``nodes``, and the top node of each group."""
    levels, tops = [], []
    while True:
        tops.append(nodes.where(F.col("places") == 1).select("group", F.col("node.digest").alias("digest")))
        if nodes.where(F.col("places") > 1).isEmpty():
            break
        nodes = _parents(nodes, f"{name}_level_{len(levels)}")
        levels.append(nodes)
    top = tops[0]
    for more in tops[1:]:
        top = top.union(more)
    return levels, top


def _paths(levels: list[DataFrame], nodes: DataFrame, tops: DataFrame, name: str) -> DataFrame:
    """(group, place, node, subroot, path) of all bottom nodes, from (top, subroot, path) of each group's top node."""

    def of_tops(level: DataFrame) -> DataFrame:
        return level.where(F.col("places") == 1).join(tops, F.col("group").eqNullSafe(F.col("top"))).drop("top")

    columns = ["group", "place", "node", "subroot", "path"]
    alone = of_tops(nodes).select(*columns)
    below = None
    for depth in range(len(levels) - 1, -1, -1):
        parents = of_tops(levels[depth])
        if below is not None:
            upper = below.select(F.col("group").alias("upper"), F.col("place").alias("at"), "subroot", "path")
            parents = parents.unionByName(levels[depth].where(F.col("places") > 1).join(
                upper, F.col("group").eqNullSafe(F.col("upper")) & (F.col("place") == F.col("at"))).drop("upper", "at"))
        children = F.array(*[
            F.struct((F.col("place") * FANOUT + i).alias("place"), _slot(i).alias("node"),
                     F.struct(_joined(range(i)).alias("before"),
                              _joined(range(i + 1, FANOUT)).alias("after")).alias("step"))
            for i in range(FANOUT)])
        below = (parents.select("group", "subroot", "path", F.explode(children).alias("child"))
                 .where(F.col("child.node").isNotNull())
                 .select("group", "child.place", "child.node", "subroot",
                         F.concat(F.array("child.step"), F.col("path")).alias("path")))
        if depth:
            below = session.stored(below, f"{name}_paths_{depth}")
    return alone if below is None else alone.unionByName(below)


def proofs(leaves: DataFrame, group: str, order: str, digest: str = "digest") -> DataFrame:
    """``leaves`` with the top digest of their group (``subroot``), the ``root`` and the ``path`` of siblings.

    ``path`` lists, from the leaf upwards, the digests before and after the node in its run.
    """
    row = F.struct(F.col(digest).alias("digest"), F.struct(*[F.col(c) for c in leaves.columns]).alias("row"))
    rows = session.stored(leaves.select(F.col(group).alias("of"), F.col(order).alias("by"), row.alias("node")),
                          "leaf_digests")
    nodes = numbered(rows, F.col("of"), ["by", "node.digest"], "leaves").select(
        F.col("of").alias("group"), "place", "places", "node")
    levels, tops = _levels(nodes, "leaves")
    subroots = session.stored(tops.select(F.col("group").alias("of"), "digest"), "subroots")
    upper = numbered(subroots, F.lit(0), ["of"], "subroots_in_order").select(
        F.lit(0).alias("group"), "place", "places", F.struct("digest", "of").alias("node"))
    upper_levels, roots = _levels(upper, "subroots")
    root = roots.select("digest").first()
    start = leaves.sparkSession.range(1).select(
        F.lit(0).alias("top"), F.lit(None).cast("string").alias("subroot"), F.array().cast(f"array<{STEP}>").alias("path"))
    upper_paths = session.stored(_paths(upper_levels, upper, start, "subroots").select(
        F.col("node.of").alias("top"), F.col("node.digest").alias("subroot"), "path"), "subroot_paths")
    return _paths(levels, nodes, upper_paths, "leaves").select(
        "node.row.*", "subroot", F.lit(root.digest if root else None).cast("string").alias("root"), "path")


def folded(digest: Column, path: Column) -> Column:
    """The root that a row's digest and its path give."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(
        F.concat(step["before"], node, step["after"]).cast("binary"), 256))


def path_digest(path: Column) -> Column:
    """One digest of all siblings on a path, level by level."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")
                  .cast("binary"), 256)
