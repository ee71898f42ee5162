"""Reply threads: whole conversations put together from who answers whom."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import session


def trace_to_roots(links: DataFrame) -> DataFrame:
    """The root above every node of a forest given as (node, up), and the steps to it: node, root, steps.

    A root is an ``up`` that is no node itself.  Each round doubles the distance that every open
    node looks up, so a chain of 1,000 links takes ten rounds.  Nodes in a ring, and those below one, have no
    root and are left out: depths have no gaps, so once a round reaches no root, none is left to reach.
    """
    nodes = links.select(F.col("node").alias("inner")).distinct()
    moved = session.stored(links.join(nodes, F.col("up") == F.col("inner"), "left").select(
        "node", "up", F.lit(1).cast("bigint").alias("steps"), F.col("inner").isNull().alias("ended")), "links")
    ended = moved.where("ended")
    open_nodes = moved.where("not ended")
    while not moved.where("ended").isEmpty() and not open_nodes.isEmpty():
        above = ended.unionByName(open_nodes).select(
            F.col("node").alias("via"), F.col("up").alias("next"), F.col("steps").alias("more"), F.col("ended").alias("ends"))
        moved = session.stored(open_nodes.join(above, F.col("up") == F.col("via")).select(
            "node", F.col("next").alias("up"), (F.col("steps") + F.col("more")).alias("steps"),
            F.col("ends").alias("ended")), "links")
        ended = ended.unionByName(moved.where("ended"))
        open_nodes = moved.where("not ended")
    return ended.select("node", F.col("up").alias("root"), "steps")


def reply_threads(posts: DataFrame) -> DataFrame:
    """One row per post that started a conversation: root_id, replies, depth, authors, last_time.

    ``posts`` (post_id, author_id, created_at, reply_to) holds each post once.  A reply to a post that is not
    among them starts a conversation of its own.
    """
    known = posts.select(F.col("post_id").alias("known"))
    links = posts.join(known, F.col("reply_to") == F.col("known")).select(
        F.col("post_id").alias("node"), F.col("known").alias("up"))
    traced = session.stored(trace_to_roots(links), "traced")
    places = traced.unionByName(traced.select("root").distinct().select(
        F.col("root").alias("node"), "root", F.lit(0).cast("bigint").alias("steps")))
    # Counted per author first, so that a post that half the world answers is summed up in many tasks.
    per_author = (posts.join(places, F.col("post_id") == F.col("node")).groupBy("root", "author_id")
                  .agg(F.count(F.lit(1)).alias("posts"), F.max("steps").alias("depth"), F.max("created_at").alias("last_time")))
    return per_author.groupBy(F.col("root").alias("root_id")).agg(
        (F.sum("posts") - 1).alias("replies"), F.max("depth").alias("depth"), F.count("author_id").alias("authors"),
        F.max("last_time").alias("last_time"))
