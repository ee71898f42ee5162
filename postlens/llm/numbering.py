"""Places of rows in a sorted order, found without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import session


def numbered(rows: DataFrame, group: Column, order: list[str], name: str) -> DataFrame:
    """``rows`` with ``place`` (from 0, within its group) and ``places`` (rows of the group), stored as a table.

    Rows are dealt out by ranges of (group, order) and numbered where they lie; what a
    group has in earlier ranges is added from a table of one row per range and group.  Null
    sorts first.  Rows that tie in the whole order get neighbouring places in any order.
    """
    index = F.monotonically_increasing_id()
    columns = rows.columns
    dealt = rows.withColumn("group", group).repartitionByRange("group", *order).sortWithinPartitions("group", *order)
    lines = session.stored(dealt.withColumn("line", index), name)
    in_range = [F.shiftright("line", 33).alias("range"), F.col("group")]
    earlier = Window.partitionBy("group").orderBy("range")
    ranges = (lines.groupBy(*in_range).agg(F.min("line").alias("first"), F.count(F.lit(1)).alias("n"))
              .withColumn("before", F.sum("n").over(earlier) - F.col("n"))
              .withColumn("places", F.sum("n").over(Window.partitionBy("group"))))
    here = lines.withColumn("range", F.shiftright("line", 33)).alias("here")
    ranges = session.stored(ranges, f"{name}_ranges").alias("ranges")
    return here.join(ranges, (F.col("here.range") == F.col("ranges.range"))
                     & F.col("here.group").eqNullSafe(F.col("ranges.group"))).select(
        *[F.col(f"here.{c}") for c in columns],
        (F.col("line") - F.col("first") + F.col("before")).alias("place"), F.col("places"))
