"""Post-level cleanup: one row per post id out of repeated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.feed import POST_COLUMNS

_ORDER = ["broker_ts", "part_no", "msg_offset"]


def distinct_posts(valid: DataFrame, columns: list[str] | None = None, order: list[str] | None = None) -> DataFrame:
    """Each post id once, from its earliest delivery by ``order``: broker_ts, then part_no, then msg_offset.

    A grouped minimum of a struct led by the ordering fields: partial aggregation
    on the map side, one shuffle by post id, no sort of the whole feed.  Only ``columns``
    (by default all post columns) go through that shuffle.
    """
    columns, order = columns or POST_COLUMNS, order or _ORDER
    rest = [c for c in columns if c not in order and c != "post_id"]
    first = (valid.groupBy("post_id")
             .agg(F.min(F.struct(*order, *rest)).alias("d")))
    return first.select(*[F.col("d")[c].alias(c) if c != "post_id" else F.col("post_id") for c in columns])
