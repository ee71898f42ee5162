"""Nearest site on a sphere, exactly, with a join on cells instead of a look at every pair.

Places are points of the unit sphere in space, where the straight distance orders pairs as the great-circle
distance does and neither the poles nor longitude 180 need care.  The cube around the sphere is
cut into cells, each into 64 smaller ones, level by level.  A point starts with all occupied cells of the
first level; at each level it keeps those parts of its cells that can hold a site as near as the nearest one known, which
are few however close together the sites lie, and at the last level it measures the sites themselves.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import session

MAX_LEVEL = 10
AXES = "xyz"


def _on_sphere(places: DataFrame) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    return places.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cell(level: int) -> Column:
    """The number of the cell that holds x, y, z."""
    sides = 4 ** level
    steps = [F.least(F.floor((F.col(axis) + 1) / 2 * float(sides)), F.lit(sides - 1)).cast("bigint") for axis in AXES]
    return F.shiftleft(steps[0], 40).bitwiseOR(F.shiftleft(steps[1], 20)).bitwiseOR(steps[2])


def _squared_to_cell(cell: Column, level: int) -> Column:
    """Squared distance from x, y, z to the nearest point of a cell, a little less for safety."""
    side = 2 / 4 ** level
    total = F.lit(-1e-12)
    for axis, shift in zip(AXES, (40, 20, 0)):
        low = F.shiftright(cell, shift).bitwiseAND((1 << 20) - 1) * side - 1
        gap = F.greatest(low - F.col(axis), F.col(axis) - low - side, F.lit(0.0))
        total = total + gap * gap
    return total


def _squared_to(other: Column) -> Column:
    gaps = [F.col(axis) - other[axis] for axis in AXES]
    return gaps[0] * gaps[0] + gaps[1] * gaps[1] + gaps[2] * gaps[2]


def nearest_label(points: DataFrame, sites: DataFrame) -> DataFrame:
    """(lon, lat, label) of every distinct point: the label of the nearest site, the smallest one of equally near sites.

    ``points`` has lon and lat, ``sites`` lon, lat and label, in degrees.  Rows with a null are left out.
    Distances that differ by less than a thousandth of a millimetre per kilometre of radius count as equal.
    """
    sites = session.stored(_on_sphere(sites.select("lon", "lat", "label").dropna().distinct()), "sites")
    levels = min(MAX_LEVEL, 2 + math.ceil(math.log(max(1, sites.count()), 16)))
    found = _on_sphere(points.select("lon", "lat").dropna().distinct()).withColumn("cells", F.array(F.lit(0).cast("bigint")))
    for level in range(1, levels + 1):
        known = F.min(F.struct(*AXES)).alias("site")
        parts = sites.groupBy(_cell(level - 1).alias("whole"), _cell(level).alias("part")).agg(known)
        near = (found.withColumn("whole", F.explode("cells")).join(parts, "whole")
                .withColumn("part", F.struct(_squared_to_cell(F.col("part"), level).alias("least"),
                                             _squared_to(F.col("site")).alias("most"), F.col("part").alias("cell"))))
        nearest = F.array_min(F.transform("parts", lambda part: part["most"]))
        found = (near.groupBy("lon", "lat", *AXES).agg(F.collect_list("part").alias("parts")).withColumn("nearest", nearest)
                 .withColumn("cells", F.transform(F.filter("parts", lambda part: part["least"] <= F.col("nearest")),
                                                  lambda part: part["cell"])).drop("parts", "nearest"))
    last = sites.select(_cell(levels).alias("cell"), F.struct(*AXES).alias("site"), "label")
    distance = F.round(F.sqrt(_squared_to(F.col("site"))), 12)
    return (found.withColumn("cell", F.explode("cells")).join(last, "cell").groupBy("lon", "lat")
            .agg(F.min(F.struct(distance.alias("distance"), "label")).alias("first"))
            .select("lon", "lat", "first.label"))
