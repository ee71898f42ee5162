"""Geographic expressions: place centre and geohash cells."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The geohash alphabet: base 32 without a, i, l and o.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _ring_axis_mean(ring: Column, axis: int) -> Column:
    total = F.aggregate(ring, F.lit(0.0), lambda acc, v: acc + F.get(v, axis))
    return F.when(F.size(ring) > 0, total / F.size(ring))


def ring_center(ring: Column) -> Column:
    """Plain mean of the ring's vertices as struct(lat, lon); vertices are [lon, lat].

    A repeated closing vertex counts again and the antimeridian is ignored; a
    null coordinate makes that axis null.  Null for a null or empty ring.
    """
    return F.struct(_ring_axis_mean(ring, 1).alias("lat"), _ring_axis_mean(ring, 0).alias("lon"))


def geohash(lat: Column, lon: Column, precision: int = 2) -> Column:
    """Standard geohash of a point with ``precision`` characters (1 to 12)."""
    if not 1 <= precision <= 12:
        raise ValueError("geohash precision must be between 1 and 12")
    bits = 5 * precision
    lon_bits, lat_bits = math.ceil(bits / 2), bits // 2
    x = F.least(F.floor((lon + 180.0) / 360.0 * float(2 ** lon_bits)), F.lit(2 ** lon_bits - 1))
    y = F.least(F.floor((lat + 90.0) / 180.0 * float(2 ** lat_bits)), F.lit(2 ** lat_bits - 1))
    code = F.lit(0).cast("bigint")
    for i in range(bits):
        # Bits are interleaved from the top, longitude first.
        source, remaining = (x, lon_bits - 1 - i // 2) if i % 2 == 0 else (y, lat_bits - 1 - i // 2)
        bit = F.shiftright(source, remaining).bitwiseAND(1)
        code = code.bitwiseOR(F.shiftleft(bit, bits - 1 - i))
    chars = [F.substring(F.lit(GEOHASH_ALPHABET),
                         (F.shiftright(code, 5 * (precision - 1 - c)).bitwiseAND(31) + 1).cast("int"), 1)
             for c in range(precision)]
    return F.when(lat.isNotNull() & lon.isNotNull(), F.concat(*chars))
