"""Planar point-in-polygon tests as Spark higher-order functions.

A ring is ``array<struct<x: double, y: double>>`` with the closing point kept; a polygon
is an array of rings, outer ring first, then holes.  A point is inside a polygon when
it is strictly inside the outer ring and neither inside nor on any hole; points on a
boundary are outside.  Crossings are counted with cross products rather than divisions,
so no edge can raise a division by zero and whole-number coordinates are tested exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ring_test(ring: Column, px: Column, py: Column) -> Column:
    """``struct(crossings int, on_edge boolean)`` of a horizontal ray from (px, py)."""
    def step(acc, i):
        a = F.try_element_at(ring, i.cast("int"))
        b = F.try_element_at(ring, (i + 1).cast("int"))
        xi, yi, xj, yj = a["x"], a["y"], b["x"], b["y"]
        d = yj - yi
        lhs = (px - xi) * d
        rhs = (py - yi) * (xj - xi)
        straddle = (yi > py) != (yj > py)
        crosses = straddle & (((d > 0) & (lhs < rhs)) | ((d < 0) & (lhs > rhs)))
        on_seg = ((lhs == rhs) & (px >= F.least(xi, xj)) & (px <= F.greatest(xi, xj))
                  & (py >= F.least(yi, yj)) & (py <= F.greatest(yi, yj)))
        return F.struct((acc["crossings"] + F.when(crosses, 1).otherwise(0)).alias("crossings"),
                        (acc["on_edge"] | on_seg).alias("on_edge"))

    init = F.struct(F.lit(0).alias("crossings"), F.lit(False).alias("on_edge"))
    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.size(ring) - 1, F.lit(1))), init, step)


def _strictly_inside(t: Column) -> Column:
    return (t["crossings"] % 2 == 1) & ~t["on_edge"]


def _inside_or_on(t: Column) -> Column:
    return (t["crossings"] % 2 == 1) | t["on_edge"]


def polygon_contains(rings: Column, px: Column, py: Column) -> Column:
    """True when (px, py) is strictly inside the outer ring and outside every hole."""
    outer = ring_test(F.try_element_at(rings, F.lit(1)), px, py)
    holes = F.slice(rings, 2, F.greatest(F.size(rings) - 1, F.lit(0)))
    return _strictly_inside(outer) & F.forall(holes, lambda h: ~_inside_or_on(ring_test(h, px, py)))


def ring_bounds(ring: Column) -> Column:
    """``struct(min_x, min_y, max_x, max_y)`` of a ring."""
    xs = F.transform(ring, lambda p: p["x"])
    ys = F.transform(ring, lambda p: p["y"])
    return F.struct(F.array_min(xs).alias("min_x"), F.array_min(ys).alias("min_y"),
                    F.array_max(xs).alias("max_x"), F.array_max(ys).alias("max_y"))
