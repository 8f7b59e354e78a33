"""The nearest region of each point, measured to the regions' edges.

Comparing every point with every edge would not scale.  Instead the edges that can be nearest are
found for each cell of one degree that holds points, however many it holds.  The search starts with all
edges for the whole map and goes down through smaller cells.  A cell keeps an edge of its parent only if the
edge may be nearer to some place in the cell than all others are.  The points then meet only
the edges of their cell.

Distances are planar at the latitude of the point: a degree of longitude shrinks with its cosine,
and nothing wraps at 180 degrees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeside.sources.files import stored

KM_PER_DEGREE = 111.195
#: Distances that differ by less than this are equal.
TIE_KM = 1e-6
#: Widths of cells in degrees, counted from 180 west and 90 south; the first holds the whole map.
CELL_SIZES = (512, 64, 16, 4, 1)


def ring_edges(parts: DataFrame, region_cols: tuple[str, ...]) -> DataFrame:
    """``region_cols`` and ``ax``, ``ay``, ``bx``, ``by``: the edges of all rings, holes included."""
    def edges(ring: Column) -> Column:
        after = lambda p, i: F.coalesce(F.try_element_at(ring, i + 2), p)
        return F.transform(ring, lambda p, i: F.struct(p["x"].alias("ax"), p["y"].alias("ay"),
                                                       after(p, i)["x"].alias("bx"), after(p, i)["y"].alias("by")))

    every = parts.select(*region_cols, F.explode(F.flatten(F.transform("rings", edges))).alias("e"))
    return every.select(*region_cols, "e.*").dropna(subset=["ax", "ay", "bx", "by"])


def _distance_bounds(size: int) -> tuple[Column, Column]:
    """Kilometres that an edge is at least away from every place in the cell ``cx``, ``cy``, and at most."""
    west, south = F.col("cx") * size - 180, F.col("cy") * size - 90
    east, north = west + size, south + size
    widest = F.cos(F.radians(F.greatest(F.lit(0), south, -north)))
    narrowest = F.cos(F.radians(F.least(F.lit(90), F.greatest(F.abs(south), F.abs(north)))))
    gap = lambda low, high, a, b: F.greatest(F.lit(0.0), F.least(a, b) - high, low - F.greatest(a, b))
    reach = lambda low, high, a: F.greatest(F.abs(a - low), F.abs(a - high))
    least = F.hypot(gap(west, east, F.col("ax"), F.col("bx")) * narrowest, gap(south, north, F.col("ay"), F.col("by")))
    most = F.hypot(reach(west, east, F.col("ax")) * widest, reach(south, north, F.col("ay")))
    return least * KM_PER_DEGREE, most * KM_PER_DEGREE


def edges_by_cell(cells: DataFrame, edges: DataFrame) -> DataFrame:
    """The edges that can be nearest to a place in each of ``cells`` (``cx``, ``cy``, one degree wide)."""
    found = edges.withColumns({"px": F.lit(0).cast("long"), "py": F.lit(0).cast("long")})
    for larger, size in zip(CELL_SIZES, CELL_SIZES[1:]):
        at = lambda c, width: F.floor(F.col(c) / width).cast("long")
        level = cells.select(at("cx", size).alias("cx"), at("cy", size).alias("cy"),
                             at("cx", larger).alias("px"), at("cy", larger).alias("py")).distinct()
        least, most = _distance_bounds(size)
        # the map has at most 361 x 181 cells, so the cells always fit into a broadcast
        pairs = found.join(F.broadcast(level), ["px", "py"]).drop("px", "py").withColumns({"_least": least, "_most": most})
        limits = pairs.groupBy("cx", "cy").agg(F.min("_most").alias("_limit"))
        kept = pairs.join(F.broadcast(limits), ["cx", "cy"]).where(F.col("_least") <= F.col("_limit") + 2 * TIE_KM)
        found = stored(kept.drop("_least", "_most", "_limit").withColumnsRenamed({"cx": "px", "cy": "py"}), "near-edges")
    return found.withColumnsRenamed({"px": "cx", "py": "cy"})


def edge_distance(x: Column, y: Column) -> Column:
    """Kilometres from a point to the edge ``ax``, ``ay``, ``bx``, ``by``."""
    shrink = F.cos(F.radians(y))
    ax, ay = (F.col("ax") - x) * shrink, F.col("ay") - y
    dx, dy = (F.col("bx") - F.col("ax")) * shrink, F.col("by") - F.col("ay")
    length = dx * dx + dy * dy
    along = F.when(length > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.try_divide(-(ax * dx + ay * dy), length)))).otherwise(0.0)
    return F.hypot(ax + along * dx, ay + along * dy) * KM_PER_DEGREE


def nearest_region(points: DataFrame, parts: DataFrame, key: str, region_cols: tuple[str, ...],
                   x: str = "longitude", y: str = "latitude") -> DataFrame:
    """``key``, ``region_cols`` and ``distance_km``: the region whose edges are nearest to each point.

    ``parts`` comes from :func:`lakeside.operators.spatial.parse_geojson`.  Of regions at the same distance the one that is
    first by ``region_cols`` is given.  Points without a place on the map have no row, and without any region there are no rows."""
    placed = points.where(F.col(x).between(-180, 180) & F.col(y).between(-90, 90)).select(
        key, F.col(x).alias("_x"), F.col(y).alias("_y"),
        F.floor(F.col(x) + 180).cast("long").alias("cx"), F.floor(F.col(y) + 90).cast("long").alias("cy"))
    placed = stored(placed, "placed-points")
    edges = edges_by_cell(placed.select("cx", "cy").distinct(), stored(ring_edges(parts, region_cols), "region-edges"))
    near = placed.join(edges, ["cx", "cy"]).groupBy(key, *region_cols).agg(F.min(edge_distance(F.col("_x"), F.col("_y"))).alias("km"))
    regions = near.groupBy(key).agg(F.min("km").alias("_nearest"), F.collect_list(F.struct(*region_cols, "km")).alias("_regions"))
    first = F.array_min(F.filter("_regions", lambda r: r["km"] < F.col("_nearest") + TIE_KM))
    return regions.select(key, first.alias("r")).select(
        key, *[F.col(f"r.{c}") for c in region_cols], F.when(F.col("r.km") < TIE_KM, 0.0).otherwise(F.col("r.km")).alias("distance_km"))
