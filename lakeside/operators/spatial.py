"""Spatial join of points to polygons on cells of several sizes.

Each polygon part is covered with large cells.  Those that its edges pass are cut into smaller ones,
down to the smallest size; cells outside are dropped.  A point in a cell that lies inside needs no further
test, so only points near an edge meet the shapes and the exact containment test.  A large region needs few
cells.  The join is an equi-join on the cell: no point is paired with every polygon.  Cells and shapes are
stored first, so that Spark broadcasts them by their true size; larger ones are shuffled, and
adaptive execution splits hot cells.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeside.functions.geometry import polygon_contains, ring_bounds
from lakeside.sources.files import stored

RING_TYPE = "array<array<struct<x: double, y: double>>>"


def parse_geojson(regions: DataFrame, geometry: str = "geometry", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per polygon of each GeoJSON geometry: ``keep`` columns, ``part`` (0 for a
    Polygon, 0.. for the parts of a MultiPolygon), ``rings`` (outer first, closing point
    kept), ``ring_count`` and ``vertex_count``.  Other geometry types give no row."""
    kind = F.get_json_object(F.col(geometry), "$.type")
    coords = F.get_json_object(F.col(geometry), "$.coordinates")
    poly = F.from_json(coords, "array<array<array<double>>>")
    multi = F.from_json(coords, "array<array<array<array<double>>>>")
    parts = (F.when(kind == "Polygon", F.array(poly))
             .when(kind == "MultiPolygon", multi))
    exploded = regions.select(*keep, F.posexplode(parts).alias("part", "_p"))
    rings = F.transform("_p", lambda r: F.transform(r, lambda p: F.struct(p[0].alias("x"), p[1].alias("y"))))
    out = exploded.select(*keep, F.col("part").cast("int"), rings.alias("rings"))
    return out.select(*keep, "part", "rings", F.size("rings").cast("int").alias("ring_count"),
                      F.aggregate("rings", F.lit(0), lambda acc, r: acc + F.size(r)).cast("int").alias("vertex_count"))


#: Cells of each size are so many times as wide as those of the next smaller one.
CELL_STEPS = (4, 4)


def cell_sizes(smallest: float) -> list[float]:
    """The sizes of cells, the largest first."""
    sizes = [float(smallest)]
    for step in CELL_STEPS:
        sizes.insert(0, sizes[0] * step)
    return sizes


def _near_edge(rings: Column, size: float) -> Column:
    """True if the box around some edge meets the cell ``cx``, ``cy``."""
    low_x, low_y = F.col("cx") * F.lit(size), F.col("cy") * F.lit(size)

    def meets(ring: Column) -> Column:
        after = F.slice(ring, 2, F.greatest(F.size(ring) - 1, F.lit(0)))
        before = F.slice(ring, 1, F.greatest(F.size(ring) - 1, F.lit(0)))
        box = lambda a, b: ((F.least(a["x"], b["x"]) <= low_x + size) & (F.greatest(a["x"], b["x"]) >= low_x)
                            & (F.least(a["y"], b["y"]) <= low_y + size) & (F.greatest(a["y"], b["y"]) >= low_y))
        return F.exists(F.zip_with(before, after, box), lambda hit: hit)

    return F.exists(rings, meets)


def polygon_cells(parts: DataFrame, ids: tuple[str, ...], cell_size: float) -> DataFrame:
    """Cells that cover each part: ``ids``, ``part``, ``size``, ``cx``, ``cy`` and ``inside``, true if the whole
    cell lies inside the part.  Only cells of ``cell_size``, the smallest size, may be partly outside."""
    sizes = cell_sizes(cell_size)
    box = ring_bounds(F.try_element_at("rings", F.lit(1)))
    number = lambda side: F.floor(F.col(f"bbox.{side}") / F.lit(sizes[0]))
    cells = (parts.select(*ids, "part", "rings", box.alias("bbox"))
             .select(*ids, "part", "rings", "bbox", F.explode(F.sequence(number("min_x"), number("max_x"))).alias("cx"))
             .select(*ids, "part", "rings", "cx", F.explode(F.sequence(number("min_y"), number("max_y"))).alias("cy"))
             .withColumns({"size": F.lit(sizes[0]), "inside": F.lit(False)}))
    for size, smaller in zip(sizes, [*sizes[1:], None]):
        middle = [(F.col(c) + 0.5) * F.lit(size) for c in ("cx", "cy")]
        place = F.when(F.col("inside"), "inside").when(_near_edge(F.col("rings"), size), "edge").when(
            polygon_contains(F.col("rings"), *middle), "inside")
        cells = cells.withColumn("place", place).where("place is not null").withColumn("inside", F.col("place") == "inside").drop("place")
        if smaller:
            steps = F.sequence(F.lit(0), F.lit(round(size / smaller) - 1))
            own = F.struct("size", "cx", "cy")
            cut = F.flatten(F.transform(steps, _children(steps, size, smaller)))
            cells = cells.withColumn("cell", F.explode(F.when(F.col("inside"), F.array(own)).otherwise(cut))).select(
                *ids, "part", "rings", "cell.size", "cell.cx", "cell.cy", "inside")
    return cells.drop("rings")


def _children(steps: Column, size: float, smaller: float) -> Callable[[Column], Column]:
    """The cells of one column, ``i``, that the cell ``cx``, ``cy`` is cut into."""
    first = [F.col(c) * F.lit(round(size / smaller)) for c in ("cx", "cy")]
    return lambda i: F.transform(steps, lambda j: F.struct(F.lit(smaller).alias("size"), (first[0] + i).alias("cx"), (first[1] + j).alias("cy")))


def grid_candidates(points: DataFrame, parts: DataFrame, region_cols: tuple[str, ...], x: str = "longitude",
                    y: str = "latitude", cell_size: float = 1.0) -> DataFrame:
    """Pairs of points and parts that share a cell; ``inside`` is true where the part surely contains the point.
    Further tests are left to the caller."""
    cell = lambda size: F.struct(F.lit(size).alias("size"), F.floor(F.col(x) / F.lit(size)).alias("cx"), F.floor(F.col(y) / F.lit(size)).alias("cy"))
    pts = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).withColumn("_cell", F.explode(F.array(*map(cell, cell_sizes(cell_size)))))
    cells = stored(polygon_cells(parts, tuple(region_cols), cell_size), "polygon-cells").withColumn("_cell", F.struct("size", "cx", "cy"))
    return pts.join(cells.drop("size", "cx", "cy"), "_cell").drop("_cell")


def spatial_join(points: DataFrame, parts: DataFrame, region_cols: tuple[str, ...], x: str = "longitude",
                 y: str = "latitude", cell_size: float = 1.0) -> DataFrame:
    """Pairs of points and polygon parts that contain them (planar, boundary outside).

    ``parts`` comes from :func:`parse_geojson` and carries ``region_cols``.  Points with a
    null coordinate never match.  Output: the point's columns, ``region_cols`` and
    ``part``."""
    candidates = grid_candidates(points, parts, region_cols, x, y, cell_size)
    # only points near an edge find a shape here
    shapes = stored(parts.select(*region_cols, "part", "rings"), "polygon-shapes").withColumn("inside", F.lit(False))
    tested = candidates.join(shapes, [*region_cols, "part", "inside"], "left")
    return tested.where(F.col("inside") | polygon_contains(F.col("rings"), F.col(x), F.col(y))).drop("rings", "inside")


def points_per_polygon(pairs: DataFrame, name: str) -> DataFrame:
    """Pairs per region name, largest first (ties by name); regions without pairs are absent."""
    return (pairs.groupBy(name).agg(F.count(F.lit(1)).alias("quake_count"))
            .orderBy(F.col("quake_count").desc(), F.col(name).asc()))


def region_metrics(regions: DataFrame, metrics: DataFrame, key: str, value: str) -> DataFrame:
    """Every region with its metric value, 0 where it has none (the table behind a map)."""
    names = regions.select(key).distinct()
    return (names.join(metrics, key, "left")
            .select(key, F.coalesce(F.col(value), F.lit(0)).cast("long").alias(value)))
