"""Earthquakes against region boundaries: parsed geometries, containment pairs, counts
per region name, the per-region table for a map and the nearest region of quakes outside all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeside.operators import spatial as sp
from lakeside.operators.nearest import nearest_region
from lakeside.sources.tables import load_table

REGION_COLS = ("region_id", "region_name")


def boundaries_geojson_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region geometries as polygons with typed rings, one row per polygon part."""
    return sp.parse_geojson(load_table(spark, tables_dir, "boundaries"), "geometry", REGION_COLS)


def quake_region_pairs(spark: SparkSession, tables_dir: str, cell_size: float = 1.0) -> DataFrame:
    """Each quake paired with every region containing it (repeated quakes once)."""
    quakes = load_table(spark, tables_dir, "quakes").select("quake_id", "longitude", "latitude")
    pairs = sp.spatial_join(quakes, boundaries_geojson_scan(spark, tables_dir), REGION_COLS,
                            cell_size=cell_size)
    # rows with the same quake_id are copies, so de-duplicating whole pairs keeps one per
    # (quake, region) and runs as a hash aggregate
    return pairs.select("quake_id", "region_id", "region_name", "longitude", "latitude").distinct()


def quakes_per_region_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quake-region pairs per region name, largest first; names without quakes absent."""
    return sp.points_per_polygon(quake_region_pairs(spark, tables_dir), "region_name")


def quake_counts_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every region name with its quake count, 0 where none falls inside."""
    counts = quakes_per_region_name(spark, tables_dir)
    return sp.region_metrics(load_table(spark, tables_dir, "boundaries"), counts, "region_name", "quake_count")


def quake_nearest_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest region, and how far it is, of each quake that lies in none: offshore, in a hole or on a border."""
    quakes = load_table(spark, tables_dir, "quakes").select("quake_id", "longitude", "latitude").dropDuplicates(["quake_id"])
    outside = quakes.join(quake_region_pairs(spark, tables_dir).select("quake_id"), "quake_id", "left_anti")
    return nearest_region(outside, boundaries_geojson_scan(spark, tables_dir), "quake_id", REGION_COLS)


def spatial_join_candidates(spark: SparkSession, tables_dir: str, cell_size: float = 1.0) -> DataFrame:
    """How much work the grid saves: the (point, polygon part) pairs a cross join would
    test, the pairs the grid equi-join produces, and the pairs that pass the exact test.
    The cross count is arithmetic (points x parts); no cross join is run."""
    from pyspark.sql import functions as F

    quakes = (load_table(spark, tables_dir, "quakes").select("quake_id", "longitude", "latitude")
              .where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()))
    parts = boundaries_geojson_scan(spark, tables_dir)
    n_points, n_parts = quakes.count(), parts.count()
    cand = sp.grid_candidates(quakes, parts, REGION_COLS, cell_size=cell_size)
    matched = sp.spatial_join(quakes, parts, REGION_COLS, cell_size=cell_size)
    return spark.createDataFrame(
        [("cross", n_points * n_parts), ("grid", cand.count()), ("contained", matched.count())],
        "method string, pairs bigint")
