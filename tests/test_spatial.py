"""Spatial jobs against a plain-Python containment model over the same tables."""

import json

import pytest

from lakeside.operators import spatial as sp
from lakeside.plans import spatial as S
from tests.compare import rows_of


def _ring_test(ring, px, py):
    crossings, on = 0, False
    for (xi, yi), (xj, yj) in zip(ring, ring[1:]):
        d = yj - yi
        lhs, rhs = (px - xi) * d, (py - yi) * (xj - xi)
        if (yi > py) != (yj > py) and ((d > 0 and lhs < rhs) or (d < 0 and lhs > rhs)):
            crossings += 1
        if lhs == rhs and min(xi, xj) <= px <= max(xi, xj) and min(yi, yj) <= py <= max(yi, yj):
            on = True
    return crossings, on


def _contains(polygon, px, py):
    c, on = _ring_test(polygon[0], px, py)
    if c % 2 == 0 or on:
        return False
    for hole in polygon[1:]:
        c, on = _ring_test(hole, px, py)
        if c % 2 == 1 or on:
            return False
    return True


def _polygons(geometry):
    g = json.loads(geometry)
    return [g["coordinates"]] if g["type"] == "Polygon" else g["coordinates"]


@pytest.fixture(scope="module")
def brute_pairs(spark, sf):
    return brute_force_pairs(spark, sf)


def brute_force_pairs(spark, tables_dir):
    """Every (quake, region) containment by testing every quake against every region."""
    regions = spark.read.parquet(f"{tables_dir}/boundaries.parquet").collect()
    quakes = {r.quake_id: r for r in spark.read.parquet(f"{tables_dir}/quakes.parquet").collect()}
    out = set()
    for q in quakes.values():
        if q.longitude is None or q.latitude is None:
            continue
        for r in regions:
            if any(_contains(p, q.longitude, q.latitude) for p in _polygons(r.geometry)):
                out.add((q.quake_id, r.region_id, r.region_name, q.longitude, q.latitude))
    return out, regions


def test_pairs_match_brute_force(spark, sf, brute_pairs):
    expected, _ = brute_pairs
    got = rows_of(S.quake_region_pairs(spark, sf))
    assert len(got) == len(set(got))
    assert set(got) == expected and expected


def test_counts_and_map(spark, sf, brute_pairs):
    expected, regions = brute_pairs
    by_name = {}
    for p in expected:
        by_name[p[2]] = by_name.get(p[2], 0) + 1
    got = rows_of(S.quakes_per_region_name(spark, sf))
    assert dict(got) == by_name
    assert [c for _, c in got] == sorted((c for _, c in got), reverse=True)
    full = dict(rows_of(S.quake_counts_map(spark, sf)))
    assert full == {r.region_name: by_name.get(r.region_name, 0) for r in regions}


def test_geojson_scan(spark, sf):
    got = {(r.region_id, r.part): r for r in S.boundaries_geojson_scan(spark, sf).collect()}
    for r in spark.read.parquet(f"{sf}/boundaries.parquet").collect():
        for i, poly in enumerate(_polygons(r.geometry)):
            g = got[(r.region_id, i)]
            assert [[(p.x, p.y) for p in ring] for ring in g.rings] == [[tuple(p) for p in ring] for ring in poly]
            assert g.ring_count == len(poly) and g.vertex_count == sum(len(x) for x in poly)


def test_edges_holes_and_concave(spark):
    square_with_hole = json.dumps({"type": "Polygon", "coordinates": [
        [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]], [[1, 1], [2, 1], [2, 2], [1, 2], [1, 1]]]})
    concave = json.dumps({"type": "MultiPolygon", "coordinates": [
        [[[10, 0], [14, 0], [12, 2], [14, 4], [10, 4], [10, 0]]], [[[20, 20], [21, 20], [21, 21], [20, 20]]]]})
    regions = spark.createDataFrame([(1, "sq", square_with_hole), (2, "cc", concave)],
                                    "region_id long, region_name string, geometry string")
    pts = spark.createDataFrame([
        (1, 3.0, 3.0), (2, 1.5, 1.5), (3, 0.0, 2.0), (4, 1.0, 1.5), (5, 13.5, 2.0), (6, 11.0, 2.0),
        (7, 12.0, 2.0), (8, 20.8, 20.2), (9, None, 1.0), (10, 4.0, 4.0)],
        "quake_id long, longitude double, latitude double")
    parts = sp.parse_geojson(regions, "geometry", ("region_id", "region_name"))
    got = {(r.quake_id, r.region_id) for r in sp.spatial_join(pts, parts, ("region_id", "region_name"),
                                                                cell_size=1.0).collect()}
    assert got == {(1, 1), (6, 2), (8, 2)}


def test_grid_prunes_candidates(spark, sf, brute_pairs):
    expected, _ = brute_pairs
    got = {r.method: r.pairs for r in S.spatial_join_candidates(spark, sf).collect()}
    assert got["contained"] >= len(expected)
    assert got["contained"] <= got["grid"] < got["cross"]


def test_degenerate_geometries_do_not_fail(spark):
    regions = spark.createDataFrame([
        (1, "empty", json.dumps({"type": "Polygon", "coordinates": []})),
        (2, "point ring", json.dumps({"type": "Polygon", "coordinates": [[[1, 1]]]})),
        (3, "line", json.dumps({"type": "LineString", "coordinates": [[0, 0], [1, 1]]})),
        (4, "ok", json.dumps({"type": "Polygon", "coordinates": [[[0, 0], [3, 0], [3, 3], [0, 0]]]}))],
        "region_id long, region_name string, geometry string")
    parts = sp.parse_geojson(regions, "geometry", ("region_id",))
    pts = spark.createDataFrame([(1, 2.0, 1.0), (2, 1.0, 1.0)], "id long, longitude double, latitude double")
    got = {(r.id, r.region_id) for r in sp.spatial_join(pts, parts, ("region_id",)).collect()}
    assert got == {(1, 4)}


def test_a_large_region_needs_few_cells(spark):
    ring = [[-60, -30], [60, -30], [60, 30], [-60, 30], [-60, -30]]
    regions = spark.createDataFrame([(1, json.dumps({"type": "Polygon", "coordinates": [ring]}))], "region_id long, geometry string")
    cells = sp.polygon_cells(sp.parse_geojson(regions, "geometry", ("region_id",)), ("region_id",), 1.0).collect()
    # one cell for each square degree would make 7200; most of those left touch the border
    assert len(cells) < 7200 / 4
    assert all(c.size == 1.0 for c in cells if not c.inside) and any(c.size == 16.0 for c in cells if c.inside)
    for c in cells:
        if c.inside:
            assert -60 < c.cx * c.size and (c.cx + 1) * c.size < 60 and -30 < c.cy * c.size and (c.cy + 1) * c.size < 30
