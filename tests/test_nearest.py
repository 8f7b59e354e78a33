"""The nearest region of points, against a comparison of every point with every edge."""

import json
import math
import os
import random

import pytest

from lakeside.operators import spatial as sp
from lakeside.operators.nearest import edges_by_cell, nearest_region, ring_edges
from lakeside.plans import spatial as S
from tests.test_spatial import _polygons, brute_force_pairs

COLS = ("region_id", "region_name")


def _distance(ring, px, py):
    """Kilometres from a point to the nearest place on a ring, at the point's latitude."""
    shrink, best = math.cos(math.radians(py)), math.inf
    for (ax, ay), (bx, by) in zip(ring, ring[1:] or ring):
        ax, bx, ay, by = (ax - px) * shrink, (bx - px) * shrink, ay - py, by - py
        length = (bx - ax) ** 2 + (by - ay) ** 2
        t = min(1, max(0, -(ax * (bx - ax) + ay * (by - ay)) / length)) if length else 0
        best = min(best, math.hypot(ax + t * (bx - ax), ay + t * (by - ay)) * 111.195)
    return best


def _nearest(regions, px, py):
    far = {(r[0], r[1]): min(_distance(ring, px, py) for poly in _polygons(r[2]) for ring in poly) for r in regions}
    least = min(far.values())
    region = min(r for r, km in far.items() if km < least + 1e-6)
    return (*region, 0.0 if far[region] < 1e-6 else far[region])


def _check(got, expected):
    assert set(got) == set(expected)
    for key, (region, name, km) in expected.items():
        assert got[key][:2] == (region, name) and math.isclose(got[key][2], km, abs_tol=1e-6), key


def _rows(df, key):
    rows = df.collect()
    assert len({r[key] for r in rows}) == len(rows)
    return {r[key]: (r.region_id, r.region_name, r.distance_km) for r in rows}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_quakes_outside_all_regions(spark, data_dir, tables):
    sf = os.path.join(data_dir, tables)
    inside, regions = brute_force_pairs(spark, sf)
    held = {p[0] for p in inside}
    regions = [(r.region_id, r.region_name, r.geometry) for r in regions]
    quakes = {r.quake_id: r for r in spark.read.parquet(f"{sf}/quakes.parquet").collect()}
    expected = {q.quake_id: _nearest(regions, q.longitude, q.latitude) for q in quakes.values()
                if q.quake_id not in held and q.longitude is not None and q.latitude is not None
                and abs(q.longitude) <= 180 and abs(q.latitude) <= 90}
    assert expected
    _check(_rows(S.quake_nearest_region(spark, sf), "quake_id"), expected)


def _square(x, y, side):
    return [[x, y], [x + side, y], [x + side, y + side], [x, y + side], [x, y]]


def _regions(spark, rows):
    rows = [(i, f"r{i}", json.dumps({"type": "Polygon", "coordinates": rings})) for i, rings in rows]
    return rows, sp.parse_geojson(spark.createDataFrame(rows, "region_id long, region_name string, geometry string"), "geometry", COLS)


def test_points_all_over_the_map(spark):
    rng = random.Random(5)
    places = [(rng.uniform(-179, 170), rng.uniform(-88, 80), rng.choice([0.1, 1, 8])) for _ in range(60)]
    regions, parts = _regions(spark, [(i, [_square(*p)]) for i, p in enumerate(places)])
    points = [(i, rng.uniform(-180, 180), rng.uniform(-90, 90)) for i in range(400)]
    points += [(400, 180.0, 90.0), (401, -180.0, -90.0), (402, 0.0, 90.0), (403, 179.9, 0.0), (404, -64.0, 16.0)]
    got = nearest_region(spark.createDataFrame(points, "id long, longitude double, latitude double"), parts, "id", COLS)
    _check(_rows(got, "id"), {i: _nearest(regions, x, y) for i, x, y in points})


def test_borders_holes_ties_and_missing_places(spark):
    _, parts = _regions(spark, [(2, [_square(0, 0, 4), _square(1, 1, 2)]), (1, [_square(6, 0, 4)]), (3, [[[20, 0]]])])
    points = spark.createDataFrame([
        (1, 5.0, 0.0), (2, 0.0, 2.0), (3, 2.0, 1.5), (4, 20.0, 1.0), (5, None, 1.0), (6, 181.0, 0.0), (7, 0.0, -90.5),
        (8, float("nan"), 0.0)], "id long, longitude double, latitude double")
    got = _rows(nearest_region(points, parts, "id", COLS), "id")
    assert {k: v[0] for k, v in got.items()} == {1: 1, 2: 2, 3: 2, 4: 3}
    assert got[2][2] == 0.0 and math.isclose(got[3][2], 0.5 * 111.195) and math.isclose(got[4][2], 111.195)
    assert nearest_region(points, parts.limit(0), "id", COLS).count() == 0
    assert nearest_region(points.limit(0), parts, "id", COLS).count() == 0


def test_cells_keep_few_edges(spark):
    """The work per point must not grow with the number of edges on the map."""
    _, parts = _regions(spark, [(i, [_square(-170 + 10 * (i % 34), -80 + 10 * (i // 34), 5)]) for i in range(34 * 16)])
    edges = ring_edges(parts, COLS)
    cells = spark.createDataFrame([(x, y) for x in range(0, 360, 7) for y in range(20, 160, 7)], "cx long, cy long")
    kept = [r["count"] for r in edges_by_cell(cells, edges).groupBy("cx", "cy").count().collect()]
    assert len(kept) == cells.count() and sum(kept) / len(kept) < 25 and max(kept) < edges.count() / 20
