"""Property tests: Spark expressions against plain-Python models on generated input."""

import json
import zlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from lakeside.operators import spatial as sp
from tests.test_spatial import _contains

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

payload = st.lists(st.sampled_from([b"a", b"\n", b"\xff", b"\xc3\xa9", b"\xe2\x82", b" ", b"{}"]), max_size=12).map(b"".join)


SHAPES = [
    {"type": "Polygon", "coordinates": [[[0, 0], [6, 0], [6, 6], [0, 6], [0, 0]], [[2, 2], [4, 2], [4, 4], [2, 4], [2, 2]]]},
    {"type": "Polygon", "coordinates": [[[10, 0], [13, 2], [16, 0], [15, 4], [16, 8], [13, 6], [10, 8], [11, 4], [10, 0]]]},
    {"type": "MultiPolygon", "coordinates": [[[[20, 0], [22, 0], [21, 3], [20, 0]]], [[[23, 0], [25, 0], [25, 2], [23, 0]]]]},
]
coord = st.one_of(st.integers(min_value=-1, max_value=26).map(float),
                  st.floats(min_value=-1, max_value=26, allow_nan=False).map(lambda v: round(v, 2)))


@SETTINGS
@given(st.lists(st.tuples(coord, st.integers(min_value=-1, max_value=9).map(float) | coord), min_size=1, max_size=150))
def test_containment_matches_python(spark, points):
    regions = spark.createDataFrame([(i, f"r{i}", json.dumps(g)) for i, g in enumerate(SHAPES)],
                                    "region_id long, region_name string, geometry string")
    parts = sp.parse_geojson(regions, "geometry", ("region_id",))
    pts = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(points)], "id long, longitude double, latitude double")
    got = {(r.id, r.region_id) for r in sp.spatial_join(pts, parts, ("region_id",), cell_size=1.0)
           .select("id", "region_id").distinct().collect()}
    exp = set()
    for i, (x, y) in enumerate(points):
        for rid, g in enumerate(SHAPES):
            polys = [g["coordinates"]] if g["type"] == "Polygon" else g["coordinates"]
            if any(_contains(p, x, y) for p in polys):
                exp.add((i, rid))
    assert got == exp
