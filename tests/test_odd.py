"""Every SQL-checked job again on the small tables with nulls, repeated rows and
repeated keys."""

import os

import pytest


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_odd_spatial_pairs(spark, odd):
    from lakeside.plans import spatial
    from tests.compare import rows_of
    from tests.test_spatial import brute_force_pairs

    expected, _ = brute_force_pairs(spark, odd)
    assert set(rows_of(spatial.quake_region_pairs(spark, odd))) == expected
