"""Relational building blocks on small hand-made rows with nulls, ties and repeats."""

from pyspark.sql import functions as F

from lakeside.operators import relational as rel
from tests.compare import rows_of


def test_group_counts_keeps_null_key(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,), (2,)], "k long")
    assert sorted(rows_of(rel.group_counts(df, ["k"], "n")), key=str) == sorted([(1, 2), (None, 2), (2, 1)], key=str)


def test_distinct_rows_uses_whole_row(spark):
    df = spark.createDataFrame([(1, "a", "long text"), (1, "a", "long text"), (1, "a", "other text"),
                                (1, "a", None), (1, "a", None)], "k long, m string, note string")
    assert rel.distinct_rows(df, ["k", "m"], ["note"]).count() == 3


def test_crosstab_fills_zero_and_skips_nulls(spark):
    df = spark.createDataFrame([("A", "US"), ("A", "US"), ("B", "CA"), (None, "US"), ("A", None)], "s string, c string")
    got = sorted(rows_of(rel.crosstab_counts(df, "s", "c", ["US", "CA", "MX"])))
    assert got == [("A", 2, 0, 0), ("B", 0, 1, 0)]


def test_extreme_rows_ties_by_key(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 7), (4, 1)], "id long, n long")
    top = rows_of(rel.extreme_rows(df, "n", 2, largest=True, tiebreak=["id"]).select("rank", "id"))
    bottom = rows_of(rel.extreme_rows(df, "n", 2, largest=False, tiebreak=["id"]).select("rank", "id"))
    assert sorted(top) == [(1, 3), (2, 1)] and sorted(bottom) == [(1, 4), (2, 1)]


def test_key_shares_threshold(spark):
    df = spark.createDataFrame([(1,)] * 6 + [(2,)] * 3 + [(3,)] + [(None,)] * 10, "k long")
    got = {r.k: r.share for r in rel.key_shares(df, "k", 0.3).collect()}
    assert got == {1: 0.6, 2: 0.3}


def test_project_drop_filter_count(spark):
    df = spark.createDataFrame([(1, "x", "m1"), (2, None, "m2")], "id long, v string, _meta_c string")
    p = rel.project_columns(df, {"key": "id", "value": F.col("v"), "source": F.lit("lake")})
    assert p.columns == ["key", "value", "source"]
    assert rel.drop_prefixed(df, "_meta_").columns == ["id", "v"]
    assert rows_of(rel.filter_equals(df, "v", "x").select("id")) == [(1,)]
    assert rows_of(rel.row_count(df)) == [(2,)]
