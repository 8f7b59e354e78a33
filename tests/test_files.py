"""File readers and writers on small files the tests write themselves (made-up content)."""

import json
import os

import pytest
from pyspark.sql import functions as F
from lakeside.operators import relational as rel
from lakeside.operators import spatial as sp
from lakeside.operators import warehouse as wh
from lakeside.session import unique_name
from lakeside.sources import files
from tests.compare import rows_of

# Records made up for the test, one feature each: missing parts, escapes, empty list entries, nil.
RECORDS_XML = """<batch>
<record attribute1="north"><ns><nf2>rail</nf2></ns></record>
<record attribute1="south"><field2>7 &lt; 9</field2><nls/><field1>41</field1></record>
<record attribute1=""><nls><ns2><nf13>c</nf13></ns2><ns2><nf12>e</nf12><nf11>d</nf11></ns2><ns2><nf11/></ns2></nls></record>
<record><nls><ns2><nf11 xsi:nil="true"/><nf13>f</nf13></ns2></nls><field1>-5</field1></record>
</batch>
"""


def test_scan_json_keeps_malformed_aside(spark, scratch):
    p = os.path.join(scratch, "d.json")
    with open(p, "w") as f:
        f.write('{"id": "a", "n": 1}\n{"id": "b", "n": \n{"id": "c", "n": 3}\n')
    df = files.scan_json(spark, p, "id string, n bigint, _corrupt_record string")
    good = sorted(rows_of(df.where(F.col("_corrupt_record").isNull()).select("id", "n")))
    assert good == [("a", 1), ("c", 3)]
    assert len(df.where(F.col("_corrupt_record").isNotNull()).select("id", "n", "_corrupt_record").collect()) == 1


def test_scan_geojson_file(spark, scratch):
    fc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"name": "sq"},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]]]}},
        {"type": "Feature", "properties": {"name": "two"},
         "geometry": {"type": "MultiPolygon", "coordinates": [[[[5, 5], [6, 5], [6, 6], [5, 5]]],
                                                              [[[8, 8], [9, 8], [9, 9], [8, 8]]]]}}]}
    with open(os.path.join(scratch, "b.geojson"), "w") as f:
        json.dump(fc, f, indent=2)
    regions = files.scan_geojson(spark, os.path.join(scratch, "b.geojson"))
    parts = sp.parse_geojson(regions, "geometry", ("name",))
    assert sorted((r.name, r.part, r.vertex_count) for r in parts.collect()) == [("sq", 0, 5), ("two", 0, 4),
                                                                               ("two", 1, 4)]
    pts = spark.createDataFrame([(1, 1.0, 1.0), (2, 5.9, 5.5), (3, 7.0, 7.0)], "id long, longitude double, latitude double")
    got = {(r.id, r.name) for r in sp.spatial_join(pts, parts, ("name",)).collect()}
    assert got == {(1, "sq"), (2, "two")}


def test_orc_and_parquet_round_trip(spark, scratch):
    df = spark.range(0, 1000).withColumn("t", F.col("id").cast("string"))
    files.compact_to_orc(df, os.path.join(scratch, "o"), files=1)
    assert len([f for f in os.listdir(os.path.join(scratch, "o")) if f.endswith(".orc")]) == 1
    files.write_parquet(spark.read.orc(os.path.join(scratch, "o")), os.path.join(scratch, "p"))
    assert sorted(rows_of(files.scan_parquet(spark, os.path.join(scratch, "p")))) == sorted(rows_of(df))
    with pytest.raises(Exception):
        files.write_parquet(df, os.path.join(scratch, "p"))


def test_load_delimited_appends_by_position(spark, scratch):
    t = "typed_load_check"
    spark.sql(f"DROP TABLE IF EXISTS {t}")
    spark.sql(f"CREATE TABLE {t} (id bigint, name string, price double) USING parquet "
              f"LOCATION '{scratch}/table'")
    src = spark.createDataFrame([(1, "a,b", 1.5), (2, None, None), (3, "", 2.0), (4, " \r\n\"x\" ", 0.5), (5, "\r", 1.0)],
                                "id long, name string, price double")
    wh.export_csv(src, f"{scratch}/csv")
    wh.load_delimited(spark, t, f"{scratch}/csv")
    wh.load_delimited(spark, t, f"{scratch}/csv")
    assert sorted(rows_of(spark.table(t)), key=str) == sorted(rows_of(src) * 2, key=str)
    bad = spark.createDataFrame([("x", "y", "z")], "a string, b string, c string")
    wh.export_csv(bad, f"{scratch}/bad")
    with pytest.raises(Exception):
        wh.load_delimited(spark, t, f"{scratch}/bad")
    assert spark.table(t).count() == 10


def test_text_like_the_null_sign_survives_delimited_files(spark, scratch):
    texts = [None, "", "\\N", "\\\\N", "\\\\\\N", "\\", "\\n", "\\\\host", "a\\N", "\\N\n", '"\\N"', " \\N"]
    src = spark.createDataFrame(list(enumerate(texts)), "id int, `free.text` string")
    wh.export_csv(src, f"{scratch}/plain")
    wh.export_csv(src, f"{scratch}/named", header=True)
    same = {str(i): t for i, t in enumerate(texts)}
    assert dict(map(tuple, wh.read_csv_positional(spark, f"{scratch}/plain", ["id", "free.text"]).collect())) == same
    assert {str(i): t for i, t in wh.read_csv_inferred(spark, f"{scratch}/named").collect()} == same
    table = unique_name("marked")
    wh.create_table_at(spark, table, f"{scratch}/table", src.withColumnRenamed("free.text", "t").schema)
    wh.load_delimited(spark, table, f"{scratch}/plain")
    assert {str(r.id): r.t for r in spark.table(table).collect()} == same


def test_repartition_by_rows_operator(spark):
    df = spark.range(0, 1001)
    assert rel.repartition_by_rows(df, 100).rdd.getNumPartitions() == 11
    assert rel.repartition_by_rows(df.limit(0), 100).rdd.getNumPartitions() == 1


def test_delimited_files_hold_a_bounded_number_of_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(wh, "ROWS_PER_FILE", 10)
    wh.export_csv(spark.range(0, 95, 1, 1), f"{scratch}/rows")
    assert len([f for f in os.listdir(f"{scratch}/rows") if f.startswith("part-")]) == 10
    assert wh.read_csv_positional(spark, f"{scratch}/rows", ["id"]).distinct().count() == 95
