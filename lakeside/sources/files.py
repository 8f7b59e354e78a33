"""File readers and writers with explicit schemas.

Readers take a schema where the format allows one: inference costs a pass over the data
and changes with it.  Writers create a new folder unless told otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.session import run_dir


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet dataset; filters and projections reach the scan."""
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet at ``path``."""
    df.write.mode(mode).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared storage and read again.

    For an intermediate result that is used more than once: it is computed once, survives a lost
    executor, and Spark knows its size when it plans a join."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def compact_to_orc(df: DataFrame, path: str, files: int | None = None, mode: str = "errorifexists",
                   sized: bool = False) -> None:
    """Rewrite ``df`` as ORC with ``files`` output files (``rebalance`` by size when not
    given).  A fixed small count suits small inputs only: one file is one writing task.

    ``sized`` says that the partitions of ``df`` have a fit size for files already: unless ``files`` is
    given, each is written as one file and no row is shuffled for it."""
    out = df.repartition(files) if files else df if sized else df.hint("rebalance")
    out.write.mode(mode).orc(path)


def scan_json(spark: SparkSession, path: str, schema: str, multi_line: bool = False) -> DataFrame:
    """JSON lines (or whole-file JSON documents with ``multi_line``) read with ``schema``;
    a line that does not parse lands in ``_corrupt_record`` when the schema has it."""
    return spark.read.schema(schema).option("multiLine", multi_line).json(path)


def scan_xml(spark: SparkSession, path: str, row_tag: str, schema: str, keep_spaces: bool = False) -> DataFrame:
    """One row per ``row_tag`` element of XML files, nested elements as structs and
    repeated ones as arrays, attributes as ``_name``.  Namespace prefixes are ignored, and so is
    white space around values unless ``keep_spaces`` is set."""
    return (spark.read.schema(schema).option("rowTag", row_tag).option("ignoreNamespace", True)
            .option("ignoreSurroundingSpaces", not keep_spaces)
            .option("columnNameOfCorruptRecord", "_corrupt_record").xml(path))


def scan_geojson(spark: SparkSession, path: str, name_property: str = "name") -> DataFrame:
    """Features of GeoJSON FeatureCollection files: ``name`` (from the given property)
    and ``geometry`` as GeoJSON text, ready for :func:`lakeside.operators.spatial.parse_geojson`.

    Each file is one document (multi-line JSON).  The geometry is taken as text so that
    Polygon and MultiPolygon coordinates, which nest differently, are parsed per type."""
    docs = spark.read.text(path, wholetext=True)
    feats = docs.select(F.explode(F.from_json("value", "struct<features: array<string>>")["features"]).alias("f"))
    return feats.select(F.get_json_object("f", f"$.properties.{name_property}").alias("name"),
                        F.get_json_object("f", "$.geometry").alias("geometry"))
