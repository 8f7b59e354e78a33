"""Warehouse-style ETL steps: typed loads, summary refreshes, exports and catalog tables.

Targets are catalog tables over explicit locations, so a rerun replaces what an earlier
run loaded instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from lakeside.functions.clean import norm_label


# Text that stands for SQL NULL in delimited files, so that an empty string survives a
# round trip as '' (the same marker many database bulk loaders use).  Text that looks like the
# marker is written with one more backslash.
NULL_TEXT = "\\N"
# Rows in a delimited file at most: text with line breaks in it can't be split, so a file is read by one task.
ROWS_PER_FILE = 250_000
# Timestamps in delimited files, to the microsecond.
TIMESTAMPS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _replaced_in_text(df: DataFrame, pattern: str, replacement: str, leave: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with ``pattern`` replaced in all text columns but those of ``leave``."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in leave]
    return df.withColumns({c: F.regexp_replace(F.col(f"`{c}`"), pattern, replacement) for c in texts}) if texts else df


def _unmarked(df: DataFrame) -> DataFrame:
    """Rows read from delimited files, without the backslash that tells text from the sign for NULL."""
    return _replaced_in_text(df, r"\A\\(\\+N)\z", "$1")


def query_tables(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view under its keyword name and run ``sql``.

    The result is a distributed DataFrame; nothing is collected."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def sales_by_segment(sites: DataFrame, buyers: DataFrame, lines: DataFrame,
                     extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Inner-join order lines to sites and sites to buyers, then count lines per trimmed,
    upper-cased buyer segment (plus ``extra_keys`` of the lines).

    Null ids never match.  The dimension sides are small next to the lines; Spark
    broadcasts them when their estimated size is under ``autoBroadcastJoinThreshold``
    and otherwise shuffles both sides, with adaptive execution splitting the hot site."""
    s = sites.where(F.col("site_id").isNotNull() & F.col("buyer_id").isNotNull()).select("site_id", "buyer_id")
    b = buyers.select("buyer_id", norm_label("segment").alias("segment"))
    joined = lines.where(F.col("site_id").isNotNull()).join(s, "site_id").join(b, "buyer_id")
    return joined.groupBy("segment", *extra_keys)


def refresh_summary(spark: SparkSession, table: str, path: str, summary: DataFrame) -> DataFrame:
    """Empty and refill the summary table ``table`` (kept at ``path``) with ``summary``.

    ``INSERT OVERWRITE`` replaces the table's content in one step, so running the refresh
    twice leaves the same rows, never a doubled table."""
    if not spark.catalog.tableExists(table):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in summary.schema.fields)
        spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet LOCATION '{path}'")
    summary.write.mode("overwrite").insertInto(table, overwrite=True)
    return spark.table(table)


def export_csv(df: DataFrame, path: str, files: int | None = None, header: bool = False,
               mode: str = "errorifexists", folders: tuple[str, ...] = ()) -> None:
    """Write ``df`` as delimited text at ``path`` (a new folder unless ``mode`` says
    otherwise).

    ``files`` fixes the number of output files; use it only for small results, since one
    file means one writing task.  The values of the columns ``folders`` become folder names and
    aren't written.  Quotes are doubled (RFC 4180) and timestamps are ISO text in UTC, so the
    files read the same in any session time zone."""
    out = _replaced_in_text(df, r"\A(\\+N)\z", r"\\$1", leave=folders)
    out = out.repartition(files) if files else out
    (out.write.mode(mode).partitionBy(*folders).option("maxRecordsPerFile", 0 if files else ROWS_PER_FILE)
     .option("header", header).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", NULL_TEXT).option("timeZone", "UTC").option("timestampFormat", TIMESTAMPS)
     .csv(path))


def read_csv_positional(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Read headerless delimited files with every column as text, named by position.

    Quoted fields may hold separators and newlines; white space is kept."""
    schema = StructType.fromDDL(", ".join(f"`{n}` string" for n in names))
    return _unmarked(
        spark.read.schema(schema)
        .option("header", False).option("multiLine", True).option("quote", '"').option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", NULL_TEXT).option("lineSep", "\n")
        .csv(path))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read delimited files with a header, inferring column types from the data.

    Inference costs one extra pass over the files; pass a schema in production jobs."""
    return _unmarked(
        spark.read.option("header", True).option("inferSchema", True).option("multiLine", True)
        .option("quote", '"').option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", NULL_TEXT).option("timeZone", "UTC").option("timestampFormat", TIMESTAMPS)
        .option("lineSep", "\n").csv(path))


def load_delimited(spark: SparkSession, table: str, path: str, sep: str = ",", replace: bool = False) -> None:
    """Append headerless delimited files to an existing typed table, matching columns by
    position; with ``replace`` they take the place of its rows.  A value that does not fit its
    column's type fails the load."""
    schema = spark.table(table).schema
    df = (spark.read.schema(schema).option("mode", "FAILFAST").option("sep", sep)
          .option("quote", '"').option("escape", '"').option("multiLine", True)
          .option("nullValue", NULL_TEXT).option("timeZone", "UTC").option("timestampFormat", TIMESTAMPS)
          .option("lineSep", "\n").csv(path))
    _unmarked(df).write.insertInto(table, overwrite=replace)


def create_table_at(spark: SparkSession, table: str, path: str, schema: StructType,
                    partition_by: tuple[str, ...] = ()) -> None:
    """Create (or replace) the catalog entry ``table`` for Parquet files at ``path``."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    part = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet{part} LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(table)


def save_external_table(spark: SparkSession, df: DataFrame, table: str, path: str) -> DataFrame:
    """Write ``df`` as Parquet at the new folder ``path`` and register ``table`` over it
    with the same column types, replacing any catalog entry of that name.  Every type
    Parquet can hold is accepted.  Returns the rows read back through the table."""
    df.write.parquet(path)
    create_table_at(spark, table, path, df.schema)
    return spark.table(table)


def import_jdbc(spark: SparkSession, url: str, table: str, target: str, split_by: str,
                lower: int, upper: int, ranges: int, properties: dict | None = None) -> DataFrame:
    """Copy a database table into delimited files at ``target``, replacing the folder
    (the import's own target; a rerun replaces the earlier copy).

    The read is split into ``ranges`` parallel queries on ``split_by`` between ``lower``
    and ``upper`` (rows outside the bounds go to the first and last range)."""
    df = spark.read.jdbc(url, table, column=split_by, lowerBound=lower, upperBound=upper,
                         numPartitions=ranges, properties=properties or {})
    export_csv(df, target, mode="overwrite")
    return df
