"""Warehouse jobs: the order-to-segment ETL, ship-mode summary, SQL over views, a
crosstab, and format round trips (CSV with and without header, external tables)."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.functions.clean import norm_label
from lakeside.operators import relational as rel
from lakeside.operators import warehouse as wh
from lakeside.session import run_dir, unique_name
from lakeside.sources.tables import ORDER_LINE_COLUMNS, in_small_splits, load_order_lines, load_table, partition_folders

# Free-text columns that take part in row identity only through a digest.
WIDE = ("note",)
COUNTRY_CODES = ["US", "CA", "MX", "BR", "DE", "FR", "JP", "IN", "ZA", "AU"]


# ---------------------------------------------------------------- three-way join

BUYER_SITES_ORDERS_BY_SEGMENT_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_lines)
SELECT upper(trim(b.segment)) AS segment, upper(trim(d.ship_mode)) AS ship_mode,
       count(*) AS line_count, count(DISTINCT d.order_id) AS distinct_orders
FROM d JOIN buyer_sites s ON d.site_id = s.site_id JOIN buyers b ON s.buyer_id = b.buyer_id
GROUP BY 1, 2
"""


def buyer_sites_orders_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct order lines joined to sites and buyers, counted per normalised segment
    and ship mode, with the number of distinct orders."""
    lines = (rel.distinct_rows(load_order_lines(spark, tables_dir), ["site_id", "order_id", "ship_mode"], WIDE)
             .select("site_id", "order_id", norm_label("ship_mode").alias("ship_mode")))
    grouped = wh.sales_by_segment(load_table(spark, tables_dir, "buyer_sites"),
                                  load_table(spark, tables_dir, "buyers"), lines, ("ship_mode",))
    return grouped.agg(F.count(F.lit(1)).alias("line_count"),
                       F.count_distinct("order_id").alias("distinct_orders"))


ORDER_SEGMENT_ETL_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_lines)
SELECT upper(trim(b.segment)) AS segment, count(*) AS line_count
FROM d JOIN buyer_sites s ON d.site_id = s.site_id JOIN buyers b ON s.buyer_id = b.buyer_id
GROUP BY 1
"""

SHIP_MODE_SUMMARY_SQL = """
SELECT CASE WHEN upper(trim(ship_mode)) = '' THEN NULL ELSE upper(trim(ship_mode)) END AS ship_mode,
       count(*) AS line_count
FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1
"""


def ship_mode_counts(lines: DataFrame) -> DataFrame:
    """Distinct order lines per trimmed, upper-cased ship mode (null or empty as null)."""
    modes = rel.distinct_rows(lines, ["ship_mode"], WIDE)
    return rel.group_counts(modes.select(norm_label("ship_mode", empty_as_null=True).alias("ship_mode")),
                            ["ship_mode"], "line_count")


def ship_mode_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty and refill a ship-mode summary table; the refreshed table's rows."""
    lines = load_order_lines(spark, tables_dir)
    table = unique_name("ship_mode_summary")
    return wh.refresh_summary(spark, table, run_dir(spark, table), ship_mode_counts(lines))


def order_segment_etl(spark: SparkSession, tables_dir: str, workdir: str | None = None) -> DataFrame:
    """The sales ETL, end to end and rerunnable.

    1. Load order lines into a typed table, replacing any earlier load.
    2. Refresh the ship-mode summary table (insert overwrite).
    3. Count distinct order lines per buyer segment through their sites.
    4. Export the counts as one headerless CSV file (the result is one row per segment,
       so a single writing task is fine).
    5. Load that CSV into a result table, replacing its content.

    Returns the result table's rows.  ``workdir`` holds every table; running the job
    again on the same folder gives the same tables."""
    workdir = workdir or run_dir(spark, "order_segment_etl")
    # the tables of a work folder are named by its whole path
    tag = hashlib.sha256(workdir.rstrip("/").encode()).hexdigest()[:16]
    lines_table, summary_table, result_table = (f"sales_order_{tag}", f"ship_mode_summary_{tag}",
                                                f"segment_counts_{tag}")

    raw = load_order_lines(spark, tables_dir)
    if not spark.catalog.tableExists(lines_table):
        wh.create_table_at(spark, lines_table, f"{workdir}/sales_order", raw.schema)
    raw.write.insertInto(lines_table, overwrite=True)
    lines = in_small_splits(spark, lambda reader: reader.table(lines_table))

    wh.refresh_summary(spark, summary_table, f"{workdir}/ship_mode_summary", ship_mode_counts(lines))

    counts = wh.sales_by_segment(load_table(spark, tables_dir, "buyer_sites"),
                                 load_table(spark, tables_dir, "buyers"),
                                 rel.distinct_rows(lines, ["site_id"], WIDE)).agg(F.count(F.lit(1)).alias("line_count"))
    export = f"{workdir}/exports/{uuid.uuid4().hex[:12]}"
    wh.export_csv(counts, export, files=1)

    if not spark.catalog.tableExists(result_table):
        spark.sql(f"CREATE TABLE {result_table} (segment string, line_count bigint) USING parquet "
                  f"LOCATION '{workdir}/segment_counts'")
    wh.load_delimited(spark, result_table, export, replace=True)
    return spark.table(result_table)


# ---------------------------------------------------------------- SQL over views

SQL_OVER_VIEWS_SQL = """
SELECT s.city, count(*) AS line_count
FROM order_lines o JOIN buyer_sites s ON o.site_id = s.site_id
WHERE s.city IS NOT NULL
GROUP BY s.city
"""


def sql_over_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines per city through SQL over the registered ``order_lines`` and
    ``buyer_sites`` views; the result stays distributed."""
    return wh.query_tables(spark, SQL_OVER_VIEWS_SQL,
                           order_lines=load_order_lines(spark, tables_dir),
                           buyer_sites=load_table(spark, tables_dir, "buyer_sites"))


SEGMENT_COUNTRY_CROSSTAB_SQL = "SELECT segment, " + ", ".join(
    f"count(*) FILTER (WHERE country = '{c}') AS \"{c}\"" for c in COUNTRY_CODES) + """
FROM (SELECT upper(trim(segment)) AS segment, country FROM buyers WHERE segment IS NOT NULL AND country IS NOT NULL)
GROUP BY segment
"""


def segment_country_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers per normalised segment (rows) and country code (columns), 0 in empty cells."""
    buyers = load_table(spark, tables_dir, "buyers").select(norm_label("segment").alias("segment"), "country")
    return rel.crosstab_counts(buyers, "segment", "country", COUNTRY_CODES)


# ---------------------------------------------------------------- format round trips

BUYERS_CSV_INFERRED_SQL = """
SELECT buyer_id, buyer_name, segment, country, created_at FROM buyers
"""


def buyers_csv_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write buyers as CSV with a header, read it back with inferred types, and conform
    the inferred columns to the table's types (e.g. an id that fits in 32 bits is
    inferred as int)."""
    buyers = load_table(spark, tables_dir, "buyers")
    path = run_dir(spark, "buyers_csv")
    wh.export_csv(buyers, path, header=True)
    back = wh.read_csv_inferred(spark, path)
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in buyers.schema.fields])


ORDERS_CSV_POSITIONAL_SQL = """
SELECT CAST(order_id AS VARCHAR) AS order_id, CAST(line_no AS VARCHAR) AS line_no, CAST(site_id AS VARCHAR) AS site_id,
       order_date, ship_mode, sku, CAST(quantity AS VARCHAR) AS quantity, CAST(unit_price AS VARCHAR) AS unit_price,
       src_bucket, src_key, strftime(loaded_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS loaded_at, note
FROM order_lines
"""


def orders_csv_positional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export order lines as headerless CSV, then read the files back with every column
    as text named by position (the import side of a delimited-file handoff)."""
    path = run_dir(spark, "orders_csv")
    wh.export_csv(load_order_lines(spark, tables_dir), path)
    return wh.read_csv_positional(spark, path, ORDER_LINE_COLUMNS)


DELIMITED_ORDERS_APPEND_SQL = "SELECT order_id, site_id, order_date, ship_mode FROM order_lines"


def delimited_orders_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand order lines over as delimited files, a folder for each month (UTC) in which they were loaded,
    and append folder after folder to a typed table; the table's rows.

    A folder with a value that doesn't fit its column is refused as a whole.  Every run fills a
    table of its own."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    lines = load_order_lines(spark, tables_dir).select("order_id", "site_id", "order_date", "ship_mode")
    exports, table = run_dir(spark, "order_exports"), unique_name("orders_appended")
    wh.export_csv(load_order_lines(spark, tables_dir).select(*lines.columns, F.date_format(day, "yyyy-MM").alias("month")),
                  exports, folders=("month",))
    wh.create_table_at(spark, table, run_dir(spark, table), lines.schema)
    for _, folder in sorted(partition_folders(spark, exports, "month").items()):
        wh.load_delimited(spark, table, folder)
    return spark.table(table)


SAVE_ORDERS_EXTERNAL_TABLE_SQL = "SELECT * FROM order_lines"


def save_orders_external_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write order lines as Parquet, register an external table with the same types, and
    read the rows back through the table."""
    table = unique_name("orders_external")
    return wh.save_external_table(spark, load_order_lines(spark, tables_dir), table,
                                  run_dir(spark, table))
