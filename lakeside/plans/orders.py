"""Jobs over the imported order lines: skew reports, distinct counts, quantiles, sorting,
validation and late-file detection.

``order_lines`` is the largest table and one site holds about a tenth of its rows, so
every aggregation here relies on map-side partial aggregation (the hot site is combined
inside each task before any shuffle) and every filter is written so it reaches the
Parquet scan.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeside.functions.clean import norm_label, parse_order_date
from lakeside.functions.hashing import crc_bucket
from lakeside.operators import relational as rel
from lakeside.plans.crc_sql import CRC32_TABLE_CTE, crc32_expr
from lakeside.session import run_dir
from lakeside.sources.tables import ORDER_LINE_COLUMNS, load_order_lines

HOT_SITE_ID = 1000500000005
# Free-text columns that take part in row identity only through a digest.
WIDE = ("note",)


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_order_lines(spark, tables_dir)


# ---------------------------------------------------------------- counts per site

SITE_LINE_COUNTS_SQL = """
SELECT site_id, count(*) AS line_count FROM order_lines GROUP BY site_id
"""


def site_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines per site (null site as one group), repeats included: the skew report."""
    return rel.group_counts(order_lines(spark, tables_dir), ["site_id"], "line_count")


DISTINCT_SKUS_PER_SITE_SQL = """
SELECT site_id, count(DISTINCT sku) AS distinct_skus FROM order_lines GROUP BY site_id
"""


def distinct_skus_per_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct non-null SKUs per site."""
    return rel.group_distinct_counts(order_lines(spark, tables_dir), "site_id", "sku", "distinct_skus")


def approx_distinct_skus_per_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct SKUs per site (about 1.6% relative standard
    error, near-exact for small sites).  A bounded sketch per site and task replaces
    the exact job's shuffle of every distinct (site, sku) pair."""
    return rel.approx_distinct_counts(order_lines(spark, tables_dir), "site_id", "sku", "approx_skus", 12)


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p25, p50, p75 and p99 of line value (quantity x unit price) per
    normalised ship mode, over distinct rows.

    ``percentile_approx`` with accuracy 10,000 keeps a bounded summary per group and
    task (rank error at most 0.01% of the rows)."""
    ol = rel.distinct_rows(order_lines(spark, tables_dir), ["ship_mode", "quantity", "unit_price"], WIDE)
    valued = (ol.where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
              .select(norm_label("ship_mode").alias("ship_mode"),
                      (F.col("quantity").cast("double") * F.col("unit_price")).alias("value")))
    q = F.percentile_approx("value", [0.25, 0.5, 0.75, 0.99], 10000)
    return (valued.groupBy("ship_mode").agg(q.alias("q"))
            .select("ship_mode", *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])]))


HOT_SITE_DETECTION_SQL = """
WITH c AS (SELECT site_id, count(*) AS n FROM order_lines WHERE site_id IS NOT NULL GROUP BY site_id),
     t AS (SELECT sum(n) AS total FROM c)
SELECT site_id, n / total AS est_share FROM c, t WHERE n >= 0.05 * total
"""


def hot_site_detection(spark: SparkSession, tables_dir: str, min_share: float = 0.05) -> DataFrame:
    """Sites holding at least ``min_share`` of all order lines (null site excluded).

    The shares are exact: a per-site count with partial aggregation costs one narrow
    shuffle of (site, count) pairs, cheaper than sampling to the stated precision."""
    shares = rel.key_shares(order_lines(spark, tables_dir), "site_id", min_share)
    return shares.select("site_id", F.col("share").alias("est_share"))


TOP_SITES_BY_LINES_SQL = """
WITH c AS (SELECT site_id, count(*) AS line_count FROM order_lines WHERE site_id IS NOT NULL GROUP BY site_id)
SELECT * FROM (
  SELECT 'top' AS "end", CAST(row_number() OVER (ORDER BY line_count DESC, site_id) AS INTEGER) AS rank, site_id, line_count FROM c
) WHERE rank <= 10
UNION ALL
SELECT * FROM (
  SELECT 'bottom' AS "end", CAST(row_number() OVER (ORDER BY line_count ASC, site_id) AS INTEGER) AS rank, site_id, line_count FROM c
) WHERE rank <= 10
"""


def top_sites_by_lines(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` sites with the most and the ``k`` with the fewest order lines."""
    counts = rel.group_counts(order_lines(spark, tables_dir).where(F.col("site_id").isNotNull()),
                              ["site_id"], "line_count")
    top = rel.extreme_rows(counts, "line_count", k, largest=True, tiebreak=["site_id"])
    bottom = rel.extreme_rows(counts, "line_count", k, largest=False, tiebreak=["site_id"])
    cols = [F.col("end"), "rank", "site_id", "line_count"]
    return (top.withColumn("end", F.lit("top")).select(*cols)
            .unionByName(bottom.withColumn("end", F.lit("bottom")).select(*cols)))


# ---------------------------------------------------------------- sorts, limits, filters

ORDERS_SORTED_SQL = """
SELECT * FROM order_lines ORDER BY order_date DESC NULLS LAST, order_id ASC, line_no ASC
"""


def orders_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All order lines, newest order-date text first, then by order and line number."""
    return rel.sort_rows(order_lines(spark, tables_dir), F.col("order_date").desc_nulls_last(),
                         F.col("order_id").asc(), F.col("line_no").asc())


def any_order_lines(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Any ``n`` order lines: a limit that stops scanning once enough rows are found."""
    return rel.limit_rows(order_lines(spark, tables_dir), n)


HOT_SITE_ORDERS_SQL = f"""
SELECT * FROM order_lines WHERE site_id = {HOT_SITE_ID}
"""


def hot_site_orders(spark: SparkSession, tables_dir: str, site_id: int = HOT_SITE_ID) -> DataFrame:
    """Every order line of one site; the equality filter is pushed into the Parquet scan."""
    return rel.filter_equals(order_lines(spark, tables_dir), "site_id", site_id)


def sort_within_partitions(spark: SparkSession, tables_dir: str, buckets: int = 20) -> DataFrame:
    """Order lines with their CRC-32 bucket, sorted by bucket then order id inside each
    partition, without a shuffle: the per-file order a bucketed write needs."""
    ol = order_lines(spark, tables_dir).withColumn("bucket", crc_bucket("order_id", buckets))
    return rel.sort_partitions(ol, F.col("bucket"), F.col("order_id"))


def repartition_by_rows(spark: SparkSession, tables_dir: str, rows_per_task: int = 100000) -> DataFrame:
    """Repartition order lines into ``max(1, ceil(rows / rows_per_task))`` partitions and
    report the row count, partition count and largest partition."""
    ol = order_lines(spark, tables_dir)
    total = ol.count()
    parts = max(1, math.ceil(total / rows_per_task))
    spread = ol.repartition(parts)
    sizes = spread.groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("n"))
    return sizes.agg(F.lit(total).cast("long").alias("row_count"),
                     F.lit(parts).cast("long").alias("partition_count"),
                     F.max("n").cast("long").alias("max_partition_rows"))


# ---------------------------------------------------------------- buckets

ORDER_BUCKET_BALANCE_SQL = f"""
WITH RECURSIVE {CRC32_TABLE_CTE},
b AS (SELECT CAST({crc32_expr("CAST(order_id AS VARCHAR)")} % 20 AS INTEGER) AS bucket, order_id
      FROM order_lines, crc_table)
SELECT bucket, count(*) AS row_count, count(DISTINCT order_id) AS distinct_orders FROM b GROUP BY bucket
"""


def order_bucket_balance(spark: SparkSession, tables_dir: str, buckets: int = 20) -> DataFrame:
    """Rows and distinct orders per CRC-32 bucket of order_id: how evenly the buckets fill."""
    ol = order_lines(spark, tables_dir).select(crc_bucket("order_id", buckets).alias("bucket"), "order_id")
    return ol.groupBy("bucket").agg(F.count(F.lit(1)).alias("row_count"),
                                    F.count_distinct("order_id").alias("distinct_orders"))


# ---------------------------------------------------------------- dates and files

_DUCK_ORDER_DATE = """coalesce(
  CASE WHEN regexp_full_match(trim(order_date), '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(trim(order_date), '%Y-%m-%d')::DATE END,
  CASE WHEN regexp_full_match(trim(order_date), '\\d{2}/\\d{2}/\\d{4}') THEN try_strptime(trim(order_date), '%d/%m/%Y')::DATE END)"""

LATE_ORDER_FILES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM order_lines),
f AS (SELECT src_bucket, src_key, max({_DUCK_ORDER_DATE}) AS latest_order_date,
             min(loaded_at) AS first_loaded, count(*) AS line_count
      FROM d GROUP BY src_bucket, src_key)
SELECT * FROM f
WHERE epoch(first_loaded) > epoch(CAST(latest_order_date AS TIMESTAMP)) + 7 * 86400
"""


def late_order_files(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Files whose first load came more than ``days`` after the newest order date they hold.

    Dates parse from 'YYYY-MM-DD' or 'DD/MM/YYYY'; other text is ignored.  The comparison
    is done in epoch microseconds, so it does not depend on the session time zone."""
    ol = rel.distinct_rows(order_lines(spark, tables_dir), ["src_bucket", "src_key", "order_date", "loaded_at"], WIDE)
    per_file = ol.groupBy("src_bucket", "src_key").agg(
        F.max(parse_order_date("order_date")).alias("latest_order_date"),
        F.min("loaded_at").alias("first_loaded"),
        F.count(F.lit(1)).alias("line_count"))
    limit = (F.unix_date("latest_order_date").cast("long") + F.lit(days)) * F.lit(86_400_000_000)
    return (per_file.where(F.unix_micros("first_loaded") > limit)
            .select("src_bucket", "src_key", "latest_order_date", "first_loaded", "line_count"))


def check_order_lines(ol: DataFrame) -> DataFrame:
    """Tag each distinct order line with the first rule it breaks (null when valid) and
    its typed order date.

    Notes are long and only quarantined rows need theirs; a valid row's note tells it from others
    by its digest and length, and isn't kept."""
    d = ol.withColumn("order_day", parse_order_date("order_date"))
    rule = (F.when(F.col("order_day").isNull(), F.lit("order_date"))
            .when(F.col("quantity").isNull(), F.lit("quantity"))
            .when(F.col("unit_price").isNull(), F.lit("unit_price"))
            .when(F.col("site_id").isNull(), F.lit("site_id")))
    note = F.col("note")
    told_apart = d.withColumns({"failed_rule": rule, "_note_sha": F.sha2(note, 256), "_note_len": F.length(note), "note": F.when(rule.isNotNull(), note)})
    return rel.unique_rows(told_apart).drop("_note_sha", "_note_len")


ORDER_LINES_TYPED_CLEAN_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM order_lines)
SELECT order_id, line_no, site_id, {_DUCK_ORDER_DATE} AS order_date, upper(trim(ship_mode)) AS ship_mode,
       sku, quantity, unit_price, src_key
FROM d
WHERE {_DUCK_ORDER_DATE} IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL AND site_id IS NOT NULL
"""

VALID_COLUMNS = ["order_id", "line_no", "site_id", "order_date", "ship_mode", "sku", "quantity", "unit_price", "src_key"]


def write_checked_order_lines(ol: DataFrame, path: str) -> None:
    """Write valid and quarantined order lines in one pass, as the ``outcome=valid`` and
    ``outcome=quarantine`` folders of one dataset.  Valid rows carry the typed columns
    and no note; quarantined rows keep their original text and the rule they failed."""
    checked = check_order_lines(ol)
    out = checked.select(
        F.when(F.col("failed_rule").isNull(), "valid").otherwise("quarantine").alias("outcome"),
        *[F.col(c) for c in ORDER_LINE_COLUMNS],
        F.col("order_day"),
        norm_label("ship_mode").alias("ship_mode_norm"),
        "failed_rule")
    out.write.partitionBy("outcome").parquet(path)


def order_lines_typed_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate and type order lines; the valid rows, read back from where they were written.

    Quarantined rows (with ``failed_rule``) are in the ``outcome=quarantine`` folder of
    the same output."""
    path = run_dir(spark, "order_lines_checked")
    write_checked_order_lines(order_lines(spark, tables_dir), path)
    valid = spark.read.parquet(path).where(F.col("outcome") == "valid")
    return valid.select("order_id", "line_no", "site_id", F.col("order_day").alias("order_date"),
                        F.col("ship_mode_norm").alias("ship_mode"), "sku", "quantity", "unit_price", "src_key")


ORDER_LINES_QUARANTINE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM order_lines)
SELECT *, CASE WHEN {_DUCK_ORDER_DATE} IS NULL THEN 'order_date'
               WHEN quantity IS NULL THEN 'quantity'
               WHEN unit_price IS NULL THEN 'unit_price'
               WHEN site_id IS NULL THEN 'site_id' END AS failed_rule
FROM d
WHERE {_DUCK_ORDER_DATE} IS NULL OR quantity IS NULL OR unit_price IS NULL OR site_id IS NULL
"""


def order_lines_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct order lines that break a validation rule, as written to quarantine, with
    the first rule each one failed (order_date, quantity, unit_price or site_id)."""
    path = run_dir(spark, "order_lines_checked")
    write_checked_order_lines(order_lines(spark, tables_dir), path)
    held = spark.read.parquet(path).where(F.col("outcome") == "quarantine")
    return held.select(*ORDER_LINE_COLUMNS, "failed_rule")


SALES_RESTATEMENTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM order_lines),
m AS (SELECT date_trunc('month', {_DUCK_ORDER_DATE})::DATE AS order_month, date_trunc('month', loaded_at AT TIME ZONE 'UTC')::DATE AS load_month,
             quantity * unit_price AS sales FROM d WHERE {_DUCK_ORDER_DATE} IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL),
g AS (SELECT order_month, load_month, count(*) AS added_lines, sum(sales) AS added_sales FROM m GROUP BY ALL)
SELECT *, sum(added_sales) OVER (PARTITION BY order_month ORDER BY load_month) AS sales_to_date FROM g
"""


def sales_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales of each month as they stood after every month of loading."""
    columns = ["order_date", "quantity", "unit_price", "loaded_at"]
    lines = rel.distinct_rows(order_lines(spark, tables_dir), columns, WIDE)
    loaded = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    months = lines.select(F.trunc(parse_order_date("order_date"), "month").alias("order_month"), F.trunc(loaded, "month").alias("load_month"),
                          (F.col("quantity") * F.col("unit_price")).alias("sales")).where("order_month is not null and sales is not null")
    added = months.groupBy("order_month", "load_month").agg(F.count("*").alias("added_lines"), F.sum("sales").alias("added_sales"))
    so_far = Window.partitionBy("order_month").orderBy("load_month")
    return added.withColumn("sales_to_date", F.sum("added_sales").over(so_far))
