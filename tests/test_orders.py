"""Order-line jobs checked against plain SQL over the same tables."""

import pytest

from lakeside.operators import relational as rel
from lakeside.plans import orders as o
from lakeside.plans import warehouse as w
from tests.compare import assert_same, duck, rows_of

CASES = [
    (o.site_line_counts, o.SITE_LINE_COUNTS_SQL),
    (o.distinct_skus_per_site, o.DISTINCT_SKUS_PER_SITE_SQL),
    (o.hot_site_detection, o.HOT_SITE_DETECTION_SQL),
    (o.top_sites_by_lines, o.TOP_SITES_BY_LINES_SQL),
    (o.hot_site_orders, o.HOT_SITE_ORDERS_SQL),
    (o.order_bucket_balance, o.ORDER_BUCKET_BALANCE_SQL),
    (o.late_order_files, o.LATE_ORDER_FILES_SQL),
    (o.order_lines_typed_clean, o.ORDER_LINES_TYPED_CLEAN_SQL),
    (o.order_lines_quarantine, o.ORDER_LINES_QUARANTINE_SQL),
    (o.sales_restatements, o.SALES_RESTATEMENTS_SQL),
    (w.buyer_sites_orders_by_segment, w.BUYER_SITES_ORDERS_BY_SEGMENT_SQL),
    (w.order_segment_etl, w.ORDER_SEGMENT_ETL_SQL),
    (w.ship_mode_summary, w.SHIP_MODE_SUMMARY_SQL),
    (w.sql_over_views, w.SQL_OVER_VIEWS_SQL),
    (w.segment_country_crosstab, w.SEGMENT_COUNTRY_CROSSTAB_SQL),
    (w.buyers_csv_inferred, w.BUYERS_CSV_INFERRED_SQL),
    (w.orders_csv_positional, w.ORDERS_CSV_POSITIONAL_SQL),
    (w.save_orders_external_table, w.SAVE_ORDERS_EXTERNAL_TABLE_SQL),
    (w.delimited_orders_append, w.DELIMITED_ORDERS_APPEND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), sql, sf)


@pytest.mark.parametrize("job", [o.order_lines_quarantine, o.approx_price_quantiles, o.late_order_files, o.sales_restatements])
def test_more_rows_are_compared_in_more_tasks(spark, scratch, monkeypatch, job):
    lines = spark.range(1000).selectExpr(
        "id as order_id", "1 as line_no", "id % 7 as site_id", "'2025-01-0' || id % 10 as order_date", "'AIR' as ship_mode", "'S' || id as sku",
        "2 as quantity", "1.5d as unit_price", "'b' as src_bucket", "'k' || id % 3 as src_key", "timestamp'2025-03-01' as loaded_at", "'n' || id as note")
    lines.unionByName(lines).write.parquet(f"{scratch}/order_lines.parquet")
    monkeypatch.setattr(rel, "COMPARED_ROWS", 50)
    compared, unique_rows = [], rel.unique_rows
    monkeypatch.setattr(rel, "unique_rows", lambda df: compared.append(unique_rows(df)) or compared[-1])
    job(spark, scratch)
    assert compared[0].rdd.getNumPartitions() == 40 and compared[0].count() == 1000


def test_orders_sorted_order(spark, sf):
    got = o.orders_sorted(spark, sf).select("order_date", "order_id", "line_no")
    _, exp = duck("SELECT order_date, order_id, line_no FROM order_lines "
                  "ORDER BY order_date DESC NULLS LAST, order_id, line_no", sf)
    assert rows_of(got) == [tuple(r) for r in exp]


def test_any_order_lines_are_rows(spark, sf):
    got = o.any_order_lines(spark, sf)
    assert got.count() == 20
    assert got.exceptAll(spark.read.parquet(f"{sf}/order_lines.parquet")).count() == 0


def test_repartition_by_rows(spark, sf):
    row = o.repartition_by_rows(spark, sf, rows_per_task=5000).first()
    n = spark.read.parquet(f"{sf}/order_lines.parquet").count()
    assert row.row_count == n
    assert row.partition_count == -(-n // 5000)
    assert row.max_partition_rows <= -(-n // row.partition_count) + 1


def test_sort_within_partitions_has_no_shuffle(spark, sf):
    df = o.sort_within_partitions(spark, sf)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert df.count() == spark.read.parquet(f"{sf}/order_lines.parquet").count()


def test_approx_distinct_within_error(spark, sf):
    exact = {r[0]: r[1] for r in o.distinct_skus_per_site(spark, sf).collect()}
    approx = {r[0]: r[1] for r in o.approx_distinct_skus_per_site(spark, sf).collect()}
    assert exact.keys() == approx.keys()
    errs = [abs(approx[k] - v) / v for k, v in exact.items() if v]
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_approx_quantiles_ranks(spark, sf):
    got = {r.ship_mode: r for r in o.approx_price_quantiles(spark, sf).collect()}
    _, vals = duck("""SELECT upper(trim(ship_mode)) m, list(quantity * unit_price ORDER BY quantity * unit_price)
                      FROM (SELECT DISTINCT * FROM order_lines) WHERE quantity IS NOT NULL AND unit_price IS NOT NULL
                      GROUP BY 1""", sf)
    assert {m for m, _ in vals} == set(got)
    for m, xs in vals:
        n = len(xs)
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            v = getattr(got[m], name)
            lo = sum(x < v - 1e-9 for x in xs)
            hi = sum(x <= v + 1e-9 for x in xs)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_ship_mode_refresh_twice_same(spark, sf):
    from lakeside.operators.warehouse import refresh_summary
    from lakeside.session import run_dir, unique_name
    lines = spark.read.parquet(f"{sf}/order_lines.parquet")
    t = unique_name("summary_twice")
    p = run_dir(spark, t)
    first = sorted(rows_of(refresh_summary(spark, t, p, w.ship_mode_counts(lines))), key=str)
    second = sorted(rows_of(refresh_summary(spark, t, p, w.ship_mode_counts(lines))), key=str)
    assert first == second


def test_order_segment_etl_rerun(spark, sf, scratch):
    first = sorted(rows_of(w.order_segment_etl(spark, sf, workdir=f"{scratch}/etl")), key=str)
    second = sorted(rows_of(w.order_segment_etl(spark, sf, workdir=f"{scratch}/etl")), key=str)
    assert first == second


def test_order_lines_are_read_in_small_splits(spark, scratch, monkeypatch):
    from lakeside.sources import tables

    spark.range(0, 40, 1, 40).withColumnRenamed("id", "order_id").write.parquet(f"{scratch}/order_lines.parquet")
    before = spark.conf.getAll
    monkeypatch.setattr(tables, "SPLIT_BYTES", "4m")
    lines = o.sort_within_partitions(spark, scratch)
    assert lines.rdd.getNumPartitions() == 40 and lines.count() == 40
    assert spark.conf.getAll == before and lines.sparkSession is spark


def test_only_quarantined_lines_keep_their_notes(spark, scratch):
    columns = ("order_id long, line_no int, site_id long, order_date string, ship_mode string, sku string, quantity int, "
               "unit_price double, src_bucket string, src_key string, loaded_at timestamp, note string")
    rows = [(i, 1, 1, "2025-01-02", "AIR", "S", quantity, 1.0, "b", "k", None, note)
            for i, quantity in ((1, 1), (2, None)) for note in ("one", "one", "two", None)]
    o.write_checked_order_lines(spark.createDataFrame(rows, columns), f"{scratch}/checked")
    found = sorted((r.outcome, str(r.note)) for r in spark.read.parquet(f"{scratch}/checked").collect())
    assert found == [("quarantine", "None"), ("quarantine", "one"), ("quarantine", "two")] + [("valid", "None")] * 3
