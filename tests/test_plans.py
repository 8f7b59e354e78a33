"""Physical-plan properties: pushdown, pruning, join strategy, and Python stages."""

import re

import pytest

from lakeside.plans import  orders, streams, text


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_reaches_the_scan(spark, sf):
    p = plan(orders.hot_site_orders(spark, sf))
    assert "EqualTo(site_id,1000500000005)" in p


def test_only_needed_columns_are_read(spark, sf):
    assert "ReadSchema: struct<site_id:bigint>" in plan(orders.site_line_counts(spark, sf))
    assert "ReadSchema: struct<order_id:bigint>" in plan(orders.order_bucket_balance(spark, sf))
    assert re.search(r"ReadSchema: struct<site_id:bigint,sku:string>", plan(orders.distinct_skus_per_site(spark, sf)))


def test_hot_key_is_pre_aggregated_by_value(spark, sf):
    p = plan(orders.distinct_skus_per_site(spark, sf))
    assert re.search(r"HashAggregate\(keys=\[site_id#\d+L, sku#\d+\]", p)


def test_sentiment_is_arrow_batched(spark, sf):
    assert "MapInPandas" in plan(text.review_sentiment_batches(spark, sf))


def test_wide_text_is_not_shuffled_for_dedup(spark, sf):
    p = plan(orders.approx_price_quantiles(spark, sf))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", p)
    assert exchanges and not any(re.search(r"(^|[ ,])note#", e) for e in exchanges)
    assert any("_note_sha" in e for e in exchanges)
