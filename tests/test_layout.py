"""Bucketed and salted layouts: results against SQL, pruning in the plan, file caps."""

import os
import math
import re

import pytest
from tests.compare import  rows_of


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_compacted_files_keep_their_rows(spark, scratch):
    from lakeside.streaming.compaction import compact_files, show_files

    # made-up rows: 250 on one day in many files, 3 on another, and 1 without a day
    rows = [(i, f"line {i}", "a" if i < 250 else "b" if i < 253 else None) for i in range(254)]
    path = f"{scratch}/small"
    spark.createDataFrame(rows, "n long, line string, day string").repartition(12, "n").write.partitionBy("day").parquet(path)
    show_files(spark, "compaction_check", path)
    reader = spark.table("compaction_check")
    for _ in range(2):  # merging again changes nothing
        path, report = compact_files(spark, path, "compaction_check", "day", ["n"], rows_per_file=100)
        found = {r.day: r for r in report.collect()}
        assert {d: r.line_count for d, r in found.items()} == {"a": 250, "b": 3, None: 1}
        assert 1 <= found["a"].files_after <= 3 and found["b"].files_after == found[None].files_after == 1
        assert sorted(rows_of(spark.table("compaction_check"))) == sorted(rows_of(reader)) == sorted(rows)
