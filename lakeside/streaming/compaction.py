"""Merging the many small files that a stream leaves behind.

Readers use a view.  The merged files are written beside the small ones, and the view is
then replaced in one step: a reader sees all rows of either the small or the merged files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.operators.layout import merge_files, scan_with_lineage
from lakeside.session import run_dir


def show_files(spark: SparkSession, view: str, path: str) -> None:
    """Let ``view`` read the Parquet files of ``path``, in place of those it read before."""
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{path}`")


def file_counts(spark: SparkSession, path: str, day: str) -> DataFrame:
    """``line_count`` and ``files`` behind each value of ``day``."""
    return scan_with_lineage(spark, path).groupBy(day).agg(
        F.count(F.lit(1)).alias("line_count"), F.count_distinct("_file").alias("files"))


def compact_files(spark: SparkSession, path: str, view: str, day: str, id_cols: Sequence[str],
                  rows_per_file: int = 1_000_000) -> tuple[str, DataFrame]:
    """Merge the files of ``path`` so that each ``day`` has at most one for each started
    ``rows_per_file`` rows, and switch ``view`` to them.

    Returns the new folder, and ``day``, ``line_count``, ``files_before`` and ``files_after``.  The
    small files stay for readers that are still at work on them; whoever made them removes them."""
    merged = run_dir(spark, "compacted")
    merge_files(spark.read.parquet(path), day, merged, id_cols, rows_per_file)
    before = file_counts(spark, path, day).select(F.col(day).alias("_day"), F.col("files").alias("files_before"))
    after = file_counts(spark, merged, day)
    report = after.join(before, after[day].eqNullSafe(before["_day"])).select(
        day, "line_count", "files_before", F.col("files").alias("files_after"))
    show_files(spark, view, merged)
    return merged, report
