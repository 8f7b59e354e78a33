"""Counting, ranking and reshaping operators.

Everything here is a declarative DataFrame plan: aggregations run with map-side partial
aggregation, so a key holding a third of all rows is combined inside each task before
the shuffle and never lands in one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that a task compares, about.
COMPARED_ROWS = 250_000


def unique_rows(df: DataFrame, least_rows: int | None = None) -> DataFrame:
    """``df`` without exact repeats, compared in tasks of about ``COMPARED_ROWS`` rows.

    A task holds the rows that it compares.  With the number of tasks following the number of rows, larger
    tables need more tasks, not larger ones, and nothing spills.  The row count is one number brought to the driver.
    Few rows are spread over as many tasks as run at once, or over fewer that get about ``least_rows`` each."""
    rows, spread = df.count(), df.sparkSession.sparkContext.defaultParallelism
    if least_rows:
        spread = min(spread, max(1, rows // least_rows))
    tasks = max(spread, -(-rows // COMPARED_ROWS))
    return df.repartition(tasks, *df.columns).distinct()


def distinct_rows(df: DataFrame, keep: Sequence[str], wide: Sequence[str] = ()) -> DataFrame:
    """One row per distinct row of ``df`` (exact repeats collapse), with the ``keep``
    columns.

    Every column takes part in the row's identity, but each ``wide`` column (long free
    text) takes part through its SHA-256 digest and length, so the shuffle carries a
    few dozen bytes instead of the text.  ``keep`` must not name a wide column."""
    wide = [c for c in wide if c in df.columns]
    if set(wide) & set(keep):
        raise ValueError("wide columns are not carried through the de-duplication")
    ident = [F.col(c) for c in df.columns if c not in wide]
    for c in wide:
        ident += [F.sha2(F.col(c), 256).alias(f"_{c}_sha"), F.length(F.col(c)).alias(f"_{c}_len")]
    return unique_rows(df.select(*ident)).select(*keep)


def group_counts(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key combination (null keys form their own group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_distinct_counts(df: DataFrame, key: str, column: str, name: str) -> DataFrame:
    """Exact number of distinct non-null ``column`` values per ``key``.

    Spark plans this as an aggregate on ``(key, column)`` first, so a hot key is spread
    over many tasks by its distinct values before the final per-key count."""
    return df.groupBy(key).agg(F.count_distinct(F.col(column)).alias(name))


def approx_distinct_counts(df: DataFrame, key: str, column: str, name: str, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct count of non-null ``column`` per key with a HyperLogLog
    sketch of ``2**lg_config_k`` buckets (relative standard error about
    ``1.04 / sqrt(2**lg_config_k)``, 1.6% at the default).

    The sketch keeps exact hashed coupons while a group is small and switches to a
    fixed-size register array only as it grows, so the many small keys are counted
    practically exactly and cheaply, and no key's memory grows with its distinct
    values.  Sketches are partially aggregated per task and merged after the shuffle."""
    sketch = F.hll_sketch_agg(F.col(column), lg_config_k)
    return df.groupBy(key).agg(F.hll_sketch_estimate(sketch).cast("long").alias(name))


def key_shares(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows with a non-null key, with their share.

    The total is one number brought to the driver; the per-key counts use partial
    aggregation and stay distributed however many keys there are.  Used to decide which
    keys need salting."""
    keyed = df.where(F.col(key).isNotNull())
    total = keyed.count()
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return (counts.where(F.col("_n") >= F.lit(min_share * total))
            .select(key, (F.col("_n") / F.lit(float(max(total, 1)))).alias("share")))


def extreme_rows(df: DataFrame, by: str, k: int, largest: bool, tiebreak: Sequence[str]) -> DataFrame:
    """Top (``largest``) or bottom ``k`` rows by ``by`` with a deterministic tie-break,
    numbered 1..k in ``rank``.

    ``orderBy().limit()`` runs as a take-ordered: each task keeps its own best ``k`` and
    only those reach the final merge, so no global sort of the input happens."""
    order = [F.col(by).desc() if largest else F.col(by).asc()] + [F.col(c).asc() for c in tiebreak]
    best = df.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def crosstab_counts(df: DataFrame, row: str, column: str, values: Sequence[str]) -> DataFrame:
    """Contingency table of ``row`` against ``column`` with 0 in empty cells.

    Rows with a null in either column are left out.  The column values are given, so
    the pivot needs no extra pass to discover them and the schema is fixed."""
    kept = df.where(F.col(row).isNotNull() & F.col(column).isNotNull())
    wide = kept.groupBy(row).pivot(column, list(values)).agg(F.count(F.lit(1)))
    return wide.select(row, *[F.coalesce(F.col(f"`{v}`"), F.lit(0)).cast("long").alias(v) for v in values])


def sort_rows(df: DataFrame, *by: Column) -> DataFrame:
    """Global sort (range-partitioned shuffle, then a sort in each range)."""
    return df.orderBy(*by)


def sort_partitions(df: DataFrame, *by: Column) -> DataFrame:
    """Sort inside each partition only; no shuffle."""
    return df.sortWithinPartitions(*by)


def limit_rows(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows."""
    return df.limit(n)


def drop_prefixed(df: DataFrame, prefix: str) -> DataFrame:
    """Drop every column whose name starts with ``prefix``."""
    return df.drop(*[c for c in df.columns if c.startswith(prefix)])


def project_columns(df: DataFrame, columns: dict[str, Column | str]) -> DataFrame:
    """Select, rename and add constant columns: ``{output_name: column or source name}``."""
    return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in columns.items()])


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` (null never matches); pushed to the scan."""
    return df.where(F.col(column) == F.lit(value))


def repartition_by_rows(df: DataFrame, rows_per_task: int) -> DataFrame:
    """Spread ``df`` over ``max(1, ceil(rows / rows_per_task))`` partitions (round robin).
    The row count is one number brought to the driver."""
    n = df.count()
    return df.repartition(max(1, -(-n // rows_per_task)))


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))
