"""Shards along a Hilbert curve through several metadata columns.

Every column is cut into ranges that hold about equally many rows.  The curve visits
the cells of that grid so that neighbours on the curve are neighbours in all columns; a
run of the curve therefore has narrow ranges of every column, which lets a reader skip most
files on a filter on any of them.  Shards are runs of equal length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeside.llm.common import saved, side

#: Bits per column: each is cut into 2 ** BITS ranges.
BITS = 4
#: Rows that one task numbers.
RUN_ROWS = 200_000


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of the rows of ``cells``, an array of whole numbers
    below ``2 ** bits`` with one column per dimension."""
    axes = cells.astype(np.int64).T.copy()
    dims = len(axes)
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for axis in axes:
            on = (axis & bit) != 0
            swap = np.where(on, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(on, low, swap)
            axis ^= swap
    for i in range(1, dims):
        axes[i] ^= axes[i - 1]
    flip = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    axes ^= flip
    out = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            out = out << 1 | axis >> level & 1
    return out


def _as_number(df: DataFrame, column: str) -> Column:
    """A column as a number to cut into ranges; equal texts give equal numbers, in a fixed
    pseudo-random order."""
    if dict(df.dtypes)[column] == "string":
        return F.pmod(F.xxhash64(column), F.lit(1 << 20)).cast("double")
    return F.col(column).cast("double")


def hilbert_shards(spark: SparkSession, docs: DataFrame, dimensions: list[str], shards: int,
                   id_col: str = "doc_id", bits: int = BITS) -> DataFrame:
    """Every row of ``docs`` with ``curve_index``, ``shard`` (from 0) and ``slot``, its place in
    the shard (from 0, without gaps).

    Shards differ by one row at most.  Numbers are cut at their quantiles; a text column's
    values are put in a fixed pseudo-random order first, so that equal values stay together.
    Nulls and NaN share the first range.  Rows in the same cell follow by id; which of
    several rows with the same id comes first is open.  Columns of ``docs`` with one of the
    three names are replaced.
    """
    docs = docs.drop("curve_index", "shard", "slot")
    numbers = {f"_d{i}": _as_number(docs, c) for i, c in enumerate(dimensions)}
    keyed = docs.withColumns({k: F.when(~F.isnan(v), v) for k, v in numbers.items()})
    at = [i / 2**bits for i in range(1, 2**bits)]
    cuts = keyed.agg(*[F.percentile_approx(k, at, 10_000).alias(k) for k in numbers]).first()

    def cell(k: str) -> Column:
        above = [F.when(F.col(k) > F.lit(float(c)), 1).otherwise(0) for c in cuts[k] or []]
        return sum(above, F.lit(0))

    @F.pandas_udf("long")
    def curve(*cells: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.stack([c.to_numpy() for c in cells], axis=1), bits))

    placed = keyed.withColumn("curve_index", curve(*[cell(k) for k in numbers])).drop(*numbers)
    # a cell may hold a large part of all rows: it is numbered in slices of the id's hash
    total = placed.groupBy("curve_index").agg(F.count("*").alias("_rows"))
    slices = saved(spark, total.select("curve_index", F.ceil(F.col("_rows") / RUN_ROWS).cast("int").alias("_slices")), "cells")
    sliced = placed.join(side(slices), "curve_index").withColumn("_slice", F.pmod(F.xxhash64(id_col), F.col("_slices")))
    counts = sliced.groupBy("curve_index", "_slice").agg(F.count("*").alias("_rows"))
    before = Window.orderBy("curve_index", "_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = saved(spark, counts.select(
        "curve_index", "_slice", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"),
        F.sum("_rows").over(Window.partitionBy()).alias("_all")), "cell-starts")
    place = F.row_number().over(Window.partitionBy("curve_index", "_slice").orderBy(id_col)) - 1
    rank = F.col("_start") + place
    # shard s holds the ranks from ceil(s * all / shards) on
    shard = F.floor(F.col("_rank") * shards / F.col("_all")).cast("int")
    first = F.ceil(F.col("shard") * F.col("_all") / shards)
    return (
        sliced.join(side(starts), ["curve_index", "_slice"]).withColumn("_rank", rank)
        .withColumn("shard", shard).withColumn("slot", (F.col("_rank") - first).cast("long"))
        .drop("_slices", "_slice", "_start", "_all", "_rank")
    )
