"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.session import run_dir

#: Rows up to which a narrow table (a few numbers per row) is sent whole to every task.
BROADCAST_ROWS = 2_000_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def saved(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the cluster's shared storage and read again.

    Later steps start from the files, so a lost executor costs no earlier work."""
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A narrow saved table as one side of a join: broadcast if it has at most ``rows``
    rows, else left to a shuffled join, which splits skewed keys at run time."""
    return F.broadcast(df) if df.count() <= rows else df


def keeping_columns(docs: DataFrame, added: Sequence[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``step`` makes of ``docs``, with the columns of ``docs`` and their values, even where ``step`` adds
    columns of the same names (``added``)."""
    own = {c: f"_own_{c}" for c in added if c in docs.columns}
    return step(docs.withColumnsRenamed(own)).select([F.col(f"`{own.get(c, c)}`").alias(c) for c in docs.columns])


def ascii_lower(text: Column) -> Column:
    """The text with A to Z in lower case and every other character as it is."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def unit_interval(hashed: Column) -> Column:
    """A 64-bit hash as a number from 0 (included) to 1 (excluded)."""
    return F.shiftrightunsigned(hashed, 11).cast("double") * F.lit(2.0**-53)
