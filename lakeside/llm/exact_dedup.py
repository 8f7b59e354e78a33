"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Texts count as equal when they are identical after lower-casing A to Z; a null text counts
as an empty one.  Only documents that share both length and prefix with another one have
their whole text hashed for the comparison, and only ids and hashes are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.llm.common import ascii_lower, keeping_columns, saved, side

#: Characters of a text that the second refinement compares.
PREFIX = 256


def text_digest(text: str = "text") -> Column:
    """SHA-256 of the text as it is compared, in lower-case hexadecimal digits."""
    return F.sha2(ascii_lower(F.coalesce(F.col(text), F.lit(""))), 256)


def mark_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``keep_id``, ``group_size``, ``kept`` and ``keep_rows``.

    ``keep_id`` is the largest id among the rows of equal text, ``group_size`` their number.
    ``kept`` marks the rows that carry ``keep_id``; ``keep_rows`` says how many do, more than
    one only where an id repeats.  Null ids are below all others.  Columns of ``docs`` that
    have one of these names are replaced; all other columns are left as they are.
    """
    docs = docs.drop("keep_id", "group_size", "kept", "keep_rows")
    whole = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.withColumns({
        "_bytes": F.octet_length(whole),
        "_prefix": F.xxhash64(ascii_lower(F.substring(whole, 1, PREFIX))),
    })
    sizes = keyed.groupBy("_bytes", "_prefix").agg(F.count("*").alias("_n"))
    by_length = sizes.groupBy("_bytes").agg(F.sum("_n").alias("_same_length")).where("_same_length > 1")
    shared = saved(spark, sizes.join(by_length, "_bytes", "left_semi").where("_n > 1")
                   .select("_bytes", "_prefix", F.lit(True).alias("_shared")), "shared-prefixes")
    tagged = keyed.join(side(shared), ["_bytes", "_prefix"], "left").withColumn(
        "_digest", F.when(F.col("_shared"), F.unhex(text_digest(text))))
    groups = saved(spark, (
        tagged.where("_shared").groupBy("_digest", F.col(id_col).alias("_id")).agg(F.count("*").alias("_rows"))
        .groupBy("_digest").agg(F.max(F.struct("_id", "_rows")).alias("_top"), F.sum("_rows").alias("_size"))
        .where("_size > 1")), "equal-texts")
    single = F.col("_size").isNull()
    return (
        tagged.join(side(groups), "_digest", "left")
        .withColumns({
            "keep_id": F.when(single, F.col(id_col)).otherwise(F.col("_top._id")),
            "group_size": F.coalesce("_size", F.lit(1)).cast("long"),
            "keep_rows": F.when(single, F.lit(1)).otherwise(F.col("_top._rows")).cast("long"),
        })
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id")))
        .drop("_bytes", "_prefix", "_shared", "_digest", "_top", "_size")
    )


def drop_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of equal texts, with the columns of ``docs``: the row with the
    largest id, and any one of them where that id repeats."""
    def once(rows: DataFrame) -> DataFrame:
        marked = mark_duplicates(spark, rows, id_col, text).where("kept")
        repeated = marked.where("keep_rows > 1").withColumn("_digest", text_digest(text))
        return marked.where("keep_rows = 1").unionByName(repeated.dropDuplicates([id_col, "_digest"]).drop("_digest"))

    return keeping_columns(docs, ["keep_id", "group_size", "kept", "keep_rows"], once)
