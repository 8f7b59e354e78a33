"""Keyed, partitioned Parquet tables with upserts and deletes.

A keyed table is a catalog table partitioned by the partition columns.  Every change overwrites only the
partitions that it touches, by Spark's dynamic partition overwrite: the new files are written
aside and take the place of the old ones when the job commits.  Partitions left without rows are
dropped.  Untouched partitions are neither read nor rewritten, and nothing but partition values
reaches the driver.  A table has one writer at a time; a reader at work during a commit may have to start again.

Row rule for a change: per key, the row with the highest ordering value wins; on equal
ordering an incoming change beats the stored row, and among one commit's own changes the
one with the largest change id wins.  A delete is an upsert of a row flagged deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_INCOMING = "_incoming"


def partition_path(*columns: str) -> F.Column:
    """Partition folder text such as ``year=2019/month=7`` for the given columns."""
    parts = []
    for i, c in enumerate(columns):
        parts.append(F.lit(("/" if i else "") + f"{c}="))
        parts.append(F.col(c).cast("string"))
    return F.concat(*parts)


def _spec_sql(row, partition_by: Sequence[str], schema: StructType) -> str:
    items = []
    for c in partition_by:
        v = row[c]
        t = schema[c].dataType.simpleString()
        if v is None:
            raise ValueError(f"null partition value in {c}")
        if t == "string":
            text = str(v).replace("\\", "\\\\").replace("'", "\\'")
            items.append(f"{c}='{text}'")
        else:
            items.append(f"{c}={v}")
    return ", ".join(items)


def sync_catalog(spark: SparkSession, table: str, path: str, schema: StructType,
                 partition_by: Sequence[str]) -> None:
    """Drop any old catalog entry for ``table`` and register the Parquet folder ``path``
    with its partitions discovered, so reads see every partition."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    data_cols = [f for f in schema.fields if f.name not in partition_by]
    part_cols = [schema[c] for c in partition_by]
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols + part_cols)
    spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet PARTITIONED BY ({', '.join(partition_by)}) "
              f"LOCATION '{path}'")
    spark.catalog.recoverPartitions(table)


def bulk_insert(spark: SparkSession, rows: DataFrame, table: str, partition_by: Sequence[str]) -> DataFrame:
    """First load: the new table ``table`` holds ``rows``, in a folder for each partition."""
    data = [c for c in rows.columns if c not in partition_by]
    (rows.select(*data, *partition_by).hint("rebalance", *partition_by).write.partitionBy(*partition_by)
     .option("partitionOverwriteMode", "dynamic").format("parquet").saveAsTable(table))
    return spark.table(table)


def pick_winners(stored: DataFrame, incoming: DataFrame, key: Sequence[str], order_by: str,
                 tiebreak: str) -> DataFrame:
    """Per key, the winning row of ``stored`` and ``incoming`` (same columns except
    ``tiebreak``, which only ``incoming`` has): highest ``order_by``, then incoming over
    stored, then the largest ``tiebreak``.

    One aggregation keyed on the record key; keys are unique per row in the table, so no
    key is hot."""
    payload = [c for c in stored.columns if c not in key]
    a = stored.select(*key, *payload, F.lit(0).alias(_INCOMING), F.lit(None).cast("long").alias(tiebreak))
    b = incoming.select(*key, *payload, F.lit(1).alias(_INCOMING), F.col(tiebreak).cast("long"))
    both = a.unionByName(b)
    best = both.groupBy(*key).agg(
        F.max_by(F.struct(*payload), F.struct(order_by, _INCOMING, tiebreak)).alias("_w"))
    return best.select(*key, *[F.col("_w")[c].alias(c) for c in payload])


def _overwrite(spark: SparkSession, table: str, partition_by: Sequence[str], touched: list, rows: DataFrame, left: DataFrame) -> DataFrame:
    """Let ``rows`` be all that the ``touched`` partitions hold; ``left`` has the partition values of ``rows``."""
    schema = spark.table(table).schema
    filled = {tuple(r) for r in left.select(*partition_by).distinct().collect()}
    # rebalance on the partition columns: few files per partition, a hot partition still split
    rows.select(*schema.names).hint("rebalance", *partition_by).write.mode("overwrite").insertInto(table)
    for row in touched:
        if tuple(row[c] for c in partition_by) not in filled:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({_spec_sql(row, partition_by, schema)})")
    return spark.table(table)


def _touched_filter(touched: list, partition_by: Sequence[str], schema: StructType):
    """True for rows of the ``touched`` partitions; one look-up, which also prunes the others."""
    values = [F.struct(*[F.lit(r[p]).cast(schema[p].dataType).alias(p) for p in partition_by]) for r in touched]
    return F.struct(*partition_by).isin(values)


def upsert(spark: SparkSession, table: str, changes: DataFrame, key: Sequence[str],
           order_by: str, tiebreak: str, partition_by: Sequence[str]) -> DataFrame:
    """Apply one commit of ``changes`` to ``table``: insert new keys, replace stored rows
    that lose to a change, and move keys whose partition changed.

    Only the key and partition columns of the stored table are scanned to find the
    touched partitions; only those partitions are read in full and rewritten."""
    current = spark.table(table)
    schema = current.schema
    change_keys = changes.select(*key).distinct()
    stored_hits = current.select(*key, *partition_by).join(change_keys, list(key), "left_semi")
    touched = (stored_hits.select(*partition_by)
               .unionByName(changes.select(*partition_by)).distinct().collect())
    if not touched:
        return current
    base = current.where(_touched_filter(touched, partition_by, schema))
    incoming = changes.select(*schema.names, tiebreak)
    winners = pick_winners(base, incoming, key, order_by, tiebreak)
    narrow = [*key, order_by, *partition_by]
    left = pick_winners(base.select(*narrow), incoming.select(*narrow, tiebreak), key, order_by, tiebreak)
    return _overwrite(spark, table, partition_by, touched, winners, left)


def soft_delete(spark: SparkSession, table: str, keys: DataFrame, key: Sequence[str],
                order_by: str, partition_by: Sequence[str], stamp: dict) -> DataFrame:
    """Flag the stored rows of ``keys`` as deleted and give them the ``stamp`` columns
    (e.g. a new commit time); the rows stay readable.  Done as an upsert whose changes
    are the flagged rows, which win because incoming rows win ties."""
    current = spark.table(table)
    flagged = current.join(keys.select(*key).distinct(), list(key), "left_semi").withColumn("deleted", F.lit(True))
    for c, v in stamp.items():
        flagged = flagged.withColumn(c, F.lit(v).cast(current.schema[c].dataType))
    flagged = flagged.withColumn("_change", F.lit(0).cast("long"))
    return upsert(spark, table, flagged, key, order_by, "_change", partition_by)


def hard_delete(spark: SparkSession, table: str, partition_by: Sequence[str],
                keys: DataFrame | None = None, key: Sequence[str] = ()) -> DataFrame:
    """Remove rows: those of ``keys`` when given, otherwise those flagged deleted.

    Partitions holding removed rows are rewritten without them; a partition left empty
    is dropped from the catalog and from storage."""
    current = spark.table(table)
    schema = current.schema
    if keys is None:
        doomed = current.where(F.col("deleted"))
    else:
        doomed = current.join(keys.select(*key).distinct(), list(key), "left_semi")
    touched = doomed.select(*partition_by).distinct().collect()
    if not touched:
        return current
    base = current.where(_touched_filter(touched, partition_by, schema))
    if keys is None:
        kept = base.where(~F.col("deleted"))
    else:
        kept = base.join(keys.select(*key).distinct(), list(key), "left_anti")
    return _overwrite(spark, table, partition_by, touched, kept, kept)


def versions(log: DataFrame, key: str, order_by: str, commit: str, tiebreak: str) -> DataFrame:
    """Every version that each key has had: the changes of ``log`` that won, with ``to_commit``, the commit that
    gave the key its next version.

    One change can win in each commit.  It does if no earlier commit had a higher ordering value."""
    values = [c for c in log.columns if c not in (key, commit)]
    best = log.groupBy(key, commit).agg(F.max_by(F.struct(*values), F.struct(order_by, tiebreak)).alias("_w"))
    by_commit = Window.partitionBy(key).orderBy(commit)
    before = F.max(f"_w.{order_by}").over(by_commit.rowsBetween(Window.unboundedPreceding, -1))
    won = best.withColumn("_before", before).where(F.col("_before").isNull() | (F.col(f"_w.{order_by}") >= F.col("_before")))
    return won.select(key, commit, "_w.*", F.lead(commit).over(by_commit).alias("to_commit"))


def current_rows(log: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The rows that a table holds once every change in ``log`` has been applied: per key, the
    change that is last by ``order``."""
    values = [c for c in log.columns if c not in key]
    last = log.groupBy(*key).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_w"))
    return last.select(*key, *[F.col("_w")[c].alias(c) for c in values])


def version_diff(old: DataFrame, new: DataFrame, key: str, values: Sequence[str], flag: str = "deleted") -> DataFrame:
    """What turns the visible rows of ``old`` into those of ``new``: ``key``, ``change`` (insert,
    update or delete) and the new values, or the old ones of a deleted row."""
    sides = [df.where(~F.col(flag)).select(key, F.struct(*values).alias(name)) for df, name in ((old, "_old"), (new, "_new"))]
    both = sides[0].join(sides[1], key, "full")
    change = F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete").otherwise("update")
    return (both.where(~F.col("_old").eqNullSafe(F.col("_new"))).withColumn("_row", F.coalesce("_new", "_old"))
            .select(key, change.alias("change"), *[F.col("_row")[c].alias(c) for c in values]))


def commit_audit(table_rows: DataFrame, stamp: str = "commit_time", flag: str = "deleted") -> DataFrame:
    """Current rows per commit stamp and delete flag."""
    return table_rows.groupBy(stamp, flag).agg(F.count(F.lit(1)).alias("row_count"))
