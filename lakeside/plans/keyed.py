"""Jobs over the keyed table's change log: first load, upserts per commit, soft and hard
deletes, catalog sync and the commit audit.

The change log holds commit 0 (the bulk load) and later commits of updates, inserts and
deletes.  The table is keyed on ``id``, ordered by ``sk`` and partitioned by
``year``/``month``; see :mod:`lakeside.operators.keyed` for how changes are applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.functions.clean import flag_true
from lakeside.operators import keyed as kt
from lakeside.operators.relational import drop_prefixed
from lakeside.session import run_dir, unique_name
from lakeside.sources.tables import load_table

KEY = ["id"]
ORDER_BY = "sk"
TIEBREAK = "change_id"
PARTITION_BY = ["year", "month"]
TABLE_COLUMNS = ["id", "sk", "txt", "deleted", "commit_no", "commit_time", "year", "month"]
SOFT_DELETE_STAMP = "20250401000000"


def changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change log with the delete flag as a boolean (trimmed, lower-cased 'true')."""
    rc = load_table(spark, tables_dir, "record_changes")
    return rc.select("id", "sk", "txt", flag_true("is_deleted").alias("deleted"), "commit_no", "commit_time",
                     "year", "month", "change_id")


class KeyedTableRun:
    """One keyed table of the catalog, for a job run."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.table = unique_name(name)

    def bulk_insert(self, rows: DataFrame) -> DataFrame:
        return kt.bulk_insert(self.spark, rows.select(*TABLE_COLUMNS), self.table, PARTITION_BY)

    def upsert(self, commit: DataFrame) -> DataFrame:
        return kt.upsert(self.spark, self.table, commit.select(*TABLE_COLUMNS, TIEBREAK), KEY,
                         ORDER_BY, TIEBREAK, PARTITION_BY)

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)


def apply_change_log(spark: SparkSession, tables_dir: str, upto: int | None = None,
                     name: str = "keyed_table") -> KeyedTableRun:
    """Bulk-insert commit 0, then upsert every later commit in commit order (up to
    ``upto``).  The commit numbers are a handful of values brought to the driver."""
    log = changes(spark, tables_dir)
    run = KeyedTableRun(spark, name)
    run.bulk_insert(log.where(F.col("commit_no") == 0))
    commits = sorted(r[0] for r in log.select("commit_no").distinct().collect() if r[0] != 0)
    for c in commits:
        if upto is not None and c > upto:
            break
        run.upsert(log.where(F.col("commit_no") == c))
    return run


_DUCK_DELETED = "coalesce(lower(trim(is_deleted)) = 'true', false)"

BULK_INSERT_PARTITIONED_SQL = f"""
SELECT id, sk, txt, year, month, {_DUCK_DELETED} AS deleted, commit_time,
       'year=' || year || '/month=' || CAST(month AS VARCHAR) AS partition_path
FROM record_changes WHERE commit_no = 0
"""


def bulk_insert_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First load of the keyed table from commit 0, one folder per year and month; the
    rows read back through the catalog with their partition path."""
    run = KeyedTableRun(spark, "keyed_bulk")
    rows = run.bulk_insert(changes(spark, tables_dir).where(F.col("commit_no") == 0))
    return rows.select("id", "sk", "txt", "year", "month", "deleted", "commit_time",
                       kt.partition_path("year", "month").alias("partition_path"))


def _final_sql(max_commit: int | None = None) -> str:
    where = f"WHERE commit_no <= {max_commit}" if max_commit is not None else ""
    return f"""
SELECT id, sk, txt, year, month, {_DUCK_DELETED} AS deleted, commit_no, commit_time FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY sk DESC, commit_no DESC, change_id DESC) AS rn
  FROM record_changes {where}
) WHERE rn = 1"""


UPSERT_ONE_COMMIT_SQL = f"""
SELECT id, sk, txt, year, month, deleted, commit_time FROM ({_final_sql(1)})
"""


def upsert_one_commit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commit 0 loaded, commit 1 upserted: the table's rows."""
    run = apply_change_log(spark, tables_dir, upto=1, name="keyed_upsert")
    return run.rows().select("id", "sk", "txt", "year", "month", "deleted", "commit_time")


KEYED_TABLE_CHANGES_SQL = _final_sql()


def keyed_table_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every commit applied in order: the table's final state, read through the catalog."""
    run = apply_change_log(spark, tables_dir, name="keyed_final")
    return run.rows().select("id", "sk", "txt", "year", "month", "deleted", "commit_no", "commit_time")


SOFT_DELETE_KEYS_SQL = f"""
SELECT id, sk, txt, year, month,
       CASE WHEN id % 10 = 3 THEN true ELSE deleted END AS deleted,
       CASE WHEN id % 10 = 3 THEN '{SOFT_DELETE_STAMP}' ELSE commit_time END AS commit_time
FROM ({_final_sql()})
"""


def soft_delete_keys(spark: SparkSession, tables_dir: str, modulus: int = 10, remainder: int = 3) -> DataFrame:
    """Flag the keys whose id modulo ``modulus`` is ``remainder`` as deleted in the final
    table, with a new commit time; the flagged rows stay readable."""
    run = apply_change_log(spark, tables_dir, name="keyed_soft")
    keys = run.rows().select("id").where(F.pmod("id", F.lit(modulus)) == remainder)
    kt.soft_delete(spark, run.table, keys, KEY, ORDER_BY, PARTITION_BY,
                   {"commit_time": SOFT_DELETE_STAMP})
    return run.rows().select("id", "sk", "txt", "year", "month", "deleted", "commit_time")


HARD_DELETE_KEYS_SQL = f"""
SELECT id, sk, txt, year, month, commit_time FROM ({_final_sql()}) WHERE NOT deleted
"""


def hard_delete_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove the final table's rows whose current state is deleted; partitions left
    empty are dropped from the table."""
    run = apply_change_log(spark, tables_dir, name="keyed_hard")
    kt.hard_delete(spark, run.table, PARTITION_BY)
    return run.rows().select("id", "sk", "txt", "year", "month", "commit_time")


COMMIT_AUDIT_SQL = f"""
SELECT commit_time, deleted, count(*) AS row_count FROM ({_final_sql()}) GROUP BY 1, 2
"""


def commit_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the final table per commit stamp and delete flag."""
    run = apply_change_log(spark, tables_dir, name="keyed_audit")
    return kt.commit_audit(run.rows())


def sync_catalog_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the final keyed table's files afresh: drop the catalog entry, create it
    over the table folder and discover its partitions.  Returns the rows per partition
    as seen through the new entry (year, month, row_count)."""
    run = apply_change_log(spark, tables_dir, name="keyed_sync")
    folder = run_dir(spark, "keyed_snapshot")
    rows = run.rows()
    rows.write.partitionBy(*PARTITION_BY).parquet(folder)
    table = unique_name("keyed_synced")
    kt.sync_catalog(spark, table, folder, rows.schema, PARTITION_BY)
    return spark.table(table).groupBy("year", "month").agg(F.count(F.lit(1)).alias("row_count"))


SYNC_CATALOG_TABLE_SQL = f"""
SELECT year, month, count(*) AS row_count FROM ({_final_sql()}) GROUP BY 1, 2
"""

PARTITION_PATH_TEXT_SQL = """
SELECT change_id, 'year=' || year || '/month=' || CAST(month AS VARCHAR) AS partition_path FROM record_changes
"""


def partition_path_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partition folder text (``year=Y/month=M``) of every change row."""
    rc = load_table(spark, tables_dir, "record_changes")
    return rc.select("change_id", kt.partition_path("year", "month").alias("partition_path"))


DROP_METADATA_COLUMNS_SQL = """
SELECT id, sk, txt, year, month, is_deleted FROM record_changes
"""


def drop_metadata_columns(rows: DataFrame, prefix: str = "_meta_") -> DataFrame:
    """Drop every column whose name starts with ``prefix`` (metadata a table format adds
    to each row) before the rows are re-applied as changes."""
    return drop_prefixed(rows, prefix)


KEYED_TABLE_VERSION_DIFF_SQL = f"""
WITH v AS (SELECT n, id, unnest(w) FROM (
  SELECT n, id, arg_max({{'sk': sk, 'txt': txt, 'year': year, 'month': month, 'deleted': {_DUCK_DELETED}}}, (sk, commit_no, change_id)) AS w
  FROM record_changes, (VALUES (1), (3)) t(n) WHERE commit_no <= n GROUP BY n, id)),
o AS (SELECT * FROM v WHERE n = 1 AND NOT deleted), w AS (SELECT * FROM v WHERE n = 3 AND NOT deleted)
SELECT coalesce(w.id, o.id) AS id, CASE WHEN o.id IS NULL THEN 'insert' WHEN w.id IS NULL THEN 'delete' ELSE 'update' END AS change,
       CASE WHEN w.id IS NULL THEN o.sk ELSE w.sk END AS sk, CASE WHEN w.id IS NULL THEN o.txt ELSE w.txt END AS txt,
       CASE WHEN w.id IS NULL THEN o.year ELSE w.year END AS year, CASE WHEN w.id IS NULL THEN o.month ELSE w.month END AS month
FROM o FULL JOIN w USING (id)
WHERE o.id IS NULL OR w.id IS NULL OR (o.sk, o.txt, o.year, o.month) IS DISTINCT FROM (w.sk, w.txt, w.year, w.month)
"""


def keyed_table_version_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net changes between the keyed table after commit 1 and after commit 3."""
    log = changes(spark, tables_dir)
    old, new = (kt.current_rows(log.where(F.col("commit_no") <= n), KEY, [ORDER_BY, "commit_no", TIEBREAK]) for n in (1, 3))
    return kt.version_diff(old, new, "id", ["sk", "txt", "year", "month"])


KEYED_TABLE_HISTORY_SQL = f"""
WITH best AS (SELECT *, {_DUCK_DELETED} AS deleted FROM record_changes
              QUALIFY row_number() OVER (PARTITION BY id, commit_no ORDER BY sk DESC, change_id DESC) = 1),
won AS (SELECT * FROM best QUALIFY sk >= coalesce(max(sk) OVER (PARTITION BY id ORDER BY commit_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), sk))
SELECT id, sk, txt, year, month, deleted, commit_time, commit_no AS from_commit,
       lead(commit_no) OVER (PARTITION BY id ORDER BY commit_no) AS to_commit FROM won
"""


def keyed_table_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each key, with the commits between which it was the current one."""
    found = kt.versions(changes(spark, tables_dir), "id", ORDER_BY, "commit_no", TIEBREAK)
    return found.select("id", "sk", "txt", "year", "month", "deleted", "commit_time", F.col("commit_no").alias("from_commit"), "to_commit")
