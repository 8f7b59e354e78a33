"""Keyed-table jobs: upserts, deletes and audits checked against SQL over the change log."""

import glob
import os
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from lakeside.operators import keyed as kt
from lakeside.plans import keyed as k
from tests.compare import assert_same, rows_of

CASES = [
    (k.bulk_insert_partitioned, k.BULK_INSERT_PARTITIONED_SQL),
    (k.upsert_one_commit, k.UPSERT_ONE_COMMIT_SQL),
    (k.keyed_table_changes, k.KEYED_TABLE_CHANGES_SQL),
    (k.soft_delete_keys, k.SOFT_DELETE_KEYS_SQL),
    (k.hard_delete_keys, k.HARD_DELETE_KEYS_SQL),
    (k.commit_audit, k.COMMIT_AUDIT_SQL),
    (k.sync_catalog_table, k.SYNC_CATALOG_TABLE_SQL),
    (k.keyed_table_version_diff, k.KEYED_TABLE_VERSION_DIFF_SQL),
    (k.partition_path_text, k.PARTITION_PATH_TEXT_SQL),
    (k.keyed_table_history, k.KEYED_TABLE_HISTORY_SQL),
]


def _parts(run):
    """Partitions that the catalog lists for the table."""
    return {r[0] for r in run.spark.sql(f"SHOW PARTITIONS {run.table}").collect()}


def _files(run):
    """The data files of each partition folder in storage."""
    place = run.spark.sql(f"DESCRIBE EXTENDED {run.table}").where("col_name = 'Location'").first().data_type
    folders = glob.glob(f"{place.removeprefix('file:')}/year=*/month=*")
    return {"/".join(unquote(f).split("/")[-2:]): sorted(os.listdir(f)) for f in folders}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), sql, sf)


def test_hard_delete_drops_emptied_partition(spark, sf):
    run = k.apply_change_log(spark, sf, name="keyed_hard_check")
    kt.hard_delete(spark, run.table, k.PARTITION_BY)
    parts = _parts(run)
    assert parts and "year=2019/month=1" not in parts
    # storage holds exactly the partitions that the table lists
    assert set(_files(run)) == parts


def test_history_gives_the_table_after_each_commit(spark, sf):
    history = k.keyed_table_history(spark, sf).drop("from_commit", "to_commit")
    for c in (0, 1, 2, 3):
        then = k.keyed_table_history(spark, sf).where(f"from_commit <= {c} and (to_commit is null or to_commit > {c})").select(history.columns)
        run = k.apply_change_log(spark, sf, upto=c, name="keyed_then")
        assert sorted(rows_of(then), key=str) == sorted(rows_of(run.rows().select(history.columns)), key=str)


def test_upsert_twice_is_idempotent(spark, sf):
    log = k.changes(spark, sf)
    run = k.KeyedTableRun(spark, "keyed_twice")
    run.bulk_insert(log.where("commit_no = 0"))
    run.upsert(log.where("commit_no = 1"))
    once = sorted(rows_of(run.rows()), key=str)
    run.upsert(log.where("commit_no = 1"))
    assert sorted(rows_of(run.rows()), key=str) == once


def test_rules_on_small_rows(spark):
    run = k.KeyedTableRun(spark, "keyed_small")
    cols = "id long, sk long, txt string, deleted boolean, commit_no int, commit_time string, year string, month long"
    base = spark.createDataFrame([
        (1, 10, "a", False, 0, "t0", "2019", 1),
        (2, 10, "b", False, 0, "t0", "2019", 1),
        (3, 10, "c", False, 0, "t0", "2019", 2),
        (4, 10, "d", False, 0, "t0", "2020", 1),
    ], cols)
    run.bulk_insert(base)
    ch = spark.createDataFrame([
        (1, 11, "a-newer", False, 1, "t1", "2019", 1, 100),   # newer: wins
        (2, 10, "b-tied", False, 1, "t1", "2019", 1, 101),    # tie: incoming wins
        (2, 10, "b-tied-2", False, 1, "t1", "2019", 1, 102),  # larger change id wins among ties
        (3, 9, "c-stale", True, 1, "t1", "2019", 2, 103),     # stale delete ignored
        (4, 12, "d-moved", False, 1, "t1", "2021", 3, 104),   # moves partition
        (5, 1, "e-new", None, 1, "t1", "2019", 1, 105),       # new key
    ], cols + ", change_id long")
    run.upsert(ch.withColumn("deleted", F.coalesce("deleted", F.lit(False))))
    got = {r.id: (r.txt, r.commit_time, r.year, r.month) for r in run.rows().collect()}
    assert got == {1: ("a-newer", "t1", "2019", 1), 2: ("b-tied-2", "t1", "2019", 1),
                   3: ("c", "t0", "2019", 2), 4: ("d-moved", "t1", "2021", 3), 5: ("e-new", "t1", "2019", 1)}
    parts = _parts(run)
    assert "year=2020/month=1" not in parts and "year=2021/month=3" in parts


def test_partition_values_with_special_signs_survive_an_upsert(spark):
    run = k.KeyedTableRun(spark, "keyed_signs")
    cols = "id long, sk long, txt string, deleted boolean, commit_no int, commit_time string, year string, month long"
    values = ["R&D", "a,b", "with space", "größe", "50%", "it's"]
    run.bulk_insert(spark.createDataFrame([(i, 1, "old", False, 0, "t0", v, 1) for i, v in enumerate(values)], cols))
    changes = [(i, 2, "new", False, 1, "t1", v, 1, i) for i, v in enumerate(values)]
    run.upsert(spark.createDataFrame(changes, cols + ", change_id long"))
    assert sorted((r.id, r.txt, r.year) for r in run.rows().collect()) == [(i, "new", v) for i, v in enumerate(values)]
    # a commit that touches one partition leaves the files of all others in place
    before = _files(run)
    run.upsert(spark.createDataFrame([(0, 3, "newer", False, 2, "t2", "R&D", 1, 9)], cols + ", change_id long"))
    after = _files(run)
    assert {p for p in before if before[p] != after[p]} == {"year=R&D/month=1"} and len(after) == len(values)
    assert sorted((r.id, r.txt) for r in run.rows().collect()) == [(0, "newer"), *[(i, "new") for i in range(1, 6)]]
