"""Small hand-made cases for offsets, idle detection, owner tags and typed tables.
All rows are made up for the tests."""

import datetime as dt
import decimal
from lakeside.operators import metrics as mx
from lakeside.operators import warehouse as wh
from lakeside.streaming import shards as sh
from tests.compare import rows_of

UTC = dt.timezone.utc
LEDGER = "lease_key string, batch_id long, checkpoint string, checkpoint_sub_seq long, expiry long"
RECORDS = "shard_id string, seq_no string, sub_seq long"


def test_resume_positions(spark):
    recs = spark.createDataFrame([("s0", "9", 0), ("s0", "10", 0), ("s0", "10", 1), ("s1", "5", 0), ("s2", "1", 0)], RECORDS)
    # empty ledger: every record
    empty = spark.createDataFrame([], LEDGER)
    assert sh.after_positions(recs, sh.saved_positions(empty)).count() == 5
    led = spark.createDataFrame([
        ("s0", 1, "10", 0, 100),   # s0 at (10, 0) in batch 1
        ("s1", 0, "4", 0, 100),    # s1 absent from batch 1: its batch-0 position counts
        ("s2", 1, "7", 0, 10),     # expired at time 50
    ], LEDGER)
    got = sorted(rows_of(sh.after_positions(recs, sh.saved_positions(led, as_of_epoch=50)).select(*sh.KEY)))
    # "10" > "9" numerically even though it is shorter text
    assert got == [("s0", "10", 1), ("s1", "5", 0), ("s2", "1", 0)]


def test_record_offsets_per_batch(spark):
    recs = spark.createDataFrame([("s0", "9", 3, 0), ("s0", "10", 0, 0), ("s0", "10", 2, 0), ("s1", "5", 0, 1)],
                                 RECORDS + ", b long")
    origin = dt.datetime(2025, 1, 1, tzinfo=UTC)
    got = sorted(rows_of(sh.record_offsets(recs, "b", origin, 86400)))
    end0 = int(origin.timestamp()) + 86400
    assert got == [("s0", 0, "10", 2, end0 + 630000), ("s1", 1, "5", 0, end0 + 86400 + 630000)]


def test_idle_rules(spark):
    as_of = dt.datetime(2025, 4, 1, tzinfo=UTC)
    created = as_of - dt.timedelta(days=1)
    clusters = spark.createDataFrame([
        ("idle", "n1", "WAITING", created, False), ("gap", "n2", "WAITING", created, False),
        ("busy", "n3", "WAITING", created, False), ("protected", "n4", "WAITING", created, True),
        ("old", "n5", "WAITING", as_of - dt.timedelta(days=40), False), ("running", "n6", "RUNNING", created, False),
        ("nullflag", "n7", "WAITING", created, None)],
        "cluster_id string, cluster_name string, state string, created_at timestamp, termination_protected boolean")
    pts = []
    for cid in ["idle", "gap", "busy", "protected", "old", "running", "nullflag"]:
        for k in range(1, 7):
            if cid == "gap" and k == 3:
                continue
            ts = as_of - dt.timedelta(minutes=5 * k)
            pts.append((cid, "AppsRunning", ts, 1.0 if (cid == "busy" and k == 2) else 0.0, ts))
    pts.append(("idle", "AppsRunning", as_of - dt.timedelta(minutes=5), 0.0, as_of))  # repeated slot
    metrics = spark.createDataFrame(pts, "cluster_id string, metric string, ts timestamp, value double, received_at timestamp")
    got = sorted(r.cluster_id for r in mx.idle_entities(clusters, metrics, as_of).collect())
    assert got == ["idle", "nullflag"]
    unprotected = sorted(r.cluster_id for r in mx.idle_entities(clusters, metrics, as_of, honor_protection=False).collect())
    assert unprotected == ["idle", "nullflag", "protected"]


def test_external_table_keeps_types(spark, scratch):
    df = spark.createDataFrame([(1, 2.5, "a", decimal.Decimal("1.23"), dt.datetime(2025, 1, 1, tzinfo=UTC)),
                                (None, None, None, None, None)],
                               "i long, d double, s string, m decimal(10,2), t timestamp")
    back = wh.save_external_table(spark, df, "typed_external_check", f"{scratch}/t")
    assert back.schema == df.schema
    assert sorted(rows_of(back), key=str) == sorted(rows_of(df), key=str)
    assert "typed_external_check" in [t.name for t in spark.catalog.listTables()]
