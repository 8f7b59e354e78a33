"""Shard-stream and notice-stream jobs: SQL checks, and stop/restart without loss or
repeats on a multi-batch stream built by the test."""

import time

import pytest
from pyspark.sql import functions as F
from lakeside.plans import streams as ST
from lakeside.streaming import shards as sh
from lakeside.streaming.notices import NoticeRegister
from tests.compare import rows_of


def _land_in_arrival_order(spark, sf, folder, parts=4):
    """Split the records into ``parts`` files by arrival time, written oldest first."""
    recs = spark.read.parquet(f"{sf}/shard_records.parquet")
    lo, hi = recs.agg(F.min("arrival_ts"), F.max("arrival_ts")).first()
    step = (hi - lo) / parts
    for i in range(parts):
        a, b = lo + step * i, lo + step * (i + 1)
        cond = (F.col("arrival_ts") >= a) & ((F.col("arrival_ts") < b) if i < parts - 1 else F.lit(True))
        recs.where(cond).coalesce(1).write.parquet(f"{folder}/part{i}")
        time.sleep(0.05)
    return recs.schema


class _CrashAt(sh.ShardIngest):
    """Stops once at one batch: after its lines are written, before its positions."""

    crash_batch = 2

    def write_positions(self, recs, chunk, batch_id):
        if batch_id == self.crash_batch and not getattr(self, "_crashed", False):
            self._crashed = True
            raise RuntimeError("stopped for the test")
        return super().write_positions(recs, chunk, batch_id)


def test_notice_register_restart_adds_nothing(spark, sf, scratch):
    notices = spark.read.parquet(f"{sf}/file_notices.parquet")
    for i, half in enumerate(notices.randomSplit([0.5, 0.5], seed=7)):
        half.coalesce(1).write.parquet(f"{scratch}/src/part{i}")
        time.sleep(0.05)
    src = lambda: spark.readStream.schema(notices.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/src/*")
    job = NoticeRegister(spark, f"{scratch}/ledger", f"{scratch}/ckpt")
    job.run(src())
    first = sorted(rows_of(job.entries()))
    NoticeRegister(spark, f"{scratch}/ledger", f"{scratch}/ckpt-new").run(src())
    assert sorted(rows_of(job.entries())) == first
    assert len(first) == len(set(first))


def test_union_of_per_shard_folders(spark, sf, scratch):
    recs = spark.read.parquet(f"{sf}/shard_records.parquet")
    recs.write.partitionBy("shard_id").parquet(f"{scratch}/shard_records.parquet")
    streams = ST.shard_streams(spark, scratch)
    assert len(streams) == recs.select("shard_id").distinct().count()
    got = ST.union_shards(spark, scratch)
    assert sorted(rows_of(got), key=str) == sorted(rows_of(recs.select(*ST.RECORD_COLUMNS)), key=str)


def test_notice_register_reads_only_batch_days_and_handles_missing_times(spark, scratch):
    # made-up notices: one without an event time, repeated in a later batch
    rows = [(1, '{"Records": [{"eventTime": "2025-01-02T00:00:00Z", "s3": {"bucket": {"name": "b"}, "object": {"key": "k1"}}}]}'),
            (2, '{"Records": [{"s3": {"bucket": {"name": "b"}, "object": {"key": "k2"}}}]}')]
    schema = "notice_id long, body string"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/src/part0")
    time.sleep(0.05)
    spark.createDataFrame(rows + [(3, rows[0][1])], schema).coalesce(1).write.parquet(f"{scratch}/src/part1")
    src = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/src/*")
    job = NoticeRegister(spark, f"{scratch}/ledger", f"{scratch}/ckpt")
    job.run(src)
    got = sorted(rows_of(job.entries()), key=str)
    assert got == sorted([("b", "k1", "2025-01-02T00:00:00Z", "PENDING"), ("b", "k2", None, "PENDING")], key=str)
    known = job._stored().where(F.col("event_day").isin(["2025-01-02"]))
    assert "PartitionFilters: [isnotnull(event_day" in known._jdf.queryExecution().executedPlan().toString()


def test_ingest_keeps_records_that_arrive_out_of_sequence(spark, scratch):
    import datetime as dt

    # records made up for the test: sequence 5 lands before 3, and 5 comes again
    schema = "shard_id string, seq_no string, sub_seq long, arrival_ts timestamp, partition_key string, payload binary"
    for n, seq in enumerate(["5", "3", "5"]):
        row = ("s", seq, 0, dt.datetime(2025, 1, 9), "p", bytearray(f"line {seq}".encode()))
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(f"{scratch}/src/part{n}")
        time.sleep(0.05)
    job = sh.ShardIngest(spark, f"{scratch}/lines", f"{scratch}/ledger", f"{scratch}/ckpt")
    job.run(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/src/*"))
    assert sorted(r.line for r in job.lines().collect()) == ["line 3", "line 5"]
    assert [r.checkpoint for r in job._latest()[1].collect()] == ["5"]


def test_positions_after_each_day_survive_a_stop(spark, sf, scratch):
    schema = _land_in_arrival_order(spark, sf, f"{scratch}/src")

    def positions(name, crash):
        job = _CrashAt(spark, f"{scratch}/{name}/lines", f"{scratch}/{name}/ledger", f"{scratch}/{name}/ckpt")
        job.crash_batch = crash
        for _ in range(2 if crash else 1):
            try:
                job.run(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/src/*"))
            except Exception:
                assert crash
        return sorted(rows_of(job.positions_by_day(ST.ORIGIN)))

    whole = positions("once", None)
    assert whole == positions("stopped", 2)
    # the last day has a row for every shard, at its furthest record
    last = max(r[1] for r in whole)
    recs = spark.read.parquet(f"{sf}/shard_records.parquet").select("shard_id", "seq_no").distinct().collect()
    furthest = {s: max(int(r.seq_no) for r in recs if r.shard_id == s) for s in {r.shard_id for r in recs}}
    assert {r[0]: int(r[2]) for r in whole if r[1] == last} == furthest
