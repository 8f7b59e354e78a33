"""Jobs over the sharded byte stream and the notice stream: per-shard union, offsets
per arrival batch, resuming from saved offsets, recoverable ingest and continuous
ledger registration."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.session import run_dir
from lakeside.sources.tables import load_table, partition_folders, stream_table, table_path
from lakeside.streaming import shards as sh
from lakeside.streaming.notices import NoticeRegister
from lakeside.streaming.sinks import read_batches, run_until_done, write_batch

ORIGIN = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
DAY = 86400
SHARED_STREAMS = 4
RESUME_UPTO_BATCH = 44
RESUME_AS_OF = dt.datetime(2025, 2, 20, tzinfo=dt.timezone.utc)
RECORD_COLUMNS = ["shard_id", "seq_no", "sub_seq", "arrival_ts", "partition_key", "payload"]


UNION_SHARDS_SQL = "SELECT * FROM shard_records"


def shard_streams(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    """The shards as several streams.  A table stored as ``shard_id=<id>`` folders gives each
    shard a stream of its own folder.  In a shared table every stream has to scan all files, so the
    shards are dealt over ``SHARED_STREAMS`` streams, however many there are."""
    path = table_path(tables_dir, "shard_records")
    folders = partition_folders(spark, path, "shard_id")
    if folders:
        schema = spark.read.parquet(path).drop("shard_id").schema
        return [spark.readStream.schema(schema).parquet(folder).withColumn("shard_id", F.lit(sid))
                for sid, folder in sorted(folders.items())]
    group = F.crc32(F.coalesce("shard_id", F.lit(""))) % SHARED_STREAMS
    return [stream_table(spark, tables_dir, "shard_records").where(group == g) for g in range(SHARED_STREAMS)]


def union_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-shard streams unioned into one stream and written out; every record with
    repeats kept."""
    root = run_dir(spark, "union_shards")
    run_until_done(sh.union_shards(shard_streams(spark, tables_dir)), write_batch(f"{root}/out"), f"{root}/checkpoint")
    return read_batches(spark, f"{root}/out", "shard_id string").select(*RECORD_COLUMNS)


RECORD_SHARD_OFFSETS_SQL = f"""
WITH r AS (SELECT *, CAST(floor((epoch_us(arrival_ts) - {int(ORIGIN.timestamp()) * 1_000_000}) / {DAY * 1_000_000})
                     AS BIGINT) AS batch_id FROM shard_records)
SELECT shard_id AS lease_key, batch_id,
       arg_max(seq_no, (lpad(seq_no, 64, '0'), sub_seq)) AS checkpoint,
       arg_max(sub_seq, (lpad(seq_no, 64, '0'), sub_seq)) AS checkpoint_sub_seq,
       {int(ORIGIN.timestamp())} + (batch_id + 1) * {DAY} + 630000 AS expiry
FROM r GROUP BY shard_id, batch_id
"""


def offsets_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = load_table(spark, tables_dir, "shard_records").withColumn("batch_id", sh.arrival_batch("arrival_ts", ORIGIN, DAY))
    return sh.record_offsets(recs, "batch_id", ORIGIN, DAY)


def record_shard_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shard's last position after every one-day arrival batch, with its expiry."""
    return offsets_by_day(spark, tables_dir)


RESUME_FROM_OFFSETS_SQL = f"""
WITH offs AS ({RECORD_SHARD_OFFSETS_SQL}),
saved AS (SELECT lease_key, arg_max(lpad(checkpoint, 64, '0'), batch_id) AS s, arg_max(checkpoint_sub_seq, batch_id) AS u
          FROM offs WHERE batch_id <= {RESUME_UPTO_BATCH} AND expiry >= {int(RESUME_AS_OF.timestamp())}
          GROUP BY lease_key),
recs AS (SELECT DISTINCT * FROM shard_records)
SELECT r.* FROM recs r LEFT JOIN saved p ON r.shard_id = p.lease_key
WHERE p.lease_key IS NULL OR (lpad(r.seq_no, 64, '0'), r.sub_seq) > (p.s, p.u)
"""


def resume_from_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records after each shard's last saved position (batches 0..44, unexpired at the
    resume time); all records of shards with nothing saved.  Repeats collapse."""
    ledger = offsets_by_day(spark, tables_dir).where(F.col("batch_id") <= RESUME_UPTO_BATCH)
    positions = sh.saved_positions(ledger, int(RESUME_AS_OF.timestamp()))
    recs = sh.after_positions(load_table(spark, tables_dir, "shard_records"), positions)
    return recs.dropDuplicates(sh.KEY).select(*RECORD_COLUMNS)


def shard_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the shard stream into Parquet lines with a position ledger; the lines
    written (the same whether the job ran once or was stopped and restarted)."""
    root = run_dir(spark, "shard_ingest")
    job = sh.ShardIngest(spark, f"{root}/lines", f"{root}/ledger", f"{root}/checkpoint")
    job.run(stream_table(spark, tables_dir, "shard_records"))
    return job.lines().select("shard_id", "seq_no", "sub_seq", "line_no", "line")


def notice_stream_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the notice stream into a ledger, continuously and without repeats; the
    final ledger."""
    root = run_dir(spark, "notice_stream")
    job = NoticeRegister(spark, f"{root}/ledger", f"{root}/checkpoint")
    job.run(stream_table(spark, tables_dir, "file_notices"))
    return job.entries()
