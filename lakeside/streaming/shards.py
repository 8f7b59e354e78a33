"""The sharded byte stream: per-shard positions, resuming, and recoverable ingest.

A record is identified by (shard, sequence number, sub-sequence).  Sequence numbers are
decimal text up to 47 digits - wider than any integer type - so they are compared as
zero-padded text, which orders them numerically.  A shard's position is the greatest
(sequence, sub-sequence) seen.

The ingest job writes each micro-batch's lines, then the keys of its records, then the
shards' positions.  Records may arrive in any order, so a record is known by its key, not by
its position: a batch leaves out every record whose key was written before.  Lines count
once the keys of their batch are written, so a batch that was stopped halfway leaves
nothing behind that readers see, whether it is replayed or its records come again in another
batch.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeside.functions.payload import split_lines
from lakeside.streaming.sinks import run_until_done

KEY = ["shard_id", "seq_no", "sub_seq"]
KEY_SCHEMA = "shard_id string, seq_no string, sub_seq bigint"
SEQ_WIDTH = 64
EXPIRY_SECONDS = 630000
OFFSET_SCHEMA = "lease_key string, batch_id bigint, checkpoint string, checkpoint_sub_seq bigint, expiry bigint"


def seq_order(seq: str = "seq_no") -> Column:
    """Sequence number text padded so that text order is numeric order."""
    return F.lpad(F.col(seq), SEQ_WIDTH, "0")


def position(seq: str = "seq_no", sub: str = "sub_seq") -> Column:
    """Comparable position of a record within its shard."""
    return F.struct(seq_order(seq).alias("s"), F.col(sub).alias("u"))


def union_shards(streams: list[DataFrame]) -> DataFrame:
    """Bag union of per-shard streams (or tables): duplicates stay."""
    return reduce(lambda a, b: a.unionByName(b), streams)


def arrival_batch(ts: str, origin: dt.datetime, seconds: int) -> Column:
    """Index of the ``seconds``-long arrival batch since ``origin`` (epoch arithmetic,
    independent of the session time zone)."""
    start = int(origin.timestamp() * 1_000_000)
    return F.floor((F.unix_micros(F.col(ts)) - F.lit(start)) / F.lit(seconds * 1_000_000)).cast("long")


def record_offsets(records: DataFrame, batch_col: str, origin: dt.datetime, seconds: int,
                   expiry_seconds: int = EXPIRY_SECONDS) -> DataFrame:
    """Per batch and shard present in it: the last position (greatest sequence number,
    then its greatest sub-sequence) and an expiry ``expiry_seconds`` after the batch end."""
    best = records.groupBy(batch_col, "shard_id").agg(F.max(position()).alias("_p"),
                                                      F.max_by(F.col("seq_no"), position()).alias("_seq"))
    end = F.lit(int(origin.timestamp())) + (F.col(batch_col) + 1) * F.lit(seconds)
    return best.select(F.col("shard_id").alias("lease_key"), F.col(batch_col).cast("long").alias("batch_id"),
                       F.col("_seq").alias("checkpoint"), F.col("_p.u").cast("long").alias("checkpoint_sub_seq"),
                       (end + F.lit(expiry_seconds)).cast("long").alias("expiry"))


def saved_positions(ledger: DataFrame, as_of_epoch: int | None = None, by: str = "batch_id") -> DataFrame:
    """Latest saved position per shard: the row with the highest ``by`` among rows not
    expired at ``as_of_epoch``.  Output: shard_id, ``_pos`` (comparable position)."""
    live = ledger if as_of_epoch is None else ledger.where(F.col("expiry") >= F.lit(as_of_epoch))
    best = live.groupBy("lease_key").agg(
        F.max_by(F.struct(F.lpad("checkpoint", SEQ_WIDTH, "0").alias("s"), F.col("checkpoint_sub_seq").alias("u")),
                 F.col(by)).alias("_pos"))
    return best.select(F.col("lease_key").alias("shard_id"), "_pos")


def after_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records strictly after their shard's saved position; all records of a shard with
    no saved position.  Spark broadcasts the positions, one row per shard, if they are small."""
    j = records.join(positions, "shard_id", "left")
    return j.where(F.col("_pos").isNull() | (position() > F.col("_pos"))).drop("_pos")


# ---------------------------------------------------------------- recoverable ingest

class ShardIngest:
    """Ingest a stream of shard records as text lines into Parquet (see module docstring).

    ``out`` holds ``chunk=<batch>-<hash>`` folders of lines.  ``ledger`` holds the keys of the
    ingested records by UTC day of arrival, so that a batch reads only the days that it has
    records of; every copy of a record carries the same arrival time.  It also holds the
    positions after each batch, and in ``positions/v=<n>`` those of all shards so far."""

    def __init__(self, spark: SparkSession, out: str, ledger: str, checkpoint: str):
        self.spark = spark
        self.out = out.rstrip("/")
        self.ledger = ledger.rstrip("/")
        self.checkpoint = checkpoint

    def _snapshots(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.ledger}/positions/v=*/_SUCCESS")
        fs = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return sorted(int(st.getPath().getParent().getName().split("=", 1)[1]) for st in (fs.globStatus(pattern) or []))

    def _latest(self) -> tuple[int, DataFrame | None]:
        versions = self._snapshots()
        if not versions:
            return 0, None
        v = versions[-1]
        return v, self.spark.read.parquet(f"{self.ledger}/positions/v={v:012d}")

    def _complete(self) -> list[str]:
        """The chunks whose keys are written in full."""
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.ledger}/records/chunk=*/_SUCCESS")
        fs = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [st.getPath().getParent().getName().split("=", 1)[1] for st in (fs.globStatus(pattern) or [])]

    def _ingested(self, days: list[str]) -> DataFrame:
        """Keys of the ingested records that arrived on ``days``."""
        schema, chunks = f"{KEY_SCHEMA}, chunk string, day string", self._complete()
        if not chunks:
            return self.spark.createDataFrame([], schema)
        keys = self.spark.read.schema(schema).parquet(f"{self.ledger}/records")
        return keys.where(F.col("chunk").isin(chunks) & F.col("day").isin(days))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch: new records' lines, then their keys and positions."""
        day = F.date_format(F.timestamp_seconds(F.floor(F.unix_seconds("arrival_ts") / 86400) * 86400 + 43200), "yyyy-MM-dd")
        recs = batch.withColumn("day", day).persist()
        try:
            days = [r[0] for r in recs.select("day").distinct().collect()]
            known = self._ingested(days).select(*KEY)
            new = recs.join(known, KEY, "left_anti").dropDuplicates(KEY)
            summary = new.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*KEY) % F.lit(1 << 40)).alias("h")).first()
            if not summary.n:
                return
            chunk = f"{batch_id}-{(summary.h or 0) & 0xFFFFFFFFFF:010x}"
            self.write_lines(new, chunk)
            version, snap = self._latest()
            offs = self.write_positions(recs, chunk, batch_id)
            self.write_keys(new, chunk)
            self.write_snapshot(version, snap, offs)
        finally:
            recs.unpersist()

    def write_lines(self, recs: DataFrame, chunk: str) -> None:
        lines = split_lines(recs, "payload", tuple(KEY)).hint("rebalance")
        lines.write.mode("overwrite").parquet(f"{self.out}/chunk={chunk}")

    def write_keys(self, recs: DataFrame, chunk: str) -> None:
        """Record what was ingested; from here on the chunk's lines count."""
        rows = recs.select(*KEY, "day").hint("rebalance", "day")
        rows.write.mode("overwrite").partitionBy("day").parquet(f"{self.ledger}/records/chunk={chunk}")

    def write_positions(self, recs: DataFrame, chunk: str, batch_id: int) -> DataFrame:
        """Save how far each shard has got in this batch, for each day of arrival."""
        offs = recs.groupBy("shard_id", "day").agg(F.max_by(F.col("seq_no"), position()).alias("checkpoint"),
                                                   F.max(position()).alias("_p"))
        rows = offs.select(F.col("shard_id").alias("lease_key"), F.lit(batch_id).cast("long").alias("batch_id"), "day",
                           "checkpoint", F.col("_p.u").cast("long").alias("checkpoint_sub_seq"),
                           (F.unix_seconds(F.current_timestamp()) + F.lit(EXPIRY_SECONDS)).alias("expiry"))
        rows.write.mode("overwrite").parquet(f"{self.ledger}/chunk={chunk}")
        return self.spark.read.parquet(f"{self.ledger}/chunk={chunk}")

    def positions_by_day(self, origin: dt.datetime) -> DataFrame:
        """The positions after each day that brought records, of all shards seen by then, also of those
        that the day brought nothing for.  ``batch_id`` counts days from ``origin``, a midnight in UTC.

        A record that comes late counts from the day it arrived on, whichever batch took it in."""
        chunks = self._complete()
        if not chunks:
            return self.spark.createDataFrame([], OFFSET_SCHEMA)
        saved = self.spark.read.option("basePath", self.ledger).parquet(f"{self.ledger}/chunk=*").where(F.col("chunk").isin(chunks))
        place = F.struct(seq_order("checkpoint").alias("s"), F.col("checkpoint_sub_seq").alias("u"), "checkpoint")
        reached = saved.groupBy("lease_key", F.col("day").cast("date").alias("day")).agg(F.max(place).alias("_p"))
        days = reached.select("day").distinct()
        last = reached.agg(F.max("day")).first()[0]
        every = (reached.groupBy("lease_key").agg(F.min("day").alias("first"))
                 .select("lease_key", F.explode(F.sequence("first", F.lit(last))).alias("day")).join(days, "day", "left_semi"))
        so_far = F.max("_p").over(Window.partitionBy("lease_key").orderBy("day"))
        number = F.unix_date("day").cast("long") - int(origin.timestamp()) // 86400
        return every.join(reached, ["lease_key", "day"], "left").select("lease_key", number.alias("batch_id"), so_far.alias("_p")).select(
            "lease_key", "batch_id", "_p.checkpoint", F.col("_p.u").alias("checkpoint_sub_seq"),
            ((F.col("batch_id") + 1) * 86400 + int(origin.timestamp()) + EXPIRY_SECONDS).alias("expiry"))

    def write_snapshot(self, version: int, snap: DataFrame | None, offs: DataFrame) -> None:
        """Newest position per shard: the previous snapshot merged with this batch."""
        new = offs.select(F.col("lease_key").alias("shard_id"), F.lpad("checkpoint", SEQ_WIDTH, "0").alias("s"),
                          F.col("checkpoint_sub_seq").alias("u"), "checkpoint")
        merged = new if snap is None else snap.select("shard_id", "s", "u", "checkpoint").unionByName(new)
        latest = merged.groupBy("shard_id").agg(F.max_by(F.struct("s", "u", "checkpoint"), F.struct("s", "u")).alias("m"))
        # the next version; a retry of this batch before it lands writes the same version again
        (latest.select("shard_id", "m.s", "m.u", "m.checkpoint").coalesce(1)
         .write.mode("overwrite").parquet(f"{self.ledger}/positions/v={version + 1:012d}"))

    def run(self, records: DataFrame) -> None:
        """Consume everything available in the ``records`` stream, then stop."""
        run_until_done(records, self.process_batch, self.checkpoint, output_mode="append")

    def lines(self) -> DataFrame:
        """The lines of all ingested records."""
        schema, chunks = f"{KEY_SCHEMA}, line_no int, line string, chunk string", self._complete()
        if not chunks:
            return self.spark.createDataFrame([], schema).drop("chunk")
        return self.spark.read.schema(schema).parquet(self.out).where(F.col("chunk").isin(chunks)).drop("chunk")
