"""Registering storage notifications continuously into the file ledger.

Each micro-batch parses its notices, keeps the entries not yet in the ledger and writes
them as PENDING into a folder named by batch id and a hash of its entries, partitioned
by the event day (the first ten characters of the event time).  A repeated notice has
the same event time, so a batch only reads the ledger's folders for the days present in
the batch: the check for repeats costs in proportion to the batch, not to the ledger's
whole history.  A replayed batch finds its entries already registered (or rewrites the
same folder), and a restart without Spark's checkpoint finds every old entry
registered, so no entry is added twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.operators import ledger as lg
from lakeside.sources.tables import path_exists
from lakeside.streaming.sinks import run_until_done

DAY = "event_day"


def event_day(col: str = "event_time"):
    return F.substring(F.col(col), 1, 10)


class NoticeRegister:
    def __init__(self, spark: SparkSession, ledger: str, checkpoint: str):
        self.spark = spark
        self.ledger = ledger.rstrip("/")
        self.checkpoint = checkpoint

    def _stored(self) -> DataFrame | None:
        if not path_exists(self.spark, self.ledger):
            return None
        # event days stay text: a notice may carry any text as its time
        columns = ", ".join(f"{c} string" for c in [*lg.LEDGER_COLUMNS, "chunk", DAY])
        return self.spark.read.schema(columns).parquet(self.ledger)

    def entries(self) -> DataFrame:
        stored = self._stored()
        if stored is None:
            return self.spark.createDataFrame([], ", ".join(f"{c} string" for c in lg.LEDGER_COLUMNS))
        return stored.select(*lg.LEDGER_COLUMNS)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        fresh = lg.ledger_entries(batch).withColumn(DAY, event_day()).persist()
        try:
            days = [r[0] for r in fresh.select(DAY).distinct().collect()]
            stored = self._stored()
            if stored is not None and days:
                wanted = F.col(DAY).isin([d for d in days if d is not None])
                if None in days:
                    wanted = wanted | F.col(DAY).isNull()
                known = stored.where(wanted).select(*lg.LEDGER_KEY)
                cond = [fresh[c].eqNullSafe(known[c]) for c in lg.LEDGER_KEY]
                new = fresh.join(known, cond, "left_anti")
            else:
                new = fresh
            s = new.agg(F.count(F.lit(1)).alias("n"),
                        F.sum(F.xxhash64(*lg.LEDGER_KEY) % F.lit(1 << 40)).alias("h")).first()
            if not s.n:
                return
            chunk = f"{batch_id}-{(s.h or 0) & 0xFFFFFFFFFF:010x}"
            new.select(*lg.LEDGER_COLUMNS, DAY).write.mode("overwrite").partitionBy(DAY).parquet(
                f"{self.ledger}/chunk={chunk}")
        finally:
            fresh.unpersist()

    def run(self, notices: DataFrame) -> None:
        """Consume the available notices of the ``notices`` stream, then stop."""
        run_until_done(notices, self.process_batch, self.checkpoint, output_mode="append")
