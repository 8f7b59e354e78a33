"""Mixing sources to target weights by Poisson replication.

A source's target share of the corpus, divided by its present share, is the mean number of
times that each of its documents should occur.  A document's own count is drawn from the
Poisson distribution with that mean, by inverting the distribution at a hash of the document
id and a seed: every run and every retried task draws the same count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.llm.common import saved, side, unit_interval

#: A mean above this is the sum of several independent draws of a smaller mean.
STEP = 8.0
#: Counts that one draw can give; more than this has a chance below 1e-30 at a mean of STEP.
MOST = 60


def source_rates(docs: DataFrame, weights: dict | None = None, exponent: float = 0.7, epochs: float = 1.0,
                 source: str = "source", text: str = "text") -> DataFrame:
    """``source``, ``rate``: the mean number of times a document of each source should occur.

    ``weights`` gives target shares by source; a source that it lacks gets none.  Without
    ``weights`` the shares follow each source's size to the power ``exponent``, which lifts
    small sources above their present share.  Sizes are UTF-8 bytes plus one for every
    document.  The mixture is ``epochs`` times as large as ``docs``.  Null is a source.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(
        F.sum(F.coalesce(F.octet_length(text), F.lit(0)).cast("double") + 1).alias("_size"))
    if weights is None:
        weight = F.pow("_size", F.lit(float(exponent)))
    else:
        weight = F.lit(0.0)
        for name, w in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(w))).otherwise(weight)
    sizes = sizes.withColumn("_weight", weight)
    total = sizes.agg(F.sum("_size").alias("_all"), F.sum("_weight").alias("_weights"))
    share = F.col("_weight") / F.nullif(F.col("_weights"), F.lit(0.0))
    return sizes.join(F.broadcast(total)).select(
        "source", F.coalesce(share * F.col("_all") * F.lit(float(epochs)) / F.col("_size"), F.lit(0.0)).alias("rate"))


def _distribution(mean):
    """Cumulative Poisson probabilities of 0, 1, ... MOST - 1, as an array."""
    def add(state, k):
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + p)).alias("sums"))

    first = F.exp(-mean)
    ks = F.sequence(F.lit(1), F.lit(MOST - 1))
    return F.aggregate(ks, F.struct(first.alias("p"), F.array(first).alias("sums")), add, lambda s: s["sums"])


def mix_sources(spark: SparkSession, docs: DataFrame, rates: DataFrame, seed: int = 0,
                id_col: str = "doc_id", source: str = "source") -> DataFrame:
    """Each document as often as drawn, in random order, with its columns, ``copy_no`` (from 0)
    and ``rate``.

    ``rates`` is what :func:`source_rates` returns; a source that it lacks is left out.
    Rows that share an id and a source are drawn alike.  Columns of ``docs`` named ``copy_no``
    or ``rate`` are replaced.
    """
    docs = docs.drop("copy_no", "rate")
    parts = F.greatest(F.ceil(F.col("rate") / STEP), F.lit(1)).cast("int")
    table = saved(spark, rates.select(F.col("source").alias("_source"), "rate", parts.alias("_parts"))
                  .withColumn("_sums", _distribution(F.col("rate") / F.col("_parts"))), "source-rates")
    drawn = F.aggregate(
        F.sequence(F.lit(1), F.col("_parts")), F.lit(0),
        lambda n, part: n + F.size(F.filter(
            "_sums", lambda s: s <= unit_interval(F.xxhash64(F.lit(seed), part, F.col(id_col))))))
    order = F.xxhash64(F.lit(seed), F.lit("order"), F.col(id_col), F.col("copy_no"))
    return (
        docs.join(side(table, 100_000), F.col(source).eqNullSafe(F.col("_source")))
        .withColumn("_count", drawn).where("_count > 0")
        .withColumn("copy_no", F.explode(F.sequence(F.lit(0), F.col("_count") - 1)))
        .withColumn("_order", order)
        .repartition("_order").sortWithinPartitions("_order")
        .drop("_source", "_parts", "_sums", "_count", "_order")
    )
