"""From raw documents to packed training sequences, stage by stage.

Rejects documents of low quality, removes exact and near copies, mixes the sources and packs the
result.  Each stage works on what the one before it kept, read back from Parquet, and can be run
again by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.llm import exact_dedup, jobs, mixing, packing, quality, shingle_join
from lakeside.llm.common import keeping_columns, saved
from lakeside.sources.tables import load_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; all of them if no labels are there to train it."""
    labels = load_table(spark, tables_dir, "labels").where(~jobs.held_out())
    network = quality.train(docs, labels)
    return docs if network is None else docs.where(quality.quality_score(network, F.col("text")) >= jobs.GOOD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(spark, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return shingle_join.keep_one(spark, docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents replicated to the sources' target weights, in random order."""
    rates = mixing.source_rates(docs, exponent=0.7)
    return keeping_columns(docs, ["copy_no", "rate"], lambda rows: mixing.mix_sources(spark, rows, rates, seed=1))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(spark, docs.select("doc_id", "source", "text"), jobs.tokenizer_file())


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate join", drop_near_copies),
    ("source mixing", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the table ``documents``."""
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
