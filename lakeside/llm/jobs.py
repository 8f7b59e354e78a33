"""The corpus operators applied to the tables of a lake, with the parameters used in production.

Each job takes the session and the folder of the tables and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.llm import divergence, exact_dedup, fingerprints, mixing, neighbours, packing, paragraphs, quality, sharding, shingle_join
from lakeside.sources.tables import load_table

#: A document whose score is lower is rejected.
GOOD = 0.7


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents whose labels are kept for testing."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def poisson_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with small sources lifted and large ones thinned out, as large as before."""
    docs = load_table(spark, tables_dir, "documents")
    return mixing.mix_sources(spark, docs, mixing.source_rates(docs, exponent=0.7), seed=1)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest(spark, load_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, which one of equal text stays."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = exact_dedup.mark_duplicates(spark, docs.withColumn("text_sha256", exact_dedup.text_digest()))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the class of near copies that it belongs to."""
    return shingle_join.near_duplicates(spark, load_table(spark, tables_dir, "documents").select("doc_id", "text"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    return packing.pack_documents(spark, docs, tokenizer_file(), capacity=1024, end_id=2)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for each document, learned without the held-out labels."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = load_table(spark, tables_dir, "labels").where(~held_out())
    network = quality.train(docs, labels)
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.quality_score(network, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paragraphs that recur in the corpus, and which occurrence of each stays."""
    return paragraphs.repeated_paragraphs(spark, load_table(spark, tables_dir, "documents").select("doc_id", "text"))


def hilbert_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of equally many documents, each with a narrow range of size, source and language."""
    text = F.coalesce("text", F.lit(""))
    docs = load_table(spark, tables_dir, "documents").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.hilbert_shards(spark, docs, ["size", "source", "lang"], 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve_index", "source", "lang")


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the word use of each source differs from the other sources of its language."""
    return divergence.source_divergence(spark, load_table(spark, tables_dir, "documents"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fingerprint of each document, and how near it is to an edited version and to the next document."""
    return fingerprints.compare_versions(load_table(spark, tables_dir, "documents"))
