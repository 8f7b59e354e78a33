"""Near-duplicate documents by a size-aware join on the Jaccard similarity of word shingles.

Small sets of shingles are matched by the pairs of shingles that they hold: few per set, and
hardly ever shared by chance.  Large sets are matched by scanning the inverted lists of a
sample of their shingles.  The boundary is the size at which a set's pairs become more than
the list entries that a scan would read.

The sample is the ``SAMPLE`` smallest hashes of the whole set.  Of the smallest hashes of two
sets' union, those that both sets hold are in both samples, and at a similarity of 0.8 fewer than
``COMMON`` are common with a chance below 1e-9; smaller sets are covered with certainty.
Candidates are then compared on whole sets, so no link is reported that isn't one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.llm.common import saved, side
from lakeside.llm.components import connected_components
from lakeside.llm.linking import SHORT_LIST, long_list_links, short_list_pairs, verified
from lakeside.llm.shingles import with_shingles

SAMPLE = 32
COMMON = 10
#: Smallest sampled hashes whose long lists are compared.  Two similar sets that share long lists
#: only miss all of these with a chance below 1e-8.
LONG_LISTS = 12


def pair_prefix(n: int, percent: int) -> int:
    """How many of its smallest hashes a set of ``n`` needs so that a similar set shares two."""
    return min(n, n - math.ceil(n * percent / 100) + 2)


def size_boundary(scanned: float, percent: int) -> int:
    """The largest set that costs less to match by pairs than by inverted lists, where an entry
    of a list takes ``scanned`` others with it on average."""
    cheap = [n for n in range(1, SAMPLE) if math.comb(pair_prefix(n, percent), 2) <= n * max(1.0, scanned)]
    return max(cheap, default=0)


def _pairs_of(percent: int) -> Column:
    """The hashes of all pairs among the prefix of a small set."""
    length = F.least(F.col("n"), F.col("n") - F.ceil(F.col("n") * percent / 100) + 2).cast("int")
    head = F.slice("shingles", F.lit(1), length)
    return F.flatten(F.transform(head, lambda x, i: F.transform(F.slice(head, i + 2, length), lambda y: F.xxhash64(x, y))))


def _counted(spark: SparkSession, postings: DataFrame) -> DataFrame:
    """Lists with two members or more, and their lengths."""
    return saved(spark, postings.groupBy("list").agg(F.count("*").alias("length")).where("length > 1"), "lists")


def near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                    percent: int = 80, width: int = 5) -> DataFrame:
    """Every row of ``docs`` without its text, with ``n_shingles`` and ``component_id``.

    Two documents are linked if their shingle sets have a Jaccard similarity of ``percent``
    hundredths or more (at least 80).  ``component_id`` is the smallest id that can be reached over links,
    the own one included.  A text without words, or a null text, has no shingles and no
    links.  Null ids are passed over unless a component has no other.  Columns of ``docs``
    named like the two new ones are replaced.
    """
    found = _classified(spark, docs.drop("n_shingles", "component_id"), id_col, text, percent, width)
    return found.select("row.*", F.col("n").alias("n_shingles"), F.coalesce("component_id", F.col("row").getField(id_col)).alias("component_id"))


def _classified(spark: SparkSession, docs: DataFrame, id_col: str, text: str, percent: int = 80, width: int = 5) -> DataFrame:
    """``row`` (the columns of ``docs`` but the text), ``n`` shingles, the smallest id of the component
    and ``component``, which tells components apart even if ids repeat."""
    sampled = saved(spark, with_shingles(docs, text, width, SAMPLE), "shingle-samples")
    own_id = F.col("row").getField(id_col)
    classes = saved(spark, sampled.where("n > 0").groupBy("key").agg(
        F.min(own_id).alias("id"), F.min("n").alias("n"), F.first("shingles").alias("shingles")), "shingle-sets")

    hashes = classes.select("key", "n", F.posexplode("shingles").alias("at", "list"))
    lengths = _counted(spark, hashes)
    scan = lengths.where(F.col("length") <= SHORT_LIST).agg(F.sum(F.col("length") * F.col("length")) / F.sum("length")).first()[0]
    small = size_boundary(scan or 1.0, percent)
    entries = saved(spark, hashes.where(F.col("n") > small).join(side(lengths), "list"), "shingle-lists")
    # sets just above the boundary can be similar to sets below it
    pairs = classes.where((F.col("n") > 3) & (F.col("n") * percent <= small * 100)).select(
        "key", "n", F.explode(_pairs_of(percent)).alias("list"))
    pair_entries = saved(spark, pairs.join(side(_counted(spark, pairs)), "list"), "pair-lists")

    frequent = F.col("length") > SHORT_LIST
    needed = F.least(F.lit(COMMON), F.ceil(F.col("n") * percent / 100))
    common_text = saved(spark, entries.where(frequent).groupBy("key").agg(
        F.count("*").alias("long_lists"), (F.count("*") >= F.min(needed)).alias("mostly")), "long-list-counts")
    sizes = classes.select("key", "n").join(side(common_text), "key", "left").select(
        "key", "n", F.coalesce("long_lists", F.lit(0)).alias("long_lists"))
    by_hash = short_list_pairs(entries.where(~frequent))
    by_pair = short_list_pairs(pair_entries.where(~frequent)).withColumn("shared", F.lit(COMMON))
    ends = [sizes.select(F.col("key").alias(k), F.struct("n", "long_lists").alias(f"_{k}")) for k in "ab"]
    smaller, larger = F.least("_a.n", "_b.n"), F.greatest("_a.n", "_b.n")
    enough = F.col("shared") + F.least("_a.long_lists", "_b.long_lists") >= F.least(F.lit(COMMON), F.ceil(smaller * percent / 100))
    candidates = saved(spark, by_hash.union(by_pair).join(ends[0], "a").join(ends[1], "b")
                       .where((smaller * 100 >= larger * percent) & enough).select("a", "b").distinct(), "candidates")
    long_lists = saved(spark, entries.where(frequent & (F.col("at") < LONG_LISTS))
                       .join(side(common_text.where("mostly")), "key", "left_semi").select("list", "key")
                       .union(pair_entries.where(frequent).select("list", "key")), "long-lists")

    wanted = candidates.select(F.explode(F.array("a", "b")).alias("key")).union(long_lists.select("key")).distinct()
    wanted = saved(spark, classes.join(wanted, "key", "left_semi").select("key", "id"), "sets-to-compare")
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text).alias("_text"))
    texts = texts.join(side(wanted.select("id").distinct()), F.col("_id").eqNullSafe(F.col("id")), "left_semi")
    sets = saved(spark, with_shingles(texts, "_text", width).join(side(wanted.select("key")), "key", "left_semi")
                 .select("key", "shingles").dropDuplicates(["key"]), "whole-sets")
    links = verified(candidates, sets, percent).union(long_list_links(spark, long_lists, sets, percent))

    joined = saved(spark, connected_components(spark, links).withColumnRenamed("node", "key"), "components")
    smallest = joined.join(classes, "key").groupBy("component").agg(F.min("id").alias("linked_id"))
    linked_ids = saved(spark, joined.join(smallest, "component").select("key", "linked_id", "component"), "linked-sets")
    ids = classes.select("key", "id").join(side(linked_ids), "key", "left").select(
        "key", F.coalesce("linked_id", "id").alias("component_id"), F.coalesce("component", "key").alias("component"))
    return sampled.select("row", "n", "key").join(ids, "key", "left").drop("key")


def keep_one(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest id.

    Where rows share that id but not their text, or have no id, the one with the smallest text hash
    stays.  Rows that share both id and text stay together."""
    hashed = docs.select(F.col(id_col).alias("_id"), F.col(text).alias("_text"), F.xxhash64(text).alias("_hash"))
    found = saved(spark, _classified(spark, hashed, "_id", "_text").where("n > 0").select("row.*", "component").distinct(), "classified")
    place = F.struct(F.col("_id").isNull().alias("none"), "_id", "_hash")
    first = saved(spark, found.groupBy("component").agg(F.min(place).alias("first"), F.count("*").alias("rows")).where("rows > 1"), "kept-copies")
    others = saved(spark, found.join(side(first), "component").where(~place.eqNullSafe(F.col("first"))).select("_id", "_hash"), "near-copies")
    ours = F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_hash"))
    return docs.join(side(others), ours, "left_anti")
