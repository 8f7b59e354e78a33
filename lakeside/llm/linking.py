"""Links between sets of shingles that share list keys, checked exactly.

Candidates arrive as postings: rows of a list key and a set.  Sets in a short list are
paired with each other.  In a long list pairs would grow with the square of its length, so its
sets are compared inside tasks, block against block, and only as many links leave a task as
are needed to hold its linked sets together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.llm.common import saved, side

#: Sets in a list that are still paired row by row.
SHORT_LIST = 48
#: Sets, and shingles in all, of one block of a long list.
BLOCK_SETS = 2048
BLOCK_SHINGLES = 2_000_000


def similar(common: Column, a: Column, b: Column, percent: int) -> Column:
    """True if ``common`` shared elements make sets of sizes ``a`` and ``b`` similar enough."""
    return common * 100 >= (a + b - common) * percent


def short_list_pairs(postings: DataFrame) -> DataFrame:
    """``a``, ``b``, ``shared``: pairs of sets with the number of lists they share.

    ``postings`` has ``list`` and ``key``; no list is longer than ``SHORT_LIST``."""
    members = postings.groupBy("list").agg(F.array_sort(F.collect_set("key")).alias("keys")).where(F.size("keys") > 1)
    later = lambda x, i: F.transform(F.slice("keys", i + 2, F.size("keys")), lambda y: F.struct(x.alias("a"), y.alias("b")))
    pairs = members.select(F.explode(F.flatten(F.transform("keys", later))).alias("p"))
    return pairs.groupBy("p.a", "p.b").agg(F.count("*").alias("shared"))


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets, in ``sets`` as ``key`` and ``shingles``, are similar."""
    left = sets.select(F.col("key").alias("a"), F.col("shingles").alias("_s"))
    right = sets.select(F.col("key").alias("b"), F.col("shingles").alias("_t"))
    common = F.size(F.array_intersect("_s", "_t"))
    return (pairs.select("a", "b").join(left, "a").join(right, "b")
            .where(similar(common, F.size("_s"), F.size("_t"), percent)).select("a", "b"))


def _incidence(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, int]:
    """Row and column numbers of the shingles that occur in several of ``sets``."""
    every = np.concatenate(sets)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(every, return_inverse=True, return_counts=True)
    often = count > 1
    number = np.cumsum(often) - 1
    held = often[column]
    return row[held], number[column[held]], int(often.sum())


def linked(sets: list[np.ndarray], percent: int, width: int = 4096) -> np.ndarray:
    """A square boolean array: which of the sets are similar to which."""
    row, column, columns = _incidence(sets)
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for at in range(0, columns, width):
        i, j = np.searchsorted(column, [at, at + width])
        part = np.zeros((len(sets), width), np.float32)
        part[row[i:j], column[i:j] - at] = 1
        common += part @ part.T
    size = np.array([len(s) for s in sets], np.float32)
    return common * 100 >= (size[:, None] + size[None, :] - common) * percent


def spanning_links(near: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of rows that connect what the links in ``near`` connect, without cycles."""
    left, out = np.ones(len(near), bool), []
    for root in range(len(near)):
        if not left[root]:
            continue
        left[root], todo = False, [root]
        while todo:
            at = todo.pop()
            found = np.flatnonzero(near[at] & left)
            left[found] = False
            out += [(at, x) for x in found.tolist()]
            todo += found.tolist()
    return out


def long_list_links(spark: SparkSession, postings: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a``, ``b``: links that connect the similar sets of every list, of any length."""
    sized = postings.join(sets.select("key", F.size("shingles").alias("_n")), "key")
    blocks = F.greatest(F.ceil(F.count("*") / (BLOCK_SETS // 2)), F.ceil(F.sum("_n") / (BLOCK_SHINGLES // 2))).cast("int")
    lists = saved(spark, postings.join(sized.groupBy("list").agg(blocks.alias("_blocks")), "list")
                  .withColumn("_block", F.pmod(F.xxhash64("key"), F.col("_blocks")).cast("int")), "long-lists")
    # two blocks of up to half a task's size meet in one task; a list of one block has one task
    other = F.explode(F.sequence(F.lit(0), F.greatest(F.col("_blocks") - 1, F.lit(0))))
    met = (lists.withColumn("_other", other).where("_blocks = 1 or _other != _block")
           .select("list", "key", F.least("_block", "_other").alias("i"), F.greatest("_block", "_other").alias("j")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        own = [np.asarray(s) for s in group["shingles"]]
        keys = group["key"].to_numpy()
        found = spanning_links(linked(own, percent))
        return pd.DataFrame({"a": keys[[a for a, _ in found]], "b": keys[[b for _, b in found]]}, dtype="int64")

    return met.join(sets, "key").groupBy("list", "i", "j").applyInPandas(compare, "a long, b long").distinct()
