"""How the word use of a language's sources differs, pair by pair and term by term.

Terms are dealt out in blocks.  A block has a table with the share of each of its terms in each source of the
language; two rows of it give what the block adds to a pair of sources.

All numbers are whole: shares are in billionths, plus one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeside.llm.common import saved

MIN_DOCUMENTS = 3
TOP_TERMS = 200
BILLION = 1_000_000_000
#: Terms in a block, about.
BLOCK_TERMS = 4096
#: Counted terms that a task holds before it hands them on.
HELD_TERMS = 300_000

# letters and all bytes of other characters stay, A to Z in lower case; the rest separates terms
_TERM_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
             translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t FROM documents),
w AS (SELECT id, lang, source, unnest(regexp_extract_all(t, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM d),
kept AS (SELECT lang, term, count(*) AS all_c FROM w GROUP BY ALL HAVING count(DISTINCT id) >= 3),
lv AS (SELECT lang, count(*) AS v, sum(all_c) AS all_n FROM kept GROUP BY ALL),
g AS (SELECT DISTINCT lang, source FROM d),
own AS (SELECT lang, source, term, count(*) AS c FROM w GROUP BY ALL),
cell AS (SELECT g.lang, g.source, k.term, coalesce(o.c, 0) AS c, k.all_c FROM g JOIN kept k ON k.lang = g.lang
         LEFT JOIN own o ON o.lang = g.lang AND o.source = g.source AND o.term = k.term),
tot AS (SELECT lang, source, sum(c) AS n FROM cell GROUP BY ALL),
s AS (SELECT cell.lang, cell.source, term, c, 1 + (1000000000::HUGEINT * (c + 1)) // (n + v) AS p,
             1 + (1000000000::HUGEINT * (all_c + 1)) // (all_n + v) AS q
      FROM cell JOIN tot ON tot.lang = cell.lang AND tot.source = cell.source JOIN lv ON lv.lang = cell.lang),
pair AS (SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
         FROM s a JOIN s b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
r AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
      FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source
      LEFT JOIN pair ON pair.lang = a.lang AND pair.source = a.source AND pair.item = b.source
      UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM s WHERE c > 0 AND p > q),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM r)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value, CAST(rank AS INTEGER) AS rank FROM ranked WHERE part = 'pair' OR rank <= 200
"""


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``count`` and ``docs`` (how many documents have it), added up by batch."""

    def rows(held: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (every, once) in held.items():
            terms = pa.array(every, pa.binary()).cast(pa.string())
            columns = [pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), terms, pa.array(every.values(), pa.int64()),
                       pa.array(map(once.__getitem__, every), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "count", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for batch in batches:
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), batch.column("text")):
                terms = text.as_py().translate(_TERM_BYTES).split()
                every, once = held.setdefault((lang, source), (Counter(), Counter()))
                every.update(terms)
                once.update(set(terms))
                if sum(len(every) for every, _ in held.values()) > HELD_TERMS:
                    yield from rows(held)
                    held = {}
        yield from rows(held)

    found = docs.select("lang", "source", F.encode("text", "UTF-8").alias("text")).mapInArrow(
        run, "lang string, source string, term string, count long, docs long")
    # the counts of a term in all sources come together at once, for the steps that follow
    return found.repartition("term", "lang").groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def share(count: str, total: str, terms: str) -> Column:
    """``count`` of ``total``, both with one more for each of ``terms``, in billionths and plus one."""
    return F.expr(f"1 + coalesce((cast({BILLION} as decimal(18, 0)) * (`{count}` + 1)) div nullif(`{total}` + `{terms}`, 0), 0)")


def shares(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The same as ``share``, where ``total`` has the terms in it; three digits at a time, so that no number grows too large."""
    rest, found = count + 1, np.zeros_like(count)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        found = found * 1000 + digits
    return found + 1


def _differences(block: pd.DataFrame) -> pd.DataFrame:
    """For each ordered pair of sources, the sum over the terms of one block.

    A row has the ``count`` of a term in a source.  Each source has a row without a term, too, for the terms that it lacks."""
    place, terms = pd.factorize(block["term"])
    source, sources = pd.factorize(block["source"])
    share_of = shares(block["count"].to_numpy(np.int64), block["total"].to_numpy(np.int64))
    used = place >= 0
    table = np.empty((len(sources), len(terms)), np.int64)
    table[source[~used]] = share_of[~used, None]
    table[source[used], place[used]] = share_of[used]
    out = []
    for at, own in enumerate(table):
        values = ((own - table) ** 2 // table).sum(1)
        out += [(sources[at], sources[other], int(value)) for other, value in enumerate(values) if other != at]
    found = pd.DataFrame(out, columns=["source", "item", "value"])
    found.insert(0, "lang", block["lang"].iloc[0])
    return found


def source_divergence(spark: SparkSession, docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                      min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, the greatest value first, ties by item).

    A term is a run of letters or characters beyond ASCII; A to Z count as lower case.  Each language keeps
    the terms that ``min_documents`` of its documents have.  ``p`` and ``q`` are shares of a term, and a difference is
    ``(p - q)² / q``, rounded down.  Part ``pair`` has every other source of the language, with the sum of the
    differences of all kept terms, where ``q`` is the other's share.  Part ``term`` has the ``top`` terms that the source uses
    more than its language as a whole, where ``q`` is the language's share.

    Null languages, sources and texts count as empty ones.  A source without terms has its pairs too; the value is
    0 if the language keeps no term.  An empty table gives no rows.  Other columns are left out.
    """
    empty = F.lit("")
    docs = docs.select(F.coalesce(F.col(lang), empty).alias("lang"), F.coalesce(F.col(source), empty).alias("source"), F.coalesce(F.col(text), empty).alias("text"))
    term = Window.partitionBy("term", "lang")
    used = (term_counts(docs)
            .withColumns({"all_count": F.sum("count").over(term), "docs": F.sum("docs").over(term), "first": F.min("source").over(term) == F.col("source")})
            .where(F.col("docs") >= min_documents).drop("docs"))
    used = saved(spark, used, "kept-terms")

    # each kept term is the first one of one source, so these add up to the terms of the language
    totals = saved(spark, used.groupBy("lang", "source").agg(F.sum("count").alias("n"), F.count_if("first").alias("firsts")), "source-totals")
    languages = totals.groupBy("lang").agg(F.sum("firsts").alias("v"), F.sum("n").alias("all_n"))
    groups = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
              .select("lang", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n", "v", "all_n")]))
    groups = saved(spark, groups, "groups")
    used = used.join(groups, ["lang", "source"])

    blocks = F.greatest(F.ceil(F.col("v") / BLOCK_TERMS), F.lit(1))
    total = F.greatest(F.col("n") + F.col("v"), F.lit(1)).alias("total")
    counted = used.select(F.pmod(F.xxhash64("term"), blocks).alias("block"), "lang", "source", "term", "count", total)
    lacking = groups.select(F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"), "lang", "source",
                            F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("count"), total)
    pairs = counted.unionByName(lacking).groupBy("block", "lang").applyInPandas(_differences, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    compared = used.select("lang", "source", F.col("term").alias("item"), share("count", "n", "v").alias("p"), share("all_count", "all_n", "v").alias("q"))
    terms = compared.where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [rows.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit(part)) for part, rows in (("pair", pairs), ("term", terms))]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top)).select("lang", "source", "part", "item", "value", "rank")
