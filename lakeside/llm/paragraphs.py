"""Passages that documents share, wherever they lie in a text.

A text has two kinds of paragraphs.  Its long lines are one kind.  They are found by MinHash banding: each
gives ``BAND_ROWS`` smallest hashes for each band, and lines that agree on a whole band are compared exactly.  The
other kind finds passages inside longer lines and across short ones.  They have ``WINDOW`` words and begin where the
words themselves say: at the five words with the smallest hash among ``REACH`` such places in a
row.  So a passage of ``MIN_WORDS`` words holds at least one that is cut alike in every document, and equal
ones are found by their hash.  Paragraphs that touch in a document are joined to one passage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeside.llm.common import saved, side
from lakeside.llm.components import connected_components
from lakeside.llm.linking import SHORT_LIST, long_list_links, short_list_pairs, verified
from lakeside.llm.shingles import Words, mix, nested, rolled, set_key, slices

MIN_WORDS = 50
BAND_ROWS = 4
SHINGLE = 5
WINDOW, REACH = 32, 19


def bands_for(percent: int, recall: float, rows: int = BAND_ROWS) -> int:
    """Bands needed so that a pair just similar enough agrees on one with the chance ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - (percent / 100) ** rows))


def band_hashes(sets: list[np.ndarray], bands: int, rows: int = BAND_ROWS) -> list[np.ndarray]:
    """For every set, one hash a band of the smallest values under ``rows`` permutations."""
    if not sets:
        return []
    every = np.concatenate(sets)
    starts = np.concatenate(([0], np.cumsum([len(s) for s in sets])[:-1]))
    seeds = np.random.default_rng(7).integers(1, 2**63, (bands, rows), dtype=np.uint64)
    out = np.zeros((len(sets), bands), np.uint64)
    for band in range(bands):
        for seed in seeds[band]:
            least = np.minimum.reduceat((every ^ seed) * (seed | np.uint64(1)), starts)
            out[:, band] = mix(out[:, band] ^ mix(least))
        out[:, band] += np.uint64(band)
    return list(out)


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    size = 1
    while size * 2 <= width and len(values) > size:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if 0 < rest < len(values) else values[: len(values) - rest]


def windows(words: Words) -> np.ndarray:
    """The first words of the paragraphs of ``WINDOW`` words."""
    shingles = rolled(words.hashes, SHINGLE)
    sizes = np.diff(words.bounds)
    text = np.repeat(np.arange(len(sizes)), sizes)[: len(shingles)]
    at, end = np.arange(len(shingles)), words.bounds[text + 1]
    inside = at + SHINGLE <= end
    # texts are set so far apart that no row of places spans two of them
    place = at + (text + 1) * REACH
    spread = np.full(len(shingles) + (len(sizes) + 2) * REACH, 2**64 - 1, np.uint64)
    spread[place[inside]] = shingles[inside]
    most = ~least_of(~least_of(spread, REACH), REACH)
    return np.flatnonzero(inside & (most[np.maximum(place - REACH + 1, 0)] == shingles) & (at + WINDOW <= end))


def long_lines(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and word after the last one of every line with ``min_words`` words or more."""
    breaks = np.union1d(np.flatnonzero(words.data == 10), words.begins)
    first = np.searchsorted(words.starts, breaks)
    first, end = first[:-1], first[1:]
    return first[end - first >= min_words], end[end - first >= min_words]


_PLACE = "line int, first int, end int, start int, stop int, key long"


def _places(batch: pa.RecordBatch, words: Words, first: np.ndarray, end: np.ndarray, keys: np.ndarray) -> list[pa.Array]:
    """The columns ``row`` and those of ``_PLACE``: the line, the words and the characters of paragraphs in their texts."""
    own = np.searchsorted(words.bounds, first, "right") - 1
    begins = words.begins[own]
    characters, line = (np.concatenate(([0], np.cumsum(x))) for x in ((words.data & 0xC0) != 0x80, words.data == 10))
    starts, stops = words.starts[first], words.ends[end - 1]
    places = (line[starts] - line[begins], first - words.bounds[own], end - words.bounds[own],
              characters[starts] - characters[begins], characters[stops] - characters[begins])
    return [batch.column("row").take(pa.array(own)), *(pa.array(x.astype(np.int32)) for x in places), pa.array(keys)]


def _rows(docs: DataFrame, text: str) -> tuple[DataFrame, str]:
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("row"), F.col(text).alias("text"))
    return rows, f"row {rows.schema['row'].dataType.simpleString()}, {_PLACE}"


def _lines(docs: DataFrame, text: str, min_words: int, bands: int | None) -> DataFrame:
    """A row for each long line, with its band hashes, or with its shingles if ``bands`` is None."""
    rows, kind = _rows(docs, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column("text"))
            shingles = rolled(words.hashes, SHINGLE)
            first, end = long_lines(words, min_words)
            sets = [np.unique(shingles[a : b - SHINGLE + 1]) for a, b in zip(first.tolist(), end.tolist())]
            keys = np.array([set_key(s) for s in sets], np.int64)
            yield pa.RecordBatch.from_arrays([*_places(batch, words, first, end, keys), nested(sets if bands is None else band_hashes(sets, bands))],
                                             ["row", *(c.split()[0] for c in _PLACE.split(", ")), "hashes"])

    return rows.mapInArrow(run, f"{kind}, hashes array<long>")


def _similar_lines(spark: SparkSession, docs: DataFrame, id_col: str, text: str, percent: int, recall: float, min_words: int) -> DataFrame:
    """The long lines that have an equal or similar one, with the component they belong to as ``passage_id``."""
    found = saved(spark, _lines(docs, text, min_words, bands_for(percent, recall)), "lines")
    classes = saved(spark, found.groupBy("key").agg(
        F.min(F.col("row").getField(id_col)).alias("id"), F.count("*").alias("copies"), F.first("hashes").alias("hashes")), "line-sets")
    bands = classes.select("key", F.explode("hashes").alias("list"))
    lengths = saved(spark, bands.groupBy("list").agg(F.count("*").alias("length")).where("length > 1"), "band-lengths")
    shared = saved(spark, bands.join(side(lengths), "list"), "band-lists")
    pairs = saved(spark, short_list_pairs(shared.where(F.col("length") <= SHORT_LIST)).select("a", "b"), "line-pairs")
    crowded = shared.where(F.col("length") > SHORT_LIST).select("list", "key")

    wanted = saved(spark, classes.join(shared.select("key").distinct(), "key", "left_semi").select("key", "id"), "lines-to-compare")
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text).alias("_text"))
    texts = texts.join(side(wanted.select("id").distinct()), F.col("_id").eqNullSafe(F.col("id")), "left_semi")
    sets = saved(spark, _lines(texts, "_text", min_words, None).join(side(wanted.select("key")), "key", "left_semi")
                 .select("key", F.col("hashes").alias("shingles")).dropDuplicates(["key"]), "line-shingles")
    links = verified(pairs, sets, percent).union(long_list_links(spark, crowded, sets, percent))
    linked = saved(spark, connected_components(spark, links), "line-components")

    member = classes.join(side(linked), classes.key == linked.node, "left").select(
        "key", "copies", F.coalesce("component", "key").alias("passage_id"))
    totals = member.groupBy("passage_id").agg(F.sum("copies").alias("occurrences")).where("occurrences > 1")
    member = saved(spark, member.join(totals, "passage_id").select("key", "passage_id", "occurrences"), "repeated-lines")
    return found.drop("hashes").join(side(member), "key")


def _equal_windows(spark: SparkSession, docs: DataFrame, text: str) -> DataFrame:
    """The paragraphs of ``WINDOW`` words that occur more than once, with their hash as ``passage_id``."""
    rows, kind = _rows(docs, text)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(rolled(words.hashes, WINDOW)[windows(words)].view(np.int64))], ["key"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column("text"))
            at = windows(words)
            yield pa.RecordBatch.from_arrays(_places(batch, words, at, at + WINDOW, rolled(words.hashes, WINDOW)[at].view(np.int64)),
                                             ["row", *(c.split()[0] for c in _PLACE.split(", "))])

    # the places are only worked out for what recurs: most paragraphs never leave their task but as a hash
    counts = rows.select("text").mapInArrow(keys, "key long").groupBy("key").agg(F.count("*").alias("occurrences"))
    shared = saved(spark, counts.where("occurrences > 1"), "repeated-windows")
    return rows.mapInArrow(run, kind).join(side(shared), "key").withColumn("passage_id", F.col("key"))


def _wide_enough(spark: SparkSession, docs: DataFrame, text: str, short: DataFrame, min_words: int) -> DataFrame:
    """Those of the paragraphs ``short`` (``id``, ``first``, ``end``) around which some ``min_words`` words recur."""
    spans = short.groupBy("id").agg(F.collect_set(F.struct("first", "end")).alias("spans"))
    spans = saved(spark, spans, "short-passages")
    texts = docs.select(F.col("id").alias("_id"), F.col(text).alias("text"))
    texts = texts.join(side(spans), F.col("_id").eqNullSafe(F.col("id"))).select("id", "text", "spans")
    kind = texts.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column("text"))
            wide = rolled(words.hashes, min_words)
            found = [(i, s["first"], s["end"], at) for i, spans in enumerate(batch.column("spans").to_pylist()) for s in spans
                     for at in range(max(0, s["end"] - min_words), min(s["first"], int(words.bounds[i + 1] - words.bounds[i]) - min_words) + 1)]
            own, first, end, at = (np.array(x, np.int64) for x in (zip(*found) if found else [[]] * 4))
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(own)), pa.array(first.astype(np.int32)), pa.array(end.astype(np.int32)),
                                              pa.array(at.astype(np.int32)), pa.array(wide[words.bounds[own] + at].view(np.int64))],
                                             ["id", "first", "end", "at", "wide"])

    windows = saved(spark, texts.mapInArrow(run, f"id {kind}, first int, end int, at int, wide long"), "passage-windows")
    shared = windows.groupBy("wide").agg(F.min(F.struct("id", "at")).alias("a"), F.max(F.struct("id", "at")).alias("b")).where("a != b")
    return windows.join(shared, "wide", "left_semi").select("id", "first", "end").distinct()


def repeated_paragraphs(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                        percent: int = 80, recall: float = 0.999, min_words: int = MIN_WORDS) -> DataFrame:
    """One row for each passage of ``min_words`` words or more that has an equal or similar one elsewhere.

    Columns: those of ``docs`` but the text; ``paragraph`` (the line it begins on, from 0), ``start`` and
    ``length`` in characters; ``passage_id``, the same for all passages that begin with paragraphs linked by a Jaccard
    similarity of ``percent`` hundredths or more; ``occurrences`` of that paragraph; and ``removed``,
    false if some part of the passage has its first occurrence here, by id and place.  Words are compared without
    case, and any white space counts alike.  A passage may recur in one document.  Documents
    without such a passage, null and empty texts give no row.  If an id repeats, passages at the same place of its
    texts are joined.

    ``min_words`` is at least ``WINDOW + REACH - 1``.  Exact repeats are always found.  A passage in which words
    were changed is found if it is a line of its own, or else where enough words in a row are equal.
    """
    docs = docs.drop("paragraph", "start", "length", "passage_id", "occurrences", "removed")
    columns = ["row", "line", "first", "end", "start", "stop", "passage_id", "occurrences"]
    hits = _similar_lines(spark, docs, id_col, text, percent, recall, min_words).select(columns).union(_equal_windows(spark, docs, text).select(columns))
    hits = saved(spark, hits.withColumn("id", F.col("row").getField(id_col)), "repeated-paragraphs")
    place = F.struct("id", "first")
    first = saved(spark, hits.groupBy("passage_id").agg(F.min(place).alias("place")), "first-paragraphs")
    hits = hits.join(side(first), "passage_id").withColumn("removed", ~place.eqNullSafe(F.col("place"))).drop("place")

    # paragraphs of a document that touch are one passage
    order = Window.partitionBy("id").orderBy("first", F.desc("end"), "passage_id")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = (F.coalesce(reached, F.lit(-1)) < F.col("first")).cast("int")
    hits = saved(spark, hits.withColumn("begins", begins).withColumn("nth", F.sum("begins").over(order)), "joined-paragraphs")
    passages = saved(spark, hits.groupBy("id", "nth").agg(
        F.min_by(F.struct("row", "line", "start", "passage_id", "occurrences"), F.struct("first", -F.col("end"), "passage_id")).alias("head"),
        (F.max("end") - F.min("first")).alias("words"), F.max("stop").alias("stop"), F.min("removed").alias("removed")), "passages")
    long = F.col("words") >= min_words
    short = passages.where(~long).select(F.col("id").alias("_id"), F.col("nth").alias("_nth"))
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("nth") == F.col("_nth"))
    unsure = saved(spark, hits.join(short, same, "left_semi").select("passage_id").distinct(), "unsure-paragraphs")
    wide = _wide_enough(spark, docs.withColumnRenamed(id_col, "id"), text, hits.join(side(unsure), "passage_id", "left_semi"), min_words)
    place = F.struct("id", "first", "end")
    sure = saved(spark, hits.join(wide.select(place.alias("place")), place.eqNullSafe(F.col("place")), "left_semi").select(
        F.col("id").alias("_id"), F.col("nth").alias("_nth")).distinct(), "wide-passages")
    kept = passages.where(long).unionByName(passages.where(~long).join(sure, same, "left_semi"))
    return kept.select("head.row.*", F.col("head.line").alias("paragraph"), "head.start", (F.col("stop") - F.col("head.start")).alias("length"),
                       "head.passage_id", "head.occurrences", "removed")
