"""Fingerprints of documents that tell which passages two versions don't share.

A text is cut into short paragraphs wherever its own words say so, so that an edit only changes the
paragraphs it touches.  The fingerprint is a table of cells.  Every paragraph's digest is added to three of
them.  Taking one fingerprint from another cancels what both texts have.  A cell left with one
digest gives it away; it is taken out of its other cells, which frees the next ones, until all are
empty.  If that comes to a stop, the tables are too small for the difference and are built
again at four times the size.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lakeside.llm.shingles import mix, slices

TABLES = 3
#: Cells of each of the three tables for a short text, and paragraphs to a cell in longer ones.
LEAST_CELLS, FILL = 4, 16
#: Cells that are worked on at a time, and bytes.
CELLS_AT_ONCE, BYTES_AT_ONCE = 3_000_000, 1 << 20

_RANDOM = np.random.default_rng(99)
_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_PLACES = _RANDOM.integers(1, 2**63, 4096, dtype=np.uint64) | np.uint64(1)
_ODD = _RANDOM.integers(1, 2**63, TABLES + 2, dtype=np.uint64) | np.uint64(1)
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where paragraphs begin: at every text, and at each third word or so, chosen by its first letters."""
    found = [offsets[:-1][np.diff(offsets) > 0]]
    for at in range(1, len(data), BYTES_AT_ONCE):
        end = min(at + BYTES_AT_ONCE, len(data))
        word = np.flatnonzero(_SPACE[data[at - 1 : end - 1]] & ~_SPACE[data[at:end]]) + at
        text_end = offsets[np.searchsorted(offsets, word, "right")]
        letters = np.zeros(len(word), np.uint64)
        for i in range(3):
            letters = letters * _ODD[0] + np.where(word + i < text_end, _CODES[data[np.minimum(word + i, text_end - 1)]], 0)
        found.append(word[mix(letters) % np.uint64(3) == 0])
    return np.unique(np.concatenate(found))


def paragraph_digests(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Digests of the paragraphs of all texts, and how many each text has.

    Digests of a text that has a paragraph several times differ, so that each one counts."""
    binary = texts.cast(pa.large_binary())
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset : binary.offset + len(binary) + 1]
    if not len(binary) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint64), np.zeros(len(binary), np.int64)
    data, offsets = np.frombuffer(binary.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
    starts = _cuts(data, offsets)
    sums = np.zeros(len(starts), np.uint64)
    for at in range(0, len(data), BYTES_AT_ONCE):
        place = np.arange(at, min(at + BYTES_AT_ONCE, len(data)))
        own = np.searchsorted(starts, place, "right") - 1
        into = place - starts[own]
        values = _CODES[data[place]] * (_PLACES[into & 4095] + (into >> 12).astype(np.uint64) * _ODD[1])
        first = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
        sums[own[first]] += np.add.reduceat(values, first)
    text = np.searchsorted(offsets, starts, "right") - 1
    digests = mix(sums)
    order = np.lexsort((digests, text))
    again = np.concatenate(([False], (digests[order][1:] == digests[order][:-1]) & (text[order][1:] == text[order][:-1])))
    nth = np.arange(len(order)) - np.maximum.accumulate(np.where(again, 0, np.arange(len(order))))
    digests[order] = mix(digests[order] + nth.astype(np.uint64) * _ODD[2])
    return digests, np.bincount(text, minlength=len(binary))


def cells_for(paragraphs: np.ndarray) -> np.ndarray:
    """Cells in each table for texts of so many paragraphs: a power of two."""
    return 2 ** np.ceil(np.log2(np.maximum(LEAST_CELLS, paragraphs / FILL))).astype(np.int64)


class Sketches:
    """The cells of many texts, or of the differences of many pairs: how many digests lie in a cell, the sum of
    them and the sum of their checks."""

    def __init__(self, rows: int, cells: int):
        self.cells = cells
        self.count = np.zeros(rows * TABLES * cells, np.int64)
        self.total = np.zeros(len(self.count), np.uint64)
        self.check = np.zeros(len(self.count), np.uint64)

    def add(self, row: np.ndarray, digests: np.ndarray, sign: np.ndarray | int = 1) -> None:
        """Add the digests to their rows, or take away those whose sign is -1."""
        sign = np.broadcast_to(np.asarray(sign, np.int64), len(digests))
        factor = sign.astype(np.uint64)
        check = mix(digests ^ _ODD[3]) * factor
        for table in range(TABLES):
            slot = (mix(digests * _ODD[table]) % np.uint64(self.cells)).astype(np.int64)
            at = (row * TABLES + table) * self.cells + slot
            np.add.at(self.count, at, sign)
            np.add.at(self.total, at, digests * factor)
            np.add.at(self.check, at, check)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, digest and sign of everything that can be recovered; the cells of a row are empty if it was all."""
        found, idle, table = [], 0, 0
        tables = np.arange(len(self.count)).reshape(-1, TABLES, self.cells)
        while idle < TABLES:
            # within one table a digest has one cell, so none is found twice
            at = tables[:, table].ravel()
            at = at[np.abs(self.count[at]) == 1]
            factor = self.count[at].astype(np.uint64)
            digests = self.total[at] * factor
            real = mix(digests ^ _ODD[3]) * factor == self.check[at]
            row, digests, sign = at[real] // (TABLES * self.cells), digests[real], self.count[at[real]]
            self.add(row, digests, -sign)
            found.append((row, digests, sign))
            idle, table = (0 if len(row) else idle + 1), (table + 1) % TABLES
        return tuple(np.concatenate(x) for x in zip(*found))

    def left_over(self) -> np.ndarray:
        """For each row, whether its cells are not empty."""
        return (self.count != 0).reshape(-1, TABLES * self.cells).any(1) | (self.total != 0).reshape(-1, TABLES * self.cells).any(1)


def _of_rows(digests: np.ndarray, sizes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The digests of ``rows``, and for each of them which of ``rows`` it is from."""
    ends = np.cumsum(sizes)
    own = np.repeat(np.arange(len(rows)), sizes[rows])
    into = np.arange(len(own)) - np.repeat(np.cumsum(sizes[rows]) - sizes[rows], sizes[rows])
    return digests[(ends - sizes)[rows][own] + into], own


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """For each pair of texts, given as :func:`paragraph_digests`, the share of their paragraphs that both have.

    Starts with the fingerprints' own size and takes four times as many cells for the pairs whose difference doesn't come out."""
    cells = np.maximum(cells_for(a[1]), cells_for(b[1]))
    only = np.zeros((2, len(cells)), np.int64)
    open_pairs, size = np.ones(len(cells), bool), LEAST_CELLS
    while open_pairs.any():
        due = np.flatnonzero(open_pairs & (cells <= size))
        step = max(1, CELLS_AT_ONCE // (TABLES * size))
        for rows in (due[i : i + step] for i in range(0, len(due), step)):
            sketch = Sketches(len(rows), size)
            for side, sign in ((a, 1), (b, -1)):
                digests, own = _of_rows(*side, rows)
                sketch.add(own, digests, sign)
            row, _, sign = sketch.peel()
            whole = ~sketch.left_over()
            for side, own in enumerate((row[sign > 0], row[sign < 0])):
                only[side, rows[whole]] = np.bincount(own, minlength=len(rows))[whole]
            open_pairs[rows[whole]] = False
        size *= 4
    every = a[1] + only[1]
    return np.where(every > 0, (a[1] - only[0]) / np.maximum(every, 1), 1.0)


def fingerprints(digests: np.ndarray, sizes: np.ndarray) -> list[str]:
    """The cells of each text as text: 14 bytes each, in base 64."""
    cells, out = cells_for(sizes), [""] * len(sizes)
    for size in np.unique(cells).tolist():
        rows = np.flatnonzero(cells == size)
        sketch = Sketches(len(rows), size)
        own_digests, own = _of_rows(digests, sizes, rows)
        sketch.add(own, own_digests)
        packed = np.zeros(len(sketch.count), [("count", "<u2"), ("total", "<u8"), ("check", "<u4")])
        packed["count"], packed["total"], packed["check"] = sketch.count, sketch.total, sketch.check
        for row, cell in zip(rows.tolist(), packed.reshape(len(rows), -1)):
            out[row] = base64.b64encode(cell.tobytes()).decode()
    return out


_RESULT = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
_NAMES = [c.split()[0] for c in _RESULT.split(", ")]


def _compared(texts: list[str], following: list[str]) -> list[pa.Array]:
    """The result's columns for texts and those that follow them."""
    edited = []
    for text, after in zip(texts, following):
        cut = len(text) // 4
        edited.append(text[: len(text) - cut] + after[:cut])
    own, new, after = (paragraph_digests(pa.array(t, pa.large_string())) for t in (texts, edited, following))
    return [pa.array([len(t) for t in texts], pa.int64()), pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            pa.array(fingerprints(*own), pa.string()), pa.array(fingerprints(*new), pa.string()),
            pa.array(likeness(own, new)), pa.array(likeness(own, after))]


def _ranges(docs: DataFrame, count: int) -> tuple[Column, Column]:
    """The range of an id, and the range that needs it too because it begins the next one.

    There are at most ``count`` ranges with about equally many ids; only their first ids come to the driver."""
    parts = docs.select("id").repartitionByRange(count, "id").groupBy(F.spark_partition_id()).agg(F.min(F.struct("id")).alias("first"))
    firsts = [r.first.id for r in parts.orderBy("first").collect()] or [None]
    kind = docs.schema["id"].dataType
    bounds = F.array(*[F.lit(f).cast(kind) for f in firsts[1:]]).cast(ArrayType(kind))
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(firsts).bit_length()))])
    # a search by halves for the number of bounds that the id has reached
    own = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.try_element_at(bounds, at + step) <= F.col("id"), at + step).otherwise(at))
    begins = F.when(own == 0, F.col("id").eqNullSafe(F.lit(firsts[0]).cast(kind))).otherwise(F.try_element_at(bounds, own) == F.col("id"))
    return own, F.when(begins, F.pmod(own - 1, F.lit(len(firsts))))


def compare_versions(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every document and a version of it whose last quarter comes from the document after it.

    Columns: ``id_col``; ``n_chars`` in code points; ``edited_sha256``; the ``fingerprint`` of both texts; and how near
    the document's is to that of the edited text and of the next document, from 0 to 1.  The order is
    that of the ids, null first, and of a hash of the text where ids repeat; after the last document comes the first.  A null text
    counts as empty, and two empty texts are as near as can be.  Other columns are left out.

    Documents are sorted in ranges of ids, each of which is one stream that ends with a copy of the document
    after it.  The texts are shuffled once.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own, before = _ranges(rows, tasks)
    placed = rows.withColumn("own", own).withColumn("before", before).select("id", "text", F.explode(F.filter(F.array(
        F.struct(F.col("own").alias("range"), F.lit(False).alias("copy")), F.struct(F.col("before").alias("range"), F.lit(True).alias("copy"))),
        lambda place: place["range"].isNotNull())).alias("place"))
    ordered = placed.repartitionByRange(tasks, "place.range").sortWithinPartitions("place", "id", F.xxhash64("text"))

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for part in slices(batches):
            if last is not None:
                part = pa.Table.from_batches([last, part]).combine_chunks().to_batches()[0]
            texts, last = part.column("text").to_pylist(), part.slice(part.num_rows - 1)
            done = [i for i, copy in enumerate(part.column("copy").to_pylist()[:-1]) if not copy]
            yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(done, pa.int64())),
                                              *_compared([texts[i] for i in done], [texts[i + 1] for i in done])], ["id", *_NAMES])

    kind = rows.schema["id"].dataType.simpleString()
    return ordered.select("id", "text", "place.copy").mapInArrow(stream, f"id {kind}, {_RESULT}").withColumnRenamed("id", id_col)
