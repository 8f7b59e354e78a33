"""Packing tokenized documents into fixed-length training sequences with little padding.

Documents longer than a sequence are cut; all other pieces stay whole.  Pieces are first placed
by best fit, longest first.  A local search then works on the sequences that aren't full: between
a fuller and an emptier one it moves a piece or two, or exchanges one for one, one for two or two
for one, whenever that fills the fuller one further.  This raises the sum of squared fills and
gathers the free room in few sequences, until those are empty.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.llm.common import saved
from lakeside.llm.shingles import slices
from lakeside.llm.tokens import shared_encoder

#: The emptiest sequences that each other one is filled up from.
PARTNERS = 48
#: Pieces that one task packs.  Each task leaves less than one sequence more than needed, as a rule.
GROUP_PIECES = 100_000


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Sequences as lists of piece numbers: each piece, longest first, goes where it leaves
    the least room."""
    bins: list[list[int]] = []
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by free room
    rooms = 0  # bit r is set if a bin with r free exists
    for piece in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[piece])
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            at = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(bins)
            bins.append([])
        bins[at].append(piece)
        left = room - size
        if left:
            open_bins[left].append(at)
            rooms |= 1 << left
    return bins


def _exchange(out: list[int], into: list[int], free: int, size: list[int]) -> tuple[list[int], list[int]] | None:
    """Pieces of ``out`` and pieces of ``into`` to exchange so that ``into`` gets fuller by as much as
    its ``free`` room allows; None if there are none."""
    best, found = 0, None
    gives = [([a], size[a]) for a in out]
    gives += [([a, b], size[a] + size[b]) for i, a in enumerate(out) for b in out[i + 1 :]]
    takes = [([], 0), *(([a], size[a]) for a in into)]
    pairs = [([a, b], size[a] + size[b]) for i, a in enumerate(into) for b in into[i + 1 :]]
    for given, more in gives:
        for taken, less in takes + pairs if len(given) == 1 else takes:
            if best < more - less <= free:
                best, found = more - less, (given, taken)
    return found


def local_search(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """``bins`` with as many of them emptied as exchanges between two sequences can.

    Each sequence that isn't full, the fullest first, is filled up from the emptiest ones.  Free
    room so gathers in the emptiest until they have nothing left.  Rounds go on until nothing can be
    exchanged with the ``PARTNERS`` emptiest ones or no fewer sequences are possible; each raises the
    sum of squared fills.  Exchanges among the other sequences are not tried."""
    size = lengths.tolist()
    count, fewest = len(bins), -(-sum(size) // capacity)
    free = {i: capacity - sum(size[p] for p in b) for i, b in enumerate(bins)}
    bins, moved = list(bins), True
    while moved and count > fewest:
        moved = False
        order = sorted((i for i, room in free.items() if 0 < room < capacity), key=free.get)
        for place, into in enumerate(order):
            for out in order[: max(place, len(order) - 1 - PARTNERS) : -1]:
                if not free[into] or not bins[into]:
                    break
                if free[out] < free[into] or not bins[out]:
                    continue
                if swap := _exchange(bins[out], bins[into], free[into], size):
                    given, taken = swap
                    gain = sum(size[p] for p in given) - sum(size[p] for p in taken)
                    bins[out] = [p for p in bins[out] if p not in given] + taken
                    bins[into] = [p for p in bins[into] if p not in taken] + given
                    free[into], free[out] = free[into] - gain, free[out] + gain
                    moved = True
                    count -= not bins[out]
    return [b for b in bins if b]


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece, and its offset there."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for number, pieces in enumerate(local_search(best_fit(lengths, capacity), lengths, capacity)):
        sequence[pieces] = number
        offset[pieces] = np.concatenate(([0], np.cumsum(lengths[pieces])[:-1]))
    return sequence, offset


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, text: str = "text") -> DataFrame:
    """``row`` (the columns of ``docs`` but the text), ``piece``, ``start``, ``length`` and
    ``ids_crc32`` of each piece of each document.  A null text counts as an empty one."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("row"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        for batch in slices(batches):
            owner, out = [], []
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for i, ids in enumerate(encoder.encode(texts)):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                start = 0
                for piece, end in enumerate(range(len(ids) % capacity or capacity, len(ids) + 1, capacity)):
                    owner.append(i)
                    out.append((piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    start = end
            columns = list(zip(*out)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(owner, pa.int64())), pa.array(columns[0], pa.int32()),
                 *(pa.array(c, pa.int64()) for c in columns[1:])], ["row", "piece", "start", "length", "ids_crc32"])

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {kind}, piece int, start long, length long, ids_crc32 long")


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2,
                   text: str = "text") -> DataFrame:
    """One row for each piece of each document, with its place in a training sequence.

    ``tokenizer`` is the path of a tokenizer file that every worker can read.  A document is
    its token ids and ``end_id``; one longer than ``capacity`` is cut so that only its first piece is
    shorter.  New columns, which replace those of ``docs`` with the same names: ``piece`` (from
    0), ``start`` (ids of the document before it), ``length``, ``ids_crc32`` (of its ids as unsigned
    little-endian 32-bit numbers), ``sequence_id`` and ``offset``.  Repeated rows are packed as often
    as they occur.
    """
    docs = docs.drop("piece", "start", "length", "ids_crc32", "sequence_id", "offset")
    pieces = saved(spark, tokenized_pieces(docs, tokenizer, capacity, end_id, text), "pieces")
    short = pieces.where(F.col("length") < capacity)
    groups = max(1, -(-short.count() // GROUP_PIECES))
    spread = F.pmod(F.xxhash64("ids_crc32", "start", F.monotonically_increasing_id()), F.lit(groups))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = pack(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=sequence + (int(group["group"].iloc[0]) << 32), offset=offset).drop(columns="group")

    kind = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    packed = short.withColumn("group", spread).groupBy("group").applyInPandas(place, f"{kind}, sequence_id long, offset long")
    # a piece that fills a sequence has one to itself, with a number below zero
    full = pieces.where(F.col("length") == capacity).withColumns({
        "sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    placed = packed.unionByName(full)
    return placed.select("row.*", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
