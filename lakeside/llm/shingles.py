"""Word shingles of whole texts as 64-bit hashes, computed batch by batch with numpy.

Words are runs of bytes other than space and the control characters tab to carriage
return; upper-case ASCII letters count as their lower-case forms.  A shingle is a sequence
of ``width`` consecutive words.  A text with fewer words has one shingle, its whole word
sequence; a text without words, or a null text, has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RANDOM = np.random.default_rng(20240607)
_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[65:91] = _CODES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_CODES[_SPACE] = 0
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
#: Bytes hashed at a time; bounds the memory of the intermediate arrays.
BLOCK = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, BLOCK), _powers(_INVERSE, BLOCK)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that their order is as good as random."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word of ``data``, which holds whole words only."""
    space = _SPACE[data]
    edge = np.flatnonzero(np.diff(np.concatenate(([True], space, [True]))))
    starts, ends = edge[::2], edge[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    if len(data) <= BLOCK:
        np.cumsum(_CODES[data] * _UP[: len(data)], out=sums[1:])
        return starts, ends, mix((sums[ends] - sums[starts]) * _DOWN[starts])
    # one word longer than a block
    up, down = _powers(_BASE, len(data)), _powers(_INVERSE, len(data))
    np.cumsum(_CODES[data] * up, out=sums[1:])
    return starts, ends, mix((sums[ends] - sums[starts]) * down[starts])


class Words:
    """All words of a batch of texts: ``hashes``, ``starts`` and ``ends`` in ``data``, where the texts
    lie side by side, and ``bounds``, the first word of each text and the end of the last."""

    def __init__(self, texts: pa.Array):
        binary = texts.cast(pa.large_binary())
        offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset : binary.offset + len(binary) + 1]
        lengths = np.diff(offsets)
        if binary.null_count:
            lengths = np.where(np.asarray(binary.is_valid()), lengths, 0)
        self.begins = np.concatenate(([0], np.cumsum(lengths + 1)))
        # texts side by side, with a space between them so that no word spans two
        self.data = data = np.full(int(lengths.sum()) + len(binary), 32, np.uint8)
        raw = np.frombuffer(binary.buffers()[2], np.uint8) if lengths.sum() else data
        for source, target, n in zip(offsets[:-1].tolist(), self.begins[:-1].tolist(), lengths.tolist()):
            data[target : target + n] = raw[source : source + n]
        found, at = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))], 0
        while at < len(data):
            end = min(at + BLOCK, len(data))
            if end < len(data):  # cut at a space
                spaces = np.flatnonzero(_SPACE[data[at:end]])
                end = at + int(spaces[-1]) + 1 if len(spaces) else end + int(np.argmax(_SPACE[data[end:]])) + 1
            starts, ends, hashes = _word_hashes(data[at:end])
            found.append((starts + at, ends + at, hashes))
            at = end
        self.starts, self.ends, self.hashes = (np.concatenate(x) for x in zip(*found))
        self.bounds = np.searchsorted(self.starts, self.begins)


def rolled(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` consecutive words."""
    out, block, length, size = None, words, 0, 1
    while len(block) and length < width:
        power = np.uint64(pow(_BASE, size, 2**64))
        if width & size:
            n = len(words) - length - size + 1
            out = block if out is None else out[: max(n, 0)] * power + block[length : length + max(n, 0)]
            length += size
        block = block[:-size] * power + block[size:]
        size *= 2
    return mix(out) if length == width else np.zeros(0, np.uint64)


def shingle_sets(texts: pa.Array, width: int = 5) -> list[np.ndarray]:
    """The distinct shingles of every text as a sorted array of 64-bit hashes."""
    found = Words(texts)
    words, bounds, shingles = found.hashes, found.bounds, rolled(found.hashes, width)
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= width:
            own = np.sort(shingles[a : b - width + 1])
            fresh = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=fresh[1:])
            out.append(own[fresh])
        elif b > a:
            short = np.uint64(b - a)
            for h in words[a:b]:
                short = mix(np.array([short], np.uint64) * np.uint64(_BASE) + h)[0]
            out.append(np.array([short], np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``rows`` rows and ``size`` bytes of the column ``text`` (or one row),
    to bound what a worker holds for each."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            held = np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")
            end = min(at + rows, max(at + 1, int(held)))
            yield batch.slice(at, end - at)
            at = end


def set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit hash that names a set of shingles."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64))


def nested(arrays: list[np.ndarray]) -> pa.Array:
    """Arrays of 64-bit hashes as one Arrow column of lists of signed numbers."""
    ends = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def with_shingles(docs: DataFrame, text: str, width: int = 5, first: int | None = None) -> DataFrame:
    """``row`` (a struct of the columns of ``docs`` but the text), ``n`` (the number of distinct
    shingles), ``key`` (a hash of the set, null if it is empty) and ``shingles`` (the set, or
    the ``first`` smallest hashes of it)."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("row"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"), width)
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                nested([s[:first] for s in sets])], ["row", "n", "key", "shingles"])

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {kind}, n long, key long, shingles array<long>")
