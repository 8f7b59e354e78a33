"""Token ids of texts under a byte-level vocabulary, batch by batch.

The split of a text into pieces is computed with numpy for a whole batch; only pieces that
a worker process hasn't met before go to the tokenizer.  The ids are those that the tokenizer gives for
the whole text.
"""

from __future__ import annotations

import os
import unicodedata
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from lakeside.llm.shingles import mix

_LETTER, _NUMBER, _SPACE, _OTHER = 0, 1, 2, 3
_SPACES = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Pieces that an encoder remembers before it starts afresh.  It also does after eight times as many ids.
REMEMBERED = 2_000_000
#: Characters that are split at a time, about; so few that the arrays for them stay in the processor's cache.
BLOCK = 1 << 16


@lru_cache(1)
def _kinds() -> np.ndarray:
    kinds = np.full(0x110000, _OTHER, np.uint8)
    for at in range(0x110000):
        first = unicodedata.category(chr(at))[0]
        if first == "L":
            kinds[at] = _LETTER
        elif first == "N":
            kinds[at] = _NUMBER
    kinds[_SPACES] = _SPACE
    return kinds


def piece_starts(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where the pieces of texts begin that lie side by side in ``codes``; ``ends`` holds the
    end of each text.

    A piece is a run of letters, of numbers or of other signs, with a space before it if
    there is one; a contraction such as 's or 'll; or white space.  Of the white space before a
    word, the last character is a piece of its own unless it is the word's space."""
    kind = _kinds()[codes]
    n = len(codes)
    first = np.ones(n, bool)
    first[1:] = kind[1:] != kind[:-1]
    text_start = np.zeros(n + 1, bool)
    text_start[ends] = True
    text_start[0] = True
    first |= text_start[:n]
    # the last white space before a word in the same text starts a piece; a space takes the word with it
    word = np.flatnonzero(first & (kind != _SPACE) & ~text_start[:n])
    word = word[kind[word - 1] == _SPACE]
    first[word - 1] = True
    first[word[codes[word - 1] == 32]] = False
    # contractions: an apostrophe that starts a piece, and the letters after it
    mark = np.flatnonzero((codes == 39) & first)
    mark = mark[mark + 1 < n]
    mark = mark[~text_start[mark + 1]]
    after = codes[mark + 1]
    second = np.where((mark + 2 < n) & ~text_start[np.minimum(mark + 2, n)], codes[np.minimum(mark + 2, n - 1)], 0)
    one = np.isin(after, [ord(c) for c in "stmd"])
    two = np.zeros(len(mark), bool)
    for a, b in ("re", "ve", "ll"):
        two |= (after == ord(a)) & (second == ord(b))
    for found, letters in ((mark[one], 1), (mark[two], 2)):
        first[found + 1] = False
        rest = found + 1 + letters
        rest = rest[rest < n]
        first[rest[kind[rest] == _LETTER]] = True
    return np.flatnonzero(first)


class BatchEncoder:
    """Encodes batches of texts with the tokenizer in the file ``path``.

    The ids of known pieces lie side by side in ``ids``.  A piece is found by its hash in ``keys``: in the slot that
    the hash's first bits name or, if others have that one, in the next ones."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.line_end = self.tokenizer.encode("\n", add_special_tokens=False).ids[0]
        self.forget()

    def forget(self) -> None:
        self._clear(16)
        self.ids, self.used, self.known = np.zeros(1 << 14, np.uint32), 0, 0

    def _clear(self, bits: int) -> None:
        self.bits, self.keys = bits, np.zeros(1 << bits, np.uint64)
        self.begin, self.length = np.zeros(1 << bits, np.int64), np.zeros(1 << bits, np.int32)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each hash, or the empty one where it belongs."""
        at = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        held = self.keys[at]
        left = np.flatnonzero((held != hashes) & (held != 0))
        while len(left):
            at[left] = (at[left] + 1) % len(self.keys)
            held = self.keys[at[left]]
            left = left[(held != hashes[left]) & (held != 0)]
        return at

    def _store(self, hashes: np.ndarray, begin: np.ndarray, length: np.ndarray) -> None:
        left = np.arange(len(hashes))
        while len(left):
            at = self._slots(hashes[left])
            self.keys[at] = hashes[left]  # of several for one slot, one gets it
            self.begin[at], self.length[at] = begin[left], length[left]
            left = left[self.keys[at] != hashes[left]]

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        # pieces go to the tokenizer as the lines of one text, which takes half the time of a text for each;
        # white space would run into the line ends
        blank = np.fromiter(map(str.isspace, pieces), bool, len(pieces))
        hashes = np.concatenate([hashes[~blank], hashes[blank]])
        given = ["".join([p + "\n" for p in pieces if not p.isspace()]), *[p for p in pieces if p.isspace()]]
        lines, *others = [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(given, add_special_tokens=False)]
        line_ends = np.flatnonzero(lines == self.line_end)
        length = np.concatenate([np.diff(line_ends, prepend=-1) - 1, np.array([len(x) for x in others], np.int64)])
        end = self.used + np.cumsum(length)
        while len(self.ids) < end[-1]:
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used : end[-1]] = np.concatenate([np.delete(lines, line_ends), *others])
        self.used, self.known = int(end[-1]), self.known + len(pieces)
        if 2 * self.known > len(self.keys):
            held = np.flatnonzero(self.keys)
            stored = self.keys[held], self.begin[held], self.length[held]
            self._clear((2 * self.known).bit_length())
            self._store(*stored)
        self._store(hashes, end - length, length)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        out: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(texts)
        own = [i for i, t in enumerate(texts) if t and any(s in t for s in self.special)]
        for i in own:  # the tokenizer takes these signs out before it splits the text
            out[i] = np.array(self.tokenizer.encode(texts[i], add_special_tokens=False).ids, np.uint32)
        rest, taken, size = [], set(own), 0
        for i, t in enumerate(texts):
            if t and i not in taken:
                rest.append(i)
                size += len(t)
                if size >= BLOCK:
                    self._encode(texts, rest, out)
                    rest, size = [], 0
        if rest:
            self._encode(texts, rest, out)
        return out

    def _encode(self, texts: list[str], which: list[int], out: list[np.ndarray]) -> None:
        if self.known > REMEMBERED or self.used > 8 * REMEMBERED:
            self.forget()
        whole = "".join([texts[i] for i in which])
        codes = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(texts[i]) for i in which])
        starts = piece_starts(codes, ends)
        stops = np.append(starts[1:], len(codes))
        # a piece's hash: sum over its characters of a random number for character and place; never 0
        place = np.arange(1, len(codes) + 1, dtype=np.uint64) - np.repeat(starts.astype(np.uint64), stops - starts)
        hashes = np.add.reduceat(mix(codes.astype(np.uint64) << np.uint64(32) | place), starts) | np.uint64(1)
        at = self._slots(hashes)
        new = np.flatnonzero(self.keys[at] != hashes)
        if len(new):
            unique, first = np.unique(hashes[new], return_index=True)
            sample = new[first]
            self._learn(unique, [whole[a:b] for a, b in zip(starts[sample].tolist(), stops[sample].tolist())])
            at = self._slots(hashes)
        length = self.length[at]
        done = np.concatenate(([0], np.cumsum(length)))
        ids = self.ids[np.repeat(self.begin[at] - done[:-1], length) + np.arange(done[-1])]
        bounds = done[np.searchsorted(starts, np.concatenate(([0], ends)))]
        for i, a, b in zip(which, bounds[:-1].tolist(), bounds[1:].tolist()):
            out[i] = ids[a:b]


@lru_cache(1)
def _encoder(path: str, changed: int) -> BatchEncoder:
    return BatchEncoder(path)


def shared_encoder(path: str) -> BatchEncoder:
    """The encoder for the file ``path`` that the tasks of a worker process share, one after the other.

    A task so doesn't learn again what earlier ones have met."""
    return _encoder(path, os.stat(path).st_mtime_ns)
