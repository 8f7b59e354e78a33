"""Fingerprints: what they recover against plain counting, and the order of the documents."""

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lakeside.llm import fingerprints as fp


def random_text(rng, words):
    return " ".join("".join(rng.choice(list("abcdeé"), rng.integers(1, 7))) + rng.choice(["", "", ".\n"]) for _ in range(words))


@pytest.fixture(scope="module")
def versions():
    """Made-up texts, each with a version that lacks some words and has others."""
    rng, pairs = np.random.default_rng(1), []
    for n in [0, 1, 2, 5, 30, 300, 5000]:
        for changed in (0, 1, n // 4, n):
            words = random_text(rng, n).split(" ")
            edited = list(words)
            for at in rng.integers(0, max(n, 1), min(changed, n)):
                edited[at] = "new" + str(rng.integers(100))
            pairs.append((" ".join(words), " ".join(edited)))
    return [*pairs, ("same " * 500, "same " * 480), ("", "x"), (" \n", "")]


def test_likeness_equals_plain_counting(versions):
    sides = [fp.paragraph_digests(pa.array([v[i] for v in versions])) for i in (0, 1)]
    got = fp.likeness(*sides)
    for i, value in enumerate(got):
        a, b = (set(d[s[:i].sum() : s[: i + 1].sum()].tolist()) for d, s in sides)
        assert value == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)


def test_peeling_recovers_the_differing_paragraphs():
    rng = np.random.default_rng(2)
    common, mine, other = (rng.integers(1, 2**63, n, dtype=np.uint64) for n in (5000, 7, 9))
    sketch = fp.Sketches(1, 16)
    for digests, sign in ((common, 1), (mine, 1), (common, -1), (other, -1)):
        sketch.add(np.zeros(len(digests), np.int64), digests, sign)
    _, found, sign = sketch.peel()
    assert not sketch.left_over()[0]
    assert set(found[sign > 0]) == set(mine) and set(found[sign < 0]) == set(other)


def test_digests_depend_on_the_text_alone(monkeypatch):
    rng = np.random.default_rng(4)
    texts = [random_text(rng, n) for n in rng.integers(0, 60, 40)]
    alone = [fp.paragraph_digests(pa.array([t]))[0].tolist() for t in texts]
    monkeypatch.setattr(fp, "BYTES_AT_ONCE", 37)
    digests, sizes = fp.paragraph_digests(pa.array(texts))
    assert [d.tolist() for d in np.split(digests, np.cumsum(sizes)[:-1])] == alone


@pytest.mark.parametrize("count", [0, 1, 2, 400])
def test_every_document_meets_the_next(spark, count):
    rng = np.random.default_rng(count)
    rows = [(int(i) * 7 - 50, random_text(rng, rng.integers(0, 40)) if i % 9 else None, "clash") for i in rng.permutation(count)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r for r in fp.compare_versions(frame.repartition(5)).collect()}
    ordered = sorted((i, t or "") for i, t, _ in rows)
    assert len(got) == count
    for (i, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        cut = len(text) // 4
        edited = text[: len(text) - cut] + after[:cut]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (got[i].near_next == 1.0) == (Counter(text) == Counter(after) and text == after)


def test_repeated_and_missing_ids(spark):
    rows = [(None, "null id"), (None, None), (5, "one two three four"), (5, "one two three four"), (5, "x" * 3_000_000)]
    got = fp.compare_versions(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(r.doc_id for r in got) == {None: 2, 5: 3}
    assert len({r.fingerprint for r in got if r.n_chars == 18}) == 1


def test_edited_versions_are_nearer_than_the_next_document(spark, sf):
    rows = fp.compare_versions(spark.read.parquet(f"{sf}/documents.parquet")).where("n_chars > 200").collect()
    assert np.mean([r.near_edited for r in rows]) > 0.5
    assert np.mean([r.near_edited > r.near_next for r in rows]) > 0.98
