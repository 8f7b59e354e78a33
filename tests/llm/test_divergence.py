"""Differences in word use, against SQL and on small made-up corpora."""

import duckdb
import numpy as np
import pandas as pd
import pytest

from lakeside.llm import divergence, jobs
from tests.compare import assert_same, rows_of

DOCUMENTS = "lang string, source string, text string, value long, rank int"


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql(spark, data_dir, scale):
    assert_same(jobs.source_divergence(spark, f"{data_dir}/{scale}"), divergence.SOURCE_DIVERGENCE_SQL, f"{data_dir}/{scale}")


def test_small_blocks_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 5)
    rng = np.random.default_rng(3)
    words = [f"w{chr(97 + i)}{'é' * (i % 3)}" for i in range(24)] + ["WA", "x1y"]
    rows = [(str(rng.choice(["a", "b"])), str(rng.choice(["s", "t", "u"])), " ".join(rng.choice(words, rng.integers(0, 30))), 7, 7) for _ in range(120)]
    rows += [(None, None, None, 1, 1), ("c", "only", "one text alone", 1, 1), ("c", "", "", 1, 1), ("a", None, "Wa " * 50_000, 1, 1), ("d", "z", "", 1, 1)]
    con = duckdb.connect()
    documents = pd.DataFrame(rows, columns=["lang", "source", "text", "value", "rank"])
    con.register("documents", documents)
    expected = con.execute(divergence.SOURCE_DIVERGENCE_SQL).fetchall()
    got = rows_of(divergence.source_divergence(spark, spark.createDataFrame(rows, DOCUMENTS)))
    assert sorted(got) == sorted(expected)
    assert ("c", "", "pair", "only", 0, 1) in got and not [r for r in got if r[0] == "d"]


def test_empty_table(spark):
    assert divergence.source_divergence(spark, spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_counted_terms_are_handed_on_within_a_batch(spark, monkeypatch):
    from unittest.mock import MagicMock

    import pyarrow as pa

    monkeypatch.setattr(divergence, "HELD_TERMS", 3)
    docs = MagicMock()
    divergence.term_counts(docs)
    count = docs.select.return_value.mapInArrow.call_args[0][0]
    texts = [b"a b", b"c d", b"e f a", b"g h"]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 4, "source": ["s"] * 4, "text": texts})
    found = [b.to_pylist() for b in count(iter([batch]))]
    assert [len(rows) for rows in found if rows] == [4, 5]
    assert sum(r["count"] for rows in found for r in rows) == 9


def test_shares_of_large_counts_are_exact():
    count, total = [0, 1, 4_000_000_000_000, 8_999_999_999_999], [1, 3, 7_000_000_000_001, 9_000_000_000_000]
    expected = [1 + 10**9 * (c + 1) // t for c, t in zip(count, total)]
    assert divergence.shares(np.array(count), np.array(total)).tolist() == expected


def test_each_pair_of_sources_gets_the_sum_over_the_terms_of_a_block():
    counts = {"s": {"a": 3, "b": 1}, "t": {"b": 5}, "u": {}}
    total = {"s": 6, "t": 7, "u": 2}
    rows = [("en", s, t, c, total[s]) for s, terms in counts.items() for t, c in [(None, 0), *terms.items()]]
    found = divergence._differences(pd.DataFrame(rows, columns=["lang", "source", "term", "count", "total"]))
    share = {s: [1 + 10**9 * (counts[s].get(t, 0) + 1) // total[s] for t in "ab"] for s in counts}
    expected = {(s, o): sum((p - q) ** 2 // q for p, q in zip(share[s], share[o])) for s in counts for o in counts if s != o}
    assert {(r.source, r.item): r.value for r in found.itertuples()} == expected
