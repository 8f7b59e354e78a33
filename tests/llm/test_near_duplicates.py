"""Near-duplicate classes and repeated passages against plain comparisons of all pairs."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from lakeside.llm import linking, paragraphs, shingle_join, shingles
from lakeside.llm.components import connected_components

SCHEMA = "doc_id long, text string, key string, n_shingles int"


def words_of(text):
    return (text or "").encode().lower().split()


def plain_shingles(text):
    words = words_of(text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_components(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def plain_classes(rows):
    sets = {i: plain_shingles(t) for i, t in rows}
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), c) for i, c in plain_components(links, sets).items()}


def made_up_texts(seed=1, groups=60):
    """Texts made up for the test: families of edited copies, short ones and a shared passage."""
    rnd = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3000)]
    passage = rnd.choices(vocabulary, k=60)
    texts = [None, "", " \n\t", "one", "One", "one two", "one two three four five", "one two three four five six"]
    for _ in range(groups):
        base = rnd.choices(vocabulary, k=rnd.choice([6, 9, 12, 20, 28, 40, 90, 300]))
        if rnd.random() < 0.5:
            base = base + passage
        for _ in range(rnd.choice([1, 2, 5])):
            copy = list(base)
            for _ in range(rnd.choice([0, 1, 1, 2, 4, 6])):
                copy[rnd.randrange(len(copy))] = rnd.choice(vocabulary)
            texts.append(rnd.choice([" ", "\n", "  "]).join(copy))
    return list(enumerate(texts))


def classes(spark, rows):
    docs = spark.createDataFrame([(i, t, "own", 7) for i, t in rows], SCHEMA)
    found = shingle_join.near_duplicates(spark, docs)
    assert found.columns == ["doc_id", "key", "n_shingles", "component_id"]
    return {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()}


def test_classes_equal_comparison_of_all_pairs(spark):
    rows = made_up_texts()
    assert classes(spark, rows) == plain_classes(rows)


def test_a_large_group_of_near_copies_is_held_together(spark):
    rnd = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(150):  # every two copies differ in up to six places
        copy = list(base)
        for _ in range(3):
            copy[rnd.randrange(120)] = f"x{rnd.random()}"
        rows.append((i, " ".join(copy)))
    assert classes(spark, rows) == plain_classes(rows)


def test_real_documents(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicates(spark, docs).collect()}
    assert got == plain_classes([tuple(r) for r in docs.collect()])


def test_one_document_of_each_class_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(5, text), (3, text + " x"), (9, "other words"), (None, text + " y"), (4, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in shingle_join.keep_one(spark, docs).collect()) == [3, 4, 6, 9]


def test_one_document_stays_where_ids_repeat_or_are_missing(spark):
    text = lambda letter: " ".join(f"{letter}{i}" for i in range(50))
    rows = [(i, text(letter) + end) for i, letter in ((3, "a"), (3, "b"), (None, "c"), (None, "d")) for end in ("", " x", " y")] + [(9, text("a") + " z")]
    left = shingle_join.keep_one(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text[0], r.doc_id) for r in left) == [("a", 3), ("b", 3), ("c", None), ("d", None)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert shingle_join.near_duplicates(spark, docs).count() == 0
    assert shingle_join.keep_one(spark, docs).columns == docs.columns
    assert paragraphs.repeated_paragraphs(spark, docs).count() == 0


def test_shingles_of_odd_texts():
    texts = [t for _, t in made_up_texts()] + ["É a b c d e", "a\x0bb\x0cc d e f", "x" * 70000 + " y z a b c"]
    sets = shingles.shingle_sets(pa.array(texts).slice(2))
    assert [len(s) for s in sets] == [len(plain_shingles(t)) for t in texts[2:]]
    a, b = shingles.shingle_sets(pa.array(["A b C d e f", "a B c D e F g"]))
    assert len(np.intersect1d(a, b)) == 2


def test_components(spark):
    rnd = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(rnd.randrange(90), rnd.randrange(90)) for _ in range(60)] + [(1, 1)]
    found = connected_components(spark, spark.createDataFrame(links, "a long, b long"))
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert {r.node: r.component for r in found.collect()} == plain_components(links, nodes)


def test_links_inside_a_block():
    rnd = random.Random(3)
    sets = [np.unique(np.array(rnd.sample(range(40), 25), np.uint64)) for _ in range(60)]
    near = linking.linked(sets, 50, width=16)
    for i, j in itertools.combinations(range(60), 2):
        common = len(np.intersect1d(sets[i], sets[j]))
        assert near[i, j] == (2 * common >= 50 - common)
    links = linking.spanning_links(near)
    assert len(links) < 60 and all(near[i, j] for i, j in links)


@pytest.mark.parametrize("seed", [1, 2])
def test_passages_are_found_where_they_recur(spark, seed):
    rnd = random.Random(seed)
    word = lambda: f"w{rnd.randrange(5000)}"
    passage = [word() for _ in range(60)]
    edited = passage[:30] + ["changed"] + passage[31:]
    own = lambda n: " ".join(word() for _ in range(n))
    texts = [own(80) + "\n" + " ".join(passage), " ".join(edited) + "\n" + own(70), own(200), own(10) + "\nshort line", None, "",
             own(60) + "\nshort line"]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, start string")
    found = paragraphs.repeated_paragraphs(spark, docs).orderBy("doc_id").collect()
    assert [(r.doc_id, r.paragraph, r.occurrences, r.removed) for r in found] == [(0, 1, 2, False), (1, 0, 2, True)]
    assert texts[0][found[0].start :][: found[0].length] == " ".join(passage)


def plain_passages(texts, n=50):
    """The words of each text that lie in some ``n`` words that recur anywhere."""
    places = {}
    for i, text in enumerate(texts):
        words = words_of(text)
        for at in range(len(words) - n + 1):
            places.setdefault(tuple(words[at : at + n]), []).append((i, at))
    return {(i, at + k) for found in places.values() if len(found) > 1 for i, at in found for k in range(n)}


def test_passages_inside_lines_and_across_lines(spark):
    rnd = random.Random(8)
    own = lambda n: [f"v{rnd.randrange(9000)}" for _ in range(n)]
    passages = [own(n) for n in (50, 51, 60, 75, 200, 49, 40)]
    texts = []
    for k in range(60):  # made-up texts that hold passages at odd places, with other line breaks each time
        words = own(rnd.randrange(60))
        for _ in range(rnd.choice([0, 1, 1, 2])):
            words += passages[rnd.randrange(len(passages))] + own(rnd.randrange(1, 90))
        texts.append("".join(w.upper() + rnd.choice([" ", " ", "\t ", "\n"]) for w in words))
    texts += ["again and again " * 400, "\n" + " ".join(own(3000)), None, "", " "]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, first int, row string")
    found = paragraphs.repeated_paragraphs(spark, docs).collect()
    covered = set()
    for r in found:
        assert texts[r.doc_id][: r.start].count("\n") == r.paragraph and (r.first, r.row) == (1, "x")
        before = len(words_of(texts[r.doc_id][: r.start]))
        covered |= {(r.doc_id, before + k) for k in range(len(words_of(texts[r.doc_id][r.start : r.start + r.length])))}
    # the last paragraph of a passage may reach a few words beyond it
    exact, nearly = plain_passages(texts), plain_passages(texts, 46)
    assert {i for i, _ in exact} <= {i for i, _ in covered} <= {i for i, _ in nearly}
    assert len(covered & exact) > 0.8 * len(exact) and len(covered - nearly) < 0.1 * len(covered)
    assert any(not r.removed for r in found) and any(r.removed for r in found)


def test_passages_of_repeated_ids_and_very_long_texts(spark):
    rnd = random.Random(9)
    own = lambda n: " ".join(f"v{rnd.randrange(9000)}" for _ in range(n))
    passage = own(70)
    rows = [(1, own(5) + " " + passage), (1, own(100_000) + " " + passage + " " + own(9)), (None, passage + " end"), (2, own(90))]
    found = paragraphs.repeated_paragraphs(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0) for r in found) == [0, 1, 1]
