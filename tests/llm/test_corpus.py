"""The other corpus operators against plain versions, exact round trips and held-out labels."""

import datetime as dt
import hashlib
import math
import os
import random
import textwrap
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lakeside.llm import exact_dedup, jobs, licenses, mixing, neighbours, packing, quality, sharding, url_lists
from lakeside.llm.tokens import BatchEncoder, shared_encoder


def test_exact_duplicates(spark):
    rows = [(1, "Ab"), (2, "aB"), (3, "É"), (4, "é"), (5, None), (6, ""), (7, "ab "), (7, "AB"), (7, "ab"), (None, "x"), (None, "X"), (9, "z" * 100_000)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, kept int")
    plain = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    groups = defaultdict(list)
    for i, t in rows:
        groups[plain(t)].append(i)
    marked = exact_dedup.mark_duplicates(spark, docs.withColumn("sha", exact_dedup.text_digest())).collect()
    assert len(marked) == len(rows)
    for r in marked:
        group = groups[plain(r.text)]
        top = max((i for i in group if i is not None), default=None)
        assert (r.keep_id, r.group_size, r.kept, r.keep_rows) == (top, len(group), r.doc_id == top, group.count(top))
        assert r.sha == hashlib.sha256(plain(r.text).encode()).hexdigest()
    left = exact_dedup.drop_duplicates(spark, docs)
    assert left.columns == docs.columns and Counter(plain(r.text) for r in left.collect()) == Counter(list(groups))
    assert exact_dedup.drop_duplicates(spark, docs.limit(0)).count() == 0


def test_poisson_counts_follow_the_distribution(spark):
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "a").alias("source"), F.lit("t").alias("text"))
    rates = spark.createDataFrame([("a", 0.7), (None, 11.0)], "source string, rate double")
    mixed = mixing.mix_sources(spark, docs, rates, seed=3)
    copies = mixed.groupBy("doc_id").agg(F.count("*").alias("n"), F.max("copy_no").alias("last"), F.first("source").alias("source")).collect()
    assert all(r.last == r.n - 1 for r in copies)
    for source, mean in (("a", 0.7), (None, 11.0)):
        seen = Counter(r.n for r in copies if r.source == source)
        for k in range(1, 20):
            expected = 20_000 * math.exp(-mean) * mean**k / math.factorial(k)
            assert abs(seen[k] - expected) < 5 * math.sqrt(expected) + 3
    again = mixing.mix_sources(spark, docs, rates, seed=3)
    assert again.exceptAll(mixed).isEmpty()


def test_rates_reach_the_target_weights(spark):
    docs = spark.createDataFrame([(1, "a", "x" * 9), (2, "a", "x" * 9), (3, "b", "x" * 19), (4, None, None)], "doc_id long, source string, text string")
    rates = {r.source: r.rate for r in mixing.source_rates(docs, {"a": 3, "b": 1, "none": 5}).collect()}
    assert rates == pytest.approx({"a": 41 * 0.75 / 20, "b": 41 * 0.25 / 20, None: 0.0})
    assert mixing.mix_sources(spark, docs.limit(0), mixing.source_rates(docs.limit(0))).count() == 0


def test_nearest_neighbours_are_found(spark, tiny, sf):
    for folder, least in ((tiny, 0.9), (sf, 0.9)):
        rows = {r.vec_id: np.array(r.embedding, float) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r.embedding}
        ids = np.array(sorted(i for i, v in rows.items() if np.isfinite(v).all() and v.any()))
        unit = np.stack([rows[i] / np.linalg.norm(rows[i]) for i in ids])
        found = defaultdict(list)
        for r in jobs.nearest_vectors(spark, folder).orderBy("query_id", "rank").collect():
            found[r.query_id].append((r.vec_id, r.score))
        hits = total = 0
        for q in ids[ids % 50 == 0]:
            scores = unit @ unit[ids == q][0]
            best = [i for i in ids[np.lexsort((ids, -scores))] if i != q][:5]
            hits, total = hits + len(set(best) & {i for i, _ in found[q]}), total + len(best)
            assert [s for _, s in found[q]] == pytest.approx([float(scores[ids == i][0]) for i, _ in found[q]])
        assert hits / total >= least


def test_nearest_of_equal_and_unusable_vectors(spark):
    rows = [(i, [1.0, 0.0]) for i in range(20)] + [(20, [0.0, 0.0]), (21, None), (22, [float("nan"), 1.0]), (23, [1.0, None]), (24, [0.0, 2.0]), (None, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(spark, vectors, F.col("vec_id").isin(0, 7, 20, 24), k=3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in found] == [
        (0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, 1.0), (7, 1, 0, 1.0), (7, 2, 1, 1.0), (7, 3, 2, 1.0), (24, 1, 0, 0.0), (24, 2, 1, 0.0), (24, 3, 2, 0.0)]
    assert neighbours.nearest(spark, vectors.limit(0), F.lit(True)).count() == 0


def test_captures_are_judged_by_the_entries_of_their_time(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    entries = spark.createDataFrame([
        ("bad.example", day(3), "spam", True), ("bad.example", day(6), None, False), ("bad.example", day(9), "adult", True),
        ("x.bad.example", day(5), "malware", True), (None, day(1), "spam", True), ("example", None, "spam", True), ("Other.Example", day(1), "spam", None)],
        "domain string, entry_time timestamp, category string, listed boolean")
    cases = [("http://bad.example/", 2, None), ("http://BAD.example:80/a", 3, "spam"), ("https://u@a.bad.example?q", 5, "spam"), ("http://x.bad.example./", 7, "malware"),
             ("http://bad.example", 6, None), ("http://bad.example", 20, "adult"), ("http://notbad.example", 4, None), ("other.example", 4, None), (None, 4, None)]
    pages = spark.createDataFrame([(i, u, day(n), "c") for i, (u, n, _) in enumerate(cases)] + [(99, "http://bad.example", None, "c")],
                                  "page_id long, url string, fetched_at timestamp, category string")
    got = {r.page_id: (r.blocked, r.category) for r in url_lists.judge_captures(spark, pages, entries).collect()}
    assert got == {i: (c is not None, c) for i, (_, _, c) in enumerate(cases)} | {99: (False, None)}
    assert url_lists.judge_captures(spark, pages, entries.limit(0)).where("blocked").count() == 0


def test_licences_match_as_whole_texts(spark):
    known = spark.createDataFrame([("L1", "The licence.\nYou may organise copies."), ("L2", ""), ("L3", "Other terms")], "license_id string, license_text string")
    texts = ["Copyright (c) 2020 Someone\n\nTHE LICENSE: you may organize copies", "the licence you may organise copies and more", "", None, "(c) 2020\nother, terms"]
    files = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, license_id string")
    got = {r.doc_id: r.license_id for r in licenses.match_licenses(spark, files, known).collect()}
    assert got == {0: "L1", 1: None, 2: None, 3: None, 4: "L3"}


def test_a_domain_on_two_lists_stays_blocked_until_both_end(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    entries = spark.createDataFrame([
        ("a.example", day(1), "spam", True), ("a.example", day(3), "adult", True), ("a.example", day(5), "adult", False), ("a.example", day(8), "spam", False),
        ("b.example", day(1), "spam", True), ("b.example", day(1), "adult", True), ("b.example", day(4), None, False), ("b.example", day(4), "malware", True)],
        "domain string, entry_time timestamp, category string, listed boolean")
    cases = [("a", 2, "spam"), ("a", 4, "adult"), ("a", 6, "spam"), ("a", 8, None), ("b", 2, "spam"), ("b", 4, "malware"), ("b", 9, "malware")]
    pages = spark.createDataFrame([(i, f"http://{d}.example/", day(n)) for i, (d, n, _) in enumerate(cases)], "page_id long, url string, fetched_at timestamp")
    got = {r.page_id: r.category for r in url_lists.judge_captures(spark, pages, entries).collect()}
    assert got == {i: c for i, (_, _, c) in enumerate(cases)}


APACHE_4C = """Apache License
Version 2.0, January 2004

4. Redistribution. You may reproduce and distribute copies of the Work, provided that You meet the following conditions:

(c) You must retain, in the Source form of any Derivative Works that You distribute, all copyright, patent, trademark, and attribution notices from the Source form of the Work; and

Copyright [yyyy] [name of copyright owner]

Licensed under the Apache License, Version 2.0"""
BSD = """Redistribution and use in source and binary forms are permitted provided that the above copyright notice is retained.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"."""


def test_line_breaks_do_not_change_what_is_a_licence(spark):
    wrapped = lambda text, width: "\n\n".join(textwrap.fill(p, width, break_long_words=False) for p in text.split("\n\n"))
    known = spark.createDataFrame([("Apache", APACHE_4C), ("BSD", BSD)], "license_id string, license_text string")
    cases = [(wrapped(t, w), i) for i, t in (("Apache", APACHE_4C), ("BSD", BSD)) for w in range(12, 100, 3)]
    # holders made up for the test
    cases += [(f"{notice}{gap}{BSD}", "BSD") for gap in ("\n", "\n\n", " ") for notice in (
        "Copyright (c) 2020, Some One", "Copyright 2019-2021 Some One\nCopyright (C) 2022 Others\nAll rights reserved.", "© Some One. All rights reserved.", "Copyright Some One")]
    cases += [(APACHE_4C.replace("[yyyy] [name of copyright owner]", "2021 Some One"), "Apache"),
              (APACHE_4C.replace("all copyright, patent, trademark", "all"), None), (BSD.replace("COPYRIGHT HOLDERS AND", ""), None),
              (APACHE_4C.replace("(c) You must retain", "(c) You may drop"), None)]
    files = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    got = {r.doc_id: r.license_id for r in licenses.match_licenses(spark, files, known).collect()}
    assert [(cases[i][0], got[i]) for i in sorted(got) if got[i] != cases[i][1]] == []


def test_token_ids_equal_those_of_the_tokenizer():
    rnd = random.Random(1)
    texts = ["", "it's he'll WE'VE 'sx", "<|endoftext|>'s a", " \n\n a\t b ", "日本 語12３ ½x", "a　b", "'"]
    texts += ["".join(rnd.choice(" \n\tabstlrvem'1!é. ") for _ in range(rnd.randint(1, 40))) for _ in range(2000)]
    encoder = BatchEncoder(jobs.tokenizer_file())
    plain = Tokenizer.from_file(jobs.tokenizer_file())
    assert [e.tolist() for e in encoder.encode(texts)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_later_tasks_reuse_the_pieces_of_earlier_ones(monkeypatch):
    plain = Tokenizer.from_file(jobs.tokenizer_file())
    texts = ["words of  one task\n\n's", " \n\t words\x1f \x1c task's", "  "]
    texts.append(" ".join(str(i).translate({48 + d: 97 + d for d in range(10)}) for i in range(40_000)))  # more pieces than the first table holds
    for _ in range(2):
        assert [e.tolist() for e in shared_encoder(jobs.tokenizer_file()).encode(texts)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
        monkeypatch.setattr(BatchEncoder, "_learn", None)  # nothing is left to learn


def test_sequences_hold_every_token_once(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-1, None), (-2, ""), (-2, "")], docs.schema))
    found = packing.pack_documents(spark, docs, jobs.tokenizer_file()).collect()
    plain = Tokenizer.from_file(jobs.tokenizer_file())
    texts = {r.doc_id: r.text for r in docs.collect()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert set(pieces) == set(texts) and len(pieces[-2]) == 2
    for i, own in pieces.items():
        ids = np.array(plain.encode(texts[i] or "", add_special_tokens=False).ids + [2], "<u4")
        own.sort(key=lambda r: r.piece)
        assert all(r.length == 1024 for r in own[1:] if i != -2)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own)
        assert i == -2 or sum(r.length for r in own) == len(ids)
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist() and own[-1].offset + own[-1].length <= 1024
    assert len(sequences) <= 1.02 * sum(r.length for r in found) / 1024 + 1


def test_exchanges_empty_sequences():
    rnd, saved = np.random.default_rng(0), 0
    for _ in range(50):
        lengths = rnd.integers(20, 50, 40)
        start = packing.best_fit(lengths, 100)
        end = packing.local_search([list(b) for b in start], lengths, 100)
        assert sorted(p for b in end for p in b) == list(range(40)) and max(lengths[b].sum() for b in end) <= 100
        saved += len(start) - len(end)
    assert saved > 0


def test_quality_on_held_out_labels(spark, sf):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf}/labels.parquet").collect()}
    rows = [r for r in jobs.quality_scores(spark, sf).collect() if r.held_out and r.doc_id in labels]
    good, bad = ([r.score for r in rows if labels[r.doc_id] == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.97
    assert np.mean([s >= jobs.GOOD for s in good]) > 0.97 and np.mean([s < jobs.GOOD for s in bad]) > 0.85


def test_quality_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.train(docs, labels) is None
    assert [r.s for r in docs.select(quality.quality_score(None, F.col("text")).alias("s")).collect()] == [0.5] * 3


def test_without_usable_labels_the_pipeline_keeps_all_documents(spark, tiny, monkeypatch):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "load_table", lambda *_: spark.createDataFrame([], "doc_id long, quality int"))
    assert corpus_pipeline.keep_good(spark, docs, tiny).count() == docs.count() > 0


def test_hilbert_curve_visits_neighbours():
    for dims, bits in ((2, 4), (3, 3)):
        cells = np.stack(np.meshgrid(*[np.arange(2**bits)] * dims), -1).reshape(-1, dims)
        order = np.argsort(sharding.hilbert_index(cells, bits))
        assert (np.abs(np.diff(cells[order], axis=0)).sum(1) == 1).all()


def test_shards_are_even_and_narrow(spark):
    docs = spark.range(10_001).select(F.when(F.col("id") > 3, F.col("id")).alias("doc_id"), (F.col("id") * 7919 % 1000).alias("size"),
                                      F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), F.col("id") % 50)).alias("source"), F.lit("x").alias("slot"))
    rows = sharding.hilbert_shards(spark, docs, ["size", "source"], 8).collect()
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    assert sorted(shards) == list(range(8)) and {len(s) for s in shards.values()} == {1250, 1251}
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    widths = [max(r.size for r in s) - min(r.size for r in s) for s in shards.values()]
    assert np.mean(widths) < 700
    assert sharding.hilbert_shards(spark, docs.limit(0), ["size", "source"], 8).count() == 0


def test_pipeline_stages_keep_clean_documents(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    clean = stages["quality classifier"](spark, docs, sf)
    assert clean.columns == docs.columns
    unique = stages["exact dedup"](spark, clean, sf)
    assert unique.count() == clean.select(exact_dedup.text_digest()).distinct().count()
    assert stages["source mixing"](spark, unique, sf).columns == docs.columns


def test_pipeline_end_to_end(spark, tiny):
    packed = corpus_pipeline.run(spark, tiny)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0 < packed.count()


def test_parallel_vectors_tie_and_go_by_id(spark):
    rows = [(i, [float(x * i) for x in (0.3, -0.7, 1.1)]) for i in range(30, -1, -1) if i] + [(0, [0.3, -0.7, 1.1]), (99, [1.0, 1.0, 1.0])]
    found = neighbours.nearest(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, k=5)
    assert [r.vec_id for r in found.orderBy("rank").collect()] == [1, 2, 3, 4, 5]


def test_exact_dedup_keeps_the_values_of_clashing_columns(spark):
    rows = [(1, "a", 7, 8, "x"), (2, "A", 9, 10, "y"), (3, "b", 11, 12, "z")]
    left = exact_dedup.drop_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string, kept int, group_size int, keep_id string"))
    assert sorted(tuple(r) for r in left.collect()) == rows[1:]


def test_full_pieces_are_packed_outside_the_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 10)
    rows = [(i, "word " * n, "s") for i, n in enumerate([400, 3, 5, 7, 200, 1, 2, 9, 11, 30, 31, 8, 6])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    placed = packing.pack_documents(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), capacity=32).collect()
    held = {}
    for r in placed:
        held.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in held.values():
        ends = [0]
        for offset, length in sorted(pieces):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 32
    assert all((r.sequence_id < 0) == (r.length == 32) for r in placed) and len({(r.doc_id, r.piece) for r in placed}) == len(placed)
