"""Conversation repair against a search through all edits.  All turns here are made up for the tests."""

import hashlib
import itertools
import random
import re

from lakeside.llm import conversations as cv

WHOLE = re.compile(r"(s?(ua)+)?")


def brute_force(turns, inserts=1):
    """Cheapest cost, first letters and the repaired lines over every combination of edits."""
    faults, seen = [], set()
    for role, text in turns:
        stripped = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not stripped else "duplicate" if (role, text) in seen else "" if stripped[-1] in ".!?" else "truncated")
        seen.add((role, text))
    best = None
    slots = [()] + [(r,) for r in ("user", "assistant")] if inserts else [()]
    choices = []
    for (role, text), fault in zip(turns, faults):
        edits = [("D", 2, None)]
        if fault not in ("blank", "duplicate"):
            extra = 5 * (fault == "truncated")
            edits += [("K", extra, (role, text))] + [("R", 1 + extra, (r, text)) for r in ("user", "assistant")]
        choices.append(edits)
    for gaps in itertools.product(slots, repeat=len(turns) + 1):
        if sum(map(len, gaps)) > inserts:
            continue
        for edits in itertools.product(*choices):
            cost, letters, lines = 0, "", []
            for gap, edit in itertools.zip_longest(gaps, edits):
                for r in gap:
                    cost, letters = cost + 5, letters + "I"
                    lines.append((r, ""))
                if edit:
                    cost, letters = cost + edit[1], letters + edit[0]
                    lines += [edit[2]] if edit[2] else []
            if WHOLE.fullmatch("".join(r[:1] or "-" for r, _ in lines)):
                found = (cost, letters, "\n".join(f"{r}:{t}" for r, t in lines))
                best = min(best or found, found)
    return faults, best


def test_repairs_equal_a_search_through_all_edits(spark):
    rng = random.Random(5)
    made = {}
    for conv in range(150):
        made[conv] = [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]),
                       rng.choice(["Yes.", "No!", "Why?  ", "cut", "", " \n", "Ünd."])) for _ in range(rng.randint(0, 5))]
    rows = [(c, t, role, text) for c, turns in made.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    got = {r.conv_id: r for r in cv.repair_conversations(frame, ids).collect()}
    assert set(got) == set(made)
    for conv, turns in made.items():
        faults, (cost, letters, text) = brute_force(turns)
        row = got[conv]
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, letters, hashlib.sha256(text.encode()).hexdigest()), turns
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        initials = [r[:1] for r, _ in turns]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_blocks_give_the_same_repair_as_one_search(monkeypatch):
    rng = random.Random(6)
    many = [bytes(rng.choices(range(16), weights=[9, 1, 1, 1] * 4, k=n)) for n in (1, 7, 8, 9, 40, 200)]
    whole = [cv.cheapest_repair(c) for c in many]
    monkeypatch.setattr(cv, "BLOCK", 8)
    assert [cv.cheapest_repair(c) for c in many] == whole


def test_odd_conversations(spark):
    rows = [
        ("a", None, None, None),  # null role and text are one space
        ("b", 3, "user", "Hi."), ("b", 7, "assistant", "Hello."), ("b", 7, "assistant", "Hello."), ("b", None, "system", "Be brief."),
        (None, 1, "user", "x" * 300_000 + "."), (None, 2, "assistant", "Long."),
    ]
    frame = spark.createDataFrame([(*r, 1, "clash") for r in rows], "conv_id string, turn long, role string, text string, cost int, audit string")
    ids = spark.createDataFrame([("a",), ("b",), ("b",), ("c",), (None,)], "conv_id string")
    got = {r.conv_id: tuple(r)[1:] for r in cv.repair_conversations(frame, ids).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got["a"] == (0, 1, 0, 0, 0, 2, "D", sha(""))
    assert got["b"] == (3, 0, 1, 0, 1, 2, "KKKD", sha("system:Be brief.\nuser:Hi.\nassistant:Hello."))
    assert got["c"] == (0, 0, 0, 0, 0, 0, "", sha(""))
    assert got[None] == (0, 0, 0, 0, 0, 0, "KK", sha("user:" + "x" * 300_000 + ".\nassistant:Long."))
    assert cv.repair_conversations(frame.limit(0), ids.limit(0)).count() == 0
