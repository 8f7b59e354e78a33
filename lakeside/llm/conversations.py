"""The cheapest repair of damaged conversations, with an audit letter for every turn.

A whole conversation has the role initials ``(s?(ua)+)?``: an optional system turn, then user
and assistant in turns.  Every turn is kept (K), given another role (R) or deleted (D), and the
cheapest way through the conversation is a shortest path whose nodes are a turn and the role
before it.  Each edit has one whole number as its weight.  The cost is in the high digits, and the letter
in the low digit that belongs to the turn's place, with zeros at the end, so the least sum is
the cheapest repair and, among equally cheap ones, the one whose letters come first.

A missing turn could also be inserted (I), at ``INSERT``.  That never pays: taking an inserted turn out again
together with the turn that it alternates with, and a system turn left alone by that, costs two deletions
at most.

Long conversations are solved in blocks from the last to the first.  A block sees what follows
as one more digit, so the numbers stay short however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, CUT_SHORT = 0, 1, 2, 5, 5
NO_FAULT, BLANK, DUPLICATE, TRUNCATED = range(4)
#: Turns solved at a time.
BLOCK = 256
_SPACES = " \t\n\v\f\r"
_INITIALS = "sua"
# what came before: nothing, a system turn, a user turn, an assistant turn
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_LETTERS = "\0DKR"
_BITS = 2


def _next_keep(state: int, initial: int) -> int | None:
    allowed = {(_START, 0): _SYSTEM, (_USER, 2): _ASSISTANT}
    return _USER if initial == 1 and state != _USER else allowed.get((state, initial))


def _edits(code: int) -> list[list[tuple[int, int, int]]]:
    """For each state, the edits of a turn as cost, letter and next state."""
    initial, fault = divmod(code, 4)
    out = []
    for state in range(4):
        edits = [(DELETE, 1, state)]
        if fault not in (BLANK, DUPLICATE):
            extra = CUT_SHORT if fault == TRUNCATED else 0
            if (kept := _next_keep(state, initial)) is not None:
                edits.append((KEEP + extra, 2, kept))
            edits.append((REROLE + extra, 3, _ASSISTANT if state == _USER else _USER))
        out.append(edits)
    return out


_EDITS = [_edits(code) for code in range(16)]


def cheapest_repair(codes: bytes) -> tuple[int, str]:
    """Cost and letters of the best repair of turns given as ``4 * initial + fault``, where the
    initial is 0 to 2 for s, u and a, and 3 for any other."""
    # behind the last turn: an empty conversation or one that ends with the assistant is whole
    after: list[tuple[int, int] | None] = [(0, 0), None, None, (0, 0)]
    blocks: list[list[tuple[str, int] | None]] = []
    for at in range((len(codes) - 1) // BLOCK * BLOCK, -1, -BLOCK) if codes else ():
        part = codes[at : at + BLOCK]
        high = _BITS * (len(part) + 1)
        best = [None if a is None else (a[0] << high) + a[1] for a in after]
        for place, code in enumerate(reversed(part), 1):
            digit = _BITS * place
            best = [min((v + (cost << high) + (letter << digit) for cost, letter, to in edits if (v := best[to]) is not None), default=None)
                    for edits in _EDITS[code]]
        order = sorted({v & ((1 << high) - 1) for v in best if v is not None})
        after = [None if v is None else (v >> high, order.index(v & ((1 << high) - 1))) for v in best]
        blocks.append([None if v is None else _followed(v, part, state) for state, v in enumerate(best)])
    state, letters = _START, []
    for block in reversed(blocks):
        found, state = block[state]
        letters.append(found)
    return after[_START][0], "".join(letters)


def _followed(weight: int, part: bytes, state: int) -> tuple[str, int]:
    """The letters that ``weight`` holds, and the state that they lead to from ``state``."""
    letters = []
    for place, code in zip(range(len(part), 0, -1), part):
        letter = weight >> _BITS * place & 3
        state = next(to for _, own, to in _EDITS[code][state] if own == letter)
        letters.append(_LETTERS[letter])
    return "".join(letters), state


def _searched(turns: DataFrame) -> DataFrame:
    """What the search needs of every turn: ``code``, and ``nth``, which tells equal turns apart."""
    said = F.rtrim("text", F.lit(_SPACES))
    initial = F.when(F.length("role") == 0, 0).otherwise(F.position(F.substring("role", 1, 1), F.lit(_INITIALS)))
    short = turns.select("id", "turn", "same", F.substring(said, -1, 1).alias("end"), F.when(initial == 0, 3).otherwise(initial - 1).alias("initial"))
    nth = F.row_number().over(Window.partitionBy("id", "same").orderBy(F.col("turn").asc_nulls_first()))
    fault = (F.when(F.col("end") == "", BLANK).when(F.col("nth") > 1, DUPLICATE)
             .when(~F.col("end").isin(".", "!", "?"), TRUNCATED).otherwise(NO_FAULT))
    return short.withColumn("nth", nth).select("id", "turn", "same", "nth", (F.col("initial") * 4 + fault).cast("int").alias("code"))


class _Conversation:
    """One conversation while its turns stream by: first what the search needs, then the texts."""

    def __init__(self, conv_id: object):
        self.conv_id = conv_id
        self.codes = bytearray()
        self.turns: list[int] = []  # least, greatest, number of distinct ones, last one
        self.letters: str | None = None
        self.place, self.state, self.empty = 0, _START, True
        self.digest = hashlib.sha256()

    def see(self, turn: int | None, code: int) -> None:
        self.codes.append(code)
        if turn is not None:
            if not self.turns:
                self.turns = [turn, turn, 1]
            elif turn != self.turns[1]:
                self.turns[1:] = [turn, self.turns[2] + 1]

    def solve(self) -> None:
        if self.letters is None:
            self.cost, self.letters = cheapest_repair(bytes(self.codes))

    def write(self, role: str, text: str) -> None:
        self.solve()
        letter = self.letters[self.place]
        if letter == "R":
            role = "assistant" if self.state == _USER else "user"
        self.state = next(to for _, own, to in _EDITS[self.codes[self.place]][self.state] if _LETTERS[own] == letter)
        self.place += 1
        if letter != "D":
            self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        self.solve()
        faults = [sum(self.codes.count(4 * initial + fault) for initial in range(4)) for fault in (BLANK, DUPLICATE, TRUNCATED)]
        initials = self.codes.translate(bytes(b"sua?"[min(c // 4, 3)] for c in range(256)))
        legal = sum(initials.count(pair) for pair in (b"su", b"ua", b"au"))
        gaps = self.turns[1] - self.turns[0] + 1 - self.turns[2] if self.turns else 0
        return (self.conv_id, gaps, *faults, max(0, len(initials) - 1) - legal, self.cost, self.letters, self.digest.hexdigest())


_RESULT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def repair_conversations(turns: DataFrame, conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation of ``conversations`` (its column ``conv_id``; repeats count once) or ``turns``.

    Columns: ``conv_id``; ``gaps``, the turn numbers missing between the least and the greatest;
    turns that are ``blank``, a ``duplicate`` of an earlier one (role and text) or ``truncated`` (they
    don't end with ``.``, ``!`` or ``?``), each counted for its first fault; ``illegal``, neighbours whose roles
    can't follow each other; ``cost`` and ``audit`` (a letter a turn) of the cheapest repair; and
    ``repaired_sha256``, of the lines ``role:text`` that it leaves.

    Turns are taken by number, null first, and those of the same number by a hash of role and text.  A null role or
    text counts as one space.  A conversation without turns has zeros and the hash of an empty text.  Other
    columns are left out.  A conversation passes through one task as a stream, as its hash demands; the
    task holds two bytes for each turn, never the texts.
    """
    space = F.lit(" ")
    named = turns.select(F.col(conv_id).alias("id"), F.col(turn).cast("long").alias("turn"),
                         F.coalesce(F.col(role), space).alias("role"), F.coalesce(F.col(text), space).alias("text"))
    named = named.withColumn("same", F.unhex(F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text"))))
    none = [F.lit(None).cast(t).alias(c) for c, t in (("turn", "long"), ("same", "binary"), ("nth", "int"), ("code", "int"), ("role", "string"), ("text", "string"))]
    stream = (conversations.select(F.col(conv_id).alias("id")).distinct().select("id", F.lit(0).alias("kind"), *none)
              .unionByName(_searched(named).withColumn("kind", F.lit(1)), allowMissingColumns=True)
              .unionByName(named.withColumn("kind", F.lit(2)), allowMissingColumns=True))
    id_type = stream.schema["id"].dataType.simpleString()
    names = [conv_id, *(c.split()[0] for c in _RESULT.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done, own_type = None, [], None

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows))
            return pa.RecordBatch.from_arrays([pa.array(columns[0], own_type), *map(pa.array, columns[1:])], names)

        for batch in batches:
            own_type = batch.column("id").type
            for own, step, number, code, who, said in zip(*(batch.column(c).to_pylist() for c in ("id", "kind", "turn", "code", "role", "text"))):
                if now is None or own != now.conv_id:
                    if now is not None:
                        done.append(now.row())
                    now = _Conversation(own)
                if step == 1:
                    now.see(number, code)
                elif step == 2:
                    now.write(who, said)
            if len(done) >= 1000:
                yield batch_of(done)
                done = []
        if now is not None:
            yield batch_of([*done, now.row()])

    ordered = stream.repartition("id").sortWithinPartitions("id", "kind", F.col("turn").asc_nulls_first(), "same", "nth")
    return ordered.select("id", "kind", "turn", "code", "role", "text").mapInArrow(run, f"`{conv_id}` {id_type}, {_RESULT}")
