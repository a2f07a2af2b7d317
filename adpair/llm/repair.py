"""Repair of conversations whose turns are missing, repeated, empty or out of turn.

A sound conversation has the roles ``(s?(ua)+)?``: perhaps a system turn, then user
and assistant in turns.  Turns are aligned with that alternating string by edit
distance (Wagner-Fischer), once for each length the string can have.  The cheapest
alignment so far bounds how far turns and string may drift apart (Ukkonen's band)
and which lengths are still worth trying.  Among the cheapest repairs, the one whose
edits come first in ASCII order is taken.

Edits: keep a turn (K, free), give it the role user or assistant (R), delete it (D)
or insert an empty turn (I).  Blank and repeated turns must go, and a turn that
breaks off costs a little more to leave in.

Long conversations are aligned ``STRETCH`` turns at a time, for each role that may be
due at either end, and the stretches are joined.  That gives the same repair, in
time that grows with the number of turns.  Turns are passed on as soon as all
repairs still open agree on them.  A conversation is read by one task, in order.

Defined results:

* turns are ordered by ``turn`` (null first), then role and text; a null role or
  text is empty; an empty table gives an empty result;
* repeated rows are repeated turns; other input columns are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
BLANK_TURN, REPEATED_TURN, CUT_TURN = "blank", "duplicate", "truncated"
STRETCH = 16
BATCH = 5000
ROLES = {"u": "user", "a": "assistant"}
# The role due next after each role; "" is due at the start, "u" also at an end.
# "S" is due after a system turn: a user, and the conversation can't end here.
NEXT = {"s": "S", "u": "a", "a": "u"}
ENDINGS = {"": "", "u": "", "a": "I", "S": "II"}
Repair = tuple[int, str]  # cost and edits


def faults(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with the first fault of each turn: it is
    blank, has been said before in the same role, or breaks off without ``.``, ``!``
    or ``?``.  ``said`` counts how often it has been said so far."""
    own = turns.select("conv_id", "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    said = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK_TURN).when(F.col("said") > 1, REPEATED_TURN)
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), CUT_TURN))
    return own.withColumn("said", said).withColumn("fault", fault)


def sign(role: str, fault: str | None) -> str:
    """What alignment needs to know of a turn: the initial of its role (o: some
    other), as a capital if it breaks off, and x if it must go."""
    if fault in (BLANK_TURN, REPEATED_TURN):
        return "x"
    initial = role[:1] if role[:1] in NEXT else "o"
    return initial.upper() if fault else initial


def apart(turns: int, letters: int) -> int:
    """The least cost of aligning so many turns with so many letters."""
    return DELETE * (turns - letters) if turns > letters else INSERT * (letters - turns)


def align(turns: str, target: str, most: int) -> Repair | None:
    """The cheapest repair of ``turns`` (signs) into ``target``, least in ASCII order,
    if it costs no more than ``most``.  It never ends with an insertion, which is
    left to the turns that follow."""
    n, size = len(turns), len(target)
    costs: dict[tuple[int, int], int] = {(n, size): 0}
    drop, grow, short = most // DELETE, most // INSERT, n - size
    never = most + 1

    def edits(i: int, j: int) -> Iterator[tuple[int, str, int, int]]:
        """Cost of what follows each edit at turn i and letter j, in ASCII order."""
        if i < n:
            yield DELETE + costs.get((i + 1, j), never), "D", i + 1, j
            if j < size:
                yield INSERT + costs.get((i, j + 1), never), "I", i, j + 1
                if turns[i] != "x":
                    kept = turns[i].lower() == target[j]
                    own = (0 if kept else REROLE if target[j] != "s" else never) + TRUNCATED * turns[i].isupper()
                    yield own + costs.get((i + 1, j + 1), never), "K" if kept else "R", i + 1, j + 1

    for i in range(n - 1, -1, -1):
        for j in range(min(size, i + grow, i - short + drop), max(0, i - drop, i - short - grow) - 1, -1):
            costs[i, j] = min(edits(i, j))[0]
    cost = costs.get((0, 0), never)
    if cost > most:
        return None
    i = j = 0
    audit = ""
    while i < n:
        _, edit, i, j = next(e for e in edits(i, j) if e[0] == costs[i, j])
        audit += edit
    return cost, audit


@lru_cache(100_000)
def repairs(turns: str, due: str) -> dict[str, Repair]:
    """The best repair of a stretch of ``turns`` that starts with the role ``due``, for
    each role that can be due after it."""
    n, best = len(turns), {}
    alternating = ("au" if due == "a" else "ua") * (2 * n + 2)
    for size in sorted(range(3 * n + 2), key=lambda size: abs(n - size)):
        for target in {alternating[:size], ("s" + alternating)[:size] if due == "" else alternating[:size]}:
            after = NEXT[target[-1]] if target else due
            most = best[after][0] if after in best else DELETE * n + INSERT * size
            if apart(n, size) <= most and (found := align(turns, target, most)):
                best[after] = min(best.get(after, found), found)
    return best


class Conversation:
    """Repair of one conversation, turn by turn."""

    def __init__(self) -> None:
        self.open: dict[str, Repair] = {"": (0, "")}
        self.turns: list[tuple] = []
        self.signs = ""
        self.due = "u"

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> Iterator[tuple]:
        self.turns.append((turn, role, text, fault))
        self.signs += sign(role, fault)
        if len(self.signs) == STRETCH:
            self.extend()
            yield from self.settle(commonprefix([audit for _, audit in self.open.values()]))

    def extend(self) -> None:
        """Join the repairs of the next stretch to those still open."""
        longer: dict[str, Repair] = {}
        for due, (cost, audit) in self.open.items():
            for after, (more, edits) in repairs(self.signs, due).items():
                longer[after] = min(longer.get(after, (cost + more, audit + edits)), (cost + more, audit + edits))
        self.open, self.signs = longer, ""

    def end(self) -> Iterator[tuple]:
        if self.signs:
            self.extend()
        yield from self.settle(min((cost + INSERT * len(ENDINGS[due]), audit + ENDINGS[due])
                                   for due, (cost, audit) in self.open.items())[1])

    def settle(self, audit: str) -> Iterator[tuple]:
        """Carry out edits that are certain: (edit, cost, turn, given role, fault, role, text)."""
        self.open = {due: (cost, edits[len(audit):]) for due, (cost, edits) in self.open.items()}
        used = 0
        for edit in audit:
            if edit == "I":
                yield edit, INSERT, None, None, None, ROLES[self.due], ""
                self.due = NEXT[self.due]
                continue
            turn, given, text, fault = self.turns[used]
            used += 1
            if edit == "D":
                yield edit, DELETE, turn, given, fault, None, None
                continue
            role = given if edit == "K" else ROLES[self.due]
            yield edit, REROLE * (edit == "R") + TRUNCATED * (fault is not None), turn, given, fault, role, text
            if role[0] != "s":
                self.due = NEXT[self.due]
        del self.turns[:used]


EDITS = {"conv_id": "long", "edit": "string", "cost": "long", "turn": "long", "given_role": "string", "fault": "string",
         "role": "string", "text": "string"}
REPORT = {"conv_id": "long", "gaps": "long", "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long",
          "cost": "long", "audit": "string", "repaired_sha256": "string"}


def _batch(rows: list[tuple], fields: dict[str, str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(fields)
    kinds = (pa.int64() if kind == "long" else pa.string() for kind in fields.values())
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], list(fields))


def _batches(rows: Iterator[tuple], fields: dict[str, str]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH:
            yield _batch(held, fields)
            held = []
    yield _batch(held, fields)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))


def _ddl(fields: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in fields.items())


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair ``turns`` (conv_id, turn, role, text), one row each.

    ``role`` and ``text`` are those of the repaired turn, null for a deleted one;
    ``turn``, ``given_role`` and ``fault`` are those of the turn as it was, null for an
    inserted one.  The rows of a conversation follow each other in one partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edits() -> Iterator[tuple]:
            for conv_id, own in groupby(_rows(batches), key=lambda row: row[0]):
                conversation = Conversation()
                for _, *turn in own:
                    yield from ((conv_id, *edit) for edit in conversation.add(*turn))
                yield from ((conv_id, *edit) for edit in conversation.end())

        return _batches(edits(), EDITS)

    ordered = faults(turns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "said")
    return ordered.select("conv_id", "turn", "role", "text", "fault").mapInArrow(run, _ddl(EDITS))


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``edits``, the direct result of
    ``repair_conversations``: missing turn numbers (``gaps``), turns by fault,
    neighbours in ``illegal`` order, the cost and edits of the repair, and a digest
    of the repaired turns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((_reported(conv_id, own) for conv_id, own in groupby(_rows(batches), key=lambda row: row[0])), REPORT)

    return edits.mapInArrow(run, _ddl(REPORT))


def _reported(conv_id: int, edits: Iterator[tuple]) -> tuple:
    count = dict.fromkeys((BLANK_TURN, REPEATED_TURN, CUT_TURN), 0)
    first = last = before = None
    distinct = illegal = total = repaired = 0
    audit, digest = [], hashlib.sha256()
    for _, edit, cost, turn, given, fault, role, text in edits:
        audit.append(edit)
        total += cost
        if edit != "I":
            illegal += before is not None and before + given[:1] not in ("su", "ua", "au")
            before = given[:1]
        if fault:
            count[fault] += 1
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
        if role is not None:
            digest.update(f"{chr(10) if repaired else ''}{role}:{text}".encode())
            repaired += 1
    gaps = last - first + 1 - distinct if distinct else 0
    return conv_id, gaps, *count.values(), illegal, total, "".join(audit), digest.hexdigest()
