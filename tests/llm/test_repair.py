"""Conversation repair against a search over all edits."""

import hashlib
import random
import re

import pytest

from adpair.llm import repair

ROLES = {"u": "user", "a": "assistant", "s": "system", "t": "tool"}
DUE = {"": ("u", "a"), "S": ("u", "a"), "a": ("a", "u"), "u": ("u", "a")}


def cheapest(turns):
    """Least (cost, edits) for turns given as (initial, must go, breaks off)."""
    def grown(open_repairs):
        out = set(open_repairs)
        for due, cost, audit in open_repairs:
            for extra in range(3):
                due = DUE[due][1]
                out.add((due, cost + 2 * extra + 2, audit + "I" * (extra + 1)))
        return out

    now = {("", 0, "")}
    for initial, must_go, breaks_off in turns:
        after = set()
        for due, cost, audit in grown(now):
            after.add((due, cost + 3, audit + "D"))
            if not must_go:
                wanted, following = DUE[due]
                kept = initial == wanted
                after.add((following, cost + breaks_off + (0 if kept else 2), audit + ("K" if kept else "R")))
                if due == "" and initial == "s":
                    after.add(("S", cost + breaks_off, audit + "K"))
        now = {(due, cost, audit) for due, cost, audit in after if cost == min(c for d, c, _ in after if d == due)}
    return min((cost, audit) for due, cost, audit in grown(now) if due in ("", "u"))


@pytest.mark.parametrize("stretch", [2, 16])
def test_repairs_are_the_cheapest_and_least(monkeypatch, stretch):
    monkeypatch.setattr(repair, "STRETCH", stretch)
    repair.repairs.cache_clear()
    rng = random.Random(stretch)
    for _ in range(300):
        turns = [(rng.choice("uuaast"), rng.random() < 0.15, rng.random() < 0.2) for _ in range(rng.randint(1, 9))]
        conversation, edits = repair.Conversation(), []
        for n, (initial, must_go, breaks_off) in enumerate(turns):
            edits += conversation.add(n, ROLES[initial], "text", "blank" if must_go else "truncated" if breaks_off else None)
        edits += conversation.end()
        assert (sum(e[1] for e in edits), "".join(e[0] for e in edits)) == cheapest(turns)
        assert re.fullmatch("(s?(ua)+)?", "".join(e[5][0] for e in edits if e[5] is not None))


# Made-up chat turns for these tests.
def test_faults_and_report(spark):
    turns = [(1, 3, "user", "Hi."), (1, 4, "assistant", "Hello."), (1, 4, "assistant", "Hello."), (1, 7, "user", "Well"),
             (1, None, "system", "Be kind."), (2, 1, None, None), (2, 2, "user", "Hi?  "), (3, 1, "user", "Ok!")]
    rows = spark.createDataFrame([(*t, "other") for t in turns], "conv_id long, turn int, role string, text string, fault string")
    found = {r.conv_id: r for r in repair.repair_report(repair.repair_conversations(rows)).collect()}
    assert tuple(found[1])[:8] == (1, 2, 0, 1, 1, 1, 6, "KKKDD")
    told = "system:Be kind.\nuser:Hi.\nassistant:Hello."
    assert found[1].repaired_sha256 == hashlib.sha256(told.encode()).hexdigest()
    assert tuple(found[2])[:8] == (2, 0, 1, 0, 0, 1, 5, "DKI")
    assert tuple(found[3])[:8] == (3, 0, 0, 0, 0, 0, 2, "KI")
    assert repair.repair_report(repair.repair_conversations(rows.limit(0))).count() == 0


def test_long_conversation_passes_through(spark):
    rows = spark.range(20_000).selectExpr("7L as conv_id", "cast(id as int) as turn", "if(id % 2 = 0, 'user', 'assistant') as role",
                                          "concat('Turn ', id, '.') as text")
    found = repair.repair_report(repair.repair_conversations(rows.where("turn != 5001"))).first()
    assert (found.gaps, found.cost, found.illegal, found.audit) == (1, 2, 1, "K" * 5001 + "I" + "K" * 14_998)
