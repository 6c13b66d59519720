"""Conversation repair against a search through all edits. All turns are made up for the tests."""

import heapq
import random
from hashlib import sha256

import pytest

from reelsight.llm import conversations

ROLES = {"s": "system", "u": "user", "a": "assistant", "x": "tool", "": None}
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(turns):
    """(cost, edits) for turns given as (initial, fault), trying edits in the order of their cost and letters."""
    todo, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, last = heapq.heappop(todo)
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        if (edits, at) in seen:
            continue
        seen.add((edits, at))
        other = "a" if last == "u" else "u"
        if not edits.endswith("II"):
            heapq.heappush(todo, (cost + 5, edits + "I", at, other))
        if at < len(turns):
            initial, fault = turns[at]
            extra = 5 * (fault == "truncated")
            heapq.heappush(todo, (cost + 2, edits + "D", at + 1, last))
            if fault not in ("blank", "duplicate"):
                heapq.heappush(todo, (cost + 1 + extra, edits + "R", at + 1, other))
                if (last, initial) in NEXT:
                    heapq.heappush(todo, (cost + extra, edits + "K", at + 1, initial))


def test_edits_are_the_cheapest_and_least():
    draw = random.Random(1)
    for _ in range(600):
        turns = [(draw.choice("suaauux") if draw.random() < 0.95 else "", draw.choice([None] * 5 + ["blank", "duplicate", "truncated", "truncated"]))
                 for _ in range(draw.randint(1, 8))]
        rows = [(1, i, ROLES[initial], "text.", fault) for i, (initial, fault) in enumerate(turns)]
        found = list(conversations._conversation_edits(iter(rows)))
        assert (sum(r[8] for r in found), "".join(r[2] for r in found)) == cheapest(turns)


def test_decided_edits_leave_memory():
    """Turns that alternate are final at once; with user turns only, the first edit depends on how many there are."""
    repair = conversations.Repair()
    assert sum(len(list(repair.add("ua"[i % 2], None))) for i in range(10_000)) > 9_990
    for count in (9_999, 10_000):
        repair = conversations.Repair()
        waiting = count - sum(len(list(repair.add("u", None))) for _ in range(count))
        edits, closing = repair.close()
        assert waiting == len(edits) and closing == ""
        assert edits[0] == ("D" if count % 2 else "K")


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(1, 0, "user", "Hi there."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 4, "user", "And then"),
            (2, None, None, None), (2, 0, "user", " \n"), (3, 0, "system", "Be kind."), (3, 1, "assistant", "Yes."),
            (None, 7, "user", "Who? "), (None, 8, "assistant", "é" * 100_000 + ".")]
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, fault string, step int")


def test_repaired_turns_and_summaries(turns):
    edits = conversations.repair(turns)
    found = {r.conv_id: r for r in conversations.summarize(edits).collect()}
    text = lambda *lines: sha256("\n".join(lines).encode()).hexdigest()
    assert tuple(found[1])[1:] == (2, 0, 1, 1, 1, 4, "KKDD", text("user:Hi there.", "assistant:Hello!"))
    assert tuple(found[2])[1:] == (0, 2, 0, 0, 1, 4, "DD", text(""))
    assert tuple(found[3])[1:] == (0, 0, 0, 0, 1, 1, "RK", text("user:Be kind.", "assistant:Yes."))
    assert tuple(found[None])[1:7] == (0, 0, 0, 0, 0, 0) and found[None].audit == "KK"
    rows = [r for r in edits.collect() if r.conv_id == 1]
    assert [(r.step, r.edit, r.fault, r.role) for r in rows] == [
        (0, "K", None, "user"), (1, "K", None, "assistant"), (2, "D", "duplicate", None), (3, "D", "truncated", None)]
    assert conversations.summarize(conversations.repair(turns.limit(0))).count() == 0
