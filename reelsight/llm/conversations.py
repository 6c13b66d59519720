"""Repair conversations whose turns are blank, repeated, cut off or out of order, with as few edits as possible.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an assistant
turn. The cheapest edits are found with the Viterbi algorithm over what the last kept turn was. For each
such state the best way to reach it survives, and the ways form a tree. Branches that no survivor
needs are dropped; once all survivors share an ancestor, its edits are final and leave the task. So
memory holds only the turns whose repair still depends on later ones, not the conversation.

Among equally cheap ways the one whose edits come first in ASCII order wins. Survivors are kept in the order of their
complete undecided edits, so a tie is decided by all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Cost of keeping a turn, changing its role, deleting it, and inserting one without text.
COST = {"K": 0, "R": 1, "D": 2, "I": 5}

#: Added cost of a truncated turn that is not deleted.
TRUNCATED = 5

#: What the last kept turn was, and where a turn of each role leads from there.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}

#: Insertions with which a conversation can end in each state.
_CLOSING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}

#: What it costs at most to go on from the first state as if from the second.
_BRIDGE = {(START, SYSTEM): 0, (START, USER): 5, (START, ASSISTANT): 0, (SYSTEM, START): 12, (SYSTEM, USER): 5,
           (SYSTEM, ASSISTANT): 10, (USER, START): 7, (USER, SYSTEM): 5, (USER, ASSISTANT): 5, (ASSISTANT, START): 2,
           (ASSISTANT, SYSTEM): 0, (ASSISTANT, USER): 5}

_BLANKS = " \t\n\v\f\r"

#: Output rows sent at once, and about how much text.
_ROWS, _CHARS = 4096, 1 << 20

EDITS = T.StructType([
    T.StructField("conv_id", T.LongType()), T.StructField("step", T.LongType()), T.StructField("edit", T.StringType()),
    T.StructField("fault", T.StringType()), T.StructField("turn", T.LongType()), T.StructField("old_role", T.StringType()),
    T.StructField("role", T.StringType()), T.StructField("text", T.StringType()), T.StructField("cost", T.LongType())])

SUMMARY = T.StructType([T.StructField("conv_id", T.LongType())] + [
    T.StructField(name, T.LongType()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [
    T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])

_ARROW = {T.LongType(): pa.int64(), T.StringType(): pa.string()}


def _filled(state: int) -> str:
    """The role of a turn that may follow any state, for insertions and changed roles."""
    return "assistant" if state == USER else "user"


@cache
def _step(survivors: tuple[tuple[int, int], ...], initial: str, fault: str | None) -> tuple[tuple, tuple]:
    """One turn of the Viterbi algorithm.

    survivors: (state, cost above the cheapest) in the order of their edits. Returns the next survivors, and
    for each the index of the survivor it comes from and the edits that it adds. Costs stay small, so
    there are few different steps, and each is worked out once.
    """
    best: dict[int, tuple] = {}
    extra = TRUNCATED if fault == "truncated" else 0
    for rank, (state, cost) in enumerate(survivors):
        for inserted in ("", "I", "II"):
            ways = [("D", state, cost + COST["D"])]
            if fault not in ("blank", "duplicate"):
                if (state, initial) in _NEXT:
                    ways.append(("K", _NEXT[state, initial], cost + COST["K"] + extra))
                ways.append(("R", _NEXT[state, _filled(state)[0]], cost + COST["R"] + extra))
            for edit, to, total in ways:
                best[to] = min(best.get(to, (total, rank, inserted + edit)), (total, rank, inserted + edit))
            state, cost = _NEXT[state, _filled(state)[0]], cost + COST["I"]
    kept = [(rank, edits, state, cost) for state, (cost, rank, edits) in best.items()
            if not any(other != state and best[other][0] + _BRIDGE[other, state] < cost for other in best)]
    kept.sort()
    least = min(cost for *_, cost in kept)
    return tuple((state, cost - least) for *_, state, cost in kept), tuple((rank, edits) for rank, edits, *_ in kept)


class _Node:
    """The edits at one turn, on a way that at least one survivor took."""

    __slots__ = ("parent", "edits", "children")

    def __init__(self, parent: _Node | None, edits: str):
        self.parent, self.edits, self.children = parent, edits, []


class Repair:
    """The repair of one conversation, turn by turn."""

    def __init__(self) -> None:
        self.survivors: tuple[tuple[int, int], ...] = ((START, 0),)
        self.root = _Node(None, "")
        self.leaves = [self.root]

    def add(self, initial: str, fault: str | None) -> Iterator[str]:
        """Take the next turn; yields the edits at each turn for which they are now certain, in order."""
        self.survivors, moves = _step(self.survivors, initial if initial in ("s", "u", "a") else "", fault)
        leaves = []
        for rank, edits in moves:
            leaf = _Node(self.leaves[rank], edits)
            leaf.parent.children.append(leaf)
            leaves.append(leaf)
        for node in self.leaves:
            while not node.children and node.parent:
                node.parent.children.remove(node)
                node = node.parent
        self.leaves = leaves
        while len(self.root.children) == 1:
            self.root = self.root.children[0]
            self.root.parent = None
            yield self.root.edits

    def close(self) -> tuple[list[str], str]:
        """The edits at the turns left, and the insertions after the last one."""
        ends = [(cost + len(_CLOSING[state]) * COST["I"], rank) for rank, (state, cost) in enumerate(self.survivors)]
        rank = min(ends)[1]
        node, edits = self.leaves[rank], []
        while node is not self.root:
            edits.append(node.edits)
            node = node.parent
        return edits[::-1], _CLOSING[self.survivors[rank][0]]


def _conversation_edits(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Rows of EDITS for sorted rows (conv_id, turn, role, text, fault)."""
    conv, repair = None, None
    waiting: list[tuple] = []
    done = step = state = 0

    def apply(edits: str, row: tuple | None) -> Iterator[tuple]:
        nonlocal step, state
        for edit in edits:
            own = row if edit != "I" else None
            _, turn, old, text, fault = own or (None, None, None, "", None)
            role = None if edit == "D" else old if edit == "K" else _filled(state)
            if role is not None:
                state = _NEXT[state, role[:1]]
            extra = TRUNCATED if fault == "truncated" and edit != "D" else 0
            yield conv, step, edit, fault, turn, old, role, text, COST[edit] + extra
            step += 1

    def finish() -> Iterator[tuple]:
        edits, closing = repair.close()
        for own, row in zip(edits, waiting[done:]):
            yield from apply(own, row)
        yield from apply(closing, None)

    for row in rows:
        if repair is None or row[0] != conv:
            if repair is not None:
                yield from finish()
            conv, repair, waiting, done, step, state = row[0], Repair(), [], 0, 0, START
        waiting.append(row)
        for edits in repair.add((row[2] or "")[:1], row[4]):
            yield from apply(edits, waiting[done])
            waiting[done] = None
            done += 1
        if done > 1024 and 2 * done > len(waiting):
            del waiting[:done]
            done = 0
    if repair is not None:
        yield from finish()


def _batches(rows: Iterator[tuple], schema: T.StructType, text: int) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded size; text: the column that may be long."""
    types = [_ARROW[f.dataType] for f in schema]
    held, size = [], 0
    batch = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=schema.names)
    for row in rows:
        held.append(row)
        size += len(row[text] or "")
        if len(held) >= _ROWS or size >= _CHARS:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, _ROWS).columns))


def repair(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation of turns (conv_id long, turn long, role, text), as rows of EDITS.

    Turns are taken in the order of turn, nulls first, then of role and text. The first fault that holds counts: ``blank`` for a
    turn without any character but ASCII white space, ``duplicate`` for role and text seen earlier
    in the conversation, ``truncated`` if the last such character is none of ``.!?``. Blank and duplicate
    turns are deleted. Roles count by their initial: s, u or a; a null role or text is like an empty one, and a null
    conv_id is a conversation of its own.

    One row for each edit, numbered by step: K keeps a turn, R changes its role, D deletes it, I inserts one with empty
    text. role is the new role, null for a deleted turn. So the rows with a role, in
    order of step, are the repaired conversation. Other columns of turns are dropped.

    A conversation is read by one task, in order; the task streams it from disk. Where the repair depends on a later turn, as in a
    long run of user turns, the turns wait in memory until it is decided.
    """
    solid = F.rtrim(F.coalesce("text", F.lit("")), F.lit(_BLANKS))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (F.when(solid == "", "blank").when(earlier, "duplicate")
             .when(~F.right(solid, F.lit(1)).isin(".", "!", "?"), "truncated"))
    # One shuffle by conversation serves the search for repeats and the repair.
    rows = (turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").repartition("conv_id")
            .withColumn("fault", fault).sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text"))
    return rows.mapInArrow(lambda batches: _batches(_conversation_edits(_rows(batches)), EDITS, 7), EDITS)


def _summaries(rows: Iterator[tuple]) -> Iterator[tuple]:
    known = False
    conv = None
    for own, _, edit, fault, turn, old, role, text, spent in rows:
        if not known or own != conv:
            if known:
                yield conv, *totals()
            known, conv = True, own
            faults, illegal, cost, audit = {"blank": 0, "duplicate": 0, "truncated": 0}, 0, 0, bytearray()
            first = last = before = None
            distinct, digest, kept = 0, sha256(), False

            def totals() -> tuple:
                gaps = last - first + 1 - distinct if distinct else 0
                return gaps, *faults.values(), illegal, cost, audit.decode(), digest.hexdigest()

        audit += edit.encode()
        cost += spent
        if fault:
            faults[fault] += 1
        if edit != "I":
            initial = (old or "")[:1]
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
        if role is not None:
            digest.update(f"{chr(10) if kept else ''}{role}:{text or ''}".encode())
            kept = True
    if known:
        yield conv, *totals()


def summarize(edits: DataFrame) -> DataFrame:
    """One row of SUMMARY for each conversation. edits must come straight from ``repair``, whose order of rows it uses.

    gaps: turn numbers missing between the first and the last; blank, duplicate, truncated: turns with that
    fault; illegal: neighbours whose roles may not follow one another; cost: of all edits; audit: the edits, a letter
    each; repaired_sha256: digest of the repaired turns as lines ``role:text``.
    """
    return edits.mapInArrow(lambda batches: _batches(_summaries(_rows(batches)), SUMMARY, 7), SUMMARY)
