"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation has an optional system turn and then alternates between user and assistant, ending
with the assistant. Each turn can be kept, given another role or deleted, and empty turns can be
inserted. The cheapest edits are found by a Viterbi search over the last role written: each role
has one survivor, the cheapest way to end with it.

Survivors are the leaves of a tree of edits that point back to those before them. A branch goes
once nothing refers to it. As soon as all survivors share an ancestor, the edits up to there are final
and are emitted. So a conversation passes by as a stream: memory follows the edits still open, not the
number of turns, and ties are still broken by the complete open edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1  # costs; CUT_OFF is added for each cut-off turn that stays

#: After each last role (none, system, user, assistant) the roles that may follow.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
FULL = {"u": "user", "a": "assistant"}
#: What it costs at most to go on from the first role as one would from the second.
DETOUR = {
    "": {"s": 0, "u": INSERT, "a": 0},
    "s": {"": 2 * INSERT, "u": INSERT, "a": 2 * INSERT},
    "u": {"": INSERT + DELETE, "s": INSERT, "a": INSERT},
    "a": {"": DELETE, "s": 0, "u": INSERT},
}


class Turn(NamedTuple):
    role: str
    text: str
    fault: str | None  # blank, duplicate, truncated or none


class Edit:
    """A node of the tree: one edit, the one before it, and how many edits and survivors refer to it."""

    __slots__ = ("before", "depth", "kind", "turn", "refs")

    def __init__(self, before: Edit | None, kind: str, turn: tuple[str, str] | None):
        self.before, self.kind, self.turn, self.refs = before, kind, turn, 0
        self.depth = before.depth + 1 if before else 0
        if before:
            before.refs += 1


def _release(edit: Edit | None) -> None:
    """Drop an edit that nothing refers to, and then those before it that this leaves alone."""
    while edit and not edit.refs:
        before, edit.before = edit.before, None
        if before:
            before.refs -= 1
        edit = before


def _precedes(a: Edit, b: Edit) -> bool:
    """Whether the edits that lead to `a` come first in ASCII order, compared from where the two part."""
    left, right = [], []
    while a is not b:
        if a.depth >= b.depth:
            left.append(a.kind)
            a = a.before
        else:
            right.append(b.kind)
            b = b.before
    return left[::-1] < right[::-1]


class Repair:
    """The cheapest repair of one conversation, taken turn by turn."""

    def __init__(self):
        self.root = Edit(None, "", None)
        self.survivors: dict[str, tuple[int, Edit]] = {}
        self._offer(self.survivors, "", 0, self.root)

    @staticmethod
    def _offer(survivors: dict, role: str, cost: int, edit: Edit) -> bool:
        """Let an edit survive for its role if it is cheaper, or as cheap and first in ASCII order."""
        held = survivors.get(role)
        if held and not (cost < held[0] or cost == held[0] and _precedes(edit, held[1])):
            _release(edit)
            return False
        edit.refs += 1
        survivors[role] = (cost, edit)
        if held:
            held[1].refs -= 1
            _release(held[1])
        return True

    def _insert(self) -> None:
        """Add the survivors that end with inserted turns."""
        changed = True
        while changed:
            changed = False
            for role in list(self.survivors):
                cost, edit = self.survivors[role]
                new = FOLLOWS[role][-1]  # a system turn is never inserted
                changed |= self._offer(self.survivors, new, cost + INSERT, Edit(edit, "I", (FULL[new], "")))

    def take(self, turn: Turn) -> Iterator[Edit]:
        """Go on by one turn; yields the edits that this makes final."""
        self._insert()
        old, self.survivors = self.survivors, {}
        initial, extra = turn.role[:1], CUT_OFF * (turn.fault == "truncated")
        for role, (cost, edit) in old.items():
            self._offer(self.survivors, role, cost + DELETE, Edit(edit, "D", None))
            if turn.fault in ("blank", "duplicate"):
                continue
            if initial and initial in FOLLOWS[role]:
                self._offer(self.survivors, initial, cost + extra, Edit(edit, "K", (turn.role, turn.text)))
            new = FOLLOWS[role][-1]
            if new != initial:
                self._offer(self.survivors, new, cost + extra + REROLE, Edit(edit, "R", (FULL[new], turn.text)))
        for _, edit in old.values():
            edit.refs -= 1
            _release(edit)
        for role, (cost, edit) in list(self.survivors.items()):
            if any(cost > other + DETOUR[o][role] for o, (other, _) in self.survivors.items() if o != role):
                del self.survivors[role]  # going on from the other one is cheaper, whatever follows
                edit.refs -= 1
                _release(edit)
        yield from self._final(next(iter(self.survivors.values()))[1])

    def _final(self, leaf: Edit, all_of_it: bool = False) -> Iterator[Edit]:
        """The edits between the root and the first one at which the survivors part."""
        path = []
        while leaf is not self.root:
            path.append(leaf)
            leaf = leaf.before
        while path and (all_of_it or self.root.refs == 1):
            self.root = path.pop()
            self.root.before = None
            yield self.root

    def finish(self) -> tuple[int, Iterator[Edit]]:
        """The cost of the whole repair, and the edits that were still open."""
        self._insert()
        ends = [self.survivors[role] for role in ("", "a") if role in self.survivors]
        best = min(ends, key=lambda e: e[0])
        for cost, edit in ends:
            if cost == best[0] and edit is not best[1] and _precedes(edit, best[1]):
                best = (cost, edit)
        return best[0], self._final(best[1], all_of_it=True)


def _fault(text: str, seen: bool) -> str | None:
    words = text.rstrip(SPACES)
    if not words:
        return "blank"
    return "duplicate" if seen else None if words[-1] in ".!?" else "truncated"


class Report:
    """What one conversation had and got."""

    def __init__(self, conversation):
        self.counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.conversation, self.first_turn, self.last_turn, self.turns = conversation, None, None, 0
        self.last_role, self.repair, self.audit, self.hash = None, Repair(), [], hashlib.sha256()
        self.written = 0

    def _write(self, edits: Iterable[Edit]) -> Iterator[tuple]:
        for edit in edits:
            self.audit.append(edit.kind)
            if edit.turn:
                self.hash.update(("\n" * (self.written > 0) + ":".join(edit.turn)).encode("utf-8", "surrogatepass"))
                yield self.conversation, self.written, edit.kind, *edit.turn
                self.written += 1

    def take(self, turn: int | None, role: str, text: str, seen: bool) -> Iterator[tuple]:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        if self.last_role is not None:
            self.counts["illegal"] += self.last_role + role[:1] not in ("su", "ua", "au")
        self.last_role, fault = role[:1], _fault(text, seen)
        if fault:
            self.counts[fault] += 1
        yield from self._write(self.repair.take(Turn(role, text, fault)))

    def finish(self) -> Iterator[tuple]:
        if self.turns:
            self.counts["gaps"] = self.last_turn - self.first_turn + 1 - self.turns
        self.counts["cost"], rest = self.repair.finish()
        yield from self._write(rest)

    def row(self) -> tuple:
        return self.conversation, *self.counts.values(), "".join(self.audit), self.hash.hexdigest()


def _in_order(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """id, turn, role, text, seen: each conversation's turns together and in order."""
    known = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("id"), F.col(turn).cast("bigint").alias("turn"),
        F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"),
    )
    same = Window.partitionBy("id", "role", "text").orderBy("turn")
    return known.withColumn("seen", F.row_number().over(same) > 1).repartition("id").sortWithinPartitions("id", "turn", "role", "text", "seen")


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Report, Iterator[tuple], bool]]:
    """For each turn the report of its conversation and the turns that it makes final; then for its end."""
    report = None
    for batch in batches:
        for id_, *rest in zip(*(column.to_pylist() for column in batch.columns)):
            if report is None or id_ != report.conversation:
                if report:
                    yield report, report.finish(), True
                report = Report(id_)
            yield report, report.take(*rest), False
    if report:
        yield report, report.finish(), True


def _written(rows: Iterable[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _id_type(ordered: DataFrame) -> tuple[str, pa.DataType]:
    kind = ordered.schema["id"].dataType.simpleString()
    return kind, {"bigint": pa.int64(), "int": pa.int32()}.get(kind, pa.string())


def repaired_turns(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The repaired conversations: id, nth (from 0), edit (K, R or I), role, text. See `audit_repairs`."""
    ordered = _in_order(turns, conversation, turn, role, text)
    kind, arrow = _id_type(ordered)
    schema = pa.schema([("id", arrow), ("nth", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _written((row for _, rows, _ in _reports(batches) for row in rows), schema)

    return ordered.mapInArrow(run, f"id {kind}, nth bigint, edit string, role string, text string").withColumnRenamed("id", conversation)


def audit_repairs(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Per conversation: gaps, blank, duplicate, truncated, illegal, cost, audit and repaired_sha256.

    Turns count in order of their number, those without one first; of equal numbers the smaller role
    and text comes first, so repeated rows are neighbours. A null role or text counts as one space. Rows
    without a conversation are left out. `audit` has the initial of each edit (Keep, Rerole, Delete,
    Insert), the least in ASCII order of the cheapest. Conversations are whole numbers or texts.
    """
    ordered = _in_order(turns, conversation, turn, role, text)
    kind, arrow = _id_type(ordered)
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("id", arrow), *[(n, pa.int64()) for n in names], ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def ended() -> Iterator[tuple]:
            for report, rows, at_end in _reports(batches):
                for _ in rows:
                    pass
                if at_end:
                    yield report.row()

        return _written(ended(), schema)

    columns = f"id {kind}, {', '.join(f'{n} bigint' for n in names)}, audit string, repaired_sha256 string"
    return ordered.mapInArrow(run, columns).withColumnRenamed("id", conversation)
