"""Conversation repair against every possible repair. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from fitlake.llm.conversations import FULL, audit_repairs, repaired_turns

SOUND = re.compile(r"(s?(ua)+)?")
COLUMNS = "conv bigint, turn bigint, role string, text string, extra int"


def _faults(rows):
    seen, found = set(), []
    for role, text in rows:
        words = text.rstrip(" \t\n\x0b\x0c\r")
        found.append("blank" if not words else "duplicate" if (role, text) in seen else None if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def _every_repair(rows, faults, inserts):
    """(cost, audit, repaired turns) of all edits with at most `inserts` insertions."""
    if inserts:
        for initial in "ua":
            for cost, audit, turns in _every_repair(rows, faults, inserts - 1):
                yield cost + 2, "I" + audit, [(FULL[initial], ""), *turns]
    if not rows:
        yield 0, "", []
        return
    (role, text), extra = rows[0], faults[0] == "truncated"
    for cost, audit, turns in _every_repair(rows[1:], faults[1:], inserts):
        yield cost + 3, "D" + audit, turns
        if faults[0] not in ("blank", "duplicate"):
            yield cost + extra, "K" + audit, [(role, text), *turns]
            for new in FULL.values():
                yield cost + extra + 2, "R" + audit, [(new, text), *turns]


def _expected(rows):
    sound = (r for r in _every_repair(rows, _faults(rows), 3) if SOUND.fullmatch("".join(role[0] for role, _ in r[2])))
    cost, audit, turns = min(sound)
    return cost, audit, hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest()


def test_repairs_are_the_cheapest_of_all(spark):
    pick, rows, expected = random.Random(5), [], {}
    for conv in range(150):
        turns = [(pick.choice(["user", "assistant", "system", " "]), pick.choice(["a.", "b!", "c", " ", "", "d?"])) for _ in range(pick.randrange(1, 5))]
        rows += [(conv, n, role, text, 1) for n, (role, text) in enumerate(turns)]
        expected[conv] = _expected(turns)
    pick.shuffle(rows)
    found = audit_repairs(spark.createDataFrame(rows, COLUMNS), "conv", "turn", "role", "text").collect()
    assert {r.conv: (r.cost, r.audit, r.repaired_sha256) for r in found} == expected


def test_long_conversations_pass_as_a_stream(spark):
    rows = [(1, n, "user" if n % 2 else "assistant", f"{n}." if n % 7 else f"{n}", 1) for n in range(30_000) if n % 11]
    df = spark.createDataFrame(rows, COLUMNS)
    turns = repaired_turns(df, "conv", "turn", "role", "text").orderBy("nth").collect()
    assert [t.role for t in turns] == ["user", "assistant"] * (len(turns) // 2)
    report = audit_repairs(df, "conv", "turn", "role", "text").first()
    assert report.repaired_sha256 == hashlib.sha256("\n".join(f"{t.role}:{t.text}" for t in turns).encode()).hexdigest()
    assert report.gaps == sum(n % 11 == 0 for n in range(1, 29_999)) and len(report.audit) >= len(rows)


def test_odd_turns(spark):
    rows = [(1, None, None, None, 1), (2, 5, "user", "x.", 1), (2, 5, "user", "x.", 1), (2, 8, "assistant", "y.", 1), (None, 1, "user", "x.", 1)]
    found = {r.conv: tuple(r)[1:8] for r in audit_repairs(spark.createDataFrame(rows, COLUMNS), "conv", "turn", "role", "text").collect()}
    assert found == {1: (0, 1, 0, 0, 0, 3, "D"), 2: (2, 0, 1, 0, 1, 3, "KDK")}
    assert audit_repairs(spark.createDataFrame([], COLUMNS), "conv", "turn", "role", "text").count() == 0
