"""Repair of made-up conversations, against trying out every repair."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from wordloom.llm.conversations import repair_conversations, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, code string, kind string"
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def conversations(spark, rows):
    return spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)


def faults_of(turns):
    seen, faults = set(), []
    for role, text in turns:
        visible = text.strip(" \t\n\v\f\r")
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else ""
        faults.append(fault or ("" if visible[-1] in ".!?" else "truncated"))
        seen.add((role, text))
    return faults


def cheapest(turns):
    """Cost, edits and turns of the best repair among all with up to two inserts in a row."""
    ways = [("", 0, "", ())]

    def with_inserts(ways):
        found = more = ways
        for _ in range(2):
            more = [(FOLLOWS[s], c + 5, e + "I", t + ((NAMES[FOLLOWS[s]], ""),)) for s, c, e, t in more]
            found = found + more
        return found

    for (role, text), fault in zip(turns, faults_of(turns)):
        after = []
        for state, cost, edits, kept in with_inserts(ways):
            after.append((state, cost + 2, edits + "D", kept))
            if fault in ("blank", "duplicate"):
                continue
            cost, due = cost + 5 * (fault == "truncated"), FOLLOWS[state]
            after.append((due, cost + 1, edits + "R", kept + ((NAMES[due], text),)))
            if role[0] == due or role[0] == "s" and not state:
                after.append((role[0], cost, edits + "K", kept + ((role, text),)))
        least = min(way[1] for way in after)
        ways = [way for way in set(after) if way[1] <= least + 10]  # two inserts reach any state
    return min(way[1:] for way in with_inserts(ways) if way[0] in ("", "a"))


def test_equals_trying_out_every_repair(spark):
    draw = random.Random(5)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool"], ["a.", "b!", "c?", "d", "", " \n", "e.", "f."]
    rows = [
        (conv, turn, draw.choice(roles), draw.choice(texts))
        for conv in range(400)
        for turn in range(draw.randint(1, 7))
        if draw.random() < 0.9
    ]
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn, role, text))
    found = {r.conv_id: r for r in repair_conversations(conversations(spark, rows[::-1])).collect()}
    assert found.keys() == turns.keys()
    for conv, own in turns.items():
        cost, edits, repaired = cheapest([t[1:] for t in own])
        row, faults, numbers = found[conv], faults_of([t[1:] for t in own]), [t[0] for t in own]
        assert (row.cost, row.audit) == (cost, edits), own
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        pairs = [a[1][0] + b[1][0] for a, b in zip(own, own[1:])]
        assert row.illegal == sum(pair not in ("su", "ua", "au") for pair in pairs)
        assert row.gaps == max(numbers) - min(numbers) + 1 - len(numbers)
        joined = "\n".join(f"{role}:{text}" for role, text in repaired)
        assert row.repaired_sha256 == hashlib.sha256(joined.encode()).hexdigest()
    kept = defaultdict(list)
    for r in repaired_turns(conversations(spark, rows)).orderBy("conv_id", "place").collect():
        assert r.place == len(kept[r.conv_id])
        kept[r.conv_id].append((r.role, r.text))
    assert all(tuple(kept[conv]) == cheapest([t[1:] for t in own])[2] for conv, own in turns.items())


def test_long_conversation(spark):
    """Longer than a batch, with a role to mend, a turn to insert and a turn to delete."""
    rows = [(1, i, "assistant" if i % 2 else "user", f"Turn {i}.") for i in range(25_000)]
    rows[100] = (1, 100, "assistant", "Turn 100.")
    rows[20_001] = (1, 20_001, "assistant", "")
    rows[20_002] = (1, 20_002, "user", "Turn 20002.")
    (row,) = repair_conversations(conversations(spark, rows)).collect()
    assert (row.blank, row.illegal, row.gaps, len(row.audit)) == (1, 2, 0, 25_000)
    assert row.audit[100] == "R" and row.audit.count("D") == 2 and row.cost == 5


def test_odd_rows(spark):
    rows = [
        (None, None, None, None),
        (1, None, "user", "First."), (1, 3, "assistant", "Second."), (1, 3, "assistant", "Second."),
        (2, None, "user", "Only."),
        (3, 0, "user", "x" * 300_000 + "."), (3, 9, "assistant", "End."),
    ]
    ids = spark.createDataFrame([(i,) for i in (None, 1, 2, 3, 4, 4)], "conv_id long")
    found = {r.conv_id: r for r in repair_conversations(conversations(spark, rows), ids).collect()}
    assert {i: (r.audit, r.cost, r.gaps) for i, r in found.items()} == {
        None: ("D", 2, 0), 1: ("KKD", 2, 0), 2: ("D", 2, 0), 3: ("KK", 0, 8), 4: ("", 0, 0),
    }
    assert found[4].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert repair_conversations(conversations(spark, [])).collect() == []
    assert repaired_turns(conversations(spark, [])).collect() == []
