"""Repair of the structure of conversations by the cheapest edits.

A repaired conversation is empty, or it has an optional system turn and then
pairs of a user and an assistant turn. While it is read in order it is in one
of four states: nothing kept yet, or last kept a system, user or assistant
turn. The cheapest edits are found by divide and conquer (Hirschberg): costs
from the start and costs to the end, one number per state, meet in the middle
of the conversation; the best state there splits it into two halves that are
solved alike. Memory is one byte per turn and one letter per edit.

Spark sorts each conversation's turns. They pass twice through the same task:
first as small codes, from which the edits follow, then as texts, which are
edited as they stream by. No conversation's texts are ever held together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5

#: First letters of roles in the order of their codes; every other role is 3.
INITIALS = "sua"
NAMES = {2: "user", 3: "assistant"}
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"

#: States: nothing kept yet, or last kept a system (1), user (2) or assistant turn (3).
START = 0
#: The state after a turn that is inserted or gets the role that is due.
DUE = (2, 2, 3, 2)
#: Inserts that complete a conversation in each state.
CLOSING = ("", INSERT * 2, INSERT, "")

#: Parts of up to this many turns are remembered, and how many of them at most.
SHORT, MOST_KNOWN = 16, 100_000

SUMMARY = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
    "cost long, audit string, repaired_sha256 string"
)
TURNS = "conv_id long, place long, edit string, role string, text string"


def steps_of(code: int) -> list[dict[int, tuple[int, str]]]:
    """Per state, the states one turn can lead to, with the least cost and edits.

    The edits are inserts before the turn and then the turn's own edit. The
    turn's code is four times that of its role plus its fault.
    """
    role, fault = divmod(code, 4)
    penalty = TRUNCATED_COST if fault == TRUNCATED else 0
    steps = []
    for start in range(4):
        found: dict[int, tuple[int, str]] = {}
        state = start
        for inserts in range(3):
            ways = [(state, DELETE_COST, DELETE)]
            if fault not in (BLANK, DUPLICATE):
                ways.append((DUE[state], REROLE_COST + penalty, REROLE))
                if state == START and role == 0 or DUE[state] == role + 1:
                    ways.append((role + 1, penalty, KEEP))
            for end, cost, edit in ways:
                way = (inserts * INSERT_COST + cost, INSERT * inserts + edit)
                found[end] = min(found.get(end, way), way)
            state = DUE[state]
        steps.append(found)
    return steps


STEPS = [steps_of(code) for code in range(16)]


def costs_from(codes: bytes, start: int) -> dict[int, tuple[int, int]]:
    """Per state after ``codes``: the least cost, and the place of its edits in text order.

    Edits up to the same turn are never the beginning of one another, so the
    order of two of them stays the same whatever follows.
    """
    paths = {start: (0, 0)}
    for code in codes:
        best: dict[int, tuple[int, int, str]] = {}
        for state, (cost, place) in paths.items():
            for end, (more, edits) in STEPS[code][state].items():
                path = (cost + more, place, edits)
                best[end] = min(best.get(end, path), path)
        order = sorted(path[1:] for path in best.values())
        paths = {end: (path[0], order.index(path[1:])) for end, path in best.items()}
    return paths


def costs_to(codes: bytes, end: int) -> dict[int, int]:
    """Per state before ``codes``: the least cost to be in state ``end`` after them."""
    costs = {end: 0}
    for code in reversed(codes):
        costs = {
            state: min(more + costs[after] for after, (more, _) in steps.items() if after in costs)
            for state, steps in enumerate(STEPS[code])
            if not costs.keys().isdisjoint(steps)
        }
    return costs


def edits_between(codes: bytes, start: int, end: int, known: dict) -> str:
    """The cheapest edits from one state to another, of equal ones the first in text order.

    ``known`` remembers the edits of short parts, most of which occur again and again.
    """
    if len(codes) < 2:
        return STEPS[codes[0]][start][end][1] if codes else ""
    key = (codes, start, end)
    if key in known:
        return known[key]
    first, second = codes[: len(codes) // 2], codes[len(codes) // 2 :]
    middle = crossing(first, second, start, end)
    edits = edits_between(first, start, middle, known) + edits_between(second, middle, end, known)
    if len(codes) <= SHORT:
        if len(known) >= MOST_KNOWN:
            known.clear()
        known[key] = edits
    return edits


def crossing(first: bytes, second: bytes, start: int, end: int) -> int:
    """The state between two halves on the cheapest path, of equal ones the first in text order."""
    after = costs_to(second, end)
    costs = costs_from(first, start).items()
    return min((cost + after[state], place, state) for state, (cost, place) in costs if state in after)[2]


def cheapest_edits(codes: bytes, known: dict) -> tuple[int, str]:
    """Least cost of a repair and its edits, of equal ones the first in text order."""
    ends = costs_from(codes, START).items()
    cost, _, end = min((cost + INSERT_COST * len(CLOSING[s]), place, s) for s, (cost, place) in ends)
    return cost, edits_between(codes, START, end, known) + CLOSING[end]


class Conversation:
    """What a task knows of the conversation that streams by."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.codes = bytearray()
        self.first_turn = self.last_turn = None
        self.distinct_turns = 0
        self.cost, self.edits = 0, ""
        self.done, self.state = 0, START

    def add_codes(self, codes: np.ndarray, turns: pa.Array) -> None:
        """Take the next turns' codes; ``turns`` are in order, nulls first."""
        self.codes += codes.astype(np.uint8).tobytes()
        known = turns.drop_null().to_numpy()
        if len(known):
            self.distinct_turns += int((known[1:] != known[:-1]).sum()) + (known[0] != self.last_turn)
            self.first_turn = int(known[0]) if self.first_turn is None else self.first_turn
            self.last_turn = int(known[-1])

    def find_edits(self, known: dict) -> None:
        self.cost, self.edits = cheapest_edits(bytes(self.codes), known)

    def _next(self) -> tuple[str, str]:
        """The next edit and the role that is due there."""
        edit, due = self.edits[self.done], DUE[self.state]
        self.done += 1
        if edit in (INSERT, REROLE):
            self.state = due
        return edit, NAMES[due]

    def edit(self, roles: list[str], texts: list[str]) -> Iterator[tuple[str, str, str]]:
        """Edit, role and text of the next turns as repaired; deleted turns are left out."""
        for role, text in zip(roles, texts):
            edit, due = self._next()
            while edit == INSERT:
                yield edit, due, ""
                edit, due = self._next()
            if edit == KEEP:
                self.state = INITIALS.index(role[0]) + 1
            if edit != DELETE:
                yield edit, role if edit == KEEP else due, text

    def close(self) -> Iterator[tuple[str, str, str]]:
        """Turns inserted after the last one."""
        while self.done < len(self.edits):
            edit, due = self._next()
            yield edit, due, ""

    def summary(self) -> list:
        codes = np.frombuffer(bytes(self.codes), np.uint8)
        roles, faults = codes // 4, codes % 4
        pairs = 4 * roles[:-1] + roles[1:]
        legal = np.isin(pairs, [1, 6, 9])  # system-user, user-assistant, assistant-user
        gaps = self.last_turn - self.first_turn + 1 - self.distinct_turns if self.distinct_turns else 0
        counts = [int((faults == fault).sum()) for fault in (BLANK, DUPLICATE, TRUNCATED)]
        return [self.conv_id, gaps, *counts, int((~legal).sum()), self.cost, self.edits]


def edited_turns(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Conversation, Iterator[tuple[str, str, str]], bool]]:
    """Each conversation with some of its repaired turns at a time, and whether they are its last."""
    current, known = None, {}
    for batch in batches:
        ids, kinds = batch.column("conv_id"), batch.column("kind").to_numpy()
        values, valid = ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False)
        changes = (values[1:] != values[:-1]) | (valid[1:] != valid[:-1]) | (kinds[1:] != kinds[:-1])
        starts = [0, *(np.flatnonzero(changes) + 1).tolist()] if batch.num_rows else []
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            rows = batch.slice(start, end - start)
            conv_id = ids[start].as_py()
            if current is None or current.conv_id != conv_id:
                if current is not None:
                    yield current, current.close(), True
                current = Conversation(conv_id)
            if kinds[start] == 1:
                current.add_codes(rows.column("code").to_numpy(), rows.column("turn"))
            elif kinds[start] == 2:
                if not current.edits:
                    current.find_edits(known)
                roles, texts = rows.column("role").to_pylist(), rows.column("text").to_pylist()
                yield current, current.edit(roles, texts), False
    if current is not None:
        yield current, current.close(), True


def _sorted_turns(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every conversation's id, then the codes of its turns, then their texts, in one task."""
    space = F.lit(" ")
    rows = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce("role", space).alias("role"),
        F.coalesce("text", space).alias("text"),
    ).withColumn("digest", F.md5(F.concat(F.length("role").cast("string"), space, "role", "text")))
    initial, role = F.substring("role", 1, 1), F.lit(len(INITIALS))
    for code, letter in enumerate(INITIALS):
        role = F.when(initial == letter, code).otherwise(role)
    last = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    copies = Window.partitionBy("conv_id", "digest").orderBy(F.asc_nulls_first("turn"))
    codes = rows.select("conv_id", "turn", "digest", role.alias("role_code"), last.alias("last"))
    codes = codes.withColumn("copy", F.row_number().over(copies))
    fault = (
        F.when(F.col("last") == "", BLANK)
        .when(F.col("copy") > 1, DUPLICATE)
        .when(~F.col("last").isin(*SENTENCE_ENDS), TRUNCATED)
        .otherwise(SOUND)
    )
    codes = codes.select(
        "conv_id", F.lit(1).alias("kind"), "turn", "digest", "copy",
        (F.col("role_code") * 4 + fault).alias("code"),
    )
    stream = codes.unionByName(rows.withColumn("kind", F.lit(2)), allowMissingColumns=True)
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long"), F.lit(0).alias("kind")).distinct()
        stream = stream.unionByName(ids, allowMissingColumns=True)
    order = ["conv_id", "kind", F.asc_nulls_first("turn"), "digest", "copy"]
    return stream.repartition("conv_id").sortWithinPartitions(*order)


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of each conversation of ``turns`` (``conv_id, turn, role, text``) and its cheapest repair.

    Turns are taken in the order of ``turn``, nulls first; turns with the same
    number follow in an order that depends on their role and text alone. A null
    role or text is one space. A turn's first fault counts: it is blank, it has
    the role and text of an earlier turn, or its text does not end a sentence.
    Keeping a turn is free, another role costs 1, deleting 2, inserting an
    empty turn 5; blank turns and duplicates have to go, and a turn that does
    not end a sentence costs 5 more unless it is deleted.

    ``gaps`` counts numbers missing between the first and the last turn,
    ``illegal`` neighbours whose roles may not follow each other, ``audit`` has
    one letter per edit (D, I, K, R), of equally cheap repairs the first in
    text order, and ``repaired_sha256`` is the digest of the repaired turns,
    ``role:text`` joined by line ends. Every ``conv_id`` of ``conversations``
    gets a row, also if it has no turns. A null ``conv_id`` is a conversation of
    its own; other columns are ignored; an empty table gives no rows.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, digest, joint = [], hashlib.sha256(), b""
        types = [pa.int64()] * 7 + [pa.string()] * 2

        def found() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * len(types)
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], _names(SUMMARY))

        for conversation, repaired, last in edited_turns(batches):
            lines = [f"{role}:{text}" for _, role, text in repaired]
            if lines:
                digest.update(joint + "\n".join(lines).encode())
                joint = b"\n"
            if last:
                rows.append([*conversation.summary(), digest.hexdigest()])
                digest, joint = hashlib.sha256(), b""
            if len(rows) >= 10_000:
                yield found()
        yield found()

    return _sorted_turns(turns, conversations).mapInArrow(summarise, SUMMARY)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of each conversation after its cheapest repair: ``conv_id, place, edit, role, text``.

    ``place`` counts from 0; ``edit`` tells whether the turn was kept (K), got
    another role (R) or was inserted (I). See :func:`repair_conversations`.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types, place = [pa.int64(), pa.int64(), *[pa.string()] * 3], 0
        for conversation, repaired, last in edited_turns(batches):
            rows = [(conversation.conv_id, i, *turn) for i, turn in enumerate(repaired, place)]
            place = 0 if last else place + len(rows)
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, _names(TURNS))

    return _sorted_turns(turns, None).mapInArrow(repair, TURNS)
