"""Repair conversations whose turns are damaged, with as little change as possible.

A sound conversation may open with a system turn and then alternates between user
and assistant, ending with the assistant.  Blank and repeated turns have to go.
The cheapest sequence of edits is found by a depth-first branch-and-bound: each
turn is kept, given the other role or deleted, and empty turns may be inserted.

Branches are taken in the order of their letters, so of two ways to the same point
at the same cost the one met first reads first, and no later one can replace it.
That makes one number per point enough to drop every worse beginning, and one cost
enough to drop whatever cannot beat the best repair so far.  The lower bounds of the
open suffixes stay within a few edits of the truth, which keeps the search
linear in the number of turns.

A conversation is read twice by one task, first as a few bytes per turn to decide
on the edits, then text by text to carry them out.  So its texts are never held
together, however many there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: Added for a truncated turn that stays.
TRUNCATED_COST = 3
SOUND, BLANK, DUPLICATE, TRUNCATED = ".bdt"
#: What may follow: the role that each state asks for, and the state after it.
START, OPENED, ASKED, ANSWERED = range(4)
WANTED = {START: ("u", ASKED), OPENED: ("u", ASKED), ASKED: ("a", ANSWERED), ANSWERED: ("u", ASKED)}
COMPLETE = (START, ANSWERED)
ROLES = {"u": "user", "a": "assistant"}
#: No state is further than this from the best one: two inserted turns and a deleted system turn.
SLACK = 2 * COSTS[INSERT] + COSTS[DELETE]

EDITED = "conv_id long, position long, edit string, role string, text string"
REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string"
)


def _choices(initial: str, fault: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of the next turn by letter, each with its cost and the state it leads to."""
    yield DELETE, COSTS[DELETE], state
    role, after = WANTED[state]
    yield INSERT, COSTS[INSERT], after  # the turn itself stays to be edited
    if fault in (BLANK, DUPLICATE):
        return
    stays = TRUNCATED_COST if fault == TRUNCATED else 0
    if initial == role:
        yield KEEP, stays, after
    elif initial == "s" and state == START:
        yield KEEP, stays, OPENED
    yield REROLE, COSTS[REROLE] + stays, after


def suffix_bounds(turns: str) -> list[int]:
    """For each turn the least cost of repairing it and all later ones, from the best state for that."""
    cost = [0 if state in COMPLETE else inf for state in range(4)]
    bounds = []
    for i in range(len(turns), -2, -2):
        if i < len(turns):
            found = [min(c + cost[after] for edit, c, after in _choices(turns[i], turns[i + 1], state) if edit != INSERT)
                     for state in range(4)]
            cost = found
        for _ in range(2):  # inserted turns lead on without using one up
            cost = [min(cost[state], COSTS[INSERT] + cost[WANTED[state][1]]) for state in range(4)]
        bounds.append(int(min(cost)))
    return bounds[::-1]


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Least cost and the letters of its edits, the first ones in ASCII order among equals.

    ``turns`` has two characters for each turn: its role's initial and its fault.
    """
    n, bounds = len(turns) // 2, suffix_bounds(turns)
    best, audit = bounds[0] + SLACK + 1, ""  # nothing dearer can be the answer
    reached: list[dict[int, int]] = [{} for _ in range(n + 1)]  # least cost so far by turn and state
    path: list[str] = []
    stack = [(0, START, 0, 0, "")]  # turn, state, cost, edits before, edit
    while stack:
        i, state, cost, depth, edit = stack.pop()
        if cost + bounds[i] >= best or cost >= reached[i].get(state, best):
            continue
        reached[i][state] = cost
        del path[depth:]
        path.append(edit)
        if i == n:
            if state in COMPLETE:
                best, audit = cost, "".join(path)
                continue
            options = [(INSERT, COSTS[INSERT], WANTED[state][1])]
        else:
            options = list(_choices(turns[2 * i], turns[2 * i + 1], state))
        for letter, more, after in reversed(options):
            stack.append((i + (letter != INSERT), after, cost + more, depth + 1, letter))
    return best, audit


_remembered = lru_cache(maxsize=100_000)(cheapest_edits)


class _Conversation:
    """One conversation while its rows pass by: all outlines first, then all texts."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.outline: list[str] = []
        self.seen: set[int] = set()
        self.first = self.last = None
        self.distinct = self.illegal = 0
        self.position = 0
        self.state = START
        self.edits = None
        self.digest = hashlib.sha256()

    def note(self, turn: int | None, initial: str, fault: str, key: int) -> None:
        """Take in a turn's outline."""
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.distinct += 1
        if fault != BLANK and key in self.seen:
            fault = DUPLICATE
        self.seen.add(key)
        if self.outline and self.outline[-1][0] + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.outline.append((initial or "-")[0] + fault)

    def _decide(self) -> None:
        turns = "".join(self.outline)
        self.cost, self.audit = (_remembered if len(turns) <= 64 else cheapest_edits)(turns)
        self.edits = iter(self.audit)

    def _write(self, edit: str, role: str | None, text: str | None) -> tuple:
        if edit == REROLE or edit == INSERT:
            role = ROLES[WANTED[self.state][0]]
        if edit != DELETE:
            self.state = OPENED if self.state == START and role[0] == "s" else WANTED[self.state][1]
            line = f"{role}:{text}"
            self.digest.update((line if self.position == 0 else "\n" + line).encode())
            self.position += 1
        return self.conv_id, self.position, edit, role, text

    def take(self, role: str, text: str) -> Iterator[tuple]:
        """Carry out the edits up to and with the one of this turn."""
        if self.edits is None:
            self._decide()
        for edit in self.edits:
            if edit != INSERT:
                yield self._write(edit, role, text)
                return
            yield self._write(edit, None, "")

    def finish(self) -> Iterator[tuple]:
        """Turns inserted after the last one."""
        for edit in self.edits:
            yield self._write(edit, None, "")

    def report(self) -> tuple:
        count = lambda fault: sum(turn[1] == fault for turn in self.outline)
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return (
            self.conv_id, gaps, count(BLANK), count(DUPLICATE), count(TRUNCATED), self.illegal, self.cost, self.audit,
            self.digest.hexdigest(),
        )


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple | None, tuple | None]]:
    """Every edited turn, and after a conversation's last one its report."""
    now = None
    for batch in batches:
        for conv_id, is_text, turn, initial, fault, key, role, text in zip(*[column.to_pylist() for column in batch.columns]):
            if now is None or conv_id != now.conv_id:
                if now is not None:
                    yield from ((row, None) for row in now.finish())
                    yield None, now.report()
                now = _Conversation(conv_id)
            if is_text:
                yield from ((row, None) for row in now.take(role, text))
            else:
                now.note(turn, initial, fault, key)
    if now is not None:
        yield from ((row, None) for row in now.finish())
        yield None, now.report()


def _batched(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + len(row[-1] or "")
        if size > 8_000_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for row, _ in _conversations(batches) if row is not None)
    text = pa.string()
    yield from _batched(rows, ["conv_id", "position", "edit", "role", "text"], [pa.int64(), pa.int64(), text, text, text])


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (report for _, report in _conversations(batches) if report is not None)
    names = [column.split()[0] for column in REPORT.split(", ")]
    yield from _batched(rows, names, [pa.int64()] * 7 + [pa.string()] * 2)


def _in_order(turns: DataFrame) -> DataFrame:
    """Each conversation in one partition: the outlines of its turns in order, then their texts."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    written = F.rtrim(text, F.lit(SPACE))
    ends = F.when(written == "", F.lit(BLANK)).when(F.right(written, F.lit(1)).isin(*".!?"), F.lit(SOUND)).otherwise(F.lit(TRUNCATED))
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.explode(F.array(F.lit(False), F.lit(True))).alias("is_text"),
        F.col("turn").cast("long").alias("turn"), F.left(role, F.lit(1)).alias("initial"), ends.alias("fault"),
        F.xxhash64(role, text).alias("key"), role.alias("role"), text.alias("text"),
    )
    outline = ~F.col("is_text")
    rows = rows.withColumn("text", F.when(outline, F.lit(None)).otherwise(F.col("text")))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "is_text", "turn", "role", "key")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every turn of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with its edit, and inserted turns.

    ``edit`` is K (kept), R (role changed), D (deleted) or I (inserted); all rows
    but the deleted ones, in order of ``position``, are the repaired conversation.
    Turns are taken in order, NULL ones first and equal ones by role.  A NULL role or
    text counts as empty, rows with a NULL ``conv_id`` form one conversation, and
    other columns are ignored.
    """
    return _in_order(turns).mapInArrow(_edited, EDITED)


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and a digest of the repaired turns.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not
    follow each other.  A turn counts once: as blank, else as a copy of an earlier
    one, else as truncated when it does not end a sentence.
    """
    return _in_order(turns).mapInArrow(_reports, REPORT)
