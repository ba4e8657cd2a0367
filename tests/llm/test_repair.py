"""Conversation repair against an exhaustive search.  All turns here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
import time
from heapq import heappop, heappush

from tidewater.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, edit string"


def exhaustive(turns: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Cheapest edits by trying all of them in order of cost and letters."""
    allowed = re.compile(r"(s?(ua)+)?\Z")
    queue = [(0, "", 0, "")]
    while queue:
        cost, audit, i, roles = heappop(queue)
        if i == len(turns) and allowed.match(roles):
            return cost, audit, roles
        if not re.match(r"s?(ua)*u?\Z", roles):
            continue
        for role in "ua":
            heappush(queue, (cost + 3, audit + "I", i, roles + role))
        if i < len(turns):
            initial, fault = turns[i]
            heappush(queue, (cost + 4, audit + "D", i + 1, roles))
            if fault not in "bd":
                more = 3 * (fault == "t")
                heappush(queue, (cost + more, audit + "K", i + 1, roles + initial))
                for role in "ua":
                    heappush(queue, (cost + more + 3, audit + "R", i + 1, roles + role))
    raise AssertionError("a conversation can always be emptied")


def test_cheapest_edits_equal_an_exhaustive_search():
    rng = random.Random(5)
    for _ in range(1500):
        turns = [(rng.choice("uuaas-"), rng.choice("....bdt")) for _ in range(rng.randrange(7))]
        assert repair.cheapest_edits("".join(a + b for a, b in turns)) == exhaustive(turns)[:2]


def test_search_grows_with_the_number_of_turns():
    rng = random.Random(6)
    turns = "".join(rng.choice("uuaas-") + rng.choice("....bdt") for _ in range(40_000))
    seconds = []
    for part in (turns[:20_000], turns):
        began = time.perf_counter()
        repair.cheapest_edits(part)
        seconds.append(time.perf_counter() - began)
    assert seconds[1] < 12 * seconds[0]  # four times as many turns


def plain_report(rows: list[tuple]) -> tuple:
    """The report of one conversation's (turn, role, text) in order."""
    outline, seen = [], set()
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\x0c\r")
        fault = "b" if not body else "d" if (role, text) in seen else "." if body[-1] in ".!?" else "t"
        seen.add((role, text))
        outline.append((role[:1] or "-", fault))
    cost, audit, roles = exhaustive(outline)
    numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    pairs = [a[0] + b[0] for a, b in zip(outline, outline[1:])]
    lines, left = [], iter(roles)
    i = 0
    for edit in audit:
        role = {"u": "user", "a": "assistant", "s": "system"}[next(left)] if edit != "D" else None
        if role:
            lines.append(f"{role}:{'' if edit == 'I' else rows[i][2]}")
        i += edit != "I"
    count = lambda fault: sum(f == fault for _, f in outline)
    return (gaps, count("b"), count("d"), count("t"), sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_reports_and_repaired_turns(spark):
    chats = {
        1: [(0, "user", "Hi."), (1, "assistant", "Yes?")],
        2: [(0, "system", "Be kind."), (1, "user", "Hi"), (1, "user", "Hi"), (4, "assistant", "\t ")],
        3: [(None, "assistant", "A."), (2, "assistant", "é" * 300_000 + "."), (2, "user", "B! \n")],
        4: [(0, "user", "")],
        5: [(0, "", "No role."), (1, "tool", "Out")],
        None: [(7, "user", "Who?")],
    }
    rows = [(conv_id, *row, "x") for conv_id, turns in chats.items() for row in turns]
    rows = [tuple(None if v == "" else v for v in row) for row in rows]  # NULL counts as empty
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    assert {r[0]: tuple(r)[1:] for r in repair.repair_reports(turns).collect()} == {k: plain_report(v) for k, v in chats.items()}
    edited = repair.repaired_turns(turns)
    assert edited.where("edit != 'I'").count() == len(rows)
    first = edited.where("conv_id = 2 AND edit != 'D'").orderBy("position").collect()
    assert [(r.role, r.text) for r in first] == [("system", "Be kind."), ("user", "Hi"), ("assistant", "")]
    assert repair.repair_reports(turns.where("false")).collect() == []


def test_a_conversation_of_many_turns_spans_batches(spark):
    turns = spark.range(30_000).selectExpr(
        "0L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text"
    )
    report = repair.repair_reports(turns).first()
    assert (report.gaps, report.cost, report.audit) == (0, 0, "K" * 30_000)
    text = "\n".join(f"{('user', 'assistant')[i % 2]}:Turn {i}." for i in range(30_000))
    assert report.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
