"""Conversation repair against trying all cheap edits, on made-up turns."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from condmon.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, fault string"
LEGAL = re.compile(r"(s?(ua)+)?")


def cheapest(turns: str, insert: int) -> tuple[int, str]:
    """Try edits in order of cost until the roles are legal."""
    waiting = [(0, "", 0, "")]
    while True:
        cost, audit, at, roles = heapq.heappop(waiting)
        if at == len(turns) and LEGAL.fullmatch(roles):
            return cost, audit
        if not any(LEGAL.fullmatch(roles + end) for end in ("", "a", "ua")):
            continue
        for role in "ua":
            heapq.heappush(waiting, (cost + insert, audit + "I", at, roles + role))
        if at < len(turns):
            turn = turns[at]
            heapq.heappush(waiting, (cost + 2, audit + "D", at + 1, roles))
            if not turn.isdigit():
                fault = 5 * turn.isupper()
                heapq.heappush(waiting, (cost + fault, audit + "K", at + 1, roles + turn.lower()))
                for role in "ua":
                    heapq.heappush(waiting, (cost + fault + 1, audit + "R", at + 1, roles + role))


def test_repairs_are_the_cheapest_in_any_blocks():
    rng = random.Random(11)
    for _ in range(150):
        turns = "".join(rng.choice("suauauaoSUA12") for _ in range(rng.randrange(7)))
        for insert in (1, 5):
            want = cheapest(turns, insert)
            for size in (1, 2, 7):
                blocks = [turns[i : i + size] for i in range(0, len(turns), size)]
                cost, edits = turn_repair.join_blocks(blocks, turn_repair.Costs(insert=insert))
                assert (cost, "".join(edits).translate(str.maketrans("JS", "IR"))) == want, turns


ROWS = [
    (1, None, "system", "Be brief.", None),
    (1, 1, "user", "Hello?", None),
    (1, 4, "user", "Hello?", None),
    (1, 5, "assistant", "Yes", None),
    (2, 1, "assistant", "Good.", None),
    (3, 1, "user", " \n", None),
    (4, 1, "tool", "One.", None),
    (4, 2, None, "Two!", None),
    (4, 3, "user", None, None),
    (None, 1, "user", "No conversation.", None),
]


def results(spark, rows, **costs):
    report, turns = turn_repair.repair_turns(spark.createDataFrame(rows, SCHEMA), turn_repair.Costs(**costs))
    kept: dict[int, list[str]] = {}
    for row in turns.orderBy("conv_id", "place").collect():
        kept.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    digests = {r.conv_id: r.sha256 for r in turn_repair.conversation_digests(turns).collect()}
    assert digests == {c: hashlib.sha256("\n".join(lines).encode()).hexdigest() for c, lines in kept.items()}
    return {r.conv_id: tuple(r)[1:] for r in report.collect()}, kept


def test_report_and_turns(spark, monkeypatch):
    want_report = {
        # gaps, blank, duplicate, truncated, illegal, cost, audit
        1: (2, 0, 1, 1, 1, 6, "RRDD"),
        2: (0, 0, 0, 0, 0, 2, "D"),
        3: (0, 1, 0, 0, 0, 2, "D"),
        4: (0, 1, 0, 0, 2, 4, "RRD"),
    }
    want_turns = {1: ["user:Be brief.", "assistant:Hello?"], 4: ["user:One.", "assistant:Two!"]}
    assert results(spark, ROWS) == (want_report, want_turns)
    monkeypatch.setattr(turn_repair, "BLOCK_TURNS", 1)
    assert results(spark, ROWS) == (want_report, want_turns)


def test_inserted_turns_are_empty(spark):
    roles = ["system", "assistant", "user", "assistant", "user"]
    rows = [(9, i, role, f"{i} is said.", None) for i, role in enumerate(roles)]
    report, turns = results(spark, rows, insert=1, rerole=9, delete=4)
    assert report[9][5:] == (2, "KIKKKKI")
    assert turns[9] == [
        "system:0 is said.",
        "user:",
        "assistant:1 is said.",
        "user:2 is said.",
        "assistant:3 is said.",
        "user:4 is said.",
        "assistant:",
    ]


def test_empty_table(spark):
    assert results(spark, []) == ({}, {})
