"""Repaired conversations against an exhaustive search; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

from asset_ledger.llm.conversation_repair import cheapest_edits, describe_repairs, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place int, sha string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def search(turns: str) -> str:
    """Edits of the cheapest repair, by trying them in order of cost and letters."""
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, i, last = heapq.heappop(queue)
        if i == len(turns) and last in ("", "a"):
            return edits
        if (i, last) in done:
            continue
        done.add((i, last))
        after = [r for r in FOLLOWS[last] if r != "s"]
        queue_more = [(cost + 3, edits + "I", i, r) for r in after]
        if i < len(turns):
            turn, extra = turns[i], 3 * turns[i].isupper()
            queue_more.append((cost + 4, edits + "D", i + 1, last))
            if turn != "-":
                queue_more += [(cost + 3 + extra, edits + "R", i + 1, r) for r in after]
                if turn.lower() in FOLLOWS[last]:
                    queue_more.append((cost + extra, edits + "K", i + 1, turn.lower()))
        for step in queue_more:
            heapq.heappush(queue, step)


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    r = random.Random(1)
    for n in [*range(9)] * 60 + [40, 200]:
        turns = "".join(r.choices("suaxSUAX-", k=n))
        assert cheapest_edits(turns) == search(turns), turns


def test_long_conversations_take_time_in_proportion():
    turns = "ua" * 20_000 + "-xU" * 5_000
    assert len(cheapest_edits.__wrapped__(turns)) >= len(turns)


def repaired(spark, rows):
    edits = repair_conversations(spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA))
    told = {r["conv_id"]: r for r in describe_repairs(edits).collect()}
    kept = {}
    for r in edits.orderBy("place").where("role is not null").collect():
        kept.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    return kept, told


def test_repaired_conversations_and_their_description(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because."),  # sound
        (2, 3, "user", "Hello."), (2, 3, "user", "Hello."), (2, 7, "assistant", "and then"),  # repeated, truncated
        (3, None, None, None), (3, None, "user", " \t"),  # nothing to read
        (4, 1, "assistant", "é."),
        (None, 1, "user", "a?"), (None, 2, "assistant", "b!\n"),
    ]
    kept, told = repaired(spark, rows)
    assert kept == {1: [("system", "Be brief."), ("user", "Why?"), ("assistant", "Because.")],
                    2: [("user", "Hello."), ("assistant", "and then")],
                    4: [("user", ""), ("assistant", "é.")],
                    None: [("user", "a?"), ("assistant", "b!\n")]}
    assert {k: tuple(r)[1:8] for k, r in told.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 0, 1, 1, 1, 7, "KDK"), 3: (0, 2, 0, 0, 1, 8, "DD"),
        4: (0, 0, 0, 0, 0, 3, "IK"), None: (0, 0, 0, 0, 0, 0, "KK")}
    for k, r in told.items():
        lines = "\n".join(f"{role}:{text}" for role, text in kept.get(k, []))
        assert r["repaired_sha256"] == hashlib.sha256(lines.encode()).hexdigest()


def test_no_rows_and_one_long_conversation(spark):
    assert repaired(spark, []) == ({}, {})
    rows = [(1, i, "assistant" if i % 2 else "user", f"{i} " + "word " * 2000 + ".") for i in range(1001)]
    kept, told = repaired(spark, rows)
    assert told[1]["audit"] == "K" * 1001 + "I" and len(kept[1]) == 1002
