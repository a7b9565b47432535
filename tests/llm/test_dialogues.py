"""Cheapest repairs of conversations against a search over all edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from botsift.llm import dialogues

SCHEMA = "conv_id long, turn int, role string, text string, audit string"
WHO = {"u": "user", "a": "assistant"}


def _search(rows: list[tuple[str, str]]) -> tuple:
    """Blank, duplicate, truncated, illegal, cost, audit and repaired lines, by a search for the cheapest way."""
    seen, faults = set(), []
    for role, text in rows:
        end = text.strip(" \t\n\x0b\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    ways, closed = [(0, "", 0, "", ())], set()
    while ways:
        cost, audit, at, last, lines = heapq.heappop(ways)
        if at == len(rows) and last in ("", "a"):
            return *(faults.count(fault) for fault in ("blank", "duplicate", "truncated")), illegal, cost, audit, lines
        if (at, last) in closed:
            continue
        closed.add((at, last))
        due = "a" if last == "u" else "u"
        ways_on = [(3, "I", 0, due, (f"{WHO[due]}:",))]
        if at < len(rows):
            role, text = rows[at]
            ways_on.append((4, "D", 1, last, ()))
            if faults[at] in ("", "truncated"):
                more = 3 * (faults[at] == "truncated")
                ways_on.append((3 + more, "R", 1, due, (f"{WHO[due]}:{text}",)))
                if role[:1] == due or (role[:1] == "s" and not last):
                    ways_on.append((more, "K", 1, role[:1], (f"{role}:{text}",)))
        for price, letter, step, state, line in ways_on:
            heapq.heappush(ways, (cost + price, audit + letter, at + step, state, lines + line))


def _conversations() -> list[tuple]:
    rng, rows = random.Random(8), []
    for conversation in range(60):
        for turn in range(rng.choice([1, 2, 5, 40])):
            role = rng.choice(["user", "assistant"] * 5 + ["system", None, "", "tool"])
            text = rng.choice([f"Turn {turn}.", f"Turn {turn}!\n", f"cut off {turn}", "Yes.", "Yes.", " \n", None, "é? "])
            rows += [(conversation, rng.choice([turn] * 20 + [None, turn + 70]), role, text, "x")] * rng.choice([1, 1, 1, 1, 2])
    rows += [(None, 1, "assistant", "Nobody's.", None)]
    rows += [(100, turn, *(("user", "Hi.") if turn % 2 else ("assistant", "Ho.")), None) for turn in range(300)]  # only two turns aren't repeated
    rows += [(101, 5, "user", "Same.", None)] * 50
    return rows


@pytest.fixture(scope="module")
def expected() -> dict:
    by_conversation = defaultdict(list)
    for conv_id, turn, role, text, _ in _conversations():
        role, text = " " if role is None else role, " " if text is None else text
        order = (turn is not None, turn or 0, hashlib.md5(f"{len(role)}:{role}{text}".encode()).hexdigest())
        by_conversation[conv_id].append((order, role, text))
    found = {}
    for conv_id, rows in by_conversation.items():
        numbers = {order[1] for order, *_ in rows if order[0]}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        found[conv_id] = gaps, *_search([row[1:] for row in sorted(rows)])
    return found


@pytest.mark.parametrize("chunk", [3, 17, dialogues.CHUNK])
def test_repairs_are_the_cheapest_whatever_the_chunks(spark, expected, chunk):
    conversations = spark.createDataFrame(_conversations(), SCHEMA).repartition(3)
    plans = dialogues.plan_repairs(conversations, chunk)
    assert {row.conv_id: tuple(row)[1:] for row in plans.collect()} == {key: value[:-1] for key, value in expected.items()}
    turns = dialogues.repaired(conversations, plans)
    lines = defaultdict(list)
    for row in sorted(turns.collect(), key=lambda row: row.position):
        lines[row.conv_id].append(f"{row.role}:{row.text}")
    assert lines == {key: list(value[-1]) for key, value in expected.items() if value[-1]}
    digests = {row.conv_id: row.sha256 for row in dialogues.digests(turns).collect()}
    assert digests == {key: hashlib.sha256("\n".join(value).encode()).hexdigest() for key, value in lines.items()}


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    plans = dialogues.plan_repairs(none)
    assert plans.isEmpty() and dialogues.repaired(none, plans).isEmpty() and dialogues.digests(dialogues.repaired(none, plans)).isEmpty()
