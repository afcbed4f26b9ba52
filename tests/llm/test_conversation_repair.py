"""Conversation repair against trying all edits in order of cost. All turns
are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from parlour.llm.conversation_repair import Repair, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, number string, plan int"
SPACE = " \t\n\x0b\x0c\r"


def cheapest(turns: list[tuple]) -> tuple[int, str, list[str]]:
    """(cost, edits, repaired lines) of turns (role, text, fault), found by
    trying partial repairs in order of cost, then of edits."""
    queue = [(0, "", 0, "", ())]  # cost, edits, turns read, role initials, lines
    seen = set()
    while True:
        cost, edits, at, roles, lines = heapq.heappop(queue)
        if at == len(turns) and (not roles or roles[-1] == "a"):
            return cost, edits, list(lines)
        state = (at, roles[-1:])
        if state in seen:
            continue
        seen.add(state)
        due = "a" if roles[-1:] == "u" else "u"
        name = {"u": "user", "a": "assistant"}[due]
        heapq.heappush(queue, (cost + 5, edits + "I", at, roles + due, (*lines, f"{name}:")))
        if at == len(turns):
            continue
        role, text, fault = turns[at]
        heapq.heappush(queue, (cost + 2, edits + "D", at + 1, roles, lines))
        if fault in ("blank", "duplicate"):
            continue
        stays = 5 if fault == "truncated" else 0
        heapq.heappush(queue, (cost + stays + 1, edits + "R", at + 1, roles + due,
                               (*lines, f"{name}:{text}")))
        if role[:1] == due or (role[:1] == "s" and not roles):
            heapq.heappush(queue, (cost + stays, edits + "K", at + 1, roles + role[0],
                                   (*lines, f"{role}:{text}")))


def expected(rows: list[tuple]) -> tuple:
    """What a conversation's (turn, role, text) rows, in order, should give."""
    turns, seen, faults = [], set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        role, text = (" " if x is None else x for x in (role, text))
        end = text.rstrip(SPACE)[-1:]
        fault = ("blank" if not end else "duplicate" if (role, text) in seen
                 else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        turns.append((role, text, fault))
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, edits, lines = cheapest(turns)
    return (gaps, *faults.values(), illegal, cost, edits,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_edits_match_a_search_of_all_repairs():
    rng = random.Random(3)
    repair = Repair()
    codes = {"system": 1, "user": 2, "assistant": 3, "tool": 0}
    for _ in range(3000):
        turns = [(rng.choice(list(codes)), "x", rng.choice([None, None, None, "truncated", "blank"]))
                 for _ in range(rng.randint(0, 9))]
        coded = bytes(8 if f == "blank" else codes[r] + 4 * (f == "truncated") for r, _, f in turns)
        assert repair.edits(coded) == cheapest(turns)[:2]


def test_long_conversations_are_repaired_in_blocks():
    rng = random.Random(4)
    turns = bytes(rng.choice([0, 1, 2, 3, 5, 6, 7, 8]) for _ in range(100_000))
    cost, edits = Repair().edits(turns)
    assert len(edits) - edits.count("I") == len(turns)
    paid = {"K": 0, "R": 1, "D": 2, "I": 5}
    stays = (t & 4 and 5 for t, e in zip(turns, edits.replace("I", "")) if e != "D")
    assert cost == sum(map(paid.get, edits)) + sum(stays)


@pytest.fixture
def conversations():
    rng = random.Random(5)
    texts = ["Yes.", "No!", "And then", "Why?", "", " \n", None, "Well. \t"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    found = {None: [(None, "user", "Hello."), (0, "assistant", "Hi.")]}
    for conv in range(150):
        numbers = sorted(rng.sample(range(14), rng.randint(1, 9)))
        found[conv] = [(n, rng.choice(roles), rng.choice(texts)) for n in numbers]
        if conv % 4 == 0:  # a row delivered twice
            again = rng.randrange(len(numbers))
            found[conv].insert(again, found[conv][again])
    return found


def test_conversations_match_one_at_a_time(spark, conversations):
    rows = [(c, *r, "x", 1) for c, rs in conversations.items() for r in rs]
    random.Random(6).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    named = spark.createDataFrame([(c,) for c in [*conversations, 900, 900]], "conv_id long")
    got = {r["conv_id"]: tuple(r)[1:] for r in repair_conversations(turns, named).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    assert got.pop(900) == (0, 0, 0, 0, 0, 0, "", nothing)
    assert got == {c: expected(rs) for c, rs in conversations.items()}


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
