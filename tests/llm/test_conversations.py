"""Conversation repair against a plain uniform-cost search. All turns are made up for the test."""

import hashlib
import random
import re
from heapq import heappop, heappush

import pytest

from topicwire.llm import conversations
from topicwire.llm.conversations import cheapest_edits, conversation_digests, repaired_turns, repairs

FOLLOWS = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
SCHEMA = "conv_id long, turn long, role string, text string, audit string, cost int"


def plain_edits(turns, last=0, end=4):
    waiting, seen = [(0, "", 0, last)], set()
    while waiting:
        cost, audit, at, last = heappop(waiting)
        inserted = audit[-1:] == "I"
        if at == len(turns) and (last in (0, 3) if end == 4 else last == end and not inserted):
            return cost, audit
        if (at, last, inserted) in seen:
            continue
        seen.add((at, last, inserted))
        missing = FOLLOWS[last]["uuau"[last]]
        heappush(waiting, (cost + 3, audit + "I", at, missing))
        if at < len(turns):
            heappush(waiting, (cost + 4, audit + "D", at + 1, last))
            if turns[at] != "x":
                stays = cost + 3 * turns[at].isupper()
                heappush(waiting, (stays + 3, audit + "R", at + 1, missing))
                if turns[at].lower() in FOLLOWS[last]:
                    heappush(waiting, (stays, audit + "K", at + 1, FOLLOWS[last][turns[at].lower()]))


def test_edits_equal_a_plain_search():
    random.seed(1)
    for _ in range(4000):
        turns = "".join(random.choices("suauaSUAxoO", k=random.randint(1, 9)))
        start, end = random.choice([(0, 4), (random.randrange(4), random.randrange(5))])
        assert cheapest_edits(turns, start, end) == plain_edits(turns, start, end)
    long = "".join(random.choices("uauauaUAxs", k=3000))
    assert cheapest_edits(long) == plain_edits(long)


def expected(rows):
    """Faults, edits and checksum of one conversation's (turn, role, text) rows."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "", r[2] is not None, r[2] or ""))
    seen, faults = set(), []
    for _, role, text in rows:
        visible = re.findall(r"[^\x20\x09-\x0D]", text or "")
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "" if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))
    initials = [(role or "o")[:1] if (role or "o")[:1] in ("s", "u", "a") else "o" for _, role, _ in rows]
    cost, audit = plain_edits("".join("x" if f in ("blank", "duplicate") else i.upper() if f else i for f, i in zip(faults, initials)))
    lines, last, left = [], 0, iter(rows)
    for edit in audit:
        role, text = {2: "user", 3: "assistant"}[FOLLOWS[last]["uuau"[last]]], ""
        if edit != "I":
            _, own, text = next(left)
            if edit == "D":
                continue
            role = own if edit == "K" else role
        lines.append(f"{role}:{text}")
        last = FOLLOWS[last][role[0]]
    numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.mark.parametrize("group_bits", [1, 3, conversations.GROUP_BITS])
def test_conversations_of_all_lengths(spark, monkeypatch, group_bits):
    monkeypatch.setattr(conversations, "GROUP_BITS", group_bits)
    random.seed(group_bits)
    texts = ["Fine.", "Why?", "cut off", "é 😀", "", " \n", None, "long " * 3000 + "."]

    def turn(number):
        role = random.choice(["user", "assistant"] * 6 + ["system", None, "", "tool"])
        text = random.choice(texts) if random.random() < 0.3 else f"{random.random()}."
        return None if random.random() < 0.05 else number // random.choice([1, 1, 2]), role, text

    lengths = [1300, *(random.randint(1, 9) for _ in range(60))]
    held = {conv if conv else None: [turn(k) for k in range(length)] for conv, length in enumerate(lengths[::-1])}
    rows = [(conv, *one, "x", 7) for conv, all_turns in held.items() for one in all_turns]
    random.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    found = repairs(turns)
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired_turns(turns.drop("audit", "cost"), found)).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert {r[0]: (*r[1:], digests.get(r[0], empty)) for r in found.collect()} == {conv: expected(all_turns) for conv, all_turns in held.items()}


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repairs(turns).count() == 0 and repaired_turns(turns, repairs(turns)).count() == 0
