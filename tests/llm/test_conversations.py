"""Conversation repair on made-up turns, against a search through all repairs."""

import heapq
import hashlib
import random
import re

import pytest

from loanscope.llm import conversations as repairs

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def cheapest(codes):
    """Cost and first of the cheapest lists of edits, by trying all in order of cost."""
    waiting, seen = [(0, "", 0, "")], set()
    while True:
        state = heapq.heappop(waiting)
        cost, edits, at, roles = state
        if at == len(codes) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if state in seen or len(edits) > 2 * len(codes) + 4:
            continue
        seen.add(state)
        steps = [(cost + 2, edits + "I", at, roles + r) for r in "ua"]
        if at < len(codes):
            initial, fault = divmod(repairs.CODES.index(codes[at]), 4)
            steps.append((cost + 3, edits + "D", at + 1, roles))
            if fault in (0, 3):
                extra = fault // 3
                steps.append((cost + extra, edits + "K", at + 1, roles + repairs.INITIALS[initial]))
                steps += [(cost + extra + 2, edits + "R", at + 1, roles + r) for r in "ua"]
        for step in steps:
            heapq.heappush(waiting, step)


def letters(edits):
    return "".join(edits).translate(str.maketrans("uaUA", "IIRR"))


def test_repairs_equal_an_exhaustive_search():
    rng = random.Random(5)
    for _ in range(150):
        codes = "".join(rng.choice(repairs.CODES) for _ in range(rng.randrange(1, 5)))
        cost, edits = repairs.repair(codes)
        assert (cost, letters(edits)) == cheapest(codes), codes
    assert repairs.repair("") == (0, [])


def test_long_conversations_take_linear_time():
    cost, edits = repairs.repair("4488" * 25_000)  # user, user, assistant, assistant, and so on
    assert len(edits) == 100_000 and cost == 100_000


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because."),  # sound
            (2, 0, "user", "One?"), (2, 1, "user", "Two"), (2, 4, "assistant", "Yes!"), (2, 4, "assistant", "Yes!"),
            (3, None, None, "No role."), (3, 1, "user", None), (3, 2, "user", " \t"), (3, 2, "assistant", "Done. " + "x" * 300_000 + "."),
            (None, 0, "user", "No conversation?"), (None, 1, "assistant", "None.")]
    return spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)


@pytest.mark.parametrize("piece", [1000, 2])
def test_conversations(turns, monkeypatch, piece):
    monkeypatch.setattr(repairs, "PIECE", piece)
    found = repairs.repair_conversations(turns)
    got = {r.conv_id: r for r in found.conversations.collect()}
    assert set(got) == {1, 2, 3, None}
    assert (got[1].cost, got[1].audit, got[1].illegal) == (0, "KKK", 0)
    two = got[2]
    assert (two.gaps, two.duplicate, two.truncated, two.illegal, two.cost, two.audit) == (2, 1, 1, 2, 6, "KDKD")
    three = got[3]
    assert (three.blank, three.duplicate, three.gaps, three.audit, three.cost) == (2, 0, 0, "RDKD", 8)
    repaired = {}
    for r in found.turns.orderBy("place").collect():
        repaired.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert repaired[2] == ["user:One?", "assistant:Yes!"] and len(repaired[3]) == 2
    digests = {r.conv_id: r.sha256 for r in repairs.turn_digests(found.turns).collect()}
    assert digests == {c: hashlib.sha256("\n".join(lines).encode()).hexdigest() for c, lines in repaired.items()}


def test_no_conversations(spark):
    found = repairs.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert found.conversations.count() == 0 and repairs.turn_digests(found.turns).count() == 0
