"""Conversation repair against an exhaustive search. All turns are made up for the tests."""

from __future__ import annotations

import random
from functools import lru_cache
from itertools import product

import pytest

from datatrail.llm.conversations import repair_conversations, repair_edits

SCHEMA = "conv_id long, turn long, role string, text string, id int, repaired string"
FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(turns: str) -> tuple[int, str]:
    """Try every edit in every state of the role grammar."""

    @lru_cache(None)
    def best(i: int, last: str, inserted: int) -> tuple[int, str]:
        found = [(0, "")] if i == len(turns) and last in ("", "a") else []

        def take(cost: int, edit: str, role: str, step: int):
            if (last, role) in FOLLOWS:
                rest = best(i + step, FOLLOWS[last, role], 0 if step else inserted + 1)
                found.append((cost + rest[0], edit + rest[1]))

        if i < len(turns):
            cost, edits = best(i + 1, last, 0)
            found.append((cost + 2, "D" + edits))
            if turns[i] != "x":
                cut_off = 5 * (turns[i] in "SUA_")
                take(cut_off, "K", turns[i].lower(), 1)
                take(cut_off + 1, "R", "u", 1)
                take(cut_off + 1, "R", "a", 1)
        if inserted < 2:
            take(5, "I", "u", 0)
            take(5, "I", "a", 0)
        return min(found, default=(10**9, ""))

    return best(0, "", 0)


def test_repairs_equal_an_exhaustive_search():
    rng = random.Random(5)
    cases = ["".join(t) for n in range(4) for t in product("suaSUA_x-", repeat=n)]
    cases += ["".join(rng.choice("suuuaaaUAx-") for _ in range(rng.randint(4, 60))) for _ in range(400)]
    for turns in cases:
        assert repair_edits(turns) == cheapest(turns), turns


@pytest.fixture(scope="module")
def repaired(spark):
    """Conversations with one fault each."""
    rows = {
        1: [(0, "user", "Hi."), (1, "assistant", "Hello!")],
        2: [(0, "system", "Be kind."), (1, "user", " \n"), (2, "user", "Why?"), (5, "assistant", "So.")],
        3: [(0, "user", "Hi."), (0, "user", "Hi."), (1, "assistant", "Hello!")],
        4: [(0, "user", "Hi."), (1, "user", "Hello!")],
        5: [(0, "user", "Hi."), (1, "assistant", "Well, I")],
        6: [(None, None, None)],
        7: [(n, "ua"[n % 2] + "x", f"Turn {n}. ") for n in range(3000)],
        None: [(0, "user", "é?"), (None, "tool", "x.")],
    }
    flat = [(i, *turn, 1, "x") for i, turns in rows.items() for turn in turns]
    found = repair_conversations(spark.createDataFrame(flat, SCHEMA).repartition(5)).collect()
    assert len(found) == len(rows)
    return {r.conv_id: r for r in found}


@pytest.mark.parametrize(("conversation", "numbers", "audit", "turns"), [
    (1, (0, 0, 0, 0, 0, 0), "KK", ["user:Hi.", "assistant:Hello!"]),
    (2, (2, 1, 0, 0, 1, 2), "KDKK", ["system:Be kind.", "user:Why?", "assistant:So."]),
    (3, (0, 0, 1, 0, 1, 2), "KDK", ["user:Hi.", "assistant:Hello!"]),
    (4, (0, 0, 0, 0, 1, 1), "KR", ["user:Hi.", "assistant:Hello!"]),
    (5, (0, 0, 0, 1, 0, 4), "DD", []),
    (6, (0, 1, 0, 0, 0, 2), "D", []),
    (None, (0, 0, 0, 0, 1, 2), "RR", ["user:x.", "assistant:é?"]),
])
def test_each_fault_is_counted_and_mended(repaired, conversation, numbers, audit, turns):
    row = repaired[conversation]
    assert (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal, row.cost) == numbers
    assert row.audit == audit and [f"{t.role}:{t.text}" for t in row.repaired] == turns


def test_a_very_long_conversation_stays_whole(repaired):
    assert repaired[7].audit == "K" * 3000 and len(repaired[7].repaired) == 3000


def test_no_turns_give_no_rows(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
