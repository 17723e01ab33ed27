"""Repair of conversations against a search through all edits, on made-up turns."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest

from accrualkit.llm.conversation_repair import Conversation, edited, repaired, repaired_hashes, repairs

SOUND = re.compile("(s?(ua)+)?")


def cheapest(turns):
    """Every sequence of edits with up to two inserted turns in a place, tried one by one."""
    n = len(turns)
    best = None
    for kinds in product("KRD", repeat=n):
        if any(k != "D" and fault == "must go" for k, (_, fault) in zip(kinds, turns, strict=True)):
            continue
        for inserts in product(range(3), repeat=n + 1):
            audit = "".join("I" * i + k for i, k in zip(inserts, [*kinds, ""], strict=True))
            cost = sum(2 * i for i in inserts) + sum({"K": 0, "R": 2, "D": 3}[k] for k in kinds)
            cost += sum(k != "D" and fault == "truncated" for k, (_, fault) in zip(kinds, turns, strict=True))
            if best and (cost, audit) >= best:
                continue
            slots = ["ua" if e in "IR" else turns[i][0] for e, i in numbered(audit) if e != "D"]
            if any(SOUND.fullmatch("".join(roles)) for roles in product(*slots)):
                best = (cost, audit)
    return best


def numbered(audit):
    at = 0
    for edit in audit:
        yield edit, at
        at += edit != "I"


@pytest.mark.parametrize("seed", range(40))
def test_cheapest_edits_equal_a_full_search(seed):
    rng = random.Random(seed)
    turns = [(rng.choice("uuaas x"), rng.choice(["", "", "truncated", "must go"])) for _ in range(rng.randint(0, 4))]
    conversation = Conversation()
    endings = {"": ".", "truncated": "x", "must go": ""}
    for i, (role, fault) in enumerate(turns):
        conversation.add(i, role, endings[fault], bytes([i]))
    assert conversation.cheapest_edits() == cheapest(turns)


def test_long_conversation_takes_linear_time():
    conversation = Conversation()
    for i in range(200_000):
        conversation.add(i, "user", ".", i.to_bytes(4))
    cost, audit = conversation.cheapest_edits()
    assert cost == 200_000 and len(list(edited((("user", "x.") for _ in range(200_000)), audit))) % 2 == 0


def test_repairs_of_odd_tables(spark):
    rows = [
        (1, 0, "user", "Hi.", "a"), (1, 1, "assistant", "Hello.", "a"), (1, 1, "assistant", "Hello.", "a"), (1, 5, "user", "Bye", "a"),
        (2, None, None, "Alone.", "b"), (3, 0, "user", None, "c"), (None, 0, "system", "Be brief.", "d"), (None, 1, "user", "So? \n", "d"),
        (None, 2, "assistant", "Yes. " * 5000, "d"), (4, 0, "user", "One.", "e"), (4, 2, None, "Two.", "e"), (4, 3, "user", "Three.", "e"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    found = repairs(turns)
    by_id = {r.conv_id: tuple(r)[1:] for r in found.collect()}
    # The second greeting repeats the first. Deleting the last turn costs no more than keeping it and inserting an answer.
    assert by_id[1] == (3, 0, 1, 1, 1, 6, "KKDD")
    assert by_id[2] == (0, 0, 0, 0, 0, 3, "D")
    assert by_id[3] == (0, 1, 0, 0, 0, 3, "D")
    assert by_id[None] == (0, 0, 0, 0, 0, 0, "KKK")
    assert by_id[4] == (1, 0, 0, 0, 2, 4, "KRKI")
    kept = sorted((r.place, r.role, r.text) for r in repaired(turns, found).where("conv_id = 4").collect())
    assert kept == [(0, "user", "One."), (1, "assistant", "Two."), (2, "user", "Three."), (3, "assistant", "")]
    assert repaired(turns, found).where("conv_id = 3").count() == 0
    assert repaired_hashes(turns, found).count() == 5
    empty = turns.limit(0)
    assert repairs(empty).count() == repaired(empty, repairs(empty)).count() == 0
