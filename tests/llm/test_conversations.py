"""Repairs against an exhaustive search over short conversations; all turns are made up for the test."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from martforge.llm import conversations

LETTERS = {"system": "s", "user": "u", "assistant": "a"}
SCHEMA = "conv_id long, turn int, role string, text string, edits string"


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        last = (text or "").rstrip(" \t\n\x0b\x0c\r")[-1:]
        found.append("b" if not last else "d" if (role or "", text) in seen else "-" if last in ".!?" else "t")
        seen.add((role or "", text))
    return found


def cheapest(turns):
    """Least (cost, letters) over all edits, with at most two inserted turns, and the roles and texts left."""
    found, best = faults(turns), None

    def search(k, cost, letters, left, inserts):
        nonlocal best
        if best and cost > best[0]:
            return
        if k == len(turns) and re.fullmatch("(s?(ua)+)?", "".join((r or "?")[0] for r, _ in left)):
            best = min(best or (cost, letters, left), (cost, letters, left), key=lambda b: b[:2])
        if inserts < 2:
            for role in ("user", "assistant"):
                search(k, cost + 5, letters + "I", [*left, (role, "")], inserts + 1)
        if k < len(turns):
            (role, text), broken = turns[k], 5 * (found[k] == "t")
            search(k + 1, cost + 2, letters + "D", left, inserts)
            if found[k] in "-t":
                search(k + 1, cost + broken, letters + "K", [*left, (role, text)], inserts)
                for other in ("user", "assistant"):
                    search(k + 1, cost + broken + 1, letters + "R", [*left, (other, text)], inserts)

    search(0, 0, "", [], 0)
    return best


def random_turns(pick):
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", None, "More.", "Good.", "Fine.", "One.", "Two."]
    return [(pick.choice(["user", "assistant"] * 3 + ["system", "tool", None]), pick.choice(texts)) for _ in range(pick.randrange(1, 7))]


@pytest.mark.parametrize("block", [1, 2, 256])  # small blocks need checkpoints
def test_equals_exhaustive_search(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "LEAST_BLOCK", block)
    pick = random.Random(block)
    talks = {i: random_turns(pick) for i in range(60)}
    talks[60] = [("user", "Hi."), ("assistant", "Hello.")] * 1 + [("user", f"{k}?") for k in range(5)]
    rows = [(i if i else None, 2 * k, role, text, "x") for i, turns in talks.items() for k, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(pick.sample(rows, len(rows)), SCHEMA)
    edits = conversations.store(conversations.find_edits(table), "edits")
    got = {r["conversation"]: r for r in edits.collect()}
    digests = {r[0]: r[1] for r in conversations.transcript_digests(conversations.repaired_turns(table, edits)).collect()}
    for i, turns in talks.items():
        r, (cost, letters, left) = got[f"={i}" if i else ""], cheapest(turns)
        assert (r["cost"], r["edits"]) == (cost, letters), turns
        assert [r["blank"], r["duplicate"], r["truncated"]] == [faults(turns).count(f) for f in "bdt"]
        initials = [LETTERS.get(role, "?") for role, _ in turns]
        assert r["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert r["gaps"] == len(turns) - 1
        lines = "\n".join(f"{role}:{text}" for role, text in left)
        assert digests.get(r["conversation"]) == (sha256(lines.encode()).hexdigest() if left else None)


def test_one_long_conversation(spark):
    rows = [(1, k, "ua"[k % 2].replace("u", "user").replace("a", "assistant") if k != 5001 else "user", f"{k}.", "") for k in range(8001)]
    found = conversations.find_edits(spark.createDataFrame(rows, SCHEMA)).first()
    assert found["cost"] == 3 and found["edits"] == "K" * 5001 + "R" + "K" * 2998 + "D" and found["illegal"] == 2


def test_shared_and_missing_numbers_and_no_turns(spark):
    rows = [(1, None, "user", "Hi.", ""), (1, 3, "assistant", "Yes.", ""), (1, 3, "assistant", "Yes.", "")]
    found = conversations.find_edits(spark.createDataFrame(rows, SCHEMA)).first()
    assert (found["gaps"], found["duplicate"], found["edits"]) == (0, 1, "KKD")
    none = spark.createDataFrame([], SCHEMA)
    edits = conversations.find_edits(none)
    assert edits.count() == 0 and conversations.transcript_digests(conversations.repaired_turns(none, edits)).count() == 0
