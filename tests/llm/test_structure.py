"""Repairing conversations: against a search through all cheap repairs, in many slices and in one."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from orderhouse.llm import structure

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def plain_repair(rows: list[tuple]) -> dict:
    """Try edits in order of cost, then alphabet, until the roles fit. ``rows`` are (turn, role, text) in order."""
    seen, faults = set(), []
    for _, role, text in rows:
        last = text.rstrip(structure.SPACE)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else "")
        seen.add((role, text))
    waiting, done = [(0, "", 0, ())], set()
    while True:
        cost, audit, at, kept = heapq.heappop(waiting)
        initials = "".join(role[:1] or " " for role, _ in kept)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            break
        # What is to come depends on the last role alone.
        if (at, initials[-1:]) in done or not re.fullmatch("s?(ua)*u?", initials):
            continue
        done.add((at, initials[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(waiting, (cost + 5, audit + "I", at, (*kept, (role, ""))))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(waiting, (cost + 2, audit + "D", at + 1, kept))
            if faults[at] in ("", "truncated"):
                more = 5 if faults[at] else 0
                if role[:1] in ("s", "u", "a"):
                    heapq.heappush(waiting, (cost + more, audit + "K", at + 1, (*kept, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(waiting, (cost + more + 1, audit + "R", at + 1, (*kept, (other, text))))
    turns = [t for t, _, _ in rows if t is not None]
    pairs = [(a[1][:1], b[1][:1]) for a, b in zip(rows, rows[1:])]
    return {"gaps": max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
            **{f: faults.count(f) for f in structure.FAULTS[1:]},
            "illegal": sum("".join(p) not in ("su", "ua", "au") for p in pairs), "cost": cost, "audit": audit,
            "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()}


def compare(spark, rows: list[tuple]) -> None:
    found = structure.summarize_repairs(structure.repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()
    expected = {}
    for conv in {r[0] for r in rows}:
        mine = [(t, r or "", x or "") for c, t, r, x in rows if c == conv]
        expected[conv] = plain_repair(sorted(mine, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])))
    assert {r["conv_id"]: {k: v for k, v in r.asDict().items() if k != "conv_id"} for r in found} == expected
    assert len(found) == len(expected)


def made_up(rng: random.Random, conv: int | None, size: int) -> list[tuple]:
    """Made-up turns with every kind of fault."""
    texts = ["Why?", "Because.", "no end", "", " \t", "again.", None]
    roles = ["user", "assistant"] * 5 + ["system", "tool", "", None]
    return [(conv, rng.choice([None, t, t, t, t, t + 3]), rng.choice(roles),
             f"{t}." if rng.random() < 0.6 else rng.choice(texts)) for t in range(size)]


def test_equals_search_through_all_repairs(spark):
    rng = random.Random(3)
    compare(spark, [row for conv in [None, *range(120)] for row in made_up(rng, conv, rng.randrange(1, 12))])


def test_one_conversation_over_all_slices(spark):
    """Its slices start from guesses; half of it alternates perfectly, so wrong guesses live long."""
    rng = random.Random(4)
    long = made_up(rng, 5, 300) + [(5, 400 + i, ("user", "assistant")[i % 2], f"{i}!") for i in range(300)]
    compare(spark, [*long, *made_up(rng, 4, 3), *made_up(rng, 6, 3)])


@pytest.mark.parametrize("ending", ["assistant", "user", "system"])
def test_wrong_guesses_are_searched_again(ending):
    """However short the slices, passing costs on gives those of one search through all."""
    rng = random.Random(5)
    kinds = [rng.choice([1, 2, 2, 3, 3, 7, 14, 15]) for _ in range(60)] + [structure.INITIALS.index(ending[0])]
    _, whole = structure.search(kinds, structure.END)
    for size in (1, 2, 7):
        behind = structure.END
        for at in reversed(range(0, len(kinds), size)):
            guess = structure.search(kinds[at:at + size], structure.END)[1]
            behind = structure.search_again(kinds[at:at + size], behind, structure.END) or guess
        assert behind == whole


def test_repaired_turns_and_empty_table(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 1, "user", "Hello."), (2, 0, "system", "")], SCHEMA)
    rows = structure.repair_conversations(turns).orderBy("conv_id", "place", "step").collect()
    assert [(r["edit"], r["role"], r["text"], r["old_role"]) for r in rows] == [
        ("K", "user", "Hi.", "user"), ("R", "assistant", "Hello.", "user"), ("D", "system", "", "system")]
    empty = structure.repair_conversations(turns.limit(0))
    assert structure.summarize_repairs(empty).count() == 0
