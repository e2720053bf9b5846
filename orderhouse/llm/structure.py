"""Repairing the structure of conversations at the least cost, by a Viterbi search that runs in parallel.

A sound conversation is an optional system turn, then pairs of a user and an assistant turn. Turns can
be kept, given another role, deleted or inserted, each at a price; blank and repeated ones must go. The
cheapest repair is found from the back: before each turn there is one cost for each role that
may have spoken last, and a turn turns the costs behind it into those before it.

One conversation may hold a large share of all turns, so its turns are cut into slices that are searched
at the same time. A slice in the midst of a conversation would have to wait for the costs behind it.
It starts from a guess instead. After a few turns the costs no longer depend on how the search began,
except for a constant: which turn to keep is decided by what stands nearby. Slices whose guess was wrong
run again from the costs of their neighbour until old and new costs differ by a constant only, and
whole passes repeat until no guess is wrong. The repair is then read off from the front, again in all
slices at once.

What the slices tell each other is one row per slice, whatever the number of turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.llm.keys import KEY_COLUMNS, document_key
from orderhouse.session import materialize

SPACE = " \t\n\v\f\r"
FAULTS = ("", "blank", "duplicate", "truncated")
#: Price of each edit, by its initial: keep, change the role, delete, insert. A truncated turn that stays costs more.
PRICES = {"D": 2, "I": 5, "K": 0, "R": 1}
TRUNCATED = 5
#: States: nobody has spoken yet, or the role (by its initial) that spoke last.
START, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = " sua"
#: Who speaks next after each state, if not the system.
NEXT = (USER, USER, ASSISTANT, USER)
#: Costs behind the last turn: missing turns are inserted.
END = (0, 2 * PRICES["I"], PRICES["I"], 0)

Costs = tuple[int, int, int, int]


def _stays(kind: int) -> int | None:
    """What a turn that stays costs on top; None if it must go. ``kind`` is 4 * fault + role."""
    return {"": 0, "truncated": TRUNCATED}.get(FAULTS[kind // 4])


def _moves(kind: int, state: int) -> list[tuple[str, int, int]]:
    """(edit, price, state behind the turn) for everything that can be done with a turn."""
    moves, extra = [("D", PRICES["D"], state)], _stays(kind)
    if extra is not None:
        role = kind % 4
        if role == NEXT[state] or (role == SYSTEM and state == START):
            moves.append(("K", PRICES["K"] + extra, role))
        moves.append(("R", PRICES["R"] + extra, NEXT[state]))
    return moves


@lru_cache(maxsize=None)
def before(kind: int, behind: Costs) -> Costs:
    """Costs before a turn, less those of the first state: only differences decide what to do."""
    costs = [min(price + behind[to] for _, price, to in _moves(kind, state)) for state in range(4)]
    for _ in range(2):  # up to two turns may be inserted in one place
        costs = [min(cost, PRICES["I"] + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(c - costs[0] for c in costs)


@lru_cache(maxsize=None)
def choose(kind: int, behind: Costs, state: int) -> tuple[str, str, int]:
    """Cheapest edits at a turn, initials of the roles they give (a space: its own), and the state behind it.

    Among equals the edits that come first in the alphabet are taken, letter by letter.
    """
    def least(state: int, inserts: int) -> tuple[int, str, str, int]:
        ways = [(price + behind[to], edit, INITIALS[to] if edit == "R" else " ", to)
                for edit, price, to in _moves(kind, state)]
        if inserts:
            to = NEXT[state]
            cost, edits, roles, last = least(to, inserts - 1)
            ways.append((PRICES["I"] + cost, "I" + edits, INITIALS[to] + roles, last))
        return min(ways)

    return least(state, 2)[1:]


def search(kinds: list[int], behind: Costs) -> tuple[list[Costs], Costs]:
    """Costs behind each turn, and those before the first one."""
    trail = []
    for kind in reversed(kinds):
        trail.append(behind)
        behind = before(kind, behind)
    return trail[::-1], behind


def search_again(kinds: list[int], behind: Costs, guess: Costs) -> Costs | None:
    """Costs before the first turn from better costs behind the last one.

    None if on the way they differ from those of the former guess by a constant only: the rest was right.
    """
    for kind in reversed(kinds):
        if behind == guess:
            return None
        behind, guess = before(kind, behind), before(kind, guess)
    return None if behind == guess else behind


def _sections(rows: pa.Table) -> Iterator[tuple[int, int]]:
    """(begin, end) of each conversation in the sorted turns of a slice."""
    ids = rows.column("conv_id").to_pylist()
    begins = [0, *(i for i in range(1, len(ids)) if ids[i] != ids[i - 1])]
    return zip(begins, [*begins[1:], len(ids)])


def _slices(steps: DataFrame, run, schema: str) -> DataFrame:
    """Apply ``run`` to (slice, sorted turns, kinds) of each slice."""
    def group(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        return run(rows.column("slice")[0].as_py(), rows, rows.column("kind").to_pylist())

    return steps.groupBy("slice").applyInArrow(group, schema)


def _search_all(steps: DataFrame) -> tuple[dict[int, int], dict[int, Costs], dict[int, int]]:
    """Which slice each one goes on in, the right costs behind each slice, and the state it begins in.

    Only slices whose last conversation goes on in the next one are searched from a guess.
    """
    def first_pass(number: int, rows: pa.Table, kinds: list[int]) -> pa.Table:
        sections = list(_sections(rows))
        ids, (_, costs) = rows.column("conv_id"), search(kinds[:sections[0][1]], END)
        return pa.table({"slice": pa.array([number], pa.int32()), "first": pa.array([ids[0].as_py()], pa.int64()),
                         "last": pa.array([ids[-1].as_py()], pa.int64()), "one": [len(sections) == 1],
                         "costs": pa.array([costs], pa.list_(pa.int64()))})

    found = {r["slice"]: r for r in _slices(
        steps, first_pass, "slice int, first bigint, last bigint, one boolean, costs array<bigint>").collect()}
    order = sorted(found)
    onward = {a: b for a, b in zip(order, order[1:]) if found[a]["last"] == found[b]["first"]}
    heads, guesses = {s: tuple(found[s]["costs"]) for s in order}, dict.fromkeys(order, END)
    while better := {s: heads[t] for s, t in onward.items() if heads[t] != guesses[s]}:
        # Where a conversation begins within the slice, nothing before it depends on the costs behind.
        again = {s: (costs, guesses[s]) for s, costs in better.items() if found[s]["one"]}
        guesses.update(better)

        def next_pass(number: int, rows: pa.Table, kinds: list[int], again=again) -> pa.Table:
            costs = search_again(kinds, *again[number])
            return pa.table({"slice": pa.array([number], pa.int32()), "costs": pa.array([costs], pa.list_(pa.int64()))})

        rerun = _slices(steps.where(F.col("slice").isin(list(again))), next_pass, "slice int, costs array<bigint>")
        heads.update((r["slice"], tuple(r["costs"])) for r in rerun.where("costs is not null").collect())

    def leave(number: int, rows: pa.Table, kinds: list[int]) -> pa.Table:
        begin, _ = list(_sections(rows))[-1]
        states = list(range(4)) if begin == 0 else [START] * 4
        for kind, behind in zip(kinds[begin:], search(kinds[begin:], guesses[number])[0]):
            states = [choose(kind, behind, state)[2] for state in states]
        return pa.table({"slice": pa.array([number], pa.int32()), "states": pa.array([states], pa.list_(pa.int32()))})

    left = {r["slice"]: r["states"] for r in _slices(
        steps.where(F.col("slice").isin(list(onward))), leave, "slice int, states array<int>").collect()}
    states = dict.fromkeys(order, START)
    for a, b in sorted(onward.items()):
        states[b] = left[a][states[a]]
    return onward, guesses, states


def _steps(turns: DataFrame) -> DataFrame:
    """conv_id, slice, place and kind (fault and role) of every turn."""
    end = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    keyed = turns.select("conv_id", "slice", "place", *document_key("role", "text"), F.substring("role", 1, 1).alias("by"),
                         F.when(end == "", 1).when(~end.isin(*".!?"), 3).otherwise(0).alias("fault"))
    repeated = keyed.groupBy(F.col("conv_id").alias("_conv"), *(F.col(k).alias(f"_{k}") for k in KEY_COLUMNS)).agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    same = F.col("conv_id").eqNullSafe(F.col("_conv"))
    for key in KEY_COLUMNS:
        same &= F.col(key) == F.col(f"_{key}")
    fault = F.when((F.col("fault") != 1) & (F.col("place") > F.col("first")), 2).otherwise(F.col("fault"))
    role = F.when(F.col("by") == "", 0).otherwise(F.greatest(F.instr(F.lit(INITIALS[1:]), F.col("by")), F.lit(0)))
    return keyed.join(repeated, same, "left").select("conv_id", "slice", "place", (fault * 4 + role).alias("kind"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn with the edit that repairs its conversation most cheaply, and all inserted turns.

    conv_id, place, step, turn, edit (K keep, R change the role, D delete, I insert), role, text, fault (blank,
    duplicate, truncated or empty), old_role. Rows other than D, by ``place`` and ``step``, are the repaired
    conversation. Of several cheapest repairs the one whose edits come first in the alphabet is taken.

    Turns are taken by turn number, null first, then role and text. Null roles and texts count as empty; a
    turn with another role than system, user and assistant can't be kept as it is. Turns without conv_id
    form one conversation. An empty table gives no rows.
    """
    parts = max(1, int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    plain = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    sliced = materialize(plain.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                         .withColumn("slice", F.spark_partition_id())
                         .withColumn("place", F.monotonically_increasing_id()), "sliced-conversations")
    steps = materialize(_steps(sliced), "conversation-steps")
    onward, costs, states = _search_all(steps)

    def trace(number: int, rows: pa.Table, kinds: list[int]) -> pa.Table:
        done = []
        for begin, end in _sections(rows):
            ends = end < len(kinds) or number not in onward
            state, behind = states[number] if begin == 0 else START, END if ends else costs[number]
            for kind, after in zip(kinds[begin:end], search(kinds[begin:end], behind)[0]):
                edits, roles, state = choose(kind, after, state)
                done.append((edits, roles))
            while ends and END[state]:
                state = NEXT[state]
                done[-1] = done[-1][0] + "I", done[-1][1] + INITIALS[state]
        edits, roles = zip(*done)
        return pa.table({"_place": rows.column("place"), "edits": edits, "roles": roles,
                         "fault": [FAULTS[k // 4] for k in kinds]})

    edits = _slices(steps, trace, "_place bigint, edits string, roles string, fault string")
    numbered = sliced.join(edits, F.col("place") == F.col("_place")).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.length("edits"))))
    edit, given = F.substring("edits", F.col("step"), F.lit(1)), F.substring("roles", F.col("step"), F.lit(1))
    new = edit == "I"
    return numbered.select(
        "conv_id", "place", "step", F.when(~new, F.col("turn")).alias("turn"), edit.alias("edit"),
        F.when(given == INITIALS[USER], "user").when(given == INITIALS[ASSISTANT], "assistant").otherwise(
            F.col("role")).alias("role"),
        F.when(new, "").otherwise(F.col("text")).alias("text"), F.when(~new, F.col("fault")).alias("fault"),
        F.when(~new, F.col("role")).alias("old_role"))


def summarize_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``.

    conv_id, gaps (turn numbers missing between the first and the last), blank, duplicate, truncated (turns by
    fault), illegal (neighbours whose roles can't follow each other), cost, audit (initials of all edits) and
    repaired_sha256 (over ``role:text`` of the repaired turns, joined by newlines). A digest is a chain, so one
    task reads a conversation turn by turn; it holds no more of it than the audit.
    """
    counted = ["gaps", *FAULTS[1:], "illegal", "cost"]
    schema = "conv_id bigint, " + ", ".join(f"{c} bigint" for c in counted) + ", audit string, repaired_sha256 string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, conv, counts = [], None, None

        def close() -> None:
            if counts is not None:
                done.append({"conv_id": conv, **counts, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()})

        def record() -> pa.RecordBatch:
            types = [pa.int64()] * (1 + len(counted)) + [pa.string()] * 2
            names = ["conv_id", *counted, "audit", "repaired_sha256"]
            return pa.RecordBatch.from_arrays([pa.array([d[n] for d in done], t) for n, t in zip(names, types)], names)

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                this, turn, edit, role, text, fault, old_role = row
                if counts is None or this != conv:
                    close()
                    conv, counts = this, dict.fromkeys(counted, 0)
                    audit, digest, former, last_turn, begun = [], hashlib.sha256(), None, None, False
                audit.append(edit)
                counts["cost"] += PRICES[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
                if edit != "I":
                    if fault:
                        counts[fault] += 1
                    if former is not None and former + old_role[:1] not in ("su", "ua", "au"):
                        counts["illegal"] += 1
                    if turn is not None and last_turn is not None:
                        counts["gaps"] += max(turn - last_turn - 1, 0)
                    former, last_turn = old_role[:1], turn if turn is not None else last_turn
                if edit != "D":
                    digest.update(f"{chr(10) if begun else ''}{role}:{text}".encode())
                    begun = True
            yield record()
            done.clear()
        close()
        yield record()

    return (repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
            .select("conv_id", "turn", "edit", "role", "text", "fault", "old_role").mapInArrow(run, schema))
