"""Formatting conversations as training text with a loss mask.

A template names, for each role, the marks around a turn, whether its text is trained on, and which
roles may follow. It is a finite-state machine whose state is the role that spoke last. Turns out of
order are still formatted but flagged, so a user can leave such conversations out.

Marks inside texts are escaped, so only the template's own marks remain and the original texts can
be read back exactly.

Conversations are cut into slices by (conversation, turn), so that one with a very large number of
turns is formatted by many tasks. A slice needs only one thing from earlier ones: the last turn
before it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.session import materialize


@dataclass(frozen=True)
class Turn:
    """Marks before and after a role's text, whether to train on it, and who may speak before it."""

    begin: str
    end: str
    loss: bool
    after: tuple[str | None, ...]


#: None stands for the start of a conversation.
TEMPLATE = {
    "system": Turn("[SYS] ", " [/SYS]", False, (None,)),
    "user": Turn("[INST] ", " [/INST]", False, (None, "system", "assistant")),
    "assistant": Turn("<s> ", " </s>", True, ("user",)),
}
#: For any other role, whose name is written out. No place in a conversation is right for it.
OTHER = ("[ROLE] ", " [TEXT] ", " [/ROLE]")
ESCAPE = "\\"


def _marks(template: dict[str, Turn]) -> list[str]:
    return sorted({m.strip() for t in template.values() for m in (t.begin, t.end)} | {m.strip() for m in OTHER})


def escape(text: Column, template: dict[str, Turn] = TEMPLATE) -> Column:
    r"""Double every backslash and break every mark after its first character with ``\-``."""
    inside = "|".join(f"{re.escape(m[0])}(?={re.escape(m[1:])})" for m in _marks(template))
    return F.regexp_replace(F.replace(text, F.lit(ESCAPE), F.lit(ESCAPE * 2)), inside, r"$0\\-")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "" if m[1] == "-" else m[1], text, flags=re.S)


def format_turns(turns: DataFrame, template: dict[str, Turn] = TEMPLATE) -> DataFrame:
    """One row per turn: conv_id, slice, place, segments, in_order.

    ``segments`` is an array of (text, loss); all segments of a conversation by (slice, place) are
    its formatted text. Turns are taken by turn number, then role and text; repeated rows are turns
    of their own. Null turn numbers come first, null roles and texts count as empty, and turns with
    a null conv_id form one conversation.
    """
    parts = max(1, int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    order = ["conv_id", "turn", "role", "text"]
    plain = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    sliced = materialize(plain.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                         .withColumn("slice", F.spark_partition_id())
                         .withColumn("place", F.monotonically_increasing_id()), "sliced-turns")
    here = Window.partitionBy("slice").orderBy("place")
    speaker = F.struct("conv_id", "role")
    last = sliced.groupBy("slice").agg(F.max_by(speaker, "place").alias("_last"))
    carried = last.select(F.col("slice").alias("_slice"), F.lag("_last").over(Window.orderBy("slice")).alias("_carried"))
    known = (sliced.withColumn("_before", F.lag(speaker).over(here))
             .join(F.broadcast(carried), F.col("slice") == F.col("_slice")))
    before = F.coalesce("_before", "_carried")
    state = F.when(before["conv_id"].eqNullSafe(F.col("conv_id")) & before.isNotNull(), before["role"])

    def segment(text: Column | str, loss: bool = False) -> Column:
        return F.struct((F.lit(text) if isinstance(text, str) else text).alias("text"), F.lit(loss).alias("loss"))

    said = escape(F.col("text"), template)
    segments = F.array(segment(OTHER[0]), segment(escape(F.col("role"), template)), segment(OTHER[1]), segment(said),
                       segment(OTHER[2]))
    in_order = F.lit(False)
    for role, turn in template.items():
        allowed = reduce(lambda a, b: a | b, (state.isNull() if r is None else F.coalesce(state == r, F.lit(False))
                                              for r in turn.after))
        mine = F.col("role") == role
        segments = F.when(mine, F.array(segment(turn.begin), segment(said, turn.loss), segment(turn.end))).otherwise(segments)
        in_order = F.when(mine, allowed).otherwise(in_order)
    return known.select("conv_id", "slice", "place", segments.alias("segments"), in_order.alias("in_order"))


def read_turn(text: str, template: dict[str, Turn] = TEMPLATE) -> tuple[str, str]:
    """Role and text of one formatted turn."""
    for role, turn in template.items():
        if text.startswith(turn.begin) and text.endswith(turn.end):
            return role, unescape(text[len(turn.begin):len(text) - len(turn.end)])
    role, _, said = text[len(OTHER[0]):len(text) - len(OTHER[2])].partition(OTHER[1])
    return unescape(role), unescape(said)


def digest_conversations(formatted: DataFrame, template: dict[str, Turn] = TEMPLATE) -> DataFrame:
    """What a reader recovers from the formatted text, one row per conversation.

    conv_id, n_turns, turns_sha256 (over role, newline, text, newline of each turn), loss_chars and
    loss_sha256 (over all text under the loss mask), formatted_chars, in_order. A digest is a chain
    over the turns, so a conversation is read by one task, turn by turn and in constant memory.
    """
    schema = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
              "formatted_chars bigint, in_order boolean")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, done = object(), None, []
        names = [c.split()[0] for c in schema.split(", ")]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]

        def close():
            if state is not None:
                turns, loss = state[1].hexdigest(), state[3].hexdigest()
                done.append((current, state[0], turns, state[2], loss, state[4], state[5]))

        def batch() -> pa.RecordBatch:
            columns = zip(*done) if done else [[] for _ in names]
            return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names)

        for rows in batches:
            for conv, segments, in_order in zip(*(rows.column(i).to_pylist() for i in (0, 3, 4))):
                if state is None or conv != current:
                    close()
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                text = "".join(s["text"] for s in segments)
                role, said = read_turn(text, template)
                state[0] += 1
                state[1].update(f"{role}\n{said}\n".encode())
                for s in segments:
                    if s["loss"]:
                        trained = unescape(s["text"])
                        state[2] += len(trained)
                        state[3].update(trained.encode())
                state[4] += len(text)
                state[5] = state[5] and in_order
            yield batch()
            done.clear()
        close()
        yield batch()

    return (formatted.select("conv_id", "slice", "place", "segments", "in_order").repartition("conv_id")
            .sortWithinPartitions("conv_id", "slice", "place").mapInArrow(run, schema))


def format_conversations(turns: DataFrame, template: dict[str, Turn] = TEMPLATE) -> DataFrame:
    """Format all turns and return what can be read back, one row per conversation."""
    return digest_conversations(format_turns(turns, template), template)
