"""Format conversations for training: one text per conversation, with a loss flag on every segment.

A template declares how turns are marked and which roles are learned. A
finite-state machine over roles goes through the turns, reports where their
order breaks, and emits the segments: marks, and the turns' texts. Inside
texts and roles the characters that begin a mark are escaped, so the turns can
be read back from the output exactly.

A conversation is one row of the result and has to fit an executor's memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEGMENTS = "array<struct<text: string, loss: boolean>>"


@dataclass(frozen=True)
class Template:
    """Marks around a turn, the roles whose texts count for the loss, and the allowed order of roles.

    Marks begin with ``<`` and hold no other; ``{role}`` stands for the role.
    """

    opens: str = "<turn {role}>"
    closes: str = "</turn>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    # For each state the roles that may follow and the state they lead to.
    order: dict[str, dict[str, str]] = field(default_factory=lambda: {
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    })


def escaped(text: str) -> str:
    """The text with a backslash before every character that could begin or end a mark."""
    return re.sub(r"[\\<>]", r"\\\g<0>", text)


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def segments(turns: list[tuple[str, str]], template: Template) -> tuple[list[tuple[str, bool]], int | None]:
    """Text segments with their loss flags, and the number of the first turn out of order (None: all in order)."""
    state, broken, out = "start", None, []
    for number, (role, text) in enumerate(turns):
        if broken is None and (state := template.order[state].get(role)) is None:
            broken = number
        out += [(template.opens.format(role=escaped(role)), False), (escaped(text), role in template.learned), (template.closes, False)]
    return out, broken


def read_turns(formatted: str, template: Template) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    inside = r"((?:[^\\<>]|\\.)*+)"
    before, after = (re.escape(part) for part in template.opens.split("{role}"))
    pattern = before + inside + after + inside + re.escape(template.closes)
    turns, at = [], 0
    for found in re.compile(pattern, re.DOTALL).finditer(formatted):
        if found.start() != at:
            break
        turns.append((unescaped(found[1]), unescaped(found[2])))
        at = found.end()
    if at != len(formatted):
        raise ValueError(f"no turn at character {at}")
    return turns


def formatted_conversations(
    turns: DataFrame, template: Template = Template(), conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
) -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments``, ``formatted`` and ``broken_at``.

    ``formatted`` is all segments' text; ``broken_at`` is the number (from 0) of
    the first turn out of order, null if there is none. Turns go by number, null
    first; turns with the same number go by role, then text, and repeated rows
    all stay. Null roles and texts are empty.
    """
    row = F.struct(F.col(turn), F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    whole = turns.select(F.col(conv_id).alias("conv_id"), row.alias("row")).groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))

    @F.arrow_udf(f"struct<segments: {SEGMENTS}, broken_at: int>")
    def form(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))
        for batch in batches:
            done = [segments([(t["role"], t["text"]) for t in conversation], template) for conversation in batch.to_pylist()]
            parts = pa.array([[{"text": t, "loss": loss} for t, loss in parts] for parts, _ in done], kind)
            yield pa.StructArray.from_arrays([parts, pa.array([broken for _, broken in done], pa.int32())], ["segments", "broken_at"])

    formed = whole.select("conv_id", form(F.transform("rows", lambda r: F.struct(r["role"].alias("role"), r["text"].alias("text")))).alias("formed"))
    return formed.select("conv_id", "formed.segments", F.array_join("formed.segments.text", "").alias("formatted"), "formed.broken_at")


def turns_of(formatted: Column, template: Template = Template()) -> Column:
    """The turns read back from a formatted conversation: an array of ``role`` and ``text``."""

    @F.arrow_udf("array<struct<role: string, text: string>>")
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            yield pa.array([[{"role": r, "text": t} for r, t in read_turns(text, template)] for text in batch.to_pylist()], kind)

    return read(formatted)


def learned_text(segments_: Column) -> Column:
    """All text under the loss mask, without escapes."""
    under = F.transform(F.filter(segments_, lambda s: s["loss"]), lambda s: s["text"])
    return F.regexp_replace(F.array_join(under, ""), r"(?s)\\(.)", "$1")
