"""Find and mask personal data in texts, with Spark's own expressions only.

Regular expressions propose spans. Checks confirm them: the Luhn sum of card
numbers, the remainder modulo 97 of IBANs, the digits of phone numbers and the
parts of IP addresses. Words just before a span raise its score. Emails,
addresses, cards and phone numbers that pass their check always count; the
other kinds count from a score of ``LEAST_SCORE`` on.

The patterns use possessive repeats and only start where a run of characters
starts, so a text of any length is read in linear time and without recursion.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_SCORE = 0.5
CONTEXT_SCORE = 0.3
# How far before a span its context words may stand, in characters.
CONTEXT_CHARS = 40
BLOCK_CHARS = 1024


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _small_parts(hit: Column) -> Column:
    """Whether each of four numbers is at most 255, leading zeros aside."""
    return hit.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")


def _remainder_97(hit: Column) -> Column:
    """An IBAN's remainder: country and check digits move to the end, letters count from 10."""
    plain = F.replace(hit, F.lit(" "))
    signs = F.split(F.concat(F.substring(plain, 5, 99), F.substring(plain, 1, 4)), "")
    value = lambda c: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1
    return F.aggregate(
        F.filter(signs, lambda c: c != ""), F.lit(0),
        lambda sum_, c: F.pmod(sum_ * F.when(value(c) > 9, 100).otherwise(10) + value(c), F.lit(97)).cast("int"),
    )


@dataclass(frozen=True)
class Kind:
    """A kind of personal data; ``always`` keeps its spans whatever their score."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    always: bool = True
    # A character without which the pattern can't match; spares most texts the search.
    needs: str = ""


KINDS = [
    Kind(
        "email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda hit: F.lit(True), 0.9, "mail|contact|write|schreib|courriel|correo", needs="@",
    ),
    Kind(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _small_parts, 0.6, r"\bip\b|address|host|server|client|adresse", needs=".",
    ),
    Kind(
        "card", r"[0-9](?:[ -]?[0-9])++",
        lambda hit: F.length(_digits(hit)).between(12, 19) & F.call_function("luhn_check", _digits(hit)), 0.6, "card|credit|visa|debit|karte|carte|tarjeta",
    ),
    Kind(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]",
        lambda hit: F.length(_digits(hit)).between(9, 15), 0.6, "phone|call|mobile|fax|telefon|t[ée]l", needs="+",
    ),
    Kind(
        "iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        lambda hit: F.length(F.replace(hit, F.lit(" "))).between(15, 34) & (_remainder_97(hit) == 1), 0.8, "iban|account|konto|compte|cuenta", always=False,
    ),
    Kind(
        "ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        lambda hit: F.lit(True), 0.3, r"\bssn\b|social security", always=False, needs="-",
    ),
]
BASE_KINDS = [kind.name for kind in KINDS if kind.always]
SPAN = "struct<start: int, rank: int, end: int, kind: string, score: double>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Each value joined with all before it, in passes that reach back 1, 2, 4 ... places."""

    def reach_back(done: Column, power: Column) -> Column:
        back = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(done, lambda value, i: F.coalesce(join(value, F.get(done, i - back)), value))

    passes = lambda all_: F.sequence(F.lit(0), F.length(F.bin(F.size(all_))) - 1)
    return _with(values, lambda all_: F.aggregate(passes(all_), all_, reach_back))


def _spans(text: Column, hits: Column, rank: int, kind: Kind) -> Column:
    """The valid hits of one kind with their places, which follow from the texts between the hits."""

    def span(part: Column) -> Column:
        near = F.lower(F.substring(part["gap"], -CONTEXT_CHARS, CONTEXT_CHARS)).rlike(kind.context)
        score = F.lit(kind.score) + F.when(near, CONTEXT_SCORE).otherwise(0.0)
        counts = part["hit"].isNotNull() & kind.valid(part["hit"]) & (F.lit(kind.always) | (score >= LEAST_SCORE))
        found = F.struct(
            (part["end"] - F.length(part["hit"])).alias("start"), F.lit(rank).alias("rank"), part["end"].alias("end"),
            F.lit(kind.name).alias("kind"), F.round(F.least(score, F.lit(1.0)), 2).alias("score"),
        )
        return F.when(counts, found.cast(SPAN))

    def placed(gaps: Column) -> Column:
        sizes = F.transform(gaps, lambda gap, i: F.length(gap) + F.coalesce(F.length(F.get(hits, i)), F.lit(0)))
        ends = _running(sizes, lambda size, before: size + before)
        return F.array_compact(F.transform(F.arrays_zip(gaps.alias("gap"), hits.alias("hit"), ends.alias("end")), span))

    return F.when(F.exists(hits, kind.valid), _with(F.split(text, kind.pattern, -1), placed)).otherwise(F.array().cast(f"array<{SPAN}>"))


def with_spans(docs: DataFrame, text: str = "text", spans: str = "pii") -> DataFrame:
    """Add column ``spans`` (replaces one of that name): an array of the personal data found.

    Each span has ``start`` and ``end`` (exclusive) in characters, its ``kind``,
    the ``rank`` of the kind in ``KINDS``, and its ``score``. Spans are sorted by
    start, then rank; those of different kinds may overlap. Null and empty
    texts have none.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    hits = [
        F.when(F.contains(whole, F.lit(kind.needs)), F.regexp_extract_all(whole, F.lit(kind.pattern), F.lit(0)))
        .otherwise(F.array().cast("array<string>"))
        for kind in KINDS
    ]
    # The hits are a column of their own so that each pattern runs over a text once more at most.
    docs = docs.withColumn(spans, F.struct(*(h.alias(kind.name) for h, kind in zip(hits, KINDS, strict=True))))
    found = [_spans(whole, F.col(spans)[kind.name], rank, kind) for rank, kind in enumerate(KINDS)]
    return docs.withColumn(spans, F.array_sort(F.concat(*found)))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one.

    The merged span goes by the kind of the first. A null text stays null.
    """

    def between(blocks: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / BLOCK_CHARS).cast("int")
        near = F.slice(blocks, first + 1, F.floor(end / BLOCK_CHARS).cast("int") - first + 1)
        return F.substring(F.array_join(near, ""), start - first * BLOCK_CHARS + 1, end - start)

    def rebuilt(blocks: Column, ends: Column) -> Column:
        def part(span: Column, i: Column) -> Column:
            before = F.coalesce(F.get(ends, i - 1), F.lit(0))
            name = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(span["start"] >= before, F.concat(between(blocks, before, span["start"]), name)).otherwise("")

        rest = F.substring(text, F.element_at(ends, -1) + 1, F.length(text))
        return F.concat(F.array_join(F.transform(spans, part), ""), rest)

    # A place in a text is found by counting from its start, so the parts between spans are taken from short blocks.
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))
    ends = _running(F.transform(spans, lambda span: span["end"]), F.greatest)
    return F.when(F.size(spans) > 0, _with(blocks, lambda b: _with(ends, lambda e: rebuilt(b, e)))).otherwise(text)
