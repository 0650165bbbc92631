"""Score texts for quality with a factorisation machine.

A text's features are its hashed words, each with its share of the text, and
statistics of its structure: length, kinds of characters, repetition. Numbers
from other columns, its metadata, count like statistics. The
machine gives every feature a weight and a short vector; a pair of features
interacts by the product of their vectors. The sum over all pairs is half of
the squared sum less the sum of squares, so a score takes time linear in the
number of features.

The model is trained in memory on a bounded sample of labelled texts, whose
features are made where the texts lie, and applied to every text in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtrace.llm.hashing import word_hashes

BUCKETS = 1 << 14
FACTORS = 6
TRAINING_ROWS = 6_000
SLICE_BYTES = 1 << 21

SPACES = bytes(32 if b in b" \t\n\r\x0b\x0c" else b for b in range(256))
LOWER, UPPER, DIGIT, SPACE, LINE, STOP, PIPE, OTHER_SIGN, WIDE = range(9)
KIND = np.array([
    WIDE if b >= 128 else LOWER if 97 <= b <= 122 else UPPER if 65 <= b <= 90 else DIGIT if 48 <= b <= 57
    else LINE if b == 10 else SPACE if b <= 32 else STOP if b in b".,;:'" else PIPE if b == 124 else OTHER_SIGN
    for b in range(256)
])
STATISTICS = 9 + 4


def slices(texts: list[str | None]) -> Iterator[list[str | None]]:
    """The texts in groups of bounded size; a long text is a group of its own."""
    start = 0
    while start < len(texts):
        end, size = start + 1, len(texts[start] or "")
        while end < len(texts) and size + len(texts[end] or "") <= SLICE_BYTES:
            size += len(texts[end] or "")
            end += 1
        yield texts[start:end]
        start = end


@dataclass
class Features:
    """Hashed words of all texts, one after another, and a row of statistics for each text."""

    counts: np.ndarray
    buckets: np.ndarray
    shares: np.ndarray
    statistics: np.ndarray


def features_of(texts: list[str | None], metadata: np.ndarray | None = None) -> Features:
    """Features of each text, with its row of ``metadata``; those of a text without words are all 0 but for its length."""
    metadata = np.zeros((len(texts), 0)) if metadata is None else metadata
    raw = [(t or "").encode() for t in texts]
    sizes = np.fromiter(map(len, raw), np.int64, len(raw))
    joined = b" ".join(raw)
    starts_of = np.cumsum(sizes + 1) - sizes - 1
    owner_of_byte = np.repeat(np.arange(len(raw)), np.append(sizes[:-1] + 1, sizes[-1:]))
    kinds = np.bincount(owner_of_byte * 9 + KIND[np.frombuffer(joined, np.uint8)], minlength=9 * len(raw)).reshape(-1, 9)
    kinds[:-1, SPACE] -= 1  # the one that joins a text to the next
    hashes, starts = word_hashes(joined.translate(SPACES))
    owner = np.searchsorted(starts_of, starts, side="right") - 1
    words = np.bincount(owner, minlength=len(raw))
    some = np.maximum(words, 1)
    again = np.bincount(owner[1:][(hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])], minlength=len(raw))
    pairs, times = np.unique(owner * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64), return_counts=True)
    owner, buckets = pairs // BUCKETS, pairs % BUCKETS
    counts = np.bincount(owner, minlength=len(raw))
    statistics = np.column_stack([
        np.sqrt(kinds / np.maximum(sizes, 1)[:, None]), np.log1p(words), sizes / some / 10, again / some, np.log1p(words) - np.log1p(counts), np.arcsinh(metadata),
    ])
    return Features(counts, buckets, np.sqrt(times / some[owner]).astype(np.float32), statistics.astype(np.float32))


class Machine:
    """Weights and factor vectors of words and statistics."""

    def __init__(self, middle: np.ndarray, spread: np.ndarray, bias: float, metadata: Sequence[str] = (), seed: int = 1):
        draw = np.random.default_rng(seed)
        self.middle, self.spread, self.bias, self.metadata = middle, spread, bias, list(metadata)
        # The first column is the weight, the others are the factors.
        self.values = (draw.normal(size=(BUCKETS + len(middle), 1 + FACTORS)) * 0.01).astype(np.float32)
        self.values[:, 0] = 0

    def rows(self, f: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Owner, number and value of every feature; words and statistics alike."""
        scaled = np.clip((f.statistics - self.middle) / self.spread, -5, 5)
        texts, width = np.arange(len(f.counts)), len(self.middle)
        return (
            np.concatenate((np.repeat(texts, f.counts), np.repeat(texts, width))),
            np.concatenate((f.buckets, np.tile(BUCKETS + np.arange(width), len(texts)))),
            np.concatenate((f.shares, scaled.ravel())).astype(np.float32),
        )

    def sums(self, owner: np.ndarray, number: np.ndarray, value: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Score before the logistic function, and each text's sum of weighted factors."""
        parts = self.values[number] * value[:, None]
        total = np.column_stack([np.bincount(owner, part, texts) for part in parts.T])
        squares = np.bincount(owner, (parts[:, 1:] ** 2).sum(axis=1), texts)
        return self.bias + total[:, 0] + ((total[:, 1:] ** 2).sum(axis=1) - squares) / 2, total[:, 1:]

    def score(self, texts: list[str | None], metadata: np.ndarray | None = None) -> np.ndarray:
        """Probability of label 1 for each text."""
        metadata = np.zeros((len(texts), 0)) if metadata is None else metadata
        out, start = [np.zeros(0)], 0
        for part in slices(texts):
            z = self.sums(*self.rows(features_of(part, metadata[start : start + len(part)])), len(part))[0]
            out.append(1 / (1 + np.exp(-np.clip(z, -30, 30))))
            start += len(part)
        return np.concatenate(out)


def trained(f: Features, labels: np.ndarray, metadata: Sequence[str] = (), epochs: int = 12, step: float = 0.08, decay: float = 1e-4) -> Machine:
    """A machine fitted by gradient steps that shrink for features as they are used (AdaGrad)."""
    width = STATISTICS + len(metadata)
    if not len(labels):
        return Machine(np.zeros(width), np.ones(width), 0.0, metadata)
    share = (labels.sum() + 1) / (len(labels) + 2)
    machine = Machine(f.statistics.mean(axis=0), f.statistics.std(axis=0) + 1e-3, float(np.log(share / (1 - share))), metadata)
    owner, number, value = machine.rows(f)
    order = np.argsort(owner, kind="stable")
    owner, number, value = owner[order], number[order], value[order]
    edges = np.searchsorted(owner, np.arange(len(labels) + 1))
    past, draw = np.full(machine.values.shape, 1e-6, np.float32), np.random.default_rng(2)
    for _ in range(epochs):
        for batch in np.array_split(draw.permutation(len(labels)), max(1, len(labels) // 64)):
            at = np.concatenate([np.arange(edges[i], edges[i + 1]) for i in batch])
            own = np.repeat(np.arange(len(batch)), edges[batch + 1] - edges[batch])
            n, x = number[at], value[at]
            z, factors = machine.sums(own, n, x, len(batch))
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[batch])[own] * x
            slope = np.column_stack((error, error[:, None] * (factors[own] - machine.values[n, 1:] * x[:, None])))
            used, place = np.unique(n, return_inverse=True)
            slope = np.column_stack([np.bincount(place, part, len(used)) for part in slope.T]) / len(batch) + decay * machine.values[used]
            past[used] += slope**2
            machine.values[used] -= step * slope / np.sqrt(past[used])
    return machine


def _inputs(text: str, metadata: Sequence[str]) -> Column:
    """A text and its metadata as one column; null and NaN count as 0."""
    numbers = [F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)) for c in metadata]
    return F.struct(F.col(text).alias("text"), F.array(*numbers).cast("array<double>").alias("metadata"))


def _read(batch: pa.StructArray) -> tuple[list[str | None], np.ndarray]:
    numbers = batch.field("metadata").flatten().to_numpy(zero_copy_only=False).astype(float)
    return batch.field("text").to_pylist(), numbers.reshape(len(batch), -1)


def fit(
    docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
    metadata: Sequence[str] = (),
) -> Machine:
    """Train on up to ``rows`` labelled documents, picked by a hash of their id.

    Labels are 0 or 1; null ones are left out. Without any label every text scores
    0.5. ``metadata`` names columns of numbers to use next to the text. Only the
    features leave the executors, at most ``BUCKETS`` words of each text.
    """
    known = labels.where(F.col(label).isNotNull()).select(F.col(doc_id).alias("known_id"), F.col(label).cast("double").alias("label"))
    chosen = known.orderBy(F.xxhash64("known_id"), "known_id", "label").limit(rows)

    @F.arrow_udf("struct<buckets: array<int>, shares: array<float>, statistics: array<float>>")
    def featured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, numbers = _read(batch)
            found, start = [], 0
            for part in slices(texts):
                f = features_of(part, numbers[start : start + len(part)])
                edges = np.cumsum(f.counts)[:-1]
                found += zip(np.split(f.buckets, edges), np.split(f.shares, edges), f.statistics, strict=True)
                start += len(part)
            names = ["buckets", "shares", "statistics"]
            kinds = [pa.list_(pa.int32()), pa.list_(pa.float32()), pa.list_(pa.float32())]
            columns = zip(*found, strict=True) if found else ([], [], [])
            yield pa.StructArray.from_arrays([pa.array(list(c), kind) for c, kind in zip(columns, kinds, strict=True)], names)

    # At most ``rows`` ids, so they are small enough to broadcast.
    sample = docs.select(F.col(doc_id).alias("id"), _inputs(text, metadata).alias("inputs")).join(F.broadcast(chosen), F.col("id") == F.col("known_id"))
    sample = sample.select("id", "label", F.xxhash64("inputs").alias("digest"), featured("inputs").alias("features"))
    sample = sample.orderBy(F.xxhash64("id"), "id", "digest", "label").limit(rows).select("features.*", "label").toArrow().combine_chunks()
    counts = pa.compute.list_value_length(sample["buckets"]).to_numpy().astype(np.int64)
    flat = lambda name: pa.compute.list_flatten(sample[name]).to_numpy()
    statistics = flat("statistics").reshape(len(counts), STATISTICS + len(metadata))
    return trained(Features(counts, flat("buckets").astype(np.int64), flat("shares"), statistics), sample["label"].to_numpy(), metadata)


def with_score(docs: DataFrame, machine: Machine, text: str = "text", score: str = "score") -> DataFrame:
    """Add column ``score`` (0 to 1, replaces one of that name); null texts count as empty."""

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(machine.score(*_read(batch)))

    return docs.withColumn(score, scored(_inputs(text, machine.metadata)))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of all ids, by their checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1
