"""Count the SentencePiece BPE tokens of texts with a compiled finite-state transducer.

The tokenizer becomes a deterministic transducer over characters: each
transition carries by how many tokens the text read so far grows. A state
holds what later characters can depend on: the places where an unfinished
piece may start, and for each the last token before it and the count so far,
relative to the current count. Transitions are compiled when a text first
needs them, by encoding one short text that leads to the state.

A batch of texts is cut into chunks that all advance together, one character
a step. Chunks begin between words, where every state leads on alike. Where a
stretch without such a place is too long, it is cut anyway: each of its
chunks gets a map from the states it may start in to the state and count it
ends with, and a parallel prefix scan composes the maps. All chunks start at
once, in the state that the characters just before them suggest; a state that
turns out to be missing is added for all chunks that follow the same characters.

Counts equal the length of the library's ``encode`` without begin and end ids.
Null and empty texts count 0.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtrace.llm.piece_codec import SPACE, Vocabulary, encode_batch, vocabulary

# A multiple of all lengths that pieces of one repeated character have: a long run of it then
# brings a chunk back to the state it started in.
CHUNK_CHARS = 128
# Characters before a chunk that suggest its state.
CONTEXT_CHARS = 32
# Characters whose chunks advance together; a longer text is a slice of its own.
SLICE_CHARS = 8_000_000
# Compiled transitions a worker keeps before it starts afresh; bounds its memory.
MOST_TRANSITIONS = 1_500_000
START = 0
# How a transition is packed into 63 bits.
STATE_BITS, CLASS_BITS, GROWTH_BITS = 21, 13, 8
VALUE_BITS = STATE_BITS + GROWTH_BITS
STATE_MASK, CLASS_MASK, GROWTH_MASK = (1 << STATE_BITS) - 1, (1 << CLASS_BITS) - 1, (1 << GROWTH_BITS) - 1
GROWTH_ZERO = 1 << GROWTH_BITS - 1
MOST_STATES = 1 << STATE_BITS


class TooManyStates(Exception):
    """The texts need more states than a transition has room for."""


class Transducer:
    """The tokenizer's states, and its transitions in an open-addressing hash table."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        # Characters outside the vocabulary differ only in their number of bytes.
        points = np.arange(0x110000)
        self.class_of = (1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)).astype(np.int16)
        inside = sorted({c for piece in vocab.id_of for c in piece})
        self.class_of[[ord(c) for c in inside]] = np.arange(5, 5 + len(inside))
        self.class_of[ord(" ")] = self.class_of[ord(SPACE)]
        outside = [chr(next(i for i in points.tolist() if self.class_of[i] == k and not 0xD800 <= i < 0xE000)) for k in (1, 2, 3, 4)]
        self.sample = ["", *outside, *inside]
        self.beginnings = {piece[:n] for piece in vocab.id_of for n in range(1, len(piece))}
        self.joined = {piece[n : n + 2] for piece in vocab.id_of for n in range(len(piece) - 1)}
        self.joins_on = {pair[0] for pair in self.joined}
        start = (("", None, 0),)
        # Of each state a text that leads to it, the number of its tokens, and its live
        # places: the text since, the last token before and the tokens before less those now.
        self.states: list[tuple[str, int, tuple]] = [("", 0, start)]
        self.number: dict[tuple, int] = {start: START}
        self.filled = 0
        # An entry packs a transition's state and character with its next state and growth.
        self.table = np.full(1 << 16, -1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * 0x5851F42D4C957F2D >> 29) & (len(self.table) - 1)

    def _insert(self, entries: np.ndarray) -> None:
        if 3 * (self.filled + len(entries)) > len(self.table):
            entries = np.append(self.table[self.table >= 0], entries)
            self.filled, self.table = 0, np.full(4 * len(self.table), -1)
        self.filled += len(entries)
        slots = self._slots(entries >> VALUE_BITS)
        while len(entries):
            free = self.table[slots] < 0
            self.table[slots[free]] = entries[free]
            lost = self.table[slots] != entries
            entries, slots = entries[lost], (slots[lost] + 1) & (len(self.table) - 1)

    def _follow(self, keys: np.ndarray) -> np.ndarray:
        """Entries of the transitions; compiles those that are new."""
        slots = self._slots(keys)
        entries = self.table[slots]
        astray = np.flatnonzero(entries >> VALUE_BITS != keys)
        new = []
        while len(astray):
            empty = entries[astray] < 0
            new.append(astray[empty])
            astray = astray[~empty]
            slots[astray] = next_slots = (slots[astray] + 1) & (len(self.table) - 1)
            entries[astray] = found = self.table[next_slots]
            astray = astray[found >> VALUE_BITS != keys[astray]]
        if any(map(len, new)):
            at = np.concatenate(new)
            self._compile(np.unique(keys[at]))
            entries[at] = self._follow(keys[at])
        return entries

    def _compile(self, keys: np.ndarray) -> None:
        chars = [self.sample[c] for c in (keys & CLASS_MASK).tolist()]
        origins = [self.states[s] for s in (keys >> CLASS_BITS).tolist()]
        texts = [text + c for (text, _, _), c in zip(origins, chars, strict=True)]
        ids, counts = self.vocab.encode_words(texts)
        last, values = ids[np.cumsum(counts) - 1].tolist(), []
        for (before, was, places), char, text, token, count in zip(origins, chars, texts, last, counts.tolist(), strict=True):
            grown = count - was
            # Across a pair of characters that no piece holds, nothing merges.
            across = before[-1:] + char in self.joined
            live = [
                (since + char, token_before if across else None, n - grown)
                for since, token_before, n in places
                if (across or not since) and since + char in self.beginnings
            ]
            key = (*live, ("", token if char in self.joins_on else None, 0))
            if key not in self.number:
                if len(self.states) == MOST_STATES:
                    raise TooManyStates
                self.number[key] = len(self.states)
                self.states.append((text if across else char, count if across else grown, key))
            values.append(self.number[key] << GROWTH_BITS | grown + GROWTH_ZERO)
        self._insert(keys << VALUE_BITS | np.array(values))

    def run(self, classes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Advance all chunks together; the state each ends in and the tokens it adds."""
        order = np.argsort(-lengths, kind="stable")
        at, states, counts = starts[order], states[order], np.zeros(len(order), np.int64)
        running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        for n in running.tolist():
            entries = self._follow(states[:n] << CLASS_BITS | classes[at[:n]])
            states[:n] = entries >> GROWTH_BITS & STATE_MASK
            counts[:n] += (entries & GROWTH_MASK) - GROWTH_ZERO
            at[:n] += 1
        back = np.argsort(order)
        return states[back], counts[back]


def cut_chunks(spaces: np.ndarray, text_starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where chunks start, and which of them continue a word and so need their state.

    ``spaces`` marks the space characters of all texts in one array.
    """
    free = spaces.copy()
    free[1:] &= ~spaces[:-1]
    free[text_starts] = True
    free = np.flatnonzero(free)
    nominal = np.arange(0, len(spaces), CHUNK_CHARS)
    cuts = np.union1d(text_starts, free[np.searchsorted(free, nominal, side="right") - 1])
    lengths = np.diff(np.append(cuts, size))
    pieces = np.maximum(1, lengths // (2 * CHUNK_CHARS))
    within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return np.repeat(cuts, pieces) + within * 2 * CHUNK_CHARS, within > 0


def scan_maps(transducer: Transducer, classes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, continues: np.ndarray) -> np.ndarray:
    """Tokens that each stretch of chunks adds, at its first chunk; 0 at the chunks that continue one.

    Nodes are chunks with a state they may start in. The first round runs every
    chunk, each later one the states that are missing, so the number of rounds
    doesn't depend on the length of a stretch. Then pointer jumping adds up every
    chain in a logarithmic number of steps.
    """
    firsts, later = np.flatnonzero(~continues), np.flatnonzero(continues)
    before = starts[later] - CONTEXT_CHARS
    suggested, _ = transducer.run(classes, before, np.full(len(later), CONTEXT_CHARS), np.zeros(len(later), np.int64))
    context = np.zeros(len(starts), np.int64)
    if len(later):
        same = np.lib.stride_tricks.sliding_window_view(classes, CONTEXT_CHARS)[before]
        context[later] = 1 + np.unique(same, axis=0, return_inverse=True)[1].ravel()
    alike = np.argsort(context, kind="stable")
    edges = np.searchsorted(context[alike], np.arange(context.max(initial=0) + 2))
    chunk, state = np.concatenate((firsts, later)), np.concatenate((np.zeros(len(firsts), np.int64), suggested))
    follows = np.append(continues[1:], False)
    known, seen, ends, counts = [], np.zeros(0, np.int64), [], []
    while len(chunk):
        out, count = transducer.run(classes, starts[chunk], lengths[chunk], state)
        known.append(chunk << 32 | state)
        seen = np.union1d(seen, known[-1])
        ends.append(np.where(follows[chunk], (chunk + 1) << 32 | out, -1))
        counts.append(count)
        missing = np.setdiff1d(ends[-1][ends[-1] >= 0], seen)
        kinds = np.unique(context[missing >> 32] << 32 | missing & 0xFFFFFFFF)
        spread = [alike[edges[k >> 32] : edges[(k >> 32) + 1]] << 32 | k & 0xFFFFFFFF for k in kinds.tolist()]
        fresh = np.setdiff1d(np.concatenate([missing, *spread]), seen)
        chunk, state = fresh >> 32, fresh & 0xFFFFFFFF
    nodes, target, total = np.concatenate(known), np.concatenate(ends), np.concatenate(counts)
    order = np.argsort(nodes)
    # The last node is a sink that adds nothing and leads to itself.
    jump = np.append(np.where(target < 0, len(nodes), order[np.minimum(np.searchsorted(nodes[order], target), len(nodes) - 1)]), len(nodes))
    total = np.append(total, 0)
    while (jump < len(nodes)).any():
        total, jump = total + total[jump], jump[jump]
    out = np.zeros(len(starts), np.int64)
    out[firsts] = total[: len(firsts)]
    return out


@functools.lru_cache(maxsize=1)
def _transducer(model_file: str, _generation: int) -> Transducer:
    return Transducer(vocabulary(model_file))


_generation = 0


def _count(transducer: Transducer, texts: list[str]) -> np.ndarray:
    """The number of tokens of each text; none of them is empty."""
    if not texts:
        return np.zeros(0, np.int64)
    joined = np.frombuffer("".join(" " + text for text in texts).encode("utf-32-le"), np.uint32)
    classes = transducer.class_of[joined]
    sizes = np.fromiter((len(text) + 1 for text in texts), np.int64, len(texts))
    text_starts = np.cumsum(sizes) - sizes
    starts, continues = cut_chunks(classes == transducer.class_of[ord(" ")], text_starts, len(joined))
    lengths = np.diff(np.append(starts, len(joined)))
    counts = scan_maps(transducer, classes, starts, lengths, continues)
    return np.add.reduceat(counts, np.searchsorted(starts, text_starts))


def count_batch(texts: list[str], model_file: str) -> np.ndarray:
    """The number of tokens of each text."""
    global _generation
    out, start = np.zeros(len(texts), np.int64), 0
    while start < len(texts):
        end, chars = start + 1, len(texts[start])
        while end < len(texts) and chars + len(texts[end]) <= SLICE_CHARS:
            chars += len(texts[end])
            end += 1
        if _transducer(model_file, _generation).filled > MOST_TRANSITIONS:
            _generation += 1
        full = [i for i in range(start, end) if texts[i]]
        try:
            out[full] = _count(_transducer(model_file, _generation), [texts[i] for i in full])
        except TooManyStates:
            # Start afresh; texts that alone need too many states are encoded instead.
            _generation += 1
            try:
                out[full] = _count(_transducer(model_file, _generation), [texts[i] for i in full])
            except TooManyStates:
                _generation += 1
                out[full] = encode_batch([texts[i] for i in full], model_file)[1]
        start = end
    return out


def with_token_count(docs: DataFrame, model_file: str, text: str = "text", count: str = "n_tokens") -> DataFrame:
    """Add column ``count`` (long; replaces one of that name) with the number of tokens of each text."""

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(count_batch([t or "" for t in batch.to_pylist()], model_file), pa.int64())

    return docs.withColumn(count, counted(F.col(text)))
