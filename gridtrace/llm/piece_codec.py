"""Encode texts to SentencePiece BPE ids and decode ids to text, in vectorised merge rounds.

The sentencepiece library only reads the vocabulary here. A batch of texts is
cut into words (a run of spaces and what follows it; no piece of the
vocabulary reaches across such a cut), every distinct word is encoded once,
and all new words of the batch are merged together: one flat array holds the
symbols of all words, each round finds the best-ranked pair of every word with
a segmented minimum, merges it from the left in all words at once and compacts
the array, until no word has a pair left.

Results equal the library's ``encode`` (no begin or end id, no sampling) and
``decode``. Null and empty texts give no ids; no ids give an empty text.
"""

from __future__ import annotations

import codecs
import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
NO_PAIR = np.int32(2**31 - 1)
# Distinct words a worker remembers before it starts afresh; bounds its memory.
REMEMBERED_WORDS = 300_000
# Characters merged together; bounds the size of the flat arrays.
SLICE_CHARS = 2_000_000


class Vocabulary:
    """Pieces of a BPE model as lookup arrays.

    A symbol is a piece id, or ``size + code point`` for a character that is
    no piece; those that never merge become byte pieces in the end.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.size = model.vocab_size()
        ids = range(self.size)
        self.pieces = [model.id_to_piece(i) for i in ids]
        self.is_byte = np.array([model.is_byte(i) for i in ids])
        self.unknown_id = model.unk_id()
        self.is_control = np.array([model.is_control(i) or model.is_unknown(i) for i in ids])
        self.byte_ids = np.flatnonzero(self.is_byte).astype(np.int32)
        scores = np.array([model.get_score(i) for i in ids])
        normal = ~(self.is_byte | self.is_control)
        # Equal scores share a rank: the leftmost pair then goes first.
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        self.id_of = {self.pieces[i]: i for i in np.flatnonzero(normal).tolist()}
        self.symbol_of = np.arange(0x110000, dtype=np.int32) + self.size
        for piece, i in self.id_of.items():
            if len(piece) == 1:
                self.symbol_of[ord(piece)] = i
        self._pair_table()

    def symbol(self, text: str) -> int | None:
        found = self.id_of.get(text)
        return self.size + ord(text) if found is None and len(text) == 1 else found

    def _pair_table(self) -> None:
        """Every pair of symbols that merges, sorted by key, and which pieces merge one at a time.

        All pairs of the best rank in a word can be merged at once unless the
        new piece could itself merge on before the others do, that is, unless
        a longer piece that starts or ends with it ranks as well or better.
        """
        pairs, alone = {}, set()
        for piece, i in self.id_of.items():
            for cut in range(1, len(piece)):
                left, right = self.symbol(piece[:cut]), self.symbol(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = i
                alone.update(p for p in (left, right) if p is not None and p < self.size and self.rank[i] <= self.rank[p])
        self.pair_keys = np.array(sorted(pairs), dtype=np.int64)
        self.pair_ids = np.array([pairs[k] for k in self.pair_keys.tolist()], dtype=np.int32)
        self.alone = np.zeros(self.size, dtype=bool)
        self.alone[list(alone)] = True

    def merges(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and id of the piece each pair makes; ``NO_PAIR`` where it makes none."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        made = self.pair_ids[at]
        return np.where(self.pair_keys[at] == keys, self.rank[made], NO_PAIR), made

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and the number of ids of each word."""
        joined = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols, owner = self.symbol_of[joined], np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        symbols, owner = self._merge_rounds(symbols, owner)
        symbols, owner = self._spell_bytes(symbols, owner)
        return symbols, np.bincount(owner, minlength=len(words))

    def _merge_rounds(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        done = []
        rank, made = np.full(len(symbols), NO_PAIR), np.zeros(len(symbols), np.int32)
        inner = np.flatnonzero(owner[:-1] == owner[1:])
        rank[inner], made[inner] = self.merges(symbols[inner], symbols[inner + 1])
        while len(symbols):
            first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            best = np.minimum.reduceat(rank, first)
            lengths = np.diff(np.append(first, len(symbols)))
            if (over := best == NO_PAIR).any():
                out = np.repeat(over, lengths)
                done.append((symbols[out], owner[out]))
                symbols, owner, rank, made = (x[~out] for x in (symbols, owner, rank, made))
                best, lengths = best[~over], lengths[~over]
                if not len(symbols):
                    break
            hits = np.flatnonzero(rank == np.repeat(best, lengths))
            # In a run of overlapping pairs every second one merges, from the left.
            new_run = np.concatenate(([True], hits[1:] != hits[:-1] + 1))
            place = np.arange(len(hits))
            hits = hits[(place - np.maximum.accumulate(np.where(new_run, place, 0))) % 2 == 0]
            later = np.concatenate(([False], owner[hits[1:]] == owner[hits[:-1]]))
            hits = hits[~(later & self.alone[made[hits]])]
            symbols[hits] = made[hits]
            keep = np.ones(len(symbols), dtype=bool)
            keep[hits + 1] = False
            hits = hits - np.arange(len(hits))
            symbols, owner, rank, made = (x[keep] for x in (symbols, owner, rank, made))
            # Only pairs that touch a merged symbol have changed.
            rank[hits] = NO_PAIR
            at = np.concatenate((hits, hits - 1))
            at = at[(at >= 0) & (at < len(symbols) - 1)]
            at = at[owner[at] == owner[at + 1]]
            rank[at], made[at] = self.merges(symbols[at], symbols[at + 1])
        if not done:
            return symbols, owner
        symbols, owner = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(owner, kind="stable")
        return symbols[order], owner[order]

    def _spell_bytes(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters outside the vocabulary by the pieces of their UTF-8 bytes."""
        point = symbols - self.size
        if not (point >= 0).any():
            return symbols, owner
        width = np.where(point < 0, 1, 1 + (point >= 0x80) + (point >= 0x800) + (point >= 0x10000))
        at = np.flatnonzero(point >= 0)
        spelled = np.frombuffer(point[at].astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
        out = np.repeat(symbols, width)
        out[np.repeat(point >= 0, width)] = self.byte_ids[spelled]
        return out, np.repeat(owner, width)

    @functools.cached_property
    def surfaces(self) -> list[bytes]:
        """What each id adds to a decoded text: UTF-8, or a single byte for a byte piece."""
        out = [piece.replace(SPACE, " ").encode() for piece in self.pieces]
        for i in np.flatnonzero(self.is_control).tolist():
            out[i] = b""
        for i in np.flatnonzero(self.is_byte).tolist():
            out[i] = bytes([int(self.pieces[i][3:5], 16)])
        out[self.unknown_id] = " \u2047 ".encode()
        return out

    @functools.cached_property
    def word_pattern(self) -> re.Pattern:
        """Cuts a text that has runs of spaces into words.

        Where a run always begins with the longest piece of spaces, that much
        is cut off as long as enough spaces follow, so that no word is long
        just because of its spaces.
        """
        longest = max(len(p) for p in self.id_of if not p.strip(SPACE))
        first = [self.encode_words([SPACE * n])[0][0] for n in range(longest, 2 * longest + 1)]
        if len(set(first)) == 1 and longest > 1:
            return re.compile(f" {{{longest}}}(?= {{{longest + 1}}})| +[^ ]*")
        return re.compile(" +[^ ]*")

    def words(self, text: str) -> list[str]:
        """The words of a text, each without the first of the spaces it begins with."""
        text = text.replace(SPACE, " ")
        if "  " in text or text.startswith(" "):
            return [word[1:] for word in self.word_pattern.findall(" " + text)]
        return text.split(" ") if text else []


class WordMemory(dict):
    """Numbers distinct words in the order they come and keeps the ids of each."""

    def __init__(self, vocab: Vocabulary):
        super().__init__()
        self.vocab, self.new = vocab, []
        self.ids, self.starts, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each text."""
        parts = [self.vocab.words(text) for text in texts]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        number = np.fromiter((self[word] for part in parts for word in part), np.int64, int(sizes.sum()))
        if self.new:
            ids, counts = self.vocab.encode_words([SPACE + word.replace(" ", SPACE) for word in self.new])
            self.starts = np.append(self.starts, len(self.ids) + np.cumsum(counts) - counts)
            self.ids, self.counts, self.new = np.append(self.ids, ids), np.append(self.counts, counts), []
        counts = self.counts[number]
        ends = np.cumsum(counts)
        at = np.repeat(self.starts[number] - ends + counts, counts) + np.arange(int(counts.sum()))
        edges = np.append(0, ends)[np.append(0, np.cumsum(sizes))]
        return self.ids[at], np.diff(edges)


@functools.lru_cache(maxsize=2)
def vocabulary(model_file: str) -> Vocabulary:
    """The vocabulary of a model file, read once per process."""
    return Vocabulary(model_file)


_memories: dict[str, WordMemory] = {}


def encode_batch(texts: list[str], model_file: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in one array, and the number of ids of each text."""
    ids, counts, start = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], 0
    while start < len(texts):
        end, chars = start + 1, len(texts[start])
        while end < len(texts) and chars + len(texts[end]) <= SLICE_CHARS:
            chars += len(texts[end])
            end += 1
        memory = _memories.get(model_file)
        if memory is None or len(memory) > REMEMBERED_WORDS:
            memory = _memories[model_file] = WordMemory(vocabulary(model_file))
        for got, into in zip(memory.encode(texts[start:end]), (ids, counts), strict=True):
            into.append(got)
        start = end
    return np.concatenate(ids), np.concatenate(counts)


def _one_mark_a_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "\ufffd", error.start + 1


codecs.register_error("one_mark_a_byte", _one_mark_a_byte)


def decode_ids(ids: list[int], vocab: Vocabulary) -> str:
    """The text of a list of ids; bytes that are no UTF-8 give one U+FFFD each."""
    text = b"".join(map(vocab.surfaces.__getitem__, ids)).decode(errors="one_mark_a_byte")
    if text.startswith(" "):
        first = next(i for i in ids if vocab.surfaces[i])
        # The space that encoding puts before every text goes again.
        if vocab.pieces[first].startswith(SPACE):
            return text[1:]
    return text


def _id_lists(batch: pa.Array, model_file: str) -> pa.ListArray:
    values, counts = encode_batch([t or "" for t in batch.to_pylist()], model_file)
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(values, pa.int32()))


def _texts(ids: pa.ListArray, model_file: str) -> pa.Array:
    vocab, edges, values = vocabulary(model_file), ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False)
    return pa.array((decode_ids(values[a:b].tolist(), vocab) for a, b in zip(edges[:-1], edges[1:], strict=True)), pa.string())


def with_ids(docs: DataFrame, model_file: str, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """Add column ``ids`` (array of int) with the ids of each text; it replaces one of that name.

    ``decoded`` names a column for the text that the ids decode to. It is made
    in the same pass, so the ids don't travel to a second Python worker.
    """
    if decoded is None:

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield _id_lists(batch, model_file)

        return docs.withColumn(ids, encode(F.col(text)))

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            coded = _id_lists(batch, model_file)
            yield pa.StructArray.from_arrays([coded, _texts(coded, model_file)], ["ids", "decoded"])

    both = docs.withColumn(ids, round_trip(F.col(text)))
    return both.withColumns({decoded: F.col(ids)["decoded"], ids: F.col(ids)["ids"]})


def with_decoded(docs: DataFrame, model_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add column ``text`` (replaces one of that name) with the text that the ids stand for; null ids give an empty one."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield _texts(batch, model_file)

    return docs.withColumn(text, decode(F.coalesce(F.col(ids), F.array().cast("array<int>"))))
