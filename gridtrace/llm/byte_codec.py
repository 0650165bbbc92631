"""Encode texts to byte-level BPE ids and decode ids to bytes.

A text is first cut into pre-tokens by a regular expression, and each pre-token
is merged on its own: of all neighbouring parts that form a token, the pair with
the lowest rank merges first, the leftmost of equals.

Long texts are cut into chunks that overlap, and Spark cuts all chunks into
pre-tokens in parallel. Where a pre-token begins in the overlap of two chunks in
both readings, they agree from there on, because the expression only looks
ahead: there the chunks are stitched. Two chunks that never agree, as in a word
longer than the overlap, become one chunk and are read again. Then each chunk
encodes the pre-tokens between its two seams.

Results equal those of the tiktoken library's ``encode_ordinary``. Null and empty
texts give no ids; no ids give no bytes.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtrace.llm.tables import written

#: The split pattern of the vocabularies.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?%s+| ?%s+| ?%s+|\s+(?!\S)|\s+"
LETTER, NUMBER, OTHER = r"\p{L}", r"\p{N}", r"[^\s\p{L}\p{N}]"
PATTERN = SPLIT % (LETTER, NUMBER, OTHER)
#: Characters that a match of the pattern may look at beyond its end.
LOOKAHEAD = 2
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
# Pre-tokens a worker remembers before it starts afresh, and the longest of them; both bound its memory.
REMEMBERED_TOKENS, REMEMBERED_CHARS = 500_000, 64


class ByteVocabulary(dict):
    """A file of ranks, and the ids of the pre-tokens seen so far as packed 32-bit numbers."""

    def __init__(self, ranks_file: str):
        super().__init__()
        with open(ranks_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = dict(zip(self.ranks.values(), self.ranks, strict=True))

    def __missing__(self, token: str) -> bytes:
        packed = np.array(self.merged(token.encode()), np.int32).tobytes()
        if len(token) <= REMEMBERED_CHARS:
            self[token] = packed
        return packed

    def merged(self, piece: bytes) -> list[int]:
        """Ids of one pre-token."""
        ranks, size = self.ranks, len(piece)
        if piece in ranks:
            return [ranks[piece]]
        # Parts are known by where they start: the start of the next part and of the one before.
        after, before = list(range(1, size + 2)), list(range(-1, size))
        pairs = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(size - 1) if piece[i : i + 2] in ranks]
        heapify(pairs)
        while pairs:
            _, start, end = heappop(pairs)
            middle = after[start]
            if middle >= end or after[middle] != end:
                continue  # one of the two parts has merged with another
            after[start], before[end], after[middle] = end, start, size + 1
            if end < size and (rank := ranks.get(piece[start : after[end]])) is not None:
                heappush(pairs, (rank, start, after[end]))
            if start and (rank := ranks.get(piece[before[start] : end])) is not None:
                heappush(pairs, (rank, before[start], end))
        ids, start = [], 0
        while start < size:
            ids.append(ranks[piece[start : after[start]]])
            start = after[start]
        return ids

    def encode(self, text: str) -> np.ndarray:
        if len(self) > REMEMBERED_TOKENS:
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, pretokens(text))), np.int32)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@functools.lru_cache(maxsize=1)
def _splitters() -> tuple[regex.Pattern, frozenset[str], regex.Pattern]:
    """The pattern, the characters that only the newer Unicode version of ``regex`` counts as letters or numbers, and the pattern without them."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    # An encoding keeps what its pattern matches, here all letters and numbers that the library knows.
    single = {bytes([i]): i for i in range(256)}
    library = tiktoken.Encoding("letters and numbers", pat_str=r"[\p{L}\p{N}]", mergeable_ranks=single, special_tokens={})
    newer = frozenset(regex.findall(r"[\p{L}\p{N}]", every)) - set(bytes(library.encode_ordinary(every)).decode())
    common = exact = regex.compile(PATTERN)
    if newer:
        among = f"[{''.join(sorted(newer))}]"
        known = [f"(?:(?!{among}){kind})" for kind in (LETTER, NUMBER)]
        exact = regex.compile(SPLIT % (*known, f"(?:{OTHER}|{among})"))
    return common, newer, exact


def pretokens(text: str) -> list[str]:
    """The text cut by the pattern, with the letters and numbers that the library knows."""
    common, newer, exact = _splitters()
    return (common if text.isascii() or newer.isdisjoint(text) else exact).findall(text)


@functools.lru_cache(maxsize=2)
def vocabulary(ranks_file: str) -> ByteVocabulary:
    """The vocabulary of a file of ranks, read once per process."""
    return ByteVocabulary(ranks_file)


def _id_lists(texts: Iterator[str], vocab: ByteVocabulary) -> pa.ListArray:
    found = [vocab.encode(text) for text in texts]
    edges = np.cumsum([0, *map(len, found)])
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *found])))


def _decoded(ids: pa.ListArray, vocab: ByteVocabulary) -> pa.Array:
    edges, values = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False)
    return pa.array((vocab.decode(values[a:b].tolist()) for a, b in zip(edges[:-1], edges[1:], strict=True)), pa.binary())


def _coded(text: F.Column, ranks_file: str) -> F.Column:
    """Ids of a text and the bytes they decode to, made in one pass."""

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = vocabulary(ranks_file)
        for batch in batches:
            ids = _id_lists((t or "" for t in batch.to_pylist()), vocab)
            yield pa.StructArray.from_arrays([ids, _decoded(ids, vocab)], ["ids", "decoded"])

    return round_trip(text)


def cut(texts: DataFrame, chunk_chars: int, overlap_chars: int) -> DataFrame:
    """Chunks of the texts in columns ``row, text``: ``row, begin, own, text``; ``text`` reaches beyond the ``own`` characters."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for begin in range(0, len(text), chunk_chars):
                    own = min(chunk_chars, len(text) - begin)
                    yield pa.RecordBatch.from_pydict(
                        {"row": [row], "begin": [begin], "own": [own], "text": [text[begin : begin + own + overlap_chars]]}
                    )

    return texts.select("row", "text").mapInArrow(chunks, "row long, begin long, own long, text string")


def boundaries(text: str, own: int, overlap_chars: int) -> tuple[list[int], list[int]]:
    """Where pre-tokens begin in the first ``overlap_chars`` of a chunk, and where they surely do beyond its own characters."""
    starts = np.cumsum([0, *map(len, pretokens(text))])
    sure = starts[(starts >= own) & (starts <= len(text) - LOOKAHEAD)]
    return starts[starts <= overlap_chars].tolist(), (sure - own).tolist()


def stitched(chunks: DataFrame, overlap_chars: int) -> DataFrame:
    """The chunks with ``start`` and ``end``, the part of ``text`` between their seams; chunks that don't agree are joined."""

    @F.arrow_udf("struct<head: array<long>, tail: array<long>>")
    def edges(text: pa.Array, own: pa.Array) -> pa.Array:
        rows = [boundaries(*row, overlap_chars) for row in zip(text.to_pylist(), own.to_pylist(), strict=True)]
        return pa.array([{"head": head, "tail": tail} for head, tail in rows], pa.struct([("head", pa.list_(pa.int64())), ("tail", pa.list_(pa.int64()))]))

    order = Window.partitionBy("row").orderBy("begin")
    while True:
        # The chunks of one text are spread over many tasks.
        spread = chunks.repartition("row", "begin")
        chunks = written(spread.withColumn("edges", edges("text", "own")).select("*", "edges.*").drop("edges"), "chunks")
        agreed = F.array_min(F.array_intersect("head", F.lag("tail").over(order)))
        seams = chunks.select("row", "begin", F.when(F.col("begin") == 0, F.lit(0)).otherwise(agreed).alias("start"))
        seams = written(seams.withColumns({"next": F.lead("start").over(order), "group": F.count("start").over(order)}), "seams")
        chunks = chunks.drop("head", "tail").join(seams, ["row", "begin"])
        if seams.where("start IS NULL").isEmpty():
            return chunks.withColumn("end", F.coalesce(F.col("own") + F.col("next"), F.length("text"))).drop("next", "group")
        parts = F.sort_array(F.collect_list(F.struct("begin", "own", "text")))
        joined = chunks.groupBy("row", "group").agg(parts.alias("parts"), F.sum("own").alias("own"))
        last = F.element_at("parts", -1)
        text = F.concat(
            F.array_join(F.transform("parts", lambda p: F.substring(p["text"], F.lit(1), p["own"].cast("int"))), ""),
            F.substring(last["text"], last["own"].cast("int") + 1, F.length(last["text"])),
        )
        chunks = joined.select("row", F.col("parts")[0]["begin"].alias("begin"), "own", text.alias("text"))


def long_text_ids(texts: DataFrame, ranks_file: str, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """``row`` and ``ids`` of the texts in columns ``row, text``, each encoded by many tasks; empty texts have no row."""

    @F.arrow_udf("array<int>")
    def encode(text: pa.Array, start: pa.Array, end: pa.Array) -> pa.Array:
        rows = zip(text.to_pylist(), start.to_pylist(), end.to_pylist(), strict=True)
        return _id_lists((t[a:b] for t, a, b in rows), vocabulary(ranks_file))

    coded = stitched(cut(texts, chunk_chars, overlap_chars), overlap_chars).select("row", "begin", encode("text", "start", "end").alias("ids"))
    parts = F.sort_array(F.collect_list(F.struct("begin", "ids")))
    return coded.groupBy("row").agg(parts.alias("parts")).select("row", F.flatten("parts.ids").alias("ids"))


def with_ids(
    docs: DataFrame, ranks_file: str, text: str = "text", ids: str = "ids", decoded: str = "decoded", chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Add columns ``ids`` (array of int) and ``decoded`` (the bytes that the ids stand for); they replace any of these names."""
    is_long = F.coalesce(F.length(text) > chunk_chars, F.lit(False))
    short = docs.where(~is_long).select(F.struct("*").alias("doc"), _coded(F.col(text), ranks_file).alias("coded"))
    rows = docs.where(is_long).select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))
    rows = written(rows, "long-texts")
    found = long_text_ids(rows.select("row", F.col("doc")[text].alias("text")), ranks_file, chunk_chars)

    @F.arrow_udf("binary")
    def decode(batch: pa.Array) -> pa.Array:
        return _decoded(batch, vocabulary(ranks_file))

    whole = rows.join(found, "row").select("doc", F.struct("ids", decode("ids").alias("decoded")).alias("coded"))
    both = short.unionByName(whole)
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in (ids, decoded)]
    return both.select(*kept, F.col("coded.ids").alias(ids), F.col("coded.decoded").alias(decoded))
