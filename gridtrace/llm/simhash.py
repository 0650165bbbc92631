"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint has a bit set where more than half of the text's word shingles
have it set in their XXH64 hash. Documents link when their fingerprints
differ in few bits; linked documents form components.

Links are found in an embedding that keeps less than the fingerprint: it cuts
the 64 bits into segments and counts the bits set in each. The Manhattan
distance of two such vectors is at most the number of differing bits. So a
range join on a grid of the vectors finds all pairs that may link: the
segments are grouped into twice as many blocks as bits may differ, close
vectors agree on at least half of the blocks, and every choice of half the
blocks is one grid to join on. Candidates are then compared bit by bit.
Equal fingerprints are one row throughout, and of the links between them each
task hands on only what keeps its components whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtrace.llm.components import component_roots, spanning_links
from gridtrace.llm.tables import joined_with_groups, written

HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The text's 64-bit fingerprint; 0 for a text without words.

    A-Z count as lower case; white space of ASCII separates words. A text of
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    size = min(shingle_words, len(words))
    starts = np.append(0, ends[:-1])[: len(words) - size + 1].tolist()
    stops = (ends[size - 1 :] - 1).tolist()
    hash_ = xxhash.xxh64_intdigest
    hashes = np.fromiter((hash_(joined[a:b], HASH_SEED) for a, b in zip(starts, stops, strict=True)), np.uint64, len(starts))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprint(docs: DataFrame, shingle_words: int, text: str = "text", fingerprint_col: str = "fingerprint") -> DataFrame:
    """Add column ``fingerprint_col`` (long, the 64 bits as a signed number)."""

    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            bits = np.array([fingerprint(t, shingle_words) for t in batch.to_pylist()], np.uint64)
            yield pa.array(bits.view(np.int64))

    return docs.withColumn(fingerprint_col, fingerprints(F.col(text)))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def segment_counts(bits: Column) -> Column:
    """Bits set in each of the 32 segments of two, written in unary (00, 01 or 11).

    In this form the Manhattan distance of two vectors is the number of bits
    in which their longs differ.
    """
    low = F.lit(_signed(0x5555555555555555))
    above = F.shiftrightunsigned(bits, 1)
    either, both = bits.bitwiseOR(above).bitwiseAND(low), bits.bitwiseAND(above).bitwiseAND(low)
    return F.shiftleft(both, 1).bitwiseOR(either)


def grid_masks(max_bits: int) -> list[int]:
    """For each choice of half the blocks of segments, the bits that these blocks cover."""
    edges = [round(32 * i / (2 * max_bits)) for i in range(2 * max_bits + 1)]
    blocks = [(1 << 2 * b) - (1 << 2 * a) for a, b in zip(edges, edges[1:])]
    return [_signed(sum(chosen)) for chosen in combinations(blocks, max_bits)]


def close_pairs(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a < b`` of the distinct values in column ``fingerprint`` that differ in 1 to ``max_bits`` bits.

    A pair may come more than once.
    """
    counts = segment_counts(F.col("fingerprint"))
    cells = F.explode(F.array(*(
        F.struct(F.lit(i).alias("grid"), counts.bitwiseAND(F.lit(mask)).alias("cell")) for i, mask in enumerate(grid_masks(max_bits))
    )))
    placed = fingerprints.select("fingerprint", cells.alias("at")).select("fingerprint", "at.grid", "at.cell")
    a, b = F.col("a.fingerprint"), F.col("b.fingerprint")
    near = F.bit_count(segment_counts(a).bitwiseXOR(segment_counts(b))) <= max_bits
    same = F.bit_count(a.bitwiseXOR(b)) <= max_bits
    on = (F.col("a.grid") == F.col("b.grid")) & (F.col("a.cell") == F.col("b.cell")) & (a < b) & near & same
    return placed.alias("a").join(placed.alias("b"), on).select(a.alias("a"), b.alias("b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (long) and ``component_id``.

    The component is the smallest id reachable over links, the document's own
    included. Null texts count as empty: their fingerprint is 0 and links like
    any other. Null ids count as the largest of all; a component without any
    other id has none. ``max_bits`` is at least 1.
    """
    marked = with_fingerprint(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), shingle_words)
    marked = written(marked.select("doc_id", "fingerprint"), "fingerprints")
    distinct = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"), F.count("*").alias("documents")), "fingerprint-groups")
    roots = component_roots(spanning_links(close_pairs(distinct, max_bits)))
    # Few fingerprints link to others: only these need their component's smallest id.
    linked = distinct.join(roots, F.col("fingerprint") == F.col("node"))
    least = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    linked = linked.join(least, "root").select("fingerprint", "component_id")
    groups = distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "least").alias("component_id"), "documents"
    )
    return joined_with_groups(marked, written(groups, "fingerprint-components"), "fingerprint", "documents").select("doc_id", "fingerprint", "component_id")
