"""Connected components of a table of links, by alternating star contractions.

Each round hangs every node's neighbours onto the smallest of them, first the
larger neighbours, then the smaller ones. After a few rounds every component
is a star around its smallest node. Minima are aggregated before the shuffle
and links never leave the executors, so one node may hold any share of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtrace.llm.tables import written


# Links that a task holds at least before it reduces them.
LINKS_AT_ONCE = 200_000


def spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between the same nodes that connect the same components: each node with the smallest it reaches."""
    nodes, place = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b, least = place[: len(a)], place[len(a) :], np.arange(len(nodes))
    while True:
        own, other = least[a], least[b]
        apart = own != other
        if not apart.any():
            found = least < np.arange(len(nodes))
            return nodes[least[found]], nodes[found]
        a, b, own, other = a[apart], b[apart], own[apart], other[apart]
        np.minimum.at(least, np.maximum(own, other), np.minimum(own, other))
        while (least[least] != least).any():
            least = least[least]


def spanning_links(links: DataFrame) -> DataFrame:
    """Columns ``a, b`` (longs) with the same components as ``links``, and in each task no more rows than nodes.

    Links are reduced where they are found, before any shuffle.
    """

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, new, size = (np.zeros(0, np.int64), np.zeros(0, np.int64)), [], 0
        for batch in batches:
            new.append([column.to_numpy() for column in batch.columns])
            size += len(batch)
            if size >= max(LINKS_AT_ONCE, len(kept[0])):
                kept, new, size = spanning(*map(np.concatenate, zip(kept, *new, strict=True))), [], 0
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in spanning(*map(np.concatenate, zip(kept, *new, strict=True)))], ["a", "b"])

    return links.select("a", "b").mapInArrow(reduce, "a long, b long")


def _hang(links: DataFrame, larger: bool) -> DataFrame:
    """Links from each node's neighbours on one side to the smallest node next to it."""
    both = links.select(F.col("low").alias("node"), F.col("high").alias("other"))
    if larger:
        both = both.unionByName(links.select(F.col("high").alias("node"), F.col("low").alias("other")))
    else:
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    moved = both.join(least, "node")
    if larger:
        moved = moved.where(F.col("other") > F.col("node")).select(F.col("least").alias("low"), F.col("other").alias("high"))
    else:
        moved = moved.select(F.col("least").alias("low"), F.col("other").alias("high")).unionByName(
            least.select(F.col("least").alias("low"), F.col("node").alias("high"))
        )
    return moved.where(F.col("low") < F.col("high")).distinct()


def component_roots(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Columns ``node`` and ``root``: the smallest node reachable from each linked node.

    Nodes are longs; links may repeat, run either way or join a node to itself.
    Nodes without a link to another are left out.
    """
    links = (
        links.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high")).where(F.col("low") < F.col("high")).distinct()
    )
    links, before = written(links, "links"), None
    while True:
        mark = links.agg(F.count("*"), F.bit_xor(F.xxhash64("low", "high"))).first()
        if mark == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
            )
        before = mark
        links = written(_hang(_hang(links, larger=True), larger=False), "links")
