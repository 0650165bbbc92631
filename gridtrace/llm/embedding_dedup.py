"""Near-duplicate embeddings: every pair of vectors with a cosine at or above a threshold.

An exact metric range join on the unit sphere, where a cosine is a distance.
Pivots sampled from the vectors partition them into cells, each vector in the
cell of its nearest pivot. By the triangle inequality a vector can only have
partners in another cell if that cell's pivot is at most twice the range
farther away than its own; it visits just those cells. Large cells are cut
into blocks, and every pair of blocks that meet is compared on its own, so no
task holds more than two blocks. Equal vectors are one row throughout.

Each comparison adds up how many vectors every vector links to, and hands on
only a spanning forest of its links, which keeps all components whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtrace.llm.components import component_roots
from gridtrace.llm.tables import joined_with_groups, written

BLOCK_ROWS = 6_000
# Pivots are broadcast with the task that assigns cells; past this number cells get more blocks instead.
MOST_PIVOTS = 2_048
ROWS_AT_ONCE = 512


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pa.Array, width: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Vectors scaled to length one in double precision, padded to one width, and their own widths."""
    widths = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), max(width, widths.max(initial=0))))
    rows[np.arange(rows.shape[1]) < widths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    rows /= np.abs(rows).max(axis=1, initial=0)[:, None]
    return rows / np.sqrt((rows * rows).sum(axis=1))[:, None], widths


def linked_rows(a: np.ndarray, b: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows whose dot product reaches ``cosine`` in double precision, some rows of ``a`` at a time.

    Single precision settles all pairs but those next to the threshold.
    """
    margin = 1e-6 * (8 + a.shape[1])
    quick = b.astype(np.float32).T.copy()
    for start in range(0, len(a), ROWS_AT_ONCE):
        dots = a[start : start + ROWS_AT_ONCE].astype(np.float32) @ quick
        i, j = np.nonzero(dots >= cosine - margin)
        close = np.flatnonzero(dots[i, j] <= cosine + margin)
        exact = np.einsum("ij,ij->i", a[start + i[close]], b[j[close]]) >= cosine
        keep = np.ones(len(i), bool)
        keep[close[~exact]] = False
        yield start + i[keep], j[keep]


class Forest:
    """Union-find over row numbers that remembers the links which joined two trees."""

    def __init__(self, size: int):
        self.parent = list(range(size))
        self.links: list[tuple[int, int]] = []

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, pairs: Iterator[tuple[int, int]]) -> None:
        for a, b in pairs:
            if (ra := self.root(a)) != (rb := self.root(b)):
                self.parent[ra] = rb
                self.links.append((a, b))


def compare_blocks(rows: pa.Table, cosine: float) -> pa.Table:
    """Link counts and a spanning forest of the links between two blocks, or within one."""
    home = rows["home"].to_numpy()
    rows = rows.take(np.argsort(~home, kind="stable"))
    node, copies, size = rows["node"].to_numpy(), rows["copies"].to_numpy(), int(home.sum())
    units, widths = unit_rows(rows["vector"].combine_chunks())
    alone = size == len(node) and rows["low"][0] == rows["high"][0]
    other, shift = (units, 0) if alone else (units[size:], size)
    total, forest = np.zeros(len(node), np.int64), Forest(len(node))
    for i, j in linked_rows(units[:size], other, cosine):
        j = j + shift
        keep = (widths[i] == widths[j]) & (i != j)
        i, j = i[keep], j[keep]
        np.add.at(total, i, copies[j])
        if not alone:
            np.add.at(total, j, copies[i])
        forest.join(zip(i.tolist(), j.tolist(), strict=True))
    found = np.flatnonzero(total)
    a, b = np.array(forest.links, np.int64).reshape(-1, 2).T
    return pa.table({
        "node": pa.array(np.concatenate((node[found], node[a]))),
        "links": pa.array(np.concatenate((total[found], np.zeros(len(a), np.int64)))),
        "other": pa.array(np.concatenate((node[found], node[b]))),
    })


def _placed(vectors: DataFrame, cosine: float) -> DataFrame:
    """Add the cell of each vector's nearest pivot and the lower-numbered cells it has to visit."""
    number = vectors.count()
    pivots = vectors.orderBy(F.xxhash64("node"), "node").limit(min(MOST_PIVOTS, math.ceil(number / BLOCK_ROWS))).select("vector")
    pivots = pivots.toArrow()["vector"].combine_chunks()
    reach = 2 * math.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-6

    @F.arrow_udf("struct<cell: int, visits: array<int>>")
    def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            width = max(np.diff(x.offsets.to_numpy()).max(initial=0) for x in (batch, pivots))
            units, centres = unit_rows(batch, width)[0], unit_rows(pivots, width)[0]
            far = np.sqrt(np.maximum(0, 2 - 2 * units @ centres.T))
            cell = far.argmin(axis=1)
            visits = (far <= far.min(axis=1)[:, None] + reach) & (np.arange(len(centres)) < cell[:, None])
            edges = np.append(0, np.cumsum(visits.sum(axis=1))).astype(np.int32)
            visits = pa.ListArray.from_arrays(pa.array(edges), pa.array(np.nonzero(visits)[1].astype(np.int32)))
            yield pa.StructArray.from_arrays([pa.array(cell.astype(np.int32)), visits], ["cell", "visits"])

    return vectors.withColumn("at", place("vector")).select("node", "copies", "vector", "at.cell", "at.visits")


def links_between(vectors: DataFrame, cosine: float) -> DataFrame:
    """``node, links, other``: link counts to add up by ``node``, and links that span all components.

    ``vectors`` has distinct vectors: ``node`` long, ``copies`` long, ``vector``.
    """
    placed = written(_placed(vectors, cosine), "embedding-cells")
    # One row per pivot at most, so this table is small.
    cells = placed.groupBy("cell").count().orderBy("cell").collect()
    blocks, first = {}, 0
    for row in cells:
        blocks[row["cell"]] = (first, math.ceil(row["count"] / BLOCK_ROWS))
        first += blocks[row["cell"]][1]
    if not blocks:
        return placed.selectExpr("node", "copies AS links", "node AS other")
    table = F.create_map(*(F.lit(x) for cell, (start, n) in blocks.items() for x in (cell, F.struct(F.lit(start).alias("start"), F.lit(n).alias("n")))))
    own = table[F.col("cell")]
    placed = placed.withColumn("block", own["start"] + F.pmod(F.xxhash64("node"), own["n"]).cast("int"))
    # A vector visits every block of the cells it can have partners in, and of its own cell those up to its own.
    of_cell = F.flatten(F.transform("visits", lambda c: F.sequence(table[c]["start"], table[c]["start"] + table[c]["n"] - 1)))
    visits = placed.withColumn("low", F.explode(F.concat(of_cell, F.sequence(own["start"], F.col("block")))))
    visitors = visits.select("low", F.col("block").alias("high"), (F.col("low") == F.col("block")).alias("home"), "node", "copies", "vector")
    meetings = visitors.where("NOT home").select("low", "high").distinct()
    hosts = placed.join(meetings, F.col("block") == F.col("low")).select("low", "high", F.lit(True).alias("home"), "node", "copies", "vector")
    return visitors.unionByName(hosts).groupBy("low", "high").applyInArrow(
        lambda rows: compare_blocks(rows, cosine), "node long, links long, other long"
    )


def near_duplicates(vectors: DataFrame, cosine: float = 0.9, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest id reachable and ``kept`` marks the row that has it. Rows that repeat
    an id count one by one; null ids are never the smallest. Vectors
    that are null, zero or hold null or non-finite components link with
    nothing, nor do vectors of different lengths.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.when(usable(F.col(vector)), F.col(vector)).alias("vector"))
    groups = rows.where("vector IS NOT NULL").groupBy("vector").agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"))
    groups = written(groups.withColumn("node", F.monotonically_increasing_id()), "embeddings")
    links = written(links_between(groups.select("node", "copies", "vector"), cosine), "embedding-links")
    roots = component_roots(links.where("node != other").select(F.col("node").alias("a"), F.col("other").alias("b")))
    linked = groups.select("node", "least").join(roots, "node")
    linked = linked.join(linked.groupBy("root").agg(F.min("least").alias("component")), "root").select("node", "component")
    groups = groups.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(linked, "node", "left")
    found = groups.select(
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "least").alias("component_id"), "copies",
    )
    linked = joined_with_groups(rows, written(found, "embedding-components"), "vector", "copies").select("vec_id", "n_links", "component_id")
    alone = rows.where("vector IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
