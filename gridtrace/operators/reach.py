"""How far an infection could spread from each seed through contacts in time order.

Every seed is followed on its own, 64 of them at a time: a carrier row holds one
bit for each seed of a group that has reached the entity. Seeds that start near
each other share a group, so an entity carries only groups from around it. In a
snapshot the bits of each tile spread over all tiles within range. That is done
for one cell of the map and one group at a time, on an array with one number per
tile, so its cost depends neither on the range nor on how many entities stand there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtrace.sources.store import written

SEEDS_PER_GROUP = 64
CELL_TILES = 128


def _widened(area: np.ndarray, distance: int) -> np.ndarray:
    """Along the first axis, the bits of all places within ``distance``; the outer places go."""
    width, whole = 1, 2 * distance + 1
    while width < whole:
        by = min(width, whole - width)
        area = area[:-by] | area[by:]
        width += by
    return area


def _spread(tiles: DataFrame, distance: int) -> DataFrame:
    """The bits of each tile and group on all tiles within ``distance`` on both axes."""
    cell = max(CELL_TILES, 2 * distance)

    def spread_in_cell(key: tuple[pa.Scalar, ...], found: pa.Table) -> pa.Table:
        cell_x, cell_y, group = (part.as_py() for part in key)
        low_x, low_y = cell_x * cell, cell_y * cell
        area = np.zeros((cell + 2 * distance, cell + 2 * distance), np.int64)
        area[found["tile_x"].to_numpy() - low_x + distance, found["tile_y"].to_numpy() - low_y + distance] = found["bits"].to_numpy()
        area = _widened(_widened(area, distance).T, distance).T
        x, y = np.nonzero(area)
        return pa.table({
            "tile_x": pa.array(x + low_x, pa.int32()), "tile_y": pa.array(y + low_y, pa.int32()),
            "group": pa.array(np.full(len(x), group), pa.int64()), "bits": pa.array(area[x, y], pa.int64()),
        })

    for axis in ("x", "y"):
        first, last = (F.floor((F.col(f"tile_{axis}") + by) / cell) for by in (-distance, distance))
        tiles = tiles.withColumn(f"cell_{axis}", F.explode(F.sequence(first, last)))
    return tiles.groupBy("cell_x", "cell_y", "group").applyInArrow(spread_in_cell, "tile_x INT, tile_y INT, group BIGINT, bits BIGINT")


def _numbered(seeds: DataFrame, first: DataFrame) -> DataFrame:
    """``id, group, bit`` of each seed; seeds from one cell of the first snapshot fill groups of their own."""
    cells = first.select("id", *(F.floor(F.col(c) / CELL_TILES).alias(c) for c in ("tile_x", "tile_y")))
    seeds = seeds.select("id").filter("id IS NOT NULL").distinct().join(cells, "id", "left")
    seeds = seeds.groupBy("id").agg(F.min(F.struct("tile_x", "tile_y")).alias("cell"))
    place = F.row_number().over(Window.partitionBy("cell").orderBy("id")) - 1
    seeds = written(seeds.withColumn("place", place).select("id", F.struct("cell", F.floor(F.col("place") / SEEDS_PER_GROUP)).alias("of"), (F.col("place") % SEEDS_PER_GROUP).alias("bit")), "seeds")
    groups = written(seeds.select("of").distinct().withColumn("group", F.monotonically_increasing_id()), "seed-groups")
    return written(seeds.join(groups, "of").select("id", "group", "bit"), "numbered-seeds")


def seed_reach(tiled: DataFrame, seeds: DataFrame, steps: int, distance: int = 10) -> DataFrame:
    """One row per seed: entities reached in snapshot 0 and in all, and the last snapshot that added one.

    ``tiled`` has ``snapshot, id, tile_x, tile_y``, one row per entity and
    snapshot, ``seeds`` the ids to follow. An infection passes one contact per
    snapshot, from those who carried it before; carriers stay carriers, and one
    missing from a snapshot passes nothing on in it.
    """
    if steps < 1:
        raise ValueError("steps must be at least 1")
    tiled = tiled.filter("tile_x IS NOT NULL AND tile_y IS NOT NULL").select("snapshot", "id", "tile_x", "tile_y")
    numbered = _numbered(seeds, tiled.filter("snapshot = 0"))
    carriers = numbered.select("id", "group", F.expr("shiftleft(1L, bit)").alias("bits"))
    counts = None
    for step in range(steps):
        # Tables that grow with the input are merged, so none is gathered to be sent to all.
        here = tiled.filter(F.col("snapshot") == step).drop("snapshot").hint("merge")
        tiles = here.join(carriers, "id").groupBy("tile_x", "tile_y", "group").agg(F.bit_or("bits").alias("bits"))
        met = here.join(_spread(tiles, distance), ["tile_x", "tile_y"]).select("id", "group", "bits")
        carriers = written(carriers.unionByName(met).groupBy("id", "group").agg(F.bit_or("bits").alias("bits")), "carriers")
        # Where an infection has reached everyone, many entities have the same bits.
        alike = carriers.groupBy("group", "bits").agg(F.count(F.lit(1)).alias("alike"))
        each = F.array(*(F.sum(F.when(F.expr(f"getbit(bits, {bit}) = 1"), F.col("alike"))) for bit in range(SEEDS_PER_GROUP)))
        reached = alike.groupBy("group").agg(each.alias("reached")).select("group", F.posexplode("reached").alias("bit", "carriers"))
        reached = reached.withColumn("step", F.lit(step))
        counts = reached if counts is None else counts.unionByName(reached)
    before = F.lag("carriers", 1, 1).over(Window.partitionBy("id").orderBy("step"))
    rows = numbered.join(counts, ["group", "bit"]).withColumn("grew", F.col("carriers") > before)
    return rows.groupBy("id").agg(
        (F.max(F.when(F.col("step") == 0, F.col("carriers"))) - 1).alias("direct"), (F.max("carriers") - 1).alias("reached"),
        F.max(F.when(F.col("grew"), F.col("step"))).alias("last_snapshot"),
    )
