"""Zones around active cases and the 2-D range joins against them.

A zone is the inclusive square of tiles within ``distance`` of an active
case's tile. Finding the points inside zones is a 2-D range join, which
Spark would otherwise plan as a nested loop of points x zones. Here it is an
equi-join on a coarse cell plus the exact bounds: a point lies in one cell
``floor(tile / cell)``, a zone is listed once for every cell it touches (at
most four when ``cell = 2 * distance + 1``), so no pair appears twice and
nothing has to be broadcast. Where many rows share a tile, the rows are
counted per tile first and the join runs on distinct tiles.

Helper columns carry a leading underscore and unique names so that joins
between tables of one lineage (cases and susceptibles both come from the
same snapshot) never resolve a column to the wrong side.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtrace import schemas
from gridtrace.session import fresh_dir
from gridtrace.operators.cases import active_cases
from gridtrace.operators.grid import buffer_tiles


def zone_cell_size(distance: int) -> int:
    """Cell edge in tiles for zones of the given distance."""
    return 2 * int(distance) + 1


def _cell(c: Column, cell: int) -> Column:
    return F.floor(c / F.lit(int(cell))).cast("int")


def infection_zones(cases: DataFrame, distance: int, as_of: dt.datetime | str) -> DataFrame:
    """Distinct boxes around the active cases; cases on one tile share a zone."""
    act = active_cases(cases, as_of).filter(F.col("tile_x").isNotNull() & F.col("tile_y").isNotNull())
    return buffer_tiles(act.select("tile_x", "tile_y").distinct(), distance).select(*schemas.ZONE_COLUMNS)


def _zone_cells(zones: DataFrame, cell: int, by: list[str] | None = None) -> DataFrame:
    """One row per zone and cell it touches, with private column names.

    ``by`` columns (such as the step) are carried as ``_zb_<name>``.
    """
    z = zones.select(
        *[F.col(c).alias(f"_zb_{c}") for c in by or []],
        F.col("x_min").alias("_zx_min"),
        F.col("x_max").alias("_zx_max"),
        F.col("y_min").alias("_zy_min"),
        F.col("y_max").alias("_zy_max"),
    )
    z = z.withColumn("_zcx", F.explode(F.sequence(_cell(F.col("_zx_min"), cell), _cell(F.col("_zx_max"), cell))))
    return z.withColumn("_zcy", F.explode(F.sequence(_cell(F.col("_zy_min"), cell), _cell(F.col("_zy_max"), cell))))


def _with_cell(df: DataFrame, cell: int, x: str = "tile_x", y: str = "tile_y") -> DataFrame:
    return df.withColumns({"_pcx": _cell(F.col(x), cell), "_pcy": _cell(F.col(y), cell)})


def _inside(x: str = "tile_x", y: str = "tile_y") -> Column:
    return (
        (F.col("_pcx") == F.col("_zcx"))
        & (F.col("_pcy") == F.col("_zcy"))
        & (F.col("_zx_min") <= F.col(x))
        & (F.col(x) <= F.col("_zx_max"))
        & (F.col("_zy_min") <= F.col(y))
        & (F.col(y) <= F.col("_zy_max"))
    )


def points_in_zones(points: DataFrame, zones: DataFrame, distance: int = 10) -> DataFrame:
    """One row per (point, zone) with the point's tile inside the zone."""
    cell = zone_cell_size(distance)
    p = _with_cell(points.select("id", "tile_x", "tile_y"), cell)
    pairs = p.join(_zone_cells(zones, cell), _inside(), "inner")
    return pairs.select(
        "id",
        "tile_x",
        "tile_y",
        F.col("_zx_min").alias("x_min"),
        F.col("_zx_max").alias("x_max"),
        F.col("_zy_min").alias("y_min"),
        F.col("_zy_max").alias("y_max"),
    )


def exposed_entities(
    points: DataFrame, zones: DataFrame, distance: int = 10, by: list[str] | None = None
) -> DataFrame:
    """Points inside at least one zone, once each, with their own columns.

    With ``by`` (columns present in both inputs, such as a step number), a
    point only counts zones of its own group; the group columns join the
    cell in the equi-join key.
    """
    cell = zone_cell_size(distance)
    p = _with_cell(points, cell)
    cond = _inside()
    for c in by or []:
        cond = cond & (F.col(c) == F.col(f"_zb_{c}"))
    return p.join(_zone_cells(zones, cell, by).hint("merge"), cond, "left_semi").drop("_pcx", "_pcy")


def zones_per_tile(tiles: DataFrame, zones: DataFrame, distance: int = 10) -> DataFrame:
    """For distinct (tile_x, tile_y), the number of zones covering each."""
    cell = zone_cell_size(distance)
    t = _with_cell(tiles.select("tile_x", "tile_y").distinct(), cell)
    pairs = t.join(_zone_cells(zones, cell), _inside(), "inner")
    return pairs.groupBy("tile_x", "tile_y").agg(F.count(F.lit(1)).alias("zones"))


def exposure_counts(points: DataFrame, zones: DataFrame, distance: int = 10) -> DataFrame:
    """Per exposed point, the number of distinct zones covering its tile.

    Zones are counted per occupied tile, then joined back to the points, so
    a crowded tile is paired with its zones once, not once per point.
    """
    zones = zones.select(*schemas.ZONE_COLUMNS).distinct()
    per_tile = zones_per_tile(points, zones, distance)
    return points.select("id", "tile_x", "tile_y").join(per_tile, ["tile_x", "tile_y"], "inner").select(
        "id", "tile_x", "tile_y", "zones"
    )


def case_contacts(cases: DataFrame, susceptibles: DataFrame, distance: int = 10) -> DataFrame:
    """Per case, the susceptibles inside its box (edges included); 0 when none.

    Susceptibles are counted per tile first and boxes are formed per
    distinct case tile, so the range join runs on tiles, not on entities.
    """
    cell = zone_cell_size(distance)
    d = F.lit(int(distance))
    per_tile = susceptibles.groupBy("tile_x", "tile_y").agg(F.count(F.lit(1)).alias("_n"))
    centres = cases.filter(F.col("tile_x").isNotNull() & F.col("tile_y").isNotNull()).select("tile_x", "tile_y")
    zones = buffer_tiles(centres.distinct(), distance).select(*schemas.ZONE_COLUMNS)
    pairs = _with_cell(per_tile, cell).join(_zone_cells(zones, cell), _inside(), "inner")
    counts = pairs.groupBy((F.col("_zx_min") + d).alias("_cx0"), (F.col("_zy_min") + d).alias("_cy0")).agg(
        F.sum("_n").alias("_contacts")
    )
    out = cases.select("id", "tile_x", "tile_y").join(
        counts,
        (F.col("tile_x") == F.col("_cx0")) & (F.col("tile_y") == F.col("_cy0")),
        "left",
    )
    return out.select(
        "id", "tile_x", "tile_y", F.coalesce(F.col("_contacts"), F.lit(0)).cast("long").alias("contacts")
    )


# Entities of one tile that a task pairs with each other at a time.
BLOCK_ENTITIES = 2_000


def _written_under(folder: str):
    """Cut lineage by writing each table once to Parquet under ``folder`` and reading it back.

    Unlike ``DataFrame.checkpoint`` without a cache, the input is computed
    once; the copy lives in the shared folder, so it survives lost executors.
    """
    count = itertools.count()

    def write(df: DataFrame) -> DataFrame:
        path = f"{folder}/part-{next(count)}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    return write


def contact_pairs(entities: DataFrame, distance: int = 1, block_entities: int = BLOCK_ENTITIES) -> DataFrame:
    """Unordered pairs of distinct entities within ``distance`` tiles on both axes.

    Each entity is copied to the tiles in the forward half of its
    neighbourhood (dx > 0, or dx = 0 and dy >= 0), so a pair on two tiles is
    found from one side only; pairs on one tile are kept once by id order.
    A tile with more than ``block_entities`` entities is cut into blocks, and
    every pair of blocks is a join key of its own, so the pairs of a crowded
    tile are spread over many tasks.
    """
    if distance < 0:
        raise ValueError("distance must not be negative")
    offsets = [
        (dx, dy)
        for dx in range(0, distance + 1)
        for dy in range(-distance, distance + 1)
        if dx > 0 or dy >= 0
    ]
    placed = entities.select("id", "tile_x", "tile_y").filter(F.col("tile_x").isNotNull() & F.col("tile_y").isNotNull())
    # As a written table its size is known, and Spark broadcasts it only while it is small.
    crowded = _written_under(fresh_dir(entities.sparkSession, "crowded-tiles"))(
        placed.groupBy(F.col("tile_x").alias("_k_x"), F.col("tile_y").alias("_k_y"))
        .agg(F.ceil(F.count(F.lit(1)) / F.lit(int(block_entities))).cast("int").alias("_blocks"))
        .filter("_blocks > 1")
    )

    def in_blocks(side: DataFrame, own: str, other: str) -> DataFrame:
        """One row per block that the entity's own block meets on the tile ``_k_x, _k_y``."""
        blocks = F.coalesce(F.col("_blocks"), F.lit(1))
        side = side.join(crowded, ["_k_x", "_k_y"], "left")
        side = side.withColumn(own, F.pmod(F.xxhash64("_id"), blocks).cast("int"))
        return side.withColumn(other, F.explode(F.sequence(F.lit(0), blocks - 1))).drop("_blocks")

    off = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in offsets])
    a = placed.withColumn("_o", F.explode(off)).select(
        F.col("id").alias("_id"), "_o", (F.col("tile_x") + F.col("_o.dx")).alias("_k_x"), (F.col("tile_y") + F.col("_o.dy")).alias("_k_y")
    )
    b = placed.select(F.col("id").alias("_id"), F.col("tile_x").alias("_k_x"), F.col("tile_y").alias("_k_y"))
    a = in_blocks(a, "_a_block", "_b_block").withColumnRenamed("_id", "_a_id")
    b = in_blocks(b, "_b_block", "_a_block").withColumnRenamed("_id", "_b_id")
    same_tile = (F.col("_o.dx") == 0) & (F.col("_o.dy") == 0)
    pairs = a.join(b, ["_k_x", "_k_y", "_a_block", "_b_block"]).filter(
        (F.col("_a_id") != F.col("_b_id")) & (~same_tile | (F.col("_a_id") < F.col("_b_id")))
    )
    a_first = F.col("_a_id") < F.col("_b_id")
    sign = F.when(a_first, F.lit(1)).otherwise(F.lit(-1))
    return pairs.select(
        F.least("_a_id", "_b_id").alias("id_a"),
        F.greatest("_a_id", "_b_id").alias("id_b"),
        (sign * F.col("_o.dx")).cast("int").alias("dx"),
        (sign * F.col("_o.dy")).cast("int").alias("dy"),
    )


def area_at_risk(zones: DataFrame, entities: DataFrame, distance: int = 10) -> DataFrame:
    """Zones, tiles covered by their union, and occupied tiles inside them.

    The union's area is measured row by row: each zone becomes one y-interval
    per x row, repeated intervals collapse, and a sorted sweep per x row adds
    only the part of each interval beyond those before it. No per-tile rows
    are produced, and a row's work is bounded by the grid's extent.
    """
    zones = zones.select(*schemas.ZONE_COLUMNS).distinct()
    n_zones = zones.agg(F.count(F.lit(1)).alias("zones"))
    rows = zones.select(F.explode(F.sequence("x_min", "x_max")).alias("_x"), "y_min", "y_max").distinct()
    w = Window.partitionBy("_x").orderBy("y_min", "y_max").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.coalesce(F.max("y_max").over(w), F.col("y_min") - 1)
    gain = F.greatest(F.lit(0), F.col("y_max") - F.greatest(F.col("y_min") - 1, reach))
    covered = rows.select(gain.cast("long").alias("_g")).agg(F.coalesce(F.sum("_g"), F.lit(0)).cast("long").alias("covered_tiles"))
    cell = zone_cell_size(distance)
    occ_tiles = _with_cell(entities.select("tile_x", "tile_y").distinct(), cell)
    occupied = occ_tiles.join(_zone_cells(zones, cell), _inside(), "left_semi").agg(
        F.count(F.lit(1)).alias("occupied_tiles")
    )
    return n_zones.crossJoin(covered).crossJoin(occupied).select(
        F.col("zones").cast("long"), "covered_tiles", F.col("occupied_tiles").cast("long")
    )


def _levels(tiles: DataFrame, x: str, y: str, sizes: int, growth: int) -> list[DataFrame]:
    """Occupied cells of 1, ``growth``, ``growth ** 2`` tiles and so on, each level made from the finer one before it.

    A cell ``_nx, _ny`` comes with the cell around it, ``x, y``.
    """
    levels, finer = [], tiles.select(F.col(x).alias("_nx"), F.col(y).alias("_ny")).distinct()
    for _ in range(sizes):
        levels.append(finer.withColumns({x: _cell(F.col("_nx"), growth), y: _cell(F.col("_ny"), growth)}))
        finer = levels[-1].select(F.col(x).alias("_nx"), F.col(y).alias("_ny")).distinct()
    return levels


def nearest_candidates(tiles: DataFrame, case_tiles: DataFrame, span: int, growth: int = 4) -> DataFrame:
    """Pairs of a tile (``_tx, _ty``) and a case tile (``_qx, _qy``), among them every nearest one.

    Coordinates run from 0 to ``span``. The search goes from one cell around
    the whole grid to cells of single tiles, each ``growth`` times smaller
    than the last. Of the case cells a cell is paired with, only those stay
    that can still hold the nearest case of one of its tiles: cells at most
    one farther away than the closest. A cell far from all cases keeps the
    near edge of their cluster, not the whole of it.
    """
    sizes = 1
    while growth**sizes <= span:
        sizes += 1
    levels = list(zip(_levels(tiles, "_tx", "_ty", sizes, growth), _levels(case_tiles, "_qx", "_qy", sizes, growth), strict=True))
    pairs = tiles.sparkSession.range(1).select(*(F.lit(0).alias(c) for c in ("_tx", "_ty", "_qx", "_qy")))
    apart = F.greatest(F.abs(F.col("_tx") - F.col("_qx")), F.abs(F.col("_ty") - F.col("_qy")))
    closest = F.min("_apart").over(Window.partitionBy("_tx", "_ty"))
    for level in range(sizes - 1, -1, -1):
        # Each pair of cells becomes the pairs of occupied cells inside them.
        for inner, x, y in zip(levels[level], ("_tx", "_qx"), ("_ty", "_qy"), strict=True):
            pairs = pairs.join(inner, [x, y]).drop(x, y).withColumnsRenamed({"_nx": x, "_ny": y})
        if level:
            pairs = pairs.withColumn("_apart", apart).withColumn("_closest", closest)
            pairs = pairs.filter("_apart <= _closest + 1").drop("_apart", "_closest")
    return pairs


def nearest_active_case(points: DataFrame, cases: DataFrame, growth: int = 4) -> DataFrame:
    """Per point, the nearest case in tiles (Chebyshev) and the smallest such id.

    Exact, with no distance limit; both are null when there are no cases or
    the point has no tile. The search (``nearest_candidates``) runs on
    distinct occupied tiles against distinct case tiles, so crowded tiles
    cost nothing extra.
    """
    materialize = _written_under(fresh_dir(points.sparkSession, "nearest-case"))
    pts = points.select("id", "tile_x", "tile_y")
    placed = F.col("tile_x").isNotNull() & F.col("tile_y").isNotNull()
    case_tiles = materialize(cases.filter(placed).groupBy("tile_x", "tile_y").agg(F.min("id").alias("_qid")))
    tiles = materialize(pts.filter(placed).select("tile_x", "tile_y").distinct())
    both = tiles.unionByName(case_tiles.drop("_qid"))
    low_x, high_x, low_y, high_y = both.agg(F.min("tile_x"), F.max("tile_x"), F.min("tile_y"), F.max("tile_y")).first()
    if low_x is None:
        low_x = high_x = low_y = high_y = 0
    x, y = F.col("tile_x") - F.lit(low_x), F.col("tile_y") - F.lit(low_y)
    case_tiles = case_tiles.select(x.alias("_qx"), y.alias("_qy"), "_qid")
    pairs = nearest_candidates(
        tiles.select(x.alias("_tx"), y.alias("_ty")), case_tiles, max(high_x - low_x, high_y - low_y), growth
    )
    dist = F.greatest(F.abs(F.col("_tx") - F.col("_qx")), F.abs(F.col("_ty") - F.col("_qy")))
    best = pairs.join(case_tiles, ["_qx", "_qy"]).groupBy("_tx", "_ty").agg(F.min(F.struct(dist.alias("d"), "_qid")).alias("_b"))
    found = best.select(
        (F.col("_tx") + F.lit(low_x)).alias("tile_x"), (F.col("_ty") + F.lit(low_y)).alias("tile_y"),
        F.col("_b._qid").alias("nearest_case_id"), F.col("_b.d").cast("int").alias("tile_distance"),
    )
    return pts.join(found, ["tile_x", "tile_y"], "left").select("id", "nearest_case_id", "tile_distance")


def tiles_within(tiles: DataFrame, case_tiles: DataFrame, distance: int) -> DataFrame:
    """Pairs of a tile and a case tile, ``case_x, case_y``, within ``distance`` on both axes; other columns of the latter stay.

    Both have one row per tile, so a tile has at most ``(2 * distance + 1) ** 2`` partners.
    """
    cell, others = zone_cell_size(distance), [c for c in case_tiles.columns if c not in ("tile_x", "tile_y")]
    zones = _zone_cells(buffer_tiles(case_tiles, distance), cell, others)
    pairs = _with_cell(tiles.select("tile_x", "tile_y"), cell).join(zones, _inside())
    middle = [(F.col(f"_z{axis}_min") + F.lit(int(distance))).alias(f"case_{axis}") for axis in "xy"]
    return pairs.select("tile_x", "tile_y", *middle, *(F.col(f"_zb_{c}").alias(c) for c in others))


def nearest_within(points: DataFrame, cases: DataFrame, distance: int, by: list[str] | None = None) -> DataFrame:
    """Per point, the nearest case within ``distance`` tiles and the smallest such id, as ``nearest_id``; null if none is that near.

    With ``by`` only cases of the point's own group count. The search pairs
    distinct tiles, at most ``(2 * distance + 1) ** 2`` for each, so crowded tiles
    cost nothing extra.
    """
    by, cell = by or [], zone_cell_size(distance)
    case_tiles = cases.groupBy(*by, "tile_x", "tile_y").agg(F.min("id").alias("_case"))
    zones = _zone_cells(buffer_tiles(case_tiles, distance), cell, [*by, "_case"])
    near = _inside()
    for c in by:
        near = near & (F.col(c) == F.col(f"_zb_{c}"))
    tiles = _with_cell(points.select(*by, "tile_x", "tile_y").distinct(), cell)
    away = F.greatest(*(F.abs(F.col(c) - F.col(f"_z{c[-1]}_min") - F.lit(int(distance))) for c in ("tile_x", "tile_y")))
    best = tiles.join(zones.hint("merge"), near).groupBy(*by, "tile_x", "tile_y").agg(F.min(F.struct(away.alias("away"), "_zb__case")).alias("_best"))
    found = best.select(*by, "tile_x", "tile_y", F.col("_best._zb__case").alias("nearest_id"))
    return points.join(found.hint("merge"), [*by, "tile_x", "tile_y"], "left")
