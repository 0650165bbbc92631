"""Jobs that tile positions, describe the grid and draw positions or samples."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrace import schemas
from gridtrace.jobs import common
from gridtrace.jobs.sqlparts import (
    AS_OF,
    CASES_CTE,
    CLEAN_CTE,
    CLEAN_LABEL,
    DEATH_DAYS,
    RECOVERY_DAYS,
    entities_cte,
    step_literal,
    u,
    with_clause,
)
from gridtrace.operators import grid, movement, outcomes, reports
from gridtrace.operators.colonies import register
from gridtrace.session import fresh_dir
from gridtrace.sources import store

TILE_10M = 10.0


def snapshot_entities(spark: SparkSession, root: str) -> DataFrame:
    """Entities of the first snapshot with their 1 m tiles and empty dates."""
    return common.entities(spark, root)


SNAPSHOT_ENTITIES_SQL = with_clause(CLEAN_CTE, entities_cte("ent", 0)) + "SELECT * FROM ent"


def assign_tiles(spark: SparkSession, root: str) -> DataFrame:
    """10 m tiles for all clean positions of every snapshot, on one origin."""
    rows = common.clean(spark, root).select("id", "snapshot", "latitude", "longitude")
    return grid.assign_tiles(rows, TILE_10M)


ASSIGN_TILES_SQL = with_clause(CLEAN_CTE) + f"""
SELECT id, snapshot, latitude, longitude,
       CAST(floor((latitude - o.lat0) / {step_literal(TILE_10M)}) AS INTEGER) AS tile_x,
       CAST(floor((longitude - o.lon0) / {step_literal(TILE_10M)}) AS INTEGER) AS tile_y
FROM clean, (SELECT min(latitude) AS lat0, min(longitude) AS lon0 FROM clean) o
"""


def attach_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot 0 positions with the table-wide coordinate bounds on every row."""
    snap = common.clean(spark, root).filter(F.col("snapshot") == common.FIRST_SNAPSHOT)
    return grid.attach_bounds(snap.select("id", "latitude", "longitude"))


ATTACH_BOUNDS_SQL = with_clause(CLEAN_CTE) + """
SELECT id, latitude, longitude, b.*
FROM (SELECT id, latitude, longitude FROM clean WHERE snapshot = 0),
     (SELECT min(latitude) AS min_latitude, max(latitude) AS max_latitude,
             min(longitude) AS min_longitude, max(longitude) AS max_longitude
      FROM clean WHERE snapshot = 0) b
"""


def to_entities(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot 0 entities stamped with one infection time and no end dates."""
    return grid.to_entities(common.entities(spark, root), common.AS_OF)


TO_ENTITIES_SQL = with_clause(CLEAN_CTE, entities_cte("ent", 0)) + f"""
SELECT id, latitude, longitude, tile_x, tile_y, {AS_OF} AS infectedDate,
       CAST(NULL AS TIMESTAMPTZ) AS deadDate, CAST(NULL AS TIMESTAMPTZ) AS recoveredDate
FROM ent
"""


def buffer_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot 0 entity with the box of tiles within 10 of its own."""
    ent = common.entities(spark, root)
    return grid.buffer_tiles(ent, common.PARAMS.distance).select("id", "tile_x", "tile_y", *schemas.ZONE_COLUMNS)


BUFFER_TILES_SQL = with_clause(CLEAN_CTE, entities_cte("ent", 0)) + """
SELECT id, tile_x, tile_y, tile_x - 10 AS x_min, tile_x + 10 AS x_max, tile_y - 10 AS y_min, tile_y + 10 AS y_max
FROM ent
"""


def population_extent(spark: SparkSession, root: str) -> DataFrame:
    """Extent in coordinates and tiles, and size, of snapshot 0's population."""
    return reports.population_extent(common.entities(spark, root))


POPULATION_EXTENT_SQL = with_clause(CLEAN_CTE, entities_cte("ent", 0)) + """
SELECT min(latitude) AS min_latitude, max(latitude) AS max_latitude,
       min(longitude) AS min_longitude, max(longitude) AS max_longitude,
       min(tile_x) AS min_tile_x, max(tile_x) AS max_tile_x,
       min(tile_y) AS min_tile_y, max(tile_y) AS max_tile_y, count(*) AS total
FROM ent
"""


def extent_per_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Extent and size of every snapshot on its own grid."""
    return movement.extent_per_snapshot(common.clean(spark, root))


def _per_snapshot_tiles(tile_m: float) -> str:
    s = step_literal(tile_m)
    return f"""
tiled AS (
  SELECT c.snapshot, c.id, c.latitude, c.longitude,
         CAST(floor((c.latitude - o.lat0) / {s}) AS INTEGER) AS tile_x,
         CAST(floor((c.longitude - o.lon0) / {s}) AS INTEGER) AS tile_y
  FROM clean c JOIN (SELECT snapshot, min(latitude) AS lat0, min(longitude) AS lon0 FROM clean GROUP BY snapshot) o
    ON c.snapshot = o.snapshot
)"""


EXTENT_PER_SNAPSHOT_SQL = with_clause(CLEAN_CTE, _per_snapshot_tiles(1.0)) + """
SELECT snapshot, min(latitude) AS min_latitude, max(latitude) AS max_latitude,
       min(longitude) AS min_longitude, max(longitude) AS max_longitude,
       min(tile_x) AS min_tile_x, max(tile_x) AS max_tile_x,
       min(tile_y) AS min_tile_y, max(tile_y) AS max_tile_y, count(*) AS total
FROM tiled GROUP BY snapshot
"""


def tile_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Entities per 10 m tile in every snapshot, each on its own origin."""
    return movement.tile_occupancy(common.clean(spark, root), TILE_10M)


TILE_OCCUPANCY_SQL = with_clause(CLEAN_CTE, _per_snapshot_tiles(TILE_10M)) + """
SELECT snapshot, tile_x, tile_y, count(*) AS entities FROM tiled GROUP BY snapshot, tile_x, tile_y
"""


def scatter_points(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot 0 entities re-placed uniformly over their colony's disc."""
    snap = common.clean(spark, root).filter(F.col("snapshot") == common.FIRST_SNAPSHOT).select("id", "colony")
    reg = register(common.colonies(spark, root)).select("colony_key", "center_lat", "center_lon", "radius_m")
    placed = snap.join(reg, snap["colony"] == reg["colony_key"], "left")
    seed = common.PARAMS.seed
    return outcomes.scatter_points(placed, F.col("center_lat"), F.col("center_lon"), F.col("radius_m"), seed).select(
        "id", "colony", "latitude", "longitude"
    )


def _disc_sql(lat0: str, lon0: str, radius: str, seed: int = 3, ident: str = "id") -> tuple[str, str]:
    d = f"(({radius} / CAST(111000.0 AS DOUBLE)) * sqrt({u('r', seed, ident)}))"
    theta = f"(CAST({2 * math.pi!r} AS DOUBLE) * {u('a', seed, ident)})"
    return f"({lat0} + {d} * cos({theta}))", f"({lon0} + {d} * sin({theta}) / cos(radians({lat0})))"


_SCATTER_LAT, _SCATTER_LON = _disc_sql("r.center_lat", "r.center_lon", "r.radius_m", 3, "c.id")
SCATTER_POINTS_SQL = with_clause(CLEAN_CTE) + f"""
SELECT c.id, c.colony, {_SCATTER_LAT} AS latitude, {_SCATTER_LON} AS longitude
FROM (SELECT id, colony FROM clean WHERE snapshot = 0) c
LEFT JOIN (SELECT {CLEAN_LABEL.format(c='colony')} AS k, center_lat, center_lon, radius_m FROM colonies) r
  ON c.colony = r.k
"""


def generate_population(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in positions over a 100 m disc, sized to the entities tracked.

    Writes the positions table and the seed id list, then returns the
    positions read back with a flag for the seed ids.
    """
    n = (
        common.raw_positions(spark, root)
        .filter(F.col("id").isNotNull())
        .agg(F.count_distinct("id").alias("n"))
        .first()["n"]
    )
    positions, seeds = outcomes.generate_population(spark, n, k=100, seed=common.PARAMS.seed)
    out = fresh_dir(spark, "population")
    store.write_snapshot(positions, f"{out}/positions")
    store.write_snapshot(seeds, f"{out}/seed_ids")
    back = spark.read.schema(schemas.POSITIONS).parquet(f"{out}/positions")
    flags = spark.read.schema(schemas.SEED_IDS).parquet(f"{out}/seed_ids").withColumn("_seed", F.lit(True))
    return back.join(flags, "id", "left").select(
        "id", "latitude", "longitude", F.coalesce(F.col("_seed"), F.lit(False)).alias("is_seed")
    )


_GEN_LAT, _GEN_LON = _disc_sql("CAST(10.0 AS DOUBLE)", "CAST(10.0 AS DOUBLE)", "CAST(100.0 AS DOUBLE)")
GENERATE_POPULATION_SQL = f"""
SELECT id, {_GEN_LAT} AS latitude, {_GEN_LON} AS longitude, id < 100 AS is_seed
FROM (SELECT CAST(unnest(range(0, (SELECT count(DISTINCT id) FROM rat_positions WHERE id IS NOT NULL))) AS BIGINT) AS id)
"""


def bernoulli_sample(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot 0 entities kept with probability 0.25 by a draw keyed per entity."""
    return outcomes.bernoulli_sample(common.entities(spark, root), common.PARAMS.p, common.PARAMS.seed, step=0)


BERNOULLI_SAMPLE_SQL = with_clause(CLEAN_CTE, entities_cte("ent", 0)) + f"""
SELECT * FROM ent WHERE {u('gate:0')} <= CAST(0.25 AS DOUBLE)
"""


def gamma_durations(spark: SparkSession, root: str) -> DataFrame:
    """Each case's Gamma-drawn days to death and to recovery."""
    return outcomes.gamma_durations(common.cases(spark, root), common.PARAMS.seed)


GAMMA_DURATIONS_SQL = with_clause(CASES_CTE) + f"""
SELECT id, {DEATH_DAYS} AS death_days, {RECOVERY_DAYS} AS recovery_days FROM cases
"""
