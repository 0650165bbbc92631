"""Jobs that compare areas, and follow infections from area to area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrace.jobs import common
from gridtrace.jobs.sqlparts import CASES_CTE, CLEAN_CTE, entities_cte, step_literal, with_clause
from gridtrace.operators import excess, maps, reach
from gridtrace.operators import visitors as visitor_ops
from gridtrace.operators.cases import active_cases, lookup_seeds
from gridtrace.operators.grid import assign_tiles
from gridtrace.operators.movement import tiled_snapshots
from gridtrace.session import fresh_dir
from gridtrace.sources.cases import seed_ids

AREA_M = 100.0
#: Corner of the grid that areas are counted on, the same for every snapshot.
AREA_ORIGIN = (9.95, 9.95)


def adaptive_case_map(spark: SparkSession, root: str) -> DataFrame:
    """Cases on squares that hold at most 100 entities of snapshot 0 each, single tiles apart."""
    return maps.adaptive_case_map(common.entities(spark, root), common.cases(spark, root), most=100)


ADAPTIVE_CASE_MAP_SQL = with_clause(CLEAN_CTE, CASES_CTE, entities_cte("ent", 0)) + """
, levels AS (SELECT CAST(unnest(range(0, 32)) AS INTEGER) AS level),
used AS (SELECT level FROM levels WHERE level = 0 OR (1::BIGINT << (level - 1)) <= (SELECT greatest(max(tile_x), max(tile_y)) FROM ent)),
placed AS (SELECT e.id, level, tile_x >> level AS x, tile_y >> level AS y, e.id IN (SELECT id FROM cases) AS is_case FROM ent e, used),
squares AS (SELECT level, x, y, count(*) AS entities, count(*) FILTER (WHERE is_case) AS cases FROM placed GROUP BY level, x, y),
own AS (SELECT p.id, max(CASE WHEN s.entities <= 100 THEN level ELSE 0 END) AS level FROM placed p JOIN squares s USING (level, x, y) GROUP BY p.id)
SELECT DISTINCT CAST(x << level AS INTEGER) AS x_min, CAST(y << level AS INTEGER) AS y_min, CAST(1 << level AS INTEGER) AS side, entities, cases, cases / entities AS attack_rate
FROM own JOIN placed USING (id, level) JOIN squares USING (level, x, y)
"""


def excess_case_areas(spark: SparkSession, root: str) -> DataFrame:
    """The ten areas whose active cases exceed most clearly what their population of snapshot 0 explains."""
    sick = active_cases(common.cases(spark, root), common.AS_OF)
    return excess.excess_areas(common.entities(spark, root, tile_m=AREA_M), sick, most=10)


def area_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of entities seen on each 100 m tile in every period of whole snapshots."""
    stored = fresh_dir(spark, "visitors")
    clean = common.clean(spark, root).select("id", "snapshot", "latitude", "longitude")
    visitor_ops.add_snapshots(assign_tiles(clean, AREA_M, origin=AREA_ORIGIN), stored)
    first = spark.range(common.STEPS).select(F.col("id").cast("int").alias("first_snapshot"))
    periods = first.withColumn("last_snapshot", F.explode(F.sequence("first_snapshot", F.lit(common.STEPS - 1))))
    return visitor_ops.visitors(visitor_ops.summaries(spark, stored), periods)


# Exact numbers for tests; the job's may differ by 5%, or by 1 if that is more.
VISITORS_EXACT_SQL = with_clause(CLEAN_CTE) + f"""
, seen AS (
  SELECT DISTINCT id, snapshot, CAST(floor((latitude - {AREA_ORIGIN[0]}) / {step_literal(AREA_M)}) AS INTEGER) AS tile_x,
         CAST(floor((longitude - {AREA_ORIGIN[1]}) / {step_literal(AREA_M)}) AS INTEGER) AS tile_y FROM clean),
days AS (SELECT CAST(unnest(range(0, 16)) AS INTEGER) AS day)
SELECT tile_x, tile_y, a.day AS first_snapshot, b.day AS last_snapshot, count(DISTINCT id) AS visitors
FROM days a JOIN days b ON a.day <= b.day JOIN seen ON snapshot BETWEEN a.day AND b.day GROUP BY ALL
"""


def seed_reach(spark: SparkSession, root: str) -> DataFrame:
    """For every seed found in snapshot 0, the entities an infection could reach from it over all snapshots."""
    seeds = lookup_seeds(seed_ids(common.index_cases(spark, root)), common.entities(spark, root))
    return reach.seed_reach(tiled_snapshots(common.clean(spark, root)), seeds, common.STEPS, common.PARAMS.distance)


def _reach_ctes() -> list[str]:
    ctes = [CLEAN_CTE, entities_cte("ent0", 0), """
c_start AS (SELECT id AS seed, id FROM ent0 WHERE id IN (SELECT id FROM index_cases))"""]
    before = "c_start"
    for k in range(16):
        if k:
            ctes.append(entities_cte(f"ent{k}", k))
        ctes.append(f"""
c{k} AS MATERIALIZED (
  SELECT seed, id FROM {before}
  UNION
  SELECT c.seed, e.id FROM {before} c JOIN ent{k} p ON p.id = c.id
  JOIN ent{k} e ON abs(e.tile_x - p.tile_x) <= 10 AND abs(e.tile_y - p.tile_y) <= 10)""")
        before = f"c{k}"
    return ctes


SEED_REACH_SQL = with_clause(*_reach_ctes()) + f"""
, sizes AS ({" UNION ALL ".join(f"SELECT seed, {k} AS step, count(*) AS n FROM c{k} GROUP BY seed" for k in range(16))})
, grown AS (SELECT *, n > lag(n, 1, 1) OVER (PARTITION BY seed ORDER BY step) AS grew FROM sizes)
SELECT seed AS id, max(n) FILTER (WHERE step = 0) - 1 AS direct, max(n) - 1 AS reached, CAST(max(step) FILTER (WHERE grew) AS INTEGER) AS last_snapshot
FROM grown GROUP BY seed
"""
