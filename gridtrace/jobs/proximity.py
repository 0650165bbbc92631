"""Jobs on zones around active cases and on who stands near whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrace.jobs import common
from gridtrace.jobs.sqlparts import (
    CASES_CTE,
    CLEAN_CTE,
    active,
    entities_cte,
    recursive_clause,
    refreshed_cte,
    susceptible_cte,
    with_clause,
    zones_cte,
)
from gridtrace.operators import cases as case_ops
from gridtrace.operators import colonies as colony_ops
from gridtrace.operators import clusters, proximity, traps

_BASE = [CLEAN_CTE, CASES_CTE, entities_cte("ent", 0), refreshed_cte("old", "ent"), susceptible_cte("sus", "ent")]
_ZONES = [*_BASE, zones_cte("zones", "old")]


def _inputs(spark: SparkSession, root: str):
    ent = common.entities(spark, root)
    table = common.cases(spark, root)
    old = case_ops.refresh_positions(table, ent)
    sus = case_ops.susceptible_entities(ent, table)
    return ent, old, sus


def _zones(spark: SparkSession, root: str):
    ent, old, sus = _inputs(spark, root)
    zones = proximity.infection_zones(old, common.PARAMS.distance, common.AS_OF)
    return ent, old, sus, zones


def infection_zones(spark: SparkSession, root: str) -> DataFrame:
    """Distinct boxes of 10 tiles around the active cases of snapshot 0."""
    return _zones(spark, root)[3]


INFECTION_ZONES_SQL = with_clause(*_ZONES) + "SELECT * FROM zones"


def points_in_zones(spark: SparkSession, root: str) -> DataFrame:
    """Every (susceptible, zone) pair with the susceptible inside the zone."""
    _, _, sus, zones = _zones(spark, root)
    return proximity.points_in_zones(sus, zones, common.PARAMS.distance)


POINTS_IN_ZONES_SQL = with_clause(*_ZONES) + """
SELECT s.id, s.tile_x, s.tile_y, z.x_min, z.x_max, z.y_min, z.y_max
FROM sus s JOIN zones z ON s.tile_x BETWEEN z.x_min AND z.x_max AND s.tile_y BETWEEN z.y_min AND z.y_max
"""


def exposed_entities(spark: SparkSession, root: str) -> DataFrame:
    """Susceptibles of snapshot 0 inside at least one zone, unsampled."""
    _, _, sus, zones = _zones(spark, root)
    return proximity.exposed_entities(sus, zones, common.PARAMS.distance)


EXPOSED_ENTITIES_SQL = with_clause(*_ZONES) + """
SELECT * FROM sus s WHERE EXISTS (
  SELECT 1 FROM zones z WHERE s.tile_x BETWEEN z.x_min AND z.x_max AND s.tile_y BETWEEN z.y_min AND z.y_max)
"""


def exposure_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per exposed susceptible, the number of zones covering it."""
    _, _, sus, zones = _zones(spark, root)
    return proximity.exposure_counts(sus, zones, common.PARAMS.distance)


EXPOSURE_COUNTS_SQL = with_clause(*_ZONES) + """
SELECT s.id, s.tile_x, s.tile_y, count(*) AS zones
FROM sus s JOIN zones z ON s.tile_x BETWEEN z.x_min AND z.x_max AND s.tile_y BETWEEN z.y_min AND z.y_max
GROUP BY s.id, s.tile_x, s.tile_y
"""


def case_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Per active case of snapshot 0, the susceptibles inside its box."""
    _, old, sus = _inputs(spark, root)
    act = case_ops.active_cases(old, common.AS_OF)
    return proximity.case_contacts(act, sus, common.PARAMS.distance)


CASE_CONTACTS_SQL = with_clause(*_BASE) + f"""
SELECT c.id, c.tile_x, c.tile_y, count(s.id) AS contacts
FROM (SELECT * FROM old WHERE {active()}) c
LEFT JOIN sus s ON s.tile_x BETWEEN c.tile_x - 10 AND c.tile_x + 10 AND s.tile_y BETWEEN c.tile_y - 10 AND c.tile_y + 10
GROUP BY c.id, c.tile_x, c.tile_y
"""


def contact_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of snapshot 0 entities on the same or adjacent 1 m tiles."""
    return proximity.contact_pairs(common.entities(spark, root), distance=1)


CONTACT_PAIRS_SQL = with_clause(CLEAN_CTE, entities_cte("ent", 0)) + """
SELECT a.id AS id_a, b.id AS id_b, b.tile_x - a.tile_x AS dx, b.tile_y - a.tile_y AS dy
FROM ent a JOIN ent b ON a.id < b.id AND abs(b.tile_x - a.tile_x) <= 1 AND abs(b.tile_y - a.tile_y) <= 1
"""


def nearest_active_case(spark: SparkSession, root: str) -> DataFrame:
    """Per susceptible, the nearest active case in tiles and its id."""
    _, old, sus = _inputs(spark, root)
    act = case_ops.active_cases(old, common.AS_OF)
    return proximity.nearest_active_case(sus, act)


NEAREST_ACTIVE_CASE_SQL = with_clause(*_BASE) + f"""
, d AS (
  SELECT s.id, c.id AS cid, greatest(abs(s.tile_x - c.tile_x), abs(s.tile_y - c.tile_y)) AS dist
  FROM sus s, (SELECT * FROM old WHERE {active()}) c
), best AS (
  SELECT id, cid, dist, row_number() OVER (PARTITION BY id ORDER BY dist, cid) AS rn FROM d
)
SELECT s.id, b.cid AS nearest_case_id, CAST(b.dist AS INTEGER) AS tile_distance
FROM sus s LEFT JOIN (SELECT * FROM best WHERE rn = 1) b ON s.id = b.id
"""


def area_at_risk(spark: SparkSession, root: str) -> DataFrame:
    """Zones of snapshot 0, the tiles their union covers and the occupied ones."""
    ent, _, _, zones = _zones(spark, root)
    return proximity.area_at_risk(zones, ent, common.PARAMS.distance)


AREA_AT_RISK_SQL = with_clause(*_ZONES) + """
, cover AS (
  SELECT DISTINCT t.x, u.y FROM zones z, range(z.x_min, z.x_max + 1) t(x), range(z.y_min, z.y_max + 1) u(y)
)
SELECT (SELECT count(*) FROM zones) AS zones,
       (SELECT count(*) FROM cover) AS covered_tiles,
       (SELECT count(*) FROM (SELECT DISTINCT tile_x, tile_y FROM ent) e
         WHERE EXISTS (SELECT 1 FROM zones z
                       WHERE e.tile_x BETWEEN z.x_min AND z.x_max AND e.tile_y BETWEEN z.y_min AND z.y_max))
         AS occupied_tiles
"""


def zone_exposure_share(spark: SparkSession, root: str) -> DataFrame:
    """Per colony, the share of snapshot 0 susceptibles standing in a zone."""
    _, _, sus, zones = _zones(spark, root)
    exposed = proximity.exposed_entities(sus, zones, common.PARAMS.distance)
    colony_of = common.clean(spark, root).filter(F.col("snapshot") == common.FIRST_SNAPSHOT)
    return colony_ops.zone_exposure_share(sus, exposed, colony_of)


ZONE_EXPOSURE_SHARE_SQL = with_clause(*_ZONES) + """
, flagged AS (
  SELECT s.id, p.colony,
         EXISTS (SELECT 1 FROM zones z WHERE s.tile_x BETWEEN z.x_min AND z.x_max
                                        AND s.tile_y BETWEEN z.y_min AND z.y_max) AS hit
  FROM sus s JOIN (SELECT id, colony FROM clean WHERE snapshot = 0) p ON s.id = p.id
)
SELECT colony, count(*) AS susceptibles, count(*) FILTER (WHERE hit) AS exposed,
       CAST(count(*) FILTER (WHERE hit) AS DOUBLE) / count(*) AS share
FROM flagged GROUP BY colony
"""


def outbreak_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Separate clusters of the active cases of snapshot 0, with the size and extent of each."""
    _, old, _ = _inputs(spark, root)
    return clusters.outbreak_clusters(case_ops.active_cases(old, common.AS_OF), common.PARAMS.distance)


OUTBREAK_CLUSTERS_SQL = recursive_clause(*_BASE, f"""
sick AS (SELECT id, tile_x, tile_y FROM old WHERE {active()})""", """
reach AS (
  SELECT id, id AS other FROM sick
  UNION
  SELECT r.id, b.id AS other FROM reach r JOIN sick a ON a.id = r.other
  JOIN sick b ON abs(a.tile_x - b.tile_x) <= 10 AND abs(a.tile_y - b.tile_y) <= 10)""") + """
SELECT cluster_id, count(*) AS cases, min(tile_x) AS x_min, max(tile_x) AS x_max, min(tile_y) AS y_min, max(tile_y) AS y_max
FROM (SELECT id, min(other) AS cluster_id FROM reach GROUP BY id) JOIN sick USING (id) GROUP BY cluster_id
"""


def place_traps(spark: SparkSession, root: str) -> DataFrame:
    """Traps that together reach every active case of snapshot 0, the most useful first."""
    _, old, _ = _inputs(spark, root)
    return traps.place_traps(case_ops.active_cases(old, common.AS_OF), common.PARAMS.distance)
