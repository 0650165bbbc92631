"""Jobs on the case table: status, refresh, seeds and per-colony breakdowns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrace import schemas
from gridtrace.jobs import common
from gridtrace.jobs.sqlparts import (
    AS_OF,
    CASES_CTE,
    CLEAN_CTE,
    CLEAN_LABEL,
    active,
    entities_cte,
    outcome_columns,
    refreshed_cte,
    with_clause,
)
from gridtrace.operators import cases as case_ops
from gridtrace.operators import colonies as colony_ops
from gridtrace.operators import reports
from gridtrace.operators.outcomes import assign_outcomes as draw_outcomes
from gridtrace.plans import update
from gridtrace.sources.cases import case_rows, seed_ids

STATUS_AS_OF = dt.datetime(2026, 5, 8, tzinfo=dt.timezone.utc)


def active_cases(spark: SparkSession, root: str) -> DataFrame:
    """Cases neither dead nor recovered at the start of the first snapshot."""
    return case_ops.active_cases(common.cases(spark, root), common.AS_OF)


ACTIVE_CASES_SQL = with_clause(CASES_CTE) + f"SELECT * FROM cases WHERE {active()}"


def refresh_positions(spark: SparkSession, root: str) -> DataFrame:
    """Cases moved to their snapshot 1 positions; cases absent from it drop out."""
    return case_ops.refresh_positions(common.cases(spark, root), common.entities(spark, root, common.NEXT_SNAPSHOT))


REFRESH_POSITIONS_SQL = with_clause(CLEAN_CTE, CASES_CTE, entities_cte("ent", 1), refreshed_cte("r", "ent")) + (
    "SELECT * FROM r"
)


def refresh_positions_keep_missing(spark: SparkSession, root: str) -> DataFrame:
    """Cases moved to snapshot 1; cases missing from it stay with no position."""
    return case_ops.refresh_positions(
        common.cases(spark, root), common.entities(spark, root, common.NEXT_SNAPSHOT), keep_missing=True
    )


REFRESH_POSITIONS_KEEP_MISSING_SQL = with_clause(CLEAN_CTE, CASES_CTE, entities_cte("ent", 1)) + """
SELECT c.id, e.latitude, e.longitude, e.tile_x, e.tile_y, c.infectedDate, c.deadDate, c.recoveredDate
FROM cases c LEFT JOIN ent e ON c.id = e.id
"""


def susceptible_entities(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot 0 entities that have never been cases."""
    return case_ops.susceptible_entities(common.entities(spark, root), common.cases(spark, root))


SUSCEPTIBLE_ENTITIES_SQL = with_clause(CLEAN_CTE, CASES_CTE, entities_cte("ent", 0)) + """
SELECT * FROM ent WHERE id NOT IN (SELECT id FROM cases)
"""


def lookup_seeds(spark: SparkSession, root: str) -> DataFrame:
    """Entity rows of the reported seeds found in snapshot 0."""
    return case_ops.lookup_seeds(common.index_cases(spark, root), common.entities(spark, root))


LOOKUP_SEEDS_SQL = with_clause(CLEAN_CTE, entities_cte("ent", 0)) + """
SELECT * FROM ent WHERE id IN (SELECT id FROM index_cases WHERE id IS NOT NULL)
"""


def unknown_seed_ids(spark: SparkSession, root: str) -> DataFrame:
    """Reported seed ids with no valid position in snapshot 0."""
    return colony_ops.unknown_seed_ids(common.index_cases(spark, root), common.entities(spark, root))


UNKNOWN_SEED_IDS_SQL = with_clause(CLEAN_CTE, entities_cte("ent", 0)) + """
SELECT id, count(*) AS reports FROM index_cases
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM ent) GROUP BY id
"""


def seed_reports_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Seed reports, distinct seeds and seeds located, per reporting source."""
    return colony_ops.seed_reports_by_source(common.index_cases(spark, root), common.entities(spark, root))


SEED_REPORTS_BY_SOURCE_SQL = with_clause(CLEAN_CTE, entities_cte("ent", 0)) + f"""
SELECT {CLEAN_LABEL.format(c='reported_by')} AS reported_by, count(*) AS reports, count(DISTINCT id) AS seeds,
       count(DISTINCT CASE WHEN id IN (SELECT id FROM ent) THEN id END) AS located
FROM index_cases WHERE id IS NOT NULL GROUP BY 1
"""


def dropped_cases(spark: SparkSession, root: str) -> DataFrame:
    """Cases that the next snapshot loses because they are not seen in it."""
    ent = common.entities(spark, root, common.NEXT_SNAPSHOT)
    return common.cases(spark, root).join(ent.select("id"), "id", "left_anti")


DROPPED_CASES_SQL = with_clause(CLEAN_CTE, CASES_CTE, entities_cte("ent", 1)) + """
SELECT * FROM cases WHERE id NOT IN (SELECT id FROM ent)
"""


def initial_cases(spark: SparkSession, root: str) -> DataFrame:
    """Seeds found in snapshot 0, infected a day earlier, with drawn end dates."""
    seeds = seed_ids(common.index_cases(spark, root))
    return update.initial_cases(seeds, common.entities(spark, root), common.AS_OF, common.PARAMS)


INITIAL_CASES_CTE = f"""
seeds AS (
  SELECT id, latitude, longitude, tile_x, tile_y, {AS_OF} - INTERVAL 1 DAY AS infectedDate
  FROM ent WHERE id IN (SELECT id FROM index_cases WHERE id IS NOT NULL)
),
initial AS (
  SELECT id, latitude, longitude, tile_x, tile_y, infectedDate, {outcome_columns()} FROM seeds
)"""

INITIAL_CASES_SQL = with_clause(CLEAN_CTE, entities_cte("ent", 0), INITIAL_CASES_CTE) + "SELECT * FROM initial"


def append_cases(spark: SparkSession, root: str) -> DataFrame:
    """Initial cases stacked on the case table, every row kept."""
    first = case_rows(initial_cases(spark, root))
    return case_ops.append_cases(first, common.cases(spark, root))


APPEND_CASES_SQL = with_clause(CLEAN_CTE, CASES_CTE, entities_cte("ent", 0), INITIAL_CASES_CTE) + """
SELECT id, infectedDate, deadDate, recoveredDate FROM initial
UNION ALL
SELECT * FROM cases
"""


def assign_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """A drawn death or recovery date for every case of the case table."""
    return draw_outcomes(common.cases(spark, root), common.PARAMS.p_death, common.PARAMS.seed).select(
        *schemas.CASE_COLUMNS
    )


ASSIGN_OUTCOMES_SQL = with_clause(CASES_CTE) + f"""
SELECT id, infectedDate, {outcome_columns()} FROM cases
"""


def case_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Cases per status (active, dead, recovered) on 2026-05-08."""
    return reports.case_status_summary(common.cases(spark, root), STATUS_AS_OF)


def status_sql(as_of: str) -> str:
    return f"""CASE
    WHEN deadDate < {as_of} AND (recoveredDate IS NULL OR recoveredDate >= {as_of} OR recoveredDate >= deadDate)
      THEN 'dead'
    WHEN recoveredDate < {as_of} THEN 'recovered'
    ELSE 'active' END"""


CASE_STATUS_SUMMARY_SQL = with_clause(CASES_CTE) + f"""
SELECT {status_sql("TIMESTAMPTZ '2026-05-08 00:00:00+00'")} AS status, count(*) AS cases FROM cases GROUP BY 1
"""


def _first_snapshot_colonies(spark: SparkSession, root: str) -> DataFrame:
    return common.clean(spark, root).filter(F.col("snapshot") == common.FIRST_SNAPSHOT).select("id", "colony")


def cases_per_colony(spark: SparkSession, root: str) -> DataFrame:
    """Cases and active cases per colony of the entities in snapshot 0."""
    return colony_ops.cases_per_colony(common.cases(spark, root), _first_snapshot_colonies(spark, root), common.AS_OF)


_PER_COLONY = f"""
per_colony AS (
  SELECT p.colony, count(*) AS cases, count(*) FILTER (WHERE {active(prefix='c.')}) AS active
  FROM cases c JOIN (SELECT id, colony FROM clean WHERE snapshot = 0) p ON c.id = p.id
  GROUP BY p.colony
)"""

CASES_PER_COLONY_SQL = with_clause(CLEAN_CTE, CASES_CTE, _PER_COLONY) + "SELECT * FROM per_colony"


def cases_per_district(spark: SparkSession, root: str) -> DataFrame:
    """Cases and active cases per district, through each entity's colony in snapshot 0."""
    per_colony = cases_per_colony(spark, root)
    return colony_ops.cases_per_district(per_colony, common.colonies(spark, root))


CASES_PER_DISTRICT_SQL = with_clause(CLEAN_CTE, CASES_CTE, _PER_COLONY) + f"""
SELECT r.district, CAST(sum(p.cases) AS BIGINT) AS cases, CAST(sum(p.active) AS BIGINT) AS active
FROM per_colony p
LEFT JOIN (SELECT {CLEAN_LABEL.format(c='colony')} AS k, {CLEAN_LABEL.format(c='district')} AS district
           FROM colonies) r ON p.colony = r.k
GROUP BY r.district
"""
