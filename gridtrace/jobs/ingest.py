"""Jobs that read, validate, de-duplicate and persist the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrace import schemas
from gridtrace.jobs import common
from gridtrace.jobs.sqlparts import CASES_CTE, CLEAN_CTE, CLEAN_LABEL, VALID_WHERE, entities_cte, with_clause
from gridtrace.operators import colonies as colony_ops
from gridtrace.operators import movement, quality
from gridtrace.operators.grid import select_seed_cohort as seed_cohort
from gridtrace.session import fresh_dir
from gridtrace.sources import hourly, positions, store
from gridtrace.sources.cases import seed_ids


def ingest_positions(spark: SparkSession, root: str) -> DataFrame:
    """Validate raw pings, write quarantine and clean tables, return the clean one."""
    out = fresh_dir(spark, "ingest")
    clean, _ = positions.ingest_positions(
        spark, common.table_path(root, "rat_positions"), f"{out}/clean_positions", f"{out}/quarantine"
    )
    return clean


INGEST_POSITIONS_SQL = with_clause(CLEAN_CTE) + "SELECT * FROM clean"


def load_positions_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Load all pings hour by hour into a new clean table; return what each hour added and corrected per snapshot."""
    table = f"{fresh_dir(spark, 'hourly')}/positions"
    hourly.load_hours(spark, common.raw_positions(spark, root), table)
    return hourly.changes_per_hour(spark, table)


LOAD_POSITIONS_HOURLY_SQL = with_clause(CLEAN_CTE) + """
, pings AS (SELECT *, to_timestamp(floor(epoch_us(received_at) / 3600000000) * 3600) AS received_hour FROM valid),
after AS (
  SELECT h.id, h.snapshot, h.received_hour,
         first(struct_pack(o := p.observed_at, r := p.received_at, a := p.latitude, b := p.longitude, c := p.colony, s := p.source)
               ORDER BY p.observed_at DESC, p.received_at DESC NULLS LAST, p.latitude, p.longitude, p.colony NULLS LAST, p.source NULLS LAST) AS best
  FROM (SELECT DISTINCT id, snapshot, received_hour FROM pings) h
  JOIN pings p ON p.id = h.id AND p.snapshot = h.snapshot AND p.received_hour <= h.received_hour
  GROUP BY h.id, h.snapshot, h.received_hour),
steps AS (SELECT *, lag(best) OVER (PARTITION BY id, snapshot ORDER BY received_hour) AS before FROM after)
SELECT received_hour, snapshot, count(*) FILTER (WHERE before IS NULL) AS added, count(*) FILTER (WHERE before IS NOT NULL) AS corrected
FROM steps WHERE best IS DISTINCT FROM before GROUP BY received_hour, snapshot
"""


def quarantine_positions(spark: SparkSession, root: str) -> DataFrame:
    """Every invalid ping with the first validation rule it breaks."""
    return positions.quarantine_positions(common.raw_positions(spark, root))


QUARANTINE_POSITIONS_SQL = f"""
SELECT *, CASE
    WHEN id IS NULL OR snapshot IS NULL OR observed_at IS NULL THEN 'missing_key'
    WHEN latitude IS NULL OR longitude IS NULL THEN 'missing_coordinate'
    WHEN NOT isfinite(latitude) OR NOT isfinite(longitude) THEN 'non_finite'
    WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'out_of_range'
    ELSE 'null_island' END AS reason
FROM rat_positions
WHERE NOT ({VALID_WHERE})
"""


def load_case_state(spark: SparkSession, root: str) -> DataFrame:
    """The case table: saved case state resolved to one row per id."""
    return common.cases(spark, root)


LOAD_CASE_STATE_SQL = with_clause(CASES_CTE) + "SELECT * FROM cases"


def load_seed_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reported seed ids with their first report time."""
    return seed_ids(common.index_cases(spark, root))


LOAD_SEED_IDS_SQL = """
SELECT id, min(reported_at) AS first_reported_at FROM index_cases WHERE id IS NOT NULL GROUP BY id
"""


def write_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Overwrite a positions table with snapshot 0's clean positions; read it back."""
    path = f"{fresh_dir(spark, 'positions')}/positions"
    snap = common.clean(spark, root).filter(F.col("snapshot") == common.FIRST_SNAPSHOT)
    store.write_snapshot(snap, path)
    return spark.read.schema(schemas.POSITIONS).parquet(path)


WRITE_SNAPSHOT_SQL = with_clause(CLEAN_CTE) + "SELECT id, latitude, longitude FROM clean WHERE snapshot = 0"

def scan_positions(spark: SparkSession, root: str) -> DataFrame:
    """Store snapshot 0's clean positions as a positions table, then scan it as tiled entities."""
    path = f"{fresh_dir(spark, 'positions')}/positions"
    snap = common.clean(spark, root).filter(F.col("snapshot") == common.FIRST_SNAPSHOT)
    store.write_snapshot(snap, path)
    return store.scan_positions(spark, path)


SCAN_POSITIONS_SQL = with_clause(CLEAN_CTE, entities_cte("ent", 0)) + "SELECT * FROM ent"


def scan_cases(spark: SparkSession, root: str) -> DataFrame:
    """Save the case table as one step's state, then scan that state back."""
    state_root = fresh_dir(spark, "case-state")
    path = store.write_case_state(common.cases(spark, root), state_root, 0)
    return store.scan_cases(spark, path)


SCAN_CASES_SQL = with_clause(CASES_CTE) + "SELECT id, infectedDate, deadDate, recoveredDate FROM cases"


SEED_COHORT_BELOW = 7300010000000


def select_seed_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Ids below a threshold as the seed cohort, written as a seed-id table."""
    k = SEED_COHORT_BELOW
    cohort = seed_cohort(common.raw_positions(spark, root).filter(F.col("id").isNotNull()), k)
    if k <= 0:
        return spark.createDataFrame([], schemas.SEED_IDS)
    path = f"{fresh_dir(spark, 'seeds')}/seed_ids"
    store.write_snapshot(cohort, path)
    return spark.read.schema(schemas.SEED_IDS).parquet(path)


SELECT_SEED_COHORT_SQL = f"SELECT DISTINCT id FROM rat_positions WHERE id IS NOT NULL AND id < {SEED_COHORT_BELOW}"


def late_pings(spark: SparkSession, root: str) -> DataFrame:
    """Valid pings, late pings and the longest delay per snapshot and source."""
    return movement.late_pings(common.raw_positions(spark, root))


LATE_PINGS_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM rat_positions WHERE {VALID_WHERE} AND received_at IS NOT NULL)
SELECT snapshot, source, count(*) AS pings,
       CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(observed_at) > 21600000000) AS BIGINT) AS late,
       CAST(floor(max(epoch_us(received_at) - epoch_us(observed_at)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM v GROUP BY snapshot, source
"""


def positions_per_colony(spark: SparkSession, root: str) -> DataFrame:
    """Clean pings and entities per registered colony, unmatched labels apart."""
    return colony_ops.positions_per_colony(common.clean(spark, root), common.colonies(spark, root))


POSITIONS_PER_COLONY_SQL = with_clause(
    CLEAN_CTE,
    f"""
reg AS (SELECT {CLEAN_LABEL.format(c='colony')} AS k, colony, {CLEAN_LABEL.format(c='district')} AS district
        FROM colonies)""",
) + """
SELECT r.colony, r.district, CAST(count(c.id) AS BIGINT) AS pings, CAST(count(DISTINCT c.id) AS BIGINT) AS entities
FROM reg r LEFT JOIN clean c ON c.colony = r.k
GROUP BY r.colony, r.district
UNION ALL
SELECT NULL, NULL, CAST(count(*) AS BIGINT), CAST(count(DISTINCT id) AS BIGINT)
FROM clean WHERE colony IS NULL OR colony NOT IN (SELECT k FROM reg WHERE k IS NOT NULL)
HAVING count(*) > 0
"""


def validate_case_state(spark: SparkSession, root: str) -> DataFrame:
    """Case-table rows that break an outcome rule, written to a quarantine table."""
    flagged = quality.validate_case_state(common.cases(spark, root))
    path = f"{fresh_dir(spark, 'case-quarantine')}/flagged_cases"
    flagged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


VALIDATE_CASE_STATE_SQL = with_clause(CASES_CTE) + """
SELECT id, 'no_infection_date' AS problem FROM cases WHERE infectedDate IS NULL
UNION ALL
SELECT id, 'both_end_dates' FROM cases WHERE deadDate IS NOT NULL AND recoveredDate IS NOT NULL
UNION ALL
SELECT id, 'end_before_infection' FROM cases
WHERE infectedDate IS NOT NULL AND (deadDate < infectedDate OR recoveredDate < infectedDate)
"""


def case_state_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Ids whose saved case rows disagree."""
    return quality.case_state_conflicts(common.raw_cases(spark, root))


CASE_STATE_CONFLICTS_SQL = """
WITH v AS (
  SELECT id, infectedDate, deadDate, recoveredDate, count(*) AS n
  FROM case_state WHERE id IS NOT NULL GROUP BY ALL)
SELECT id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions,
       min(infectedDate) AS first_infected, max(infectedDate) AS last_infected
FROM v GROUP BY id HAVING count(*) >= 2
"""
