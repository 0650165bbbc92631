"""Shared pieces of the DuckDB SQL that the jobs are tested against.

The SQL restates each job's result in plain SQL over the raw
tables, registered as views under their own names. It is independent of
the Spark code: plain window functions for the de-duplication and plain
``BETWEEN`` joins for the zones, so it checks the cell-based range join and
the aggregation tricks of the jobs.
"""

from __future__ import annotations

import math

from gridtrace.functions.geo import tile_step_degrees

AS_OF = "TIMESTAMPTZ '2026-05-04 00:00:00+00'"

VALID_WHERE = """
    id IS NOT NULL AND snapshot IS NOT NULL AND observed_at IS NOT NULL
    AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND isfinite(latitude) AND isfinite(longitude)
    AND abs(latitude) <= 90 AND abs(longitude) <= 180
    AND NOT (latitude = 0 AND longitude = 0)"""

CLEAN_LABEL = "CASE WHEN lower(trim({c})) = '' THEN NULL ELSE lower(trim({c})) END"

CLEAN_CTE = f"""
valid AS (
  SELECT id, snapshot, observed_at, received_at, latitude, longitude,
         {CLEAN_LABEL.format(c="colony")} AS colony, source
  FROM rat_positions WHERE {VALID_WHERE}
),
clean AS (
  SELECT id, snapshot, observed_at, received_at, latitude, longitude, colony, source
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id, snapshot
      ORDER BY observed_at DESC, received_at DESC NULLS LAST, latitude, longitude,
               colony NULLS LAST, source NULLS LAST) AS rn
    FROM valid)
  WHERE rn = 1
)"""

CASES_CTE = """
cases AS (
  SELECT id, infectedDate, deadDate, recoveredDate
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id ORDER BY infectedDate NULLS LAST, deadDate NULLS LAST, recoveredDate NULLS LAST) AS rn
    FROM case_state WHERE id IS NOT NULL)
  WHERE rn = 1
)"""


def step_literal(tile_m: float) -> str:
    return repr(tile_step_degrees(tile_m))


def entities_cte(name: str, snapshot: int, tile_m: float = 1.0) -> str:
    """Snapshot entities on the snapshot's own grid, as CTE ``name``."""
    s = step_literal(tile_m)
    return f"""
{name} AS (
  SELECT p.id, p.latitude, p.longitude,
         CAST(floor((p.latitude - o.lat0) / {s}) AS INTEGER) AS tile_x,
         CAST(floor((p.longitude - o.lon0) / {s}) AS INTEGER) AS tile_y,
         CAST(NULL AS TIMESTAMPTZ) AS infectedDate,
         CAST(NULL AS TIMESTAMPTZ) AS deadDate,
         CAST(NULL AS TIMESTAMPTZ) AS recoveredDate
  FROM (SELECT id, latitude, longitude FROM clean WHERE snapshot = {snapshot}) p,
       (SELECT min(latitude) AS lat0, min(longitude) AS lon0 FROM clean WHERE snapshot = {snapshot}) o
)"""


def u(tag: str, seed: int = 3, ident: str = "id") -> str:
    """The keyed uniform draw of (seed, tag, id)."""
    return (
        f"((CAST(CAST(('0x' || substr(md5('{seed}:{tag}:' || CAST({ident} AS VARCHAR)), 1, 13)) AS BIGINT) AS DOUBLE)"
        f" + CAST(0.5 AS DOUBLE)) / CAST(4503599627370496 AS DOUBLE))"
    )


def gamma(prefix: str, whole: int, half: bool, scale: float, seed: int = 3, ident: str = "id") -> str:
    terms = " + ".join(f"-ln({u(f'{prefix}:{j}', seed, ident)})" for j in range(1, whole + 1))
    if half:
        c = f"cos(CAST({2 * math.pi!r} AS DOUBLE) * {u(f'{prefix}:c', seed, ident)})"
        terms = f"{terms} + (-ln({u(f'{prefix}:h', seed, ident)})) * ({c} * {c})"
    return f"(CAST({scale!r} AS DOUBLE) * ({terms}))"


DEATH_DAYS = gamma("dead", 18, False, 1.0)
RECOVERY_DAYS = gamma("rec", 21, True, 1.2)


def outcome_columns(inf: str = "infectedDate", p_death: float = 0.05, seed: int = 3) -> str:
    """deadDate and recoveredDate drawn from the infection time."""
    t = f"CAST(floor(epoch_us({inf}) / 1000000) AS BIGINT)"
    dies = f"({u('fate', seed)} <= CAST({p_death!r} AS DOUBLE))"
    dead = f"to_timestamp({t} + CAST(floor({DEATH_DAYS} * 86400) AS BIGINT))"
    rec = f"to_timestamp({t} + CAST(floor({RECOVERY_DAYS} * 86400) AS BIGINT))"
    return (
        f"CASE WHEN {inf} IS NULL THEN NULL WHEN {dies} THEN {dead} END AS deadDate, "
        f"CASE WHEN {inf} IS NULL THEN NULL WHEN NOT {dies} THEN {rec} END AS recoveredDate"
    )


def active(as_of: str = AS_OF, prefix: str = "") -> str:
    return (
        f"({prefix}deadDate IS NULL OR {prefix}deadDate >= {as_of}) AND "
        f"({prefix}recoveredDate IS NULL OR {prefix}recoveredDate >= {as_of})"
    )


def with_clause(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


def recursive_clause(*ctes: str) -> str:
    return "WITH RECURSIVE " + ",".join(ctes) + "\n"


def refreshed_cte(name: str, entities: str, cases: str = "cases") -> str:
    return f"""
{name} AS (
  SELECT c.id, e.latitude, e.longitude, e.tile_x, e.tile_y, c.infectedDate, c.deadDate, c.recoveredDate
  FROM {cases} c JOIN {entities} e ON c.id = e.id
)"""


def zones_cte(name: str, refreshed: str, distance: int = 10, as_of: str = AS_OF) -> str:
    return f"""
{name} AS (
  SELECT DISTINCT tile_x - {distance} AS x_min, tile_x + {distance} AS x_max,
                  tile_y - {distance} AS y_min, tile_y + {distance} AS y_max
  FROM {refreshed} WHERE {active(as_of)}
)"""


def susceptible_cte(name: str, entities: str, cases: str = "cases") -> str:
    return f"""
{name} AS (SELECT * FROM {entities} e WHERE e.id NOT IN (SELECT id FROM {cases}))"""


def new_cases_cte(
    name: str, susceptible: str, zones: str, as_of: str = AS_OF, step: int = 0, p: float = 0.25, seed: int = 3
) -> str:
    return f"""
{name}_hit AS (
  SELECT s.id, s.latitude, s.longitude, s.tile_x, s.tile_y,
         to_timestamp(CAST(floor(epoch_us({as_of}) / 1000000) AS BIGINT)) AS infectedDate
  FROM {susceptible} s
  WHERE {u(f'gate:{step}', seed, 's.id')} <= CAST({p!r} AS DOUBLE)
    AND EXISTS (SELECT 1 FROM {zones} z
                WHERE s.tile_x BETWEEN z.x_min AND z.x_max AND s.tile_y BETWEEN z.y_min AND z.y_max)
),
{name} AS (
  SELECT id, latitude, longitude, tile_x, tile_y, infectedDate, {outcome_columns()}
  FROM {name}_hit
)"""


def updated_cte(name: str = "updated", snapshot: int = 0) -> list[str]:
    """The CTE chain of one update step on the case table; ends in ``name``."""
    return [
        CLEAN_CTE,
        CASES_CTE,
        entities_cte("ent", snapshot),
        refreshed_cte("old", "ent"),
        susceptible_cte("sus", "ent"),
        zones_cte("zones", "old"),
        new_cases_cte("fresh", "sus", "zones"),
        f"""
{name} AS (SELECT * FROM old UNION ALL SELECT * FROM fresh)""",
    ]


def utc(ts: str) -> str:
    return f"timezone('UTC', {ts})"
