"""Jobs around the outbreak update: new cases, the updated case table,
per-tile reports, persisted state and the multi-snapshot run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtrace.jobs import common
from gridtrace.jobs.cases import INITIAL_CASES_CTE
from gridtrace.jobs.sqlparts import (
    CASES_CTE,
    CLEAN_CTE,
    active,
    entities_cte,
    new_cases_cte,
    recursive_clause,
    refreshed_cte,
    step_literal,
    susceptible_cte,
    updated_cte,
    with_clause,
    zones_cte,
)
from gridtrace.operators import cases as case_ops
from gridtrace.operators import reports
from gridtrace.operators.grid import assign_tiles
from gridtrace.operators.movement import tiled_snapshots
from gridtrace.plans import chains, forecast, update
from gridtrace.session import code_digest, fresh_dir, stable_dir
from gridtrace.sources import store
from gridtrace.sources.cases import case_rows, case_table, seed_ids

_BASE = [CLEAN_CTE, CASES_CTE, entities_cte("ent", 0), refreshed_cte("old", "ent"), susceptible_cte("sus", "ent")]


def _update(spark: SparkSession, root: str) -> DataFrame:
    ent = common.entities(spark, root)
    return update.update_cases(ent, common.cases(spark, root), common.AS_OF, 0, common.PARAMS)


def new_cases(spark: SparkSession, root: str) -> DataFrame:
    """Susceptibles of snapshot 0 infected in step 0: sampled and inside a zone."""
    ent = common.entities(spark, root)
    table = common.cases(spark, root)
    old = case_ops.refresh_positions(table, ent)
    sus = case_ops.susceptible_entities(ent, table)
    return update.new_cases(sus, old, common.AS_OF, 0, common.PARAMS)


NEW_CASES_SQL = with_clause(*_BASE, zones_cte("zones", "old"), new_cases_cte("fresh", "sus", "zones")) + (
    "SELECT * FROM fresh"
)

UPDATED_SQL_PREFIX = with_clause(*updated_cte("updated", 0))


def update_cases(spark: SparkSession, root: str) -> DataFrame:
    """The case table advanced by snapshot 0, saved as the state of step 0.

    Returns the updated cases with their positions, read from the saved
    state.
    """
    ent = common.entities(spark, root)
    updated = update.update_cases(ent, common.cases(spark, root), common.AS_OF, 0, common.PARAMS)
    state_root = f"{fresh_dir(spark, 'update')}/state"
    store.write_case_state(updated, state_root, 0)
    saved = store.read_case_state_step(spark, state_root, 0)
    return case_ops.refresh_positions(saved, ent)


UPDATE_CASES_SQL = UPDATED_SQL_PREFIX + "SELECT * FROM updated"


def total_cases(spark: SparkSession, root: str) -> DataFrame:
    """The number of cases after the step-0 update."""
    return reports.total_cases(_update(spark, root))


TOTAL_CASES_SQL = UPDATED_SQL_PREFIX + "SELECT count(*) AS total_cases FROM updated"


def cases_per_tile(spark: SparkSession, root: str) -> DataFrame:
    """All cases of the case table per tile of their snapshot 0 position."""
    ent = common.entities(spark, root)
    return reports.cases_per_tile(case_ops.refresh_positions(common.cases(spark, root), ent))


CASES_PER_TILE_SQL = with_clause(*_BASE) + "SELECT tile_x, tile_y, count(*) AS infected FROM old GROUP BY ALL"


def active_cases_per_tile(spark: SparkSession, root: str) -> DataFrame:
    """Active cases only, per tile of their snapshot 0 position."""
    ent = common.entities(spark, root)
    old = case_ops.refresh_positions(common.cases(spark, root), ent)
    return reports.cases_per_tile(case_ops.active_cases(old, common.AS_OF))


ACTIVE_CASES_PER_TILE_SQL = with_clause(*_BASE) + f"""
SELECT tile_x, tile_y, count(*) AS infected FROM old WHERE {active()} GROUP BY ALL
"""


def cases_per_tile_10m(spark: SparkSession, root: str) -> DataFrame:
    """All cases per 10 m tile of their snapshot 0 position."""
    ent = common.entities(spark, root, tile_m=10.0)
    return reports.cases_per_tile(case_ops.refresh_positions(common.cases(spark, root), ent))


CASES_PER_TILE_10M_SQL = with_clause(
    CLEAN_CTE, CASES_CTE, entities_cte("ent", 0, 10.0), refreshed_cte("old", "ent")
) + "SELECT tile_x, tile_y, count(*) AS infected FROM old GROUP BY ALL"


def cases_per_tile_after_update(spark: SparkSession, root: str) -> DataFrame:
    """Cases per tile after the step-0 update, old and new, any status."""
    return reports.cases_per_tile(_update(spark, root))


CASES_PER_TILE_AFTER_UPDATE_SQL = UPDATED_SQL_PREFIX + (
    "SELECT tile_x, tile_y, count(*) AS infected FROM updated GROUP BY ALL"
)


def tile_attack_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per occupied tile: entities, cases after the update, and their ratio."""
    ent = common.entities(spark, root)
    per_tile = ent.groupBy("tile_x", "tile_y").agg(F.count(F.lit(1)).alias("entities"))
    cases = reports.cases_per_tile(_update(spark, root)).withColumnRenamed("infected", "_c")
    joined = per_tile.join(cases, ["tile_x", "tile_y"], "left")
    return joined.select(
        "tile_x",
        "tile_y",
        "entities",
        F.coalesce(F.col("_c"), F.lit(0)).cast("long").alias("cases"),
        (F.coalesce(F.col("_c"), F.lit(0)) / F.col("entities")).alias("attack_rate"),
    )


TILE_ATTACK_RATE_SQL = UPDATED_SQL_PREFIX + """
, per_tile AS (SELECT tile_x, tile_y, count(*) AS entities FROM ent GROUP BY ALL),
c AS (SELECT tile_x, tile_y, count(*) AS n FROM updated GROUP BY ALL)
SELECT p.tile_x, p.tile_y, p.entities, CAST(coalesce(c.n, 0) AS BIGINT) AS cases,
       CAST(coalesce(c.n, 0) AS DOUBLE) / p.entities AS attack_rate
FROM per_tile p LEFT JOIN c ON p.tile_x = c.tile_x AND p.tile_y = c.tile_y
"""


def hot_tiles_top10(spark: SparkSession, root: str) -> DataFrame:
    """The ten tiles with the most cases after the update, ranked."""
    per_tile = reports.cases_per_tile(_update(spark, root))
    order = [F.col("infected").desc(), F.col("tile_x").asc(), F.col("tile_y").asc()]
    top = per_tile.orderBy(*order).limit(10)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "tile_x", "tile_y", "infected"
    )


HOT_TILES_TOP10_SQL = UPDATED_SQL_PREFIX + """
SELECT CAST(row_number() OVER (ORDER BY infected DESC, tile_x, tile_y) AS INTEGER) AS rank, tile_x, tile_y, infected
FROM (SELECT tile_x, tile_y, count(*) AS infected FROM updated GROUP BY ALL)
ORDER BY infected DESC, tile_x, tile_y LIMIT 10
"""


def write_case_state(spark: SparkSession, root: str) -> DataFrame:
    """Save the step-0 updated cases' ids and dates; return the state read back."""
    state_root = f"{fresh_dir(spark, 'case-state')}/state"
    store.write_case_state(_update(spark, root), state_root, 0)
    return store.read_case_state_step(spark, state_root, 0)


WRITE_CASE_STATE_SQL = UPDATED_SQL_PREFIX + "SELECT id, infectedDate, deadDate, recoveredDate FROM updated"


def export_reports(spark: SparkSession, root: str) -> DataFrame:
    """Write the three reports of the step-0 update; return them as one table."""
    ent = common.entities(spark, root)
    state_root = fresh_dir(spark, "reports")
    store.write_case_state(_update(spark, root), f"{state_root}/state", 0)
    saved = store.read_case_state_step(spark, f"{state_root}/state", 0)
    cases = case_ops.refresh_positions(saved, ent)
    susceptible = case_ops.susceptible_entities(ent, saved)
    folder = update.export_reports(cases, susceptible, f"{state_root}/reports", common.AS_OF)
    return update.read_reports(spark, folder)


EXPORT_REPORTS_SQL = UPDATED_SQL_PREFIX + """
, both_sides AS (
  SELECT latitude, longitude, tile_x, tile_y FROM ent WHERE id NOT IN (SELECT id FROM updated)
  UNION ALL SELECT latitude, longitude, tile_x, tile_y FROM updated
)
SELECT 'infected_tiles' AS report, tile_x, tile_y, CAST(NULL AS VARCHAR) AS dateRep, count(*) AS count,
       CAST(NULL AS DOUBLE) AS min_latitude, CAST(NULL AS DOUBLE) AS max_latitude,
       CAST(NULL AS DOUBLE) AS min_longitude, CAST(NULL AS DOUBLE) AS max_longitude,
       CAST(NULL AS INTEGER) AS min_tile_x, CAST(NULL AS INTEGER) AS max_tile_x,
       CAST(NULL AS INTEGER) AS min_tile_y, CAST(NULL AS INTEGER) AS max_tile_y
FROM updated GROUP BY tile_x, tile_y
UNION ALL
SELECT 'border_info', NULL, NULL, NULL, count(*), min(latitude), max(latitude), min(longitude), max(longitude),
       min(tile_x), max(tile_x), min(tile_y), max(tile_y)
FROM both_sides
UNION ALL
SELECT 'infecteds_history', NULL, NULL, strftime(timezone('UTC', infectedDate), '%Y-%m-%d %H:%M'), count(*),
       NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM updated GROUP BY 4
"""


def merge_new_cases(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the step-0 new cases into a stored case table; return the table."""
    target = f"{fresh_dir(spark, 'case-table')}/cases"
    common.cases(spark, root).write.mode("overwrite").parquet(target)
    fresh = case_rows(new_cases(spark, root))
    return update.merge_new_cases(spark, target, fresh)


MERGE_NEW_CASES_SQL = with_clause(*_BASE, zones_cte("zones", "old"), new_cases_cte("fresh", "sus", "zones")) + """
SELECT * FROM cases
UNION ALL
SELECT id, infectedDate, deadDate, recoveredDate FROM fresh WHERE id NOT IN (SELECT id FROM cases)
"""


def _run_root(spark: SparkSession, root: str, run_id: str | None) -> str:
    """The folder of the run: the same for the same inputs, code, settings and run id."""
    fp = store.input_fingerprint(
        spark, common.table_path(root, "rat_positions"), common.table_path(root, "index_cases")
    )
    return stable_dir(
        spark, "outbreak-run", fp, code_digest(), run_id, common.PARAMS, common.STEPS, common.HOURS_PER_STEP,
        common.AS_OF,
    )


def _run(spark: SparkSession, root: str, run_id: str | None = None) -> tuple[str, DataFrame]:
    run_root = _run_root(spark, root, run_id)
    clean = common.clean(spark, root)
    seeds = seed_ids(common.index_cases(spark, root))
    final = update.run_updates(
        spark, clean, seeds, run_root, common.AS_OF, common.STEPS, common.PARAMS, common.HOURS_PER_STEP
    )
    return run_root, final


def update_cases_run(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """The case table after updating from the seeds over all sixteen snapshots.

    Cleans the positions once (partitioned by snapshot), then runs the steps;
    each step's state and reports are saved under a run folder keyed by the
    inputs, the code, the settings and ``run_id``. Calling it again with the
    same key resumes after the last complete step (and returns at once when
    the run is complete); a new ``run_id`` starts a separate run.
    """
    return _run(spark, root, run_id)[1]


def resumed_run(spark: SparkSession, root: str, saved_cases: DataFrame, run_id: str | None = None) -> DataFrame:
    """The case table after continuing from an earlier run's saved cases over all sixteen snapshots.

    ``saved_cases`` may hold several rows for one id, and dates with or without
    a time zone; the result has the same kind. Like ``update_cases_run`` it
    resumes after the last complete step when called again with the same key.
    """
    inputs = store.input_fingerprint(spark, *(common.table_path(root, t) for t in ("rat_positions", "case_state")))
    table = case_table(saved_cases)
    run_root = stable_dir(
        spark, "resumed-run", inputs, code_digest(), run_id, common.PARAMS, common.STEPS, common.HOURS_PER_STEP, common.AS_OF, table.schema
    )
    return update.run_updates(
        spark, common.clean(spark, root), None, run_root, common.AS_OF, common.STEPS, common.PARAMS, common.HOURS_PER_STEP,
        with_reports=False, first_cases=table,
    )


def run_new_cases_per_step(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """New, total and active cases after each step of the sixteen-snapshot run."""
    run_root, _ = _run(spark, root, run_id)
    return update.step_summary(spark, run_root, common.AS_OF, common.STEPS, common.HOURS_PER_STEP)


def run_chain(steps: int = 16, first_cases: str | None = None) -> list[str]:
    """The CTEs of a run's steps; it starts from the seeds or from the table ``first_cases``."""
    ctes = [CLEAN_CTE]
    for k in range(steps):
        as_of = f"(TIMESTAMPTZ '2026-05-04 00:00:00+00' + INTERVAL {6 * k} HOUR)"
        ctes.append(entities_cte(f"ent{k}", k))
        if k == 0 and first_cases:
            ctes.append(f"\ntable0 AS (SELECT * FROM {first_cases})")
        elif k == 0:
            init = INITIAL_CASES_CTE.replace("FROM ent ", "FROM ent0 ")
            ctes.append(init)
            ctes.append("\ntable0 AS (SELECT id, infectedDate, deadDate, recoveredDate FROM initial)")
        else:
            ctes.append(f"\ntable{k} AS (SELECT id, infectedDate, deadDate, recoveredDate FROM upd{k - 1})")
        ctes.append(refreshed_cte(f"old{k}", f"ent{k}", f"table{k}"))
        ctes.append(susceptible_cte(f"sus{k}", f"ent{k}", f"table{k}"))
        ctes.append(zones_cte(f"zones{k}", f"old{k}", 10, as_of))
        ctes.append(new_cases_cte(f"fresh{k}", f"sus{k}", f"zones{k}", as_of, k))
        ctes.append(f"\nupd{k} AS (SELECT * FROM old{k} UNION ALL SELECT * FROM fresh{k})")
    return ctes


UPDATE_CASES_RUN_SQL = with_clause(*run_chain()) + "SELECT * FROM upd15"

RUN_NEW_CASES_PER_STEP_SQL = with_clause(*run_chain()) + "\nUNION ALL\n".join(
    f"""SELECT {k} AS step,
       count(*) FILTER (WHERE infectedDate = (TIMESTAMPTZ '2026-05-04 00:00:00+00' + INTERVAL {6 * k} HOUR)) AS new_cases,
       count(*) AS total_cases,
       count(*) FILTER (WHERE {active(f"(TIMESTAMPTZ '2026-05-04 00:00:00+00' + INTERVAL {6 * k} HOUR)")}) AS active_cases
FROM upd{k}"""
    for k in range(16)
)


def reproduction_per_step(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Infectious cases, new cases and new cases per infectious case at each step of the run."""
    run_root, _ = _run(spark, root, run_id)
    return update.reproduction_per_step(spark, run_root, common.AS_OF, common.STEPS, common.HOURS_PER_STEP)


REPRODUCTION_PER_STEP_SQL = with_clause(*run_chain()) + """
SELECT step, infectious_cases, new_cases,
       CASE WHEN infectious_cases > 0 THEN new_cases / infectious_cases END AS reproduction
FROM (""" + "\nUNION ALL\n".join(
    f"""SELECT {k} AS step,
       (SELECT CAST(count(*) FILTER (WHERE {active(f"(TIMESTAMPTZ '2026-05-04 00:00:00+00' + INTERVAL {6 * k} HOUR)")}) AS BIGINT) FROM old{k}) AS infectious_cases,
       (SELECT CAST(count(*) AS BIGINT) FROM fresh{k}) AS new_cases"""
    for k in range(16)
) + ")"


def exposure_time_per_entity(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Per entity ever inside a zone during the run: steps exposed, first exposure, first infection."""
    run_root, _ = _run(spark, root, run_id)
    return update.exposure_per_entity(
        spark, run_root, common.clean(spark, root), common.AS_OF, common.STEPS, common.PARAMS, common.HOURS_PER_STEP
    )


EXPOSURE_TIME_PER_ENTITY_SQL = with_clause(
    *run_chain(),
    "\nexposed AS (" + "\nUNION ALL\n".join(
        f"""SELECT {k} AS step, s.id FROM sus{k} s WHERE EXISTS (
  SELECT 1 FROM zones{k} z WHERE s.tile_x BETWEEN z.x_min AND z.x_max AND s.tile_y BETWEEN z.y_min AND z.y_max)"""
        for k in range(16)
    ) + ")",
    "\ninfected AS (" + "\nUNION ALL\n".join(f"SELECT {k} AS step, id FROM fresh{k}" for k in range(16)) + ")",
) + """
SELECT e.id, CAST(count(*) AS BIGINT) AS exposed_steps, min(e.step) AS first_exposed_step,
       (SELECT min(i.step) FROM infected i WHERE i.id = e.id) AS infected_step
FROM exposed e GROUP BY e.id
"""


def secondary_cases_per_colony(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Per colony over the run: infectious case-steps, new cases, and new cases per infectious case-step."""
    run_root, _ = _run(spark, root, run_id)
    return update.secondary_cases_per_colony(
        spark, run_root, common.clean(spark, root), common.AS_OF, common.STEPS, common.HOURS_PER_STEP
    )


def _placed_cases_sql() -> str:
    parts = []
    for k in range(16):
        as_of = f"(TIMESTAMPTZ '2026-05-04 00:00:00+00' + INTERVAL {6 * k} HOUR)"
        parts.append(
            f"""SELECT c.colony, ({active(as_of)}) AS infectious, false AS is_new
FROM old{k} JOIN clean c ON c.id = old{k}.id AND c.snapshot = {k}"""
        )
        parts.append(
            f"""SELECT c.colony, false AS infectious, true AS is_new
FROM fresh{k} JOIN clean c ON c.id = fresh{k}.id AND c.snapshot = {k}"""
        )
    return "\nplaced AS (" + "\nUNION ALL\n".join(parts) + ")"


SECONDARY_CASES_PER_COLONY_SQL = with_clause(*run_chain(), _placed_cases_sql()) + """
SELECT colony, infectious_case_steps, new_cases,
       CASE WHEN infectious_case_steps > 0 THEN new_cases / infectious_case_steps END AS new_per_infectious
FROM (SELECT colony, CAST(count(*) FILTER (WHERE infectious) AS BIGINT) AS infectious_case_steps,
             CAST(count(*) FILTER (WHERE is_new) AS BIGINT) AS new_cases
      FROM placed GROUP BY colony)
"""


def hot_tile_persistence(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Tiles of 10 m that stay among the ten busiest case tiles over consecutive snapshots of the run.

    All snapshots share one grid, so that a tile is the same place throughout.
    """
    run_root, _ = _run(spark, root, run_id)
    saved = store.read_case_state_steps(spark, f"{run_root}/state", list(range(common.STEPS)))
    tiles = assign_tiles(common.clean(spark, root).select("id", "snapshot", "latitude", "longitude"), 10.0)
    placed = saved.select("id", F.col("step").alias("snapshot")).join(tiles, ["id", "snapshot"])
    return reports.hot_tile_streaks(placed)


HOT_TILE_PERSISTENCE_SQL = with_clause(*run_chain()) + f"""
, placed AS ({" UNION ALL ".join(f"SELECT id, {k} AS snapshot FROM upd{k}" for k in range(16))})
, counts AS (
  SELECT snapshot, CAST(floor((latitude - lat0) / {step_literal(10.0)}) AS INTEGER) AS tile_x,
         CAST(floor((longitude - lon0) / {step_literal(10.0)}) AS INTEGER) AS tile_y, count(*) AS n
  FROM placed JOIN clean USING (id, snapshot), (SELECT min(latitude) AS lat0, min(longitude) AS lon0 FROM clean)
  GROUP BY ALL)
, hot AS (
  SELECT * FROM counts c
  WHERE (SELECT count(*) FROM counts d WHERE d.snapshot = c.snapshot AND d.n > c.n) < 10)
SELECT a.tile_x, a.tile_y, a.snapshot AS first_snapshot, min(b.snapshot) AS last_snapshot,
       CAST(min(b.snapshot) - a.snapshot + 1 AS INTEGER) AS snapshots
FROM (SELECT * FROM hot h WHERE NOT EXISTS (
        SELECT 1 FROM hot p WHERE p.tile_x = h.tile_x AND p.tile_y = h.tile_y AND p.snapshot = h.snapshot - 1)) a
JOIN (SELECT * FROM hot h WHERE NOT EXISTS (
        SELECT 1 FROM hot p WHERE p.tile_x = h.tile_x AND p.tile_y = h.tile_y AND p.snapshot = h.snapshot + 1)) b
  ON a.tile_x = b.tile_x AND a.tile_y = b.tile_y AND b.snapshot >= a.snapshot
GROUP BY a.tile_x, a.tile_y, a.snapshot
HAVING min(b.snapshot) > a.snapshot
"""


def transmission_chains(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Every infection of the run: who infected whom at which step, how far down its chain, and the chain's first case."""
    run_root, _ = _run(spark, root, run_id)
    found = chains.infections(
        spark, run_root, common.clean(spark, root), common.AS_OF, common.STEPS, common.PARAMS, common.HOURS_PER_STEP
    )
    return chains.resolve_chains(found, common.STEPS)


def _infections_sql() -> str:
    parts = ["SELECT id, -1 AS step, CAST(NULL AS BIGINT) AS infector_id FROM initial"]
    for k in range(16):
        as_of = f"(TIMESTAMPTZ '2026-05-04 00:00:00+00' + INTERVAL {6 * k} HOUR)"
        parts.append(f"""
SELECT f.id, {k} AS step, arg_min(o.id, (greatest(abs(f.tile_x - o.tile_x), abs(f.tile_y - o.tile_y)), o.id)) AS infector_id
FROM fresh{k} f JOIN old{k} o ON abs(f.tile_x - o.tile_x) <= 10 AND abs(f.tile_y - o.tile_y) <= 10
WHERE {active(as_of, "o.")} GROUP BY f.id""")
    return "\ninfections AS (" + "\nUNION ALL\n".join(parts) + ")"


TRANSMISSION_CHAINS_SQL = recursive_clause(*run_chain(), _infections_sql(), """
chains AS (
  SELECT id, step, infector_id, 0 AS generation, id AS root_id FROM infections WHERE step = -1
  UNION ALL
  SELECT i.id, i.step, i.infector_id, c.generation + 1, c.root_id
  FROM infections i JOIN chains c ON c.id = i.infector_id
   AND c.step = (SELECT max(p.step) FROM infections p WHERE p.id = i.infector_id AND p.step < i.step))""") + """
SELECT id, CAST(step AS INTEGER) AS step, infector_id, CAST(generation AS INTEGER) AS generation, root_id FROM chains
"""


def export_run_reports(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """The three reports of every step of the run, one file each, read back as one table."""
    run_root, _ = _run(spark, root, run_id)
    return update.export_run_reports(
        spark, run_root, common.clean(spark, root), f"{fresh_dir(spark, 'run-reports')}/reports", common.AS_OF, common.STEPS, common.PARAMS,
        common.HOURS_PER_STEP,
    )


def _run_reports_sql() -> str:
    tile_bounds = "min(tile_x), max(tile_x), min(tile_y), max(tile_y)"
    parts = []
    for k in range(16):
        as_of = f"(TIMESTAMPTZ '2026-05-04 00:00:00+00' + INTERVAL {6 * k} HOUR) AS as_of"
        nothing = ", ".join(["NULL"] * 8)
        parts += [
            f"""SELECT {as_of}, 'border_info' AS report, CAST(NULL AS INTEGER) AS tile_x, CAST(NULL AS INTEGER) AS tile_y,
       CAST(NULL AS VARCHAR) AS dateRep, count(*) AS count, min(latitude) AS min_latitude, max(latitude) AS max_latitude,
       min(longitude) AS min_longitude, max(longitude) AS max_longitude, {tile_bounds} FROM ent{k} HAVING count(*) > 0""",
            f"SELECT {as_of}, 'infected_tiles', tile_x, tile_y, NULL, count(*), {nothing} FROM upd{k} GROUP BY tile_x, tile_y",
            f"""SELECT {as_of}, 'infecteds_history', NULL, NULL, strftime(timezone('UTC', infectedDate), '%Y-%m-%d %H:%M') AS label,
       count(*), {nothing} FROM upd{k} GROUP BY label""",
        ]
    return "\nUNION ALL\n".join(parts)


EXPORT_RUN_REPORTS_SQL = with_clause(*run_chain()) + f"""
SELECT * FROM ({_run_reports_sql()})
  AS r(as_of, report, tile_x, tile_y, dateRep, count, min_latitude, max_latitude, min_longitude, max_longitude, min_tile_x, max_tile_x, min_tile_y, max_tile_y)
"""


FORECAST_STEP = 11
FORECAST_AHEAD = 4


def infection_forecast(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Each healthy entity's risk to become a case within a day of snapshot 11, learned from the run up to then."""
    run_root, _ = _run(spark, root, run_id)
    return forecast.infection_forecast(
        spark, run_root, common.clean(spark, root), common.AS_OF, FORECAST_STEP, FORECAST_AHEAD, common.HOURS_PER_STEP, common.PARAMS.tile_m
    )


def approx_infected_tile_count(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct tiles holding a case, per snapshot, each on its own grid.

    A HyperLogLog sketch per snapshot (1% relative error) counts the tiles,
    so the count costs fixed memory however many cases there are.
    """
    tiled = tiled_snapshots(common.clean(spark, root))
    cases = common.cases(spark, root).select("id")
    hit = tiled.join(cases, "id", "left_semi")
    key = F.shiftleft(F.col("tile_x").cast("long"), 32) + (F.col("tile_y").cast("long") + F.lit(2**31))
    return hit.groupBy("snapshot").agg(F.approx_count_distinct(key, rsd=0.01).alias("infected_tiles"))


def _tiles_per_snapshot_sql() -> str:
    s = step_literal(1.0)
    return with_clause(CLEAN_CTE, CASES_CTE) + f"""
, o AS (SELECT snapshot, min(latitude) AS lat0, min(longitude) AS lon0 FROM clean GROUP BY snapshot)
SELECT c.snapshot, count(DISTINCT (CAST(floor((c.latitude - o.lat0) / {s}) AS INTEGER),
                                   CAST(floor((c.longitude - o.lon0) / {s}) AS INTEGER))) AS infected_tiles
FROM clean c JOIN o ON c.snapshot = o.snapshot
WHERE c.id IN (SELECT id FROM cases)
GROUP BY c.snapshot
"""


# Exact distinct counts for tests; the job's counts must lie within 5% of these.
INFECTED_TILE_COUNT_EXACT_SQL = _tiles_per_snapshot_sql()
