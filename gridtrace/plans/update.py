"""The outbreak update: one snapshot in, the next case table out.

One step refreshes known cases onto the new snapshot's positions, builds
zones around the active ones, samples the susceptibles with a draw keyed by
(seed, step, id), infects the sampled susceptibles that stand in a zone, and
draws each new case's death or recovery date. New cases infect nobody in
the same step. The whole step is one lazy plan; a run of steps persists each
step's state, which cuts the lineage and makes a restart resume after the
last complete step.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrace import schemas
from gridtrace.functions.draws import DEATH_SHARE
from gridtrace.functions.times import as_utc, label, ts_literal, whole_seconds
from gridtrace.operators.cases import (
    append_cases,
    is_active,
    lookup_seeds,
    refresh_positions,
    susceptible_entities,
)
from gridtrace.operators.grid import buffer_tiles, snapshot_entities
from gridtrace.operators.movement import tiled_snapshots
from gridtrace.operators.outcomes import assign_outcomes, bernoulli_sample
from gridtrace.operators.proximity import exposed_entities, infection_zones
from gridtrace.operators.reports import MINUTE, cases_per_tile, extent_by, incidence_history, population_extent
from gridtrace.sources import store
from gridtrace.sources.cases import case_rows, case_table, date_type, with_date_type


@dataclasses.dataclass(frozen=True)
class OutbreakParams:
    """Model settings: tile size in metres, zone distance in tiles, infection
    probability per exposed entity and step, death share and draw seed."""

    tile_m: float = 1.0
    distance: int = 10
    p: float = 0.00005
    p_death: float = DEATH_SHARE
    seed: int = 3

    def __post_init__(self):
        if self.tile_m <= 0:
            raise ValueError("tile_m must be positive")
        if self.distance < 0:
            raise ValueError("distance must not be negative")
        for name in ("p", "p_death"):
            v = getattr(self, name)
            if not 0.0 <= v <= 1.0:
                raise ValueError(f"{name} must lie in [0, 1], got {v}")


def new_cases(
    susceptible: DataFrame,
    cases: DataFrame,
    as_of: dt.datetime | str,
    step: int,
    params: OutbreakParams,
) -> DataFrame:
    """Susceptibles that pass the step's draw and stand in a zone of an active case.

    Sampling comes first, so only the sampled rows reach the range join; an
    entity has one draw however many zones cover it. The new cases are
    stamped with ``as_of`` cut to whole seconds and get drawn end dates.
    """
    zones = infection_zones(cases, params.distance, as_of)
    sampled = bernoulli_sample(susceptible, params.p, params.seed, step)
    hit = exposed_entities(sampled, zones, params.distance)
    stamped = hit.withColumn("infectedDate", whole_seconds(ts_literal(as_of)))
    return assign_outcomes(stamped, params.p_death, params.seed).select(*schemas.ENTITY_COLUMNS)


def initial_cases(
    seed_ids: DataFrame, entities: DataFrame, as_of: dt.datetime | str, params: OutbreakParams
) -> DataFrame:
    """Seeds found in the snapshot, infected one day before ``as_of``, with end dates.

    Seeds keep the population's tiles; they are not re-tiled on their own.
    """
    found = lookup_seeds(seed_ids, entities)
    stamped = found.withColumn("infectedDate", ts_literal(as_utc(as_of) - dt.timedelta(days=1)))
    return assign_outcomes(stamped, params.p_death, params.seed).select(*schemas.ENTITY_COLUMNS)


def update_cases(
    entities: DataFrame,
    case_table: DataFrame,
    as_of: dt.datetime | str,
    step: int,
    params: OutbreakParams,
) -> DataFrame:
    """Advance a case table by one snapshot of entities.

    Known cases move to their new positions (those missing from the snapshot
    drop out); new infections are added. One row per id. Dates keep the case
    table's type; without a time zone, ``as_of`` counts as its UTC time.
    """
    old = refresh_positions(case_table, entities)
    susceptible = susceptible_entities(entities, case_table)
    fresh = with_date_type(new_cases(susceptible, old, as_of, step, params), date_type(case_table))
    return append_cases(old, fresh).select(*schemas.ENTITY_COLUMNS)


REPORT_NAMES = ("infected_tiles", "border_info", "infecteds_history")


def write_reports(cases: DataFrame, susceptible: DataFrame, folder: str, single_file: bool = False) -> None:
    """Write the three reports of one update into ``folder``."""
    reports = (cases_per_tile(cases), population_extent(susceptible, cases), incidence_history(cases))
    if single_file:
        reports = [report.repartition(1) for report in reports]
    store.write_tables([(report, f"{folder}/{name}") for report, name in zip(reports, REPORT_NAMES, strict=True)])


def export_reports(
    cases: DataFrame, susceptible: DataFrame, root: str, as_of: dt.datetime | str, single_file: bool = False
) -> str:
    """Write the three reports of one update under ``<root>/run=<UTC time>``.

    ``infected_tiles``: cases per tile; ``border_info``: extent over
    susceptibles and cases; ``infecteds_history``: cases per minute of
    infection. Each is its own Parquet table, with ``single_file`` in one file
    for tools that read no folders. Returns the run folder.
    """
    folder = f"{root.rstrip('/')}/{store.run_folder_name(as_of)}"
    write_reports(cases, susceptible, folder, single_file)
    return folder


def reports_complete(spark: SparkSession, folder: str) -> bool:
    """Whether all three reports were written to the end, directly in the folder."""
    return all(store.is_complete(spark, f"{folder}/{name}") for name in REPORT_NAMES)


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The three reports of a run folder as one table, with a ``report`` column."""
    folder = store.whole_copy(spark, folder, reports_complete) or folder
    tiles = spark.read.parquet(f"{folder}/infected_tiles")
    border = spark.read.parquet(f"{folder}/border_info")
    history = spark.read.parquet(f"{folder}/infecteds_history")
    null = F.lit(None)
    extent_cols = [
        ("min_latitude", "double"),
        ("max_latitude", "double"),
        ("min_longitude", "double"),
        ("max_longitude", "double"),
        ("min_tile_x", "int"),
        ("max_tile_x", "int"),
        ("min_tile_y", "int"),
        ("max_tile_y", "int"),
    ]

    def shaped(df, report, tile_x, tile_y, date_rep, count, extent):
        return df.select(
            F.lit(report).alias("report"),
            tile_x.cast("int").alias("tile_x"),
            tile_y.cast("int").alias("tile_y"),
            date_rep.cast("string").alias("dateRep"),
            count.cast("long").alias("count"),
            *[(F.col(c) if extent else null).cast(t).alias(c) for c, t in extent_cols],
        )
    return (
        shaped(tiles, "infected_tiles", F.col("tile_x"), F.col("tile_y"), null, F.col("infected"), False)
        .unionByName(shaped(border, "border_info", null, null, null, F.col("total"), True))
        .unionByName(shaped(history, "infecteds_history", null, null, F.col("dateRep"), F.col("qty_infected"), False))
    )


def step_as_of(start: dt.datetime | str, step: int, hours_per_step: float) -> dt.datetime:
    return as_utc(start) + dt.timedelta(hours=hours_per_step * step)


def _export_then_release(cases: DataFrame, susceptible: DataFrame, folder: str, entities: DataFrame) -> None:
    try:
        store.write_apart(cases.sparkSession, folder, lambda path: write_reports(cases, susceptible, path), reports_complete)
    finally:
        entities.unpersist()


def run_updates(
    spark: SparkSession,
    clean: DataFrame,
    seed_ids: DataFrame | None,
    root: str,
    start: dt.datetime | str,
    steps: int,
    params: OutbreakParams,
    hours_per_step: float = 6.0,
    with_reports: bool = True,
    stop_after: int | None = None,
    first_cases: DataFrame | None = None,
) -> DataFrame:
    """Run the update over snapshots 0..steps-1, saving every step's state.

    Step 0 starts from the seeds (``initial_cases``), or continues from the case
    table ``first_cases`` of an earlier run, whose dates keep their type
    throughout; ``seed_ids`` may then be None. Step k uses snapshot k,
    ``as_of = start + k * hours_per_step`` and the state saved by step k-1.
    Each step's case state goes to ``<root>/state/step=<k>`` and, with
    ``with_reports``, its reports to ``<root>/reports/run=<time>``. A step
    counts as done once its state (and reports) are complete, so a restart
    resumes after the last done step. Several runs may share ``root``: the
    first to finish a step settles it. ``stop_after`` ends early after that
    step (for staged runs). Returns the last step's cases with their positions.
    """
    state_root = f"{root.rstrip('/')}/state"
    reports_root = f"{root.rstrip('/')}/reports"
    done = set(store.complete_steps(spark, state_root))
    dates = date_type(first_cases) if first_cases is not None else "timestamp"

    def reports_folder(k: int) -> str:
        return f"{reports_root}/{store.run_folder_name(step_as_of(start, k, hours_per_step))}"

    def step_done(k: int) -> bool:
        return k in done and (not with_reports or store.whole_copy(spark, reports_folder(k), reports_complete) is not None)

    k = 0
    while k < steps and step_done(k):
        k += 1
    last = min(steps - 1, stop_after) if stop_after is not None else steps - 1
    # A step's reports depend only on its saved state, so they are written
    # by Spark jobs submitted from a background thread while the next step
    # updates. A step counts as done only once its reports are complete, so
    # a restart redoes any reports still pending when it stopped.
    pending = []
    with ThreadPoolExecutor(max_workers=1) as reporter:
        while k <= last:
            as_of = step_as_of(start, k, hours_per_step)
            # The step's entities feed the update and the three reports; keep
            # them for the step (recomputed from the clean table if lost).
            entities = snapshot_entities(clean, k, params.tile_m).persist(StorageLevel.MEMORY_AND_DISK)
            if k not in done:
                if k == 0 and first_cases is not None:
                    table = case_rows(first_cases)
                elif k == 0:
                    # Read back, dates are data. As draws, Spark would make them for every entity to filter by them before the joins.
                    table = store.written(case_rows(initial_cases(seed_ids, entities, as_of, params)), "initial-cases")
                else:
                    table = store.read_case_state_step(spark, state_root, k - 1, dates)
                updated = update_cases(entities, table, as_of, k, params)
                store.write_apart(spark, store.step_path(state_root, k), partial(store.write_cases, updated))
                done.add(k)
            if with_reports:
                saved = store.read_case_state_step(spark, state_root, k, dates)
                cases = refresh_positions(with_date_type(saved, "timestamp"), entities)
                susceptible = susceptible_entities(entities, saved)
                pending.append(reporter.submit(_export_then_release, cases, susceptible, reports_folder(k), entities))
            else:
                entities.unpersist()
            k += 1
        for job in pending:
            job.result()
    final = max(0, min(last, steps - 1))
    saved = store.read_case_state_step(spark, state_root, final, dates)
    return refresh_positions(saved, snapshot_entities(clean, final, params.tile_m))


def saved_steps(spark: SparkSession, root: str, start: dt.datetime | str, steps: int, hours_per_step: float):
    """Every step's saved state in one scan, and each row's step time as a column."""
    saved = store.read_case_state_steps(spark, f"{root.rstrip('/')}/state", list(range(steps)))
    step_us = int(round(hours_per_step * 3_600_000_000))
    as_of = F.timestamp_micros(F.unix_micros(ts_literal(start)) + F.col("step").cast("long") * F.lit(step_us))
    return saved, as_of


def _every_step(spark: SparkSession, steps: int, per_step: DataFrame, counts: list[str]) -> DataFrame:
    """One row per step 0..steps-1; steps with empty state get zero counts.

    ``per_step`` has at most one row per step, so it is broadcast.
    """
    every = spark.range(steps).select(F.col("id").cast("int").alias("step"))
    joined = every.join(F.broadcast(per_step), "step", "left")
    return joined.select("step", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def step_summary(
    spark: SparkSession, root: str, start: dt.datetime | str, steps: int, hours_per_step: float = 6.0
) -> DataFrame:
    """New, total and active cases of every saved step of a run.

    All steps are read in one scan and counted in one aggregation.
    """
    saved, as_of = saved_steps(spark, root, start, steps, hours_per_step)
    per_step = saved.groupBy(F.col("step").cast("int").alias("step")).agg(
        F.count(F.when(F.col("infectedDate") == whole_seconds(as_of), 1)).alias("new_cases"),
        F.count(F.lit(1)).alias("total_cases"),
        F.count(F.when(is_active(as_of), 1)).alias("active_cases"),
    )
    return _every_step(spark, steps, per_step, ["new_cases", "total_cases", "active_cases"])


def reproduction_per_step(
    spark: SparkSession, root: str, start: dt.datetime | str, steps: int, hours_per_step: float = 6.0
) -> DataFrame:
    """Cases infectious at each step of a run, the new cases they caused, and the ratio.

    A step's saved state holds the cases it started from (moved onto its
    snapshot) and the cases it added, which carry the step's time as their
    infection date. The infectious cases are the former that are still
    active at the step's time: exactly those whose zones the step used.
    ``reproduction`` is new cases per infectious case (null when none).
    All steps are read in one scan and counted in one aggregation.
    """
    saved, as_of = saved_steps(spark, root, start, steps, hours_per_step)
    is_new = F.col("infectedDate") == whole_seconds(as_of)
    per_step = saved.groupBy(F.col("step").cast("int").alias("step")).agg(
        F.count(F.when(~F.coalesce(is_new, F.lit(False)) & is_active(as_of), 1)).alias("infectious_cases"),
        F.count(F.when(is_new, 1)).alias("new_cases"),
    )
    counts = _every_step(spark, steps, per_step, ["infectious_cases", "new_cases"])
    return counts.withColumn(
        "reproduction",
        F.when(F.col("infectious_cases") > 0, F.col("new_cases") / F.col("infectious_cases")),
    )


def exposure_per_entity(
    spark: SparkSession,
    root: str,
    clean: DataFrame,
    start: dt.datetime | str,
    steps: int,
    params: OutbreakParams,
    hours_per_step: float = 6.0,
) -> DataFrame:
    """Per entity ever inside a zone during a run: steps exposed, first such step, first infection step.

    Rebuilds every step's exposure from the saved states in one plan: the
    cases a step started from are its state's rows not infected at the
    step's time, placed on the step's snapshot; the active ones span the
    step's zones; the step's susceptibles are its snapshot's entities that
    are not among those cases. Exposure is counted before sampling, so it
    includes entities the draw spared. All steps share one range join, with
    the step in the join key.
    """
    saved, as_of = saved_steps(spark, root, start, steps, hours_per_step)
    is_new = F.coalesce(F.col("infectedDate") == whole_seconds(as_of), F.lit(False))
    ent = (
        tiled_snapshots(clean.filter(F.col("snapshot") < F.lit(steps)), params.tile_m)
        .select(F.col("snapshot").cast("int").alias("step"), "id", "tile_x", "tile_y")
    )
    old = saved.filter(~is_new)
    placed = old.join(ent, ["step", "id"])
    zones = buffer_tiles(
        placed.filter(is_active(as_of) & F.col("tile_x").isNotNull() & F.col("tile_y").isNotNull())
        .select("step", "tile_x", "tile_y")
        .distinct(),
        params.distance,
    ).select("step", *schemas.ZONE_COLUMNS)
    susceptible = ent.join(old.select("step", "id"), ["step", "id"], "left_anti")
    exposed = exposed_entities(susceptible, zones, params.distance, by=["step"])
    per_entity = exposed.groupBy("id").agg(
        F.count(F.lit(1)).alias("exposed_steps"),
        F.min("step").alias("first_exposed_step"),
    )
    infected = saved.filter(is_new).groupBy("id").agg(F.min(F.col("step").cast("int")).alias("infected_step"))
    return per_entity.join(infected, "id", "left").select(
        "id", "exposed_steps", F.col("first_exposed_step").cast("int"), "infected_step"
    )


def secondary_cases_per_colony(
    spark: SparkSession,
    root: str,
    clean: DataFrame,
    start: dt.datetime | str,
    steps: int,
    hours_per_step: float = 6.0,
) -> DataFrame:
    """Per colony: infectious case-steps over a run, new cases infected there, and their ratio.

    Every saved row of a step stands in that step's snapshot, so it takes
    its colony from its clean ping there. An infectious case-step is a
    case the step started from that is active at the step's time; a new
    case is one the step added. Colonies without cases in the run have no
    row; the ratio is null when no case was infectious there.
    """
    saved, as_of = saved_steps(spark, root, start, steps, hours_per_step)
    is_new = F.coalesce(F.col("infectedDate") == whole_seconds(as_of), F.lit(False))
    where = clean.filter(F.col("snapshot") < F.lit(steps)).select(
        F.col("snapshot").cast("int").alias("step"), "id", "colony"
    )
    per = saved.join(where, ["step", "id"]).groupBy("colony").agg(
        F.count(F.when(~is_new & is_active(as_of), 1)).alias("infectious_case_steps"),
        F.count(F.when(is_new, 1)).alias("new_cases"),
    )
    return per.select(
        "colony",
        "infectious_case_steps",
        "new_cases",
        F.when(F.col("infectious_case_steps") > 0, F.col("new_cases") / F.col("infectious_case_steps")).alias(
            "new_per_infectious"
        ),
    )


def export_run_reports(
    spark: SparkSession,
    root: str,
    clean: DataFrame,
    folder: str,
    start: dt.datetime | str,
    steps: int,
    params: OutbreakParams,
    hours_per_step: float = 6.0,
) -> DataFrame:
    """Write the three reports of every step of a run for charts, and return them read back as one table.

    ``<folder>/run=<UTC time>/report=<name>`` holds one report in exactly one
    file. All steps are counted in one scan of the saved states and one of the
    positions. A step without cases has only its ``border_info``.
    """
    saved, _ = saved_steps(spark, root, start, steps, hours_per_step)
    everyone = tiled_snapshots(clean.filter(F.col("snapshot") < F.lit(steps)), params.tile_m)
    everyone = everyone.withColumn("step", F.col("snapshot").cast("int"))
    tiles = saved.join(everyone.select("step", "id", "tile_x", "tile_y"), ["step", "id"])
    reports = {
        "infected_tiles": tiles.groupBy("step", "tile_x", "tile_y").agg(F.count(F.lit(1)).alias("count")),
        "border_info": extent_by(everyone, ["step"]).withColumnRenamed("total", "count"),
        "infecteds_history": saved.groupBy("step", label("infectedDate", MINUTE).alias("dateRep")).agg(F.count(F.lit(1)).alias("count")),
    }
    together = None
    for name, report in reports.items():
        report = report.withColumn("report", F.lit(name))
        together = report if together is None else together.unionByName(report, allowMissingColumns=True)
    names = F.array(*(F.lit(store.run_folder_name(step_as_of(start, k, hours_per_step)).removeprefix("run=")) for k in range(steps)))
    # All rows of a report meet in one task, and so in one file.
    named = together.withColumn("run", names[F.col("step")]).drop("step").repartition("run", "report")
    named.write.option("maxRecordsPerFile", 0).partitionBy("run", "report").parquet(folder)
    return read_run_reports(spark, folder)


def read_run_reports(spark: SparkSession, folder: str) -> DataFrame:
    """All reports that ``export_run_reports`` wrote, with ``as_of``, the time of their step."""
    extent = [f"{side}_{c} {kind}" for c, kind in (("latitude", "DOUBLE"), ("longitude", "DOUBLE"), ("tile_x", "INT"), ("tile_y", "INT")) for side in ("min", "max")]
    schema = ", ".join(["tile_x INT", "tile_y INT", "dateRep STRING", "count BIGINT", *extent, "run STRING", "report STRING"])
    read = spark.read.schema(schema).parquet(folder)
    part = lambda start, size: F.substring("run", start, size).cast("int")
    as_of = F.make_timestamp_ltz(part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2), part(14, 2).cast("decimal(8, 6)"), F.lit("UTC"))
    return read.select(as_of.alias("as_of"), "report", *(c for c in read.columns if c not in ("run", "report")))


def merge_new_cases(spark: SparkSession, target_path: str, source: DataFrame) -> DataFrame:
    """Insert the source's ids that the case table lacks; keep existing rows.

    A case is never rewritten, so the merge is an anti-join followed by an
    append to the table in place. Rerunning it finds nothing left to insert,
    and a rerun after a failed append inserts only what is still missing.
    Returns the table as read back.
    """
    target = spark.read.schema(schemas.CASE_STATE).parquet(target_path)
    src = case_rows(source).filter(F.col("id").isNotNull())
    inserts = case_table(src).join(target.select("id"), "id", "left_anti")
    inserts.write.mode("append").parquet(target_path)
    return spark.read.schema(schemas.CASE_STATE).parquet(target_path)
