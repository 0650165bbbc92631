"""Who infected whom over a saved run, back to the first case of every chain.

All steps are read from the run's saved states in one plan. A new case's
infector is the nearest case that was active at the step before its new cases
were added. Crowded places cost little: infectious cases count once per tile, as
do new cases. Chains are then followed by pointer jumping over infections, an
infection being an entity and a step, so an entity infected twice is told apart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrace.functions.times import whole_seconds
from gridtrace.operators.cases import is_active
from gridtrace.operators.movement import tiled_snapshots
from gridtrace.operators.proximity import nearest_within
from gridtrace.plans.update import OutbreakParams, saved_steps
from gridtrace.sources.store import written

BEFORE_FIRST_STEP = -1


def infections(
    spark: SparkSession, root: str, clean: DataFrame, start: dt.datetime | str, steps: int, params: OutbreakParams, hours_per_step: float = 6.0
) -> DataFrame:
    """Every infection of a run: ``id, step, infector_id``; the initial cases have step -1 and no infector.

    Ties between equally near infectors go to the smallest id.
    """
    saved, as_of = saved_steps(spark, root, start, steps, hours_per_step)
    is_new = F.coalesce(F.col("infectedDate") == whole_seconds(as_of), F.lit(False))
    places = tiled_snapshots(clean.filter(F.col("snapshot") < F.lit(steps)), params.tile_m)
    places = places.select(F.col("snapshot").cast("int").alias("step"), "id", "tile_x", "tile_y")
    placed = saved.withColumns({"is_new": is_new, "infectious": ~is_new & is_active(as_of)}).join(places, ["step", "id"])
    placed = written(placed.select("step", "id", "tile_x", "tile_y", "is_new", "infectious"), "placed-cases")
    fresh = placed.filter("is_new").select("step", "id", "tile_x", "tile_y")
    found = nearest_within(fresh, placed.filter("infectious"), params.distance, by=["step"])
    first = placed.filter("step = 0 AND NOT is_new").select("id", F.lit(BEFORE_FIRST_STEP).alias("step"), F.lit(None).cast("long").alias("infector_id"))
    return first.unionByName(found.select("id", "step", F.col("nearest_id").alias("infector_id")))


def resolve_chains(infections: DataFrame, steps: int) -> DataFrame:
    """Add ``generation`` and ``root_id``: how many infections lie between a case and the start of its chain, and who stands there.

    An infection comes from its infector's latest infection before that step.
    Infections without a known infector start a chain. Each round doubles how far
    back a pointer reaches, and no chain is longer than the run has steps. Tables
    grow with the outbreak and are merged, not broadcast.
    """
    every = written(infections.select("id", F.col("step").cast("int").alias("step"), "infector_id"), "infections")
    source = every.select(F.col("id").alias("infector_id"), F.col("step").alias("source_step"))
    latest = every.join(source.hint("merge"), "infector_id").filter("source_step < step").groupBy("id", "step").agg(F.max("source_step").alias("source_step"))
    pointers = every.join(latest.hint("merge"), ["id", "step"], "left").select(
        "id", "step", "infector_id",
        F.when(F.col("source_step").isNull(), F.col("id")).otherwise(F.col("infector_id")).alias("root_id"),
        F.coalesce("source_step", "step").alias("root_step"), F.col("source_step").isNotNull().cast("int").alias("generation"),
    )
    for _ in range(steps.bit_length()):
        pointers = written(pointers, "chains")
        ahead = pointers.select(
            F.col("id").alias("root_id"), F.col("step").alias("root_step"), F.col("root_id").alias("next_id"),
            F.col("root_step").alias("next_step"), F.col("generation").alias("more"),
        )
        # A pointer to the start of a chain finds that start again, no generation further.
        pointers = pointers.join(ahead.hint("merge"), ["root_id", "root_step"]).select(
            "id", "step", "infector_id", F.col("next_id").alias("root_id"), F.col("next_step").alias("root_step"),
            (F.col("generation") + F.col("more")).alias("generation"),
        )
    return pointers.select("id", "step", "infector_id", "generation", "root_id")
