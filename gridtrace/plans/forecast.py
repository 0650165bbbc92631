"""Warn of entities that are likely to be infected soon, learned from a run's steps so far.

The nearer the nearest active case, the higher the risk. How high is read from
earlier steps: of the healthy entities at each distance, the share that became
cases within the same time. Distances are grouped so that groups grow with the
distance, and small groups lean on the share over all entities. As those near cases
are used up while the outbreak moves on, risks are then scaled to as many new cases
as the last stretch of the same length brought. The forecast
knows nothing of the model behind the run and of no step after its own.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrace.functions.times import whole_seconds
from gridtrace.operators.cases import active_cases, refresh_positions, susceptible_entities
from gridtrace.operators.grid import snapshot_entities
from gridtrace.operators.proximity import nearest_active_case
from gridtrace.plans.update import saved_steps, step_as_of
from gridtrace.sources.store import written

#: Entities with the overall share that are added to each group of distances.
PRIOR_ENTITIES = 20.0
GROUPS_PER_DOUBLING = 2


def _healthy(spark: SparkSession, root: str, clean: DataFrame, start: dt.datetime | str, step: int, hours_per_step: float, tile_m: float) -> DataFrame:
    """``id`` and ``near``, the group of its distance to the nearest active case, of entities that aren't cases after a step."""
    saved, _ = saved_steps(spark, root, start, step + 1, hours_per_step)
    cases = saved.filter(F.col("step") == step)
    entities = snapshot_entities(clean, step, tile_m)
    active = active_cases(refresh_positions(cases, entities), step_as_of(start, step, hours_per_step))
    found = nearest_active_case(susceptible_entities(entities, cases), active)
    group = F.floor(F.log2(F.col("tile_distance") + 1) * GROUPS_PER_DOUBLING).cast("int")
    # Without any active case all entities are equally far from one.
    return found.select("id", F.coalesce(group, F.lit(-1)).alias("near"))


def infection_forecast(
    spark: SparkSession, root: str, clean: DataFrame, start: dt.datetime | str, step: int, ahead: int,
    hours_per_step: float = 6.0, tile_m: float = 1.0, learn_from: Sequence[int] | None = None,
) -> DataFrame:
    """``id`` and ``risk``, the probability to become a case within ``ahead`` steps, of all healthy entities after ``step``.

    ``learn_from`` names the earlier steps to learn from, by default the last two
    whose following ``ahead`` steps are over.
    """
    if step < ahead:
        raise ValueError(f"a forecast of {ahead} steps needs as many steps before it, got {step}")
    last = step - ahead
    steps = sorted(learn_from if learn_from is not None else {max(0, last - 1), last})
    if not steps or steps[-1] > last:
        raise ValueError(f"can only learn from steps up to {last}")
    saved, as_of = saved_steps(spark, root, start, step + 1, hours_per_step)
    infected = saved.filter(F.col("infectedDate") == whole_seconds(as_of)).select("id", "step")
    seen = []
    for past in steps:
        became = infected.filter(F.col("step").between(past + 1, past + ahead)).select("id").distinct().withColumn("hit", F.lit(1))
        seen.append(_healthy(spark, root, clean, start, past, hours_per_step, tile_m).join(became, "id", "left"))
    recent = seen[-1].agg(F.count("hit").alias("recent"))
    groups = reduce(DataFrame.unionByName, seen).groupBy("near").agg(F.count(F.lit(1)).alias("entities"), F.count("hit").alias("hits"))
    overall = groups.agg((F.coalesce(F.sum("hits"), F.lit(0)) / F.greatest(F.sum("entities"), F.lit(1))).alias("overall"))
    now = _healthy(spark, root, clean, start, step, hours_per_step, tile_m)
    # One row for each group of distances, and one in all.
    rows = now.join(F.broadcast(groups), "near", "left").crossJoin(F.broadcast(overall))
    prior = F.coalesce("overall", F.lit(0.0)) * PRIOR_ENTITIES
    risk = (F.coalesce("hits", F.lit(0)) + prior) / (F.coalesce("entities", F.lit(0)) + PRIOR_ENTITIES)
    rows = written(rows.select("id", risk.alias("risk")), "risks")
    scale = rows.agg(F.sum("risk").alias("total")).crossJoin(recent).select(F.when(F.col("total") > 0, F.col("recent") / F.col("total")).alias("scale"))
    return rows.crossJoin(F.broadcast(scale)).select("id", F.least(F.lit(1.0), F.col("risk") * F.coalesce("scale", F.lit(1.0))).alias("risk"))
