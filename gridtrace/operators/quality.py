"""Consistency checks on saved case state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROBLEMS = ["no_infection_date", "both_end_dates", "end_before_infection"]


def validate_case_state(cases: DataFrame) -> DataFrame:
    """One row per (id, problem) for each outcome rule a case breaks.

    ``no_infection_date``: infectedDate is null; ``both_end_dates``: both end
    dates set; ``end_before_infection``: an end date before the infection.
    """
    inf, dead, rec = F.col("infectedDate"), F.col("deadDate"), F.col("recoveredDate")
    flags = F.array(
        F.when(inf.isNull(), F.lit(PROBLEMS[0])),
        F.when(dead.isNotNull() & rec.isNotNull(), F.lit(PROBLEMS[1])),
        F.when(inf.isNotNull() & ((dead < inf) | (rec < inf)), F.lit(PROBLEMS[2])),
    )
    return (
        cases.select("id", F.explode(flags).alias("problem"))
        .filter(F.col("problem").isNotNull())
    )


def case_state_conflicts(state: DataFrame) -> DataFrame:
    """Ids whose saved rows disagree: row count, distinct versions, infection range.

    Rows are first counted per distinct version (null equal to null), which
    collapses exact repeats before the per-id aggregation.
    """
    versions = state.filter(F.col("id").isNotNull()).groupBy(
        "id", "infectedDate", "deadDate", "recoveredDate"
    ).agg(F.count(F.lit(1)).alias("_n"))
    per_id = versions.groupBy("id").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.min("infectedDate").alias("first_infected"),
        F.max("infectedDate").alias("last_infected"),
    )
    return per_id.filter(F.col("versions") >= 2)
