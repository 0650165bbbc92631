"""Breakdowns by colony, district and reporting source.

Colony labels are hand-typed; both sides of every match are trimmed and
lower-cased. The colony register is a small dimension table; joins against
it are left to the planner, which broadcasts it by its measured size.
Aggregations by colony are skewed (one colony can hold a large share of all
rows), so they aggregate partially on every partition before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtrace.operators.cases import is_active
from gridtrace.sources.positions import clean_label


def register(colonies: DataFrame) -> DataFrame:
    """Colony register keyed by the cleaned name, district cleaned the same way."""
    return colonies.select(
        clean_label(F.col("colony")).alias("colony_key"),
        F.col("colony"),
        clean_label(F.col("district")).alias("district"),
        "center_lat",
        "center_lon",
        "radius_m",
    )


def positions_per_colony(clean: DataFrame, colonies: DataFrame) -> DataFrame:
    """Clean pings and distinct entities per registered colony, plus one row for the rest."""
    reg = register(colonies)
    per_label = clean.groupBy(F.col("colony").alias("colony_key"), "id").agg(F.count(F.lit(1)).alias("_p"))
    matched = per_label.join(reg.select("colony_key"), "colony_key", "left_semi")
    by_colony = matched.groupBy("colony_key").agg(
        F.sum("_p").cast("long").alias("pings"), F.count(F.lit(1)).alias("entities")
    )
    listed = reg.join(by_colony, "colony_key", "left").select(
        "colony",
        F.col("district"),
        F.coalesce(F.col("pings"), F.lit(0)).cast("long").alias("pings"),
        F.coalesce(F.col("entities"), F.lit(0)).cast("long").alias("entities"),
    )
    unmatched = per_label.join(reg.select("colony_key"), "colony_key", "left_anti")
    rest = (
        unmatched.groupBy("id")
        .agg(F.sum("_p").alias("_p"))
        .agg(F.sum("_p").cast("long").alias("pings"), F.count(F.lit(1)).alias("entities"))
        .filter(F.col("pings").isNotNull())
        .select(
            F.lit(None).cast("string").alias("colony"),
            F.lit(None).cast("string").alias("district"),
            "pings",
            F.col("entities").cast("long"),
        )
    )
    return listed.unionByName(rest)


def cases_per_colony(cases: DataFrame, first_snapshot: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Cases and active cases per colony of the entities seen in the first snapshot."""
    m = cases.join(first_snapshot.select("id", "colony"), "id", "inner")
    return m.groupBy("colony").agg(
        F.count(F.lit(1)).alias("cases"), F.count(F.when(is_active(as_of), 1)).alias("active")
    )


def cases_per_district(per_colony: DataFrame, colonies: DataFrame) -> DataFrame:
    """Sum a per-colony case count up to districts; unmatched colonies form a null district."""
    reg = register(colonies).select("colony_key", "district")
    m = per_colony.join(reg, per_colony["colony"] == reg["colony_key"], "left")
    return m.groupBy("district").agg(
        F.sum("cases").cast("long").alias("cases"), F.sum("active").cast("long").alias("active")
    )


def seed_reports_by_source(index_cases: DataFrame, first_snapshot_ids: DataFrame) -> DataFrame:
    """Reports, distinct seeds and seeds located in the first snapshot, per source."""
    rows = index_cases.filter(F.col("id").isNotNull()).select(
        "id", clean_label(F.col("reported_by")).alias("reported_by")
    )
    per_id = rows.groupBy("reported_by", "id").agg(F.count(F.lit(1)).alias("_r"))
    located = first_snapshot_ids.select(F.col("id").alias("_lid"), F.lit(1).alias("_found"))
    m = per_id.join(located, per_id["id"] == located["_lid"], "left")
    return m.groupBy("reported_by").agg(
        F.sum("_r").cast("long").alias("reports"),
        F.count(F.lit(1)).alias("seeds"),
        F.count("_found").alias("located"),
    )


def unknown_seed_ids(index_cases: DataFrame, first_snapshot_ids: DataFrame) -> DataFrame:
    """Seed ids with no position in the first snapshot, with their report counts."""
    per_id = index_cases.filter(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("reports"))
    return per_id.join(first_snapshot_ids.select("id"), "id", "left_anti")


def zone_exposure_share(susceptibles: DataFrame, exposed: DataFrame, colony_of: DataFrame) -> DataFrame:
    """Per colony, susceptibles, exposed susceptibles and their ratio."""
    flagged = susceptibles.select("id").join(
        exposed.select("id", F.lit(1).alias("_e")), "id", "left"
    ).join(colony_of.select("id", "colony"), "id", "left")
    per = flagged.groupBy("colony").agg(
        F.count(F.lit(1)).alias("susceptibles"), F.count("_e").alias("exposed")
    )
    return per.withColumn("share", F.col("exposed") / F.col("susceptibles"))
