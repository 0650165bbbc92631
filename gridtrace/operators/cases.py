"""Case status, position refresh and the case/susceptible split.

A case's status follows from its three dates and a point in time: active
while each end date is null or not yet passed (an end date equal to the
time still counts as active). Joins on id merge both tables: the case table
grows with the outbreak, and a run of many steps that broadcast it in each of
them would pass it through the driver again and again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtrace import schemas
from gridtrace.functions.times import ts_literal


def is_active(as_of: dt.datetime | str | Column, date_type: str = "timestamp") -> Column:
    """True while neither end date is before ``as_of``; infectedDate is not tested."""
    t = as_of if isinstance(as_of, Column) else ts_literal(as_of, date_type)
    dead, rec = F.col("deadDate"), F.col("recoveredDate")
    return (dead.isNull() | (dead >= t)) & (rec.isNull() | (rec >= t))


def active_cases(cases: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Cases that have neither died nor recovered by ``as_of``."""
    return cases.filter(is_active(as_of, cases.schema["deadDate"].dataType.typeName()))


def status_at(as_of: dt.datetime | str | Column) -> Column:
    """'dead', 'recovered' or 'active' at ``as_of``.

    Dead when the death is before ``as_of`` and no earlier recovery
    precedes it; otherwise recovered when the recovery is before
    ``as_of``; otherwise active.
    """
    t = as_of if isinstance(as_of, Column) else ts_literal(as_of)
    dead, rec = F.col("deadDate"), F.col("recoveredDate")
    is_dead = (dead < t) & (rec.isNull() | (rec >= t) | (rec >= dead))
    return F.when(is_dead, F.lit("dead")).when(rec < t, F.lit("recovered")).otherwise(F.lit("active"))


def refresh_positions(cases: DataFrame, entities: DataFrame, keep_missing: bool = False) -> DataFrame:
    """Move cases to their positions in a snapshot, keeping their dates.

    Cases absent from the snapshot drop out, or with ``keep_missing`` stay
    with a null position and tiles.
    """
    dates = cases.select(*schemas.CASE_COLUMNS)
    where = entities.select("id", "latitude", "longitude", "tile_x", "tile_y")
    joined = dates.join(where.hint("merge"), on="id", how="left" if keep_missing else "inner")
    return joined.select(*schemas.ENTITY_COLUMNS)


def susceptible_entities(entities: DataFrame, cases: DataFrame) -> DataFrame:
    """Entities whose id never occurs among the cases, whatever their dates."""
    return entities.join(cases.select("id").hint("merge"), on="id", how="left_anti")


def lookup_seeds(seed_ids: DataFrame, entities: DataFrame) -> DataFrame:
    """Entity rows of the seed ids present in the snapshot; unknown ids drop out."""
    ids = seed_ids.select("id").filter(F.col("id").isNotNull()).distinct()
    return entities.join(ids.hint("merge"), on="id", how="left_semi")


def append_cases(new: DataFrame, existing: DataFrame) -> DataFrame:
    """Plain union by column name, keeping every row."""
    return new.unionByName(existing)
