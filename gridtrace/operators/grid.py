"""Snapping positions to grid tiles and shaping entity rows.

The grid origin is the minimum latitude and longitude of the rows being
tiled (or of each group, such as each snapshot), computed as a one-row (or
one-row-per-group) aggregate with a partial step on every partition, and
attached to the rows with a broadcast join. The broadcast side has one row
per group by construction, so its size is bounded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtrace import schemas
from gridtrace.functions.geo import finite, tile_index, tile_step_degrees
from gridtrace.functions.times import ts_literal


def attach_bounds(df: DataFrame) -> DataFrame:
    """Add the table-wide min and max latitude and longitude to every row."""
    bounds = df.agg(
        F.min("latitude").alias("min_latitude"),
        F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"),
        F.max("longitude").alias("max_longitude"),
    )
    return df.crossJoin(F.broadcast(bounds))


def assign_tiles(
    df: DataFrame,
    tile_m: float = 1.0,
    origin: tuple[float, float] | None = None,
    by: list[str] | None = None,
) -> DataFrame:
    """Add ``tile_x`` (from latitude) and ``tile_y`` (from longitude).

    ``origin`` pins the grid to a fixed (latitude, longitude); otherwise it
    is the minimum of the rows, or of each group of ``by`` columns. NaN and
    infinite coordinates get a null tile and don't count for the minimum. Other
    columns pass through; existing tile columns are replaced.
    """
    step = tile_step_degrees(tile_m)
    base = df.drop("tile_x", "tile_y")
    if origin is not None:
        lat0, lon0 = F.lit(float(origin[0])), F.lit(float(origin[1]))
        return base.withColumns(
            {
                "tile_x": tile_index(F.col("latitude"), lat0, step),
                "tile_y": tile_index(F.col("longitude"), lon0, step),
            }
        )
    mins = [F.min(finite(F.col("latitude"))).alias("_lat0"), F.min(finite(F.col("longitude"))).alias("_lon0")]
    if by:
        origins = base.groupBy(*by).agg(*mins)
        joined = base.join(F.broadcast(origins), on=by, how="left")
    else:
        joined = base.crossJoin(F.broadcast(base.agg(*mins)))
    return joined.withColumns(
        {
            "tile_x": tile_index(F.col("latitude"), F.col("_lat0"), step),
            "tile_y": tile_index(F.col("longitude"), F.col("_lon0"), step),
        }
    ).drop("_lat0", "_lon0")


def to_entities(df: DataFrame, infected_at: dt.datetime | str | None = None, ts_type: str = "timestamp") -> DataFrame:
    """Project tiled rows to the eight entity columns.

    ``infectedDate`` becomes the given instant (or null) on every row and
    both end dates are reset to null. With ``ts_type`` "timestamp_ntz" the
    dates have no time zone and ``infectedDate`` is the instant's UTC time.
    """
    schemas.require_columns(df, ["id", "latitude", "longitude", "tile_x", "tile_y"], "tiled rows")
    null_ts = F.lit(None).cast(ts_type)
    return df.select(
        "id",
        "latitude",
        "longitude",
        "tile_x",
        "tile_y",
        ts_literal(infected_at, ts_type).alias("infectedDate"),
        null_ts.alias("deadDate"),
        null_ts.alias("recoveredDate"),
    )


def snapshot_entities(clean: DataFrame, snapshot: int, tile_m: float = 1.0) -> DataFrame:
    """Entities of one snapshot on that snapshot's own grid, with null dates."""
    rows = clean.filter(F.col("snapshot") == F.lit(snapshot)).select("id", "latitude", "longitude")
    return to_entities(assign_tiles(rows, tile_m))


def buffer_tiles(df: DataFrame, distance: int) -> DataFrame:
    """Give each row the inclusive box of tiles within ``distance``; not clipped."""
    if distance < 0:
        raise ValueError("distance must not be negative")
    d = F.lit(int(distance))
    return df.withColumns(
        {
            "x_min": F.col("tile_x") - d,
            "x_max": F.col("tile_x") + d,
            "y_min": F.col("tile_y") - d,
            "y_max": F.col("tile_y") + d,
        }
    )


def select_seed_cohort(df: DataFrame, k: int) -> DataFrame:
    """Distinct ids below ``k``: a predicate on the id, not a sample."""
    return df.filter(F.col("id") < F.lit(int(k))).select("id").distinct()

