"""Declared schemas of the input tables and of the entity and case rows."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_POSITIONS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("snapshot", T.IntegerType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("colony", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("device_tag", T.StringType()),
    ]
)

INDEX_CASES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("reported_at", T.TimestampType()),
        T.StructField("reported_by", T.StringType()),
    ]
)

CASE_STATE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("infectedDate", T.TimestampType()),
        T.StructField("deadDate", T.TimestampType()),
        T.StructField("recoveredDate", T.TimestampType()),
    ]
)

SICK_REPORTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("onset_at", T.TimestampType()),
        T.StructField("tested_at", T.TimestampType()),
        T.StructField("reported_at", T.TimestampType()),
        T.StructField("reported_by", T.StringType()),
        T.StructField("result", T.StringType()),
    ]
)

TRACK_FIXES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("fixed_at", T.TimestampType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("heading", T.IntegerType()),
    ]
)

COLONIES = T.StructType(
    [
        T.StructField("colony", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("center_lat", T.DoubleType()),
        T.StructField("center_lon", T.DoubleType()),
        T.StructField("radius_m", T.DoubleType()),
        T.StructField("share", T.DoubleType()),
    ]
)

POSITIONS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

SEED_IDS = T.StructType([T.StructField("id", T.LongType())])

DATE_COLUMNS = ["infectedDate", "deadDate", "recoveredDate"]


def case_state(date_type: str = "timestamp") -> T.StructType:
    """Schema of a case state whose dates are instants, or with "timestamp_ntz" UTC times without a time zone."""
    dates = T.TimestampNTZType() if date_type == "timestamp_ntz" else T.TimestampType()
    return T.StructType([T.StructField("id", T.LongType()), *(T.StructField(c, dates) for c in DATE_COLUMNS)])


ENTITY_COLUMNS = ["id", "latitude", "longitude", "tile_x", "tile_y", *DATE_COLUMNS]
CASE_COLUMNS = ["id", *DATE_COLUMNS]
ZONE_COLUMNS = ["x_min", "x_max", "y_min", "y_max"]
CLEAN_POSITION_COLUMNS = [
    "id",
    "snapshot",
    "observed_at",
    "received_at",
    "latitude",
    "longitude",
    "colony",
    "source",
]


def require_columns(df, columns, what: str = "input") -> None:
    """Fail early, with a readable message, when a required column is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns {missing}; has {df.columns}")

# The clean positions table as stored: one row per (id, snapshot).
CLEAN_POSITIONS = T.StructType(
    [f for f in RAW_POSITIONS.fields if f.name in CLEAN_POSITION_COLUMNS and f.name != "snapshot"]
    + [T.StructField("snapshot", T.IntegerType())]
)
