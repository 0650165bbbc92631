"""Case state, seed reports and the colony register.

The saved case state can hold several rows for one id (exact repeats, and a
restarted run's second version). The case table keeps one row per id, the
earliest infection (then earliest death, then earliest recovery, nulls
last), as one aggregation on id with a map-side partial step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrace import schemas
from gridtrace.functions.times import NO_ZONE, utc_instant, utc_wall_clock


def read_case_state(spark: SparkSession, path: str) -> DataFrame:
    """Scan a saved case state with the declared schema."""
    return spark.read.schema(schemas.CASE_STATE).parquet(path)


def read_index_cases(spark: SparkSession, path: str) -> DataFrame:
    """Scan the reported index cases with the declared schema."""
    return spark.read.schema(schemas.INDEX_CASES).parquet(path)


def read_colonies(spark: SparkSession, path: str) -> DataFrame:
    """Scan the colony register with the declared schema."""
    return spark.read.schema(schemas.COLONIES).parquet(path)


def case_table(state: DataFrame) -> DataFrame:
    """Resolve a case state to one row per id: 'the case table'.

    Among an id's rows keep the earliest infectedDate, then the earliest
    deadDate, then the earliest recoveredDate, nulls last in each. Rows
    with a null id are dropped. Dates are returned as stored.
    """
    key = F.expr("named_struct(" + ",".join(f"'{c}_missing', {c} IS NULL, '{c}', {c}" for c in schemas.DATE_COLUMNS) + ")")
    best = state.filter(F.col("id").isNotNull()).groupBy("id").agg(F.min(key).alias("w"))
    return best.select("id", *[F.col(f"w.{c}").alias(c) for c in schemas.DATE_COLUMNS])


def date_type(cases: DataFrame) -> str:
    """The type of a case table's dates: "timestamp", or "timestamp_ntz" for UTC times without a time zone."""
    return cases.schema["infectedDate"].dataType.typeName()


def with_date_type(cases: DataFrame, wanted: str) -> DataFrame:
    """The cases with their dates in the wanted type; the session's time zone plays no part."""
    convert = utc_wall_clock if wanted == NO_ZONE else utc_instant
    changed = {c: convert(F.col(c)) for c in schemas.DATE_COLUMNS if cases.schema[c].dataType.typeName() != wanted}
    return cases.withColumns(changed) if changed else cases


def seed_ids(index_cases: DataFrame) -> DataFrame:
    """Distinct reported ids with their first non-null report time."""
    return (
        index_cases.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("reported_at").alias("first_reported_at"))
    )


def case_rows(df: DataFrame) -> DataFrame:
    """Project any case-bearing table to the four case-state columns."""
    schemas.require_columns(df, schemas.CASE_COLUMNS, "case rows")
    return df.select(*schemas.CASE_COLUMNS)
