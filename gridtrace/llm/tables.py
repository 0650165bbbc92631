"""Intermediate tables in the shared folder, so that lost executors don't undo finished steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtrace.session import fresh_dir

#: A key is common if it has one in so many rows; there can't be more common keys than that.
COMMON_SHARE = 1_000


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written once to a new folder under the shared folder and read back."""
    spark = df.sparkSession
    folder = fresh_dir(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def unused(df: DataFrame, name: str) -> str:
    """A column name that ``df`` doesn't have, in any spelling of upper and lower case: ``name``, or that with underscores."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def joined_with_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """The rows with the columns of their group, from a table with one row per key and its number of rows, ``size``.

    Common keys are joined by broadcast, ``COMMON_SHARE`` groups at most, and
    their rows stay where they are. So no task gets all rows of one group.
    Rows whose key is null or has no group are left out.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_common = F.col(size) * COMMON_SHARE >= total
    common = F.broadcast(groups.where(is_common))
    others = rows.join(common.select(key), key, "left_anti").where(F.col(key).isNotNull())
    return rows.join(common, key).unionByName(others.join(groups.where(~is_common), key))
