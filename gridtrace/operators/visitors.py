"""How many different entities visited each area in any period, from stored summaries.

Each snapshot leaves one mergeable sketch of the ids on every tile. A period's
visitors come from merging the sketches of its snapshots, so the pings are read
once and a new snapshot is added without touching earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrace.sources import store

#: Sketches of 2 ** 14 registers: a standard error of 0.8%, and exact for small numbers.
SKETCH_BITS = 14
SUMMARY = "tile_x INT, tile_y INT, ids BINARY, snapshot INT"


def add_snapshots(tiled: DataFrame, root: str) -> None:
    """Store a sketch per tile for every snapshot of ``tiled`` that ``root`` has none of yet.

    Tiles are on a grid that all snapshots share. Each load is a folder of its
    own, trusted only once complete.
    """
    spark = tiled.sparkSession
    known = summaries(spark, root).select("snapshot").distinct()
    new = tiled.join(known, "snapshot", "left_anti").filter(F.col("tile_x").isNotNull() & F.col("tile_y").isNotNull())
    sketches = new.groupBy("snapshot", "tile_x", "tile_y").agg(F.hll_sketch_agg("id", F.lit(SKETCH_BITS)).alias("ids"))
    number = len(store.list_children(spark, root))
    sketches.hint("rebalance", "snapshot").write.partitionBy("snapshot").parquet(f"{root}/load={number:06d}")


def summaries(spark: SparkSession, root: str) -> DataFrame:
    """The stored sketches: ``tile_x, tile_y, ids, snapshot``."""
    loads = [f"{root}/{name}" for name in store.list_children(spark, root) if name.startswith("load=")]
    loads = [path for path in loads if store.is_complete(spark, path)]
    if not loads:
        return spark.createDataFrame([], SUMMARY)
    return spark.read.schema(SUMMARY).option("basePath", root).parquet(*loads).select("tile_x", "tile_y", "ids", "snapshot")


def visitors(stored: DataFrame, periods: DataFrame) -> DataFrame:
    """Approximate distinct visitors per tile and period with any.

    ``periods`` has ``first_snapshot`` and ``last_snapshot``, both included.
    """
    within = (F.col("snapshot") >= F.col("first_snapshot")) & (F.col("snapshot") <= F.col("last_snapshot"))
    # Each snapshot meets the periods it belongs to by an equal key, not by comparing all of them.
    days = periods.distinct().withColumn("snapshot", F.explode(F.sequence("first_snapshot", "last_snapshot")))
    met = stored.join(days, "snapshot").filter(within)
    merged = met.groupBy("tile_x", "tile_y", "first_snapshot", "last_snapshot").agg(F.hll_union_agg("ids").alias("ids"))
    return merged.select("tile_x", "tile_y", "first_snapshot", "last_snapshot", F.hll_sketch_estimate("ids").alias("visitors"))
