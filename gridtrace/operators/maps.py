"""Case maps whose squares are small where many entities live and large where few do."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def adaptive_case_map(entities: DataFrame, cases: DataFrame, most: int = 100) -> DataFrame:
    """One row per square with its entities, its cases and their ratio.

    The map starts as one square from tile (0, 0) whose side is a power of two.
    A square with more than ``most`` entities is split into four, down to single
    tiles. As counts only fall from a square to those inside it, a square is on
    the map if the one around it is too full and it isn't itself: no level waits
    for another. Tiles are not negative; entities without a tile have no square.
    Ids among ``cases`` count as cases whatever their dates.
    """
    placed = entities.filter(F.col("tile_x").isNotNull() & F.col("tile_y").isNotNull()).select("id", "tile_x", "tile_y")
    known = cases.select("id").distinct().withColumn("is_case", F.lit(1))
    tiles = placed.join(known, "id", "left").groupBy("tile_x", "tile_y").agg(F.count(F.lit(1)).alias("entities"), F.count("is_case").alias("cases"))
    extent = placed.agg(F.greatest(F.max("tile_x"), F.max("tile_y"))).first()[0] or 0
    levels = extent.bit_length()
    level = F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level")
    squares = tiles.select("*", level).groupBy(
        "level", F.expr("shiftright(tile_x, level)").alias("x"), F.expr("shiftright(tile_y, level)").alias("y")
    ).agg(F.sum("entities").alias("entities"), F.sum("cases").alias("cases"))
    full = squares.filter(F.col("entities") > most).select((F.col("level") - 1).alias("level"), F.col("x").alias("around_x"), F.col("y").alias("around_y"))
    inside = squares.filter((F.col("entities") <= most) | (F.col("level") == 0)).withColumns(
        {"around_x": F.shiftright("x", 1), "around_y": F.shiftright("y", 1)}
    )
    split = inside.join(full, ["level", "around_x", "around_y"], "left_semi").drop("around_x", "around_y")
    whole = squares.filter((F.col("level") == levels) & ((F.col("entities") <= most) | (F.col("level") == 0)))
    side = F.expr("shiftleft(1, level)")
    return split.unionByName(whole).select(
        (F.col("x") * side).alias("x_min"), (F.col("y") * side).alias("y_min"), side.alias("side"), "entities", "cases",
        (F.col("cases") / F.col("entities")).alias("attack_rate"),
    )
