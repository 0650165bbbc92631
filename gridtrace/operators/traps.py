"""Place traps so that every case is within reach of one, the most useful traps first.

Traps are placed one at a time, each where it reaches the most cases that no
earlier trap does. That order needn't be followed step by step: a place that is
the best choice for every case it still reaches keeps all of them until its turn
comes. So each round places all such traps at once, wherever they are, and takes
away the cases they reach. As the number of new cases never rises from trap to
trap, sorting by it gives the traps their order in the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtrace.operators.proximity import tiles_within
from gridtrace.sources.store import written


def place_traps(cases: DataFrame, distance: int = 10) -> DataFrame:
    """One row per trap: ``trap`` from 1, its tile, the ``cases`` that it is the first to reach, and ``total_cases`` so far.

    A trap stands on a tile that holds a case and reaches those within
    ``distance`` tiles on both axes. Ties go to the smallest tile_x, then tile_y.
    Cases without a tile can't be reached.
    """
    placed = cases.filter(F.col("tile_x").isNotNull() & F.col("tile_y").isNotNull())
    tiles = written(placed.groupBy("tile_x", "tile_y").agg(F.count(F.lit(1)).alias("here")), "case-tiles")
    open_cases = written(tiles_within(tiles.select("tile_x", "tile_y"), tiles, distance), "trap-reach")
    traps = None
    while not open_cases.isEmpty():
        gains = open_cases.groupBy("tile_x", "tile_y").agg(F.sum("here").alias("cases"))
        choices = open_cases.join(gains, ["tile_x", "tile_y"]).withColumn("choice", F.struct((-F.col("cases")).alias("fewest"), "tile_x", "tile_y"))
        best = choices.groupBy("case_x", "case_y").agg(F.min("choice").alias("best"))
        settled = choices.join(best, ["case_x", "case_y"]).groupBy("tile_x", "tile_y", "cases").agg(F.bool_and(F.col("choice") == F.col("best")).alias("first"))
        new = written(settled.filter("first").drop("first"), "traps")
        traps = new if traps is None else traps.unionByName(new)
        reached = open_cases.join(new, ["tile_x", "tile_y"], "left_semi").select("case_x", "case_y").distinct()
        open_cases = written(open_cases.join(reached, ["case_x", "case_y"], "left_anti"), "trap-reach")
    if traps is None:
        return placed.sparkSession.createDataFrame([], "trap BIGINT, tile_x INT, tile_y INT, cases BIGINT, total_cases BIGINT")
    # Traps are numbered within columns of tiles; only the columns' sizes are put in order together.
    columns = traps.groupBy("cases", "tile_x").agg(F.count(F.lit(1)).alias("size"))
    before = Window.orderBy(F.desc("cases"), "tile_x").rowsBetween(Window.unboundedPreceding, -1)
    columns = columns.select(
        "cases", "tile_x", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("earlier"),
        F.coalesce(F.sum(F.col("size") * F.col("cases")).over(before), F.lit(0)).alias("earlier_cases"),
    )
    number = F.row_number().over(Window.partitionBy("cases", "tile_x").orderBy("tile_y"))
    return traps.withColumn("number", number).join(columns, ["cases", "tile_x"]).select(
        (F.col("earlier") + F.col("number")).alias("trap"), "tile_x", "tile_y", "cases", (F.col("earlier_cases") + F.col("number") * F.col("cases")).alias("total_cases")
    )
