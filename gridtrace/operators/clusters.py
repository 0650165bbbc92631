"""Groups of cases that stand near each other, directly or through other cases.

Cases link when their tiles are within ``distance`` on both axes. All cases in a
square cell of ``distance + 1`` tiles link, so cells are the nodes to connect and
a crowded cell costs no more than any other. Whether two neighbouring cells link
follows from the columns of tiles in them: of each column only the lowest and the
highest occupied tile matter, so a pair of cells compares few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtrace.sources.store import written


def connected_roots(links: DataFrame) -> DataFrame:
    """For links between numbers in columns ``a`` and ``b``: ``node`` and ``root``, the smallest node it reaches.

    Nodes that are their own root have no row. In each round every node hooks
    onto its smallest neighbour if that is smaller, hooks are followed to their
    ends by pointer jumping, and the links are carried over to these ends.
    """
    order = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    links = written(links.select(*order).filter("a < b").distinct(), "links")
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0)
    while not links.isEmpty():
        ends = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        ends = ends.unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("root")))
        hooks = written(ends.groupBy("node").agg(F.min("root").alias("root")).filter("root < node"), "hooks")
        while True:
            onward = hooks.select(F.col("node").alias("root"), F.col("root").alias("next"))
            jumped = written(hooks.join(onward, "root", "left"), "hooks")
            hooks = jumped.select("node", F.coalesce("next", "root").alias("root"))
            if jumped.filter("next IS NOT NULL").isEmpty():
                break
        moved = hooks.select(F.col("node").alias("root"), F.col("root").alias("next"))
        roots = roots.join(moved, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
        roots = written(roots.unionByName(hooks), "roots")
        for end in ("a", "b"):
            onward = hooks.select(F.col("node").alias(end), F.col("root").alias("next"))
            links = links.join(onward, end, "left").withColumn(end, F.coalesce("next", end)).drop("next")
        links = written(links.select(*order).filter("a < b").distinct(), "links")
    return roots


def outbreak_clusters(cases: DataFrame, distance: int = 10) -> DataFrame:
    """One row per cluster: its smallest case id, number of cases and tile bounds.

    Every case with a tile belongs to exactly one cluster; one without
    neighbours is a cluster of its own.
    """
    if distance < 0:
        raise ValueError("distance must not be negative")
    edge = F.lit(distance + 1)
    cell_x, cell_y = (F.floor(F.col(c) / edge).cast("long") for c in ("tile_x", "tile_y"))
    placed = cases.filter(F.col("tile_x").isNotNull() & F.col("tile_y").isNotNull())
    columns = placed.groupBy(cell_x.alias("cell_x"), cell_y.alias("cell_y"), "tile_x").agg(
        F.min("tile_y").alias("low"), F.max("tile_y").alias("high"), F.count(F.lit(1)).alias("cases"), F.min("id").alias("first_id")
    )
    columns = written(columns.withColumn("cell", F.shiftleft("cell_x", 32) + F.col("cell_y") + F.lit(1 << 31)), "case-cells")

    # Half of a cell's neighbours; the others look back at it.
    ahead = F.array(*(F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in ((0, 1), (1, -1), (1, 0), (1, 1))))
    own = columns.withColumn("to", F.explode(ahead)).select(
        F.col("cell").alias("a"), F.col("tile_x").alias("own_x"), F.col("low").alias("own_low"), F.col("high").alias("own_high"),
        (F.col("cell_x") + F.col("to.dx")).alias("cell_x"), (F.col("cell_y") + F.col("to.dy")).alias("cell_y"),
    )
    near = (
        (F.abs(F.col("tile_x") - F.col("own_x")) <= distance)
        & (F.col("low") - F.col("own_high") <= distance)
        & (F.col("own_low") - F.col("high") <= distance)
    )
    links = own.join(columns, ["cell_x", "cell_y"]).filter(near).select("a", F.col("cell").alias("b"))
    roots = connected_roots(links).withColumnRenamed("node", "cell")
    return columns.join(roots, "cell", "left").groupBy(F.coalesce("root", "cell").alias("root")).agg(
        F.min("first_id").alias("cluster_id"), F.sum("cases").alias("cases"),
        F.min("tile_x").alias("x_min"), F.max("tile_x").alias("x_max"), F.min("low").alias("y_min"), F.max("high").alias("y_max"),
    ).drop("root")
