"""Areas with more cases than their population explains.

Every rectangle of whole tiles is an area, and its score is the log likelihood
ratio of a raised share of cases inside it. Entities and cases are counted per tile
first. Running sums over the grid then give the numbers of any rectangle from a few
differences, so the search depends on the size of the map, not on the population.
Each task searches the rectangles that begin in one column of tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tiles of the largest map that is searched; its running sums travel with every task.
MOST_TILES = 1_000_000
FOUND = "x_min INT, x_max INT, y_min INT, y_max INT, entities BIGINT, cases BIGINT, expected DOUBLE, score DOUBLE"


class Area(NamedTuple):
    """An area with inclusive tile bounds."""

    x_min: int
    x_max: int
    y_min: int
    y_max: int
    entities: int
    cases: int
    expected: float
    score: float

    def order(self) -> tuple:
        """Sorts the best area first: by score, then the fewest tiles, then the smallest corner."""
        tiles = (self.x_max - self.x_min + 1) * (self.y_max - self.y_min + 1)
        return -self.score, tiles, self.x_min, self.y_min, self.x_max

    def meets(self, other: Area) -> bool:
        """Whether the areas share a tile."""
        return self.x_min <= other.x_max and other.x_min <= self.x_max and self.y_min <= other.y_max and other.y_min <= self.y_max


def log_ratio(cases: int, expected: float, all_cases: int) -> float:
    """How much more likely the cases are if the area has a share of its own."""
    outside = all_cases - cases
    return cases * math.log(cases / expected) + (outside * math.log(outside / (all_cases - expected)) if outside else 0.0)


def best_area(entities: np.ndarray, cases: np.ndarray, x_min: int, taken: list[Area]) -> Area | None:
    """The best area that begins at column ``x_min`` and shares no tile with those taken.

    Both arrays hold running sums from the corner of the grid, so they have one
    more row and column than it.
    """
    everyone, all_cases = int(entities[-1, -1]), int(cases[-1, -1])
    low, high = np.triu_indices(entities.shape[1] - 1)
    best = None
    for x_max in range(x_min, entities.shape[0] - 1):
        n, c = (sums[x_max + 1] - sums[x_min] for sums in (entities, cases))
        n, c = n[high + 1] - n[low], c[high + 1] - c[low]
        free = c * everyone > all_cases * n
        for area in taken:
            if area.x_min <= x_max and x_min <= area.x_max:
                free &= (low > area.y_max) | (high < area.y_min)
        at = np.flatnonzero(free)
        if not len(at):
            continue
        inside, expected = c[at].astype(float), all_cases * n[at] / everyone
        outside = all_cases - inside
        score = inside * np.log(inside / expected) + outside * np.log(np.maximum(outside, 1) / np.maximum(all_cases - expected, 1e-300))
        # Equal numbers must give equal scores, so the closest few are computed again one by one.
        for i in at[score >= score.max() * (1 - 1e-12)].tolist():
            share = all_cases * int(n[i]) / everyone
            area = Area(x_min, x_max, int(low[i]), int(high[i]), int(n[i]), int(c[i]), share, log_ratio(int(c[i]), share, all_cases))
            best = area if best is None else min(best, area, key=Area.order)
    return best


def excess_areas(entities: DataFrame, case_ids: DataFrame, most: int = 10) -> DataFrame:
    """Up to ``most`` areas with more cases than expected, best first: ``rank``, tile bounds, numbers and score.

    ``entities`` has ``id, tile_x, tile_y`` with tiles from 0 on; ids among
    ``case_ids`` are cases. Each area is the best that shares no tile with an
    earlier one. Ties go to the fewest tiles, then the smallest x_min, y_min and
    x_max. Without an excess anywhere there are no rows.
    """
    spark = entities.sparkSession
    known = case_ids.select("id").distinct().withColumn("is_case", F.lit(1))
    placed = entities.filter(F.col("tile_x").isNotNull() & F.col("tile_y").isNotNull()).join(known, "id", "left")
    counts = placed.groupBy("tile_x", "tile_y").agg(F.count(F.lit(1)).alias("entities"), F.count("is_case").alias("cases"))
    width, height = (1 + (top if top is not None else -1) for top in entities.agg(F.max("tile_x"), F.max("tile_y")).first())
    if width * height > MOST_TILES:
        raise ValueError(f"the map has {width} x {height} tiles, more than {MOST_TILES}; use larger tiles")
    tiles = counts.toPandas()
    sums = []
    for column in ("entities", "cases"):
        grid = np.zeros((width + 1, height + 1), np.int64)
        grid[tiles.tile_x + 1, tiles.tile_y + 1] = tiles[column]
        sums.append(grid.cumsum(axis=0).cumsum(axis=1))

    found: list[Area] = []
    bests: dict[int, Area] = {}
    stale = list(range(width)) if len(tiles) else []
    while len(found) < most:
        if stale:
            taken = list(found)

            def search(batches: Iterator[pd.DataFrame], taken: list[Area] = taken) -> Iterator[pd.DataFrame]:
                for batch in batches:
                    areas = [best_area(*sums, x_min, taken) for x_min in batch.x_min.tolist()]
                    yield pd.DataFrame([a for a in areas if a], columns=list(Area._fields))

            columns = spark.createDataFrame([(x,) for x in stale], "x_min INT").repartition(min(len(stale), 4 * spark.sparkContext.defaultParallelism))
            for x in stale:
                bests.pop(x, None)
            bests.update((row.x_min, Area(*row)) for row in columns.mapInPandas(search, FOUND).collect())
        if not bests:
            break
        found.append(min(bests.values(), key=Area.order))
        # A column's best area stays the best unless the new one takes a tile of it.
        stale = [x for x, area in bests.items() if area.meets(found[-1])]
    return spark.createDataFrame([(rank, *area) for rank, area in enumerate(found, 1)], f"rank INT, {FOUND}")
