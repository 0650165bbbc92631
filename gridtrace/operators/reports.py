"""Outbreak reports: cases per tile, extent, incidence and status curves.

All reports are aggregations with a map-side partial step. Time series are
aggregated to one row per day first; only that day-level table, whose size
is bounded by the length of the outbreak rather than by the number of
cases, is ordered for running totals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtrace.functions.times import days_between, label, utc_day
from gridtrace.operators.cases import status_at

MINUTE = "yyyy-MM-dd HH:mm"
MINUTE_12H = "yyyy-MM-dd hh:mm"
DAY = "yyyy-MM-dd"
MONTH = "yyyy-MM"


def cases_per_tile(cases: DataFrame) -> DataFrame:
    """Number of cases on each tile; tiles without cases have no row."""
    return cases.groupBy("tile_x", "tile_y").agg(F.count(F.lit(1)).alias("infected"))


def hot_tile_streaks(placed: DataFrame, top: int = 10) -> DataFrame:
    """Unbroken series of snapshots in which a tile is among the busiest by number of cases.

    ``placed`` has one row per case and ``snapshot``, with its tile on a grid
    that all snapshots share. A tile is hot while fewer than ``top`` tiles
    hold more cases; streaks of one snapshot are left out. Cases are counted
    before tiles are ranked, so a snapshot is ranked over tiles, not cases.
    """
    counts = placed.groupBy("snapshot", "tile_x", "tile_y").agg(F.count(F.lit(1)).alias("cases"))
    place = F.rank().over(Window.partitionBy("snapshot").orderBy(F.desc("cases")))
    hot = counts.withColumn("place", place).filter(F.col("place") <= top)
    # Within a streak the snapshot and its number in the tile's series rise alike.
    number = F.row_number().over(Window.partitionBy("tile_x", "tile_y").orderBy("snapshot"))
    streaks = hot.withColumn("streak", F.col("snapshot") - number).groupBy("tile_x", "tile_y", "streak")
    found = streaks.agg(
        F.min("snapshot").alias("first_snapshot"),
        F.max("snapshot").alias("last_snapshot"),
        F.count(F.lit(1)).cast("int").alias("snapshots"),
    )
    return found.filter(F.col("snapshots") >= 2).drop("streak")


def population_extent(*parts: DataFrame) -> DataFrame:
    """Min and max of coordinates and tiles, and the row count, over all parts.

    Always one row; empty input gives nulls and ``total = 0``.
    """
    cols = ["latitude", "longitude", "tile_x", "tile_y"]
    rows = parts[0].select(*cols)
    for p in parts[1:]:
        rows = rows.unionByName(p.select(*cols))
    return rows.agg(*_extent_aggs())


def extent_by(rows: DataFrame, by: list[str]) -> DataFrame:
    """Population extent per group of ``by`` columns."""
    return rows.groupBy(*by).agg(*_extent_aggs())


def _extent_aggs() -> list:
    return [
        F.min("latitude").alias("min_latitude"),
        F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"),
        F.max("longitude").alias("max_longitude"),
        F.min("tile_x").alias("min_tile_x"),
        F.max("tile_x").alias("max_tile_x"),
        F.min("tile_y").alias("min_tile_y"),
        F.max("tile_y").alias("max_tile_y"),
        F.count(F.lit(1)).alias("total"),
    ]


def incidence_history(cases: DataFrame, pattern: str = MINUTE) -> DataFrame:
    """Cases per formatted infection time; null times form one null label.

    The default is the minute on the 24-hour clock. ``MINUTE_12H`` gives the
    12-hour label without AM/PM, which merges 02:05 with 14:05.
    """
    return cases.groupBy(label("infectedDate", pattern).alias("dateRep")).agg(
        F.count(F.lit(1)).alias("qty_infected")
    )


def total_cases(cases: DataFrame) -> DataFrame:
    """One row: the number of cases, all statuses included."""
    return cases.agg(F.count(F.lit(1)).alias("total_cases"))


def case_status_summary(cases: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Number of cases per status at ``as_of``."""
    return cases.groupBy(status_at(as_of).alias("status")).agg(F.count(F.lit(1)).alias("cases"))


def outcomes_per_day(cases: DataFrame) -> DataFrame:
    """Deaths and recoveries per UTC day on which they fall."""
    deaths = cases.filter(F.col("deadDate").isNotNull()).select(
        utc_day(F.col("deadDate")).alias("day"), F.lit(1).alias("_d"), F.lit(0).alias("_r")
    )
    recs = cases.filter(F.col("recoveredDate").isNotNull()).select(
        utc_day(F.col("recoveredDate")).alias("day"), F.lit(0).alias("_d"), F.lit(1).alias("_r")
    )
    return deaths.unionByName(recs).groupBy("day").agg(
        F.sum("_d").cast("long").alias("deaths"), F.sum("_r").cast("long").alias("recoveries")
    )


def cumulative_incidence(cases: DataFrame) -> DataFrame:
    """New infections per UTC day and their running total."""
    per_day = (
        cases.filter(F.col("infectedDate").isNotNull())
        .groupBy(utc_day(F.col("infectedDate")).alias("day"))
        .agg(F.count(F.lit(1)).alias("new_cases"))
    )
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("cumulative", F.sum("new_cases").over(w).cast("long"))


def sir_daily_curve(cases: DataFrame, last_day: dt.date | str) -> DataFrame:
    """Infected, active, dead and recovered at the end of every day.

    Each case contributes two events: it joins 'infected' and 'active' on its
    infection day, and, if it ends, it leaves 'active' for 'dead' or
    'recovered' on the later of its infection day and its end day. Events
    are counted per day, days without events are filled in, and running sums
    give the states at each day's end.
    """
    last = dt.date.fromisoformat(last_day) if isinstance(last_day, str) else last_day
    inf = cases.filter(F.col("infectedDate").isNotNull())
    dead, rec = F.col("deadDate"), F.col("recoveredDate")
    # The terminal status a case reaches (if its end dates allow one), and when.
    dies = dead.isNotNull() & (rec.isNull() | (rec >= dead))
    end_ts = F.when(dies, dead).when(rec.isNotNull(), rec)
    kind = F.when(dies, F.lit("dead")).when(rec.isNotNull(), F.lit("recovered"))
    inf_day = utc_day(F.col("infectedDate"))
    ev = inf.select(
        inf_day.alias("inf_day"),
        F.greatest(inf_day, utc_day(end_ts)).alias("end_day"),
        kind.alias("kind"),
    )
    starts = ev.groupBy(F.col("inf_day").alias("day")).agg(F.count(F.lit(1)).alias("_inf"))
    ends = (
        ev.filter(F.col("kind").isNotNull())
        .groupBy(F.col("end_day").alias("day"))
        .agg(
            F.count(F.when(F.col("kind") == "dead", 1)).alias("_dead"),
            F.count(F.when(F.col("kind") == "recovered", 1)).alias("_rec"),
        )
    )
    first = inf.agg(F.min(inf_day).alias("first_day"))
    span = F.when(
        F.col("first_day") <= F.lit(last),
        F.sequence(F.col("first_day"), F.lit(last), F.expr("INTERVAL 1 DAY")),
    )
    days = first.select(F.explode(span).alias("day"))
    daily = days.join(starts, "day", "left").join(ends, "day", "left").na.fill(0, ["_inf", "_dead", "_rec"])
    # Events before the first reported day cannot exist; events after the
    # last day only affect later rows, which are not reported.
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = daily.select(
        "day",
        F.sum("_inf").over(w).cast("long").alias("infected"),
        F.sum("_dead").over(w).cast("long").alias("dead"),
        F.sum("_rec").over(w).cast("long").alias("recovered"),
    )
    return curve.select(
        "day",
        "infected",
        (F.col("infected") - F.col("dead") - F.col("recovered")).alias("active"),
        "dead",
        "recovered",
    )


def completed_durations(cases: DataFrame) -> DataFrame:
    """Cases with an infection and exactly one end date after it: outcome and days."""
    inf, dead, rec = F.col("infectedDate"), F.col("deadDate"), F.col("recoveredDate")
    one_end = dead.isNull() != rec.isNull()
    end = F.coalesce(dead, rec)
    return cases.filter(inf.isNotNull() & one_end & (end > inf)).select(
        F.when(dead.isNotNull(), F.lit("dead")).otherwise(F.lit("recovered")).alias("outcome"),
        days_between(end, inf).alias("days"),
    )


def fit_outcome_parameters(cases: DataFrame) -> DataFrame:
    """Share, mean, variance and moment-matched Gamma shape and scale per outcome."""
    d = completed_durations(cases)
    per = d.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("cases"),
        F.avg("days").alias("mean"),
        F.var_pop("days").alias("variance"),
    )
    total = d.agg(F.count(F.lit(1)).alias("_all"))
    var_ok = F.col("variance") != F.lit(0.0)
    return per.crossJoin(F.broadcast(total)).select(
        "outcome",
        "cases",
        (F.col("cases") / F.col("_all")).alias("share"),
        "mean",
        "variance",
        F.when(var_ok, F.col("mean") * F.col("mean") / F.col("variance")).alias("shape"),
        F.when(var_ok, F.col("variance") / F.col("mean")).alias("scale"),
    )


def duration_quantiles(cases: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of days per outcome.

    ``percentile_approx`` keeps a bounded sketch per group, so a group of any
    size is summarised in fixed memory; rank error is about 1 / accuracy.
    """
    d = completed_durations(cases)
    q = F.percentile_approx("days", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("outcome").agg(F.count(F.lit(1)).alias("cases"), q.alias("_q")).select(
        "outcome",
        "cases",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )
