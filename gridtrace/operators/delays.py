"""How long reports take, and how many cases of recent days are still to be reported."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtrace.functions.times import as_utc, ts_literal, utc_day

DAY_MICROS = 86_400_000_000
#: Values closer together than this may share a bin; quantiles are exact whatever it is.
BIN_MICROS = 3_600_000_000


def exact_quantiles(rows: DataFrame, by: str, value: str, quantiles: dict[str, float], bin_width: int = BIN_MICROS) -> DataFrame:
    """Exact quantiles of a whole-numbered column per group, interpolated between neighbours.

    Quantile q of m values lies at rank 1 + q (m - 1). Values are counted in bins
    first; only those in a bin that holds a wanted rank are then sorted, each bin
    on its own, so a group may hold any share of all rows. Null values don't count
    and groups without values have no row; the group column must not be null.
    """
    rows = rows.filter(F.col(value).isNotNull()).select(by, F.col(value).cast("long").alias("value"))
    rows = rows.withColumn("bin", F.floor(F.col("value") / F.lit(bin_width)))
    bins = rows.groupBy(by, "bin").agg(F.count(F.lit(1)).alias("size"))
    order = Window.partitionBy(by).orderBy("bin")
    before = F.sum("size").over(order) - F.col("size")
    bins = bins.withColumns({"before": before, "all": F.sum("size").over(Window.partitionBy(by))})
    place = {name: F.lit(float(q)) * (F.col("all") - 1) for name, q in quantiles.items()}
    ranks = F.array_distinct(F.array(*(f(p).cast("long") for p in place.values() for f in (F.floor, F.ceil))))
    wanted = bins.withColumn("ranks", F.filter(ranks, lambda r: (r >= F.col("before")) & (r < F.col("before") + F.col("size"))))
    # At most two bins for each group and quantile.
    wanted = wanted.filter(F.size("ranks") > 0).select(by, "bin", "before", "all", "ranks")
    rank = F.col("before") + F.row_number().over(Window.partitionBy(by, "bin").orderBy("value")) - 1
    found = rows.join(wanted, [by, "bin"]).withColumn("rank", rank).filter(F.array_contains("ranks", F.col("rank")))

    def at(name: str) -> Column:
        low, high = (F.max(F.when(F.col("rank") == f(place[name]), F.col("value"))) for f in (F.floor, F.ceil))
        return (low + (high - low) * F.max(place[name] - F.floor(place[name]))).alias(name)

    return found.groupBy(by).agg(*(at(name) for name in quantiles))


def report_delays(reports: DataFrame) -> DataFrame:
    """Per source: reports, usable ones, and days from the first symptoms to the report and to the test.

    Exact repeats count once. A report is usable if its onset is known and not
    after the report; its test counts if it lies between the two. Sources are
    compared without case and surrounding white space, and empty is null.
    """
    onset, reported, tested = (F.unix_micros(c) for c in ("onset_at", "reported_at", "tested_at"))
    source = F.lower(F.regexp_replace("reported_by", r"^\s+|\s+$", ""))
    rows = reports.distinct().select(
        F.coalesce(source, F.lit("")).alias("source"), F.when(onset <= reported, reported - onset).alias("delay"),
        F.when((onset <= tested) & (tested <= reported), tested - onset).alias("test_delay"),
    )
    counts = rows.groupBy("source").agg(F.count(F.lit(1)).alias("reports"), F.count("delay").alias("usable"))
    delays = exact_quantiles(rows, "source", "delay", {"median_days": 0.5, "p90_days": 0.9})
    tests = exact_quantiles(rows, "source", "test_delay", {"median_test_days": 0.5})
    both = counts.join(delays, "source", "left").join(tests, "source", "left")
    days = [(F.col(c) / F.lit(float(DAY_MICROS))).alias(c) for c in ("median_days", "p90_days", "median_test_days")]
    return both.select(F.when(F.col("source") != "", F.col("source")).alias("reported_by"), "reports", "usable", *days)


def nowcast_onsets(reports: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Per day of onset: reports so far, the share of all reports that this is, and the number to expect in the end.

    Counts distinct reports filed before ``as_of``, the start of a UTC day, whose
    onset is known and not after the report. How many reports take longer than a
    given delay is learned from the days that are old enough to tell. Reports are
    counted per onset day and delay first; what follows works on those counts.
    """
    last = F.date_sub(F.lit(as_utc(as_of).date()), 1)
    known = reports.distinct().filter((F.col("reported_at") < ts_literal(as_of)) & (F.col("onset_at") <= F.col("reported_at")))
    day = utc_day(F.col("onset_at"))
    counts = known.groupBy(day.alias("day"), F.datediff(utc_day(F.col("reported_at")), day).alias("delay")).agg(F.count(F.lit(1)).alias("reports"))
    # Every count takes part for each delay from its own up to what its day is old enough for.
    old_enough = F.datediff(last, F.col("day"))
    shares = counts.withColumn("d", F.explode(F.sequence(F.col("delay"), old_enough))).filter("d >= 1")
    shares = shares.groupBy("d").agg((F.sum(F.when(F.col("d") == F.col("delay"), F.col("reports")).otherwise(0)) / F.sum("reports")).alias("share"))
    longer = F.product(1 - F.col("share")).over(Window.orderBy(F.desc("d")))
    # Complete after d - 1 days is what no delay of d days or more is missing from.
    complete = shares.select((F.col("d") - 1).alias("age"), longer.alias("completeness"))
    days = counts.agg(F.min("day").alias("first")).filter("first IS NOT NULL").select(F.explode(F.sequence("first", last)).alias("day"))
    rows = days.join(counts.groupBy("day").agg(F.sum("reports").alias("reported")), "day", "left").withColumn("age", F.datediff(last, F.col("day")))
    reported, completeness = F.coalesce("reported", F.lit(0)), F.coalesce("completeness", F.lit(1.0))
    return rows.join(complete, "age", "left").select(
        "day", reported.alias("reported"), completeness.alias("completeness"), F.when(completeness > 0, reported / completeness).alias("expected")
    )
