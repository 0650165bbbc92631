"""How likely a case is to have died or recovered by each day after infection.

Unfinished cases count for as long as they were followed, so a young outbreak
doesn't look milder than it is. Cases are counted per length first; all that
follows works on one row per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtrace.functions.times import ts_literal
from gridtrace.operators.quality import validate_case_state

DAY_MICROS = 86_400_000_000


def fatality_by_day(cases: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """One row per day since infection: cases still followed, their ends, and the shares still sick, dead and recovered.

    Takes one row per id. Cases that break an outcome rule and cases infected at
    ``as_of`` or later are left out. A case whose end date isn't before ``as_of``
    is followed until then. No cases, no rows.
    """
    good = cases.join(validate_case_state(cases).select("id").distinct(), "id", "left_anti")
    end = ts_literal(as_of)
    died, recovered = (F.coalesce(F.col(c) < end, F.lit(False)) for c in ("deadDate", "recoveredDate"))
    until = F.when(died, F.col("deadDate")).when(recovered, F.col("recoveredDate")).otherwise(end)
    days = F.floor((F.unix_micros(until) - F.unix_micros("infectedDate")) / F.lit(DAY_MICROS)).cast("int")
    lengths = good.filter(F.col("infectedDate") < end).groupBy(days.alias("day")).agg(
        F.count(F.lit(1)).alias("cases"), F.count(F.when(died, 1)).alias("deaths"), F.count(F.when(recovered, 1)).alias("recoveries")
    )
    every = lengths.agg(F.max("day").alias("last")).filter("last IS NOT NULL").select(F.explode(F.sequence(F.lit(0), "last")).alias("day"))
    rows = every.join(lengths, "day", "left").fillna(0)
    order = Window.orderBy("day")
    rows = rows.withColumn("at_risk", F.sum("cases").over(order.rowsBetween(0, Window.unboundedFollowing)))
    stay = 1 - (F.col("deaths") + F.col("recoveries")) / F.col("at_risk")
    rows = rows.withColumn("still_sick", F.product(stay).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.withColumn("before", F.lag("still_sick", 1, 1.0).over(order))

    def share(ends: str) -> F.Column:
        return F.sum(F.col("before") * F.col(ends) / F.col("at_risk")).over(order.rowsBetween(Window.unboundedPreceding, 0))

    return rows.select("day", "at_risk", "deaths", "recoveries", "still_sick", share("deaths").alias("died"), share("recoveries").alias("recovered"))
