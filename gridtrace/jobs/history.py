"""Jobs on the time course of the outbreak and on outcome durations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridtrace.jobs import common
from gridtrace.jobs.cases import status_sql
from gridtrace.jobs.sqlparts import AS_OF, CASES_CTE, utc, with_clause
from gridtrace.operators import delays, reports, survival

CURVE_LAST_DAY = dt.date(2026, 5, 7)


def incidence_history(spark: SparkSession, root: str) -> DataFrame:
    """Cases per minute of infection, on the 24-hour clock in UTC."""
    return reports.incidence_history(common.cases(spark, root), reports.MINUTE)


def _label_sql(fmt: str) -> str:
    return with_clause(CASES_CTE) + f"""
SELECT strftime({utc('infectedDate')}, '{fmt}') AS dateRep, count(*) AS qty_infected FROM cases GROUP BY 1
"""


INCIDENCE_HISTORY_SQL = _label_sql("%Y-%m-%d %H:%M")


def incidence_history_12h(spark: SparkSession, root: str) -> DataFrame:
    """Cases per minute label on the 12-hour clock without AM/PM, as the original report."""
    return reports.incidence_history(common.cases(spark, root), reports.MINUTE_12H)


INCIDENCE_HISTORY_12H_SQL = _label_sql("%Y-%m-%d %I:%M")


def incidence_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Cases per UTC day of infection."""
    return reports.incidence_history(common.cases(spark, root), reports.DAY)


INCIDENCE_PER_DAY_SQL = _label_sql("%Y-%m-%d")


def incidence_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Cases per UTC month of infection."""
    return reports.incidence_history(common.cases(spark, root), reports.MONTH)


INCIDENCE_PER_MONTH_SQL = _label_sql("%Y-%m")


def cumulative_incidence(spark: SparkSession, root: str) -> DataFrame:
    """New infections per UTC day and their running total."""
    return reports.cumulative_incidence(common.cases(spark, root))


CUMULATIVE_INCIDENCE_SQL = with_clause(CASES_CTE) + f"""
SELECT day, new_cases, CAST(sum(new_cases) OVER (ORDER BY day) AS BIGINT) AS cumulative
FROM (SELECT CAST({utc('infectedDate')} AS DATE) AS day, count(*) AS new_cases
      FROM cases WHERE infectedDate IS NOT NULL GROUP BY 1)
"""


def outcomes_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Deaths and recoveries per UTC day on which they fall."""
    return reports.outcomes_per_day(common.cases(spark, root))


OUTCOMES_PER_DAY_SQL = with_clause(CASES_CTE) + f"""
SELECT day, CAST(sum(d) AS BIGINT) AS deaths, CAST(sum(r) AS BIGINT) AS recoveries FROM (
  SELECT CAST({utc('deadDate')} AS DATE) AS day, 1 AS d, 0 AS r FROM cases WHERE deadDate IS NOT NULL
  UNION ALL
  SELECT CAST({utc('recoveredDate')} AS DATE), 0, 1 FROM cases WHERE recoveredDate IS NOT NULL)
GROUP BY day
"""


def sir_daily_curve(spark: SparkSession, root: str) -> DataFrame:
    """Infected, active, dead and recovered at the end of each day up to 2026-05-07."""
    return reports.sir_daily_curve(common.cases(spark, root), CURVE_LAST_DAY)


_END = "(CAST(d.day AS TIMESTAMP) + INTERVAL 1 DAY) AT TIME ZONE 'UTC'"

SIR_DAILY_CURVE_SQL = with_clause(CASES_CTE) + f"""
, days AS (
  SELECT CAST(unnest(generate_series(
      (SELECT min(CAST({utc('infectedDate')} AS DATE)) FROM cases WHERE infectedDate IS NOT NULL),
      DATE '2026-05-07', INTERVAL 1 DAY)) AS DATE) AS day
), st AS (
  SELECT d.day, {status_sql(_END)} AS status
  FROM days d JOIN cases c ON c.infectedDate < {_END}
)
SELECT d.day,
       count(st.status) AS infected,
       count(*) FILTER (WHERE st.status = 'active') AS active,
       count(*) FILTER (WHERE st.status = 'dead') AS dead,
       count(*) FILTER (WHERE st.status = 'recovered') AS recovered
FROM days d LEFT JOIN st ON d.day = st.day
GROUP BY d.day
"""


def fit_outcome_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Death share and moment-fitted Gamma shape and scale of both outcome durations."""
    return reports.fit_outcome_parameters(common.cases(spark, root))


_DURATIONS = f"""
dur AS (
  SELECT CASE WHEN deadDate IS NOT NULL THEN 'dead' ELSE 'recovered' END AS outcome,
         CAST(epoch_us(coalesce(deadDate, recoveredDate)) - epoch_us(infectedDate) AS DOUBLE) / 86400000000.0 AS days
  FROM cases
  WHERE infectedDate IS NOT NULL AND ((deadDate IS NULL) <> (recoveredDate IS NULL))
    AND coalesce(deadDate, recoveredDate) > infectedDate
)"""

FIT_OUTCOME_PARAMETERS_SQL = with_clause(CASES_CTE, _DURATIONS) + """
SELECT outcome, count(*) AS cases, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM dur) AS share,
       avg(days) AS mean, var_pop(days) AS variance,
       CASE WHEN var_pop(days) <> 0 THEN avg(days) * avg(days) / var_pop(days) END AS shape,
       CASE WHEN var_pop(days) <> 0 THEN var_pop(days) / avg(days) END AS scale
FROM dur GROUP BY outcome
"""


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days to death and to recovery."""
    return reports.duration_quantiles(common.cases(spark, root))


# Exact quantiles for tests; the job's values must fall within one
# percentage point of rank of these.
DURATION_QUANTILES_EXACT_SQL = with_clause(CASES_CTE, _DURATIONS) + """
SELECT outcome, count(*) AS cases, quantile_disc(days, 0.5) AS p50, quantile_disc(days, 0.9) AS p90,
       quantile_disc(days, 0.99) AS p99
FROM dur GROUP BY outcome
"""


def fatality_by_day(spark: SparkSession, root: str) -> DataFrame:
    """How likely a case of the case table is to have died or recovered by each day after infection."""
    return survival.fatality_by_day(common.cases(spark, root), common.AS_OF)


FATALITY_BY_DAY_SQL = with_clause(CASES_CTE) + f"""
, good AS (
  SELECT infectedDate, CASE WHEN deadDate < {AS_OF} THEN deadDate END AS dead, CASE WHEN recoveredDate < {AS_OF} THEN recoveredDate END AS recovered
  FROM cases
  WHERE infectedDate < {AS_OF} AND (deadDate IS NULL OR recoveredDate IS NULL)
    AND coalesce(deadDate >= infectedDate, true) AND coalesce(recoveredDate >= infectedDate, true)),
lengths AS (
  SELECT CAST(floor((epoch_us(coalesce(dead, recovered, {AS_OF})) - epoch_us(infectedDate)) / 86400000000) AS INTEGER) AS length, dead, recovered FROM good),
days AS (
  SELECT CAST(d.day AS INTEGER) AS day, count(*) AS at_risk, count(*) FILTER (WHERE length = d.day AND dead IS NOT NULL) AS deaths,
         count(*) FILTER (WHERE length = d.day AND recovered IS NOT NULL) AS recoveries
  FROM (SELECT unnest(range(0, (SELECT max(length) + 1 FROM lengths))) AS day) d JOIN lengths ON length >= d.day GROUP BY d.day),
sick AS (SELECT *, product(1 - (deaths + recoveries) / at_risk) OVER (ORDER BY day) AS still_sick FROM days),
before AS (SELECT *, lag(still_sick, 1, 1.0) OVER (ORDER BY day) AS before FROM sick)
SELECT day, at_risk, deaths, recoveries, still_sick, sum(before * deaths / at_risk) OVER (ORDER BY day) AS died,
       sum(before * recoveries / at_risk) OVER (ORDER BY day) AS recovered
FROM before
"""


def report_delays(spark: SparkSession, root: str) -> DataFrame:
    """Per source, how long it takes from an entity's first symptoms to its test and its report."""
    return delays.report_delays(common.sick_reports(spark, root))


REPORT_DELAYS_SQL = r"""
WITH r AS (
  SELECT nullif(lower(regexp_replace(reported_by, '^\s+|\s+$', '', 'g')), '') AS reported_by,
         CASE WHEN onset_at <= reported_at THEN (epoch_us(reported_at) - epoch_us(onset_at)) / 86400000000 END AS delay,
         CASE WHEN onset_at <= tested_at AND tested_at <= reported_at THEN (epoch_us(tested_at) - epoch_us(onset_at)) / 86400000000 END AS test_delay
  FROM (SELECT DISTINCT * FROM sick_reports))
SELECT reported_by, count(*) AS reports, count(delay) AS usable, quantile_cont(delay, 0.5) AS median_days, quantile_cont(delay, 0.9) AS p90_days,
       quantile_cont(test_delay, 0.5) AS median_test_days
FROM r GROUP BY reported_by
"""


def nowcast_onsets(spark: SparkSession, root: str) -> DataFrame:
    """How many reported entities fell ill on each day, allowing for reports still to come."""
    return delays.nowcast_onsets(common.sick_reports(spark, root), common.AS_OF)


NOWCAST_ONSETS_SQL = f"""
WITH r AS (
  SELECT CAST({utc('onset_at')} AS DATE) AS day, CAST({utc('reported_at')} AS DATE) - CAST({utc('onset_at')} AS DATE) AS delay
  FROM (SELECT DISTINCT * FROM sick_reports) WHERE reported_at < {AS_OF} AND onset_at <= reported_at),
h AS (
  SELECT d.d, coalesce((SELECT count(*) FILTER (WHERE delay = d.d) / nullif(count(*), 0) FROM r
                        WHERE delay <= d.d AND day <= DATE '2026-05-03' - CAST(d.d AS INTEGER)), 0) AS h
  FROM (SELECT unnest(range(1, (SELECT max(delay) + 1 FROM r))) AS d) d),
days AS (SELECT CAST(unnest(generate_series((SELECT min(day) FROM r), DATE '2026-05-03', INTERVAL 1 DAY)) AS DATE) AS day),
f AS (SELECT day, (SELECT count(*) FROM r WHERE r.day = days.day) AS reported,
             coalesce((SELECT product(1 - h) FROM h WHERE h.d > DATE '2026-05-03' - days.day), 1) AS completeness FROM days)
SELECT day, reported, completeness, CASE WHEN completeness > 0 THEN reported / completeness END AS expected FROM f
"""
