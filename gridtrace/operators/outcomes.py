"""Sampling, outcome dates and synthetic positions from keyed draws.

Every random value is a native expression over ``md5`` of (seed, tag, id),
so it stays inside whole-stage code generation, needs no Python worker, and
is the same on every rerun, retry and partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrace import schemas
from gridtrace.functions.draws import DEATH_GAMMA, DEATH_SHARE, RECOVERY_GAMMA, gamma_days, keyed_uniform
from gridtrace.functions.geo import disc_point
from gridtrace.functions.times import NO_ZONE, plus_seconds, utc_instant, utc_wall_clock


def _check_probability(p: float, what: str) -> None:
    if not 0.0 <= p <= 1.0:
        raise ValueError(f"{what} must lie in [0, 1], got {p}")


def bernoulli_sample(df: DataFrame, p: float, seed: int, step: int = 0) -> DataFrame:
    """Keep each row independently when its draw ``u('gate:<step>')`` is <= p."""
    _check_probability(p, "p")
    return df.filter(keyed_uniform("id", f"gate:{step}", seed) <= F.lit(float(p)))


def death_days(seed: int):
    return gamma_days("id", DEATH_GAMMA[0], DEATH_GAMMA[1], seed, "dead")


def recovery_days(seed: int):
    return gamma_days("id", RECOVERY_GAMMA[0], RECOVERY_GAMMA[1], seed, "rec")


def gamma_durations(df: DataFrame, seed: int) -> DataFrame:
    """Days to death, Gamma(18, 1), and to recovery, Gamma(21.5, 1.2), per id."""
    return df.select("id", death_days(seed).alias("death_days"), recovery_days(seed).alias("recovery_days"))


def assign_outcomes(cases: DataFrame, p_death: float = DEATH_SHARE, seed: int = 3) -> DataFrame:
    """Give each case either a death date or a recovery date.

    With draw ``u('fate') <= p_death`` the case dies at its infection time
    (cut to whole seconds) plus the whole seconds of a Gamma(18, 1) number
    of days; otherwise it recovers after Gamma(21.5, 1.2) days. The other end
    date is null; existing end dates are replaced; a null infection time
    gives two null end dates. Only the chosen branch's draws are evaluated.
    End dates have the type of the infection times, with or without a time zone.
    """
    _check_probability(p_death, "p_death")
    kind = cases.schema["infectedDate"].dataType.typeName()
    dies = keyed_uniform("id", "fate", seed) <= F.lit(float(p_death))
    inf = utc_instant(F.col("infectedDate")) if kind == NO_ZONE else F.col("infectedDate")
    dead = plus_seconds(inf, F.floor(death_days(seed) * F.lit(86400.0)))
    rec = plus_seconds(inf, F.floor(recovery_days(seed) * F.lit(86400.0)))
    if kind == NO_ZONE:
        dead, rec = utc_wall_clock(dead), utc_wall_clock(rec)
    null_ts = F.lit(None).cast(kind)
    return cases.withColumns(
        {
            "deadDate": F.when(inf.isNull(), null_ts).when(dies, dead),
            "recoveredDate": F.when(inf.isNull(), null_ts).when(~dies, rec),
        }
    )


def scatter_points(
    df: DataFrame, lat0, lon0, radius_m, seed: int = 3
) -> DataFrame:
    """Place each row at a point drawn uniformly over its disc.

    ``lat0``, ``lon0`` and ``radius_m`` are columns (a colony's centre and
    radius, say) or numbers; draws ``u('r')`` and ``u('a')`` are keyed by id.
    """
    def as_col(v):
        return v if not isinstance(v, (int, float)) else F.lit(float(v))

    lat, lon = disc_point(
        as_col(lat0), as_col(lon0), as_col(radius_m), keyed_uniform("id", "r", seed), keyed_uniform("id", "a", seed)
    )
    return df.withColumns({"latitude": lat, "longitude": lon})


def generate_population(
    spark: SparkSession,
    n: int,
    k: int = 100,
    lat0: float = 10.0,
    lon0: float = 10.0,
    radius_m: float = 100.0,
    seed: int = 3,
    partitions: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """A positions table with ids 0..n-1 uniform over a disc, and its seed ids.

    Generated in parallel from ``spark.range``; the seed list is the ids
    below ``k``.
    """
    ids = spark.range(0, int(n), numPartitions=partitions) if partitions else spark.range(0, int(n))
    positions = scatter_points(ids, lat0, lon0, radius_m, seed).select(*[f.name for f in schemas.POSITIONS])
    seeds = positions.filter(F.col("id") < F.lit(int(k))).select("id")
    return positions, seeds
