"""Jobs on entity movement and presence across snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtrace.jobs import common
from gridtrace.jobs.sqlparts import CLEAN_CTE, with_clause
from gridtrace.operators import movement, tracks


def entity_moves(spark: SparkSession, root: str) -> DataFrame:
    """Metres each entity moved between consecutive snapshots it was seen in."""
    return movement.entity_moves(common.clean(spark, root))


ENTITY_MOVES_SQL = with_clause(CLEAN_CTE) + """
SELECT id, from_snapshot, to_snapshot,
       sqrt(dn * dn + de * de) AS metres
FROM (
  SELECT id, snapshot AS from_snapshot,
         lead(snapshot) OVER w AS to_snapshot,
         (lead(latitude) OVER w - latitude) * 111000.0 AS dn,
         (lead(longitude) OVER w - longitude) * 111000.0 * cos(radians(latitude)) AS de
  FROM clean WINDOW w AS (PARTITION BY id ORDER BY snapshot))
WHERE to_snapshot IS NOT NULL
"""


def entity_presence(spark: SparkSession, root: str) -> DataFrame:
    """First and last snapshot, snapshots seen and gaps, per entity."""
    return movement.entity_presence(common.clean(spark, root))


ENTITY_PRESENCE_SQL = with_clause(CLEAN_CTE) + """
SELECT id, min(snapshot) AS first_snapshot, max(snapshot) AS last_snapshot,
       CAST(count(DISTINCT snapshot) AS INTEGER) AS seen,
       CAST(max(snapshot) - min(snapshot) + 1 - count(DISTINCT snapshot) AS INTEGER) AS gaps
FROM clean GROUP BY id
"""


def snapshot_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Entities seen per snapshot, and those that appear or vanish since the previous one."""
    return movement.snapshot_coverage(common.clean(spark, root))


SNAPSHOT_COVERAGE_SQL = with_clause(CLEAN_CTE) + """
, s AS (SELECT DISTINCT snapshot FROM clean),
p AS (SELECT snapshot, lag(snapshot) OVER (ORDER BY snapshot) AS prev FROM s),
seen AS (SELECT DISTINCT id, snapshot FROM clean)
SELECT p.snapshot,
       (SELECT count(*) FROM seen a WHERE a.snapshot = p.snapshot) AS entities,
       (SELECT count(*) FROM seen a WHERE a.snapshot = p.snapshot
          AND NOT EXISTS (SELECT 1 FROM seen b WHERE b.snapshot = p.prev AND b.id = a.id)) AS new_entities,
       (SELECT count(*) FROM seen b WHERE b.snapshot = p.prev
          AND NOT EXISTS (SELECT 1 FROM seen a WHERE a.snapshot = p.snapshot AND a.id = b.id)) AS lost_entities
FROM p
"""


def fill_position_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Clean positions with the snapshots filled in which an entity was missed between two sightings."""
    return movement.fill_position_gaps(common.clean(spark, root))


FILL_POSITION_GAPS_SQL = with_clause(CLEAN_CTE) + """
, own AS (SELECT id, min(snapshot) AS first, max(snapshot) AS last FROM clean GROUP BY id),
due AS (SELECT o.id, s.snapshot FROM own o JOIN (SELECT DISTINCT snapshot FROM clean) s ON s.snapshot BETWEEN o.first AND o.last),
around AS (
  SELECT d.id, d.snapshot, c.latitude, c.longitude,
         (SELECT max(a.snapshot) FROM clean a WHERE a.id = d.id AND a.snapshot < d.snapshot) AS a,
         (SELECT min(b.snapshot) FROM clean b WHERE b.id = d.id AND b.snapshot > d.snapshot) AS b
  FROM due d LEFT JOIN clean c ON c.id = d.id AND c.snapshot = d.snapshot)
SELECT r.id, r.snapshot,
       coalesce(r.latitude, p.latitude + (q.latitude - p.latitude) * (r.snapshot - r.a) / (r.b - r.a)) AS latitude,
       coalesce(r.longitude, p.longitude + (q.longitude - p.longitude) * (r.snapshot - r.a) / (r.b - r.a)) AS longitude,
       r.latitude IS NULL AS filled
FROM around r LEFT JOIN clean p ON p.id = r.id AND p.snapshot = r.a LEFT JOIN clean q ON q.id = r.id AND q.snapshot = r.b
"""


def track_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips that entities made within the tracked snapshot, with length, direction and top speed."""
    return tracks.track_trips(common.track_fixes(spark, root))


FIXES_CTE = """
fixes AS (
  SELECT id, fixed_at, latitude, longitude, speed, minute FROM (
    SELECT *, floor(epoch_us(fixed_at) / 60000000) AS minute, row_number() OVER (
      PARTITION BY id, floor(epoch_us(fixed_at) / 60000000) ORDER BY fixed_at DESC, latitude, longitude, speed NULLS LAST) AS rn
    FROM track_fixes WHERE isfinite(latitude) AND isfinite(longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180)
  WHERE rn = 1)"""

TRACK_TRIPS_SQL = with_clause(FIXES_CTE) + """
, known AS (SELECT *, sum(CASE WHEN speed < 0.1 THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY fixed_at) AS trip FROM fixes WHERE isfinite(speed)),
steps AS (
  SELECT *, (latitude - lag(latitude) OVER w) * 111000 AS dn, (longitude - lag(longitude) OVER w) * 111000 * cos(radians(lag(latitude) OVER w)) AS de
  FROM known WHERE speed >= 0.1 WINDOW w AS (PARTITION BY id, trip ORDER BY fixed_at)),
trips AS (
  SELECT id, min(fixed_at) AS started_at, max(fixed_at) AS ended_at, count(*) AS fixes, coalesce(sum(sqrt(dn * dn + de * de)), 0) AS metres,
         max(speed) AS top_speed, arg_min(latitude, fixed_at) AS lat1, arg_min(longitude, fixed_at) AS lon1,
         arg_max(latitude, fixed_at) AS lat2, arg_max(longitude, fixed_at) AS lon2
  FROM steps GROUP BY id, trip)
SELECT id, started_at, ended_at, fixes, metres, top_speed,
       CASE WHEN lat1 != lat2 OR lon1 != lon2 THEN
         (degrees(atan2((lon2 - lon1) * 111000 * cos(radians(lat1)), (lat2 - lat1) * 111000)) + 360) % 360 END AS bearing
FROM trips
"""


def close_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Which entities met within the tracked snapshot, when and for how long."""
    return tracks.close_encounters(common.track_fixes(spark, root))


CLOSE_ENCOUNTERS_SQL = with_clause(FIXES_CTE) + """
, pairs AS (
  SELECT a.id AS id_a, b.id AS id_b, a.minute, (b.latitude - a.latitude) * 111000 AS dn, (b.longitude - a.longitude) * 111000 * cos(radians(a.latitude)) AS de
  FROM fixes a JOIN fixes b ON a.minute = b.minute AND a.id < b.id),
near AS (SELECT *, sqrt(dn * dn + de * de) AS apart FROM pairs WHERE sqrt(dn * dn + de * de) <= 2),
starts AS (SELECT *, CASE WHEN minute - lag(minute) OVER (PARTITION BY id_a, id_b ORDER BY minute) <= 5 THEN 0 ELSE 1 END AS new FROM near),
met AS (SELECT *, sum(new) OVER (PARTITION BY id_a, id_b ORDER BY minute) AS encounter FROM starts)
SELECT id_a, id_b, to_timestamp(min(minute) * 60) AS started_at, to_timestamp(max(minute) * 60) AS ended_at, count(*) AS minutes, min(apart) AS min_metres
FROM met GROUP BY id_a, id_b, encounter
"""
