"""Queries on usual speeds and on what jams coincide with, over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loopline.operators import jams, speeds
from loopline.operators.enrich import bucket_readings
from loopline.operators.neighbours import nearest_stations
from loopline.plans.feature_reports import MINUTES, jam_periods_pzs
from loopline.plans.result_sql import JAM_PERIODS_SQL, PARSED_READINGS_CTE, WEATHER_CTE
from loopline.session import ensure_utc
from loopline.sources.readings import valid_readings
from loopline.sources.tables import Tables

JAMS_IN_RAIN_SQL = f"""
WITH jams AS ({JAM_PERIODS_SQL}), {WEATHER_CTE.strip()}, wet AS (
  SELECT DISTINCT date_trunc('hour', ts) AS hour FROM valid_rainfall WHERE rainfall > 0
), runs AS (
  SELECT hour, hour - row_number() OVER (ORDER BY hour) * INTERVAL 1 HOUR AS run FROM wet
), rain AS (
  SELECT min(hour) AS rain_start, max(hour) + INTERVAL 1 HOUR AS rain_end FROM runs GROUP BY run
)
SELECT sensor_id, start_ts AS jam_start, end_ts AS jam_end, rain_start, rain_end,
       date_diff('minute', greatest(start_ts, rain_start), least(end_ts, rain_end)) AS shared_minutes,
       date_diff('minute', rain_start, start_ts) AS lead_minutes
FROM jams JOIN rain ON start_ts < rain_end AND rain_start < end_ts
"""

SPEED_OUTLIERS_SQL = f"""
WITH {PARSED_READINGS_CTE.strip()}, speeds AS (
  SELECT sensor_id, message_id, ts, velocity, hour(ts) AS hour FROM pzs WHERE ts IS NOT NULL AND velocity > 0
), usual AS (
  SELECT *, median(velocity) OVER (PARTITION BY sensor_id, hour) AS usual_speed FROM speeds
), limits AS (
  SELECT *, median(abs(velocity - usual_speed)) OVER (PARTITION BY sensor_id, hour) AS spread FROM usual
)
SELECT sensor_id, message_id, ts, velocity, usual_speed, spread FROM limits
WHERE abs(velocity - usual_speed) > 6 * spread + 0.000001
"""

# Every pair of stations is measured here.
JAM_SPREAD_SQL = f"""
WITH jams AS ({JAM_PERIODS_SQL}), {PARSED_READINGS_CTE.strip()}, occupied AS (
  SELECT DISTINCT sensor_id, time_bucket(INTERVAL 15 MINUTE, ts, TIMESTAMP '1970-01-01') AS ts FROM valid_pzs
), places AS (
  SELECT DISTINCT sensor_id, radians(latitude) AS lat, radians(longitude) AS lon FROM sensor_gps
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND sensor_id IN (SELECT sensor_id FROM occupied)
), pairs AS (
  SELECT a.sensor_id, b.sensor_id AS neighbour_id,
         min(asin(least(1, sqrt(sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2)))) AS distance
  FROM places a JOIN places b ON a.sensor_id <> b.sensor_id GROUP BY ALL
), near AS (
  SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY distance, neighbour_id) <= 5
), seen AS (
  SELECT n.sensor_id, n.neighbour_id, j.start_ts,
         (SELECT min(date_diff('minute', j.start_ts, k.start_ts)) FROM jams k
          WHERE k.sensor_id = n.neighbour_id AND k.start_ts BETWEEN j.start_ts AND j.start_ts + INTERVAL 120 MINUTE) AS delay
  FROM near n JOIN jams j ON j.sensor_id = n.sensor_id JOIN occupied o ON o.sensor_id = n.neighbour_id AND o.ts = j.start_ts
)
SELECT sensor_id, neighbour_id, count(*) AS jams, count(delay) AS reached, avg(delay) AS mean_delay FROM seen GROUP BY ALL
"""


def _valid_pzs(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return valid_readings(Tables(spark, data_dir).raw_readings("PZS"))


def jams_in_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jams of counting stations with the rain periods they share time with."""
    return jams.jams_in_rain(jam_periods_pzs(spark, data_dir), Tables(spark, data_dir).rainfall())


def jam_spread_delay(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """How often and how soon a jam is followed by one at each of the nearest stations."""
    occupied = bucket_readings(_valid_pzs(spark, data_dir).select("sensor_id", "ts"), MINUTES).distinct()
    placed = Tables(spark, data_dir).gps().where("latitude IS NOT NULL AND longitude IS NOT NULL")
    links = nearest_stations(placed.join(occupied.select("sensor_id").distinct(), "sensor_id", "left_semi"), count)
    return jams.jam_spread(jam_periods_pzs(spark, data_dir), occupied, links, MINUTES)


def speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counting readings far from what their station usually measures at that hour."""
    return speeds.speed_outliers(_valid_pzs(spark, data_dir))


def speed_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates on which a counting station's speed level changes for good."""
    return speeds.speed_level_shifts(_valid_pzs(spark, data_dir))


def speed_gaps_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free 15-minute speeds of every counting station and active day."""
    return speeds.speed_gaps_filled(_valid_pzs(spark, data_dir), MINUTES)


def station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counting stations grouped by the shape of their daily speed curve."""
    return speeds.station_groups(_valid_pzs(spark, data_dir))
