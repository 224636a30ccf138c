"""Forecasting queries over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loopline.operators.forecasting import forecast_speed, training_set
from loopline.session import ensure_utc
from loopline.sources.readings import valid_readings
from loopline.sources.tables import Tables

# The training rows in DuckDB, over the tables as views.
TRAINING_SET_SQL = """
WITH readings AS (
  SELECT DISTINCT * FROM pzs_readings
), valid AS (
  SELECT sensor_id, time_bucket(INTERVAL 15 MINUTE, try_cast(replace(reading_time, 'T', ' ') AS TIMESTAMP), TIMESTAMP '1970-01-01') AS ts,
         CASE WHEN registration >= 0 THEN registration END AS volume,
         CASE WHEN velocity > 0 AND velocity <> 255 THEN velocity END AS speed
  FROM readings
  WHERE regexp_full_match(reading_time, '\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?')
    AND try_cast(replace(reading_time, 'T', ' ') AS TIMESTAMP) IS NOT NULL
    AND substr(reading_time, 12, 2) < '24'
), buckets AS (
  SELECT sensor_id, ts, CAST(sum(volume) AS BIGINT) AS volume, avg(speed) AS speed FROM valid GROUP BY ALL
), temperature AS (
  SELECT try_cast(datum AS TIMESTAMP) AS at, avg(DISTINCT wert) AS value FROM temperature_obs
  WHERE wert IS NOT NULL AND try_cast(datum AS TIMESTAMP) IS NOT NULL GROUP BY 1
), rainfall AS (
  SELECT try_cast(datum AS TIMESTAMP) AS at, avg(DISTINCT wert) AS value FROM rainfall_obs
  WHERE wert IS NOT NULL AND try_cast(datum AS TIMESTAMP) IS NOT NULL GROUP BY 1
), places AS (
  SELECT sensor_id, min(struct_pack(latitude, longitude)) AS place FROM sensor_gps
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1
)
SELECT b.sensor_id, CAST(b.ts AS TIMESTAMPTZ) AS ts, b.volume, b.speed, l1.speed AS speed_lag1, l2.speed AS speed_lag2,
       l3.speed AS speed_lag3, w.speed AS speed_week, t.value AS temperature, r.value AS rainfall,
       p.place.latitude AS latitude, p.place.longitude AS longitude, n.speed AS target_speed
FROM buckets b
LEFT JOIN buckets l1 ON l1.sensor_id = b.sensor_id AND l1.ts = b.ts - INTERVAL 15 MINUTE
LEFT JOIN buckets l2 ON l2.sensor_id = b.sensor_id AND l2.ts = b.ts - INTERVAL 30 MINUTE
LEFT JOIN buckets l3 ON l3.sensor_id = b.sensor_id AND l3.ts = b.ts - INTERVAL 45 MINUTE
LEFT JOIN buckets w ON w.sensor_id = b.sensor_id AND w.ts = b.ts - INTERVAL 7 DAY
LEFT JOIN buckets n ON n.sensor_id = b.sensor_id AND n.ts = b.ts + INTERVAL 15 MINUTE
ASOF LEFT JOIN temperature t ON b.ts >= t.at
ASOF LEFT JOIN rainfall r ON b.ts >= r.at
LEFT JOIN places p ON p.sensor_id = b.sensor_id
"""


def forecast_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows for next-bucket forecasts of every counting station."""
    ensure_utc(spark)
    t = Tables(spark, data_dir)
    return training_set(valid_readings(t.raw_readings("PZS")), t.gps(), t.temperature(), t.rainfall())


def speed_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of the next bucket's mean speed on the latest fifth of the buckets, with their error."""
    return forecast_speed(forecast_training_set(spark, data_dir))
