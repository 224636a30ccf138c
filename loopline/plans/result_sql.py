"""DuckDB SQL stating what the named queries return, used to check them.

The SQL runs over the tables registered as views under their own names
(``pzs_readings``, ``aba_readings``, ``sensor_gps``, ``temperature_obs``,
``rainfall_obs``). It is written independently of the Spark plans: the feature
tables here join every reading with every position and weather row and then
group, where the Spark job aggregates readings first and scales by join
multiplicity.
"""

from __future__ import annotations

# A device reading time is valid when it matches the pattern, has hours,
# minutes and seconds in range, and names a real calendar day.
_VALID_TIME = r"""CASE WHEN regexp_full_match({col}, '\d{{4}}-\d{{2}}-\d{{2}}[ T]\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?')
           AND CAST(substr({col}, 12, 2) AS INT) < 24
           AND CAST(substr({col}, 15, 2) AS INT) < 60
           AND CAST(substr({col}, 18, 2) AS INT) < 60
      THEN try_cast(replace({col}, 'T', ' ') AS TIMESTAMP) END"""

# A weather observation time is valid in the form yyyy-MM-dd HH:mm with
# optional seconds and fraction, in range, on a real calendar day.
_VALID_OBSERVATION = r"""CASE WHEN regexp_full_match({col}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}(:\d{{2}}(\.\d+)?)?')
           AND CAST(substr({col}, 12, 2) AS INT) < 24
           AND CAST(substr({col}, 15, 2) AS INT) < 60
           AND (length({col}) = 16 OR CAST(substr({col}, 18, 2) AS INT) < 60)
      THEN try_cast({col} AS TIMESTAMP) END"""


def reading_ts(col: str = "reading_time") -> str:
    return _VALID_TIME.format(col=col)


def observation_ts(col: str = "datum") -> str:
    return _VALID_OBSERVATION.format(col=col)


# Parsed readings of both layouts with the layout's volume.
PARSED_READINGS_CTE = f"""
pzs AS (
  SELECT *, {reading_ts()} AS ts FROM pzs_readings
), aba AS (
  SELECT *, {reading_ts()} AS ts FROM aba_readings
), valid_pzs AS (
  SELECT sensor_id, ts, CAST(registration AS BIGINT) AS registration, velocity FROM pzs WHERE ts IS NOT NULL
), valid_aba AS (
  SELECT sensor_id, ts, CAST(0.0 AS DOUBLE) AS registration, velocity FROM aba WHERE ts IS NOT NULL
)"""

# Temperature and rainfall with valid times, and their same-instant pairs.
WEATHER_CTE = f"""
temperature AS (
  SELECT {observation_ts()} AS ts, CAST(wert AS DOUBLE) AS temperature FROM temperature_obs
), rainfall AS (
  SELECT {observation_ts()} AS ts, CAST(wert AS DOUBLE) AS rainfall FROM rainfall_obs
), valid_temperature AS (
  SELECT * FROM temperature WHERE ts IS NOT NULL
), valid_rainfall AS (
  SELECT * FROM rainfall WHERE ts IS NOT NULL
), weather AS (
  SELECT t.ts AS weather_ts, temperature, rainfall
  FROM valid_temperature t JOIN valid_rainfall r ON t.ts = r.ts
)"""


def feature_table_sql(readings: str, minutes: int, sensor: int | None, volume_type: str) -> str:
    """Feature table by joining every reading with positions and weather, then grouping."""
    where = f"WHERE sensor_id = {sensor}" if sensor is not None else ""
    return f"""
WITH {PARSED_READINGS_CTE.strip()}, {WEATHER_CTE.strip()},
bucketed AS (
  SELECT sensor_id, time_bucket(INTERVAL {minutes} MINUTE, ts, TIMESTAMP '1970-01-01') AS ts, registration, velocity
  FROM {readings} {where}
), enriched AS (
  SELECT b.*, g.latitude, g.longitude, w.temperature, w.rainfall
  FROM bucketed b
  JOIN sensor_gps g ON g.sensor_id = b.sensor_id
  LEFT JOIN weather w ON date_trunc('hour', b.ts) = date_trunc('hour', w.weather_ts)
)
SELECT sensor_id, ts, CAST(sum(registration) AS {volume_type}) AS registration,
       coalesce(avg(velocity) FILTER (WHERE velocity > 0), 0.0) AS velocity,
       rainfall, temperature, latitude, longitude,
       CAST(round((CAST(count(*) AS DOUBLE) / {minutes}) * 100) AS BIGINT) AS completeness
FROM enriched
GROUP BY sensor_id, ts, latitude, longitude, temperature, rainfall
ORDER BY ts, sensor_id
"""


STATION_182_FEATURES_SQL = feature_table_sql("valid_pzs", 15, 182, "BIGINT")
STATION_1001_FEATURES_SQL = feature_table_sql("valid_aba", 15, 1001, "DOUBLE")
STATION_182_FEATURES_7MIN_SQL = feature_table_sql("valid_pzs", 7, 182, "BIGINT")
NETWORK_PZS_FEATURES_SQL = feature_table_sql("valid_pzs", 15, None, "BIGINT")
NETWORK_ABA_FEATURES_SQL = feature_table_sql("valid_aba", 15, None, "DOUBLE")

BOTH_LAYOUTS_FEATURES_SQL = f"""
WITH pzs_table AS ({NETWORK_PZS_FEATURES_SQL.replace('ORDER BY ts, sensor_id', '')}),
aba_table AS ({NETWORK_ABA_FEATURES_SQL.replace('ORDER BY ts, sensor_id', '')})
SELECT 'PZS' AS layout, sensor_id, ts, CAST(registration AS DOUBLE) AS registration, velocity, rainfall,
       temperature, latitude, longitude, completeness FROM pzs_table
UNION ALL
SELECT 'ABA' AS layout, sensor_id, ts, registration, velocity, rainfall,
       temperature, latitude, longitude, completeness FROM aba_table
"""

NETWORK_PZS_FEATURES_EPOCH_MILLIS_SQL = f"""
WITH f AS ({NETWORK_PZS_FEATURES_SQL})
SELECT sensor_id, epoch_ms(ts) AS ts_ms, registration, velocity, rainfall, temperature,
       latitude, longitude, completeness FROM f
"""

OVERFULL_BUCKETS_SQL = f"""
WITH f AS ({NETWORK_PZS_FEATURES_SQL})
SELECT * FROM f WHERE completeness > 100
"""

PEAK_BUCKETS_SQL = f"""
WITH f AS ({NETWORK_PZS_FEATURES_SQL}),
r AS (
  SELECT sensor_id, ts, registration, velocity,
         row_number() OVER (PARTITION BY sensor_id ORDER BY registration DESC, ts ASC) AS rank
  FROM f WHERE registration IS NOT NULL
)
SELECT sensor_id, CAST(rank AS INT) AS rank, ts, registration, velocity FROM r WHERE rank <= 5
"""

EARLIEST_200_FEATURES_SQL = f"""
WITH f AS ({NETWORK_PZS_FEATURES_SQL})
SELECT CAST(row_number() OVER (ORDER BY ts, sensor_id, latitude NULLS FIRST, longitude NULLS FIRST,
                                 temperature NULLS FIRST, rainfall NULLS FIRST) AS INT) AS rank,
       sensor_id, ts, registration, velocity, rainfall, temperature, latitude, longitude, completeness
FROM f
ORDER BY rank
LIMIT 200
"""

FEATURES_WITH_EMPTY_BUCKETS_SQL = f"""
WITH f AS ({NETWORK_PZS_FEATURES_SQL}),
{PARSED_READINGS_CTE.strip()}, {WEATHER_CTE.strip()},
days AS (
  SELECT DISTINCT v.sensor_id, CAST(v.ts AS DATE) AS day
  FROM valid_pzs v WHERE v.sensor_id IN (SELECT sensor_id FROM sensor_gps)
), slots AS (
  SELECT sensor_id, CAST(day AS TIMESTAMP) + i * INTERVAL 15 MINUTE AS ts
  FROM days, range(96) AS t(i)
), empty AS (
  SELECT s.* FROM slots s
  WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.sensor_id = s.sensor_id AND f.ts = s.ts)
), positions AS (SELECT DISTINCT sensor_id, latitude, longitude FROM sensor_gps),
hourly AS (SELECT DISTINCT date_trunc('hour', weather_ts) AS hour, temperature, rainfall FROM weather)
SELECT sensor_id, ts, registration, velocity, rainfall, temperature, latitude, longitude, completeness FROM f
UNION ALL
SELECT e.sensor_id, e.ts, CAST(NULL AS BIGINT), 0.0, h.rainfall, h.temperature, p.latitude, p.longitude, CAST(0 AS BIGINT)
FROM empty e JOIN positions p ON p.sensor_id = e.sensor_id
LEFT JOIN hourly h ON h.hour = date_trunc('hour', e.ts)
"""

ENRICHED_PZS_READINGS_SQL = f"""
WITH {PARSED_READINGS_CTE.strip()}, {WEATHER_CTE.strip()}
SELECT v.sensor_id, time_bucket(INTERVAL 15 MINUTE, v.ts, TIMESTAMP '1970-01-01') AS ts, v.registration, v.velocity,
       g.latitude, g.longitude, w.temperature, w.rainfall
FROM valid_pzs v
JOIN sensor_gps g ON g.sensor_id = v.sensor_id
LEFT JOIN weather w
  ON date_trunc('hour', time_bucket(INTERVAL 15 MINUTE, v.ts, TIMESTAMP '1970-01-01')) = date_trunc('hour', w.weather_ts)
"""

SPEED_BY_RAIN_SQL = f"""
WITH e AS ({ENRICHED_PZS_READINGS_SQL})
SELECT sensor_id,
       count(*) FILTER (WHERE velocity > 0 AND rainfall = 0) AS dry_rows,
       avg(velocity) FILTER (WHERE velocity > 0 AND rainfall = 0) AS dry_speed,
       count(*) FILTER (WHERE velocity > 0 AND rainfall > 0) AS wet_rows,
       avg(velocity) FILTER (WHERE velocity > 0 AND rainfall > 0) AS wet_speed
FROM e GROUP BY sensor_id
"""

VALID_PZS_READINGS_SQL = f"""
WITH {PARSED_READINGS_CTE.strip()}
SELECT sensor_id, ts, registration, velocity FROM valid_pzs
"""

VALID_ABA_READINGS_SQL = f"""
WITH {PARSED_READINGS_CTE.strip()}
SELECT sensor_id, ts, registration, velocity FROM valid_aba
"""

READING_TIME_REJECTS_SQL = f"""
WITH {PARSED_READINGS_CTE.strip()}
SELECT 'PZS' AS layout, sensor_id, reading_time, message_id, source_file FROM pzs WHERE ts IS NULL
UNION ALL
SELECT 'ABA' AS layout, sensor_id, reading_time, message_id, source_file FROM aba WHERE ts IS NULL
"""

GPS_LOOKUP_SQL = "SELECT sensor_id, latitude, longitude FROM sensor_gps"

VALID_TEMPERATURE_SQL = f"WITH {WEATHER_CTE.strip()} SELECT ts, temperature FROM valid_temperature"

VALID_RAINFALL_SQL = f"WITH {WEATHER_CTE.strip()} SELECT ts, rainfall FROM valid_rainfall"

MERGED_WEATHER_SQL = f"WITH {WEATHER_CTE.strip()} SELECT weather_ts, temperature, rainfall FROM weather ORDER BY weather_ts"

SENSOR_LIST_SQL = """
SELECT 'ABA' AS layout, sensor_id, count(*) AS n_rows FROM aba_readings GROUP BY sensor_id
UNION ALL
SELECT 'PZS' AS layout, sensor_id, count(*) AS n_rows FROM pzs_readings GROUP BY sensor_id
ORDER BY layout, sensor_id
"""

SENSORS_WITHOUT_GPS_SQL = """
SELECT layout, sensor_id, n_rows FROM (
  SELECT 'PZS' AS layout, sensor_id, count(*) AS n_rows FROM pzs_readings GROUP BY sensor_id
  UNION ALL
  SELECT 'ABA' AS layout, sensor_id, count(*) AS n_rows FROM aba_readings GROUP BY sensor_id
) s
WHERE NOT EXISTS (SELECT 1 FROM sensor_gps g WHERE g.sensor_id = s.sensor_id)
"""

GPS_CONFLICTS_SQL = """
SELECT sensor_id, count(*) AS n_rows,
       count(DISTINCT (coalesce(CAST(latitude AS VARCHAR), '<null>'), coalesce(CAST(longitude AS VARCHAR), '<null>'))) AS positions
FROM sensor_gps GROUP BY sensor_id HAVING count(*) >= 2
"""

WEATHER_HOURS_MISSING_SQL = f"""
WITH {WEATHER_CTE.strip()},
hours AS (
  SELECT TIMESTAMP '2009-01-01 00:00:00' + i * INTERVAL 1 HOUR AS hour FROM range(52584) AS t(i)
), merged AS (SELECT DISTINCT date_trunc('hour', weather_ts) AS hour FROM weather),
th AS (SELECT DISTINCT date_trunc('hour', ts) AS hour FROM valid_temperature),
rh AS (SELECT DISTINCT date_trunc('hour', ts) AS hour FROM valid_rainfall)
SELECT h.hour, th.hour IS NOT NULL AS has_temperature, rh.hour IS NOT NULL AS has_rainfall
FROM hours h
LEFT JOIN th ON th.hour = h.hour
LEFT JOIN rh ON rh.hour = h.hour
WHERE h.hour NOT IN (SELECT hour FROM merged)
"""

WEATHER_CONFLICTS_SQL = f"""
WITH {WEATHER_CTE.strip()}
SELECT 'temperature' AS series, ts AS obs_ts, count(*) AS n_rows, count(DISTINCT temperature) AS n_values
FROM valid_temperature GROUP BY ts HAVING count(*) >= 2
UNION ALL
SELECT 'rainfall' AS series, ts AS obs_ts, count(*) AS n_rows, count(DISTINCT rainfall) AS n_values
FROM valid_rainfall GROUP BY ts HAVING count(*) >= 2
"""

SENSOR_COVERAGE_SQL = f"""
WITH {PARSED_READINGS_CTE.strip()},
tagged AS (
  SELECT 'PZS' AS layout, sensor_id, ts, lane FROM pzs
  UNION ALL
  SELECT 'ABA' AS layout, sensor_id, ts, lane FROM aba
)
SELECT layout, sensor_id, min(ts) AS first_ts, max(ts) AS last_ts,
       count(ts) AS valid_rows, count(*) - count(ts) AS invalid_rows,
       count(DISTINCT CAST(ts AS DATE)) AS days, count(DISTINCT lane) AS lanes
FROM tagged GROUP BY layout, sensor_id
"""

VALUE_ANOMALIES_SQL = """
SELECT 'PZS' AS layout, sensor_id, count(*) AS n_rows,
       count(*) FILTER (WHERE velocity IS NULL) AS null_velocity,
       count(*) FILTER (WHERE velocity < 0) AS negative_velocity,
       count(*) FILTER (WHERE velocity = 0) AS zero_velocity,
       count(*) FILTER (WHERE registration IS NULL) AS null_registration,
       count(*) FILTER (WHERE registration < 0) AS negative_registration
FROM pzs_readings GROUP BY sensor_id
UNION ALL
SELECT 'ABA' AS layout, sensor_id, count(*) AS n_rows,
       count(*) FILTER (WHERE velocity IS NULL),
       count(*) FILTER (WHERE velocity < 0),
       count(*) FILTER (WHERE velocity = 0),
       CAST(NULL AS BIGINT), CAST(NULL AS BIGINT)
FROM aba_readings GROUP BY sensor_id
"""

LATE_READINGS_SQL = f"""
WITH {PARSED_READINGS_CTE.strip()},
tagged AS (
  SELECT 'PZS' AS layout, sensor_id, message_id, ts, timezone('UTC', received_at) AS received_at FROM pzs
  UNION ALL
  SELECT 'ABA' AS layout, sensor_id, message_id, ts, timezone('UTC', received_at) AS received_at FROM aba
)
SELECT layout, sensor_id, message_id, ts, received_at,
       CAST(epoch_us(received_at) - epoch_us(ts) AS DOUBLE) / 3600000000.0 AS delay_hours
FROM tagged
WHERE ts IS NOT NULL AND received_at IS NOT NULL AND received_at > ts + INTERVAL 24 HOUR
"""

REPEATED_READINGS_SQL = """
SELECT 'PZS' AS layout, sensor_id, reading_time, message_id, source_file, copies
FROM (SELECT *, count(*) AS copies FROM pzs_readings GROUP BY ALL) WHERE copies >= 2
UNION ALL
SELECT 'ABA' AS layout, sensor_id, reading_time, message_id, source_file, copies
FROM (SELECT *, count(*) AS copies FROM aba_readings GROUP BY ALL) WHERE copies >= 2
"""

BUCKET_BOUNDS_SQL = f"""
WITH {PARSED_READINGS_CTE.strip()},
b AS (SELECT sensor_id, time_bucket(INTERVAL 15 MINUTE, ts, TIMESTAMP '1970-01-01') AS bucket_start FROM valid_pzs)
SELECT sensor_id, bucket_start, bucket_start + INTERVAL 15 MINUTE AS bucket_end, count(*) AS readings
FROM b GROUP BY sensor_id, bucket_start
"""

DAILY_BUCKET_COVERAGE_SQL = f"""
WITH {PARSED_READINGS_CTE.strip()},
b AS (SELECT sensor_id, CAST(ts AS DATE) AS day, time_bucket(INTERVAL 15 MINUTE, ts, TIMESTAMP '1970-01-01') AS bucket FROM valid_pzs)
SELECT sensor_id, day, count(*) AS readings, count(DISTINCT bucket) AS buckets, 96 - count(DISTINCT bucket) AS missing
FROM b GROUP BY sensor_id, day
"""

HOURLY_NETWORK_VOLUME_SQL = f"""
WITH {PARSED_READINGS_CTE.strip()}
SELECT date_trunc('hour', ts) AS hour, count(DISTINCT sensor_id) AS sensors, count(*) AS readings,
       CAST(sum(registration) AS BIGINT) AS registration
FROM valid_pzs GROUP BY 1
"""

SENSORS_PER_DAY_SQL = f"""
WITH {PARSED_READINGS_CTE.strip()}
SELECT CAST(ts AS DATE) AS day, count(*) AS readings, count(DISTINCT sensor_id) AS sensors
FROM valid_pzs GROUP BY 1
"""


BOTH_LAYOUT_READINGS_SQL = f"""
WITH {PARSED_READINGS_CTE.strip()}
SELECT 'PZS' AS layout, sensor_id, ts, CAST(registration AS DOUBLE) AS registration, velocity FROM valid_pzs
UNION ALL
SELECT 'ABA' AS layout, sensor_id, ts, registration, velocity FROM valid_aba
"""

STATION_182_READINGS_SQL = f"""
WITH {PARSED_READINGS_CTE.strip()}
SELECT sensor_id, ts, registration, velocity FROM valid_pzs WHERE sensor_id = 182
"""

POSITIVE_SPEED_READINGS_SQL = f"""
WITH {PARSED_READINGS_CTE.strip()}
SELECT sensor_id, ts, registration, velocity FROM valid_pzs WHERE velocity > 0
"""

READINGS_WITH_POSITIONS_SQL = f"""
WITH {PARSED_READINGS_CTE.strip()}
SELECT v.sensor_id, time_bucket(INTERVAL 15 MINUTE, v.ts, TIMESTAMP '1970-01-01') AS ts, v.registration, v.velocity,
       g.latitude, g.longitude
FROM valid_pzs v JOIN sensor_gps g ON g.sensor_id = v.sensor_id
"""

READINGS_WITH_HOUR_WEATHER_SQL = f"""
WITH {PARSED_READINGS_CTE.strip()}, {WEATHER_CTE.strip()},
b AS (SELECT sensor_id, time_bucket(INTERVAL 15 MINUTE, ts, TIMESTAMP '1970-01-01') AS ts, registration, velocity FROM valid_pzs)
SELECT b.sensor_id, b.ts, b.registration, b.velocity, w.temperature, w.rainfall
FROM b LEFT JOIN weather w ON date_trunc('hour', b.ts) = date_trunc('hour', w.weather_ts)
"""

BUCKET_MEASURES_SQL = f"""
WITH {PARSED_READINGS_CTE.strip()},
b AS (SELECT sensor_id, time_bucket(INTERVAL 15 MINUTE, ts, TIMESTAMP '1970-01-01') AS ts, registration, velocity FROM valid_pzs)
SELECT sensor_id, ts, CAST(sum(registration) AS BIGINT) AS registration, count(*) AS readings,
       avg(velocity) FILTER (WHERE velocity > 0) AS velocity
FROM b GROUP BY sensor_id, ts
"""

DISTINCT_PZS_SENSORS_SQL = "SELECT DISTINCT sensor_id FROM pzs_readings ORDER BY sensor_id"

PARSED_READING_TIMES_SQL = f"""
WITH {PARSED_READINGS_CTE.strip()}
SELECT sensor_id, reading_time, ts FROM pzs
"""

BUCKETED_READING_TIMES_SQL = f"""
WITH {PARSED_READINGS_CTE.strip()}
SELECT sensor_id, ts, time_bucket(INTERVAL 15 MINUTE, ts, TIMESTAMP '1970-01-01') AS bucket FROM valid_pzs
"""

READING_HOURS_SQL = f"""
WITH {PARSED_READINGS_CTE.strip()},
b AS (SELECT sensor_id, time_bucket(INTERVAL 15 MINUTE, ts, TIMESTAMP '1970-01-01') AS ts FROM valid_pzs)
SELECT sensor_id, ts, date_trunc('hour', ts) AS hour FROM b
"""

READING_SPAN_CALENDAR_SQL = f"""
WITH {PARSED_READINGS_CTE.strip()},
bounds AS (
  SELECT min(time_bucket(INTERVAL 15 MINUTE, ts, TIMESTAMP '1970-01-01')) AS lo,
         max(time_bucket(INTERVAL 15 MINUTE, ts, TIMESTAMP '1970-01-01')) AS hi
  FROM valid_pzs
)
SELECT lo + i * INTERVAL 15 MINUTE AS ts
FROM bounds, range(CAST((epoch(hi) - epoch(lo)) / 900 AS BIGINT) + 1) AS t(i)
"""


STATION_OUTAGES_SQL = f"""
WITH {PARSED_READINGS_CTE.strip()},
b AS (SELECT DISTINCT sensor_id, time_bucket(INTERVAL 15 MINUTE, ts, TIMESTAMP '1970-01-01') AS ts FROM valid_pzs),
n AS (SELECT sensor_id, ts, lead(ts) OVER (PARTITION BY sensor_id ORDER BY ts) AS next_ts FROM b)
SELECT sensor_id, ts + INTERVAL 15 MINUTE AS gap_start, next_ts AS gap_end,
       CAST((epoch(next_ts) - epoch(ts)) / 900 - 1 AS BIGINT) AS missing_buckets
FROM n WHERE next_ts > ts + INTERVAL 15 MINUTE
"""

HOURLY_PROFILE_SQL = f"""
WITH {PARSED_READINGS_CTE.strip()},
b AS (
  SELECT sensor_id, time_bucket(INTERVAL 15 MINUTE, ts, TIMESTAMP '1970-01-01') AS ts,
         sum(registration) AS volume, sum(velocity) FILTER (WHERE velocity > 0) AS speed_sum,
         count(velocity) FILTER (WHERE velocity > 0) AS speed_n
  FROM valid_pzs GROUP BY 1, 2
)
SELECT sensor_id, CAST(hour(ts) AS INT) AS hour_of_day, count(*) AS buckets, avg(volume) AS mean_volume,
       sum(speed_sum) / sum(speed_n) AS mean_speed
FROM b GROUP BY 1, 2
"""


LANE_DAILY_VOLUME_SQL = f"""
WITH {PARSED_READINGS_CTE.strip()}
SELECT sensor_id, lane, CAST(ts AS DATE) AS day, count(*) AS readings,
       CAST(sum(registration) AS BIGINT) AS registration,
       avg(velocity) FILTER (WHERE velocity > 0) AS mean_speed
FROM pzs WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""


WEATHER_GAP_SHARE_SQL = f"""
WITH f AS ({NETWORK_PZS_FEATURES_SQL})
SELECT sensor_id, count(*) AS rows,
       count(*) FILTER (WHERE temperature IS NULL AND rainfall IS NULL) AS rows_without_weather,
       CAST(count(*) FILTER (WHERE temperature IS NULL AND rainfall IS NULL) AS DOUBLE) / count(*) AS share_without_weather
FROM f GROUP BY sensor_id
"""

JAM_PERIODS_SQL = f"""
WITH features AS ({NETWORK_PZS_FEATURES_SQL}),
jammed AS (
  SELECT sensor_id, ts, min(velocity) AS speed FROM features
  WHERE velocity > 0 AND velocity < 40 AND completeness >= 50 GROUP BY ALL
), edges AS (
  SELECT *, coalesce(ts - lag(ts) OVER w <> INTERVAL 15 MINUTE, true) AS starts FROM jammed
  WINDOW w AS (PARTITION BY sensor_id ORDER BY ts)
), runs AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY sensor_id ORDER BY ts) AS run FROM edges
)
SELECT sensor_id, min(ts) AS start_ts, max(ts) + INTERVAL 15 MINUTE AS end_ts, count(*) AS buckets, min(speed) AS lowest_speed
FROM runs GROUP BY sensor_id, run
"""

# Every pair of stations is measured here.
NEIGHBOUR_SPEEDS_SQL = f"""
WITH {PARSED_READINGS_CTE.strip()},
buckets AS (
  SELECT sensor_id, time_bucket(INTERVAL 15 MINUTE, ts, TIMESTAMP '1970-01-01') AS ts, avg(velocity) FILTER (WHERE velocity > 0) AS speed
  FROM valid_pzs GROUP BY ALL
), places AS (
  SELECT DISTINCT sensor_id, radians(latitude) AS lat, radians(longitude) AS lon FROM sensor_gps
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND sensor_id IN (SELECT sensor_id FROM buckets)
), pairs AS (
  SELECT a.sensor_id, b.sensor_id AS other,
         min(asin(least(1, sqrt(sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2)))) AS distance
  FROM places a JOIN places b ON a.sensor_id <> b.sensor_id GROUP BY ALL
), nearest AS (
  SELECT sensor_id, other FROM pairs QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY distance, other) <= 5
)
SELECT b.sensor_id, b.ts, any_value(b.speed) AS speed, count(o.speed) AS neighbours, avg(o.speed) AS neighbour_speed
FROM buckets b LEFT JOIN nearest n ON n.sensor_id = b.sensor_id LEFT JOIN buckets o ON o.sensor_id = n.other AND o.ts = b.ts
GROUP BY b.sensor_id, b.ts
"""
