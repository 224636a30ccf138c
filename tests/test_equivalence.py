"""The aggregate-first feature plan equals joining every reading first and grouping after.

Inputs are random but seeded, and made up for the test: stations with repeated
and differing position rows, hours with repeated, split or missing weather,
null and coded volumes and speeds, and several lanes per minute.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from loopline.functions import completeness_pct, hour_start, time_bucket
from loopline.operators.enrich import merge_weather
from loopline.plans.feature_table import feature_rows


def random_inputs(spark, seed):
    rnd = random.Random(seed)
    start = dt.datetime(2009, 1, 1)
    readings = []
    for _ in range(400):
        sensor = rnd.choice([1, 2, 3, 4])
        t = start + dt.timedelta(minutes=rnd.randrange(0, 6 * 60), seconds=rnd.choice([0, 0, 30]))
        volume = rnd.choice([None, -1, 0, 1, 2, 5, 12])
        speed = rnd.choice([None, -1.0, 0.0, 255.0, 42.5, 61.0, 88.25])
        readings.append((sensor, t, volume, speed))
        if rnd.random() < 0.1:
            readings.append((sensor, t, volume, speed))
    gps = [(1, 52.5, 13.4), (1, 52.5, 13.4), (2, 52.1, 13.2), (2, 52.2, None), (3, None, None)]
    temperature, rainfall = [], []
    for h in range(6):
        base = start + dt.timedelta(hours=h)
        if h != 2:
            temperature.append((base, float(h)))
            rainfall.append((base, rnd.choice([0.0, 0.5, None])))
        if h == 3:
            temperature.append((base, 3.0))
            temperature.append((base, -3.0))
        if h == 4:
            half = base + dt.timedelta(minutes=30)
            temperature.append((half, 4.0))
            rainfall.append((half, 0.0))
    return (
        spark.createDataFrame(readings, "sensor_id INT, ts TIMESTAMP, registration BIGINT, velocity DOUBLE"),
        spark.createDataFrame(gps, "sensor_id INT, latitude DOUBLE, longitude DOUBLE"),
        spark.createDataFrame(temperature, "ts TIMESTAMP, temperature DOUBLE"),
        spark.createDataFrame(rainfall, "ts TIMESTAMP, rainfall DOUBLE"),
    )


def join_then_group(readings, gps, temperature, rainfall, minutes):
    weather = merge_weather(temperature, rainfall).withColumn("hour", hour_start("weather_ts"))
    bucketed = readings.withColumn("ts", time_bucket("ts", minutes)).withColumn("hour", hour_start("ts"))
    enriched = bucketed.join(gps, "sensor_id").join(weather, "hour", "left")
    speed = F.when(F.col("velocity") > 0, F.col("velocity"))
    return enriched.groupBy("sensor_id", "ts", "latitude", "longitude", "temperature", "rainfall").agg(
        F.sum("registration").alias("registration"),
        F.coalesce(F.avg(speed), F.lit(0.0)).alias("velocity"),
        completeness_pct(F.count(F.lit(1)), minutes).alias("completeness"),
    )


def keyed(rows):
    out = {}
    for r in rows:
        key = (r.sensor_id, r.ts, r.latitude, r.longitude, r.temperature, r.rainfall)
        assert key not in out
        out[key] = (r.registration, r.velocity, r.completeness)
    return out


@pytest.mark.parametrize("seed,minutes", [(1, 15), (2, 7), (3, 1), (4, 59)])
def test_aggregate_first_equals_join_first(spark, seed, minutes):
    readings, gps, temperature, rainfall = random_inputs(spark, seed)
    fast = keyed(feature_rows(readings, gps, temperature, rainfall, minutes).collect())
    slow = keyed(join_then_group(readings, gps, temperature, rainfall, minutes).collect())
    assert fast.keys() == slow.keys()
    for key, (reg, vel, comp) in slow.items():
        f_reg, f_vel, f_comp = fast[key]
        assert f_reg == reg and f_comp == comp
        assert f_vel == pytest.approx(vel, rel=1e-12)
