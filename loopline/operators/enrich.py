"""Joins that attach station position and hourly weather to readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopline.functions.time import hour_start, time_bucket


def merge_weather(temperature: DataFrame, rainfall: DataFrame) -> DataFrame:
    """Weather rows: every temperature row paired with every rainfall row at the same instant.

    Instants present in one series only give no row; repeated instants
    multiply. Output: ``weather_ts, temperature, rainfall``.
    """
    return temperature.join(rainfall, "ts", "inner").select(
        F.col("ts").alias("weather_ts"), "temperature", "rainfall"
    )


def weather_table(temperature: DataFrame, rainfall: DataFrame) -> DataFrame:
    """The merged weather series ordered by time."""
    return merge_weather(temperature, rainfall).orderBy("weather_ts")


def bucket_readings(readings: DataFrame, minutes: int) -> DataFrame:
    """Replace each reading time by the start of its bucket."""
    return readings.withColumn("ts", time_bucket(F.col("ts"), minutes))


def weather_by_hour(weather: DataFrame) -> DataFrame:
    """Weather rows keyed by the UTC hour of their instant."""
    return weather.select(hour_start(F.col("weather_ts")).alias("hour"), "temperature", "rainfall")


def enrich_readings(bucketed: DataFrame, gps: DataFrame, weather: DataFrame) -> DataFrame:
    """One row per bucketed reading, per position row of its station, per weather row of its hour.

    A reading whose station has no position row is dropped; a reading whose
    bucket hour has no weather keeps one row with null weather. Output:
    ``sensor_id, ts, registration, velocity, latitude, longitude, temperature, rainfall``.
    """
    placed = bucketed.join(gps.select("sensor_id", "latitude", "longitude"), "sensor_id", "inner")
    hourly = weather_by_hour(weather)
    return placed.withColumn("hour", hour_start(F.col("ts"))).join(hourly, "hour", "left").select(
        "sensor_id", "ts", "registration", "velocity", "latitude", "longitude", "temperature", "rainfall"
    )
