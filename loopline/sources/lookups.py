"""Readers for the station position list and the weather series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loopline.functions.time import parse_observation_time

GPS_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("road", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

# Names of the observation time and value columns in the weather series.
OBSERVATION_TIME_COLUMN = "datum"
OBSERVATION_VALUE_COLUMN = "wert"

# The two columns the jobs read from either Parquet series, bound by name.
OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField(OBSERVATION_TIME_COLUMN, T.StringType()),
        T.StructField(OBSERVATION_VALUE_COLUMN, T.DoubleType()),
    ]
)


def read_gps(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Station positions: ``sensor_id, latitude, longitude``, every row kept.

    A station may have several rows, identical or not; the feature jobs count
    each one, so nothing is deduplicated here.
    """
    if fmt == "parquet":
        raw = spark.read.schema(GPS_SCHEMA).parquet(path)
    elif fmt == "csv":
        raw = spark.read.schema(GPS_SCHEMA).option("header", "false").option("mode", "PERMISSIVE").csv(path)
    else:
        raise ValueError(f"unsupported position format {fmt!r}")
    return raw.select("sensor_id", "latitude", "longitude")


def read_weather_series(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One weather series as ``ts, <name>``, found by column name.

    The time and value columns are bound by name, whatever their position.
    Rows whose observation time is null or unreadable are dropped.
    """
    if fmt == "parquet":
        raw = spark.read.schema(OBSERVATION_SCHEMA).parquet(path)
    elif fmt == "csv":
        # A CSV schema would bind by position even with a header, so the
        # header names are read as text and cast after selection.
        raw = spark.read.option("header", "true").csv(path)
    else:
        raise ValueError(f"unsupported weather format {fmt!r}")
    observed = raw.select(
        parse_observation_time(F.col(OBSERVATION_TIME_COLUMN).cast("string")).alias("ts"),
        F.col(OBSERVATION_VALUE_COLUMN).cast("double").alias(name),
    )
    return observed.where(F.col("ts").isNotNull())


def read_temperature(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Temperature series: ``ts, temperature``."""
    return read_weather_series(spark, path, "temperature", fmt)


def read_rainfall(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Rainfall series: ``ts, rainfall``."""
    return read_weather_series(spark, path, "rainfall", fmt)


def observation_times(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Valid observation instants of a series with their raw values: ``obs_ts, wert``."""
    if fmt == "parquet":
        raw = spark.read.schema(OBSERVATION_SCHEMA).parquet(path)
    else:
        raw = spark.read.option("header", "true").csv(path)
    observed = raw.select(
        parse_observation_time(F.col(OBSERVATION_TIME_COLUMN).cast("string")).alias("obs_ts"),
        F.col(OBSERVATION_VALUE_COLUMN).cast("double").alias("wert"),
    )
    return observed.where(F.col("obs_ts").isNotNull())
