"""Per-bucket traffic measures: volume, mean positive speed and completeness.

The feature table groups enriched readings by sensor, bucket, position and
weather. Every reading of a bucket meets the same position rows and the same
weather rows (those of the bucket's hour), so a group holds each reading of its
bucket exactly ``k`` times, where ``k`` is the number of identical position
rows times the number of identical weather rows behind the group. The job
therefore aggregates raw readings per (sensor, bucket) first, ships only those
partial sums through the shuffle, and scales them by ``k`` after two small
joins. The result equals grouping the fully joined rows, at a fraction of the
cost, and the mean speed counts every reading once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopline.functions.measures import completeness_pct, positive, speed_fallback
from loopline.functions.time import hour_start
from loopline.operators.enrich import weather_by_hour

# Output columns of the feature table, in the order of the exported CSV.
FEATURE_COLUMNS = [
    "sensor_id",
    "ts",
    "registration",
    "velocity",
    "rainfall",
    "temperature",
    "latitude",
    "longitude",
    "completeness",
]

# Columns that identify one feature-table row.
FEATURE_KEY = ["sensor_id", "ts", "latitude", "longitude", "temperature", "rainfall"]


def bucket_partials(bucketed: DataFrame, keys: Sequence[str] = ("sensor_id", "ts")) -> DataFrame:
    """Additive per-bucket partials of bucketed readings.

    ``volume_sum`` is the sum of non-null volumes (null if none), ``readings``
    counts every row, repeats included, and ``speed_sum`` / ``speed_n`` cover
    the speeds above zero. Partials of disjoint reading sets add up.
    """
    speed = positive(F.col("velocity"))
    return bucketed.groupBy(*keys).agg(
        F.sum("registration").alias("volume_sum"),
        F.count(F.lit(1)).alias("readings"),
        F.sum(speed).alias("speed_sum"),
        F.count(speed).alias("speed_n"),
    )


def position_multiplicity(gps: DataFrame) -> DataFrame:
    """Distinct positions per station with the number of rows that repeat them."""
    return gps.groupBy("sensor_id", "latitude", "longitude").agg(F.count(F.lit(1)).alias("position_rows"))


def weather_multiplicity(weather: DataFrame) -> DataFrame:
    """Distinct (temperature, rainfall) pairs per hour with their row counts."""
    return (
        weather_by_hour(weather)
        .groupBy("hour", "temperature", "rainfall")
        .agg(F.count(F.lit(1)).alias("weather_rows"))
    )


def summarize_buckets(
    partials: DataFrame,
    gps: DataFrame,
    weather: DataFrame,
    minutes: int,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Feature rows from bucket partials, station positions and weather rows.

    One row per sensor, bucket, position and weather pair, nulls equal:
    ``registration`` sums the volumes of every joined row (null if none),
    ``velocity`` is the mean positive speed of the bucket's readings (0.0 if
    none), ``completeness`` is the joined row count over the bucket length in
    percent, rounded half up and uncapped. Stations without a position row
    give no rows; hours without weather give null temperature and rainfall.
    """
    joined = (
        partials.join(position_multiplicity(gps), "sensor_id", "inner")
        .withColumn("hour", hour_start(F.col("ts")))
        .join(weather_multiplicity(weather), "hour", "left")
    )
    copies = F.col("position_rows") * F.coalesce(F.col("weather_rows"), F.lit(1))
    mean_speed = F.when(F.col("speed_n") > 0, F.col("speed_sum") / F.col("speed_n"))
    return joined.select(
        *extra_keys,
        "sensor_id",
        "ts",
        (F.col("volume_sum") * copies).alias("registration"),
        speed_fallback(mean_speed).alias("velocity"),
        "rainfall",
        "temperature",
        "latitude",
        "longitude",
        completeness_pct(F.col("readings") * copies, minutes).alias("completeness"),
    )


def order_by_time(features: DataFrame) -> DataFrame:
    """Chronological order, station id breaking ties."""
    return features.orderBy("ts", "sensor_id")


def distinct_sensors(readings: DataFrame) -> DataFrame:
    """Distinct station ids in ascending order."""
    return readings.select("sensor_id").distinct().orderBy("sensor_id")
