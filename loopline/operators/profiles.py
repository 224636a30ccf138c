"""Station profiles over bucket partials: outages and hour-of-day averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopline.functions.time import MILLIS_PER_MINUTE, next_bucket, utc_date


def station_outages(partials: DataFrame, minutes: int) -> DataFrame:
    """Runs of empty buckets between two buckets with readings, per station.

    ``gap_start`` is the first empty bucket, ``gap_end`` the next bucket with
    readings, ``missing_buckets`` the run length. The window runs over one
    row per occupied bucket of a station, so its size is bounded by the
    station's time span, not by its number of readings.
    """
    step = minutes * MILLIS_PER_MINUTE
    occupied = partials.select("sensor_id", "ts").distinct()
    w = Window.partitionBy("sensor_id").orderBy("ts")
    with_next = occupied.withColumn("next_ts", F.lead("ts").over(w))
    gap_ms = F.unix_millis(F.col("next_ts")) - F.unix_millis(F.col("ts"))
    return with_next.where(gap_ms > step).select(
        "sensor_id",
        next_bucket(F.col("ts"), minutes).alias("gap_start"),
        F.col("next_ts").alias("gap_end"),
        (gap_ms / F.lit(step) - 1).cast("long").alias("missing_buckets"),
    )


def hourly_profile(partials: DataFrame) -> DataFrame:
    """Per station and UTC hour of day: buckets with readings, mean bucket volume, mean positive speed.

    The mean speed weights every positive reading equally across the hour's
    buckets; the mean volume averages the buckets' volume sums, skipping
    buckets whose volumes were all missing.
    """
    hour_of_day = F.floor(F.pmod(F.unix_millis(F.col("ts")), F.lit(86_400_000)) / F.lit(3_600_000)).cast("int")
    return partials.groupBy("sensor_id", hour_of_day.alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("buckets"),
        F.avg("volume_sum").alias("mean_volume"),
        F.when(F.sum("speed_n") > 0, F.sum("speed_sum") / F.sum("speed_n")).alias("mean_speed"),
    )


def lane_daily_volume(raw_with_ts: DataFrame) -> DataFrame:
    """Per station, lane and UTC day: readings, summed volume and mean positive speed.

    A lane that counts nothing while its neighbours count, or that reports
    far more rows than minutes, shows here before it distorts the feature
    table's volume and completeness. Input: raw counting readings with a
    parsed ``ts``; rows without a valid time are left out.
    """
    valid = raw_with_ts.where(F.col("ts").isNotNull())
    speed = F.when(F.col("velocity") > 0, F.col("velocity"))
    return valid.groupBy("sensor_id", "lane", utc_date(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("registration").cast("long").alias("registration"),
        F.avg(speed).alias("mean_speed"),
    )


def weather_gap_share(features: DataFrame) -> DataFrame:
    """Per station: feature rows, rows without weather, and their share.

    A row lacks weather when both temperature and rainfall are null, which
    happens when the bucket's hour has no same-instant pair of observations.
    """
    missing = F.col("temperature").isNull() & F.col("rainfall").isNull()
    per_station = features.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(missing, 1).otherwise(0)).cast("long").alias("rows_without_weather"),
    )
    return per_station.withColumn("share_without_weather", F.col("rows_without_weather") / F.col("rows"))
