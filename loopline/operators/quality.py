"""Data-quality reports over raw readings, positions and weather series.

Each report is one or two grouped aggregations with map-side partial
aggregation. Distinct counts are taken after a first, finer grouping (by
station and hour, day, lane or position), so a busy station never funnels its
raw rows into one task, and every count is exact.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopline.functions.time import (
    hour_start,
    hours_between,
    next_bucket,
    parse_reading_time,
    time_bucket,
    utc_date,
)
from loopline.operators.calendar import bucket_calendar


def tag_layout(raw_by_layout: Mapping[str, DataFrame], columns: list[str] | None = None) -> DataFrame:
    """Union raw tables of several layouts with a ``layout`` column in front."""
    parts = []
    for layout, raw in raw_by_layout.items():
        df = raw if columns is None else raw.select(*columns)
        parts.append(df.select(F.lit(layout.upper()).alias("layout"), *df.columns))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reading_time_rejects(raw_by_layout: Mapping[str, DataFrame]) -> DataFrame:
    """Every raw reading whose reading time is null or unreadable, per layout."""
    cols = ["sensor_id", "reading_time", "message_id", "source_file"]
    tagged = tag_layout(raw_by_layout, cols)
    return tagged.where(parse_reading_time(F.col("reading_time")).isNull())


def sensor_list(raw_by_layout: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct delivering stations per layout with their row counts, in order."""
    tagged = tag_layout(raw_by_layout, ["sensor_id"])
    return tagged.groupBy("layout", "sensor_id").agg(F.count(F.lit(1)).alias("n_rows")).orderBy("layout", "sensor_id")


def sensors_without_gps(raw_by_layout: Mapping[str, DataFrame], gps: DataFrame) -> DataFrame:
    """Delivering stations with no position row, whose readings the feature jobs drop."""
    counts = tag_layout(raw_by_layout, ["sensor_id"]).groupBy("layout", "sensor_id").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    known = gps.select("sensor_id").where(F.col("sensor_id").isNotNull()).distinct()
    return counts.join(known, "sensor_id", "left_anti").select("layout", "sensor_id", "n_rows")


def gps_conflicts(gps: DataFrame) -> DataFrame:
    """Stations with several position rows: row count and distinct positions.

    Positions with null coordinates count as values of their own, nulls equal.
    """
    per_position = gps.groupBy("sensor_id", "latitude", "longitude").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_position.groupBy("sensor_id")
        .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("positions"))
        .where(F.col("n_rows") >= 2)
    )


def weather_conflicts(series: Mapping[str, DataFrame]) -> DataFrame:
    """Instants observed more than once within one weather series.

    ``series`` maps a series name to its valid observations ``obs_ts, wert``.
    """
    parts = []
    for name, obs in series.items():
        parts.append(
            obs.groupBy("obs_ts")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("wert").alias("n_values"))
            .where(F.col("n_rows") >= 2)
            .select(F.lit(name).alias("series"), "obs_ts", "n_rows", "n_values")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hour_calendar(spark: SparkSession, first_hour: str, last_hour: str) -> DataFrame:
    """Every UTC hour from ``first_hour`` to ``last_hour`` inclusive, as ``hour``.

    Hours are given as ``yyyy-MM-dd HH:mm:ss`` UTC text.
    """
    return bucket_calendar(spark, first_hour, last_hour, 60).withColumnRenamed("ts", "hour")


def weather_hours_missing(
    spark: SparkSession,
    temperature_obs: DataFrame,
    rainfall_obs: DataFrame,
    first_hour: str = "2009-01-01 00:00:00",
    last_hour: str = "2014-12-31 23:00:00",
) -> DataFrame:
    """Hours of the period without a merged weather instant, with per-series presence.

    Inputs are valid observations ``obs_ts, wert`` of each series; a null value
    still counts as an observation.
    """
    t_times = temperature_obs.select("obs_ts").distinct()
    r_times = rainfall_obs.select("obs_ts").distinct()
    merged_hours = t_times.join(r_times, "obs_ts").select(hour_start(F.col("obs_ts")).alias("hour")).distinct()
    t_hours = temperature_obs.select(hour_start(F.col("obs_ts")).alias("hour")).distinct()
    r_hours = rainfall_obs.select(hour_start(F.col("obs_ts")).alias("hour")).distinct()
    calendar = hour_calendar(spark, first_hour, last_hour)
    missing = calendar.join(merged_hours, "hour", "left_anti")
    return (
        missing.join(t_hours.withColumn("t", F.lit(True)), "hour", "left")
        .join(r_hours.withColumn("r", F.lit(True)), "hour", "left")
        .select(
            "hour",
            F.coalesce(F.col("t"), F.lit(False)).alias("has_temperature"),
            F.coalesce(F.col("r"), F.lit(False)).alias("has_rainfall"),
        )
    )


def sensor_coverage(raw_by_layout: Mapping[str, DataFrame]) -> DataFrame:
    """Per layout and station: time span, valid and invalid rows, active days, lanes.

    One pass groups the rows by station, day and lane (a bounded number of
    groups per station); the distinct days and lanes are then counted on that
    small table.
    """
    tagged = tag_layout(raw_by_layout, ["sensor_id", "reading_time", "lane"]).withColumn(
        "ts", parse_reading_time(F.col("reading_time"))
    )
    fine = tagged.groupBy("layout", "sensor_id", utc_date(F.col("ts")).alias("day"), "lane").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("ts").alias("valid_rows"),
        F.count(F.lit(1)).alias("rows"),
    )
    return fine.groupBy("layout", "sensor_id").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("valid_rows").alias("valid_rows"),
        (F.sum("rows") - F.sum("valid_rows")).alias("invalid_rows"),
        F.count_distinct("day").alias("days"),
        F.count_distinct("lane").alias("lanes"),
    )


def value_anomalies(raw_by_layout: Mapping[str, DataFrame]) -> DataFrame:
    """Per layout and station: counts of missing and coded speed and volume values."""
    parts = []
    for layout, raw in raw_by_layout.items():
        has_volume = "registration" in raw.columns
        reg = F.col("registration") if has_volume else None

        def count_if(cond):
            return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

        aggs = [
            F.count(F.lit(1)).alias("n_rows"),
            count_if(F.col("velocity").isNull()).alias("null_velocity"),
            count_if(F.col("velocity") < 0).alias("negative_velocity"),
            count_if(F.col("velocity") == 0).alias("zero_velocity"),
        ]
        if has_volume:
            aggs += [count_if(reg.isNull()).alias("null_registration"), count_if(reg < 0).alias("negative_registration")]
        else:
            aggs += [
                F.lit(None).cast("long").alias("null_registration"),
                F.lit(None).cast("long").alias("negative_registration"),
            ]
        parts.append(raw.groupBy("sensor_id").agg(*aggs).select(F.lit(layout.upper()).alias("layout"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_readings(raw_by_layout: Mapping[str, DataFrame], min_delay_hours: float = 24.0) -> DataFrame:
    """Readings received more than ``min_delay_hours`` after they were taken."""
    tagged = tag_layout(raw_by_layout, ["sensor_id", "message_id", "reading_time", "received_at"]).withColumn(
        "ts", parse_reading_time(F.col("reading_time"))
    )
    delay = hours_between(F.col("received_at"), F.col("ts"))
    return tagged.where(F.col("ts").isNotNull() & F.col("received_at").isNotNull() & (delay > min_delay_hours)).select(
        "layout", "sensor_id", "message_id", "ts", "received_at", delay.alias("delay_hours")
    )


def repeated_readings(raw_by_layout: Mapping[str, DataFrame]) -> DataFrame:
    """Groups of rows equal in every column (nulls equal) that occur more than once.

    Few rows are repeated, and whole rows are long. So only hashes are counted
    for every row; whole rows are compared where a hash occurs more than once.
    """
    parts = []
    for layout, raw in raw_by_layout.items():
        hashed = raw.withColumn("row_hash", F.xxhash64(*raw.columns))
        suspects = hashed.groupBy("row_hash").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
        # Only the suspects' hashes are held in memory; whole rows stream past them unsorted.
        suspected = hashed.join(suspects.select("row_hash").hint("shuffle_hash"), "row_hash", "left_semi")
        grouped = suspected.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
        parts.append(
            grouped.select(
                F.lit(layout.upper()).alias("layout"), "sensor_id", "reading_time", "message_id", "source_file", "copies"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bucket_bounds(readings: DataFrame, minutes: int = 15) -> DataFrame:
    """Start, end and reading count of every bucket holding valid readings."""
    return (
        readings.groupBy("sensor_id", time_bucket(F.col("ts"), minutes).alias("bucket_start"))
        .agg(F.count(F.lit(1)).alias("readings"))
        .select("sensor_id", "bucket_start", next_bucket(F.col("bucket_start"), minutes).alias("bucket_end"), "readings")
    )


def daily_bucket_coverage(readings: DataFrame, minutes: int = 15) -> DataFrame:
    """Per station and UTC day: readings, buckets with readings, and empty buckets."""
    per_bucket = readings.groupBy("sensor_id", time_bucket(F.col("ts"), minutes).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_day_buckets = (24 * 60) // minutes
    return (
        per_bucket.groupBy("sensor_id", utc_date(F.col("bucket")).alias("day"))
        .agg(F.sum("n").alias("readings"), F.count(F.lit(1)).alias("buckets"))
        .withColumn("missing", F.lit(per_day_buckets).cast("long") - F.col("buckets"))
    )


def hourly_network_volume(readings: DataFrame) -> DataFrame:
    """Per UTC hour: reporting stations, readings and summed volume (codes included)."""
    per_sensor = readings.groupBy(hour_start(F.col("ts")).alias("hour"), "sensor_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("registration").alias("volume")
    )
    return per_sensor.groupBy("hour").agg(
        F.count(F.lit(1)).alias("sensors"),
        F.sum("n").alias("readings"),
        F.sum("volume").cast("long").alias("registration"),
    )


def distinct_sensors_per_day(readings: DataFrame) -> DataFrame:
    """Per UTC day: readings and reporting stations.

    The station count is exact: (day, station) pairs are few, so counting them
    after a first grouping costs no more than a sketch would.
    """
    per_sensor = readings.groupBy(utc_date(F.col("ts")).alias("day"), "sensor_id").agg(F.count(F.lit(1)).alias("n"))
    return per_sensor.groupBy("day").agg(F.sum("n").alias("readings"), F.count(F.lit(1)).alias("sensors"))


def speed_quantiles(readings: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate median and 95th percentile of positive speeds per station.

    ``percentile_approx`` merges mergeable quantile summaries map-side, so a
    busy station's values are never gathered in one place; its rank error is
    at most ``1 / accuracy`` of the value count (0.1% by default, a tenth of
    the 1% a speed profile needs). The summaries, and so the final merge for a
    busy station, shrink in proportion to the accuracy.
    """
    positive = readings.where(F.col("velocity") > 0)
    q = F.percentile_approx("velocity", [0.5, 0.95], accuracy)
    return positive.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "sensor_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )
