"""Single-operator queries over a data folder.

Each function runs one building block of the feature job over the whole
counting-station table (or both layouts), so every step can be checked and
timed on its own: scans, filters, the two enrichment joins, bucket measures,
time functions and the CSV round trip.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopline.functions.time import MILLIS_PER_MINUTE, hour_start, parse_reading_time, time_bucket
from loopline.operators.enrich import bucket_readings, merge_weather, weather_by_hour
from loopline.operators.summarize import bucket_partials, distinct_sensors, order_by_time
from loopline.plans.feature_reports import MINUTES, network_feature_table
from loopline.session import checkpoint_dir, ensure_utc
from loopline.sinks.text import write_feature_csv_per_sensor
from loopline.sources.readings import filter_sensors, scan_readings
from loopline.sources.tables import Tables


def _valid_pzs(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return scan_readings(Tables(spark, data_dir).raw_readings("PZS"), "PZS")


def scanned_readings_both_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings of both layouts in one shape, tagged by layout, volume as double."""
    ensure_utc(spark)
    t = Tables(spark, data_dir)
    parts = [
        scan_readings(t.raw_readings(layout), layout).select(
            F.lit(layout).alias("layout"),
            "sensor_id",
            "ts",
            F.col("registration").cast("double").alias("registration"),
            "velocity",
        )
        for layout in ("PZS", "ABA")
    ]
    return parts[0].unionByName(parts[1])


def station_182_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings of counting station 182; the station filter reaches the scan."""
    ensure_utc(spark)
    raw = filter_sensors(Tables(spark, data_dir).raw_readings("PZS"), 182)
    return scan_readings(raw, "PZS")


def positive_speed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid counting readings with a speed above zero, the only ones a mean speed uses."""
    return _valid_pzs(spark, data_dir).where(F.col("velocity") > 0)


def readings_with_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucketed valid counting readings, once per position row of their station."""
    t = Tables(spark, data_dir)
    bucketed = bucket_readings(_valid_pzs(spark, data_dir), MINUTES)
    return bucketed.join(t.gps(), "sensor_id", "inner")


def readings_with_hour_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucketed valid counting readings, once per weather row of the bucket's hour, or with null weather."""
    t = Tables(spark, data_dir)
    bucketed = bucket_readings(_valid_pzs(spark, data_dir), MINUTES)
    hourly = weather_by_hour(merge_weather(t.temperature(), t.rainfall()))
    return (
        bucketed.withColumn("hour", hour_start(F.col("ts")))
        .join(hourly, "hour", "left")
        .select("sensor_id", "ts", "registration", "velocity", "temperature", "rainfall")
    )


def bucket_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per counting station and 15-minute bucket: summed volume, reading count, mean positive speed."""
    partials = bucket_partials(bucket_readings(_valid_pzs(spark, data_dir), MINUTES))
    return partials.select(
        "sensor_id",
        "ts",
        F.col("volume_sum").alias("registration"),
        "readings",
        F.when(F.col("speed_n") > 0, F.col("speed_sum") / F.col("speed_n")).alias("velocity"),
    )


def distinct_pzs_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct counting-station ids in the raw table, ascending."""
    ensure_utc(spark)
    return distinct_sensors(Tables(spark, data_dir).raw_readings("PZS"))


def network_table_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-station counting feature table sorted by time, then station."""
    return order_by_time(network_feature_table(spark, data_dir, "PZS"))


def parsed_reading_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw counting reading's time text with its parsed instant (null when unreadable)."""
    ensure_utc(spark)
    raw = Tables(spark, data_dir).raw_readings("PZS")
    return raw.select("sensor_id", "reading_time", parse_reading_time(F.col("reading_time")).alias("ts"))


def bucketed_reading_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid counting reading's time with the start of its 15-minute bucket."""
    readings = _valid_pzs(spark, data_dir)
    return readings.select("sensor_id", "ts", time_bucket(F.col("ts"), MINUTES).alias("bucket"))


def reading_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid counting reading's bucket start with the UTC hour used to find its weather."""
    bucketed = bucket_readings(_valid_pzs(spark, data_dir), MINUTES)
    return bucketed.select("sensor_id", "ts", hour_start(F.col("ts")).alias("hour"))


def reading_span_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 15-minute bucket from the first to the last valid counting reading.

    Left-joining the feature table onto it shows the gaps of the network. Only
    the two bounds reach the driver.
    """
    step = MINUTES * MILLIS_PER_MINUTE
    ms = F.unix_millis(time_bucket(F.col("ts"), MINUTES))
    lo, hi = _valid_pzs(spark, data_dir).agg(F.min(ms), F.max(ms)).first()
    if lo is None:
        return spark.range(0).select(F.timestamp_millis(F.col("id")).alias("ts"))
    n = (hi - lo) // step + 1
    return spark.range(n).select(F.timestamp_millis(F.lit(lo) + F.col("id") * F.lit(step)).alias("ts"))


def feature_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-station counting feature table written as per-station CSV and read back as lines.

    Output: ``folder`` (``sensor_PZS_<id>``) and ``line``, the text of each
    row exactly as exported.
    """
    target = f"{checkpoint_dir(spark).rstrip('/')}/loopline-csv-{uuid.uuid4().hex}"
    write_feature_csv_per_sensor(spark, network_feature_table(spark, data_dir, "PZS"), target, "PZS")
    lines = spark.read.text(f"{target}/sensor_PZS_*")
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"/(sensor_PZS_[0-9-]+)/", 1)
    return lines.select(folder.alias("folder"), F.col("value").alias("line"))
