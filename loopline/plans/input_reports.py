"""Named ingestion and data-quality queries over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loopline.operators import quality
from loopline.operators.enrich import weather_table as merged_weather
from loopline.session import ensure_utc
from loopline.sources.readings import scan_readings
from loopline.sources.tables import Tables


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    ensure_utc(spark)
    return Tables(spark, data_dir)


def ingest_pzs_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid counting-station readings: ``sensor_id, ts, registration, velocity``."""
    return scan_readings(_tables(spark, data_dir).raw_readings("PZS"), "PZS")


def ingest_aba_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid section-control readings with the layout's constant volume 0.0."""
    return scan_readings(_tables(spark, data_dir).raw_readings("ABA"), "ABA")


def reading_time_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings of both layouts whose time is null or unreadable."""
    return quality.reading_time_rejects(_tables(spark, data_dir).raw_by_layout())


def ingest_sensor_gps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station position row: ``sensor_id, latitude, longitude``."""
    return _tables(spark, data_dir).gps()


def ingest_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature observations with valid times: ``ts, temperature``."""
    return _tables(spark, data_dir).temperature()


def ingest_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rainfall observations with valid times: ``ts, rainfall``."""
    return _tables(spark, data_dir).rainfall()


def weather_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature and rainfall merged on identical instants, in time order."""
    t = _tables(spark, data_dir)
    return merged_weather(t.temperature(), t.rainfall())


def sensor_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct delivering stations per layout, ascending."""
    return quality.sensor_list(_tables(spark, data_dir).raw_by_layout())


def sensors_without_gps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivering stations that have no position row."""
    t = _tables(spark, data_dir)
    return quality.sensors_without_gps(t.raw_by_layout(), t.gps())


def gps_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations with more than one position row."""
    return quality.gps_conflicts(_tables(spark, data_dir).gps())


def weather_hours_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours of 2009 to 2014 without merged weather."""
    t = _tables(spark, data_dir)
    obs = t.observations()
    return quality.weather_hours_missing(spark, obs["temperature"], obs["rainfall"])


def weather_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instants observed more than once in one weather series."""
    return quality.weather_conflicts(_tables(spark, data_dir).observations())


def sensor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per layout and station: span, valid and invalid rows, days and lanes."""
    return quality.sensor_coverage(_tables(spark, data_dir).raw_by_layout())


def value_anomalies_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per layout and station: missing and coded speed and volume values."""
    return quality.value_anomalies(_tables(spark, data_dir).raw_by_layout())


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings received more than a day after they were taken."""
    return quality.late_readings(_tables(spark, data_dir).raw_by_layout())


def repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered more than once, identical in every column."""
    return quality.repeated_readings(_tables(spark, data_dir).raw_by_layout())


def _valid_pzs(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_readings(_tables(spark, data_dir).raw_readings("PZS"), "PZS")


def bucket_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, end and reading count of every 15-minute bucket with valid counting readings."""
    return quality.bucket_bounds(_valid_pzs(spark, data_dir), 15)


def daily_bucket_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per counting station and day: filled and empty 15-minute buckets."""
    return quality.daily_bucket_coverage(_valid_pzs(spark, data_dir), 15)


def hourly_network_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: reporting counting stations, readings and summed volume."""
    return quality.hourly_network_volume(_valid_pzs(spark, data_dir))


def approx_distinct_sensors_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: readings and reporting counting stations."""
    return quality.distinct_sensors_per_day(_valid_pzs(spark, data_dir))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per counting station: approximate median and 95th percentile of positive speeds."""
    return quality.speed_quantiles(_valid_pzs(spark, data_dir))
