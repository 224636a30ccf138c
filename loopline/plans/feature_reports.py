"""Named feature-table queries over a data folder.

Each function takes a session and the folder holding the standard tables and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopline.functions.measures import jam_label
from loopline.functions.time import epoch_millis
from loopline.operators.calendar import fill_empty_buckets
from loopline.operators.enrich import bucket_readings, enrich_readings, merge_weather
from loopline.operators.jams import jam_periods
from loopline.operators.neighbours import neighbour_speeds
from loopline.operators.profiles import hourly_profile, lane_daily_volume, station_outages, weather_gap_share
from loopline.operators.ranking import peak_buckets, ranked_preview
from loopline.operators.summarize import FEATURE_COLUMNS, bucket_partials, order_by_time, summarize_buckets
from loopline.operators.weather_effects import speed_by_rain
from loopline.plans.feature_table import FeatureInputs, feature_table
from loopline.session import ensure_utc
from loopline.sinks.text import libsvm_lines
from loopline.sources.readings import reject_invalid_times, scan_readings, with_reading_ts
from loopline.sources.tables import Tables

MINUTES = 15


def inputs_for(spark: SparkSession, data_dir: str, layout: str) -> FeatureInputs:
    t = Tables(spark, data_dir)
    return FeatureInputs(t.raw_readings(layout), t.gps(), t.temperature(), t.rainfall())


def station_feature_table(spark: SparkSession, data_dir: str, layout: str, sensor_id: int, minutes: int) -> DataFrame:
    """One station's feature table in time order; a bad reading time fails it."""
    ensure_utc(spark)
    inputs = inputs_for(spark, data_dir, layout)
    reject_invalid_times(inputs.readings, sensor_id)
    return order_by_time(feature_table(inputs, layout, minutes, sensor_id))


def network_feature_table(spark: SparkSession, data_dir: str, layout: str, minutes: int = MINUTES) -> DataFrame:
    """Every station's feature table; rows with unreadable times are left out."""
    ensure_utc(spark)
    return feature_table(inputs_for(spark, data_dir, layout), layout, minutes, None)


def feature_table_pzs(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-minute feature table of counting station 182."""
    return station_feature_table(spark, data_dir, "PZS", 182, MINUTES)


def feature_table_aba(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-minute feature table of section-control station 1001 (volume 0.0)."""
    return station_feature_table(spark, data_dir, "ABA", 1001, MINUTES)


def feature_table_7min_pzs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table of counting station 182 with 7-minute, epoch-aligned buckets."""
    return station_feature_table(spark, data_dir, "PZS", 182, 7)


def feature_table_network_pzs(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-minute feature table of every counting station."""
    return network_feature_table(spark, data_dir, "PZS")


def feature_table_network_aba(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-minute feature table of every section-control station."""
    return network_feature_table(spark, data_dir, "ABA")


def feature_table_both_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One network table for both layouts, tagged by layout, volume as double.

    Readings of both layouts are unioned before the single bucket aggregation,
    so the whole network needs one shuffle; the layout is part of the key, so
    a station id present in both tables is never merged.
    """
    ensure_utc(spark)
    t = Tables(spark, data_dir)
    parts = []
    for layout in ("PZS", "ABA"):
        readings = scan_readings(t.raw_readings(layout), layout)
        parts.append(
            readings.select(
                F.lit(layout).alias("layout"),
                "sensor_id",
                "ts",
                F.col("registration").cast("double").alias("registration"),
                "velocity",
            )
        )
    readings = parts[0].unionByName(parts[1])
    partials = bucket_partials(bucket_readings(readings, MINUTES), keys=("layout", "sensor_id", "ts"))
    weather = merge_weather(t.temperature(), t.rainfall())
    return summarize_buckets(partials, t.gps(), weather, MINUTES, extra_keys=("layout",))


def feature_table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 200 earliest rows of the all-station counting feature table, ranked."""
    return ranked_preview(feature_table_network_pzs(spark, data_dir), 200)


def feature_table_epoch_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-station counting feature table with bucket starts as epoch milliseconds."""
    features = feature_table_network_pzs(spark, data_dir)
    cols = [epoch_millis(F.col("ts")).alias("ts_ms") if c == "ts" else F.col(c) for c in FEATURE_COLUMNS]
    return features.select(*cols)


def overfull_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows whose completeness exceeds 100 percent."""
    return feature_table_network_pzs(spark, data_dir).where(F.col("completeness") > 100)


def peak_buckets_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each counting station's five highest-volume buckets."""
    return peak_buckets(feature_table_network_pzs(spark, data_dir), 5)


def feature_table_with_empty_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular 15-minute series per counting station and active day, empty buckets filled."""
    t = Tables(spark, data_dir)
    partials = fill_empty_buckets(_pzs_partials(spark, data_dir), MINUTES)
    return summarize_buckets(partials, t.gps(), merge_weather(t.temperature(), t.rainfall()), MINUTES)


def libsvm_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """LIBSVM lines of counting station 182's feature table with label 1."""
    return libsvm_lines(feature_table_pzs(spark, data_dir), 1)


def network_libsvm_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """LIBSVM lines of the all-station counting feature table with label 1."""
    return libsvm_lines(feature_table_network_pzs(spark, data_dir), 1)


def jam_label_export(spark: SparkSession, data_dir: str, jam_speed: float = 40.0, min_completeness: int = 50) -> DataFrame:
    """LIBSVM lines of the all-station table, labelled 1 for a traffic jam and 0 otherwise."""
    features = feature_table_network_pzs(spark, data_dir)
    return libsvm_lines(features, jam_label(jam_speed, min_completeness))


def jam_periods_pzs(spark: SparkSession, data_dir: str, jam_speed: float = 40.0, min_completeness: int = 50) -> DataFrame:
    """Traffic jams per counting station, from their first to their last jammed bucket."""
    return jam_periods(feature_table_network_pzs(spark, data_dir), MINUTES, jam_speed, min_completeness)


def neighbour_speeds_pzs(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Per counting station and bucket: its speed and the mean speed at its nearest stations."""
    return neighbour_speeds(_pzs_partials(spark, data_dir), Tables(spark, data_dir).gps(), count)


def enriched_pzs_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid counting reading with bucket start, position and its hour's weather."""
    ensure_utc(spark)
    t = Tables(spark, data_dir)
    bucketed = bucket_readings(scan_readings(t.raw_readings("PZS"), "PZS"), MINUTES)
    return enrich_readings(bucketed, t.gps(), merge_weather(t.temperature(), t.rainfall()))


def speed_by_rain_pzs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean positive speed per counting station in dry and in wet hours."""
    ensure_utc(spark)
    t = Tables(spark, data_dir)
    bucketed = bucket_readings(scan_readings(t.raw_readings("PZS"), "PZS"), MINUTES)
    return speed_by_rain(bucketed, t.gps(), merge_weather(t.temperature(), t.rainfall()))


def _pzs_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    readings = scan_readings(Tables(spark, data_dir).raw_readings("PZS"), "PZS")
    return bucket_partials(bucket_readings(readings, MINUTES))


def station_outages_pzs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of empty 15-minute buckets inside each counting station's reporting span."""
    return station_outages(_pzs_partials(spark, data_dir), MINUTES)


def hourly_profile_pzs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each counting station's mean bucket volume and mean positive speed by UTC hour of day."""
    return hourly_profile(_pzs_partials(spark, data_dir))


def lane_daily_volume_pzs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per counting station, lane and UTC day: readings, summed volume and mean positive speed."""
    ensure_utc(spark)
    return lane_daily_volume(with_reading_ts(Tables(spark, data_dir).raw_readings("PZS")))


def weather_gap_share_pzs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per counting station: the share of feature-table rows without weather."""
    return weather_gap_share(feature_table_network_pzs(spark, data_dir))
