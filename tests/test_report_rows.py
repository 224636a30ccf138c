"""Reports on small made-up readings, with expected rows worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loopline.functions.time import parse_reading_time
from loopline.operators import profiles, quality, weather_effects

DAY = dt.datetime(2009, 1, 1)


def at(hour, minute=0, day=1):
    return dt.datetime(2009, 1, day, hour, minute)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def raw(spark):
    # Repeats, nulls, device codes and an unreadable time, all made up for the test.
    data = [
        (1, "2009-01-01 00:00:00", 1, 5, 80.0, "a", at(1)),
        (1, "2009-01-01 00:00:00", 1, 5, 80.0, "a", at(1)),
        (1, "2009-01-01 00:20:00", 2, None, 0.0, "b", at(0, 20, day=2)),
        (1, "2009-01-02 00:00:00", None, -1, -1.0, "c", at(12, day=3)),
        (1, "n/a", 1, 7, None, "d", at(1)),
        (2, "2009-01-01 00:59:59", 1, 3, 60.0, "e", None),
        (2, None, 1, 0, 255.0, "f", at(1, day=9)),
    ]
    schema = "sensor_id INT, reading_time STRING, lane INT, registration INT, velocity DOUBLE, message_id STRING, received_at TIMESTAMP"
    return spark.createDataFrame(data, schema)


@pytest.fixture(scope="module")
def valid(raw):
    return raw.withColumn("ts", parse_reading_time(F.col("reading_time"))).where("ts IS NOT NULL")


def test_sensor_list_counts_every_row_in_order(raw):
    found = quality.sensor_list({"pzs": raw, "aba": raw.where("sensor_id = 2")}).collect()
    assert [tuple(r) for r in found] == [("ABA", 2, 2), ("PZS", 1, 5), ("PZS", 2, 2)]


def test_sensors_without_gps_ignore_null_position_ids(spark, raw):
    gps = spark.createDataFrame([(2,), (2,), (None,)], "sensor_id INT")
    assert rows(quality.sensors_without_gps({"pzs": raw}, gps)) == [("PZS", 1, 5)]


def test_sensor_coverage(raw):
    assert rows(quality.sensor_coverage({"pzs": raw})) == [
        ("PZS", 1, at(0), at(0, day=2), 4, 1, 2, 2),
        ("PZS", 2, dt.datetime(2009, 1, 1, 0, 59, 59), dt.datetime(2009, 1, 1, 0, 59, 59), 1, 1, 1, 1),
    ]


def test_value_anomalies_with_and_without_volume(raw):
    found = quality.value_anomalies({"pzs": raw, "aba": raw.drop("registration")})
    assert rows(found) == [
        ("ABA", 1, 5, 1, 1, 1, None, None),
        ("ABA", 2, 2, 0, 0, 0, None, None),
        ("PZS", 1, 5, 1, 1, 1, 1, 1),
        ("PZS", 2, 2, 0, 0, 0, 0, 0),
    ]


def test_late_readings_need_more_than_a_day(raw):
    # Message b came exactly 24 hours after its reading, c 36 hours.
    assert rows(quality.late_readings({"pzs": raw})) == [("PZS", 1, "c", at(0, day=2), at(12, day=3), 36.0)]


def test_hourly_network_volume_includes_codes(valid):
    assert rows(quality.hourly_network_volume(valid)) == [(at(0), 2, 4, 13), (at(0, day=2), 1, 1, -1)]


def test_bucket_bounds(valid):
    assert rows(quality.bucket_bounds(valid)) == sorted(
        [(1, at(0), at(0, 15), 2), (1, at(0, 15), at(0, 30), 1), (1, at(0, day=2), at(0, 15, day=2), 1), (2, at(0, 45), at(1), 1)],
        key=repr,
    )


def test_weather_hours_missing_need_one_instant_in_both_series(spark):
    def series(*times):
        return spark.createDataFrame([(t, None) for t in times], "obs_ts TIMESTAMP, wert DOUBLE")

    # Hour 1 has both series, but at different minutes; hour 2 only rain; hour 3 nothing.
    found = quality.weather_hours_missing(
        spark, series(at(0), at(0), at(1)), series(at(0), at(1, 30), at(2)), "2009-01-01 00:00:00", "2009-01-01 03:00:00"
    )
    assert rows(found) == [(at(1), True, True), (at(2), False, True), (at(3), False, False)]


def test_speed_by_rain_weights_positions_and_weather_rows(spark):
    readings = spark.createDataFrame(
        [(1, at(0), 50.0), (1, at(0, 15), 70.0), (1, at(0), 0.0), (1, at(1), 30.0), (1, at(2), 99.0), (2, at(0), 40.0)],
        "sensor_id INT, ts TIMESTAMP, velocity DOUBLE",
    )
    gps = spark.createDataFrame([(1,), (1,)], "sensor_id INT")
    weather = spark.createDataFrame(
        [(at(0), 5.0, 0.0), (at(1), 5.0, 1.5), (at(2), 5.0, None)], "weather_ts TIMESTAMP, temperature DOUBLE, rainfall DOUBLE"
    )
    assert rows(weather_effects.speed_by_rain(readings, gps, weather)) == [(1, 4, 60.0, 2, 30.0)]


def test_station_outages_between_occupied_buckets(spark):
    partials = spark.createDataFrame([(1, at(0)), (1, at(0)), (1, at(0, 15)), (1, at(1)), (2, at(5))], "sensor_id INT, ts TIMESTAMP")
    assert rows(profiles.station_outages(partials, 15)) == [(1, at(0, 30), at(1), 2)]


def test_hourly_profile_weights_speeds_by_reading(spark):
    partials = spark.createDataFrame(
        [(1, at(7), 10, 100.0, 2), (1, at(7, 15, day=2), None, 20.0, 1), (1, at(8), 4, None, 0)],
        "sensor_id INT, ts TIMESTAMP, volume_sum LONG, speed_sum DOUBLE, speed_n LONG",
    )
    assert rows(profiles.hourly_profile(partials)) == [(1, 7, 2, 10.0, 40.0), (1, 8, 1, 4.0, None)]


def test_lane_daily_volume(valid):
    assert rows(profiles.lane_daily_volume(valid)) == sorted(
        [
            (1, 1, DAY.date(), 2, 10, 80.0),
            (1, 2, DAY.date(), 1, None, None),
            (1, None, dt.date(2009, 1, 2), 1, -1, None),
            (2, 1, DAY.date(), 1, 3, 60.0),
        ],
        key=repr,
    )


def test_weather_gap_needs_both_values_missing(spark):
    features = spark.createDataFrame(
        [(1, None, None), (1, 3.0, None), (1, 3.0, 0.0), (1, None, None), (2, 1.0, 0.0)],
        "sensor_id INT, temperature DOUBLE, rainfall DOUBLE",
    )
    assert rows(profiles.weather_gap_share(features)) == [(1, 4, 2, 0.5), (2, 1, 0, 0.0)]
