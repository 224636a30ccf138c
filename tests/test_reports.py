"""Data-quality reports on small built rows, and the approximate reports against brute force."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from loopline.operators import quality
from loopline.plans import input_reports as ir
from loopline.sources.readings import scan_readings
from loopline.sources.tables import Tables


def test_gps_conflicts_count_null_positions_as_values(spark):
    # Made-up position rows with repeats and null coordinates.
    gps = spark.createDataFrame(
        [(1, 52.5, 13.4), (1, 52.5, 13.4), (2, None, None), (2, None, None), (2, 52.1, None), (3, 52.0, 13.0)],
        "sensor_id INT, latitude DOUBLE, longitude DOUBLE",
    )
    got = sorted(tuple(r) for r in quality.gps_conflicts(gps).collect())
    assert got == [(1, 2, 1), (2, 3, 2)]


def test_weather_conflicts_treat_text_forms_of_one_instant_alike(spark):
    from loopline.functions.time import parse_observation_time

    obs = spark.createDataFrame(
        [("2010-03-01 05:00", 1.0), ("2010-03-01 05:00:00", 1.0), ("2010-03-01 06:00", 2.0), ("2010-03-01 06:00", None)],
        "datum STRING, wert DOUBLE",
    ).select(parse_observation_time("datum").alias("obs_ts"), "wert")
    got = sorted(tuple(r) for r in quality.weather_conflicts({"temperature": obs}).collect())
    assert got == [
        ("temperature", dt.datetime(2010, 3, 1, 5, 0), 2, 1),
        ("temperature", dt.datetime(2010, 3, 1, 6, 0), 2, 1),
    ]


def test_repeated_readings_need_every_column_equal(spark):
    # Made-up deliveries: an exact repeat, a copy differing only in receive
    # time, and a repeat with null time and source.
    rows = [
        (1, "2009-01-01 00:00:00", "m1", "2009-01-01 01:00:00", "f"),
        (1, "2009-01-01 00:00:00", "m1", "2009-01-01 01:00:00", "f"),
        (1, "2009-01-01 00:00:00", "m1", "2009-01-01 02:00:00", "f"),
        (1, None, "m2", "2009-01-01 01:00:00", None),
        (1, None, "m2", "2009-01-01 01:00:00", None),
    ]
    raw = spark.createDataFrame(rows, "sensor_id INT, reading_time STRING, message_id STRING, r STRING, source_file STRING")
    raw = raw.withColumn("received_at", F.to_timestamp("r")).drop("r")
    got = sorted((tuple(r) for r in quality.repeated_readings({"PZS": raw}).collect()), key=str)
    assert got == sorted([("PZS", 1, "2009-01-01 00:00:00", "m1", "f", 2), ("PZS", 1, None, "m2", None, 2)], key=str)


def test_repeated_readings_group_whole_rows_only_where_hashes_repeat(spark):
    # Made-up rows; hashing skips nulls, so the last two share a hash and still differ.
    rows = spark.createDataFrame(
        [(1, "t", "m", "f"), (1, "t", "m", "f"), (2, None, "x", "f"), (2, "x", None, "f")],
        "sensor_id INT, reading_time STRING, message_id STRING, source_file STRING",
    )
    found = quality.repeated_readings({"PZS": rows})
    assert [tuple(r) for r in found.collect()] == [("PZS", 1, "t", "m", "f", 2)]
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()


def test_daily_coverage_counts_distinct_buckets(spark):
    from loopline.functions.time import parse_reading_time

    readings = spark.createDataFrame(
        [(5, "2009-01-01 00:00:00"), (5, "2009-01-01 00:14:59"), (5, "2009-01-01 23:59:00"), (5, "2009-01-02 00:00:00")],
        "sensor_id INT, t STRING",
    ).select("sensor_id", parse_reading_time("t").alias("ts"))
    got = sorted(tuple(r) for r in quality.daily_bucket_coverage(readings).collect())
    assert got == [(5, dt.date(2009, 1, 1), 3, 2, 94), (5, dt.date(2009, 1, 2), 1, 1, 95)]


@pytest.mark.slow
def test_speed_quantiles_within_one_percent_of_rank(spark, test_data_dir):
    data_dir = f"{test_data_dir}/sf0.01"
    result = {r.sensor_id: r for r in ir.approx_speed_quantiles(spark, data_dir).collect()}
    values = {}
    for r in scan_readings(Tables(spark, data_dir).raw_readings("PZS"), "PZS").where("velocity > 0").collect():
        values.setdefault(r.sensor_id, []).append(r.velocity)
    assert set(result) == set(values)
    for sensor, vs in values.items():
        n = len(vs)
        row = result[sensor]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.95, row.p95)):
            below = sum(1 for x in vs if x < v)
            at_most = sum(1 for x in vs if x <= v)
            assert v in vs
            assert below <= (q + 0.01) * n
            assert at_most >= (q - 0.01) * n


@pytest.mark.slow
def test_sensors_per_day_are_exact(spark, test_data_dir):
    data_dir = f"{test_data_dir}/odd"
    if not os.path.isdir(data_dir):
        pytest.skip("no odd tables next to the scale folders")
    got = {r.day: (r.readings, r.sensors) for r in ir.approx_distinct_sensors_per_day(spark, data_dir).collect()}
    want = {}
    for r in scan_readings(Tables(spark, data_dir).raw_readings("PZS"), "PZS").collect():
        day = r.ts.date()
        n, sensors = want.get(day, (0, set()))
        sensors.add(r.sensor_id)
        want[day] = (n + 1, sensors)
    assert got == {d: (n, len(s)) for d, (n, s) in want.items()}
