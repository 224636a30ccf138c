"""Forecast rows match SQL and never hold a later value than their own bucket's."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loopline.operators.forecasting import forecast_features, forecast_speed, latest_before
from loopline.plans.forecast_reports import TRAINING_SET_SQL, forecast_training_set
from tests.compare import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_training_rows_match_sql(spark, test_data_dir, scale):
    folder = f"{test_data_dir}/{scale}"
    assert_same_rows(forecast_training_set(spark, folder), folder, TRAINING_SET_SQL)


def test_latest_value_carries_over_days_and_averages_one_instant(spark):
    series = spark.createDataFrame(
        [("2009-01-01 10:00", 4.0), ("2009-01-01 10:00", 4.0), ("2009-01-01 10:00", 6.0), ("2009-01-04 12:00", 1.0), ("2009-01-04 13:00", None)],
        "t STRING, heat DOUBLE",
    ).select(F.to_timestamp("t").alias("ts"), "heat")
    times = spark.createDataFrame(
        [("2009-01-01 09:45",), ("2009-01-01 10:00",), ("2009-01-03 08:00",), ("2009-01-04 12:15",), ("2009-01-04 13:00",)], "t STRING"
    ).select(F.to_timestamp("t").alias("ts"))
    found = {r.ts: r.heat for r in latest_before(times, series, "heat").collect()}
    assert [found[k] for k in sorted(found)] == [None, 5.0, 5.0, 1.0, 1.0]


def test_forecast_computes_its_rows_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def volume(number):
        computed.add(1)
        return number % 9

    # Made-up speeds of one station.
    table = spark.range(400).select(
        F.lit(1).alias("sensor_id"),
        F.timestamp_seconds(F.col("id") * 900).alias("ts"),
        volume.asNondeterministic()("id").alias("volume"),
        (50.0 + F.col("id") % 7).alias("speed"),
        *[F.lit(None).cast("double").alias(c) for c in ("speed_lag1", "speed_lag2", "speed_lag3", "speed_week")],
        *[F.lit(1.0).alias(c) for c in ("temperature", "rainfall", "latitude", "longitude")],
        (50.0 + (F.col("id") + 1) % 7).alias("target_speed"),
    )
    assert forecast_speed(table).count() > 0
    assert computed.value == 400


def test_features_ignore_the_target_and_the_model_beats_no_change(spark):
    # Made-up speeds that swing back towards 50 in each next bucket.
    start = dt.datetime(2009, 1, 1)
    rows, speed = [], 80.0
    for i in range(400):
        after = 50 - 0.5 * (speed - 50) + i % 7
        rows.append((1, start + dt.timedelta(minutes=15 * i), 5, speed, None, None, None, None, 1.0, 0.0, 52.0, 13.0, after))
        speed = after
    table = spark.createDataFrame(
        rows,
        "sensor_id INT, ts TIMESTAMP, volume BIGINT, speed DOUBLE, speed_lag1 DOUBLE, speed_lag2 DOUBLE, speed_lag3 DOUBLE, "
        "speed_week DOUBLE, temperature DOUBLE, rainfall DOUBLE, latitude DOUBLE, longitude DOUBLE, target_speed DOUBLE",
    )
    changed = forecast_features(table.withColumn("target_speed", F.lit(-1.0))).select("features").collect()
    assert forecast_features(table).select("features").collect() == changed
    first = forecast_speed(table).first()
    assert first.mean_error < first.unchanged_error
    # Nothing to learn from: no rows, or none before the first.
    for few in (table.limit(0), table.limit(1)):
        none = forecast_speed(few)
        assert none.columns == forecast_speed(table).columns and none.count() == 0
