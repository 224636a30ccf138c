"""Jams that late readings lengthen, join, split and remove, and the moment each could first be known."""

import datetime as dt

from pyspark.sql import functions as F

from loopline.sources.readings import PZS_SCHEMA
from loopline.streaming.jam_store import JamStore

MIDNIGHT = dt.datetime(2009, 1, 2)


def at(minutes: float) -> dt.datetime:
    return MIDNIGHT + dt.timedelta(minutes=minutes)


def bucket(number: int, speed: float, received: int, minutes: int = 8, sensor: int = 1):
    """Readings of one bucket, received together on a given day."""
    start = at(15 * number)
    return [(sensor, str(start + dt.timedelta(minutes=i)), 1, speed, at(1440 * received)) for i in range(minutes)]


def batch(spark, *buckets):
    rows = spark.createDataFrame([r for b in buckets for r in b], "sensor_id INT, reading_time STRING, registration INT, velocity DOUBLE, received_at TIMESTAMP")
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in PZS_SCHEMA])


def store(spark, root):
    gps = spark.createDataFrame([(1, 52.0, 13.0)], "sensor_id INT, latitude DOUBLE, longitude DOUBLE")
    weather = spark.createDataFrame([], "weather_ts TIMESTAMP, temperature DOUBLE, rainfall DOUBLE")
    return JamStore(spark, str(root), gps, weather)


def periods(jams):
    return [tuple(r)[1:] for r in jams.periods().orderBy("start_ts").collect()]


BATCHES = [
    # Two jams on both sides of midnight with a gap between them, and a bucket with too few readings.
    [bucket(-2, 30.0, 1), bucket(0, 20.0, 1), bucket(9, 10.0, 1, minutes=7)],
    # The gap is filled: the jams join. The other bucket becomes complete.
    [bucket(-1, 35.0, 2), bucket(9, 10.0, 2, minutes=1)],
    # Fast readings end the jam in the last bucket and remove the single one.
    [bucket(0, 90.0, 3), bucket(9, 150.0, 3)],
]
AFTER = [
    [(at(-30), at(-15), 1, 30.0, at(1440)), (at(0), at(15), 1, 20.0, at(1440))],
    [(at(-30), at(15), 3, 20.0, at(1440)), (at(135), at(150), 1, 10.0, at(2880))],
    [(at(-30), at(0), 2, 30.0, at(1440))],
]


def test_late_readings_correct_jams_and_a_stopped_store_resumes(spark, tmp_path):
    assert store(spark, tmp_path).periods().count() == 0
    for i, (buckets, expected) in enumerate(zip(BATCHES, AFTER, strict=True)):
        jams = store(spark, tmp_path)  # a new process knows only the folder
        assert jams.apply_batch(batch(spark, *buckets), i)
        assert not jams.apply_batch(batch(spark, *buckets), i)
        assert periods(jams) == expected


def test_the_moment_does_not_depend_on_how_deliveries_are_cut(spark, tmp_path):
    # The slow bucket is slow only until the second delivery and again after the third.
    buckets = [bucket(0, 30.0, 1), bucket(0, 90.0, 2), bucket(0, 1.0, 3, minutes=15), bucket(1, 30.0, 4)]
    one, many = store(spark, tmp_path / "one"), store(spark, tmp_path / "many")
    one.apply_batch(batch(spark, *buckets), 0)
    for i, b in enumerate(buckets):
        many.apply_batch(batch(spark, b), i)
    assert periods(one) == periods(many)
    assert [p[4] for p in periods(one)] == [at(1440)]
