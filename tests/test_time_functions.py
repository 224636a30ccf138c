"""Time parsing, bucketing and the per-bucket measures as column expressions."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loopline.functions import (
    completeness_pct,
    epoch_millis,
    hour_start,
    next_bucket,
    parse_observation_time,
    parse_reading_time,
    speed_fallback,
    time_bucket,
    utc_date,
)
from loopline.operators.calendar import bucket_calendar


def ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def bucket_of(spark, values, minutes):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select(time_bucket(parse_reading_time("t"), minutes).alias("b")).collect()
    return [r.b for r in rows]


def test_fifteen_minute_vectors(spark):
    cases = {
        "2009-01-01 00:00:00": "2009-01-01 00:00:00",
        "2009-01-01 00:00:01": "2009-01-01 00:00:00",
        "2009-01-01 00:14:59": "2009-01-01 00:00:00",
        "2009-01-01 00:15:00": "2009-01-01 00:15:00",
        "2014-12-31 23:59:59": "2014-12-31 23:45:00",
        "2015-01-01 00:00:01": "2015-01-01 00:00:00",
    }
    got = bucket_of(spark, list(cases), 15)
    assert got == [ts(v) for v in cases.values()]


def test_next_step_after_midnight(spark):
    df = spark.createDataFrame([("2009-01-01 00:00:00",)], "t string")
    (row,) = df.select(next_bucket(parse_reading_time("t"), 15).alias("n")).collect()
    assert row.n == ts("2009-01-01 00:15:00")


def test_seven_minute_buckets_follow_the_epoch(spark):
    got = bucket_of(spark, ["2009-01-01 00:15:00", "2014-12-31 23:59:59"], 7)
    assert got == [ts("2009-01-01 00:14:00"), ts("2014-12-31 23:53:00")]


def test_times_before_1970_floor_downwards(spark):
    assert bucket_of(spark, ["1969-12-31 23:50:00"], 15) == [ts("1969-12-31 23:45:00")]


def test_reading_time_validity(spark):
    # Made-up reading times, including deliberately corrupted ones.
    texts = [
        "2009-01-01 00:00:00",
        "2009-01-01T00:15:00.5",
        "2011-03-12 04:47:00.015",
        "2012-02-29 10:00:00",
        "2009-02-30 00:00:00",
        "2009-01-01 24:00:00",
        "2009-13-01 00:00:00",
        "31.12.2012 23:59",
        "2010-06-01 12:00:00 garbage",
        "1970-01-01T00:00:00Z?",
        "2009-01-01",
        "n/a",
        "",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_reading_time("t").alias("v")).collect()]
    assert got[:4] == [
        ts("2009-01-01 00:00:00"),
        dt.datetime(2009, 1, 1, 0, 15, 0, 500000),
        dt.datetime(2011, 3, 12, 4, 47, 0, 15000),
        ts("2012-02-29 10:00:00"),
    ]
    assert got[4:] == [None] * (len(texts) - 4)


def test_observation_time_validity(spark):
    # Made-up observation times, including deliberately corrupted ones.
    texts = ["2010-03-01 05:00", "2010-03-01 05:00:00", "2010-03-01 05:30:00.0", "--", "n/a", "", None, "2010-03-01T05:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_observation_time("t").alias("v")).collect()]
    assert got[0] == got[1] == ts("2010-03-01 05:00:00")
    assert got[2] == ts("2010-03-01 05:30:00")
    assert got[3:] == [None] * 5


def test_parsing_ignores_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([("2009-01-01 00:20:00",)], "t string")
        (row,) = df.select(
            epoch_millis(parse_reading_time("t")).alias("ms"),
            epoch_millis(hour_start(parse_reading_time("t"))).alias("h"),
            utc_date(parse_reading_time("t")).alias("d"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.ms == 1230769200000
    assert row.h == 1230768000000
    assert row.d == dt.date(2009, 1, 1)


def test_epoch_millis_of_a_bucket(spark):
    df = spark.createDataFrame([("2009-01-01 00:15:00",)], "t string")
    (row,) = df.select(epoch_millis(parse_reading_time("t")).alias("ms")).collect()
    assert row.ms == 1230768900000


def test_completeness_divides_first_and_rounds_half_up(spark):
    df = spark.createDataFrame([(23, 40), (1, 8), (30, 15), (0, 15)], "n long, m int")
    got = [
        r.c
        for r in df.select(
            F.when(F.col("m") == 40, completeness_pct(F.col("n"), 40))
            .when(F.col("m") == 8, completeness_pct(F.col("n"), 8))
            .otherwise(completeness_pct(F.col("n"), 15))
            .alias("c")
        ).collect()
    ]
    assert got == [57, 13, 200, 0]


def test_speed_fallback(spark):
    df = spark.createDataFrame([(55.5,), (None,)], "v double")
    assert [r.s for r in df.select(speed_fallback(F.col("v")).alias("s")).collect()] == [55.5, 0.0]


def test_bucket_calendar_of_the_period(spark):
    cal = bucket_calendar(spark, "2009-01-01 00:00:00", "2014-12-31 23:59:00", 15)
    assert cal.count() == 210_336
    first, last = cal.agg(F.min("ts"), F.max("ts")).first()
    assert first == ts("2009-01-01 00:00:00") and last == ts("2014-12-31 23:45:00")


instants = st.datetimes(min_value=dt.datetime(1960, 1, 1), max_value=dt.datetime(2030, 12, 31))


@settings(max_examples=5, deadline=None)
@given(values=st.lists(instants, min_size=1, max_size=60), minutes=st.integers(min_value=1, max_value=59))
def test_bucketing_laws(spark, values, minutes):
    texts = [v.strftime("%Y-%m-%d %H:%M:%S.%f") for v in values]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_reading_time("t").alias("t"))
    out = df.select(
        "t",
        time_bucket("t", minutes).alias("b"),
        time_bucket(time_bucket("t", minutes), minutes).alias("bb"),
        next_bucket(time_bucket("t", minutes), minutes).alias("e"),
        epoch_millis(time_bucket("t", minutes)).alias("ms"),
    ).collect()
    for r in out:
        assert r.b <= r.t < r.e
        assert r.bb == r.b
        assert r.ms % (minutes * 60_000) == 0


def test_day_hours_and_delays(spark):
    from loopline.functions import day_start, hours_between

    df = spark.createDataFrame([("1969-12-31 23:30:00", "1970-01-02 01:30:00")], "a string, b string").select(
        parse_reading_time("a").alias("a"), parse_reading_time("b").alias("b")
    )
    (row,) = df.select(
        utc_date("a").alias("day"),
        day_start(utc_date("a")).alias("midnight"),
        hour_start("a").alias("hour"),
        hours_between("b", "a").alias("delay"),
    ).collect()
    assert row.day == dt.date(1969, 12, 31)
    assert row.midnight == ts("1969-12-31 00:00:00")
    assert row.hour == ts("1969-12-31 23:00:00")
    assert row.delay == 26.0


def test_hour_text_is_utc_in_any_session_zone(spark):
    from loopline.functions import hour_text

    df = spark.createDataFrame([("2009-03-29 01:59:00",), ("2009-10-25 00:30:00",)], "t string")
    for zone in ("UTC", "Europe/Berlin", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = [r.h for r in df.select(hour_text(parse_reading_time("t")).alias("h")).collect()]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got == ["2009-03-29 01", "2009-10-25 00"], zone
