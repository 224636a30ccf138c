"""Readers bind columns by position (device CSV) or by name (weather), with declared types."""

import datetime as dt

from loopline.sources.lookups import read_gps, read_weather_series
from loopline.sources.readings import read_raw_readings, scan_readings


def write(path, text):
    path.write_text(text)
    return str(path)


def test_device_csv_with_extra_columns_binds_by_position(spark, tmp_path):
    # Made-up device rows: more columns than the layout uses, one malformed speed.
    path = write(
        tmp_path / "pzs.csv",
        "182,2009-01-01 00:00:00,3,1,0,0,50.5,9.9,m1,2009-01-01 00:05:00,f,extra\n"
        "182,2009-01-01 00:01:00,2,1,0,0,fast,9.9,m2,2009-01-01 00:05:00,f\n",
    )
    rows = scan_readings(read_raw_readings(spark, path, "PZS", "csv"), "PZS").collect()
    assert [tuple(r) for r in rows] == [
        (182, dt.datetime(2009, 1, 1, 0, 0), 3, 50.5),
        (182, dt.datetime(2009, 1, 1, 0, 1), 2, None),
    ]


def test_aba_csv_takes_speed_from_column_six(spark, tmp_path):
    path = write(tmp_path / "aba.csv", "1001,2009-01-01T00:00:00.5,2,80,3.5,0,77.0\n")
    (row,) = scan_readings(read_raw_readings(spark, path, "aba", "csv"), "ABA").collect()
    assert tuple(row) == (1001, dt.datetime(2009, 1, 1, 0, 0, 0, 500000), 0.0, 77.0)


def test_gps_csv_keeps_every_row(spark, tmp_path):
    path = write(tmp_path / "gps.csv", "182,52.5,13.375,A 10,km 1\n182,52.5,13.375\n183,,13.5\n")
    rows = sorted(tuple(r) for r in read_gps(spark, path, "csv").collect())
    assert rows == [(182, 52.5, 13.375), (182, 52.5, 13.375), (183, None, 13.5)]


def test_weather_csv_binds_by_header_and_reads_minute_times(spark, tmp_path):
    path = write(tmp_path / "rain.csv", "Station,Wert,Datum\n1,0.3,2009-01-01 02:00\n1,,2009-01-01 03:00:00\n1,0.1,n/a\n")
    rows = sorted(tuple(r) for r in read_weather_series(spark, path, "rainfall", "csv").collect())
    assert rows == [(dt.datetime(2009, 1, 1, 2, 0), 0.3), (dt.datetime(2009, 1, 1, 3, 0), None)]


def test_parquet_readings_bind_by_name(spark, tmp_path):
    df = spark.createDataFrame(
        [("2009-01-01 00:00:00", 5, 7, 60.0)], "reading_time STRING, sensor_id INT, registration INT, velocity DOUBLE"
    )
    df.write.parquet(str(tmp_path / "p"))
    (row,) = scan_readings(read_raw_readings(spark, str(tmp_path / "p"), "PZS"), "PZS").collect()
    assert tuple(row) == (5, dt.datetime(2009, 1, 1, 0, 0), 7, 60.0)
