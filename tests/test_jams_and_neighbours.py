"""Jam periods and neighbour speeds against cases worked out by hand, and nearest stations by brute force."""

import datetime as dt
import math
import random

from loopline.operators.jams import jam_periods
from loopline.operators.neighbours import nearest_stations, neighbour_speeds

MIDNIGHT = dt.datetime(2009, 1, 2)


def at(bucket: int) -> dt.datetime:
    return MIDNIGHT + dt.timedelta(minutes=15 * bucket)


def test_a_jam_runs_over_midnight_and_ends_at_a_gap_or_a_free_bucket(spark):
    rows = [
        (1, at(-1), 30.0, 60), (1, at(0), 20.0, 60), (1, at(0), 20.0, 30),  # two position rows of one bucket
        (1, at(1), 40.0, 60),  # not below the limit
        (1, at(2), 39.9, 50), (1, at(4), 10.0, 100),  # one bucket is missing between them
        (1, at(5), 0.0, 100), (1, at(6), 10.0, 49), (2, at(0), 5.0, 90),
    ]
    features = spark.createDataFrame(rows, "sensor_id INT, ts TIMESTAMP, velocity DOUBLE, completeness INT")
    found = jam_periods(features, 15, 40.0, 50).orderBy("sensor_id", "start_ts").collect()
    assert [tuple(r) for r in found] == [
        (1, at(-1), at(1), 2, 20.0), (1, at(2), at(3), 1, 39.9), (1, at(4), at(5), 1, 10.0), (2, at(0), at(1), 1, 5.0)
    ]


def chord(a, b):
    def point(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)

    return math.dist(point(*a), point(*b))


def test_nearest_stations_equal_a_search_over_all_pairs(spark):
    # Made-up stations: a dense town, others all over the earth and on both sides of the date line, some with two places.
    draw = random.Random(3)
    places = [(i, 52.5 + draw.gauss(0, 0.05), 13.4 + draw.gauss(0, 0.05)) for i in range(60)]
    places += [(i, draw.uniform(-90, 90), draw.uniform(-180, 180)) for i in range(50, 100)]
    places += [(200, 0.0, 179.9), (201, 0.0, -179.9), (202, 0.1, 180.0)]
    found = nearest_stations(spark.createDataFrame(places, "sensor_id INT, latitude DOUBLE, longitude DOUBLE"), 5).collect()
    best: dict = {}
    for a, *one in places:
        for b, *two in places:
            if a != b:
                best[a, b] = min(best.get((a, b), 9.0), chord(one, two))
    for station in {p[0] for p in places}:
        expected = sorted((d, b) for (a, b), d in best.items() if a == station)[:5]
        assert {r.neighbour_id for r in found if r.sensor_id == station} == {b for _, b in expected}


def test_neighbours_need_a_place_and_a_speed(spark):
    partials = spark.createDataFrame(
        [(1, at(0), 60.0, 2), (2, at(0), 50.0, 1), (3, at(0), None, 0), (4, at(0), 90.0, 1), (2, at(1), None, 0), (1, at(2), 10.0, 1)],
        "sensor_id INT, ts TIMESTAMP, speed_sum DOUBLE, speed_n BIGINT",
    )
    gps = spark.createDataFrame(
        [(1, 52.0, 13.0), (1, 52.0, 13.0), (2, 52.1, 13.0), (3, 52.2, 13.0), (4, None, 13.0), (9, 52.0, 13.0)],
        "sensor_id INT, latitude DOUBLE, longitude DOUBLE",
    )
    found = neighbour_speeds(partials, gps, 5).orderBy("ts", "sensor_id").collect()
    assert [tuple(r) for r in found] == [
        (1, at(0), 30.0, 1, 50.0), (2, at(0), 50.0, 1, 30.0), (3, at(0), None, 2, 40.0), (4, at(0), 90.0, 0, None),
        (2, at(1), None, 0, None), (1, at(2), 10.0, 0, None),
    ]
