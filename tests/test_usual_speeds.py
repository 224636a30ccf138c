"""Level shifts, gap filling and station groups against brute force, jam coincidences worked out by hand."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loopline.operators import speeds
from loopline.operators.jams import jam_spread, jams_in_rain

MIDNIGHT = dt.datetime(2009, 3, 1)


def at(minutes: float) -> dt.datetime:
    return MIDNIGHT + dt.timedelta(minutes=minutes)


def readings(spark, rows):
    """Readings with a valid time; the counter keeps rows apart unless a row gives its own."""
    full = [(s, t, v, *(m or [str(i)])) for i, (s, t, v, *m) in enumerate(rows)]
    return spark.createDataFrame(full, "sensor_id INT, ts TIMESTAMP, velocity DOUBLE, message_id STRING").withColumn("registration", F.lit(1))


def test_jams_meet_the_rain_periods_they_share_time_with(spark):
    jams = spark.createDataFrame(
        [(1, at(45), at(195)), (1, at(300), at(360)), (2, at(120), at(135))], "sensor_id INT, start_ts TIMESTAMP, end_ts TIMESTAMP"
    )
    # Wet from 0:00 to 2:00 and from 3:00 to 5:00; the second jam only touches the end of the rain.
    rain = [(at(0), 0.5), (at(90), 0.1), (at(150), 0.0), (at(180), 2.0), (at(180), 2.0), (at(240), 1.0), (at(300), None)]
    found = jams_in_rain(jams, spark.createDataFrame(rain, "ts TIMESTAMP, rainfall DOUBLE"))
    assert sorted(map(tuple, found.collect())) == [
        (1, at(45), at(195), at(0), at(120), 75, 45),
        (1, at(45), at(195), at(180), at(300), 15, -135),
    ]


def test_a_jam_reaches_a_neighbour_within_two_hours(spark):
    starts = [(1, 0), (1, 600), (1, 1200), (1, 1800), (2, 120), (2, 60), (2, 735), (2, 1200), (3, 0)]
    jams = spark.createDataFrame([(s, at(t)) for s, t in starts], "sensor_id INT, start_ts TIMESTAMP")
    # Station 2 has no reading when the last jam of station 1 starts.
    occupied = spark.createDataFrame([(2, at(t)) for t in (0, 600, 1200, 60)] + [(1, at(60))], "sensor_id INT, ts TIMESTAMP")
    links = spark.createDataFrame([(1, 2), (2, 1), (3, 1)], "sensor_id INT, neighbour_id INT")
    found = sorted(map(tuple, jam_spread(jams, occupied, links, 15).collect()))
    assert found == [(1, 2, 3, 2, 30.0), (2, 1, 1, 0, None)]


def cost(levels, cuts):
    parts = np.split(levels, cuts)
    price = 2 * math.log(len(levels)) * np.var(levels)
    return sum(((p - p.mean()) ** 2).sum() for p in parts) + price * len(cuts)


def test_cuts_are_the_best_of_all():
    draw = np.random.default_rng(2)
    for n in (1, 4, 9, 12, 13):
        for levels in (np.repeat([0.0, 9.0, -4.0], 5)[:n] + draw.normal(0, 1, n), np.zeros(n)):
            ways = [c for k in range(n // 3 + 1) for c in itertools.combinations(range(1, n), k) if min(np.diff([0, *c, n])) >= min(3, n)]
            best = min(ways, key=lambda c: (round(cost(levels, list(c)), 9), len(c)))
            found = speeds.stretches(levels, 3) if n >= 6 else []
            assert n < 6 or cost(levels, found) == pytest.approx(cost(levels, list(best)))
            assert n < 6 or len(found) == len(best)


def test_a_lasting_change_of_speed_is_one_shift(spark):
    draw = random.Random(1)
    rows = [(1, at(1440 * d + 60 * h), (80 if d < 12 else 60) + 5 * h + draw.random()) for d in range(30) for h in (0, 5)]
    # Repeats, codes and a station with too few days change nothing.
    rows += [(*rows[0], "same"), (*rows[0], "same"), (1, at(0), 255.0), (1, at(0), -1.0), (2, at(0), 50.0)]
    found = speeds.speed_level_shifts(readings(spark, rows)).collect()
    assert [(r.sensor_id, r.shift_day, r.days_before, r.days_after) for r in found] == [(1, at(1440 * 12).date(), 12, 18)]
    assert abs(found[0].change + 20) < 1


def test_every_bucket_of_an_active_day_gets_a_speed(spark):
    draw = random.Random(7)
    rows = []
    for station in range(12):
        for bucket in range(0, 3 * 96, 2):
            hour = bucket // 4 % 24
            rows.append((station, at(15 * bucket), 60 + 3 * station - 20 * (7 <= hour < 10) + draw.gauss(0, 2)))
    rows += [(20, at(0), None), (21, at(5 * 1440), 200.0), (21, at(6 * 1440), 255.0)]
    raw = readings(spark, rows)
    found = speeds.speed_gaps_filled(raw).collect()
    days = {(s, t.date()) for s, t, *_ in rows if s != 20}
    assert len(found) == len({(r.sensor_id, r.ts) for r in found}) == 96 * len(days)
    assert {(r.sensor_id, r.ts.date()) for r in found} == days
    known = {(s, t): v for s, t, v in rows if v not in (None, 255.0)}
    assert all(((r.sensor_id, r.ts) in known) != r.filled for r in found)
    assert all(r.filled or r.speed == pytest.approx(known[r.sensor_id, r.ts]) for r in found)
    assert all(min(known.values()) <= r.speed <= max(known.values()) for r in found)
    error = speeds.gap_error(raw).first()
    assert error.hidden > 100 and error.estimate_error < 0.6 * error.mean_error
    assert speeds.speed_gaps_filled(raw.limit(0)).count() == 0


def test_no_other_group_is_nearer(spark):
    draw = random.Random(3)
    rows = [(s, at(60 * h), 80 + 10 * math.sin(h / 4 + s % 5) + draw.random()) for s in range(40) for h in range(24)]
    rows += [(90, at(60 * h), 50.0) for h in range(23)]
    found = {r.sensor_id: r for r in speeds.station_groups(readings(spark, rows)).collect()}
    assert tuple(found.pop(90)) == (90, 23, None, None)
    curves = {s: np.array([v for t, _, v in rows if t == s]) for s in found}
    curves = {s: c / c.mean() for s, c in curves.items()}
    groups = {g: [s for s in found if found[s].group_id == g] for g in range(1, 9)}
    assert sorted(map(len, groups.values()), reverse=True) == [len(g) for g in groups.values()] and all(groups.values())
    centres = {g: np.mean([curves[s] for s in members], axis=0) for g, members in groups.items()}
    for s, r in found.items():
        away = {g: np.linalg.norm(curves[s] - c) for g, c in centres.items()}
        assert r.distance == pytest.approx(away[r.group_id]) and away[r.group_id] <= min(away.values()) + 1e-6


def test_few_different_curves_give_as_many_groups(spark):
    rows = [(s, at(60 * h), 50.0 + (s % 2) * h) for s in range(5) for h in range(24)]
    found = speeds.station_groups(readings(spark, rows)).collect()
    assert {r.sensor_id: r.group_id for r in found} == {0: 1, 1: 2, 2: 1, 3: 2, 4: 1}
    assert speeds.station_groups(readings(spark, rows).limit(0)).count() == 0
