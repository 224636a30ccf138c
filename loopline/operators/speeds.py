"""Usual speeds of stations: outliers, level shifts, gap filling and groups of similar stations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loopline.functions.time import MILLIS_PER_HOUR, MILLIS_PER_MINUTE, utc_date
from loopline.operators.forecasting import clean_buckets, distinct_readings

HOURS = 24


def hour_of_day(ts: str = "ts") -> Column:
    """UTC hour of day from 0 to 23."""
    return F.pmod(F.floor(F.unix_millis(ts) / F.lit(MILLIS_PER_HOUR)), F.lit(HOURS)).cast("int")


def known_speeds(raw: DataFrame) -> DataFrame:
    """Measured speeds of readings with a valid time in ``ts``; readings equal in every column count once."""
    return distinct_readings(raw).where("velocity > 0 AND velocity != 255").select("sensor_id", "ts", "velocity")


def speed_outliers(readings: DataFrame, times: float = 6.0, margin: float = 1e-6) -> DataFrame:
    """Readings farther from their station's usual speed at that hour than ``times`` the usual distance.

    The usual speed is the exact median of the station's speeds in that UTC hour
    of day, ``spread`` the median distance from it. Equal speeds are counted
    before medians are taken, so a busy station's hour is as small as its number
    of different speeds.
    """
    speeds = readings.where("velocity > 0").withColumn("hour", hour_of_day())
    counts = speeds.groupBy("sensor_id", "hour", "velocity").agg(F.count(F.lit(1)).alias("n"))
    usual = counts.groupBy("sensor_id", "hour").agg(F.expr("percentile(velocity, 0.5, n)").alias("usual_speed"))
    away = F.abs(F.col("velocity") - F.col("usual_speed"))
    spread = counts.join(usual, ["sensor_id", "hour"]).withColumn("away", away).groupBy("sensor_id", "hour", "usual_speed")
    limits = spread.agg(F.expr("percentile(away, 0.5, n)").alias("spread"))
    found = speeds.join(limits, ["sensor_id", "hour"]).where(away > times * F.col("spread") + margin)
    return found.select("sensor_id", "message_id", "ts", "velocity", "usual_speed", "spread")


def daily_levels(speeds: DataFrame) -> DataFrame:
    """Per station and UTC date: the mean of its speeds less the station's mean at their hour of day."""
    hourly = speeds.groupBy("sensor_id", hour_of_day().alias("hour"), utc_date(F.col("ts")).alias("day")).agg(
        F.sum("velocity").alias("total"), F.count(F.lit(1)).alias("n")
    )
    usual = hourly.groupBy("sensor_id", "hour").agg((F.sum("total") / F.sum("n")).alias("usual"))
    off = F.sum(F.col("total") - F.col("n") * F.col("usual")) / F.sum("n")
    return hourly.join(usual, ["sensor_id", "hour"]).groupBy("sensor_id", "day").agg(off.alias("level"))


def stretches(levels: np.ndarray, shortest: int) -> list[int]:
    """Where to cut a series of levels into stretches that each stay near their mean.

    Minimises the squared distances from the stretches' means plus a cost for
    each cut of 2 ln(n) times the variance of the whole series, exactly; of
    equally good ones the fewest cuts.
    """
    n = len(levels)
    sums = np.concatenate([[0], np.cumsum(levels)])
    squares = np.concatenate([[0], np.cumsum(levels**2)])
    price = 2 * np.log(n) * np.mean((levels - levels.mean()) ** 2)
    best, cuts, previous = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    best[0], cuts[0] = -price, -1
    for end in range(shortest, n + 1):
        start = np.arange(end - shortest + 1)
        inside = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        total = best[start] + price + np.maximum(inside, 0)
        # Rounding must not make a cut look better than none.
        least = np.flatnonzero(total <= total.min() + 1e-9 * (1 + squares[-1]))
        at = least[np.argmin(cuts[least])]
        best[end], cuts[end], previous[end] = total[at], cuts[at] + 1, at
    found, at = [], previous[n]
    while at:
        found.append(int(at))
        at = previous[at]
    return found[::-1]


def speed_level_shifts(raw: DataFrame, shortest: int = 7) -> DataFrame:
    """Dates from which a station's daily speed level stays changed.

    The work on one station covers one row for each of its days, however many
    readings they had. A station with fewer days than two stretches has no shift.
    """

    def shifts(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        levels = days["level"].to_numpy()
        cuts = stretches(levels, shortest) if len(levels) >= 2 * shortest else []
        edges = [0, *cuts, len(levels)]
        parts = [levels[a:b] for a, b in zip(edges, edges[1:], strict=False)]
        return pd.DataFrame(
            {
                "sensor_id": days["sensor_id"].iloc[: len(cuts)].array,
                "shift_day": days["day"].iloc[cuts].array,
                "days_before": [len(p) for p in parts[:-1]],
                "days_after": [len(p) for p in parts[1:]],
                "change": [b.mean() - a.mean() for a, b in zip(parts, parts[1:], strict=False)],
            }
        )

    schema = "sensor_id int, shift_day date, days_before long, days_after long, change double"
    return daily_levels(known_speeds(raw)).groupBy("sensor_id").applyInPandas(shifts, schema)


def estimate_gaps(series: DataFrame, trust: float = 3.0) -> DataFrame:
    """``series`` (``sensor_id``, ``ts``, ``speed``) with ``estimate``, a speed for every row.

    An estimate is the station's mean speed, plus what that hour of day adds: on
    average over all stations, corrected by the station's own difference as far
    as it has more than ``trust`` speeds in that hour. The last and the next known
    speed of the same day then move it by their own difference from such a value,
    the less the farther they are. It stays within the known speeds of the table.
    """
    rows = series.withColumn("hour", hour_of_day())
    known = rows.where("speed IS NOT NULL")
    hourly = known.groupBy("sensor_id", "hour").agg(F.sum("speed").alias("total"), F.count(F.lit(1)).alias("n"))
    station = hourly.groupBy("sensor_id").agg((F.sum("total") / F.sum("n")).alias("mean"))
    hourly = hourly.join(station, "sensor_id").withColumn("more", F.col("total") - F.col("n") * F.col("mean"))
    network = hourly.groupBy("hour").agg((F.sum("more") / F.sum("n")).alias("usually"))
    own = hourly.select("sensor_id", "hour", "n", (F.col("more") / F.col("n")).alias("here"))
    usually = F.coalesce("usually", F.lit(0.0))
    share = F.coalesce(F.col("n") / (F.col("n") + trust), F.lit(0.0))
    usual = F.col("mean") + usually + share * (F.coalesce("here", F.lit(0.0)) - usually)
    rows = rows.join(station, "sensor_id").join(network, "hour", "left").join(own, ["sensor_id", "hour"], "left")
    rows = rows.select("sensor_id", "ts", "speed", usual.alias("usual"))

    day = Window.partitionBy("sensor_id", utc_date(F.col("ts"))).orderBy("ts")
    seen = F.when(F.col("speed").isNotNull(), F.struct((F.col("speed") - F.col("usual")).alias("off"), "ts"))
    last = F.last(seen, ignorenulls=True).over(day.rowsBetween(Window.unboundedPreceding, -1))
    following = F.first(seen, ignorenulls=True).over(day.rowsBetween(1, Window.unboundedFollowing))
    rows = rows.select("*", last.alias("last"), following.alias("following"))

    def weight(side: str) -> Column:
        hours = F.abs(F.unix_millis("ts") - F.unix_millis(f"{side}.ts")) / F.lit(60 * MILLIS_PER_MINUTE)
        return F.coalesce(1 / (0.25 + hours), F.lit(0.0))

    moved = sum(weight(s) * F.coalesce(f"{s}.off", F.lit(0.0)) for s in ("last", "following"))
    nearby = moved / (weight("last") + weight("following") + 1)
    # One row with the table's lowest and highest speed.
    bounds = known.agg(F.min("speed").alias("lowest"), F.max("speed").alias("highest"))
    within = F.greatest("lowest", F.least(F.col("highest"), F.col("usual") + nearby))
    return rows.join(F.broadcast(bounds)).select("sensor_id", "ts", "speed", within.alias("estimate"))


def speed_series(raw: DataFrame, minutes: int = 15) -> DataFrame:
    """Every bucket of every UTC date on which a station with a known speed has a reading; ``speed`` may be null."""
    buckets = clean_buckets(distinct_readings(raw), minutes).select("sensor_id", "ts", "speed")
    per_day = 24 * 60 // minutes
    measured = buckets.where("speed IS NOT NULL").select("sensor_id").distinct()
    days = buckets.join(measured, "sensor_id", "left_semi").select("sensor_id", utc_date(F.col("ts")).alias("day")).distinct()
    place = F.explode(F.sequence(F.lit(0), F.lit(per_day - 1)))
    regular = days.select("sensor_id", "day", place.alias("place"))
    start = F.unix_date("day").cast("long") * per_day + F.col("place")
    regular = regular.select("sensor_id", F.timestamp_millis(start * (minutes * MILLIS_PER_MINUTE)).alias("ts"))
    return regular.join(buckets, ["sensor_id", "ts"], "left")


def speed_gaps_filled(raw: DataFrame, minutes: int = 15) -> DataFrame:
    """Gap-free speed series per station and active day; ``filled`` marks estimates. ``minutes`` divides a day."""
    rows = estimate_gaps(speed_series(raw, minutes))
    return rows.select("sensor_id", "ts", F.coalesce("speed", "estimate").alias("speed"), F.col("speed").isNull().alias("filled"))


def gap_error(raw: DataFrame, minutes: int = 15, one_in: int = 10) -> DataFrame:
    """Errors on known speeds that are hidden first: how many, and the mean absolute error of the
    estimates and of each station's mean. One speed in ``one_in`` is hidden, by a hash of its key."""
    series = speed_series(raw, minutes)
    hidden = F.pmod(F.xxhash64("sensor_id", "ts"), F.lit(one_in)) == 0
    left = series.withColumn("speed", F.when(~hidden, F.col("speed")))
    station = left.groupBy("sensor_id").agg(F.avg("speed").alias("mean"))
    tested = series.where(hidden & F.col("speed").isNotNull()).join(estimate_gaps(left).drop("speed"), ["sensor_id", "ts"])
    return tested.join(station, "sensor_id").agg(
        F.count("mean").alias("hidden"),
        F.avg(F.abs(F.col("estimate") - F.col("speed"))).alias("estimate_error"),
        F.avg(F.abs(F.col("mean") - F.col("speed"))).alias("mean_error"),
    )


def daily_curves(raw: DataFrame) -> DataFrame:
    """Per station: the UTC hours of day with a speed, and its 24 hourly means over their mean (null if any is missing)."""
    hourly = known_speeds(raw).groupBy("sensor_id", hour_of_day().alias("hour")).agg(F.avg("velocity").alias("speed"))
    curves = hourly.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("hours"), F.avg("speed").alias("mean"), F.array_sort(F.collect_list(F.struct("hour", "speed"))).alias("parts")
    )
    curve = F.transform("parts", lambda p: p["speed"] / F.col("mean"))
    return curves.select("sensor_id", "hours", F.when(F.col("hours") == HOURS, curve).alias("curve"))


def settle(curves: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Group of each curve and its distance from the group's mean, so that no other mean is nearer.

    Starts from curves far apart and moves one round of curves at a time to
    their nearest mean. A group that loses all its curves takes the one farthest
    from its mean.
    """
    different = np.unique(curves, axis=0)
    groups = min(groups, len(different))
    centres = different[:1]
    while len(centres) < groups:
        away = ((different[:, None] - centres) ** 2).sum(2).min(1)
        centres = np.vstack([centres, different[away.argmax()]])
    group = None
    while True:
        squares = ((curves[:, None] - centres) ** 2).sum(2)
        nearest = squares.argmin(1)
        # Curves move only to a mean that is truly nearer, so every round lowers the total and the rounds end.
        rows = np.arange(len(curves))
        moved = nearest if group is None else np.where(squares[rows, nearest] < squares[rows, group] - 1e-12, nearest, group)
        for empty in np.setdiff1d(np.arange(groups), moved):
            alone = np.bincount(moved, minlength=groups)[moved] == 1
            moved[np.where(alone, -1, squares[rows, moved]).argmax()] = empty
        if group is not None and (moved == group).all():
            return group, np.sqrt(squares[rows, group])
        group = moved
        centres = np.stack([curves[group == g].mean(0) for g in range(groups)])


def station_groups(raw: DataFrame, groups: int = 8) -> DataFrame:
    """Groups of stations whose mean speeds follow a similar daily curve, larger groups first.

    Readings are reduced to one curve of 24 values for each station before the
    curves are grouped together, so that step grows with the stations alone:
    100,000 of them take 20 MB. A station without a speed in every hour of the
    day has no group.
    """

    def group(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([*batches, pd.DataFrame({"sensor_id": [], "hours": [], "curve": []})]).sort_values("sensor_id", ignore_index=True)
        if len(rows):
            found, distance = settle(np.stack(rows["curve"].to_list()), groups)
            order = np.argsort(-np.bincount(found), kind="stable")
            rank = np.empty(len(order), int)
            rank[order] = np.arange(1, len(order) + 1)
            yield rows[["sensor_id", "hours"]].astype(int).assign(group_id=rank[found], distance=distance)

    curves = daily_curves(raw)
    grouped = curves.where("curve IS NOT NULL").coalesce(1).mapInPandas(group, "sensor_id int, hours long, group_id int, distance double")
    rest = curves.where("curve IS NULL").selectExpr("sensor_id", "hours", "CAST(NULL AS INT) AS group_id", "CAST(NULL AS DOUBLE) AS distance")
    return grouped.unionByName(rest)
