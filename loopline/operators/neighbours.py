"""Nearest stations, and the speeds measured around a station."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Cells of the search grid have edges of 2 ** -level earth radii: from all of the earth down to 800 m.
COARSEST, FINEST = -3, 13


def great_circle(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Distance of two points on a sphere in radians, by the haversine formula."""
    north, east = F.radians(other_lat - lat), F.radians(other_lon - lon)
    half = F.pow(F.sin(north / 2), 2) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.pow(F.sin(east / 2), 2)
    return 2 * F.asin(F.least(F.sqrt(half), F.lit(1.0)))


def cell(level: Column, shifts: tuple[Column, ...] | None = None) -> Column:
    """Grid cell of a point (columns x, y, z) at a level, or one beside it."""
    shifts = shifts or (F.lit(0),) * 3
    edges = [F.floor(F.col(axis) * F.pow(F.lit(2.0), level)) + shift for axis, shift in zip("xyz", shifts, strict=True)]
    return F.struct(level.cast("int").alias("level"), *[e.alias(axis) for e, axis in zip(edges, "xyz", strict=True)])


def nearest_stations(places: DataFrame, count: int) -> DataFrame:
    """The ``count`` nearest other stations of each station, as ``sensor_id`` and ``neighbour_id``.

    ``places`` has one row or more for each station, all with coordinates; two
    stations are as far apart as their closest places. Ties go to the smaller
    id. A station looks for others in the finest grid cell that is sure to
    lead to ``count`` of them, and in the cells around it, so that the work
    follows the number of stations and not that of their pairs.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    points = places.select("sensor_id", "latitude", "longitude").distinct().select(
        "*", (F.cos(lat) * F.cos(lon) + 1).alias("x"), (F.cos(lat) * F.sin(lon) + 1).alias("y"), (F.sin(lat) + 1).alias("z")
    )
    levels = F.explode(F.sequence(F.lit(COARSEST), F.lit(FINEST))).alias("level")
    grid = points.select("*", levels).withColumn("cell", cell(F.col("level")))
    crowded = grid.groupBy("cell").agg(F.count_distinct("sensor_id").alias("stations")).where(F.col("stations") > count)
    # Stations in one cell are less than two edges apart: the next coarser level holds them all in adjoining cells.
    reach = grid.join(crowded, "cell").groupBy("sensor_id").agg((F.max("level") - 1).alias("reach"))
    asked = points.join(reach, "sensor_id", "left").withColumn("reach", F.greatest(F.coalesce("reach", F.lit(COARSEST)), F.lit(COARSEST)))
    for axis in "abc":
        asked = asked.withColumn(axis, F.explode(F.array(*[F.lit(i) for i in (-1, 0, 1)])))
    asked = asked.select("sensor_id", "latitude", "longitude", cell(F.col("reach"), (F.col("a"), F.col("b"), F.col("c"))).alias("cell"))
    others = grid.select("cell", F.col("sensor_id").alias("neighbour_id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    met = asked.join(others, "cell").where("sensor_id != neighbour_id")
    distance = great_circle(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    pairs = met.groupBy("sensor_id", "neighbour_id").agg(F.min(distance).alias("distance"))
    rank = F.row_number().over(Window.partitionBy("sensor_id").orderBy("distance", "neighbour_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= count).select("sensor_id", "neighbour_id")


def neighbour_speeds(partials: DataFrame, gps: DataFrame, count: int) -> DataFrame:
    """Each station's own speed per bucket and the mean speed of its nearest stations in it.

    Only stations with readings count as neighbours. ``neighbours`` is the
    number of them with a speed in the bucket.
    """
    speed = F.when(F.col("speed_n") > 0, F.col("speed_sum") / F.col("speed_n"))
    buckets = partials.select("sensor_id", "ts", speed.alias("speed"))
    placed = gps.where("latitude IS NOT NULL AND longitude IS NOT NULL")
    places = placed.join(partials.select("sensor_id").distinct(), "sensor_id", "left_semi")
    links = nearest_stations(places, count).select(F.col("sensor_id").alias("asking_id"), F.col("neighbour_id").alias("sensor_id"))
    around = buckets.where("speed IS NOT NULL").join(links, "sensor_id")
    none = F.lit(None).cast("double")
    rows = buckets.select("sensor_id", "ts", F.lit(True).alias("own"), "speed", none.alias("near")).unionByName(
        around.select(F.col("asking_id").alias("sensor_id"), "ts", F.lit(False).alias("own"), none.alias("speed"), F.col("speed").alias("near"))
    )
    each = rows.groupBy("sensor_id", "ts").agg(
        F.max("own").alias("own"), F.max("speed").alias("speed"), F.count("near").alias("neighbours"), F.avg("near").alias("neighbour_speed")
    )
    return each.where("own").drop("own")
