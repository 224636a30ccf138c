"""Speed under dry and wet weather, from enriched readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopline.functions.time import hour_start
from loopline.operators.enrich import weather_by_hour


def speed_by_rain(bucketed: DataFrame, gps: DataFrame, weather: DataFrame) -> DataFrame:
    """Mean positive speed per station over dry rows (rainfall 0) and wet rows (above 0).

    Counts and means are those of the enriched rows (one per reading, position
    row and weather row of its hour). The same totals follow from per-hour
    partials, so readings are reduced to (station, hour) sums before any join:
    each partial is weighted by the station's position rows and the hour's dry
    or wet weather rows. Rows with null rainfall count in neither.
    """
    speed = F.when(F.col("velocity") > 0, F.col("velocity"))
    partials = bucketed.groupBy("sensor_id", hour_start(F.col("ts")).alias("hour")).agg(
        F.sum(speed).alias("speed_sum"), F.count(speed).alias("speed_n"), F.count(F.lit(1)).alias("rows")
    )
    positions = gps.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("position_rows"))
    hourly = weather_by_hour(weather).groupBy("hour").agg(
        F.sum(F.when(F.col("rainfall") == 0, 1).otherwise(0)).alias("dry_weather"),
        F.sum(F.when(F.col("rainfall") > 0, 1).otherwise(0)).alias("wet_weather"),
    )
    joined = partials.join(positions, "sensor_id").join(hourly, "hour", "left")
    dry_w = F.coalesce(F.col("dry_weather"), F.lit(0)) * F.col("position_rows")
    wet_w = F.coalesce(F.col("wet_weather"), F.lit(0)) * F.col("position_rows")
    totals = joined.groupBy("sensor_id").agg(
        F.sum(F.col("speed_n") * dry_w).cast("long").alias("dry_rows"),
        F.sum(F.coalesce(F.col("speed_sum"), F.lit(0.0)) * dry_w).alias("dry_sum"),
        F.sum(F.col("speed_n") * wet_w).cast("long").alias("wet_rows"),
        F.sum(F.coalesce(F.col("speed_sum"), F.lit(0.0)) * wet_w).alias("wet_sum"),
    )
    return totals.select(
        "sensor_id",
        "dry_rows",
        F.when(F.col("dry_rows") > 0, F.col("dry_sum") / F.col("dry_rows")).alias("dry_speed"),
        "wet_rows",
        F.when(F.col("wet_rows") > 0, F.col("wet_sum") / F.col("wet_rows")).alias("wet_speed"),
    )
