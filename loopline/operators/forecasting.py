"""Training rows and a model for the mean speed of a station's next bucket."""

from __future__ import annotations

import uuid

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopline.functions.time import time_bucket, utc_date
from loopline.session import checkpoint_dir

SATURATED_SPEED = 255.0
SECONDS_PER_WEEK = 7 * 24 * 3600


def distinct_readings(raw: DataFrame) -> DataFrame:
    """Readings counted once when they are equal in every column.

    Only the used columns and two independent 64-bit hashes of the whole row
    are shuffled; a mask of the null columns goes into the hashes, since
    hashing skips nulls.
    """
    used = [c for c in ("sensor_id", "ts", "registration", "velocity") if c in raw.columns]
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in raw.columns])
    hashes = [F.xxhash64(F.lit(seed), nulls, *raw.columns).alias(f"row_{seed}") for seed in (1, 2)]
    return raw.select(*used, *hashes).distinct().select(*used)


def clean_buckets(readings: DataFrame, minutes: int) -> DataFrame:
    """Summed volume and mean speed per station and bucket; coded values count as missing."""
    volume = F.when(F.col("registration") >= 0, F.col("registration").cast("long"))
    speed = F.when((F.col("velocity") > 0) & (F.col("velocity") != SATURATED_SPEED), F.col("velocity"))
    buckets = readings.groupBy("sensor_id", time_bucket(F.col("ts"), minutes).alias("ts"))
    return buckets.agg(F.sum(volume).alias("volume"), F.avg(speed).alias("speed"))


def latest_before(times: DataFrame, series: DataFrame, name: str) -> DataFrame:
    """For each instant ``ts`` of ``times``, the latest value of ``series`` at or before it.

    Several values at one instant count as the mean of the different ones.
    Each day is searched by itself; the value carried over from earlier days
    comes from a table of one row per day.
    """
    values = series.where(F.col(name).isNotNull()).groupBy("ts").agg(F.expr(f"avg(DISTINCT {name})").alias("value"))
    events = times.select("ts", F.lit(None).cast("double").alias("value"), F.lit(True).alias("asked")).distinct()
    events = events.unionByName(values.withColumn("asked", F.lit(False))).withColumn("day", utc_date(F.col("ts")))
    per_day = events.groupBy("day").agg(F.max_by("value", F.when(F.col("value").isNotNull(), F.col("ts"))).alias("value"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_day.select("day", F.last("value", ignorenulls=True).over(earlier).alias("carried"))
    so_far = Window.partitionBy("day").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = events.withColumn("latest", F.last("value", ignorenulls=True).over(so_far)).where("asked")
    return found.join(carried, "day").select("ts", F.coalesce("latest", "carried").alias(name))


def training_set(
    raw: DataFrame, gps: DataFrame, temperature: DataFrame, rainfall: DataFrame, minutes: int = 15
) -> DataFrame:
    """One row per station and bucket with what is known by then, and the next bucket's speed.

    ``raw`` has valid reading times in ``ts``. Earlier speeds are those of
    exactly one, two and three buckets and seven days before; a missing bucket
    gives null.
    """
    step = minutes * 60
    station = Window.partitionBy("sensor_id").orderBy("seconds")

    def speed_at(offset: int):
        return F.first("speed").over(station.rangeBetween(offset, offset))

    buckets = clean_buckets(distinct_readings(raw), minutes).withColumn("seconds", F.unix_seconds("ts"))
    rows = buckets.select(
        "sensor_id",
        "ts",
        "volume",
        "speed",
        *[speed_at(-k * step).alias(f"speed_lag{k}") for k in (1, 2, 3)],
        speed_at(-SECONDS_PER_WEEK).alias("speed_week"),
        speed_at(step).alias("target_speed"),
    )
    place = F.min(F.struct("latitude", "longitude")).alias("place")
    places = gps.where("latitude IS NOT NULL AND longitude IS NOT NULL").groupBy("sensor_id").agg(place)
    times = buckets.select("ts").distinct()
    for series, name in ((temperature, "temperature"), (rainfall, "rainfall")):
        rows = rows.join(latest_before(times, series, name), "ts", "left")
    return rows.join(places, "sensor_id", "left").select(
        "sensor_id", "ts", "volume", "speed", "speed_lag1", "speed_lag2", "speed_lag3", "speed_week",
        "temperature", "rainfall", "place.latitude", "place.longitude", "target_speed",
    )


def forecast_features(rows: DataFrame) -> DataFrame:
    """``rows`` with a feature vector of values known at the bucket; gaps take the nearest known speed."""
    hour = F.hour("ts") + F.minute("ts") / 60
    known = {
        "now": F.col("speed"),
        "lag1": F.coalesce("speed_lag1", "speed"),
        "lag2": F.coalesce("speed_lag2", "speed_lag1", "speed"),
        "lag3": F.coalesce("speed_lag3", "speed_lag2", "speed_lag1", "speed"),
        "week": F.coalesce("speed_week", "speed"),
        "volume": F.coalesce("volume", F.lit(0)).cast("double"),
        "temperature": F.coalesce("temperature", F.lit(0.0)),
        "rainfall": F.coalesce("rainfall", F.lit(0.0)),
        "latitude": F.coalesce("latitude", F.lit(0.0)),
        "longitude": F.coalesce("longitude", F.lit(0.0)),
        "day_sine": F.sin(hour * 3.141592653589793 / 12),
        "day_cosine": F.cos(hour * 3.141592653589793 / 12),
    }
    named = rows.select("*", *[c.alias(f"x_{n}") for n, c in known.items()])
    vector = VectorAssembler(inputCols=[f"x_{n}" for n in known], outputCol="features")
    return vector.transform(named).drop(*[f"x_{n}" for n in known])


def forecast_speed(rows: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Next-bucket speeds of the later buckets, by a model trained on the earlier ones.

    Buckets with a speed now and in the next bucket are split by time, so that
    no training row is later than a tested one. ``mean_error`` and
    ``unchanged_error`` are the mean absolute errors of the model and of the
    forecast that the speed stays as it is. Without earlier buckets to learn
    from there are no forecasts.
    """
    # The split, the training, the errors and the forecasts each read the rows, so they are computed once.
    folder = f"{checkpoint_dir(rows.sparkSession).rstrip('/')}/forecast-rows-{uuid.uuid4().hex}"
    rows.where("speed IS NOT NULL AND target_speed IS NOT NULL").write.parquet(folder)
    rows = forecast_features(rows.sparkSession.read.schema(rows.schema).parquet(folder))
    split = F.percentile_approx(F.unix_seconds("ts"), train_share, 10_000)
    edge = rows.agg(split).first()[0] or 0
    # The last target seen in training lies before the first tested bucket.
    earlier = rows.where(F.unix_seconds("ts") < edge)
    if earlier.isEmpty():
        unknown = [F.lit(None).cast("double").alias(c) for c in ("forecast", "mean_error", "unchanged_error")]
        return rows.select("sensor_id", "ts", "speed", "target_speed", *unknown).limit(0)
    model = LinearRegression(labelCol="target_speed", predictionCol="forecast", regParam=0.1).fit(earlier)
    tested = model.transform(rows.where(F.unix_seconds("ts") > edge))
    errors = tested.agg(
        F.avg(F.abs(F.col("forecast") - F.col("target_speed"))).alias("mean_error"),
        F.avg(F.abs(F.col("speed") - F.col("target_speed"))).alias("unchanged_error"),
    )
    return tested.select("sensor_id", "ts", "speed", "target_speed", "forecast").join(F.broadcast(errors))
