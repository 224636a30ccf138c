"""Traffic jams as periods of consecutive slow buckets, and what they coincide with."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopline.functions.measures import jam_label
from loopline.functions.time import MILLIS_PER_HOUR, MILLIS_PER_MINUTE, hour_start, next_bucket


def jam_periods(features: DataFrame, minutes: int, jam_speed: float, min_completeness: int, earliest: tuple[str, ...] = ()) -> DataFrame:
    """Longest runs of jammed buckets per station, with their start, end and lowest speed.

    A bucket is jammed if any of its feature rows is. A missing bucket or one
    without a jam ends the run. The window sees one row for each jammed bucket
    of a station, however many readings it had. Of the columns named in
    ``earliest`` each period gets the smallest value.
    """
    jammed = features.where(jam_label(jam_speed, min_completeness) == 1)
    buckets = jammed.groupBy("sensor_id", "ts").agg(
        F.min("velocity").alias("speed"), *[F.min(c).alias(c) for c in earliest]
    )
    # Along a run, bucket numbers and row numbers rise together.
    number = F.unix_millis("ts") / F.lit(minutes * MILLIS_PER_MINUTE)
    row = F.row_number().over(Window.partitionBy("sensor_id").orderBy("ts"))
    runs = buckets.withColumn("run", number.cast("long") - row).groupBy("sensor_id", "run")
    return runs.agg(
        F.min("ts").alias("start_ts"),
        next_bucket(F.max("ts"), minutes).alias("end_ts"),
        F.count(F.lit(1)).alias("buckets"),
        F.min("speed").alias("lowest_speed"),
        *[F.min(c).alias(c) for c in earliest],
    ).drop("run")


def rain_periods(rainfall: DataFrame) -> DataFrame:
    """Every wet hour with the start and end of the rain period it lies in.

    An hour is wet if any observation in it is above zero; a dry or unobserved
    hour ends a period. The weather series has one row an hour, so the window
    over all wet hours stays small however many stations there are.
    """
    wet = rainfall.where("rainfall > 0").select(hour_start(F.col("ts")).alias("hour")).distinct()
    # Along a run, hour numbers and row numbers rise together.
    run = F.unix_millis("hour") / F.lit(MILLIS_PER_HOUR) - F.row_number().over(Window.orderBy("hour"))
    period = Window.partitionBy("run")
    return wet.withColumn("run", run.cast("long")).select(
        "hour", F.min("hour").over(period).alias("rain_start"), next_bucket(F.max("hour").over(period), 60).alias("rain_end")
    )


def jams_in_rain(jams: DataFrame, rainfall: DataFrame) -> DataFrame:
    """Each jam with each rain period it shares time with.

    Jams are dealt out to the hours they touch and meet wet hours by equality,
    so no interval is compared with all others. The shared time is the sum over
    those hours. ``lead_minutes`` runs from the start of the rain to that of the
    jam and is negative if the jam came first.
    """
    last = F.timestamp_micros(F.unix_micros("end_ts") - 1)
    hours = F.explode(F.sequence(hour_start(F.col("start_ts")), hour_start(last), F.expr("INTERVAL 1 HOUR")))
    met = jams.select("sensor_id", F.col("start_ts").alias("jam_start"), F.col("end_ts").alias("jam_end"), hours.alias("hour")).join(
        rain_periods(rainfall), "hour"
    )
    begin, end = F.greatest("jam_start", "hour"), F.least(F.col("jam_end"), next_bucket(F.col("hour"), 60))
    shared = ((F.unix_millis(end) - F.unix_millis(begin)) / F.lit(MILLIS_PER_MINUTE)).cast("long")
    lead = (F.unix_millis("jam_start") - F.unix_millis("rain_start")) / F.lit(MILLIS_PER_MINUTE)
    return (
        met.groupBy("sensor_id", "jam_start", "jam_end", "rain_start", "rain_end")
        .agg(F.sum(shared).alias("shared_minutes"))
        .withColumn("lead_minutes", lead.cast("long"))
    )


def jam_spread(jams: DataFrame, occupied: DataFrame, links: DataFrame, minutes: int, within: int = 120) -> DataFrame:
    """How often a jam at a station is followed by one at a neighbour, and after how long.

    ``occupied`` has the buckets with a reading of each station, ``links`` the
    neighbours to look at. A jam counts for a neighbour that has a reading in
    the jam's first bucket; it reaches the neighbour if a jam starts there up to
    ``within`` minutes later, and the first such start gives the delay.
    """
    starts = jams.select("sensor_id", "start_ts")
    seen = starts.join(links, "sensor_id").join(
        occupied.select(F.col("sensor_id").alias("neighbour_id"), F.col("ts").alias("start_ts")).distinct(), ["neighbour_id", "start_ts"]
    )
    # A start is dealt out to every bucket from which it can be reached.
    delay = F.explode(F.sequence(F.lit(0), F.lit(within), F.lit(minutes))).alias("delay")
    reached = starts.select(F.col("sensor_id").alias("neighbour_id"), F.col("start_ts").alias("next_ts"), delay)
    earlier = F.timestamp_millis(F.unix_millis("next_ts") - F.col("delay") * MILLIS_PER_MINUTE)
    first = reached.groupBy("neighbour_id", earlier.alias("start_ts")).agg(F.min("delay").alias("delay"))
    return seen.join(first, ["neighbour_id", "start_ts"], "left").groupBy("sensor_id", "neighbour_id").agg(
        F.count(F.lit(1)).alias("jams"), F.count("delay").alias("reached"), F.avg("delay").alias("mean_delay")
    )
