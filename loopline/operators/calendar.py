"""Bucket calendars: regular series for active days, and every bucket of a period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loopline.functions.time import MILLIS_PER_DAY, MILLIS_PER_MINUTE, utc_text_millis


def fill_empty_buckets(partials: DataFrame, minutes: int) -> DataFrame:
    """Bucket partials plus an empty one for each bucket without readings.

    Every bucket that starts on a (station, UTC day) with readings is covered,
    on the same grid from 1970 as the buckets of the readings. Empty ones have
    no volume and zero counts. A day's buckets, ``1440 / minutes`` at most, are
    gathered and completed in one row.
    """
    step = F.lit(minutes * MILLIS_PER_MINUTE)
    day = F.floor(F.unix_millis("ts") / F.lit(MILLIS_PER_DAY))
    fields = [c for c in partials.columns if c != "sensor_id"]
    kinds = {f.name: f.dataType for f in partials.schema.fields}
    present = partials.groupBy("sensor_id", day.alias("day")).agg(F.collect_list(F.struct(*fields)).alias("present"))
    first = F.ceil(F.col("day") * F.lit(MILLIS_PER_DAY) / step) * step
    last = (F.col("day") + 1) * F.lit(MILLIS_PER_DAY) - 1
    missing = F.array_except(F.sequence(first, last, step.cast("long")), F.transform("present", lambda b: F.unix_millis(b["ts"])))

    def empty(ms: Column) -> Column:
        values = {"ts": F.timestamp_millis(ms), "readings": F.lit(0), "speed_n": F.lit(0)}
        return F.struct(*[values.get(c, F.lit(None)).cast(kinds[c]).alias(c) for c in fields])

    return present.select("sensor_id", F.inline(F.concat("present", F.transform(missing, empty)))).select(*partials.columns)


def bucket_calendar(spark: SparkSession, first: str, last: str, minutes: int) -> DataFrame:
    """Every bucket start from the bucket holding ``first`` to the one holding ``last``.

    Times are ``yyyy-MM-dd HH:mm:ss`` UTC text. Left-joining readings or
    feature rows onto this table shows the buckets that had no reading.
    """
    step = minutes * MILLIS_PER_MINUTE
    lo = utc_text_millis(first)
    hi = utc_text_millis(last)
    lo -= lo % step
    hi -= hi % step
    n = (hi - lo) // step + 1
    return spark.range(n).select(F.timestamp_millis(F.lit(lo) + F.col("id") * F.lit(step)).alias("ts"))
