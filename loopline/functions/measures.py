"""Column expressions for the per-bucket traffic measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def completeness_pct(readings: Column, minutes: int) -> Column:
    """Share of the expected one-reading-a-minute, in percent, rounded half up.

    The count is divided by the bucket length before it is scaled to percent,
    and the result is not capped: several lanes or repeated rows push it past
    100.
    """
    return F.round((readings.cast("double") / F.lit(float(minutes))) * F.lit(100.0)).cast("long")


def speed_fallback(mean_speed: Column) -> Column:
    """The mean positive speed, or 0.0 when the bucket had no positive speed."""
    return F.coalesce(mean_speed, F.lit(0.0))


def positive(value: Column) -> Column:
    """The value where it is above zero, else null (left out of means)."""
    return F.when(value > 0, value)


def jam_label(jam_speed: float, min_completeness: int) -> Column:
    """1 for a feature row in a traffic jam, else 0.

    A jam is a mean positive speed below ``jam_speed`` in a bucket of at least
    ``min_completeness`` percent; speed 0.0 means that none was measured.
    """
    slow = (F.col("velocity") > 0) & (F.col("velocity") < jam_speed)
    return F.when(slow & (F.col("completeness") >= min_completeness), 1).otherwise(0)
