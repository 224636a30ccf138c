"""Column-level building blocks: time parsing, bucketing and measures."""

from loopline.functions.measures import completeness_pct, positive, speed_fallback
from loopline.functions.time import (
    OBSERVATION_TIME_PATTERN,
    READING_TIME_PATTERN,
    day_start,
    epoch_millis,
    floor_millis,
    hour_start,
    hour_text,
    hours_between,
    next_bucket,
    parse_observation_time,
    parse_reading_time,
    time_bucket,
    utc_date,
    validate_minutes,
)

__all__ = [
    "OBSERVATION_TIME_PATTERN",
    "READING_TIME_PATTERN",
    "completeness_pct",
    "day_start",
    "epoch_millis",
    "floor_millis",
    "hour_start",
    "hour_text",
    "hours_between",
    "next_bucket",
    "parse_observation_time",
    "parse_reading_time",
    "positive",
    "speed_fallback",
    "time_bucket",
    "utc_date",
    "validate_minutes",
]
