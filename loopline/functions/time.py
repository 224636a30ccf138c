"""Column expressions for reading times, time buckets and calendar keys.

Every function works on epoch milliseconds or microseconds, so results do not
depend on the session time zone: all times are treated as UTC.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reading times as roadside devices write them: date, a space or 'T', time with
# seconds, and an optional fraction of a second.
READING_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$"

# Weather observation times: date, a space, hours and minutes, optionally
# followed by seconds and a fraction of a second.
OBSERVATION_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d+)?)?$"

MILLIS_PER_MINUTE = 60_000
MILLIS_PER_HOUR = 3_600_000
MILLIS_PER_DAY = 86_400_000


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _utc_instant(text: Column) -> Column:
    # A trailing 'Z' makes the cast read the text as UTC whatever the session
    # zone; try_cast turns impossible dates (February 30, hour 24) into null.
    return F.concat(text, F.lit("Z")).try_cast("timestamp")


def parse_reading_time(text: Column | str) -> Column:
    """The instant named by a device reading time, or null when it is invalid.

    Valid text is ``yyyy-MM-dd HH:mm:ss`` with an optional fraction and a space
    or ``T`` between date and time, naming a real calendar instant.
    """
    text = _as_col(text)
    return F.when(text.rlike(READING_TIME_PATTERN), _utc_instant(text))


def parse_observation_time(text: Column | str) -> Column:
    """The instant of a weather observation time, or null when it is invalid.

    Valid text is ``yyyy-MM-dd HH:mm`` optionally followed by ``:ss`` and a
    fraction, naming a real calendar instant.
    """
    text = _as_col(text)
    with_seconds = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$"), F.concat(text, F.lit(":00"))).otherwise(text)
    return F.when(text.rlike(OBSERVATION_TIME_PATTERN), _utc_instant(with_seconds))


def validate_minutes(minutes: int) -> int:
    """Bucket lengths are whole minutes from 1 to 59."""
    if isinstance(minutes, bool) or not isinstance(minutes, int) or not 1 <= minutes <= 59:
        raise ValueError(f"bucket length must be a whole number of minutes from 1 to 59, got {minutes!r}")
    return minutes


def floor_millis(ts: Column | str, step_millis: int) -> Column:
    """Floor a timestamp to a multiple of ``step_millis`` counted from the epoch."""
    ms = F.unix_millis(_as_col(ts))
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(step_millis)))


def time_bucket(ts: Column | str, minutes: int) -> Column:
    """Start of the ``minutes``-long bucket holding ``ts``.

    Buckets are aligned to 1970-01-01 00:00 UTC, not to the hour, so a 7-minute
    bucket may straddle an hour. Times before 1970 floor downwards as well.
    """
    if minutes < 1:
        raise ValueError("bucket length must be positive")
    return floor_millis(ts, minutes * MILLIS_PER_MINUTE)


def next_bucket(ts: Column | str, minutes: int) -> Column:
    """The instant ``minutes`` later; on a bucket start this is the bucket end."""
    return F.timestamp_micros(F.unix_micros(_as_col(ts)) + F.lit(minutes * MILLIS_PER_MINUTE * 1000))


def hour_start(ts: Column | str) -> Column:
    """The UTC hour holding ``ts``, as a timestamp."""
    return floor_millis(ts, MILLIS_PER_HOUR)


def hour_text(ts: Column | str) -> Column:
    """The UTC hour of ``ts`` as ``yyyy-MM-dd HH`` text, whatever the session zone.

    Shifting the instant by the session zone makes the formatter, which works
    in the session zone, print the UTC wall clock.
    """
    utc_wall_clock = F.to_utc_timestamp(hour_start(ts), F.current_timezone())
    return F.date_format(utc_wall_clock, "yyyy-MM-dd HH")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of ``ts``."""
    days = F.floor(F.unix_millis(_as_col(ts)) / F.lit(MILLIS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def day_start(day: Column | str) -> Column:
    """Midnight UTC at the start of a date."""
    return F.timestamp_millis(F.unix_date(_as_col(day)).cast("long") * F.lit(MILLIS_PER_DAY))


def epoch_millis(ts: Column | str) -> Column:
    """Milliseconds from 1970-01-01 00:00 UTC to ``ts``."""
    return F.unix_millis(_as_col(ts))


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact difference ``later - earlier`` in hours, as a double."""
    micros = F.unix_micros(_as_col(later)) - F.unix_micros(_as_col(earlier))
    return micros.cast("double") / F.lit(3_600_000_000.0)


def utc_text_millis(text: str) -> int:
    """Epoch milliseconds of ``yyyy-MM-dd HH:mm:ss`` UTC text, for plan constants."""
    moment = datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    return int(moment.timestamp() * 1000)
