"""Timestamp arithmetic, computed in epoch microseconds to be independent of time zones."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
ZERO_DURATION = timedelta(0)


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def interval_text(duration: timedelta) -> str:
    """Format a duration as an interval string for ``window`` and ``withWatermark``."""
    return f"{to_micros(duration)} microseconds"


def add_duration(ts: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to the timestamp ``ts``."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(duration))


def micros_between(start_ts: Column | str, end_ts: Column | str) -> Column:
    return F.unix_micros(end_ts) - F.unix_micros(start_ts)


def floor_time(
    ts: Column | str, step: timedelta, offset: timedelta = ZERO_DURATION
) -> Column:
    """Round ``ts`` down to a multiple of ``step``, aligned to the epoch plus ``offset``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(
        micros - F.pmod(micros - to_micros(offset), F.lit(to_micros(step)))
    )


def ceil_time(ts: Column | str, step: timedelta) -> Column:
    """Round ``ts`` up to a multiple of ``step``, aligned to the epoch."""
    return floor_time(add_duration(ts, step - MICROSECOND), step)


def time_bucket(ts: Column | str, width: timedelta) -> Column:
    """Return the index of the ``width``-sized bucket containing ``ts``, counted from the epoch."""
    return F.call_function(
        "div", F.unix_micros(floor_time(ts, width)), F.lit(to_micros(width))
    )
