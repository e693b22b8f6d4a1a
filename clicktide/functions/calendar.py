"""Conversions between instants and local time in a named time zone.

Spark's built-in formatting and parsing use the session time zone, which shifts timestamps that
fall in its daylight-saving gap. These functions are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktide.functions.times import MICROSECOND

_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def _floor_div(seconds: Column, divisor: int) -> Column:
    return F.call_function(
        "div", seconds - F.pmod(seconds, F.lit(divisor)), F.lit(divisor)
    )


def _format_time_part(
    ts: Column | str, zone: str, unit_seconds: int, modulus: int
) -> Column:
    units = _floor_div(F.unix_seconds(F.from_utc_timestamp(ts, zone)), unit_seconds)
    return F.lpad(F.pmod(units, F.lit(modulus)).cast("string"), 2, "0")


def to_local_timestamp(ts: Column | str, zone: str) -> Column:
    """Convert the instant ``ts`` to local time in ``zone``, as a ``timestamp_ntz``."""
    return _epoch() + F.lit(MICROSECOND) * F.unix_micros(F.from_utc_timestamp(ts, zone))


def to_instant(local_ts: Column, zone: str) -> Column:
    """Convert a ``timestamp_ntz`` holding local time in ``zone`` to an instant."""
    seconds = (local_ts - _epoch()).cast("decimal(18,6)")
    return F.to_utc_timestamp(F.timestamp_seconds(seconds), zone)


def parse_local_timestamp(text: Column, *, allow_date: bool = False) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss``, returning null for other formats or invalid values.

    With ``allow_date``, ``yyyy-MM-dd`` is also accepted and parsed as midnight.
    """
    pattern = rf"\A{_DATE}(?: {_TIME}){'?' if allow_date else ''}\z"
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def day_label(ts: Column | str, zone: str) -> Column:
    """Format ``ts`` as ``yyyy-MM-dd`` in ``zone``."""
    days = _floor_div(F.unix_seconds(F.from_utc_timestamp(ts, zone)), 24 * 60 * 60)
    return F.date_from_unix_date(days.cast("int")).cast("string")


def hour_label(ts: Column | str, zone: str) -> Column:
    """Format ``ts`` as ``yyyy-MM-dd HH`` in ``zone``."""
    return F.concat(
        day_label(ts, zone), F.lit(" "), _format_time_part(ts, zone, 60 * 60, 24)
    )


def second_label(ts: Column | str, zone: str) -> Column:
    """Format ``ts`` as ``yyyy-MM-dd HH:mm:ss`` in ``zone``, truncating fractional seconds."""
    minute = _format_time_part(ts, zone, 60, 60)
    second = _format_time_part(ts, zone, 1, 60)
    return F.concat(hour_label(ts, zone), F.lit(":"), minute, F.lit(":"), second)


def calendar_columns(ts: Column | str, zone: str) -> dict[str, Column]:
    """Return day, hour, second and ``yyyyMMdd`` partition labels for use with ``withColumns``."""
    return {
        "day_label": day_label(ts, zone),
        "hour_label": hour_label(ts, zone),
        "second_label": second_label(ts, zone),
        "partition_label": F.replace(day_label(ts, zone), F.lit("-"), F.lit("")),
    }
