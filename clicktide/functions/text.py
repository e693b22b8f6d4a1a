"""Column expressions for validating, splitting and parsing strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_digits(text: Column) -> Column:
    """Return whether ``text`` consists of one or more ASCII digits; false for null."""
    return F.coalesce(text.rlike(r"\A[0-9]++\z"), F.lit(False))


def split_on_spaces(text: Column) -> Column:
    """Split ``text`` on spaces and line breaks. The result may contain empty tokens."""
    return F.split(text, r"[ \r\n]")


def parse_epoch_seconds(text: Column) -> Column:
    """Parse epoch seconds (one to ten ASCII digits) into a timestamp; null for any other input."""
    return F.timestamp_seconds(
        F.when(text.rlike(r"\A[0-9]{1,10}\z"), text).cast("long")
    )
