from pyspark.sql import functions as F

from clicktide.functions.calendar import (
    calendar_columns,
    to_instant,
    parse_local_timestamp,
    to_local_timestamp,
)
from clicktide.functions.text import is_digits
from clicktide.functions.times import SECOND, ceil_time, floor_time, time_bucket
from tests.support import assert_rows, create_dataframe


def test_time_rounding_and_bucketing_handle_pre_epoch_timestamps(spark):
    df = create_dataframe(spark, "ts timestamp", [(-5001,), (-5000,), (1,)])
    columns = (
        function("ts", 5 * SECOND) for function in (floor_time, ceil_time, time_bucket)
    )
    assert_rows(
        df.select(*columns), [(-10_000, -5000, -2), (-5000, -5000, -1), (0, 5000, 0)]
    )


def test_is_digits_accepts_only_ascii_digits(spark):
    texts = ["123", "007", "123.2", "", None, "-1", " 1", "1\n", "١٢", "9" * 50_000]
    accepted_df = create_dataframe(spark, "text string", zip(texts)).filter(
        is_digits(F.col("text"))
    )
    assert_rows(accepted_df, [("123",), ("007",), ("9" * 50_000,)])


def test_calendar_columns_truncate_and_ignore_session_time_zone(spark):
    # The second timestamp is 02:30 at +08:00, a local time in the session time zone's DST gap.
    df = create_dataframe(
        spark, "ts timestamp", zip([1_709_222_399_999, 1_710_009_000_000, -28_800_001])
    )
    assert_rows(
        df.withColumns(calendar_columns("ts", "+08:00")).drop("ts"),
        [
            ("2024-02-29", "2024-02-29 23", "2024-02-29 23:59:59", "20240229"),
            ("2024-03-10", "2024-03-10 02", "2024-03-10 02:30:00", "20240310"),
            ("1969-12-31", "1969-12-31 23", "1969-12-31 23:59:59", "19691231"),
        ],
    )


def test_local_timestamps_are_parsed_strictly(spark):
    valid_cases = {
        "2023-07-05 01:01:01": 1_688_490_061_000,
        "2024-03-10 02:30:00": 1_710_009_000_000,
        "2024-02-29": 1_709_136_000_000,
        "0001-01-01 08:00:00": -62_135_596_800_000,
        "9999-12-31 23:59:59": 253_402_271_999_000,
    }
    invalid_cases = [
        "2023-02-29",
        "2024-02-29 24:00:00",
        "2024-02-29 23:59:60",
        "2024-2-9",
        None,
    ]
    invalid_cases += [
        " 2024-02-29",
        "2024-02-29T08:00:00",
        "2024-02-29 08:00:00.5",
        "2024-02-29\n",
    ]
    df = create_dataframe(spark, "text string", zip([*valid_cases, *invalid_cases]))
    parsed_ts = to_instant(
        parse_local_timestamp(F.col("text"), allow_date=True), "+08:00"
    )
    assert_rows(
        df.select("text", parsed_ts),
        (valid_cases | dict.fromkeys(invalid_cases)).items(),
    )


def test_local_timestamp_conversion_round_trips(spark):
    timestamps = [(1_710_009_000_123,), (-1,), (253_402_271_999_999,)]
    df = create_dataframe(spark, "ts timestamp", timestamps)
    assert_rows(
        df.select(to_instant(to_local_timestamp("ts", "Asia/Kolkata"), "Asia/Kolkata")),
        timestamps,
    )
