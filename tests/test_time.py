"""Test timestamp parsing and bucketing with a non-UTC session time zone."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from playtally.functions import time


def evaluate_columns(spark, columns):
    return list(spark.range(1).select(*columns).first())


def test_dst_gap_shifts_forward_and_overlap_uses_earlier_instant(spark):
    local_times = ["2025-03-09 02:30:00", "2024-11-03 01:30:00", "2025-01-01 22:00:00"]
    parsed = [
        time.parse_event_time(lit(text), "America/New_York") for text in local_times
    ]
    assert evaluate_columns(spark, parsed) == [
        datetime(2025, 3, 9, 7, 30),
        datetime(2024, 11, 3, 5, 30),
        datetime(2025, 1, 2, 3),
    ]


def test_iso_parsing_preserves_fractional_seconds_and_applies_offset(spark):
    cases = {
        " 2024-12-20 ": datetime(2024, 12, 20),
        "2024-12-20T23:30:00.123456-05:00": datetime(2024, 12, 21, 4, 30, 0, 123456),
        "2024-12-20 10:00:00.25Z": datetime(2024, 12, 20, 10, 0, 0, 250000),
        "2024-02-30": None,
        "20/12/2024": None,
        "now": None,
    }
    parsed = [time.parse_iso_time(lit(text)) for text in cases]
    assert evaluate_columns(spark, parsed) == list(cases.values())


def test_bucketing_rounds_pre_epoch_timestamps_down(spark):
    timestamp = time.timestamp_literal(datetime(1969, 12, 31, 23, 59, 59, 999_999))
    bucket_fns = [time.utc_hour, time.utc_date, time.utc_week, time.utc_month]
    assert evaluate_columns(
        spark, [bucket_fn(timestamp) for bucket_fn in bucket_fns]
    ) == [
        23,
        date(1969, 12, 31),
        date(1969, 12, 29),
        date(1969, 12, 1),
    ]


@pytest.mark.parametrize("length", [0, -60, 1.5])
def test_window_duration_must_be_positive_whole_seconds(length):
    with pytest.raises(ValueError):
        time.to_seconds(timedelta(seconds=length))
