"""Test snapshot calendars, date spans and the time-based split."""

from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lapsewatch.functions import calendar
from lapsewatch.functions.splits import TimeSplit

dates = st.dates(date(2000, 1, 1), date(2040, 1, 1))


@given(dates, st.integers(-40, 400))
def test_snapshots_are_exactly_the_month_starts_or_mondays_in_range(
    start_date, num_days
):
    days = [start_date + timedelta(days=offset) for offset in range(num_days + 1)]
    end_date = start_date + timedelta(days=num_days)
    assert calendar.monthly_snapshots(start_date, end_date) == [
        day for day in days if day.day == 1
    ]
    assert calendar.weekly_snapshots(start_date, end_date) == [
        day for day in days if day.weekday() == 0
    ]


@given(dates)
def test_quarter_start_returns_first_day_of_containing_quarter(day):
    quarter_starts = [date(day.year, month, 1) for month in (1, 4, 7, 10)]
    assert calendar.quarter_start(day) == max(
        start for start in quarter_starts if start <= day
    )


def test_last_months_ignores_snapshot_day_of_month():
    assert calendar.last_months(3).at(date(2024, 2, 19)) == (
        date(2023, 11, 1),
        date(2024, 2, 1),
    )


def test_months_from_clamps_to_end_of_shorter_month():
    assert calendar.months_from(2).at(date(2023, 12, 31)) == (
        date(2023, 12, 31),
        date(2024, 2, 29),
    )
    assert calendar.months_from(2).at(date(2024, 1, 15)) == (
        date(2024, 1, 15),
        date(2024, 3, 15),
    )


def test_spans_clamp_to_max_date():
    for span in (calendar.next_days(60), calendar.months_from(2)):
        assert span.at(date.max)[0] == date.max


def test_time_split_assigns_boundaries_to_later_split_and_drops_invalid_dates(spark):
    days = ["2024-12-31", "2025-01-01", "2025-06-30", "2025-07-01", "soon", None]
    df = spark.createDataFrame([(day,) for day in days], "snapshot_date string")
    splits = [
        row["split"]
        for row in TimeSplit().assign(df).orderBy("snapshot_date").collect()
    ]
    assert splits == ["train", "valid", "valid", "test"]


def test_empty_split_error_includes_both_boundaries():
    with pytest.raises(ValueError, match="valid.*2025-01-01.*2025-07-01"):
        TimeSplit().require_all(["train", "test"])
