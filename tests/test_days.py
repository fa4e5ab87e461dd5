"""Tests for job date parsing and date arithmetic."""

from datetime import date

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedwright.days import (
    day_end_ms,
    day_range,
    day_start_ms,
    parse_day,
    parse_days,
    shift_day,
)


@pytest.mark.parametrize(
    "text", ["", "2024-06-09", "20240532", "20230229", "2024060", " 20240609"]
)
def test_parse_day_rejects_invalid_dates(text):
    with pytest.raises(ValueError, match="not a yyyyMMdd date"):
        parse_day(text)


def test_parse_days_sorts_and_deduplicates():
    assert parse_days(["20240602", 20240601, 20240602]) == [20240601, 20240602]
    assert parse_days("20240601") == [20240601]


@pytest.mark.parametrize(
    ("day", "months", "days", "expected"),
    [
        (20240531, -3, 0, 20240229),
        (20230531, -3, 0, 20230228),
        (20240115, -1, 0, 20231215),
        (20240330, -1, 1, 20240229),
        (20240331, -1, 1, 20240301),
    ],
)
def test_shift_day_adds_days_before_months_and_clamps_to_month_end(
    day, months, days, expected
):
    assert shift_day(day, months, days) == expected


@settings(database=None, deadline=None)
@given(
    st.dates(date(2000, 1, 1), date(2100, 1, 1)),
    st.integers(-30, 30),
    st.integers(-400, 400),
)
def test_shift_day_matches_pandas(start, months, days):
    expected = (
        pd.Timestamp(start) + pd.DateOffset(days=days) + pd.DateOffset(months=months)
    )
    assert shift_day(f"{start:%Y%m%d}", months, days) == int(f"{expected:%Y%m%d}")


def test_day_range_crosses_month_boundary_and_rejects_reversed_bounds():
    assert day_range(20240228, 20240301) == [20240228, 20240229, 20240301]
    with pytest.raises(ValueError, match="backwards"):
        day_range(20240301, 20240228)


def test_day_bounds_are_utc_midnights():
    assert (day_start_ms(20240609), day_end_ms(20240609)) == (
        1717891200000,
        1717977600000,
    )
