"""Job date utilities. Days are ``yyyyMMdd`` integers in UTC, matching the partition format."""

from __future__ import annotations

import calendar
import re
from collections.abc import Iterable
from datetime import date, timedelta

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

Day = int | str
Days = Day | Iterable[Day]


def parse_day(day: Day) -> int:
    """Validate that ``day`` is a ``yyyyMMdd`` calendar date and return it as an integer."""
    return _from_date(_to_date(day))


def parse_days(days: Days) -> list[int]:
    """Parse one or more days into a sorted, deduplicated list; ``yyyyMM`` expands to a month."""
    if isinstance(days, int | str):
        days = [days]
    return sorted({day for period in days for day in _expand_period(period)})


def shift_day(day: Day, months: int = 0, days: int = 0) -> int:
    """Add ``days`` and then ``months``, clamping to the last day of the target month."""
    shifted = _to_date(day) + timedelta(days=days)
    year, month_index = divmod(shifted.year * 12 + shifted.month - 1 + months, 12)
    days_in_month = calendar.monthrange(year, month_index + 1)[1]
    return _from_date(date(year, month_index + 1, min(shifted.day, days_in_month)))


def day_range(start_day: Day, end_day: Day) -> list[int]:
    """Return every calendar day from ``start_day`` to ``end_day``, inclusive."""
    start = _to_date(start_day)
    end = _to_date(end_day)
    if start > end:
        raise ValueError(f"date range runs backwards: {start_day} to {end_day}")
    return [
        _from_date(start + timedelta(days=n)) for n in range((end - start).days + 1)
    ]


def day_start_ms(day: Day) -> int:
    """Return the start of ``day`` (midnight UTC) in epoch milliseconds."""
    return (_to_date(day) - date(1970, 1, 1)).days * DAY_MS


def day_end_ms(day: Day) -> int:
    """Return the exclusive end of ``day`` (the next midnight UTC) in epoch milliseconds."""
    return day_start_ms(day) + DAY_MS


def _expand_period(period: Day) -> list[int]:
    if not re.fullmatch("[0-9]{6}", str(period)):
        return [parse_day(period)]
    month_start = f"{period}01"
    return day_range(month_start, shift_day(month_start, months=1))[:-1]


def _to_date(day: Day) -> date:
    error_message = f"not a yyyyMMdd date: {day!r}"
    date_match = re.fullmatch(r"([0-9]{4})([0-9]{2})([0-9]{2})", str(day))
    if date_match is None:
        raise ValueError(error_message)
    try:
        return date(*map(int, date_match.groups()))
    except ValueError as error:
        raise ValueError(error_message) from error


def _from_date(value: date) -> int:
    return value.year * 10_000 + value.month * 100 + value.day
