"""Conversions between integer partition values, dates and epoch milliseconds.

The functions take column names and use UTC regardless of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    length,
    regexp_replace,
    unix_date,
    unix_millis,
    when,
)

from feedwright.days import DAY_MS, HOUR_MS


def day_to_date(day_col: str) -> Column:
    """Convert a valid ``yyyyMMdd`` integer to a date."""
    return expr(
        f"make_date({day_col} div 10000, {day_col} div 100 % 100, {day_col} % 100)"
    )


def date_to_day(date_col: str) -> Column:
    """Convert a date to a ``yyyyMMdd`` integer."""
    return expr(
        f"year({date_col}) * 10000L + month({date_col}) * 100 + day({date_col})"
    )


def hour_start_ms(hour_col: str) -> Column:
    """Return the start of a valid ``yyyyMMddHH`` hour in epoch milliseconds."""
    midnight_ms = (
        unix_date(day_to_date(f"({hour_col} div 100)")).cast("bigint") * DAY_MS
    )
    return midnight_ms + expr(f"{hour_col} % 100 * {HOUR_MS}")


def digits_to_date(digits_col: str) -> Column:
    """Parse a digit string's ``yyyyMMdd`` prefix as a date; null if invalid."""
    iso = regexp_replace(digits_col, r"^(.{4})(..)(..).*", "$1-$2-$3")
    return when(length(digits_col) >= 8, iso.try_cast("date"))


def digits_to_ms(digits_col: str) -> Column:
    """Parse a digit string's ``yyyyMMddHHmmss`` prefix to epoch milliseconds; null if invalid."""
    iso = regexp_replace(
        digits_col, r"^(.{4})(..)(..)(..)(..)(..).*", "$1-$2-$3T$4:$5:$6Z"
    )
    return when(length(digits_col) >= 14, unix_millis(iso.try_cast("timestamp_ltz")))
