"""Column expressions for numeric parsing, division and score ordering.

Each parser validates the text with a regex before casting. A cast alone accepts more formats than
the feeds allow, and incurs the cost of an exception for every malformed value.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr, substring_index, when

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_NUMBER_PATTERN = _INTEGER_PATTERN + r"(?:\.[0-9]++)?"
_NONZERO_NUMBER_PATTERN = r"(?=[+-]?[0.]*+[1-9])" + _NUMBER_PATTERN
_DECIMAL_PATTERN = (
    r"[+-]?(?:Infinity|(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)"
)


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint; null if malformed or out of range."""
    return when(_matches_pattern(text, _INTEGER_PATTERN), text.try_cast("bigint"))


def parse_truncated(text: Column) -> Column:
    """Parse an integer with an optional fraction, truncating it to a bigint; null if invalid."""
    return when(_matches_pattern(text, _NUMBER_PATTERN), _parse_integer_part(text))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal with an optional exponent, or ``Infinity``, as a double; null if invalid."""
    return when(_matches_pattern(text, _DECIMAL_PATTERN), text.try_cast("double"))


def is_nonzero_number(text: Column) -> Column:
    """Return whether the text is a nonzero number (an integer with an optional fraction)."""
    return (
        _matches_pattern(text, _NONZERO_NUMBER_PATTERN)
        & _parse_integer_part(text).isNotNull()
    )


def ieee_divide(dividend: Column, divisor: Column) -> Column:
    """Divide with floating-point semantics: x/0 is signed infinity, 0/0 is NaN, nulls propagate."""
    return when(divisor == 0, dividend * math.inf).otherwise(dividend / divisor)


def rounded_score_desc(score: str) -> Column:
    """Sort by score descending, rounded to nine decimals so summation order cannot break ties."""
    return expr(f"rint({score} * 1e9)").desc()


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A[\x00-\x20]*+{pattern}[\x00-\x20]*+\z")


def _parse_integer_part(text: Column) -> Column:
    return substring_index(text, ".", 1).try_cast("bigint")
