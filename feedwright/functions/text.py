"""Column expressions that normalize ids, names and timestamp strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    lit,
    lower,
    regexp_replace,
    substring,
    when,
)

_TRIM_CHARS = "".join(map(chr, range(ord(" ") + 1)))


def trim(text: Column | str) -> Column:
    """Strip spaces and control characters (up to U+0020); Spark's ``trim`` strips spaces only."""
    text = col(text) if isinstance(text, str) else text
    # Fast path: few values are padded, and checking both ends is much cheaper than btrim.
    is_trimmed = (text >= "!") & (substring(text.cast("binary"), -1, 1) >= b"!")
    return when(is_trimmed, text).otherwise(btrim(text, lit(_TRIM_CHARS)))


def digits(text: Column | str) -> Column:
    """Keep only ASCII digits, so timestamps in different formats can be compared."""
    return regexp_replace(text, "[^0-9]+", "")


def hardware_id(text: Column | str) -> Column:
    """Normalize an Android or iOS device id by trimming and lowercasing it."""
    return lower(trim(text))


def is_real_id(text: Column) -> Column:
    """Return false for empty ids and the zeros-and-hyphens placeholders shared by many devices."""
    return text.rlike("[^0-]")
