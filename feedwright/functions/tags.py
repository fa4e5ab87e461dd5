"""Parsers for delimited tag strings of the form ``code:id:name,code:id:name,...``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    coalesce,
    lit,
    regexp_extract_all,
)

# An entry is well-formed if it has exactly three fields, ignoring trailing colons.
_TAG_ENTRY_PATTERN = r"(?:\A|,)([^,:]*+):([^,:]*+):([^,:]++):*+(?=,|\z)"
_KIND, _ID, _NAME = 1, 2, 3


def tag_ids(tag: Column | str) -> Column:
    """Return the distinct ids of the well-formed entries, or an empty array for null input."""
    return array_distinct(_extract_tag_field(coalesce(tag, lit("")), _ID))


def tag_entries(tag: Column | str) -> Column:
    """Parse the well-formed entries into an array of ``(tag_kind, tag_id, tag_name)`` structs."""
    return arrays_zip(
        _extract_tag_field(tag, _KIND).alias("tag_kind"),
        _extract_tag_field(tag, _ID).alias("tag_id"),
        _extract_tag_field(tag, _NAME).alias("tag_name"),
    )


def _extract_tag_field(tag: Column | str, group: int) -> Column:
    return regexp_extract_all(tag, lit(_TAG_ENTRY_PATTERN), group)
