"""Input tables, read with declared schemas from Parquet directories or the catalog."""

from feedwright.sources.feeds import Feeds, MissingColumnsError, catalog_tables

__all__ = ["Feeds", "MissingColumnsError", "catalog_tables"]
