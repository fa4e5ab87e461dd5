"""Output tables: day-partitioned tables with idempotent overwrites, and keyed upsert tables."""

from feedwright.sinks.day_table import CatalogDayTable, DayTable, FolderDayTable
from feedwright.sinks.keyed_table import KeyedTable
from feedwright.sinks.warehouse import Warehouse

__all__ = ["CatalogDayTable", "DayTable", "FolderDayTable", "KeyedTable", "Warehouse"]
