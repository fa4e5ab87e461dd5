"""Resolve input table locations and read them with partition pruning."""

from __future__ import annotations

import json
from collections.abc import Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamReader

from feedwright.days import Days, day_range, parse_days
from feedwright.files import Folder
from feedwright.session import settings
from feedwright.sources.schemas import HOUR_COLUMNS, INPUT_SCHEMAS

_TABLES_SETTING = "spark.feedwright.tables"


def catalog_tables(
    spark: SparkSession, tables: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Make jobs and built-in queries read these inputs from the catalog within a ``with`` block."""
    return settings(spark, {_TABLES_SETTING: json.dumps(dict(tables))})


class MissingColumnsError(ValueError):
    """Raised when an input table is missing required columns."""


@dataclass(frozen=True)
class Feeds:
    """The input tables of a deployment.

    A table is read from ``<folder>/<name>.parquet`` (a single file or a partitioned directory),
    unless ``tables`` maps its name to a catalog name or ``paths`` to another location. With
    ``strict``, every read first validates that the declared columns exist. ``filters`` applies a
    row predicate per table, for example to prevent data leakage in a backtest.
    """

    spark: SparkSession
    folder: str
    tables: Mapping[str, str] = field(default_factory=dict)
    paths: Mapping[str, str] = field(default_factory=dict)
    strict: bool = False
    filters: Mapping[str, Column] = field(default_factory=dict)

    def __post_init__(self) -> None:
        session_tables = json.loads(self.spark.conf.get(_TABLES_SETTING, "{}"))
        object.__setattr__(self, "tables", {**session_tables, **self.tables})

    def is_single_file(self, name: str) -> bool:
        """Return whether ``name`` is a single file rather than a directory or catalog table."""
        return name not in self.tables and Folder(self.spark, self.path(name)).is_file()

    def read(self, name: str) -> DataFrame:
        """Read the table ``name`` with its declared schema."""
        return self._load(self.spark.read, name, self.path(name))

    def stream(self, name: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Read the table ``name`` as a file stream, oldest files first."""
        reader = self.spark.readStream
        if max_files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        path = self.path(name)
        if self.is_single_file(name):
            # Spark only streams directories and globs, so build a glob matching just this file.
            path = f"{path[:-1]}[{path[-1]}]"
        return self._load(reader, name, path)

    def log(self, days: Days | None = None, name: str = "action_log") -> DataFrame:
        """Read an event feed, optionally filtered to the hourly partitions of ``days``."""
        df = self.read(name)
        if days is None:
            return df
        target_days = parse_days(days)
        hour_col = HOUR_COLUMNS[name]
        if not target_days:
            return df.filter("false")
        # A range predicate prunes partitions, and also row groups when the hour is a data column.
        df = df.filter(
            col(hour_col).between(target_days[0] * 100, target_days[-1] * 100 + 99)
        )
        if target_days != day_range(target_days[0], target_days[-1]):
            df = df.filter(expr(f"{hour_col} div 100").isin(target_days))
        return df

    def logged_hours(
        self, days: Days | None = None, name: str = "action_log"
    ) -> list[int]:
        """List the hours for which an event feed has rows. Reads the partition column only."""
        hours = self.log(days, name).select(HOUR_COLUMNS[name]).distinct()
        return sorted(hour for (hour,) in hours.collect())

    def logged_days(
        self, days: Days | None = None, name: str = "action_log"
    ) -> list[int]:
        """List the days for which an event feed has rows."""
        return sorted({hour // 100 for hour in self.logged_hours(days, name)})

    def logged_rows(self, days: Days | None = None) -> dict[int, int]:
        """Count action log rows per day. Reads the partition column only."""
        return dict(self.log(days).groupBy(expr("stat_date div 100")).count().collect())

    def calendar_days(self) -> list[int]:
        """List every day in the action log's date range, including days without rows."""
        days = self.logged_days()
        return day_range(days[0], days[-1]) if days else []

    def item_days(self) -> list[int]:
        """List the days on which item updates arrived. Reads the partition column only."""
        days = self.read("item_info").select("stat_date").distinct()
        return sorted(day for (day,) in days.collect())

    def check(self, *names: str) -> None:
        """Raise if a table is missing declared columns, which a read would fill with nulls."""
        for name in names:
            reader = self.spark.read
            if name in self.tables:
                actual_columns = reader.table(self.tables[name]).columns
            else:
                actual_columns = reader.parquet(self.path(name)).columns
            normalized_columns = {column.lower() for column in actual_columns}
            missing = [
                column
                for column in INPUT_SCHEMAS[name].names
                if column not in normalized_columns
            ]
            if missing:
                raise MissingColumnsError(f"{name} lacks columns: {', '.join(missing)}")

    def path(self, name: str) -> str:
        """Return the Parquet path of the table ``name``."""
        return self.paths.get(name, f"{self.folder}/{name}.parquet")

    def _load(
        self, reader: DataFrameReader | DataStreamReader, name: str, path: str
    ) -> DataFrame:
        schema = INPUT_SCHEMAS[name]
        if self.strict:
            self.check(name)
        if name in self.tables:
            columns = [col(column.name).cast(column.dataType) for column in schema]
            df = reader.table(self.tables[name]).select(*columns)
        else:
            df = reader.schema(schema).parquet(path)
        return df.filter(self.filters[name]) if name in self.filters else df
