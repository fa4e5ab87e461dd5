"""Resolve output tables and their storage locations by name."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from feedwright.sinks.day_table import CatalogDayTable, DayTable, FolderDayTable
from feedwright.sinks.keyed_table import KeyedTable
from feedwright.sinks.schemas import (
    APPENDED_TABLES,
    DAY_TABLES,
    KEYED_TABLES,
    TIME_KEYS,
)
from feedwright.workspace import new_staging_path


@dataclass(frozen=True)
class Warehouse:
    """The output tables of a deployment.

    Each table is stored at ``<folder>/<name>``, unless it is a day-partitioned table that
    ``tables`` maps to a catalog name.
    """

    spark: SparkSession
    folder: str
    tables: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared staging directory."""
        return cls(spark, new_staging_path(spark, "warehouse"))

    def day_table(self, name: str) -> DayTable:
        """Return the day-partitioned table ``name``."""
        if name in self.tables:
            return CatalogDayTable(self.spark, DAY_TABLES[name], self.tables[name])
        return FolderDayTable(self.spark, DAY_TABLES[name], self.path(name))

    def keyed_table(self, name: str) -> KeyedTable:
        """Return the upsert table ``name``."""
        keys, schema = KEYED_TABLES[name]
        return KeyedTable(
            self.spark, self.path(name), keys, schema, time_key=TIME_KEYS.get(name)
        )

    def appended(self, name: str) -> DataFrame:
        """Read the rows that a stream has committed to the append-only table ``name``."""
        schema = APPENDED_TABLES[name]
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .select(*schema.names)
        )

    def new_model_location(self, name: str) -> str:
        """Return a unique output path for a training run of the model ``name``."""
        return self.path(f"models/{name}/{uuid.uuid4().hex}")

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the warehouse directory."""
        return f"{self.folder}/{name}"
