"""Day-partitioned tables in which a rerun overwrites only its target partitions."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from feedwright.days import Days, parse_days
from feedwright.files import Folder
from feedwright.session import settings

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


class DayTable(ABC):
    """A table partitioned by ``stat_date``, which is the last column of its schema."""

    def __init__(self, spark: SparkSession, schema: StructType) -> None:
        self.spark = spark
        self.schema = schema

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the table, optionally filtered to ``days``."""
        df = self._scan()
        return (
            df if days is None else df.filter(col("stat_date").isin(parse_days(days)))
        )

    def replace_days(self, df: DataFrame, days: Days) -> int:
        """Overwrite ``days`` with the matching rows of ``df`` and return the written row count.

        Columns are matched by name, and the table is created if it does not exist. Spark replaces
        partitions only after the whole write succeeds, so a failed rerun preserves existing data.
        """
        target_days = parse_days(days)
        self.create_if_absent()
        observation = Observation()
        self._overwrite_days_in(
            df.to(self.schema)
            .filter(col("stat_date").isin(target_days))
            .observe(
                observation,
                expr("count(*) AS rows"),
                expr("collect_set(stat_date) AS days"),
            )
        )
        metrics = observation.get
        # Dynamic overwrite skips partitions with no incoming rows, so clear those explicitly.
        for day in sorted(set(target_days) - set(metrics["days"])):
            self._clear(day)
        return metrics["rows"]

    def _no_rows(self) -> DataFrame:
        columns = [
            lit(None).cast(field.dataType).alias(field.name)
            for field in self.schema[:-1]
        ]
        return self.spark.range(0).select(*columns)

    @abstractmethod
    def _scan(self) -> DataFrame:
        """Read all partitions."""

    @abstractmethod
    def create_if_absent(self) -> None:
        """Create the table if needed, so it is readable even if nothing is written to it."""

    @abstractmethod
    def _overwrite_days_in(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``."""

    @abstractmethod
    def _clear(self, day: int) -> None:
        """Remove all rows from the partition for ``day``."""


class FolderDayTable(DayTable):
    """A Parquet directory with one ``stat_date=<day>`` partition per day."""

    def __init__(self, spark: SparkSession, schema: StructType, location: str) -> None:
        super().__init__(spark, schema)
        self.location = location
        self._folder = Folder(spark, location)

    def _scan(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.location)

    def create_if_absent(self) -> None:
        self._folder.create()

    def _overwrite_days_in(self, df: DataFrame) -> None:
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.location, mode="overwrite", partitionBy="stat_date")

    def _clear(self, day: int) -> None:
        partition = f"stat_date={day}"
        if self._folder.has(partition):
            self._no_rows().write.parquet(
                f"{self.location}/{partition}", mode="overwrite"
            )


class CatalogDayTable(DayTable):
    """A table in the session's catalog. New ones are Parquet; existing ones keep their format."""

    def __init__(self, spark: SparkSession, schema: StructType, name: str) -> None:
        super().__init__(spark, schema)
        self.name = name

    def _scan(self) -> DataFrame:
        return self.spark.read.table(self.name)

    def create_if_absent(self) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.schema.toDDL()}) "
            "USING parquet PARTITIONED BY (stat_date)",
            args={"name": self.name},
        )

    def _overwrite_days_in(self, df: DataFrame) -> None:
        overwrite_conf = {
            _OVERWRITE_MODE: "dynamic",
            "hive.exec.dynamic.partition.mode": "nonstrict",
        }
        with settings(self.spark, overwrite_conf):
            df.select(*self._scan().columns).write.insertInto(self.name, overwrite=True)

    def _clear(self, day: int) -> None:
        nulls = ", ".join("NULL" for _ in self.schema[:-1])
        with settings(self.spark, {_OVERWRITE_MODE: "static"}):
            self.spark.sql(
                f"INSERT OVERWRITE TABLE IDENTIFIER(:name) PARTITION (stat_date = {day}) "
                f"SELECT {nulls} WHERE false",
                args={"name": self.name},
            )
