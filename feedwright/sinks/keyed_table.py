"""Upserts on plain Parquet, for merges and streams that must not rewrite the whole table."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, lit, rank
from pyspark.sql.types import StructType

from feedwright.datatypes import BIGINT, BOOLEAN, record
from feedwright.days import DAY_MS
from feedwright.files import Folder, Journal
from feedwright.operators.joins import estimated_bytes, prefilter_by_key_hash
from feedwright.session import broadcast_limit

DELETED_COLUMN = "deleted"


class KeyedTable:
    """A merge-on-read Parquet table that resolves each key to its latest commit.

    A commit writes only the changed keys to a new directory, then records that directory in the
    journal. Readers cannot see it until then, so an interrupted commit has no effect.
    Keys must be non-null. A key may have several rows (e.g. a ranked list), replaced together.

    Once ``fold_after`` directories accumulate at one level, they are compacted into one at the next
    level. This keeps read and write amplification logarithmic in the number of commits.

    If ``time_key`` names a key column in epoch milliseconds, each directory is partitioned by the
    day derived from it.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        schema: StructType,
        fold_after: int = 8,
        time_key: str | None = None,
    ) -> None:
        if fold_after < 2:
            raise ValueError("fold_after must be at least 2")
        self.spark = spark
        self.location = location
        self.keys = list(keys)
        self.columns = schema.names
        self._fold_after = fold_after
        self._day = expr(f"{time_key} div {DAY_MS}") if time_key else None
        self._file_schema = StructType(
            [*schema, *record(deleted=BOOLEAN, commit_number=BIGINT)]
        )
        self._journal = Journal(spark, f"{location}/journal")

    def read(self) -> DataFrame:
        """Read the current snapshot.

        The oldest directory holds most rows. It is only anti-joined against the keys changed since,
        which needs no shuffle while those are few. Day partitions present in only one directory
        need no shuffle either.
        """
        directories = self.live_folders()
        if len(directories) < 2:
            return self._current(directories)
        if self._day is None:
            return self._merged(directories)
        dirs_per_day = Counter(
            day for name in directories for day in self._days_in(name)
        )
        overlapping_days = [day for day, count in dirs_per_day.items() if count > 1]
        non_overlapping_df = self._visible(
            self._scan(directories, sorted(dirs_per_day.keys() - overlapping_days))
        )
        return (
            self._merged(directories, overlapping_days).unionByName(non_overlapping_df)
            if overlapping_days
            else non_overlapping_df
        )

    def live_folders(self) -> list[str]:
        """List the active data directories; a retention job may delete any other ``rows-*``."""
        return [name for name, _ in self._journal.latest()[1].get("folders", [])]

    def bookmark(self) -> Any:
        """Return the progress marker that the writer stored with its last commit."""
        return self._journal.latest()[1].get("bookmark")

    def upsert(self, changes: DataFrame, bookmark: Any = None) -> None:
        """Replace the rows of every key in ``changes``; a true ``deleted`` column removes a key."""
        last_commit, state = self._journal.latest()
        if DELETED_COLUMN not in changes.columns:
            changes = changes.withColumn(DELETED_COLUMN, lit(False))
        commit_dir = self._write(
            changes.withColumn("commit_number", lit(last_commit + 1))
        )
        directories = self._fold([*state.get("folders", []), (commit_dir, 0)])
        self._journal.publish(
            last_commit + 1, {"folders": directories, "bookmark": bookmark}
        )

    def merge(
        self,
        updates: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        bookmark: Any = None,
    ) -> None:
        """Combine ``updates`` with the existing rows for the same keys and upsert the result.

        ``combine`` receives the union of existing and incoming rows and returns the replacement
        rows. ``updates`` must already be in that combined form. See ``rows_of`` for scan pruning.
        """
        if not self.live_folders():
            self.upsert(updates, bookmark)
            return
        updates.persist()
        try:
            self.upsert(combine(self.rows_of(updates).unionByName(updates)), bookmark)
        finally:
            updates.unpersist()

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``.

        Only the day partitions of those keys are read. The scan is then prefiltered by key hash
        to avoid shuffling unrelated rows.
        """
        return self._current(self.live_folders(), only=keys_df.select(*self.keys))

    def _days_in(self, directory: str) -> list[int]:
        names = Folder(self.spark, f"{self.location}/{directory}").names()
        return [
            int(name.removeprefix("day=")) for name in names if name.startswith("day=")
        ]

    def _merged(
        self, directories: list[str], days: list[int] | None = None
    ) -> DataFrame:
        base_df = self._scan(directories[:1], days)
        delta_df = self._scan(directories[1:], days)
        if estimated_bytes(delta_df) > max(
            broadcast_limit(self.spark), estimated_bytes(base_df)
        ):
            # Avoid shuffling a large delta twice: once for ranking and once for the anti join.
            return self._visible(self._latest(base_df.union(delta_df)))
        latest_changes = self._latest(delta_df) if len(directories) > 2 else delta_df
        return self._visible(
            latest_changes.unionByName(base_df.join(delta_df, self.keys, "left_anti"))
        )

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.filter(~col(DELETED_COLUMN)).select(*self.columns)

    def _scan(self, directories: list[str], days: list[int] | None = None) -> DataFrame:
        if days is not None:
            directories = [f"{name}/day={day}" for name in directories for day in days]
            directories = list(
                filter(Folder(self.spark, self.location).has, directories)
            )
        reader = self.spark.read.schema(self._file_schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(f"{self.location}/{name}" for name in directories))

    def _scan_keys(self, directories: list[str], keys_df: DataFrame) -> DataFrame:
        days = None
        if self._day is not None:
            days = [day for (day,) in keys_df.select(self._day).distinct().collect()]
        typed_keys = keys_df.to(
            StructType([self._file_schema[name] for name in self.keys])
        )
        candidates = prefilter_by_key_hash(
            self._scan(directories, days), typed_keys, self.keys
        )
        return candidates.join(keys_df, self.keys, "left_semi")

    def _current(
        self, directories: list[str], only: DataFrame | None = None
    ) -> DataFrame:
        return self._visible(self._newest(directories, only))

    def _newest(
        self, directories: list[str], only: DataFrame | None = None
    ) -> DataFrame:
        df = (
            self._scan(directories)
            if only is None
            else self._scan_keys(directories, only)
        )
        return self._latest(df) if len(directories) > 1 else df

    def _latest(self, df: DataFrame) -> DataFrame:
        commit_rank = rank().over(
            Window.partitionBy(*self.keys).orderBy(desc("commit_number"))
        )
        return (
            df.withColumn("recency", commit_rank).filter("recency = 1").drop("recency")
        )

    def _fold(self, directories: list[tuple[str, int]]) -> list[tuple[str, int]]:
        older_dirs = directories[: -self._fold_after]
        recent_dirs = directories[-self._fold_after :]
        levels = {level for _, level in recent_dirs}
        if len(recent_dirs) < self._fold_after or len(levels) > 1:
            return directories
        compacted_df = self._newest([name for name, _ in recent_dirs])
        if not older_dirs:
            # Tombstones are only needed to mask rows in older directories.
            compacted_df = compacted_df.filter(~col(DELETED_COLUMN))
        return self._fold([*older_dirs, (self._write(compacted_df), levels.pop() + 1)])

    def _write(self, df: DataFrame) -> str:
        name = f"rows-{uuid.uuid4().hex}"
        df = df.to(self._file_schema)
        location = f"{self.location}/{name}"
        if self._day is None:
            df.write.parquet(location)
        else:
            rebalanced_df = df.withColumn("day", self._day).hint("rebalance", "day")
            rebalanced_df.write.parquet(location, partitionBy="day")
        return name
