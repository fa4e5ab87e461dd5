"""Optimizer hints for cases where Spark cannot estimate expression cost or output cardinality."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedwright.session import shuffle_partitions


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Return the same rows with predicate pushdown blocked for ``columns``.

    Spark pushes a filter below a projection by inlining the projected expressions, so a map lookup
    or regular expression is re-evaluated for every condition. Filters on a generator's output are
    never pushed down. Filters on other columns still reach the scan.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.selectExpr(*other_columns, f"inline(array(struct({', '.join(columns)})))")


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys`` across all shuffle partitions, ahead of a high fan-out step.

    Otherwise Spark sizes tasks by their input and would run the step in only a few. It skips the
    repartition if ``df`` was last shuffled by the same keys, so stage it first in that case.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)
