"""Measures and report line helpers shared across reports."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, try_divide, when

from feedwright import rules
from feedwright.datatypes import BIGINT, TEXT, record
from feedwright.operators.literals import literal_dataframe


def count_engagement() -> list[Column]:
    """Return aggregate expressions that count ``exposures`` and ``clicks``."""
    return [
        expr("count_if(is_exposure) AS exposures"),
        expr("count_if(is_click) AS clicks"),
    ]


def sum_counts(*columns: str) -> list[Column]:
    """Return a sum expression for each count column, keeping its name and defaulting to 0."""
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in columns]


def click_rate() -> Column:
    """Return ``clicks`` divided by ``exposures``, or null if there are no exposures."""
    return try_divide("clicks", "exposures")


def day_total() -> Column:
    """Return the daily window sum of ``row_count``, for pre-aggregated, low-cardinality data."""
    return F.sum("row_count").over(Window.partitionBy("stat_date"))


def line_names(algorithms: Sequence[str]) -> list[str]:
    """Return the report line names: the deduplicated recommenders, then the app total."""
    if rules.WHOLE_APP in algorithms:
        raise ValueError(
            f"{rules.WHOLE_APP!r} names the total and cannot be a recommender"
        )
    return [*dict.fromkeys(algorithms), rules.WHOLE_APP]


def explode_report_lines(df: DataFrame, algorithms: Sequence[str]) -> DataFrame:
    """Explode each row by line ``name``: the app total, plus its ``algo`` if in ``algorithms``."""
    algo, app = col("algo"), lit(rules.WHOLE_APP)
    lines = when(algo.isin(list(algorithms)), array(algo, app)).otherwise(array(app))
    return df.withColumn("name", explode(lines))


def placeholder_lines(
    spark: SparkSession, days: Sequence[int], algorithms: Sequence[str]
) -> DataFrame:
    """Build a placeholder row for every combination of ``stat_date`` and ``name``.

    Union these in before aggregating to retain report lines that have no traffic.
    """
    lines = product(days, line_names(algorithms))
    return literal_dataframe(spark, lines, record(stat_date=BIGINT, name=TEXT))
