"""Literal arrays and DataFrames for job parameters, such as a report's required days and lines."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, DataType, StructType


def array_literal(values: Iterable[Any], element_type: DataType) -> Column:
    """Build a constant array column from a single JSON literal. Pass structs as tuples."""
    if isinstance(element_type, StructType):
        values = (dict(zip(element_type.names, value, strict=True)) for value in values)
    return from_json(lit(json.dumps(list(values))), ArrayType(element_type))


def literal_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Build a DataFrame from ``rows``. Unlike ``createDataFrame``, it starts no Python workers."""
    return spark.range(1, numPartitions=1).select(inline(array_literal(rows, schema)))
