"""Cogroup rows with the lists they reference, without exploding the lists.

Joining users to their items' lists duplicates a list for every user that references it. Instead,
rows are hashed into buckets (the ``lane`` column) with roughly equal key counts, and each bucket
receives one copy of every list it needs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from feedwright.operators.joins import hash_bucket
from feedwright.workspace import stage_and_measure

_MIN_KEYS_PER_BUCKET = 4_096
_MAX_KEYS_PER_BUCKET = 65_536


def map_with_lists(
    df: DataFrame,
    row_id: str,
    lists: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each bucket of ``df`` and the ``lists`` that its rows reference.

    Rows reference lists through their ``keys`` array, and ``lists`` has one row per ``key``. The
    bucket count scales with the input, so task memory depends only on the lengths of the lists.
    """
    df, n_keys = stage_and_measure(df, "lane-rows", "coalesce(sum(size(keys)), 0)")
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(
        math.ceil(n_keys / _MAX_KEYS_PER_BUCKET),
        min(n_keys // _MIN_KEYS_PER_BUCKET, parallelism),
        1,
    )
    bucket = hash_bucket([row_id], n_buckets).cast("int")
    bucket_keys = df.select(
        bucket.alias("to_lane"), explode("keys").alias("key")
    ).distinct()
    # Avoid broadcasting the lists: their size on disk is a poor estimate of their size in memory.
    bucketed_lists = (
        bucket_keys.hint("shuffle_hash")
        .join(lists, "key")
        .repartitionById(n_buckets, "to_lane")
    )
    bucketed_rows = df.withColumn("lane", bucket).repartitionById(n_buckets, "lane")
    cogrouped = bucketed_rows.groupBy("lane").cogroup(bucketed_lists.groupBy("to_lane"))
    return cogrouped.applyInArrow(lambda left, right: func(left, right), schema)


def flatten_arrays(arrays: pa.ChunkedArray) -> pa.Array:
    """Flatten a column of arrays into a single array."""
    return arrays.combine_chunks().flatten()


def iter_row_slices(arrays: pa.ChunkedArray) -> Iterator[slice]:
    """Iterate over each row's slice of ``flatten_arrays(arrays)``."""
    return (slice(start, end) for start, end in pairwise(_offsets(arrays).tolist()))


def list_bounds(
    rows: pa.Table, lists: pa.Table, column: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end offsets into ``flatten_arrays(lists[column])`` for each key in ``rows``.

    A key with no matching list gets an empty range.
    """
    offsets = _offsets(lists[column])
    matches = pc.index_in(flatten_arrays(rows["keys"]), lists["key"].combine_chunks())
    indices = matches.fill_null(len(lists)).to_numpy()
    return offsets[indices], offsets[np.minimum(indices + 1, len(lists))]


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, end)`` into a single array."""
    lengths = ends - starts
    shifts = (ends - lengths.cumsum()).repeat(lengths)
    return shifts + np.arange(len(shifts))


def _offsets(arrays: pa.ChunkedArray) -> np.ndarray:
    return np.append(0, pc.list_value_length(arrays).to_numpy().cumsum(dtype=np.int64))
