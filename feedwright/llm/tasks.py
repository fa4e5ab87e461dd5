"""Spark utilities shared by the operators: hash keys, broadcasts, distributed counts and spans."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    concat,
    crc32,
    length,
    lit,
    lpad,
    substr,
    transform,
    unhex,
    xxhash64,
    zip_with,
)

from feedwright.llm.words import SLICE_BYTES, slice_texts_by_bytes

Batches = Iterator[pa.RecordBatch]

_STRIPE_SIZE = 2**14


def fingerprint(*columns: Column | str) -> Column:
    """Hash the columns to a 128-bit key, as 64 bits would risk collisions over billions of rows."""
    halves = (lpad(F.hex(xxhash64(lit(seed), *columns)), 16, "0") for seed in (1, 2))
    return unhex(concat(*halves))


def is_in_fold(id_column: str, n_folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``n_folds`` is ``fold``. False for null ids."""
    return (crc32(col(id_column).cast("string")) % n_folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def remove_spans(content: Column, spans: Column) -> Column:
    """Return the bytes of ``content`` outside ``spans``, a sorted array of (start, end) byte offsets."""

    def concat_gaps(data: Column) -> Column:
        starts = concat(array(lit(0)), spans["end"])
        ends = concat(spans["start"], array(length(data)))
        gaps = zip_with(
            starts,
            ends,
            lambda start, end: substr(data, start + 1, end - start).cast("string"),
        )
        return array_join(gaps, "").cast("binary")

    return let(content.cast("binary"), concat_gaps)


def broadcast_object(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object from this package. Each Python worker unpickles it once and caches it."""
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(value)))


def map_texts(
    texts: Column | str,
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``function`` as an Arrow UDF to slices of up to ``max_bytes``, never splitting a text."""

    def apply_to_slices(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(batch[rows]) for rows in slice_texts_by_bytes(batch, max_bytes)]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on the column.
    return arrow_udf(apply_to_slices, result_type).asNondeterministic()(texts)


def distributed_bincount(
    df: DataFrame,
    iter_bin_indices: Callable[[Batches], Iterable[np.ndarray]],
    n_bins: int,
) -> np.ndarray:
    """Count how often ``iter_bin_indices`` yields each index below ``n_bins`` across all rows.

    Each task builds a partial histogram. These are summed on the executors in stripes (contiguous
    ranges of bins), so the driver collects a single histogram regardless of the number of tasks.
    """

    def count_partition(batches: Batches) -> Batches:
        histogram = np.zeros(n_bins, np.int64)
        for bin_idx in iter_bin_indices(batches):
            np.add.at(histogram, bin_idx, 1)
        yield _serialize_stripes(
            {
                start: histogram[start : start + _STRIPE_SIZE]
                for start in range(0, n_bins, _STRIPE_SIZE)
            }
        )

    def sum_stripes(batches: Batches) -> Batches:
        sums: dict[int, np.ndarray] = {}
        for start, counts in _deserialize_stripes(batches):
            sums[start] = sums.get(start, 0) + counts
        yield _serialize_stripes(sums)

    schema = "start bigint, width string, counts binary"
    stripes = (
        df.mapInArrow(count_partition, schema)
        .repartition("start")
        .mapInArrow(sum_stripes, schema)
    )
    totals = np.zeros(n_bins, np.int64)
    for start, counts in _deserialize_stripes(stripes.toArrow().to_batches()):
        totals[start : start + len(counts)] = counts
    return totals


def _serialize_stripes(stripes: dict[int, np.ndarray]) -> pa.RecordBatch:
    rows = [
        {"start": start, "width": dtype.str, "counts": counts.astype(dtype).tobytes()}
        for start, counts in stripes.items()
        if counts.any()
        for dtype in [np.min_scalar_type(counts.max())]
    ]
    schema = pa.schema(
        {"start": pa.int64(), "width": pa.string(), "counts": pa.binary()}
    )
    return pa.RecordBatch.from_pylist(rows, schema)


def _deserialize_stripes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for start, dtype, counts in zip(*batch.columns):
            yield start.as_py(), np.frombuffer(counts.as_py(), dtype.as_py()).astype(
                np.int64
            )


class _PickledPayload:
    """A wrapper around pickled bytes that unpickles as the original object."""

    def __init__(self, content: bytes) -> None:
        self._content = content

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._content,)
