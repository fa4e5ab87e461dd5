"""Pack tokenised documents into fixed-capacity training sequences.

``tokenize_into_pieces`` tokenises and splits documents, ``pack_pieces`` assigns each piece to a
sequence, and ``assemble_sequences`` builds the sequences. Only a histogram of at most
``LENGTH_BUCKETS`` rows is collected to the driver.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    expr,
    least,
    lit,
    rpad,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from feedwright.llm.arrays import (
    to_binary_array,
    sizes_to_parent_indices,
    concat_ranges,
)
from feedwright.llm.cutting_stock import PackingPlan, plan_bins
from feedwright.llm.tasks import Batches, broadcast_object
from feedwright.llm.tokens import Encoder
from feedwright.llm.words import split_batches_by_bytes
from feedwright.operators.literals import literal_dataframe
from feedwright.operators.ranking import with_rank
from feedwright.workspace import stage

MAX_SEQUENCE_LENGTH = 2048
# Lengths are rounded up into this many buckets, wasting 1/512 of a sequence per piece on average.
LENGTH_BUCKETS = 256

_TOKENIZE_BATCH_BYTES = 4 * 2**20
_SLOT_RUNS_SCHEMA = (
    "size bigint, first_rank bigint, bins bigint, per_bin bigint, first_bin bigint"
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id`` and split after every ``capacity`` tokens.

    Each piece has ``doc_id``, ``start`` (its token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` as little-endian unsigned 32-bit integers. A document that fits in
    one sequence is not split. Null or empty text produces only ``end_id``. Every row is treated as
    a document, even if its id is null or duplicated. Other columns are ignored.
    """
    encoder = broadcast_object(docs.sparkSession, Encoder(tokenizer_file))

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, _TOKENIZE_BATCH_BYTES):
            ids, token_counts = encoder.value.encode(batch["text"])
            ids = np.insert(ids, np.cumsum(token_counts), end_id)
            token_counts = token_counts + 1
            piece_counts = -(-token_counts // capacity)
            doc_indices = sizes_to_parent_indices(piece_counts)
            starts = concat_ranges(0, piece_counts) * capacity
            lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": token_counts[doc_indices],
                    "ids": to_binary_array(ids.astype("<u4", copy=False), lengths),
                }
            )

    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize_batches,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, aiming for the fewest sequences.

    A ``length`` outside 1 to ``capacity`` raises ``ValueError``. A linear program over the length
    histogram decides how many sequences use each packing pattern. Pieces are then ranked by length
    bucket, and each rank maps to a slot in one of those sequences. Ties are broken by a hash of the
    row, which also interleaves the sources. All columns are preserved, except that existing
    ``sequence_id`` and ``offset`` columns are replaced. Empty input produces no rows.
    """
    bucket_width = -(-capacity // LENGTH_BUCKETS)
    num_buckets = capacity // bucket_width
    pieces = pieces.drop("sequence_id", "offset")
    length = col("length")
    bucket = when(
        length.between(1, capacity),
        least(ceil(length / bucket_width), lit(num_buckets)),
    )
    bucketed = stage(
        pieces.select(bucket.alias("size"), struct("*").alias("piece")), "pieces"
    )

    histogram = dict(bucketed.groupBy("size").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    demand = np.array(
        [histogram.get(bucket + 1, 0) for bucket in range(num_buckets)], np.int64
    )
    slot_runs = literal_dataframe(
        pieces.sparkSession,
        _build_slot_runs(plan_bins(demand)),
        StructType.fromDDL(_SLOT_RUNS_SCHEMA),
    )

    ranked = with_rank(bucketed, [], ["size", xxhash64("piece")])
    assigned = (
        ranked.join(broadcast(slot_runs), "size")
        .filter("rank >= first_rank AND rank < first_rank + bins * per_bin")
        .withColumn("bin", expr("first_bin + (rank - first_rank) div per_bin"))
    )
    cumulative_length = F.sum("piece.length").over(
        Window.partitionBy("bin").orderBy(desc("rank"))
    )
    assigned = assigned.select(
        "piece", "bin", (cumulative_length - col("piece.length")).alias("offset")
    )
    return assigned.select("piece.*", col("bin").alias("sequence_id"), "offset")


def assemble_sequences(
    packed_pieces: DataFrame, pad_id: int, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``doc_ids`` and piece ``lengths``.

    ``ids`` is padded to ``capacity`` with ``pad_id``, unless the token count is a power of two.
    """
    parts = array_sort(collect_list(struct("offset", "doc_id", "length", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("n")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    padded_length = when(bit_count("n") == 1, col("n")).otherwise(capacity)
    padding = lit(pad_id.to_bytes(4, "little"))
    return sequences.select(
        "sequence_id",
        rpad(ids, (4 * padded_length).cast("int"), padding).alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    )


def _build_slot_runs(plan: PackingPlan) -> list[tuple[int, ...]]:
    """Map rank ranges to bins, with one run per (pattern, size) pair, ordered by size."""
    slots, first_bin = [], 0
    for pattern, num_bins in plan:
        for size_index in np.flatnonzero(pattern).tolist():
            slots.append(
                (size_index + 1, first_bin, num_bins, int(pattern[size_index]))
            )
        first_bin += num_bins
    runs, rank = [], 1
    for size, first_bin, num_bins, per_bin in sorted(slots):
        runs.append((size, rank, num_bins, per_bin, first_bin))
        rank += num_bins * per_bin
    return runs
