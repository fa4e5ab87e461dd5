"""Remove long substrings that occur more than once in a corpus (based on Lee et al., 2022).

A single index of the whole corpus would not fit on one machine, and per-partition indexes would
miss repeats across partitions. Texts are therefore split into segments, and segments that may share
a substring are shuffled to the same shard. Each shard builds a run-length index and streams its
matching statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    length,
    lit,
    sort_array,
    struct,
)

from feedwright.llm.arrays import (
    iter_chunk_slices,
    get_bytes_and_offsets,
    run_start_mask,
)
from feedwright.llm.run_index import RunLengthIndex
from feedwright.llm.segments import MIN_ANCHOR_BYTES, split_into_segments
from feedwright.llm.tasks import Batches, fingerprint, remove_spans
from feedwright.llm.words import split_batches_by_bytes
from feedwright.operators.hints import repartition_by_keys
from feedwright.workspace import stage, stage_and_measure

# Maximum distinct segments per anchor in a shard; larger buckets are re-split with longer anchors.
BUCKET_SEGMENTS = 512
SHARD_BYTES = 2**18


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = 200, *, bucket_segments: int = BUCKET_SEGMENTS
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs elsewhere.

    For each row of ``doc_id`` and ``text``, returns ``doc_id``, ``n_bytes``, ``spans`` (the maximal
    removed ranges, as start and end UTF-8 byte offsets) and ``kept`` (the remaining bytes). A span
    boundary may split a multi-byte character. All occurrences are removed, including overlapping
    ones and those within a single text, but matches never cross document boundaries.

    Null text is treated as empty. Every row is a separate document, so duplicate rows match each
    other; ids may be null or non-unique. Other columns are ignored.
    """
    if min_length < MIN_ANCHOR_BYTES:
        raise ValueError(f"repeats must be at least {MIN_ANCHOR_BYTES} bytes long")
    text = coalesce("text", lit("")).cast("binary")
    keyed_docs = docs.select(
        "doc_id", fingerprint("doc_id", text).alias("doc"), text.alias("text")
    )

    anchor_lengths = sorted(
        {max(min_length * sixths // 6, MIN_ANCHOR_BYTES) for sixths in (2, 5, 6)}
    )
    span_dfs = []
    passages = keyed_docs.selectExpr("doc", "0 AS origin", "text")
    for anchor_length in anchor_lengths:
        segments = _find_shared_segments(passages, min_length, anchor_length)
        variants = _deduplicate_segments(segments)
        span_dfs.append(_get_duplicate_spans(segments, variants))
        # The last anchor covers the whole window, so its segments can differ only in length.
        max_bucket_size = min_length if anchor_length == min_length else bucket_segments
        candidates, num_skewed = stage_and_measure(
            _with_text(
                _find_partial_match_candidates(variants, max_bucket_size), passages
            ),
            "passages",
            "count_if(crowded)",
        )
        span_dfs.append(
            _find_long_matches(candidates.filter("NOT crowded"), min_length)
        )
        if not num_skewed:
            break
        passages = candidates.filter("crowded").selectExpr(
            "doc", "start AS origin", "text"
        )

    spans = _merged(reduce(DataFrame.unionByName, span_dfs))
    docs_with_spans = keyed_docs.join(
        spans.hint("shuffle_hash"), "doc", "left"
    ).withColumn("spans", coalesce("spans", array()))
    return docs_with_spans.select(
        "doc_id",
        length("text").cast("bigint").alias("n_bytes"),
        "spans",
        remove_spans(col("text"), col("spans")).alias("kept"),
    )


def _find_shared_segments(
    passages: DataFrame, window_length: int, anchor_length: int
) -> DataFrame:
    """Return the segments that share an anchor with another segment, without their text."""

    def segment_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches):
            batch_segments = split_into_segments(
                *get_bytes_and_offsets(batch["text"]), window_length, anchor_length
            )
            base_offsets = batch["origin"].to_numpy()[batch_segments.text]
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(batch_segments.text),
                    "origin": base_offsets,
                    "start": (base_offsets + batch_segments.start).astype(np.int32),
                    "length": batch_segments.length.astype(np.int32),
                    "anchor": batch_segments.anchor.view(np.int64),
                    "digest": batch_segments.digest.view(np.int64),
                }
            )

    schema = (
        "doc binary, origin int, start int, length int, anchor bigint, digest bigint"
    )
    segments = stage(passages.mapInArrow(segment_batches, schema), "segments")
    shared_anchors = stage(
        segments.groupBy("anchor").count().filter("count > 1").drop("count"), "anchors"
    )
    return stage(
        segments.join(shared_anchors.hint("shuffle_hash"), "anchor", "left_semi"),
        "segments",
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Return one row per distinct segment (variant), with its occurrence count in ``copies``."""
    first_location = F.min(struct("doc", "origin", "start", "length")).alias("place")
    deduplicated = segments.groupBy("anchor", "digest").agg(
        count("*").alias("copies"), first_location
    )
    return stage(
        deduplicated.select("anchor", "digest", "copies", "place.*"), "variants"
    )


def _get_duplicate_spans(segments: DataFrame, variants: DataFrame) -> DataFrame:
    """Return the spans of all segments that have an exact duplicate."""
    repeated_variants = variants.filter("copies > 1").hint("shuffle_hash")
    duplicates = segments.join(repeated_variants, ["anchor", "digest"], "left_semi")
    return duplicates.selectExpr("doc", "start", "start + length AS end")


def _find_partial_match_candidates(
    variants: DataFrame, bucket_segments: int
) -> DataFrame:
    """Return the variants in anchor buckets where one segment may partially match another."""
    buckets = (
        variants.groupBy("anchor")
        .agg(count("*").alias("variants"), F.min("copies").alias("fewest"))
        .filter("variants > 1 AND fewest = 1")
        .select("anchor", (col("variants") > bucket_segments).alias("crowded"))
    )
    return variants.join(stage(buckets, "buckets").hint("shuffle_hash"), "anchor")


def _with_text(segments: DataFrame, passages: DataFrame) -> DataFrame:
    """Add each segment's bytes as ``text``, reading each passage only once."""
    segments_by_passage = segments.groupBy("doc", "origin").agg(
        collect_list(struct("anchor", "crowded", "start", "length")).alias("wanted")
    )
    substrings_expr = """
        inline(transform(array(text), whole -> transform(wanted, part -> struct(
            part.anchor AS anchor,
            part.crowded AS crowded,
            part.start AS start,
            substr(whole, part.start - origin + 1, part.length) AS text
        )))[0])
    """
    extracted = passages.join(
        segments_by_passage.hint("shuffle_hash"), ["doc", "origin"]
    ).selectExpr("doc", substrings_expr)
    # Duplicate input rows share a join key, so each of them emits the same segment.
    return extracted.distinct()


def _find_long_matches(segments: DataFrame, min_length: int) -> DataFrame:
    def find_match_spans(batches: Batches) -> Batches:
        for shard in _iter_shards(batches):
            data, offsets = get_bytes_and_offsets(shard["text"])
            segment_indices, starts, ends = RunLengthIndex(
                data, np.diff(offsets)
            ).long_matches(min_length)
            base_offsets = shard["start"].to_numpy()[segment_indices]
            yield pa.record_batch(
                {
                    "doc": shard["doc"].take(segment_indices),
                    "start": (base_offsets + starts).astype(np.int32),
                    "end": (base_offsets + ends).astype(np.int32),
                }
            )

    partitioned = repartition_by_keys(
        segments.drop("crowded"), "anchor"
    ).sortWithinPartitions("anchor")
    return partitioned.mapInArrow(find_match_spans, "doc binary, start int, end int")


def _iter_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch anchor-sorted rows into shards of about ``SHARD_BYTES`` without splitting anchors."""
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        bucket_starts = np.flatnonzero(run_start_mask(rows["anchor"].to_numpy()))
        bucket_sizes = np.add.reduceat(
            pc.binary_length(rows["text"]).to_numpy(), bucket_starts
        )
        *complete_chunks, last_chunk = iter_chunk_slices(bucket_sizes, SHARD_BYTES)
        for chunk in complete_chunks:
            yield rows[bucket_starts[chunk.start] : bucket_starts[chunk.stop]]
        remainder = rows[bucket_starts[last_chunk.start] :]
    if remainder is not None:
        yield remainder


def _merged(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into a sorted ``spans`` array."""
    doc_window = Window.partitionBy("doc").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy("doc", "start")
        .agg(F.max("end").alias("end"))
        .withColumn("gap", col("start") > prev_max_end)
        .withColumn("span", count_if("gap").over(doc_window))
        .groupBy("doc", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )
