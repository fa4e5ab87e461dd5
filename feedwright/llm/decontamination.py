"""Detect benchmark contamination in training documents, using one FM-index per corpus shard.

Documents are never shuffled: the benchmark is broadcast and each task indexes its own partition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    flatten,
    get,
    lit,
    octet_length,
    struct,
    transform,
    zip_with,
)

from feedwright.llm.arrays import (
    HashIndex,
    distinct,
    distinct_pairs,
    to_list_array,
    merge_spans,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
)
from feedwright.llm.fm_index import FMIndex
from feedwright.llm.suffixes import SEPARATOR
from feedwright.llm.tasks import let, map_texts, broadcast_object, remove_spans
from feedwright.llm.words import LETTERS_AND_DIGITS, chain, split_words
from feedwright.operators.joins import hash_bucket
from feedwright.workspace import stage

WINDOW_WORDS = 13
SHARD_BYTES = 4 * 2**20
PART_BYTES = 16 * 2**20

_SPAN_SCHEMA = "struct<first_word: int, end_word: int, start: int, end: int>"
_OVERLAP_SCHEMA = (
    f"struct<n_words: bigint, item_ids: array<string>, spans: array<{_SPAN_SCHEMA}>>"
)


def with_overlap(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    min_percent: int = 5,
    *,
    output: str = "overlap",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add a struct column ``output`` describing the overlap of each ``text`` with the benchmark.

    Words are runs of letters, digits and non-ASCII characters, with ASCII lowercasing. A phrase is
    ``ngram_size`` consecutive words of a benchmark item, or the whole item if it is shorter. A
    document word matches if it is part of a phrase occurrence. The struct has ``n_words``,
    ``n_hit`` (matched words), ``item_ids`` (sorted strings), ``spans`` (runs of matched words, as
    word and UTF-8 byte offsets) and ``contaminated``, which is true when ``n_hit`` is positive and
    at least ``min_percent`` percent of ``n_words``.

    ``benchmark_df`` must have ``item_id`` and ``text``. Its size is computed first, and it is
    broadcast in parts of about ``part_bytes``, with one pass over the documents per part.

    A null text has no words. Benchmark items are deduplicated. Items with a null id still match
    but are omitted from ``item_ids``. All document rows and columns are preserved, except that an
    existing ``output`` column is overwritten.
    """
    items_df = benchmark_df.select(col("item_id").cast("string"), "text").distinct()
    total_bytes = items_df.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_parts = -(-total_bytes // part_bytes)
    for part in range(n_parts):
        part_df = items_df.filter("text != ''").filter(
            hash_bucket(items_df.columns, n_parts) == part
        )
        phrases_bc = broadcast_object(
            docs_df.sparkSession, _PhraseSet(part_df.toArrow(), ngram_size)
        )
        matches = map_texts(
            "text",
            lambda texts, bc=phrases_bc: _search(texts, bc.value),
            _OVERLAP_SCHEMA,
            SHARD_BYTES,
        )
        if part:
            docs_df = stage(docs_df, "searched")
            matches = _merge_overlap_results(col(output), matches)
        docs_df = docs_df.withColumn(output, matches)

    overlap = col(output)
    n_hit = aggregate(
        overlap["spans"],
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    is_contaminated = (n_hit > 0) & (100 * n_hit >= min_percent * overlap["n_words"])
    flagged_overlap = overlap.withField("n_hit", n_hit).withField(
        "contaminated", is_contaminated
    )
    return docs_df.withColumn(output, flagged_overlap)


def text_without_overlap(overlap_col: str = "overlap") -> Column:
    """Remove the ``with_overlap`` spans from ``text``, as an alternative to dropping documents."""
    return remove_spans(col("text"), col(overlap_col)["spans"]).cast("string")


class _PhraseSet:
    """Distinct benchmark phrases, encoded as integer symbols and mapped to their source items."""

    def __init__(self, items: pa.Table, ngram_size: int) -> None:
        items = items.sort_by("item_id")
        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        words = split_words(
            pc.ascii_lower(items["text"].combine_chunks()), LETTERS_AND_DIGITS
        )
        hashes, word_counts = words.hashes(), words.counts
        vocabulary = distinct(hashes)
        self.item_ids = encoded_ids.dictionary
        self.alphabet = len(vocabulary) + 1
        self._vocabulary = HashIndex(vocabulary)
        self.symbols = self.spell(hashes)

        phrases_per_item = np.maximum(word_counts - ngram_size + 1, word_counts > 0)
        starts = concat_ranges(sizes_to_offsets(word_counts)[:-1], phrases_per_item)
        lengths = np.repeat(np.minimum(word_counts, ngram_size), phrases_per_item)
        phrase_hashes = lengths.astype(np.uint64)
        for offset in range(ngram_size):
            phrase_hashes = chain(
                phrase_hashes, hashes[starts + np.minimum(offset, lengths - 1)]
            )
        _, first_idx, phrase_idx = np.unique(
            phrase_hashes, return_index=True, return_inverse=True
        )
        self.lengths = lengths[first_idx]
        self.ends = (starts + lengths)[first_idx]

        item_idx = np.repeat(
            encoded_ids.indices.fill_null(-1).to_numpy(), phrases_per_item
        )
        phrase_idx, self._owners = distinct_pairs(
            phrase_idx[item_idx >= 0], item_idx[item_idx >= 0]
        )
        self._first_owner = sizes_to_offsets(
            np.bincount(phrase_idx, minlength=len(first_idx))
        )

    def spell(self, hashes: np.ndarray) -> np.ndarray:
        """Encode word hashes as symbols, using ``SEPARATOR`` for out-of-vocabulary words."""
        return (self._vocabulary.find(hashes) + 1).astype(np.int32)

    def items_of(
        self, doc_idx: np.ndarray, phrase_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map (document, phrase) pairs to distinct (document, benchmark item) pairs."""
        doc_idx, phrase_idx = distinct_pairs(doc_idx, phrase_idx)
        starts = self._first_owner[phrase_idx]
        counts = self._first_owner[phrase_idx + 1] - starts
        return distinct_pairs(
            np.repeat(doc_idx, counts), self._owners[concat_ranges(starts, counts)]
        )


def _search(texts: pa.Array, phrases: _PhraseSet) -> pa.Array:
    words = split_words(pc.ascii_lower(texts), LETTERS_AND_DIGITS)
    word_counts = words.counts
    # A separator follows each document, so shard position = word index + document index.
    doc_starts = sizes_to_offsets(word_counts + 1)
    shard = np.insert(phrases.spell(words.hashes()), np.cumsum(word_counts), SEPARATOR)
    phrase_idx, positions = _find_occurrences(shard, phrases)

    item_doc_idx, item_idx = phrases.items_of(
        np.searchsorted(doc_starts, positions, "right") - 1, phrase_idx
    )
    starts, ends = merge_spans(positions, positions + phrases.lengths[phrase_idx])
    span_doc_idx = np.searchsorted(doc_starts, starts, "right") - 1
    fields = {
        "first_word": starts - doc_starts[span_doc_idx],
        "end_word": ends - doc_starts[span_doc_idx],
        "start": words.starts[starts - span_doc_idx] - words.offsets[span_doc_idx],
        "end": words.ends[ends - 1 - span_doc_idx] - words.offsets[span_doc_idx],
    }
    spans = pa.StructArray.from_arrays(
        [arr.astype(np.int32) for arr in fields.values()], fields
    )
    counts_per_doc = [
        np.bincount(idx, minlength=len(texts)) for idx in (item_doc_idx, span_doc_idx)
    ]
    return pa.StructArray.from_arrays(
        [
            word_counts,
            to_list_array(phrases.item_ids.take(item_idx), counts_per_doc[0]),
            to_list_array(spans, counts_per_doc[1]),
        ],
        ["n_words", "item_ids", "spans"],
    )


def _find_occurrences(
    shard: np.ndarray, phrases: _PhraseSet
) -> tuple[np.ndarray, np.ndarray]:
    """Return the phrase index and shard position of each match.

    Segments between separators that are shorter than every phrase are excluded from the FM-index.
    """
    separators = np.flatnonzero(shard == SEPARATOR)
    segment_lengths = np.diff(separators, prepend=-1)
    should_index = segment_lengths > phrases.lengths.min(initial=len(shard))
    should_index[-1] = True
    indexed_positions = np.flatnonzero(
        should_index[sizes_to_parent_indices(segment_lengths)]
    )
    index = FMIndex(shard[indexed_positions], phrases.alphabet)
    phrase_idx, positions = index.occurrences(
        phrases.symbols, phrases.ends, phrases.lengths
    )
    return phrase_idx, indexed_positions[positions]


def _merge_overlap_results(left: Column, right: Column) -> Column:
    """Merge the overlap structs from two parts of a benchmark."""

    def union_spans(spans: Column) -> Column:
        starts = array_sort(
            transform(spans, lambda s: array(s["first_word"], s["start"]))
        )
        ends = array_sort(transform(spans, lambda s: array(s["end_word"], s["end"])))
        return let(starts, lambda s: let(ends, lambda e: _build_covered_spans(s, e)))

    return let(
        array(left, right),
        lambda overlaps: struct(
            overlaps[0]["n_words"].alias("n_words"),
            array_sort(array_distinct(flatten(overlaps["item_ids"]))).alias("item_ids"),
            union_spans(flatten(overlaps["spans"])).alias("spans"),
        ),
    )


def _build_covered_spans(starts: Column, ends: Column) -> Column:
    """Build merged spans from sorted arrays of [word, byte] start and end offsets."""
    return zip_with(
        F.filter(
            starts, lambda pos, i: coalesce(pos[0] > get(ends, i - 1)[0], lit(True))
        ),
        F.filter(
            ends, lambda pos, i: coalesce(pos[0] < get(starts, i + 1)[0], lit(True))
        ),
        lambda start, end: struct(start[0], end[0], start[1], end[1]).cast(
            _SPAN_SCHEMA
        ),
    )
