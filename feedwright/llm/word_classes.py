"""Count the words in a corpus and assign each to a word class.

The most frequent (seed) words account for most bigrams and are clustered by running the exchange
algorithm to convergence on their exact bigram counts. All other words then take one exchange step
in parallel, based on the classes adjacent to their occurrences (after Uszkoreit and Brants, 2008).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedwright.llm.arrays import to_list_array, sizes_to_parent_indices, run_start_mask
from feedwright.llm.exchange import (
    BOUNDARY,
    FIXED_CLASSES,
    UNCLASSED,
    aggregate_class_bigrams,
    compute_context_gains,
    fit_word_classes,
)
from feedwright.llm.tasks import Batches, distributed_bincount, broadcast_object
from feedwright.llm.words import split_batches_by_bytes, split_words
from feedwright.operators.hints import repartition_by_keys
from feedwright.workspace import stage

MAX_CLASSES = 128

# Number of hash bits that index the counters used to find the most frequent words.
_SLOT_BITS = 21
_GATHERED_BYTES = 16 * 2**20


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, split on whitespace, and return the word hashes and word count per text."""
    words = split_words(pc.ascii_lower(texts))
    return words.hashes(), words.counts


def add_boundary_symbols(symbols: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Insert ``BOUNDARY`` before, between and after the texts concatenated in ``symbols``."""
    return np.insert(
        symbols.astype(np.int64), np.append(0, np.cumsum(counts)), BOUNDARY
    )


def build_class_vocabulary(
    texts: DataFrame, n_classes: int, n_seed_words: int
) -> DataFrame:
    """Return each distinct ``word`` hash in the ``text`` column with its ``count`` and ``class``.

    Words that occur only once are ``UNCLASSED`` and serve as a proxy for out-of-vocabulary words.
    """
    if not FIXED_CLASSES < n_classes <= MAX_CLASSES:
        raise ValueError(f"there can be {FIXED_CLASSES + 1} to {MAX_CLASSES} classes")
    seed_index = _build_seed_index(texts, n_seed_words)
    bigrams = _count_seed_bigrams(texts, seed_index)
    classes = fit_word_classes(bigrams, n_classes)
    class_bigrams = aggregate_class_bigrams(bigrams, classes, n_classes)
    contexts = _count_contexts(texts, classes[seed_index].astype(np.uint8), n_classes)
    return stage(_assign_best_classes(contexts, class_bigrams), "vocabulary")


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _SLOT_BITS)).view(np.int64)


def _build_seed_index(texts: DataFrame, n_seed_words: int) -> np.ndarray:
    """Map each hash slot to its seed word id, or ``UNCLASSED`` if it has no seed word."""

    def iter_slots(batches: Batches) -> Iterator[np.ndarray]:
        return (
            _slots(hash_words(batch["text"])[0])
            for batch in split_batches_by_bytes(batches)
        )

    counts = distributed_bincount(texts, iter_slots, 2**_SLOT_BITS)
    used_slots = np.flatnonzero(counts)
    top_slots = used_slots[
        np.argsort(-counts[used_slots], kind="stable")[:n_seed_words]
    ]
    seed_index = np.full(len(counts), UNCLASSED, np.uint16)
    seed_index[top_slots] = FIXED_CLASSES + np.arange(len(top_slots))
    return seed_index


def _count_seed_bigrams(texts: DataFrame, seed_index: np.ndarray) -> np.ndarray:
    n_symbols = int(seed_index.max()) + 1
    index_broadcast = broadcast_object(texts.sparkSession, seed_index)

    def iter_bigram_indices(batches: Batches) -> Iterator[np.ndarray]:
        for batch in split_batches_by_bytes(batches):
            hashes, counts = hash_words(batch["text"])
            symbols = add_boundary_symbols(
                index_broadcast.value[_slots(hashes)], counts
            )
            yield symbols[:-1] * n_symbols + symbols[1:]

    return distributed_bincount(
        texts, iter_bigram_indices, n_symbols * n_symbols
    ).reshape(n_symbols, n_symbols)


def _count_contexts(
    texts: DataFrame, slot_classes: np.ndarray, n_classes: int
) -> DataFrame:
    """Count each word's contexts per corpus slice, packed as ``count * 256 + context``.

    A context is the previous word's class, or ``n_classes`` plus the next word's class.
    """
    classes_broadcast = broadcast_object(texts.sparkSession, slot_classes)

    def extract_contexts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        hashes, counts = hash_words(batch["text"])
        symbols = add_boundary_symbols(classes_broadcast.value[_slots(hashes)], counts)
        positions = np.flatnonzero(symbols != BOUNDARY)
        context_ids = np.column_stack(
            (symbols[positions - 1], n_classes + symbols[positions + 1])
        )
        return hashes.view(np.int64), context_ids.astype(np.uint8)

    def aggregate_contexts(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, _GATHERED_BYTES):
            hashes, context_ids = map(
                np.concatenate,
                zip(*map(extract_contexts, split_batches_by_bytes([batch]))),
            )
            words = pa.array(hashes).dictionary_encode()
            key_dtype = np.min_scalar_type(256 * (len(words.dictionary) + 1))
            keys = (
                words.indices.to_numpy().astype(key_dtype)[:, None] << 8 | context_ids
            ).ravel()
            keys.sort()
            for start in range(0, len(words.dictionary), 2**15):
                word_chunk = words.dictionary[start : start + 2**15]
                bounds = np.array([start, start + len(word_chunk)], key_dtype) << 8
                unique_keys, counts = np.unique_counts(
                    keys[slice(*np.searchsorted(keys, bounds))]
                )
                contexts_per_word = np.bincount(
                    (unique_keys >> 8).astype(np.int64) - start
                )
                contexts = to_list_array(
                    counts << 8 | unique_keys.astype(np.uint8), contexts_per_word
                )
                yield pa.record_batch({"word": word_chunk, "contexts": contexts})

    return texts.mapInArrow(aggregate_contexts, "word bigint, contexts array<bigint>")


def _assign_best_classes(contexts: DataFrame, class_bigrams: np.ndarray) -> DataFrame:
    n_contexts = 2 * len(class_bigrams)
    candidates = np.union1d(np.flatnonzero(class_bigrams.any(axis=0)), [UNCLASSED])
    candidates = candidates[candidates != BOUNDARY]
    gains = compute_context_gains(class_bigrams)[:, candidates]

    def classify_words(words: np.ndarray, context_counts: np.ndarray) -> pa.RecordBatch:
        counts = context_counts.sum(axis=1).astype(np.int64) // 2
        classes = np.where(
            counts > 1, candidates[(context_counts @ gains).argmax(axis=1)], UNCLASSED
        )
        return pa.record_batch(
            {"word": words, "count": counts, "class": classes.astype(np.int32)}
        )

    def classify_partition(batches: Batches) -> Batches:
        # Carry over each batch's last word, since its rows may continue in the next batch.
        pending_words = np.empty(0, np.int64)
        pending_counts = np.empty((0, n_contexts))
        for batch in batches:
            words = np.concatenate((pending_words, batch["word"].to_numpy()))
            is_group_start = run_start_mask(words)
            packed = batch["contexts"].flatten().to_numpy()
            row_idx = len(pending_words) + sizes_to_parent_indices(
                batch["contexts"].value_lengths().to_numpy()
            )
            bin_idx = (np.cumsum(is_group_start) - 1)[row_idx] * n_contexts + (
                packed & 255
            )
            totals = np.bincount(
                bin_idx, packed >> 8, is_group_start.sum() * n_contexts
            ).reshape(-1, n_contexts)
            totals[: len(pending_counts)] += pending_counts
            yield classify_words(words[is_group_start][:-1], totals[:-1])
            pending_words = words[-1:]
            pending_counts = totals[-1:]
        yield classify_words(pending_words, pending_counts)

    sorted_contexts = repartition_by_keys(contexts, "word").sortWithinPartitions("word")
    return sorted_contexts.mapInArrow(
        classify_partition, "word bigint, count bigint, class int"
    )
