"""Score documents with a class-based bigram language model (Brown et al., 1992).

P(word | previous) = P(class | previous class) * P(word | class). Emissions use add-one smoothing,
with one extra entry for out-of-vocabulary words. Transitions are smoothed towards the class priors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    log10,
    monotonically_increasing_id,
)

from feedwright.llm.arrays import (
    HashIndex,
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    sizes_to_parent_indices,
    get_bytes_and_offsets,
)
from feedwright.llm.exchange import BOUNDARY, UNCLASSED
from feedwright.llm.tasks import (
    Batches,
    distributed_bincount,
    map_texts,
    broadcast_object,
)
from feedwright.llm.word_classes import (
    add_boundary_symbols,
    build_class_vocabulary,
    hash_words,
)
from feedwright.llm.words import split_batches_by_bytes
from feedwright.workspace import stage

_UNRESOLVED_CLASS = 255


def score_documents(
    docs_df: DataFrame,
    held_out: Column,
    n_classes: int = 32,
    *,
    seed_words: int = 1500,
    broadcast_words: int = 2**22,
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score every ``text``.

    Text is tokenized on whitespace with ASCII lowercasing, plus one end token per document. The
    output has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under an add-one unigram baseline),
    ``score`` (log10 probability under the model) and ``perplexity``.

    Every training word is counted and assigned a class; the classes are fitted on the
    ``seed_words`` most frequent words. At most ``broadcast_words`` words are broadcast. The rest
    are looked up with a join, which gives the same results.

    A null or empty text has only the end token. Rows with null or duplicate ids are kept. With no
    training rows, every token is out of vocabulary. Other columns are ignored.
    """
    held_out = coalesce(held_out, lit(False)).alias("held_out")
    input_df = docs_df.select(col("doc_id").cast("bigint"), held_out, "text")
    train_df = input_df.filter("NOT held_out").select("text")
    vocab_df = build_class_vocabulary(train_df, n_classes, seed_words)
    token_counts, type_counts = np.zeros((2, n_classes), np.int64)
    for row in vocab_df.groupBy("class").agg(F.sum("count"), count("*")).collect():
        token_counts[row[0]], type_counts[row[0]] = row[1:]

    common_words_df = vocab_df.filter(
        col("count") > int(token_counts.sum()) // broadcast_words
    )
    encoded_df = _resolve_rare_words(
        _encode_common_words(input_df, common_words_df), vocab_df
    )
    bigram_counts = _count_class_bigrams(
        encoded_df.filter("NOT held_out").select("classes"), n_classes
    )
    n_end_tokens = token_counts[BOUNDARY] = int(bigram_counts[BOUNDARY].sum())
    train_tokens = int(token_counts.sum())
    unigram_total = float(train_tokens + type_counts.sum() + (n_end_tokens > 0) + 1)
    type_counts[[BOUNDARY, UNCLASSED]] += 1
    transition_scores = compute_transition_scores(
        bigram_counts, token_counts + type_counts
    )

    def sum_transition_scores(classes: pa.Array) -> pa.Array:
        sequence, word_counts = _to_class_sequence(classes)
        scores = transition_scores[sequence[:-1], sequence[1:]]
        return pa.array(np.add.reduceat(scores, sizes_to_offsets(word_counts + 1)[:-1]))

    n_tokens = length("classes").cast("bigint") + 1
    log_counts = col("log_counts") + log10(lit(n_end_tokens + 1))
    scored_df = encoded_df.select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (col("n_known") + int(n_end_tokens > 0)).alias("n_known"),
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        (log_counts - n_tokens * log10(lit(unigram_total))).alias("base_score"),
        (log_counts + map_texts("classes", sum_transition_scores, "double")).alias(
            "score"
        ),
    )
    return scored_df.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


def compute_transition_scores(
    bigram_counts: np.ndarray, class_totals: np.ndarray
) -> np.ndarray:
    """Compute log10(P(class | previous class) / class total) for each class bigram.

    A class total is the sum of count + 1 over the words in the class. Adding a word's
    log10(count + 1) to the score gives its log probability given the previous class.
    """
    smoothed = bigram_counts + len(bigram_counts) * class_totals / class_totals.sum()
    scaled_probs = (
        smoothed / smoothed.sum(axis=1, keepdims=True) / np.maximum(class_totals, 1)
    )
    return np.log10(
        scaled_probs, out=np.full(scaled_probs.shape, -np.inf), where=scaled_probs > 0
    )


def _encode_common_words(docs_df: DataFrame, common_words_df: DataFrame) -> DataFrame:
    """Encode each word as a one-byte class id using a broadcast lookup.

    Words not found are encoded as ``_UNRESOLVED_CLASS``, and their hashes are listed in ``rare``.
    """
    table = common_words_df.toArrow()
    hashes = table["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    classes = np.append(table["class"].to_numpy()[order], _UNRESOLVED_CLASS).astype(
        np.uint8
    )
    log_counts = np.log10(np.append(table["count"].to_numpy()[order], 0) + 1)
    vocab_bc = broadcast_object(
        docs_df.sparkSession, (HashIndex(hashes[order]), classes, log_counts)
    )

    def encode(batches: Batches) -> Batches:
        index, classes, log_counts = vocab_bc.value
        for batch in split_batches_by_bytes(batches):
            hashes, word_counts = hash_words(batch["text"])
            vocab_idx = index.find(hashes)
            doc_idx = sizes_to_parent_indices(word_counts)
            n_rare = np.bincount(doc_idx[vocab_idx < 0], minlength=len(batch))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "classes": to_binary_array(classes[vocab_idx], word_counts),
                    "n_known": word_counts - n_rare,
                    "log_counts": np.bincount(
                        doc_idx, log_counts[vocab_idx], len(batch)
                    ).astype(float),
                    "rare": to_list_array(hashes[vocab_idx < 0].view(np.int64), n_rare),
                }
            )

    schema = """
        doc_id bigint, held_out boolean, classes binary, n_known bigint, log_counts double,
        rare array<bigint>
    """
    encoded_df = docs_df.mapInArrow(encode, schema).withColumn(
        "row", monotonically_increasing_id()
    )
    return stage(encoded_df, "encoded")


def _resolve_rare_words(encoded_df: DataFrame, vocab_df: DataFrame) -> DataFrame:
    """Join rare words to the vocabulary, then update each document's classes and totals."""
    packed_pos_class = f"shiftleft(bigint(place), 8) + coalesce(class, {UNCLASSED})"
    rare_words_df = (
        encoded_df.selectExpr("row", "posexplode(rare) AS (place, word)")
        .join(vocab_df.hint("shuffle_hash"), "word", "left")
        .repartition("row")
        .groupBy("row")
        .agg(
            expr("count(count) AS rare_known"),
            expr("sum(log10(count + 1)) AS rare_log_counts"),
            expr(f"sort_array(collect_list({packed_pos_class})) AS rare_classes"),
        )
    )

    def fill_rare_classes(classes: pa.Array, rare_classes: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(classes)
        data = data.copy()
        data[data == _UNRESOLVED_CLASS] = rare_classes.flatten().to_numpy() & 255
        return to_binary_array(data, np.diff(offsets))

    resolved_df = encoded_df.join(rare_words_df, "row", "left").select(
        "doc_id",
        "held_out",
        arrow_udf(fill_rare_classes, "binary")("classes", "rare_classes").alias(
            "classes"
        ),
        expr("n_known + coalesce(rare_known, 0) AS n_known"),
        expr("log_counts + coalesce(rare_log_counts, 0) AS log_counts"),
    )
    return stage(resolved_df, "classed")


def _to_class_sequence(classes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_bytes_and_offsets(classes)
    return add_boundary_symbols(data, np.diff(offsets)), np.diff(offsets)


def _count_class_bigrams(train_df: DataFrame, n_classes: int) -> np.ndarray:
    def iter_bigram_ids(batches: Batches) -> Iterator[np.ndarray]:
        for batch in split_batches_by_bytes(batches, column="classes"):
            sequence, _ = _to_class_sequence(batch["classes"])
            yield sequence[:-1] * n_classes + sequence[1:]

    return distributed_bincount(train_df, iter_bigram_ids, n_classes**2).reshape(
        n_classes, n_classes
    )
