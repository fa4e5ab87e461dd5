"""A toxicity classifier: sparse logistic regression over hashed word n-grams and skip-grams.

Features are binary, so an insult contributes equally regardless of document length. Each feature is
scaled by how much more frequent it is in toxic texts (after Wang and Manning, 2012), which lets the
model tell rare toxic terms from the many benign ones with few training examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, xxhash64

from feedwright.llm.arrays import (
    HashIndex,
    distinct_pairs,
    to_list_array,
    mix64,
    sizes_to_parent_indices,
    run_start_mask,
)
from feedwright.llm.ftrl import FtrlOptimizer
from feedwright.llm.tasks import (
    Batches,
    distributed_bincount,
    map_texts,
    broadcast_object,
)
from feedwright.llm.words import (
    LETTERS_AND_DIGITS,
    chain,
    split_batches_by_bytes,
    split_words,
)
from feedwright.operators.hints import repartition_by_keys
from feedwright.operators.joins import hash_bucket
from feedwright.workspace import stage_and_measure

SHARD_EXAMPLES = 10_000

# Word prefixes of these lengths are also features, which generalises across inflections.
_STEM_BYTES = (5, 7)
# Additive smoothing: each feature gets this many pseudo-texts, toxic at the base rate.
_PRIOR_TEXTS = 8
_MIN_LOG_RATIO = 0.3
_BIAS_VALUE = 3.0


@dataclass(frozen=True)
class ToxicityModel:
    """The sorted hashes of the features with non-zero weight, their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    optimizer: FtrlOptimizer = FtrlOptimizer(),
    *,
    max_examples: int = 30_000,
    max_features: int = 2**17,
) -> ToxicityModel:
    """Train a classifier on document ``text`` joined to ``toxic`` labels (0 or 1) on ``doc_id``.

    Samples at most ``max_examples`` ids by hash and selects the ``max_features`` features with the
    highest document frequency in toxic texts. One model per shard of examples is trained in
    parallel, and the weights are averaged.

    Null ids and labels are skipped. Identical texts are deduplicated and count as toxic if any of
    their labels is toxic. Unless both classes are present, the model scores every text at the
    smoothed base rate.
    """
    sampled_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    examples, (n_toxic, n_examples) = stage_and_measure(
        labelled_docs.groupBy("text").agg(F.max("toxic").alias("toxic")),
        "examples",
        "array(count_if(toxic = 1), count(*))",
    )
    if not 0 < n_toxic < n_examples:
        odds = (n_toxic + 1) / (n_examples - n_toxic + 1)
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), float(np.log(odds)))

    features = _select_frequent_features(examples.filter("toxic = 1"), max_features)
    values = _compute_feature_values(examples, features, n_toxic / n_examples)
    features = features[values > 0]
    values = np.append(values[values > 0], _BIAS_VALUE)
    weights = values * _learn(
        examples, features, values, optimizer, -(-n_examples // SHARD_EXAMPLES)
    )
    nonzero_idx = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        features[nonzero_idx], weights[nonzero_idx], float(weights[-1])
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, *, output: str = "toxicity"
) -> DataFrame:
    """Add column ``output`` with the probability that the whole ``text`` is toxic, without a shuffle.

    Null or empty texts are scored from the intercept alone. All rows and columns are preserved,
    except that an existing ``output`` column is replaced.
    """
    model_broadcast = broadcast_object(
        docs.sparkSession, (HashIndex(model.features), model)
    )

    def score(texts: pa.Array) -> pa.Array:
        index, local_model = model_broadcast.value
        text_idx, feature_idx = _extract_known_features(texts, index)
        margins = local_model.bias + np.bincount(
            text_idx, local_model.weights[feature_idx], len(texts)
        )
        return pa.array(np.exp(-np.logaddexp(0, -margins)))

    return docs.withColumn(output, map_texts("text", score, "double"))


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word, stem, bigram and 1-skip bigram.

    Word pairs have odd hashes. A stem repeated within a text emits an extra feature, which
    distinguishes sustained abuse from a single mention.
    """
    words = split_words(pc.utf8_lower(texts), LETTERS_AND_DIGITS)
    hashes = words.hashes()
    text_idx = sizes_to_parent_indices(words.counts)
    features = [(text_idx, hashes << 1)]
    for stem_bytes in _STEM_BYTES:
        has_stem = words.ends - words.starts >= stem_bytes
        starts = words.starts[has_stem]
        stem_text_idx = text_idx[has_stem]
        stems = mix64(words._replace(starts=starts, ends=starts + stem_bytes).hashes())
        duplicate_idx = _duplicate_indices(
            chain(stems, stem_text_idx.astype(np.uint64))
        )
        features += [
            (stem_text_idx, stems << 1),
            (stem_text_idx[duplicate_idx], mix64(stems[duplicate_idx]) << 1),
        ]
    for gap in (1, 2):
        same_text = text_idx[gap:] == text_idx[:-gap]
        features.append(
            (
                text_idx[gap:][same_text],
                chain(hashes[:-gap] + gap, hashes[gap:])[same_text] | 1,
            )
        )
    return tuple(map(np.concatenate, zip(*features)))


def _duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Return the indices of duplicates, excluding one occurrence of each value."""
    order = np.argsort(values)
    return order[~run_start_mask(values[order])]


def _extract_known_features(
    texts: pa.Array, index: HashIndex
) -> tuple[np.ndarray, np.ndarray]:
    text_idx, hashes = _extract_features(texts)
    feature_idx = index.find(hashes)
    return distinct_pairs(text_idx[feature_idx >= 0], feature_idx[feature_idx >= 0])


def _select_frequent_features(examples: DataFrame, max_features: int) -> np.ndarray:
    def count_doc_frequencies(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches):
            text_idx, hashes = _extract_features(batch["text"])
            encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
            doc_frequencies = np.bincount(
                distinct_pairs(text_idx, encoded.indices.to_numpy())[1]
            )
            yield pa.record_batch(
                {"feature": encoded.dictionary, "texts": doc_frequencies}
            )

    partial_counts = examples.mapInArrow(
        count_doc_frequencies, "feature bigint, texts bigint"
    )
    totals = (
        partial_counts.repartition("feature")
        .groupBy("feature")
        .agg(F.sum("texts").alias("texts"))
    )
    top_features = (
        totals.filter("texts > 1").orderBy(desc("texts"), "feature").limit(max_features)
    )
    return np.sort(top_features.toArrow()["feature"].to_numpy().view(np.uint64))


def _compute_feature_values(
    examples: DataFrame, features: np.ndarray, toxic_rate: float
) -> np.ndarray:
    """Return each feature's squared log ratio of toxic to non-toxic rates, halved for word pairs."""
    index_broadcast = broadcast_object(examples.sparkSession, HashIndex(features))
    n_features = len(features)

    def iter_bin_indices(batches: Batches) -> Iterator[np.ndarray]:
        for batch in split_batches_by_bytes(batches):
            text_idx, feature_idx = _extract_known_features(
                batch["text"], index_broadcast.value
            )
            yield batch["toxic"].to_numpy()[text_idx] * n_features + feature_idx

    clean_counts, toxic_counts = distributed_bincount(
        examples, iter_bin_indices, 2 * n_features
    ).reshape(2, n_features)
    clean_counts = clean_counts / (1 - toxic_rate)
    toxic_counts = toxic_counts / toxic_rate
    log_ratios = np.log((toxic_counts + _PRIOR_TEXTS) / (clean_counts + _PRIOR_TEXTS))
    return np.where(log_ratios >= _MIN_LOG_RATIO, log_ratios**2 / (1 + features % 2), 0)


def _learn(
    examples: DataFrame,
    features: np.ndarray,
    values: np.ndarray,
    optimizer: FtrlOptimizer,
    n_shards: int,
) -> np.ndarray:
    """Train one model per shard and average the weights. The last weight is for the bias term."""
    features_broadcast = broadcast_object(
        examples.sparkSession, (HashIndex(features), values)
    )
    n_features = len(features)

    def encode_features(texts: pa.Array) -> pa.Array:
        text_idx, feature_idx = _extract_known_features(
            texts, features_broadcast.value[0]
        )
        counts = np.bincount(text_idx, minlength=len(texts))
        return to_list_array(
            np.insert(feature_idx, np.cumsum(counts), n_features), counts + 1
        )

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("order")
        rows = [row.values.to_numpy() for row in shard["features"]]
        weights = optimizer.fit(
            rows, shard["toxic"].to_pylist(), features_broadcast.value[1]
        )
        return pa.table(
            {"feature": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    encoded_examples = examples.select(
        hash_bucket(["text"], n_shards).alias("shard"),
        xxhash64("text").alias("order"),
        map_texts("text", encode_features, "array<bigint>").alias("features"),
        "toxic",
    )
    fitted = repartition_by_keys(encoded_examples, "shard").groupBy("shard")
    fitted = fitted.applyInArrow(fit_shard, "feature bigint, weight double")
    weight_sums = (
        fitted.groupBy("feature").agg(F.sum("weight").alias("weight")).toArrow()
    )
    return (
        np.bincount(
            weight_sums["feature"].to_numpy(),
            weight_sums["weight"].to_numpy(),
            n_features + 1,
        )
        / n_shards
    )
