"""Distinguish random strings from ordinary identifiers with two character-level Markov models."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get, lit, pmod, split, xxhash64

from feedwright.llm.arrays import sizes_to_parent_indices, get_bytes_and_offsets
from feedwright.llm.tasks import Batches, distributed_bincount

ALPHABET = string.ascii_letters + string.digits + "+/_-"

# Words commonly found in source code identifiers and config keys.
IDENTIFIER_WORDS = """
    account action adapter address application array async auth backup base batch buffer build cache
    callback channel check class client cluster column command common component config connection
    container content context control count create current data database debug default delete
    document download element enable engine entry error event exception export factory field file
    filter find format function get global group handler header helper http image import index info
    init input instance interface internal item java json key layout length library limit line link
    list load local log main manager map max message method model module name network node number
    object option output package page parse path point process product project property provider
    public query queue read record reference release request resource response result search select
    server service session set size source start state status stream string system table task test
    text thread time type update user util value version view web window worker write
""".split()

_NUM_SYMBOLS = len(ALPHABET) + 1
_BYTE_TO_SYMBOL = np.array([ALPHABET.find(chr(byte)) + 1 for byte in range(256)])
# Character class of each symbol: none, lowercase, uppercase, digit or punctuation.
_SYMBOL_CLASSES = np.repeat(np.arange(5), [1, 26, 26, 10, 4])
# A context's weight grows with its count, but is capped because new identifiers have unseen words.
_SMOOTHING, _GREATEST_TRUST = 20.0, 0.5


@dataclass(frozen=True)
class RandomnessModel:
    """Log ratios of P(character | previous two) for random strings versus identifiers."""

    log_ratios: np.ndarray

    def log_likelihood_ratios(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's log-likelihood ratio in nats; higher means more likely random."""
        trigrams, token_indices = _encode_trigrams(tokens)
        return np.bincount(token_indices, self.log_ratios[trigrams], len(tokens))


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train both models on rows of ``token`` and ``is_random``; rows with a null are skipped."""

    def iter_bin_indices(batches: Batches) -> Iterator[np.ndarray]:
        for batch in batches:
            trigrams, token_indices = _encode_trigrams(batch["token"])
            yield batch["is_random"].to_numpy(zero_copy_only=False)[
                token_indices
            ] * _NUM_SYMBOLS**3 + trigrams

    counts = distributed_bincount(
        samples.select("token", "is_random").dropna(),
        iter_bin_indices,
        2 * _NUM_SYMBOLS**3,
    )
    identifier_probs, random_probs = map(
        _estimate_trigram_probabilities,
        counts.reshape(2, _NUM_SYMBOLS, _NUM_SYMBOLS, _NUM_SYMBOLS),
    )
    return RandomnessModel(
        np.log(random_probs / identifier_probs).astype(np.float32).ravel()
    )


def generate_labelled_samples(
    docs: DataFrame, num_sample_docs: int = 500, num_synthetic: int = 20_000
) -> DataFrame:
    """Generate training samples for ``fit_randomness_model`` when no labelled data is available.

    Random strings are ``num_synthetic`` digests in common key encodings. Identifiers follow common
    naming conventions and combine ``IDENTIFIER_WORDS`` with words from about ``num_sample_docs``
    documents, so that long words in the corpus's languages are not classified as random.
    """
    seeds = docs.sparkSession.range(num_synthetic)
    is_sampled = pmod(xxhash64("doc_id"), lit(max(docs.count(), 1))) < num_sample_docs
    sampled_docs = (
        docs.filter(is_sampled)
        .select("doc_id", "text")
        .orderBy("doc_id", "text")
        .limit(num_sample_docs)
    )
    words_expr = (
        r"regexp_extract_all(text, r'(?<!\S)([A-Z]?[a-z]+|[A-Z]+)(?![\w+/=-])')"
    )
    corpus_words = sampled_docs.selectExpr(f"explode({words_expr}) AS word").distinct()
    identifier_words = seeds.select(
        _sample_identifier_word("id", 0).alias("word"), "id"
    )
    words = corpus_words.select("word", xxhash64("word").alias("id")).union(
        identifier_words
    )
    return _generate_identifiers(words).union(_generate_random_strings(seeds))


def _sample_identifier_word(seed_col: str, position: int) -> Column:
    word_index = pmod(
        xxhash64(seed_col, lit(position)), lit(len(IDENTIFIER_WORDS))
    ).cast("int")
    return get(split(lit(" ".join(IDENTIFIER_WORDS)), " "), word_index)


def _generate_identifiers(words: DataFrame) -> DataFrame:
    styles_expr = """array(
        concat(lower(word), initcap(second), initcap(third)),
        concat(initcap(second), initcap(word), initcap(third)),
        concat(second, initcap(word), pmod(hash(id), 100), initcap(third)),
        lower(concat_ws('_', word, second, third)),
        upper(concat_ws('_', second, word)),
        lower(concat_ws('-', second, word, pmod(hash(id), 3000))),
        concat_ws('/', second, word, third, pmod(hash(id), 100000)),
        concat_ws('-', pmod(hash(id), 1000), pmod(xxhash64(id), 10000000000))
    )"""
    parts = words.withColumns(
        {
            "second": _sample_identifier_word("id", 1),
            "third": _sample_identifier_word("id", 2),
        }
    )
    identifier_expr = f"get({styles_expr}, int(pmod(id, 8)))"
    return parts.selectExpr(
        f"explode(array(word, upper(word), {identifier_expr})) AS token",
        "false AS is_random",
    )


def _generate_random_strings(seeds: DataFrame) -> DataFrame:
    digests = seeds.selectExpr(
        "sha2(string(id), 256) AS hex", "rtrim('=', base64(unhex(hex))) AS mixed"
    )
    encodings_expr = """array(
        mixed, translate(mixed, '+/', '-_'), upper(translate(mixed, '+/', '')),
        lower(translate(mixed, '+/', '')), left(hex, 32), upper(right(hex, 16))
    )"""
    return digests.selectExpr(
        f"explode({encodings_expr}) AS token", "true AS is_random"
    )


def _encode_trigrams(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the integer code of the trigram ending at each character, and its token index."""
    data, offsets = get_bytes_and_offsets(tokens)
    symbols = _BYTE_TO_SYMBOL[data]
    token_indices = sizes_to_parent_indices(np.diff(offsets))
    positions = np.arange(len(symbols)) - offsets[token_indices]
    context = [np.where(positions >= lag, np.roll(symbols, lag), 0) for lag in (2, 1)]
    return (
        context[0] * _NUM_SYMBOLS + context[1]
    ) * _NUM_SYMBOLS + symbols, token_indices


def _estimate_trigram_probabilities(trigram_counts: np.ndarray) -> np.ndarray:
    """Estimate P(third | first, second), interpolated with bigrams and character-class trigrams."""
    one_hot = np.eye(_SYMBOL_CLASSES.max() + 1)[_SYMBOL_CLASSES]
    class_trigrams = np.einsum(
        "abc,ai,bj,ck->ijk", trigram_counts, one_hot, one_hot, one_hot, optimize=True
    )
    class_trigrams = _interpolate_probabilities(
        class_trigrams,
        _interpolate_probabilities(
            class_trigrams.sum(axis=0), 1 / len(class_trigrams), 0.9
        ),
        0.9,
    )
    unigram_counts = trigram_counts.sum(axis=(0, 1)) + 1
    emission_probs = (
        0.9 * unigram_counts / (unigram_counts @ one_hot)[_SYMBOL_CLASSES]
        + 0.1 / one_hot.sum(axis=0)[_SYMBOL_CLASSES]
    )
    probs = (
        class_trigrams[np.ix_(_SYMBOL_CLASSES, _SYMBOL_CLASSES, _SYMBOL_CLASSES)]
        * emission_probs
    )
    for counts in (trigram_counts.sum(axis=0), trigram_counts):
        probs = _interpolate_probabilities(counts, probs, _GREATEST_TRUST)
    return probs


def _interpolate_probabilities(
    counts: np.ndarray, backoff_probs: np.ndarray | float, max_weight: float
) -> np.ndarray:
    discounted_probs = (
        max_weight * counts / (counts.sum(axis=-1, keepdims=True) + _SMOOTHING)
    )
    return (
        discounted_probs
        + (1 - discounted_probs.sum(axis=-1, keepdims=True)) * backoff_probs
    )
