"""Tests for exchange clustering and class-based language model scoring."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from feedwright.llm.class_lm import score_documents, compute_transition_scores
from feedwright.llm.exchange import (
    FIXED_CLASSES,
    aggregate_class_bigrams,
    fit_word_classes,
    log_likelihood,
)
from feedwright.llm.queries import language_model_scores
from feedwright.session import settings
from tests.compare import assert_rows
from tests.llm.corpus import edge_case_documents, tokenize_words


def test_no_single_exchange_improves_log_likelihood():
    bigrams = np.random.default_rng(0).integers(0, 6, (14, 14)) ** 3
    classes = fit_word_classes(bigrams, 6)
    fitted_score = log_likelihood(aggregate_class_bigrams(bigrams, classes, 6))
    for word in range(FIXED_CLASSES, 14):
        for target in range(FIXED_CLASSES, 6):
            reassigned = np.where(np.arange(14) == word, target, classes)
            assert (
                log_likelihood(aggregate_class_bigrams(bigrams, reassigned, 6))
                <= fitted_score + 1e-6
            )


def test_large_vocabulary_converges_to_local_optimum():
    bigrams = np.random.default_rng(0).integers(0, 6, (300, 300)) ** 3.0
    classes = fit_word_classes(bigrams, 8)
    fitted_score = log_likelihood(aggregate_class_bigrams(bigrams, classes, 8))
    for word in range(FIXED_CLASSES, 300):
        for target in range(FIXED_CLASSES, 8):
            reassigned = np.where(np.arange(300) == word, target, classes)
            assert (
                log_likelihood(aggregate_class_bigrams(bigrams, reassigned, 8))
                <= fitted_score + 1e-5
            )


def test_next_word_probabilities_sum_to_one():
    class_bigrams = np.array([[0, 5, 0], [5, 90, 0], [0, 0, 0]])
    class_masses = np.array([6, 120, 0])
    assert 10 ** compute_transition_scores(
        class_bigrams, class_masses
    ) @ class_masses == pytest.approx([1, 1, 1])


def test_counts_are_exact_and_classes_capture_grammar(spark, docs_of, dice):
    def make_sentence():
        return " ".join(
            f"{part}{dice.randrange(25)}" for part in ("The", "noun", "verb") * 10
        )

    pairs = [(n, make_sentence()) for n in range(400)] + edge_case_documents(dice)
    held_out_mask = [
        doc_id is not None and (doc_id < 40 or doc_id == 9003) for doc_id, _ in pairs
    ]
    tokens = [[*tokenize_words(text), None] for _, text in pairs]
    counts = Counter(
        token
        for doc_tokens, is_held_out in zip(tokens, held_out_mask)
        if not is_held_out
        for token in doc_tokens
    )
    total = counts.total()
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        (
            doc_id,
            is_held_out,
            len(doc_tokens),
            sum(t in counts for t in doc_tokens),
            total,
            base_score,
        )
        for (doc_id, _), is_held_out, doc_tokens in zip(pairs, held_out_mask, tokens)
        for base_score in [
            math.fsum(math.log10((counts[t] + 1) / smoothed_total) for t in doc_tokens)
        ]
    ]

    def compute_scores(**options):
        held_out = expr("doc_id < 40 OR doc_id = 9003")
        return score_documents(docs_of(pairs), held_out, 8, seed_words=40, **options)

    scored = compute_scores()
    assert_rows(scored.drop("score", "perplexity"), expected)
    assert all(
        20 < row.perplexity < 30 for row in scored.filter("doc_id < 40").collect()
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_rows(compute_scores(broadcast_words=75), scored.collect())


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    held_out = language_model_scores(spark, medium_dir).filter("held_out")
    assert (
        held_out.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0] > 0.1
    )


def test_all_tokens_are_unknown_without_training_rows(docs_of):
    scored = score_documents(docs_of([(1, "a b")]), lit(True)).first()
    assert scored[:6] == (1, True, 3, 0, 0, 0.0) and math.isfinite(scored.score)
    assert score_documents(docs_of([]), lit(False)).collect() == []
