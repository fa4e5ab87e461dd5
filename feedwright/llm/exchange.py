"""Exchange clustering of words by their bigrams (Martin, Liermann and Ney, 1998)."""

from __future__ import annotations

import numpy as np

# Two classes are reserved: one for document boundaries and one for unclassified words.
BOUNDARY, UNCLASSED = 0, 1
FIXED_CLASSES = 2

# Gains below this fraction of the largest likelihood term are ignored as rounding error.
_EPSILON = 1e-13


def aggregate_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into class bigram counts."""
    one_hot = np.eye(n_classes)[classes]
    return one_hot.T @ bigrams @ one_hot


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Return the class-dependent part of a class bigram model's log-likelihood."""
    return float(
        _xlogx(class_bigrams).sum()
        - _xlogx(class_bigrams.sum(0)).sum()
        - _xlogx(class_bigrams.sum(1)).sum()
    )


def fit_word_classes(bigrams: np.ndarray, n_classes: int) -> np.ndarray:
    """Assign a class to each word of a square bigram count matrix, most frequent word first.

    Move each word in turn to the class with the highest likelihood gain, until no word moves. Every
    move increases the likelihood, which guarantees convergence. The first ``FIXED_CLASSES`` words
    are singleton classes.
    """
    bigrams = bigrams.astype(float)
    classes = np.arange(len(bigrams))
    classes[n_classes:] = FIXED_CLASSES + classes[n_classes:] % (
        n_classes - FIXED_CLASSES
    )
    class_bigrams = aggregate_class_bigrams(bigrams, classes, n_classes)
    min_gain = _EPSILON * _xlogx(bigrams.sum())
    while True:
        old_classes = classes.copy()
        for word in range(FIXED_CLASSES, len(bigrams)):
            current_class = classes[word]
            self_count = bigrams[word, word]
            next_counts = np.bincount(classes, bigrams[word], n_classes)
            prev_counts = np.bincount(classes, bigrams[:, word], n_classes)
            next_counts[current_class] -= self_count
            prev_counts[current_class] -= self_count
            _add_word_counts(
                class_bigrams, current_class, -prev_counts, -next_counts, -self_count
            )
            gains = _compute_move_gains(
                class_bigrams, prev_counts, next_counts, self_count
            )
            best_class = FIXED_CLASSES + gains[FIXED_CLASSES:].argmax()
            if gains[best_class] - gains[current_class] > min_gain:
                classes[word] = best_class
            _add_word_counts(
                class_bigrams, classes[word], prev_counts, next_counts, self_count
            )
        if (classes == old_classes).all():
            return classes


def compute_context_gains(class_bigrams: np.ndarray) -> np.ndarray:
    """Return one context word's contribution to the gain of moving a word into each class.

    Columns are target classes. Rows are the classes of the preceding word, then those of the next
    word. For a word whose count is small relative to any class, the exchange gain is the sum of
    these values over its occurrences, so all such words can be reassigned in parallel tasks.
    """
    smoothed = [counts + 0.5 for counts in (class_bigrams, class_bigrams.T)]
    return np.concatenate([np.log(counts / counts.sum(axis=0)) for counts in smoothed])


def _add_word_counts(
    class_bigrams: np.ndarray,
    class_id: int,
    prev_counts: np.ndarray,
    next_counts: np.ndarray,
    self_count: float,
) -> None:
    class_bigrams[:, class_id] += prev_counts
    class_bigrams[class_id] += next_counts
    class_bigrams[class_id, class_id] += self_count


def _compute_move_gains(
    class_bigrams: np.ndarray,
    prev_counts: np.ndarray,
    next_counts: np.ndarray,
    self_count: float,
) -> np.ndarray:
    """Return the ``log_likelihood`` gain from adding an unassigned word to each class."""
    baseline = _xlogx(class_bigrams)
    diagonal = class_bigrams.diagonal()
    gains = (_xlogx(class_bigrams + next_counts) - baseline).sum(1)
    gains += (_xlogx(class_bigrams + prev_counts[:, None]) - baseline).sum(0)
    gains += _xlogx(diagonal + prev_counts + next_counts + self_count) + _xlogx(
        diagonal
    )
    gains -= _xlogx(diagonal + prev_counts) + _xlogx(diagonal + next_counts)
    # Context words count towards their own class totals regardless of the target class.
    for totals, delta in (
        (class_bigrams.sum(1) + prev_counts, next_counts.sum()),
        (class_bigrams.sum(0) + next_counts, prev_counts.sum()),
    ):
        gains -= _xlogx(totals + delta + self_count) - _xlogx(totals)
    return gains


def _xlogx(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
