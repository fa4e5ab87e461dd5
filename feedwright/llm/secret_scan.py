"""Detect and redact credentials using known patterns and a randomness model."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedwright.llm.markov import RandomnessModel
from feedwright.llm.tasks import map_texts, broadcast_object

PLACEHOLDER = "[REDACTED]"
# A token is random if its log-likelihood ratio reaches this many nats per character.
MIN_EVIDENCE = 0.7
# Shorter tokens use the threshold for this length, as they more often look random by chance.
_EVIDENCE_FLOOR_LENGTH = 20


class SecretRule(NamedTuple):
    """A regex whose last group (or whole match, if it has none) is a secret when long enough.

    ``clue`` is a prefilter regex that must match any text containing such a secret; other texts are
    skipped.
    """

    pattern: str
    min_length: int
    clue: str


_ASSIGNMENT_PATTERN = (
    r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?"""
)
RULES = {
    "assign": SecretRule(
        _ASSIGNMENT_PATTERN + r"([A-Za-z0-9+/_.=-]+)", 6, _ASSIGNMENT_PATTERN
    ),
    "access": SecretRule(r"AKIA[A-Z0-9]+", 20, "AKIA"),
    "hex": SecretRule(r"[0-9a-f]{24,}", 24, r"[0-9a-f]{24}"),
}
RANDOM_KIND = "random"
_CANDIDATE_RULE = SecretRule(r"[A-Za-z0-9+/_-]{16,}={0,2}", 16, r"[A-Za-z0-9+/_-]{16}")

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)

Span = tuple[str, int, int]


def with_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_evidence: float = MIN_EVIDENCE,
    *,
    output: str = "secrets",
) -> DataFrame:
    """Add an ``output`` column of the secrets in ``text``, as (kind, start, end) in code points.

    Each rule in ``RULES`` reports its leftmost non-overlapping matches in full, so an assignment
    span starts at the key name. Any other token of 16 or more key characters that is not all
    punctuation is reported as ``random`` if its log-likelihood ratio reaches ``min_evidence`` per
    character, counting at least 20 characters. Spans are sorted by start, then by kind (``RULES``
    order, then ``random``). Spans of different kinds may overlap.

    Null or empty text has no secrets. All rows and columns are preserved, except that an existing
    ``output`` column is replaced. No shuffle is needed, and the model is a fixed-size lookup table.
    """
    broadcast_model = broadcast_object(docs.sparkSession, model)

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            _find_secrets(texts, broadcast_model.value, min_evidence), _SPANS_TYPE
        )

    return_type = "array<struct<kind: string, start: int, end: int>>"
    return docs.withColumn(output, map_texts("text", scan, return_type))


def redact_secrets(
    docs: DataFrame, model: RandomnessModel, min_evidence: float = MIN_EVIDENCE
) -> DataFrame:
    """Replace the secrets that ``with_secrets`` detects in ``text`` with ``PLACEHOLDER``.

    Only an assignment's value is redacted, as the key name is not sensitive. Nulls are preserved.
    """
    broadcast_model = broadcast_object(docs.sparkSession, model)

    def redact(texts: pa.Array) -> pa.Array:
        spans_by_row = _find_secrets(
            texts, broadcast_model.value, min_evidence, values_only=True
        )
        redacted = [
            _redact_spans(texts[row].as_py(), spans)
            for row, spans in enumerate(spans_by_row)
            if spans
        ]
        return pc.replace_with_mask(
            texts, list(map(bool, spans_by_row)), pa.array(redacted, texts.type)
        )

    return docs.withColumn("text", map_texts("text", redact, "string"))


def _find_secrets(
    texts: pa.Array,
    model: RandomnessModel,
    min_evidence: float,
    values_only: bool = False,
) -> list[list[Span]]:
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    rule_matches = set()
    for kind, rule in RULES.items():
        for row, start, end, secret in _iter_rule_matches(texts, rule):
            value_start = end - len(secret)
            spans_by_row[row].append((kind, value_start if values_only else start, end))
            rule_matches.add((row, value_start, end))

    candidates = [
        match
        for match in _iter_rule_matches(texts, _CANDIDATE_RULE)
        if match[:3] not in rule_matches
    ]
    tokens = pa.array([token.rstrip("=") for *_, token in candidates], pa.string())
    for (row, start, end, token), log_ratio in zip(
        candidates, model.log_likelihood_ratios(tokens)
    ):
        threshold = min_evidence * max(end - start, _EVIDENCE_FLOOR_LENGTH)
        # Skip punctuation-only tokens such as table borders, which score high but are not secrets.
        if log_ratio >= threshold and token.strip("+/_-="):
            spans_by_row[row].append((RANDOM_KIND, start, end))
    return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]


def _iter_rule_matches(
    texts: pa.Array, rule: SecretRule
) -> Iterator[tuple[int, int, int, str]]:
    pattern = re.compile(rule.pattern, re.ASCII)
    prefilter_mask = pc.match_substring_regex(texts, rule.clue).fill_null(False)
    for row in np.flatnonzero(prefilter_mask).tolist():
        for match in pattern.finditer(texts[row].as_py()):
            if len(secret := match[pattern.groups]) >= rule.min_length:
                yield row, *match.span(), secret


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], PLACEHOLDER]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
