"""Tests for secret detection rules, the randomness model and redaction. All credentials are fake."""

import hashlib
import re
import string

import pyarrow as pa
import pytest

from feedwright.llm.markov import fit_randomness_model, generate_labelled_samples
from feedwright.llm.queries import read_table, secret_findings
from feedwright.llm.secret_scan import MIN_EVIDENCE, redact_secrets, with_secrets
from tests.llm.corpus import edge_case_documents

HEX = "0f" * 12
ACCESS = "AKIA" + "X7" * 8
OPAQUE = "q7Zr9XkW2vBn5TpLj8HcY3mD"
ASSIGNMENT_REGEX = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
PATTERNS = [
    ("assign", ASSIGNMENT_REGEX, 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def find_expected_secret_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in PATTERNS
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    empty_docs = spark.range(0).selectExpr("id AS doc_id", "'' AS text")
    return fit_randomness_model(generate_labelled_samples(empty_docs))


def test_rules_report_leftmost_matches_as_code_point_offsets(docs_of, dice, model):
    parts = [
        HEX,
        HEX[1:],
        ACCESS,
        ACCESS[:-1],
        "ToKen",
        "to\u212aen",
        "api_key",
        "abc",
        *"=: '😀é",
    ]
    documents = [
        (n, "".join(dice.choices(parts, k=14))) for n in range(600)
    ] + edge_case_documents(dice)
    results = with_secrets(docs_of(documents), model, output="spans").collect()
    assert len(results) == len(documents)
    for row in results:
        assert [
            tuple(span) for span in row.spans if span.kind != "random"
        ] == find_expected_secret_spans(row.text)


def test_assignment_span_starts_at_key_name(docs_of, spark, tmp_path):
    docs = docs_of([(1, f'😀 Token = "{HEX}" secret=short apikey:{OPAQUE}')])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    (row,) = secret_findings(spark, str(tmp_path)).collect()
    assert (row.n_assign, row.n_access, row.n_hex) == (2, 0, 1)
    assert row.spans == "assign:2:35,hex:11:35,assign:50:81"
    assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()


def test_model_distinguishes_unseen_keys_from_identifiers(model, dice):
    def compute_flagged_rate(tokens):
        ratios = model.log_likelihood_ratios(pa.array(tokens))
        return sum(
            ratio >= MIN_EVIDENCE * len(t) for ratio, t in zip(ratios, tokens)
        ) / len(tokens)

    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
    ]
    keys = ["".join(dice.choices(alphabet, k=32)) for alphabet in alphabets * 300]
    identifiers = [
        name for name in dir(pa.lib) + dir(pa.compute) + dir(pytest) if len(name) >= 20
    ]
    assert (
        len(identifiers) > 100
        and compute_flagged_rate(identifiers) < 0.02
        and compute_flagged_rate(keys) > 0.97
    )


@pytest.mark.parametrize("length", [16, 19])
def test_redacts_short_keys_but_not_short_identifiers(docs_of, model, dice, length):
    def compute_redaction_rate(tokens):
        docs = docs_of([(n, f"use {token} here") for n, token in enumerate(tokens)])
        texts = [row.text for row in redact_secrets(docs, model).collect()]
        return texts.count("use [REDACTED] here") / len(tokens)

    # These are fake keys generated for the test.
    alphabet = string.ascii_letters + string.digits
    keys = ["".join(dice.choices(alphabet, k=length)) for _ in range(500)]
    identifiers = [
        name
        for name in dir(pa.lib) + dir(pa.compute) + dir(pytest)
        if 16 <= len(name) < 20
    ]
    assert compute_redaction_rate(keys) > 0.95
    assert len(identifiers) > 100 and compute_redaction_rate(identifiers) < 0.02
    assert compute_redaction_rate(["+---+---+------+"]) == 0


def test_redaction_replaces_overlapping_spans_once(docs_of, model):
    cases = {
        f'é token = "{HEX}" and {OPAQUE}.': 'é token = "[REDACTED]" and [REDACTED].',
        "getDefaultConnectionTimeout token=abc": "getDefaultConnectionTimeout token=abc",
        "": "",
        None: None,
    }
    docs = docs_of(list(enumerate(cases)))
    redacted = redact_secrets(docs, model)
    assert redacted.columns == docs.columns
    assert [row.text for row in redacted.orderBy("doc_id").collect()] == list(
        cases.values()
    )
    assert redact_secrets(docs_of([]), model).collect() == []


def test_long_corpus_words_are_not_flagged_as_secrets(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    rows = secret_findings(spark, medium_dir).join(docs, "doc_id").collect()
    assert all(
        row.n_assign + row.n_access + row.n_hex
        == len(find_expected_secret_spans(row.text))
        for row in rows
    )
    assert sum(row.n_random for row in rows) <= 0.005 * len(rows)
