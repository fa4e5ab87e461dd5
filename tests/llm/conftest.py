"""Fixtures for the training-data operators."""

import random

import pytest

from tests.llm.corpus import DOCS_SCHEMA, doc_rows


@pytest.fixture
def dice():
    return random.Random(7)


@pytest.fixture
def docs_of(frame):
    """Return a factory that builds a multi-partition documents DataFrame from (id, text) pairs."""
    return lambda pairs: frame(DOCS_SCHEMA, doc_rows(pairs)).repartition(3)
