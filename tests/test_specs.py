"""Test that query results exactly match their SQL specifications."""

import pytest

from feedwright import queries
from feedwright.specs import has_spec, load_spec
from tests.compare import assert_matches_sql

QUERIES_WITH_SPEC = [name for name in queries.__all__ if has_spec(name)]


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "name",
    [
        "basement_items_job",
        "user_events",
        "engagement_rollup",
        "item_based_recommendations",
    ],
)
def test_result_matches_spec_with_broadcasts_disabled(spark, awkward_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, awkward_dir), awkward_dir, load_spec(name)
    )
