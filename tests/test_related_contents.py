"""Test that the related-content search does not broadcast its tables."""

from feedwright.recommend.by_tags import related_by_tags
from tests.compare import executed_plan


def test_long_highly_compressible_tag_lists_are_not_broadcast(frame):
    rows = [(f"c{i}", [str(tag) for tag in range(180)]) for i in range(12)]
    related_df = related_by_tags(
        frame("content_id string, tag_ids array<string>", rows)
    )
    assert "Broadcast" not in executed_plan(related_df)
    assert [row.jaccard for row in related_df.collect()] == [1.0] * 120
