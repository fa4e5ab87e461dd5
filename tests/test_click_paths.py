"""Test click transitions against brute force, with clicks on fine and coarse time bucket boundaries."""

import random

import pytest

from feedwright import rules
from feedwright.behaviour.paths import MOMENT_MS, build_click_transitions
from feedwright.datasets.events import distinct_clicks
from feedwright.sources import Feeds
from tests.compare import assert_rows, executed_plan
from tests.tables import NOON_MS


@pytest.mark.parametrize("reach", [1, 3])
def test_transitions_match_full_sort_per_device(frame, reach):
    rng, gap = random.Random(0), rules.VISIT_GAP_MS
    boundaries = (-gap, 0, MOMENT_MS, 3 * MOMENT_MS, gap, 2 * gap, 9 * gap)
    times = [
        NOON_MS + boundary + offset for boundary in boundaries for offset in (-1, 0, 1)
    ]
    paths = {
        f"d{size}": sorted(
            {(rng.choice(times), rng.choice("abcdef")) for _ in range(size)}
        )
        for size in (1, 5, 10, 20, 40, 200)
    }
    expected = [
        (device, content, next_content)
        for device, path in paths.items()
        for next_index, (time, content) in enumerate(path, 1)
        for next_time, next_content in path[next_index : next_index + reach]
        if next_content != content and next_time - time <= gap
    ]
    rows = [(device, *click) for device, path in paths.items() for click in path]
    clicks = frame("device string, time bigint, content_id string", rows)
    assert_rows(build_click_transitions(clicks, reach), expected)


def test_both_transition_types_share_one_file_scan(spark, small_dir):
    plan = executed_plan(
        build_click_transitions(distinct_clicks(Feeds(spark, small_dir).log()))
    )
    assert plan.count("FileScan") == 1
