"""Edge case and shuffle tests for sessionization, click attribution and funnel analysis.

All events, including the malformed ones, are synthetic.
"""

import random

import pytest

from feedwright.behaviour.funnel import STAGES, compute_funnel
from feedwright.behaviour.responses import attribute_clicks
from feedwright.behaviour.visits import sessionize_events
from feedwright.days import HOUR_MS, MINUTE_MS
from feedwright.session import settings
from feedwright.specs import load_spec
from tests.compare import assert_matches_sql, assert_rows
from tests.tables import CLICK_EVENT, EXPOSURE_EVENT, NOON_MS, PAGE_STAY_EVENT, event

LIKE_EVENT = "content_like"
SHARE_EVENT = "content_share"

HALF_HOUR_MS = 30 * MINUTE_MS
MAX_TIMESTAMP_MS = 2**63 - 1


@pytest.fixture(autouse=True)
def unmerged_tasks(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def log_of(feeds_of):
    return lambda rows: feeds_of(action_log=rows).log()


def collect_shuffle_stages(df):
    """Execute ``df`` and return its shuffle stages, ordered from upstream to downstream."""

    def iter_shuffle_stages(node):
        name, children = node.nodeName(), node.children()
        if name.endswith("QueryStage"):
            yield from iter_shuffle_stages(node.plan())
        for n in range(children.size()):
            yield from iter_shuffle_stages(children.apply(n))
        if name == "ShuffleQueryStage":
            yield node

    df.collect()
    return list(
        iter_shuffle_stages(df._jdf.queryExecution().executedPlan().executedPlan())
    )


def get_shuffle_row_counts(df):
    metrics = (stage.shuffle().metrics() for stage in collect_shuffle_stages(df))
    return [metric.apply("shuffleRecordsWritten").value() for metric in metrics]


def get_max_task_shuffle_share(df):
    """Return the largest fraction of the total shuffle bytes of ``df`` read by a single task."""
    stats = (stage.mapStats().get() for stage in collect_shuffle_stages(df))
    partition_sizes = [size for stat in stats for size in stat.bytesByPartitionId()]
    return max(partition_sizes) / sum(partition_sizes)


class TestVisits:
    def test_shuffles_events_once_then_only_aggregates(self, log_of):
        rows = [
            event(device=f"d{d}", time=NOON_MS + n)
            for d in range(10)
            for n in range(20)
        ]
        assert get_shuffle_row_counts(sessionize_events(log_of(rows))) == [200, 10, 10]

    def test_single_device_burst_is_spread_across_partitions(self, log_of):
        rows = [event(time=NOON_MS + offset) for offset in range(0, HALF_HOUR_MS, 500)]
        assert get_max_task_shuffle_share(sessionize_events(log_of(rows))) < 0.6

    def test_deduplicates_events_with_null_safe_equality(self, log_of):
        names = (
            None,
            "",
            PAGE_STAY_EVENT,
            EXPOSURE_EVENT,
            "channel_item_exposure",
            CLICK_EVENT,
        )
        rows = [
            event(name, content=content, hour=hour)
            for name in names
            for content in (None, "", "1", " 1")
            for hour in (2024060112, 2024060203)
        ]
        assert_rows(
            sessionize_events(log_of(rows)), [("d1", 1, NOON_MS, NOON_MS, 24, 8, 4)]
        )

    def test_drops_rows_without_valid_device_or_time(self, log_of):
        rows = [
            event(device=None),
            event(device=""),
            event(time=None),
            event(time="soon"),
        ]
        assert_rows(sessionize_events(log_of(rows)), [])

    @pytest.mark.parametrize("gap", [1_000, 7 * MINUTE_MS, HALF_HOUR_MS, 3 * HOUR_MS])
    def test_session_ends_only_when_inactivity_exceeds_gap(self, log_of, gap):
        next_start = NOON_MS + 2 * gap + 1
        rows = [
            event(time=time)
            for time in (
                NOON_MS - 1,
                NOON_MS,
                NOON_MS + gap,
                next_start,
                str(MAX_TIMESTAMP_MS),
            )
        ]
        expected = [
            ("d1", 1, NOON_MS - 1, NOON_MS + gap, 3, 0, 3),
            ("d1", 2, next_start, next_start, 1, 0, 1),
            ("d1", 3, MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS, 1, 0, 1),
        ]
        assert_rows(sessionize_events(log_of(rows * 2), gap), expected)


class TestClickAttribution:
    def test_shuffles_flat_rows_once_and_replicates_only_exposures(self, log_of):
        rows = [
            event(name, time=time)
            for name in (EXPOSURE_EVENT, CLICK_EVENT)
            for time in (NOON_MS - 1, NOON_MS)
        ]
        attributed_clicks = attribute_clicks(log_of(rows))
        assert get_shuffle_row_counts(attributed_clicks) == [5]
        assert (
            "struct"
            not in collect_shuffle_stages(attributed_clicks)[0].schema().treeString()
        )

    def test_hot_key_is_spread_across_partitions(self, log_of):
        rows = [
            event((EXPOSURE_EVENT, CLICK_EVENT)[n % 2], time=NOON_MS + n * MINUTE_MS)
            for n in range(4_000)
        ]
        assert get_max_task_shuffle_share(attribute_clicks(log_of(rows))) < 0.4

    @pytest.mark.parametrize("copies", [1, 3])
    def test_attributes_each_click_once_despite_duplicates(self, log_of, copies):
        exposure_ms = NOON_MS - 1
        delays = (-1, 0, 1, HALF_HOUR_MS, HALF_HOUR_MS + 1)
        rows = [
            *(
                event(EXPOSURE_EVENT, time=exposure_ms, algo=algo)
                for algo in ("b", "a", None)
            ),
            *(event(time=exposure_ms + delay, algo="own") for delay in delays),
            *(event(content=" 1 ", time=exposure_ms + delay) for delay in delays),
        ]
        expected = [
            *(
                ("d1", "1", exposure_ms + delay, exposure_ms, delay, "a")
                for delay in (0, 1, HALF_HOUR_MS)
            ),
            *(
                ("d1", "1", exposure_ms + delay, None, None, None)
                for delay in (-1, HALF_HOUR_MS + 1)
            ),
        ]
        assert_rows(attribute_clicks(log_of(rows * copies)), expected)

    def test_simultaneous_clicks_with_different_keys_are_not_duplicates(self, log_of):
        rows = [event(EXPOSURE_EVENT), event(), event(device="d2"), event(content="2")]
        expected = [
            ("d1", "1", NOON_MS, NOON_MS, 0, "unk"),
            ("d2", "1", NOON_MS, None, None, None),
            ("d1", "2", NOON_MS, None, None, None),
        ]
        assert_rows(attribute_clicks(log_of(rows)), expected)

    def test_drops_clicks_missing_device_content_or_time(self, log_of):
        rows = [
            event(**{key: value})
            for key in ("device", "content", "time")
            for value in (None, "")
        ]
        assert_rows(
            attribute_clicks(log_of([event(EXPOSURE_EVENT), event(None), *rows])), []
        )


class TestFunnel:
    def test_shuffles_exposures_once_as_one_row_per_device_and_content(self, log_of):
        times = range(NOON_MS, NOON_MS + 20 * HOUR_MS, HOUR_MS)
        rows = [
            event(EXPOSURE_EVENT, f"d{d}", time=time)
            for d in range(10)
            for time in times
        ]
        assert sum(get_shuffle_row_counts(compute_funnel(log_of(rows)))[:-1]) == 10

    def test_hot_key_events_are_pruned_before_shuffle_to_one_task(self, log_of):
        event_names = (SHARE_EVENT, LIKE_EVENT, CLICK_EVENT, EXPOSURE_EVENT)
        rows = [
            event(event_names[n % 4], time=NOON_MS + n * 1_000)
            for n in range(HALF_HOUR_MS // 1_000)
        ]
        funnel = compute_funnel(log_of(rows))
        assert_rows(funnel, [("unk", 1, 1, 1, 1)])
        pair_shuffle_stage = collect_shuffle_stages(funnel)[-2]
        assert pair_shuffle_stage.shuffle().metrics().apply("dataSize").value() < 2_000

    @pytest.mark.parametrize("start", [NOON_MS, MAX_TIMESTAMP_MS - HALF_HOUR_MS])
    def test_random_event_sequences_match_sql_spec(self, feeds_of, start):
        rng = random.Random(0)
        # Use a few timestamps on and between time bucket boundaries so ties and duplicates are common.
        times = [
            start + n * 10 * MINUTE_MS + offset
            for n in range(3)
            for offset in (-1, 0, 1, 2, 3)
        ]
        rows = [
            event(
                rng.choice(event_names),
                f"d{pair_id % 50}",
                str(1 + pair_id // 50),
                str(rng.choice(times[: 3 + pair_id % 13])),
                # Algorithm names unique to each (device, content) pair give it its own result row.
                algo=f"{pair_id}{rng.choice('ab')}",
            )
            for pair_id in range(3_000)
            for event_names in rng.choices(list(STAGES.values()), k=rng.randint(1, 14))
        ]
        feeds = feeds_of(action_log=rows)
        assert_matches_sql(
            compute_funnel(feeds.log()), feeds.folder, load_spec("engagement_funnel")
        )

    def test_entry_requires_exposure_with_device_content_and_time(self, log_of):
        invalid_fields = [
            {key: value}
            for key in ("device", "content", "time")
            for value in (None, "")
        ]
        rows = [
            *(event(EXPOSURE_EVENT, **overrides) for overrides in invalid_fields),
            *(event(name) for name in (None, CLICK_EVENT, LIKE_EVENT, SHARE_EVENT)),
        ]
        assert_rows(compute_funnel(log_of(rows)), [])
