"""Edge-case input rows for the business rules. The malformed strings are synthetic test data."""

from __future__ import annotations

import random
from collections.abc import Iterator

from feedwright import rules
from feedwright.days import DAY_MS, HOUR_MS, MINUTE_MS, day_start_ms
from tests.tables import (
    CLICK_EVENT,
    EXPOSURE_EVENT,
    PAGE_STAY_EVENT,
    make_item_row,
    event,
    to_hour_key,
    make_moderation_row,
)

LONG_MAX = 2**63 - 1

CONTENTS = [str(n) for n in range(101, 113)]
EDGE_CASE_CONTENTS = [
    None,
    "",
    "0",
    "-0.00",
    "0.5",
    "+101",
    "0101",
    " 101\n",
    "1e3",
    "5.",
    "９",
    "9" * 20,
]
DEVICES = ["d1", "d1", "d1", "d2", "d3", "d4", "d5", "d6", "d7"]
EDGE_CASE_DEVICES = [None, "", " d1", "D1", "00-00", "设备", "a:b"]
EVENT_TYPES = [
    EXPOSURE_EVENT,
    "channel_item_exposure",
    CLICK_EVENT,
    CLICK_EVENT,
    PAGE_STAY_EVENT,
    "content_like",
    "content_share",
]
EDGE_CASE_EVENT_TYPES = [
    None,
    "",
    " content_click",
    "CONTENT_CLICK",
    "content_rate",
    "content_dislike",
]
EDGE_CASE_ALGORITHMS = [None, "", "null", "NULL", "v_ctr2 ", "app", "unk"]
EDGE_CASE_VERSIONS = [
    None,
    "",
    "1.0.7",
    "1.0.6",
    "1.0.10",
    "1..9",
    "01.0.7",
    "dev",
    "9" * 25,
    "1.0.7.1",
]
EDGE_CASE_DURATIONS = [
    None,
    "",
    "12.9",
    "-12.9",
    " 7 ",
    "1e3",
    ".5",
    "0",
    str(LONG_MAX),
    "9" * 20,
]
NON_FINITE_RATINGS = ["inf", " inf", "Infinity", "-Infinity", "NaN"]
EDGE_CASE_RATINGS = [*NON_FINITE_RATINGS, "-1", "-0", "1e-3", ".5", "1d", "", "\t2"]
EDGE_CASE_EPOCH_TIMES = [
    None,
    "",
    "soon",
    "1.7168e12",
    "1716800000000.0",
    " +1716800000000\t",
    str(rules.EARLIEST_EVENT_MS),
    str(rules.EARLIEST_EVENT_MS - 1),
    str(LONG_MAX),
    str(LONG_MAX + 1),
    str(-LONG_MAX - 1),
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2024-06-01",
    "2024060110",
    "2024/05/31T23:59:59.5",
    "2024-02-30 10:00:00",
    "2024-06-01 24:00:00",
    "0000-00-00 00:00:00",
    "2024-06-09 23:59:59",
    "2024-06-09 23:59:59.0",
    "2024-06-10 00:00:00",
]
NEARLY_BANNED_TAGS = ["a:7:", "a:7:n:", ":7:n", "a:7:n:x", "a: 7:n"]
EDGE_CASE_TAGS = [None, "", *NEARLY_BANNED_TAGS, "a::n", "a:1:n\n,,b:2:🌙::", ":::"]
AUTHORS = ["a1", "a2", "a3", "a4", "a5"]
EDGE_CASE_AUTHORS = [None, "", " a1", "A1", "a2\n", " 8"]

_MIDNIGHTS = [day_start_ms(day) for day in (20240531, 20240606, 20240608, 20240610)]
_OFFSETS = [
    0,
    MINUTE_MS,
    30 * MINUTE_MS,
    HOUR_MS,
    2 * HOUR_MS,
    -30 * MINUTE_MS,
    -MINUTE_MS,
]
_ARRIVAL_DAYS = [
    20240228,
    20240229,
    20240308,
    20240309,
    20240602,
    20240607,
    20240609,
    20240610,
]


class EdgeCaseRandom(random.Random):
    """A random generator that picks typical values most of the time and edge cases otherwise."""

    def mostly(self, typical_values: list, edge_cases: list) -> object:
        return self.choice(edge_cases if self.random() < 0.15 else typical_values)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for the four feeds, with ties, duplicates, boundary times and overflowing values."""
    rng = EdgeCaseRandom(seed)
    tables = {
        "action_log": list(_generate_events(rng)),
        "action_detail": [_random_action_detail(rng) for _ in range(300)],
        "item_info": [_random_item_edit(rng) for _ in range(400)],
        "author_status": [_random_author_status(rng) for _ in range(120)],
    }
    return {
        name: rows + rng.sample(rows, len(rows) // 10) for name, rows in tables.items()
    }


def _random_time_ms(rng: EdgeCaseRandom) -> int:
    return rng.choice(_MIDNIGHTS) + rng.choice(_OFFSETS) + rng.choice([-1, 0, 0, 1])


def _generate_events(rng: EdgeCaseRandom) -> Iterator[dict]:
    for _ in range(3000):
        time_ms = _random_time_ms(rng)
        device = rng.mostly(DEVICES, EDGE_CASE_DEVICES)
        yield event(
            rng.mostly(EVENT_TYPES, EDGE_CASE_EVENT_TYPES),
            device,
            rng.mostly(CONTENTS[: rng.randint(1, len(CONTENTS))], EDGE_CASE_CONTENTS),
            rng.mostly([time_ms], EDGE_CASE_EPOCH_TIMES),
            hour=to_hour_key(
                time_ms
                + rng.mostly([0], [DAY_MS, -DAY_MS, DAY_MS + HOUR_MS, 5 * DAY_MS])
            ),
            version=rng.mostly(["1.1.0"], EDGE_CASE_VERSIONS),
            imei=rng.mostly(
                [f"phone-{device}"], [None, " ", "000", f" PHONE-{device}\t", "ÄÖ"]
            ),
            ios=rng.mostly([None], [f"Pad-{device}", f"phone-{device}", "0-0"]),
            algo=rng.mostly(["v_ctr2", "v_lr_v1"], EDGE_CASE_ALGORITHMS),
            page_name=rng.mostly(rules.STAY_PAGES, [None, "page_video_details"]),
            duration=rng.mostly([str(rng.randrange(10_000))], EDGE_CASE_DURATIONS),
            rate=rng.mostly([None, "0.5"], EDGE_CASE_RATINGS),
        )
    for offset in [*range(-5, 5), MINUTE_MS - 6, MINUTE_MS - 5]:
        yield event(CLICK_EVENT, "machine", "101", _MIDNIGHTS[1] + offset)
    for map_value in (None, {}):
        yield {
            **event(),
            "platform": map_value,
            "event_infos": map_value,
            "event_values": map_value,
        }
    yield event(version="1.0.0", hour=2024062003)


def _random_action_detail(rng: EdgeCaseRandom) -> dict:
    misc_map = {
        "algoVersion": rng.mostly(["v_ctr2"], EDGE_CASE_ALGORITHMS),
        "content_id": "ignored",
        "page_name": rng.choice([None, "page"]),
        "duration": rng.choice(EDGE_CASE_DURATIONS),
    }
    return {
        "umid": rng.mostly(DEVICES, EDGE_CASE_DEVICES),
        "imei": rng.mostly(["phone"], [None, "", "0", "00", " 0"]),
        "content_id": rng.mostly(CONTENTS, EDGE_CASE_CONTENTS),
        "event_name": rng.mostly(EVENT_TYPES, EDGE_CASE_EVENT_TYPES),
        "misc_map": rng.mostly([misc_map], [None, {}]),
        "stat_hour": to_hour_key(_random_time_ms(rng)),
    }


def _random_item_edit(rng: EdgeCaseRandom) -> dict:
    timestamps = ["2024-05-01 10:00:00", "2024-05-31 00:00:00", "2024-06-06 00:30:00"]
    tags = ",".join(f"theme:{n}:name" for n in rng.choices(range(1, 7), k=3))
    return make_item_row(
        rng.mostly([*CONTENTS, *map(str, range(200, 240))], EDGE_CASE_CONTENTS),
        type=rng.mostly(["video", "comic"], [None, ""]),
        author_id=rng.mostly(AUTHORS, EDGE_CASE_AUTHORS),
        author=rng.mostly(["Ann"], [None, "", "ｚ", "🌙"]),
        channel=rng.mostly(["game", "novel"], [None, "", " game\n", "game　"]),
        publish_time=rng.mostly(timestamps, EDGE_CASE_TIMESTAMPS),
        update_time=rng.mostly(timestamps, EDGE_CASE_TIMESTAMPS),
        tag=rng.mostly([tags], EDGE_CASE_TAGS),
        status=rng.mostly([1], [None, 0, 2]),
        stat_date=rng.choice(_ARRIVAL_DAYS),
    )


def _random_author_status(rng: EdgeCaseRandom) -> dict:
    return make_moderation_row(
        rng.mostly(AUTHORS, EDGE_CASE_AUTHORS),
        rng.mostly(
            [1, 1, 1, 0, 2], [None, "", "1.0", " +01", -1, LONG_MAX, -LONG_MAX - 1]
        ),
        rng.mostly([_random_time_ms(rng)], [*EDGE_CASE_EPOCH_TIMES, -5, 0]),
    )
