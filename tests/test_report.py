"""Test the daily engagement and click-through rate reports against hand-computed values."""

from math import inf, nan
from pathlib import Path

import pytest

from feedwright.plans.actions import write_actions
from feedwright.plans.report import stored_click_through_rates, write_report
from feedwright.reports.daily import engagement_report
from tests.compare import assert_rows
from tests.tables import CLICK_EVENT, DAY, EXPOSURE_EVENT, PAGE_STAY_EVENT, event

PAGE_EVENT = "page_main_command"
LOG_EVENTS = [
    *(
        event(EXPOSURE_EVENT, device, algo="busy")
        for device in ("d1", "d1", "d1", "d2")
    ),
    event(CLICK_EVENT, "d1", algo="busy"),
    event(PAGE_STAY_EVENT, "d1", algo="busy", page_name=PAGE_EVENT, duration="12.9"),
    event(PAGE_STAY_EVENT, None, algo="busy", page_name=PAGE_EVENT, duration="-2"),
    event(
        PAGE_STAY_EVENT,
        "d1",
        algo="busy",
        page_name=PAGE_EVENT.upper(),
        duration="1000",
    ),
    event(EXPOSURE_EVENT, "d1", algo="unclicked"),
    event(EXPOSURE_EVENT, None, algo="anonymous"),
    event(CLICK_EVENT, "d3", algo="anonymous"),
    event(
        PAGE_STAY_EVENT, "d3", algo="anonymous", page_name=PAGE_EVENT, duration="long"
    ),
    event(EXPOSURE_EVENT, "d4", algo="absent", version="1.0.10"),
]
ALGORITHMS = ["busy", "unclicked", "anonymous", "absent"]


def test_engagement_report_rows(feeds_of):
    report_df = engagement_report(
        feeds_of(action_log=LOG_EVENTS).log(), DAY, ALGORITHMS
    )
    assert_rows(
        report_df.drop("stat_date"),
        [
            ("busy", 4, 2, 1, 1, 10, 0.25, 0.5, 5.0),
            ("unclicked", 1, 1, -1, -1, -1, -1.0, -1.0, -1.0),
            ("anonymous", 0, 0, 1, 1, None, inf, inf, None),
            ("absent", -1, -1, -1, -1, -1, 1.0, 1.0, 1.0),
            ("app", 5, 2, 2, 2, 10, 0.4, 1.0, 5.0),
        ],
    )


def test_empty_day_returns_all_rows_and_allows_null_for_missing_metrics(feeds_of):
    report_df = engagement_report(feeds_of().log(), DAY, ["absent"], missing=None)
    expected = [("absent", *[None] * 8), ("app", 0, 0, 0, 0, None, nan, nan, None)]
    assert_rows(report_df.drop("stat_date"), expected)


def test_rejects_algorithm_name_reserved_for_total_row(feeds_of):
    with pytest.raises(ValueError, match="names the total"):
        engagement_report(feeds_of().log(), DAY, ["app"])


def test_report_job_writes_one_file_per_day(feeds_of, warehouse):
    write_report(feeds_of(action_log=LOG_EVENTS), warehouse, [DAY, DAY + 1])
    files = Path(warehouse.path("report")).rglob("*.parquet")
    partition_dirs = sorted(file.parent.name for file in files)
    assert partition_dirs == ["stat_date=20240601", "stat_date=20240602"]


def test_report_job_rejects_invalid_date_before_writing(feeds_of, warehouse):
    with pytest.raises(ValueError, match="20240631"):
        write_report(feeds_of(), warehouse, "20240631")
    assert not Path(warehouse.folder).exists()


def test_stored_click_through_rates_preserve_requested_order(feeds_of, warehouse):
    write_actions(feeds_of(action_log=LOG_EVENTS), warehouse, DAY)
    rates_df = stored_click_through_rates(
        warehouse, DAY, ["it's absent", "anonymous", "busy"]
    )
    expected = [
        ("it's absent", 1, nan, nan),
        ("anonymous", 2, inf, inf),
        ("busy", 3, 0.25, 0.5),
    ]
    assert_rows(rates_df.drop("stat_date"), expected)
