"""End-to-end tests for the CLI."""

from pathlib import Path

import pytest

from feedwright.cli import ITEM_JOBS, RANGE_JOBS, main
from feedwright.workspace import shared_folder
from tests.compare import assert_rows
from tests.tables import (
    CLICK_EVENT,
    DAY,
    EXPOSURE_EVENT,
    make_item_row,
    event,
    append_to_feed,
    write_tables,
)

OUTPUT_TABLE_BY_JOB = {
    "detail-actions": "detail_actions",
    "device-profiles": "device_profiles",
    "backfill-items": "items",
    "merge-catalog": "item_catalog",
    "audit-actions": "rejected_actions",
    "audit-items": "rejected_items",
}


@pytest.fixture
def run(tmp_path, warehouse):
    detail = {"umid": "d1", "imei": "p", "content_id": "1", "stat_hour": DAY * 100}
    tables = {
        "item_info": [
            make_item_row("1"),
            make_item_row("2"),
            make_item_row("3", status=0),
        ],
        "action_detail": [detail],
    }
    folder = write_tables(tmp_path / "in", but="action_log", **tables)
    log_rows = [
        event(name, imei="p", algo="new")
        for name in (EXPOSURE_EVENT, EXPOSURE_EVENT, CLICK_EVENT)
    ]
    append_to_feed(tmp_path / "in", "action_log", [*log_rows, event(device=None)])
    return lambda *args: main(
        ["--input", folder, "--output", warehouse.folder, *map(str, args)]
    )


@pytest.mark.parametrize("job", [*RANGE_JOBS, *ITEM_JOBS])
def test_each_job_writes_its_table(run, warehouse, job):
    run(job, DAY)
    assert list(
        Path(warehouse.path(OUTPUT_TABLE_BY_JOB.get(job, job))).rglob("*.parquet")
    )


def test_job_accepts_parameters(run, warehouse):
    run("report", DAY, "--set", 'algorithms=["new", "idle"]', "--set", "missing=null")
    report = warehouse.day_table("report").read().select("name", "pv")
    assert_rows(report, [("new", 2), ("idle", None), ("app", 2)])


def test_downstream_jobs_read_daily_run_output(spark, run, warehouse, capsys):
    catalog_args = ("--table", "actions=clean_actions")
    run(*catalog_args, "daily", DAY, DAY + 1)
    assert spark.read.table("clean_actions").count() == 3

    run(*catalog_args, "rates", DAY, "--algorithms", "new")
    assert "|20240601|new|1|0.5|1.0|" in capsys.readouterr().out.replace(" ", "")
    run(*catalog_args, "volume", DAY, DAY + 1)
    assert "|20240601|3|1|\n|20240602|0|0|" in capsys.readouterr().out.replace(" ", "")
    run(*catalog_args, "purge-bots", DAY)
    assert warehouse.day_table("purged_actions").read().isEmpty()
    run("merge-ratings", DAY)
    assert warehouse.keyed_table("strongest_ratings").read().count() == 1


def test_feed_job_saves_model_and_cleans_up_intermediate_tables(spark, run, warehouse):
    paths_before = set(Path(shared_folder(spark)).rglob("*"))
    run("feed", DAY)
    (model_path,) = Path(warehouse.path("models/clicks")).iterdir()
    run("feed", DAY + 1, "--model", model_path)

    feed = warehouse.day_table("feed").read().select("imei", "item_id", "stat_date")
    assert_rows(feed, [("p", "2", DAY), ("p", "2", DAY + 1)])
    assert set(Path(shared_folder(spark)).rglob("*")) == paths_before


def test_stream_stops_after_processing_available_data(run, warehouse):
    run("stream", "live_actions", "--max-files", 1)
    assert warehouse.appended("live_actions").count() == 3


def test_stream_reads_from_catalog_table(spark, run, warehouse, feeds_of):
    feeds_of(action_log=[event()]).log().write.partitionBy("stat_date").saveAsTable(
        "live_log"
    )
    run("--table", "action_log=live_log", "stream", "live_actions")
    assert_rows(
        warehouse.appended("live_actions").select("imei", "stat_date"), [("d1", DAY)]
    )


def test_query_accepts_parameters_and_saves_result_as_table(spark, run, warehouse):
    run("query", "items_latest", "--set", "job_date=20240430", "--save-as", "in_april")
    stored = spark.read.parquet(warehouse.path("in_april")).select(
        "content_id", "outcome"
    )
    assert_rows(stored, [("1", "unreleased"), ("2", "unreleased")])


@pytest.mark.parametrize(
    ("words", "complaint"),
    [
        (["report", "20240631"], "not a yyyyMMdd date"),
        (["--table", "nothing=db.table", "report", DAY], "input or day table"),
        (["report", "202413"], "not a yyyyMMdd date"),
        (["query", "nothing"], "invalid choice"),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, capsys, words, complaint):
    with pytest.raises(SystemExit):
        run(*words)
    assert complaint in capsys.readouterr().err
