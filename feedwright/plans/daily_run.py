"""Resumable entry point that runs all daily jobs over a date range."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from feedwright import rules
from feedwright.days import Day, day_range, parse_day
from feedwright.plans.actions import write_actions
from feedwright.plans.items import write_items
from feedwright.plans.progress import ProgressTracker
from feedwright.plans.ratings import write_ratings
from feedwright.plans.report import write_report
from feedwright.sinks import Warehouse
from feedwright.sources import Feeds

logger = logging.getLogger(__name__)


class Job(NamedTuple):
    """A daily job's write function, input feeds and entity key column."""

    write: Callable[[Feeds, Warehouse, list[int]], object]
    inputs: tuple[str, ...]
    key: str


class Step(NamedTuple):
    """One run of a job over a batch of days that are written and checkpointed together."""

    job: str
    days: list[int]


def _write_item_days(feeds: Feeds, warehouse: Warehouse, days: list[int]) -> None:
    for day in days:
        write_items(feeds, warehouse, day)


# Jobs in execution order, keyed by output table name.
JOBS = {
    "actions": Job(write_actions, ("action_log", "event_config"), "content_id"),
    "report": Job(write_report, ("action_log",), "name"),
    "ratings": Job(write_ratings, ("action_log", "event_scores"), "item_id"),
    "items": Job(
        _write_item_days,
        ("item_info", "author_status", "blocked_authors", "banned_tags"),
        "content_id",
    ),
}


def run_days(
    feeds: Feeds,
    warehouse: Warehouse,
    first_day: Day,
    last_day: Day,
    *,
    item_date: Day | None = None,
    days_per_step: int = 31,
    max_steps: int | None = None,
) -> list[Step]:
    """Run the pending steps in a date range and return the steps that ran.

    Log-based jobs run for the days present in the log. The item job runs for ``item_date``, which
    defaults to ``last_day``. A step is checkpointed only after its write succeeds, so interrupted
    steps are rerun. Days with late-arriving rows are also reprocessed. ``max_steps`` stops the run
    early so that it fits a scheduling window.
    """
    progress = ProgressTracker(warehouse, "daily")
    feeds.check("action_log")
    counts = dict.fromkeys(JOBS, feeds.logged_rows(day_range(first_day, last_day)))
    item_day = parse_day(last_day if item_date is None else item_date)
    counts["items"] = {
        item_day: feeds.read("item_info").count() + feeds.read("author_status").count()
    }
    steps = _split_into_steps(
        {job: progress.pending(job, counts[job]) for job in JOBS}, days_per_step
    )
    feeds.check(*sorted({name for step in steps for name in JOBS[step.job].inputs}))

    for name in JOBS:
        warehouse.day_table(name).create_if_absent()
    for step in steps[:max_steps]:
        JOBS[step.job].write(feeds, warehouse, step.days)
        progress.finish(step.job, {day: counts[step.job][day] for day in step.days})
        logger.info("finished %s from %d to %d", step.job, step.days[0], step.days[-1])
    return steps[:max_steps]


def partition_summary(warehouse: Warehouse) -> DataFrame:
    """Count rows and distinct keys in each non-empty partition of the daily jobs' tables."""
    key_dfs = [
        warehouse.day_table(name)
        .read()
        .select(lit(name).alias("table_name"), "stat_date", col(job.key).alias("key"))
        for name, job in JOBS.items()
    ]
    return (
        reduce(DataFrame.union, key_dfs)
        .groupBy("table_name", "stat_date")
        .agg(
            expr("count(*) AS row_count"), expr("count(DISTINCT key) AS distinct_keys")
        )
    )


def daily_run_with_restart(
    spark: SparkSession, data_dir: str, job_date: Day = rules.DEFAULT_JOB_DATE
) -> DataFrame:
    """Run the four daily jobs with a restart and return row and key counts per partition.

    To simulate an outage, the first run stops after one step and the second resumes from there.
    """
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    days = feeds.logged_days() or [job_date]
    run_days(
        feeds,
        warehouse,
        days[0],
        days[-1],
        item_date=job_date,
        days_per_step=7,
        max_steps=1,
    )
    run_days(feeds, warehouse, days[0], days[-1], item_date=job_date)
    return partition_summary(warehouse)


def _split_into_steps(
    pending_days: dict[str, list[int]], days_per_step: int
) -> list[Step]:
    if days_per_step < 1:
        raise ValueError("days_per_step must be at least 1")
    return [
        Step(job, days[start : start + days_per_step])
        for job, days in pending_days.items()
        for start in range(0, len(days), days_per_step)
    ]
