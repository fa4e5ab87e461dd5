"""Command-line interface for running batch jobs, streaming jobs and predefined queries."""

from __future__ import annotations

import argparse
import json
import logging
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from feedwright import queries, rules
from feedwright.audits.rejects import audit_actions, audit_items
from feedwright.days import day_range, parse_day, parse_days
from feedwright.models.effects import EffectModel
from feedwright.plans.actions import write_actions, write_detail_actions
from feedwright.plans.daily_run import run_days
from feedwright.plans.devices import write_device_profiles
from feedwright.plans.feed import write_feed
from feedwright.plans.items import backfill_items, write_items
from feedwright.plans.merges import merge_catalog, merge_ratings
from feedwright.plans.purge import purge_bots
from feedwright.plans.ratings import write_ratings
from feedwright.plans.report import stored_click_through_rates, write_report
from feedwright.reports.sketches import write_audiences
from feedwright.reports.volume import stored_volume
from feedwright.session import build_session
from feedwright.sinks import Warehouse
from feedwright.sinks.schemas import DAY_TABLES
from feedwright.sources import Feeds, catalog_tables
from feedwright.sources.schemas import INPUT_SCHEMAS
from feedwright.streaming import catalog, engagement, events, runtime
from feedwright.workspace import save, temporary_workspace

# Jobs that take the feeds, the warehouse and any number of job dates.
RANGE_JOBS = {
    "actions": write_actions,
    "detail-actions": write_detail_actions,
    "report": write_report,
    "ratings": write_ratings,
    "device-profiles": write_device_profiles,
    "audiences": write_audiences,
    "backfill-items": backfill_items,
    "merge-catalog": merge_catalog,
    "audit-actions": audit_actions,
}

# Jobs that take the feeds, the warehouse, one job date and the current time.
ITEM_JOBS = {"items": write_items, "audit-items": audit_items}

# Streaming jobs and their source feeds, keyed by target table.
STREAMS = {
    "live_actions": (events.append_clean_actions, "action_log"),
    "distinct_events": (events.append_distinct_events, "action_log"),
    "hourly_report": (engagement.track_hourly_report, "action_log"),
    "exposure_outcomes": (engagement.track_exposure_outcomes, "action_log"),
    "trending_items": (engagement.track_trending_items, "action_log"),
    "recent_items": (engagement.track_recent_items, "action_log"),
    "live_items": (catalog.track_listed_items, "item_info"),
    "author_standing": (catalog.track_author_standing, "author_status"),
    "item_standing": (catalog.track_item_standing, catalog.CATALOG_FEEDS),
}

Command = Callable[[Feeds, Warehouse, argparse.Namespace], object]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("feedwright").setLevel(logging.INFO)

    spark = build_session(hive=args.hive)
    tables = dict(args.table)
    feeds = Feeds(spark, args.input, tables, strict=True)
    with temporary_workspace(spark), catalog_tables(spark, tables):
        result = args.command(feeds, Warehouse(spark, args.output, tables), args)
        if isinstance(result, DataFrame):
            result.show(args.rows, truncate=False)


def _run_range_job(
    feeds: Feeds, warehouse: Warehouse, args: argparse.Namespace
) -> object:
    return RANGE_JOBS[args.name](
        feeds, warehouse, _get_day_range(args), **dict(args.set)
    )


def _run_item_job(
    feeds: Feeds, warehouse: Warehouse, args: argparse.Namespace
) -> object:
    return ITEM_JOBS[args.name](feeds, warehouse, args.date, args.now)


def _run_daily_jobs(
    feeds: Feeds, warehouse: Warehouse, args: argparse.Namespace
) -> None:
    """Run the action, report, rating and item jobs, resuming from incomplete steps."""
    days = _get_day_range(args)
    run_days(feeds, warehouse, days[0], days[-1], max_steps=args.max_steps)


def _merge_ratings(
    feeds: Feeds, warehouse: Warehouse, args: argparse.Namespace
) -> None:
    """Merge stored ratings into the table of every user's strongest feedback."""
    merge_ratings(warehouse, _get_day_range(args))


def _purge_bots(feeds: Feeds, warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Remove bot rows from the stored actions and ratings and quarantine them for review."""
    purge_bots(feeds, warehouse, _get_day_range(args))


def _show_click_rates(
    feeds: Feeds, warehouse: Warehouse, args: argparse.Namespace
) -> DataFrame:
    """Show click-through rates of recommenders from the stored actions."""
    rates = stored_click_through_rates(warehouse, _get_day_range(args), args.algorithms)
    return rates.orderBy("stat_date", "ord")


def _show_daily_volume(
    feeds: Feeds, warehouse: Warehouse, args: argparse.Namespace
) -> DataFrame:
    """Show daily action and device counts from the stored actions."""
    days = _get_day_range(args)
    return stored_volume(warehouse.day_table("actions").read(days), days).orderBy(
        "stat_date"
    )


def _publish_feed(feeds: Feeds, warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Publish every user's ranked feed for a job date."""
    model = EffectModel.load(feeds.spark, args.model) if args.model else None
    write_feed(feeds, warehouse, args.date, model)


def _run_stream(feeds: Feeds, warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Stream new feed files into a table, resuming from its checkpoint."""
    job, feed = STREAMS[args.target]
    query = runtime.start(
        job,
        feed,
        feeds,
        warehouse,
        interval=args.interval,
        max_files_per_batch=args.max_files,
        **dict(args.set),
    )
    query.awaitTermination()


def _run_query(
    feeds: Feeds, warehouse: Warehouse, args: argparse.Namespace
) -> DataFrame:
    """Run a predefined query on the input tables and save its result as a new table."""
    output_path = warehouse.path(args.save_as or args.query)
    query = getattr(queries, args.query)
    return save(query(feeds.spark, feeds.folder, **dict(args.set)), output_path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedwright", description=__doc__)
    parser.add_argument("--input", required=True, help="folder of the input tables")
    parser.add_argument("--output", required=True, help="folder of the written tables")
    parser.add_argument(
        "--table",
        type=_parse_table_mapping_arg,
        action="append",
        default=[],
        metavar="NAME=CATALOG_NAME",
        help="use a catalog table for an input or a day table; may be repeated",
    )
    parser.add_argument(
        "--hive", action="store_true", help="use the Hive metastore as the catalog"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="rows of a result to print"
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, job: Callable | None = None
    ) -> argparse.ArgumentParser:
        summary = re.split("[;.]", (job or command).__doc__ or "")[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        return subparser

    for name, job in RANGE_JOBS.items():
        _add_parameter_arguments(
            _add_range_arguments(add_command(name, _run_range_job, job))
        )
    for name, job in ITEM_JOBS.items():
        item_parser = _add_date_arguments(add_command(name, _run_item_job, job))
        item_parser.add_argument(
            "--now", help="yyyyMMddHHmmss; by default the end of the job date"
        )

    daily_parser = _add_range_arguments(add_command("daily", _run_daily_jobs))
    daily_parser.add_argument(
        "--max-steps", type=int, help="stop after so many job runs"
    )
    _add_range_arguments(add_command("merge-ratings", _merge_ratings))
    _add_range_arguments(add_command("purge-bots", _purge_bots))
    _add_range_arguments(add_command("volume", _show_daily_volume))
    rates_parser = _add_range_arguments(add_command("rates", _show_click_rates))
    rates_parser.add_argument("--algorithms", nargs="+", default=rules.ALGORITHMS)
    feed_parser = _add_date_arguments(add_command("feed", _publish_feed))
    feed_parser.add_argument(
        "--model", help="folder of a saved click model; by default one is trained"
    )

    stream_parser = _add_parameter_arguments(add_command("stream", _run_stream))
    stream_parser.add_argument("target", choices=STREAMS)
    stream_parser.add_argument(
        "--interval", help='such as "1 minute"; by default stop when caught up'
    )
    stream_parser.add_argument("--max-files", type=int, help="files per batch")

    query_parser = _add_parameter_arguments(add_command("query", _run_query))
    query_parser.add_argument("query", choices=queries.__all__, metavar="QUERY")
    query_parser.add_argument(
        "--save-as", help="name of the new table; by default the query's"
    )
    return parser


def _add_date_arguments(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument("date", type=_parse_date_arg, help="job date, yyyyMMdd")
    return parser


def _add_range_arguments(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument(
        "first", type=_parse_period_arg, help="job date, yyyyMMdd, or a month, yyyyMM"
    )
    parser.add_argument(
        "last",
        type=_parse_period_arg,
        nargs="?",
        help="last job date or month of a range",
    )
    return parser


def _add_parameter_arguments(
    parser: argparse.ArgumentParser,
) -> argparse.ArgumentParser:
    parser.add_argument(
        "--set",
        type=_parse_parameter_arg,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter such as job_date=20240601, as JSON or plain text; may be repeated",
    )
    return parser


def _get_day_range(args: argparse.Namespace) -> list[int]:
    return day_range(args.first[0], (args.last or args.first)[-1])


def _parse_date_arg(text: str) -> int:
    try:
        return parse_day(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_period_arg(text: str) -> list[int]:
    try:
        return parse_days(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_parameter_arg(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _parse_table_mapping_arg(text: str) -> tuple[str, str]:
    name, _, catalog_name = text.partition("=")
    if name not in INPUT_SCHEMAS | DAY_TABLES or not catalog_name:
        raise argparse.ArgumentTypeError(
            f"not <input or day table>=<catalog name>: {text!r}"
        )
    return name, catalog_name
