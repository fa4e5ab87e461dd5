"""Count feed rows by rejection reason and store the rejected rows for inspection."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from feedwright import rules
from feedwright.datasets import items
from feedwright.datasets.events import flat_events, has_trusted_version
from feedwright.datatypes import TEXT, record
from feedwright.days import Day, Days, parse_day, parse_days
from feedwright.functions.numbers import is_nonzero_number, parse_truncated
from feedwright.functions.text import trim
from feedwright.operators.literals import literal_dataframe
from feedwright.reports.measures import day_total
from feedwright.sinks import Warehouse
from feedwright.sources import Feeds
from feedwright.workspace import stage

# Possible outcomes for an item feed row, in rule evaluation order.
ITEM_OUTCOMES = (
    "too_old",
    "not_online",
    "missing_field",
    "bad_time",
    "superseded",
    "banned_author",
    "unreleased",
    "banned_tag",
    "kept",
)


def audit_actions(feeds: Feeds, warehouse: Warehouse, job_dates: Days) -> DataFrame:
    """Write log rows dropped by the action job to ``rejected_actions`` and return outcome counts.

    The kept count is the total minus the rejects, which avoids a second scan of the map columns.
    """
    days = parse_days(job_dates)
    events = flat_events(feeds.log(days))
    content = col("content_text")
    checks = {
        "old_version": has_trusted_version(),
        "no_device": col("device").isNotNull(),
        "no_content": content.isNotNull(),
        "bad_content": parse_truncated(content).isNotNull(),
        "zero_content": is_nonzero_number(content),
    }
    table = warehouse.day_table("rejected_actions")
    classified = events.withColumn("outcome", _first_failed_check(checks))
    table.replace_days(classified.filter("outcome IS NOT NULL"), days)

    baseline = events.selectExpr("stat_date", "'kept' AS outcome", "1 AS change")
    reject_deltas = table.read(days).selectExpr(
        "stat_date", "stack(2, outcome, 1, 'kept', -1)"
    )
    return (
        baseline.union(reject_deltas)
        .groupBy("stat_date", "outcome")
        .agg(expr("sum(change) AS row_count"))
        .filter("row_count > 0")
        .withColumn("share", col("row_count") / day_total())
    )


def audit_items(
    feeds: Feeds, warehouse: Warehouse, job_date: Day, now: str | None = None
) -> DataFrame:
    """Write edits dropped by the item job to ``rejected_items`` and return outcome counts."""
    day = parse_day(job_date)
    classified = classify_item_outcomes(feeds, day, now)
    rejects = classified.filter("outcome != 'kept'").withColumnRenamed(
        "stat_date", "arrival_date"
    )
    table = warehouse.day_table("rejected_items")
    table.replace_days(rejects.withColumn("stat_date", lit(day)), day)

    all_outcomes = literal_dataframe(
        feeds.spark, zip(ITEM_OUTCOMES), record(outcome=TEXT)
    )
    return (
        classified.unionByName(all_outcomes, allowMissingColumns=True)
        .groupBy("outcome")
        .agg(
            expr("count(row_id) AS row_count"),
            count_distinct(trim("content_id")).alias("contents"),
        )
    )


def classify_item_outcomes(
    feeds: Feeds, job_date: Day, now: str | None = None
) -> DataFrame:
    """Return every raw item feed row with a ``row_id`` and its ``outcome``."""
    # Deduplication keeps only one of several identical rows, so add ids and materialize to stabilize them.
    rows_with_ids = feeds.read("item_info").withColumn(
        "row_id", monotonically_increasing_id()
    )
    rows = stage(rows_with_ids, "item-rows")
    is_recent = items.is_recent(job_date)
    reject_reason = _first_failed_check(
        {"too_old": is_recent, **items.build_version_checks()}
    )
    invalid_rows = (
        items.normalize_edits(rows)
        .select("row_id", reject_reason.alias("outcome"))
        .dropna()
    )
    catalog = items.build_item_catalog(rows.filter(is_recent))
    listing_outcomes = items.with_listing_outcome(catalog, feeds, job_date, now)
    outcomes = stage(
        invalid_rows.union(listing_outcomes.select("row_id", "outcome")),
        "item-outcomes",
    )
    return rows.join(outcomes, "row_id", "left").fillna({"outcome": "superseded"})


def action_reject_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's log rows by outcome: ``kept`` or the first failed check.

    Rejected rows are stored in full so that a drop in clean actions can be investigated.
    """
    feeds = Feeds(spark, data_dir)
    return audit_actions(feeds, Warehouse.scratch(spark), feeds.logged_days())


def item_reject_audit(
    spark: SparkSession, data_dir: str, job_date: Day = rules.DEFAULT_JOB_DATE
) -> DataFrame:
    """Count item feed rows by outcome: ``kept`` or the first rule that rejects them.

    Rejected rows are stored to help explain why a given item is not recommended.
    """
    return audit_items(Feeds(spark, data_dir), Warehouse.scratch(spark), job_date)


def _first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check that is false or null, or null if all pass."""
    return coalesce(
        *(when(check, None).otherwise(name) for name, check in checks.items())
    )
