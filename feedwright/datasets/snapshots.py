"""Point-in-time snapshots of recommendable items, and diffs between two snapshot dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    expr,
    lit,
    size,
    struct,
    when,
)

from feedwright import rules
from feedwright.datasets import authors, items
from feedwright.datatypes import BIGINT
from feedwright.days import Day, Days, day_end_ms, parse_day, parse_days, shift_day
from feedwright.operators.joins import lookup_join
from feedwright.operators.literals import array_literal
from feedwright.sources import Feeds

# Columns compared between snapshots, in the order they appear in ``changed_columns``.
COMPARED_COLUMNS = (
    "type",
    "author_id",
    "author_name",
    "channel",
    "publish_time",
    "update_time",
    "tag",
)


def build_item_snapshots(feeds: Feeds, job_dates: Days) -> DataFrame:
    """Build a snapshot of listed items as of the end of each job date (``stat_date``).

    Each feed is scanned once for all dates. Rows with the same key and effective date range are
    deduplicated first, so only the latest is exploded across those dates.
    """
    days = parse_days(job_dates)
    if not days:
        raise ValueError("no job dates given")
    released_df = _get_daily_versions(feeds.read("item_info"), days).filter(
        col("publish_time") <= concat("stat_date", lit(items.END_OF_DAY))
    )
    daily_bans = _get_daily_bans(feeds.read("author_status"), days)
    blocked_authors = feeds.read("blocked_authors")
    allowed_df = lookup_join(
        released_df,
        daily_bans,
        ["author_id", "stat_date"],
        "left_anti",
        spread_by=["content_id"],
    )
    allowed_df = lookup_join(
        allowed_df,
        blocked_authors,
        ["author_id"],
        "left_anti",
        spread_by=["content_id"],
    )
    flagged_df = items.with_banned_tag_flag(allowed_df, feeds.read("banned_tags"))
    return flagged_df.filter("NOT has_banned_tag").drop("has_banned_tag")


def diff_snapshots(snapshots: DataFrame, old_date: Day, new_date: Day) -> DataFrame:
    """Return the items added, removed or changed between two snapshot dates."""
    pivoted_df = snapshots.groupBy("content_id").agg(
        _values_on_day(old_date).alias("old"), _values_on_day(new_date).alias("new")
    )
    changed_cols = [
        expr(f"if(old.{name} <=> new.{name}, NULL, '{name}')")
        for name in COMPARED_COLUMNS
    ]
    change_type = expr(
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    )
    return pivoted_df.filter("NOT old <=> new").select(
        "content_id",
        change_type.alias("change"),
        when(change_type == "changed", concat_ws(",", *changed_cols)).alias(
            "changed_columns"
        ),
        expr("old.update_time AS old_update_time"),
        expr("new.update_time AS new_update_time"),
    )


def catalog_changes(
    spark: SparkSession,
    data_dir: str,
    job_date: Day = rules.DEFAULT_JOB_DATE,
    days_back: int = 7,
) -> DataFrame:
    """Diff the item snapshots of two dates, one week apart by default.

    A serving index can apply these changes incrementally instead of doing a full reload.
    """
    old_date = shift_day(job_date, days=-days_back)
    snapshots = build_item_snapshots(Feeds(spark, data_dir), [old_date, job_date])
    return diff_snapshots(snapshots, old_date, job_date)


def _get_daily_versions(item_info: DataFrame, days: list[int]) -> DataFrame:
    lookback_starts = [items.get_lookback_start(day) for day in days]
    ingest_date = col("stat_date")
    versions = items.get_online_versions(
        item_info.filter(ingest_date.between(lookback_starts[0], days[-1]))
    )
    version_spans = versions.withColumns(
        {
            "span_start": _count_bounds_up_to(days, ingest_date - 1),
            "span_end": _count_bounds_up_to(lookback_starts, ingest_date),
        }
    )
    latest_per_span = items.get_latest_versions(version_spans, "span_start", "span_end")
    return items.get_latest_versions(
        _explode_by_day(latest_per_span, days), "stat_date"
    )


def _get_daily_bans(author_status: DataFrame, days: list[int]) -> DataFrame:
    cutoffs_ms = [day_end_ms(day) for day in days]
    status_spans = authors.get_valid_statuses(author_status).withColumns(
        {
            "span_start": _count_bounds_up_to(cutoffs_ms, col("update_time")),
            "span_end": lit(len(days)),
        }
    )
    latest_per_span = authors.get_latest_statuses(status_spans, "span_start")
    daily_statuses = authors.get_latest_statuses(
        _explode_by_day(latest_per_span, days), "stat_date"
    )
    return daily_statuses.filter(authors.is_ban()).select("author_id", "stat_date")


def _count_bounds_up_to(bounds: list[int], value: Column) -> Column:
    return size(F.filter(array_literal(bounds, BIGINT), lambda bound: bound <= value))


def _explode_by_day(df: DataFrame, days: list[int]) -> DataFrame:
    """Explode each row into one row per ``stat_date`` in ``days[span_start:span_end]``."""
    effective_days = F.slice(
        array_literal(days, BIGINT),
        expr("span_start + 1"),
        expr("span_end - span_start"),
    )
    return df.withColumn("stat_date", explode(effective_days)).drop(
        "span_start", "span_end"
    )


def _values_on_day(day: Day) -> Column:
    return F.max(when(col("stat_date") == parse_day(day), struct(*COMPARED_COLUMNS)))
