"""Validate item versions, select the latest and determine eligibility for recommendation.

Rule order matters. Offline and malformed edits are dropped before the latest version is selected;
bans and the release time are checked afterwards. An item whose latest version is ineligible is
therefore excluded instead of falling back to an older version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    exists,
    explode,
    expr,
    inline,
    when,
)

from feedwright import rules
from feedwright.datasets.authors import get_banned_author_ids
from feedwright.days import Day, parse_day, shift_day
from feedwright.functions.tags import tag_entries, tag_ids
from feedwright.functions.text import digits, trim
from feedwright.operators.hints import with_pushdown_barrier
from feedwright.operators.joins import lookup_join
from feedwright.operators.ranking import first_row_per_key
from feedwright.sources import Feeds

# Status code of an online item, and the minimum digit count of a valid timestamp (yyyyMMddHH).
ONLINE = 1
MIN_TIME_DIGITS = 10
# Appended to the job date to build the default value of ``now``.
END_OF_DAY = "235959"

# Versions are sorted lexicographically by these columns. All but the first are tie-breakers.
VERSION_ORDER = (
    "publish_time",
    "update_time",
    "type",
    "author_id",
    "author_name",
    "channel",
    "tag",
)

# Maximum number of banned tags to inline in an IN list; longer lists use a join.
MAX_INLINE_TAGS = 1_000


def normalize_edits(item_info: DataFrame) -> DataFrame:
    """Trim the item feed's id and channel, strip non-digits from times and rename ``author``."""
    normalized_cols = {
        "content_id": trim("content_id"),
        "channel": trim("channel"),
        "publish_time": digits("publish_time"),
        "update_time": digits("update_time"),
    }
    renamed_df = item_info.withColumnRenamed("author", "author_name")
    return with_pushdown_barrier(
        renamed_df.withColumns(normalized_cols), *normalized_cols
    )


def build_version_checks() -> dict[str, Column]:
    """Return the validation predicates for edits, keyed by rejection reason, in check order."""
    return {
        "not_online": expr(f"status = {ONLINE}"),
        "missing_field": expr(
            "content_id IS NOT NULL AND publish_time IS NOT NULL AND channel IS NOT NULL"
        ),
        "bad_time": has_hour_precision("publish_time")
        & has_hour_precision("update_time"),
    }


def has_hour_precision(time_col: str) -> Column:
    """Check whether a digits-only timestamp has at least hour precision."""
    return expr(f"length({time_col}) >= {MIN_TIME_DIGITS}")


def is_recent(job_date: Day) -> Column:
    """Check whether an edit was ingested on or after the lookback start for ``job_date``."""
    return col("stat_date") >= get_lookback_start(job_date)


def get_lookback_start(job_date: Day) -> int:
    """Return the first ingestion date in the lookback window for ``job_date``."""
    return shift_day(job_date, months=-rules.ITEM_HISTORY_MONTHS)


def is_released(job_date: Day, now: str | None = None) -> Column:
    """Check whether a version is published as of ``now``.

    ``now`` is a ``yyyyMMddHHmmss`` string and defaults to the end of ``job_date``.
    """
    if now is None:
        now = f"{parse_day(job_date)}{END_OF_DAY}"
    elif not (len(now) == 14 and now.isascii() and now.isdigit()):
        raise ValueError(f"not a yyyyMMddHHmmss time: {now!r}")
    return col("publish_time") <= now


def get_online_versions(item_info: DataFrame) -> DataFrame:
    """Return the normalized edits that pass every version check. Supports streaming input."""
    versions = normalize_edits(item_info)
    for check in build_version_checks().values():
        versions = versions.filter(check)
    return versions


def get_latest_versions(versions: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest version per item and ``extra_keys``, ranked by ``VERSION_ORDER``."""
    return first_row_per_key(
        versions, ["content_id", *extra_keys], [desc(name) for name in VERSION_ORDER]
    )


def build_item_catalog(item_info: DataFrame) -> DataFrame:
    """Return the latest online version of every item, including banned and unreleased items."""
    return get_latest_versions(
        get_online_versions(item_info).drop("status", "stat_date")
    )


def select_item_attributes(catalog: DataFrame) -> DataFrame:
    """Select each item's ``content_id``, ``type``, ``channel`` and ``author_id``."""
    return catalog.select("content_id", "type", "channel", "author_id")


def with_item_attributes(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Enrich events with the item's ``type``, ``channel`` and ``author_id`` (null if unmatched)."""
    attributes = select_item_attributes(catalog)
    return lookup_join(
        events, attributes, ["content_id"], "left", spread_by=events.columns
    )


def get_banned_authors(feeds: Feeds) -> DataFrame:
    """Return the ids of authors whose items must not be listed."""
    return get_banned_author_ids(
        feeds.read("author_status"), feeds.read("blocked_authors")
    )


def with_banned_tag_flag(
    items: DataFrame, banned_tags: DataFrame, max_inline: int = MAX_INLINE_TAGS
) -> DataFrame:
    """Add ``has_banned_tag``: whether any well-formed entry of ``tag`` has a banned id."""
    banned_ids = [
        tag_id for (tag_id,) in banned_tags.select("tag_id").take(max_inline + 1)
    ]
    if len(banned_ids) <= max_inline:
        is_banned = exists(tag_ids("tag"), lambda tag_id: tag_id.isin(banned_ids))
        return items.withColumn("has_banned_tag", is_banned)
    exploded_tags = items.select("tag", explode(tag_ids("tag")).alias("tag_id"))
    banned_matches = lookup_join(
        exploded_tags, banned_tags, ["tag_id"], "left_semi", spread_by=["tag"]
    )
    tag_flags = banned_matches.selectExpr("tag", "true AS has_banned_tag").distinct()
    flagged_df = lookup_join(
        items, tag_flags, ["tag"], "left", spread_by=["content_id"]
    )
    return flagged_df.fillna({"has_banned_tag": False})


def with_listing_outcome(
    latest_versions: DataFrame,
    feeds: Feeds,
    job_date: Day,
    now: str | None = None,
    banned: DataFrame | None = None,
) -> DataFrame:
    """Add ``outcome`` to the latest versions: the first matching exclusion reason, or ``kept``.

    ``banned`` holds distinct author ids; by default they are read from the feeds.
    """
    banned = get_banned_authors(feeds) if banned is None else banned
    author_flags = banned.selectExpr("author_id", "true AS has_banned_author")
    flagged_df = lookup_join(
        latest_versions, author_flags, ["author_id"], "left", spread_by=["content_id"]
    )
    outcome = (
        when(col("has_banned_author"), "banned_author")
        .when(~is_released(job_date, now), "unreleased")
        .when(col("has_banned_tag"), "banned_tag")
        .otherwise("kept")
    )
    classified_df = with_banned_tag_flag(
        flagged_df, feeds.read("banned_tags")
    ).withColumn("outcome", outcome)
    return classified_df.drop("has_banned_author", "has_banned_tag")


def get_released_items(
    feeds: Feeds, job_date: Day, now: str | None = None
) -> DataFrame:
    """Return recent, released items with a ``has_banned_tag`` flag, excluding banned authors."""
    latest_versions = build_item_catalog(
        feeds.read("item_info").filter(is_recent(job_date))
    )
    released_df = latest_versions.filter(is_released(job_date, now))
    allowed_df = lookup_join(
        released_df,
        get_banned_authors(feeds),
        ["author_id"],
        "left_anti",
        spread_by=["content_id"],
    )
    return with_banned_tag_flag(allowed_df, feeds.read("banned_tags"))


def get_listed_items(feeds: Feeds, job_date: Day, now: str | None = None) -> DataFrame:
    """Return one row per item eligible for recommendation on ``job_date``."""
    return (
        get_released_items(feeds, job_date, now)
        .filter("NOT has_banned_tag")
        .drop("has_banned_tag")
    )


def get_tag_sets(items: DataFrame) -> DataFrame:
    """Return each ``content_id`` with an array of its distinct ``tag_ids``."""
    return items.select("content_id", tag_ids("tag").alias("tag_ids"))


def build_tag_history(item_info: DataFrame) -> DataFrame:
    """Return the first and last ingestion date for each item and tag across all edits."""
    exploded_tags = item_info.filter("content_id IS NOT NULL").select(
        trim("content_id").alias("content_id"), "stat_date", inline(tag_entries("tag"))
    )
    return (
        exploded_tags.withColumn("tag_code", concat_ws("#", "tag_kind", "tag_id"))
        .groupBy("content_id", "tag_code", "tag_id", "tag_name")
        .agg(expr("min(stat_date) AS first_seen"), expr("max(stat_date) AS last_seen"))
    )


def item_tags_exploded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per item and well-formed tag entry across all of its edits.

    ``first_seen`` and ``last_seen`` are ingestion dates and show when an item was retagged.
    """
    return build_tag_history(Feeds(spark, data_dir).read("item_info"))


def items_latest(
    spark: SparkSession, data_dir: str, job_date: Day = rules.DEFAULT_JOB_DATE
) -> DataFrame:
    """Return each recent item's latest version and its outcome: ``kept`` or an exclusion reason."""
    feeds = Feeds(spark, data_dir)
    latest_versions = build_item_catalog(
        feeds.read("item_info").filter(is_recent(job_date))
    )
    classified_df = with_listing_outcome(latest_versions, feeds, job_date)
    return classified_df.select("content_id", *VERSION_ORDER, "outcome")
