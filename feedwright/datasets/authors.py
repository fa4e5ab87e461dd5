"""Author moderation statuses: current bans and historical ban periods."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import bitwise_not, col, desc, expr

from feedwright.functions.numbers import parse_integer
from feedwright.functions.text import trim
from feedwright.operators.ranking import first_row_per_key
from feedwright.operators.timeline import as_of_join
from feedwright.sources import Feeds
from feedwright.workspace import stage

logger = logging.getLogger(__name__)

# Any other status is a ban.
GOOD_STANDING_STATUS = 1

_VALID_STATUS_FILTER = (
    "author_id IS NOT NULL AND status IS NOT NULL AND update_time IS NOT NULL"
)


def get_valid_statuses(
    author_status: DataFrame, skipped: Observation | None = None
) -> DataFrame:
    """Return valid records with trimmed ``author_id`` and numeric ``status`` and ``update_time``.

    If ``skipped`` is given, an action on the result populates its ``malformed`` row count.
    """
    parsed_df = _parse_author_status(author_status)
    if skipped is not None:
        parsed_df = parsed_df.observe(
            skipped, expr(f"count_if(NOT ({_VALID_STATUS_FILTER})) AS malformed")
        )
    return parsed_df.filter(_VALID_STATUS_FILTER)


def count_malformed_statuses(author_status: DataFrame) -> int:
    """Count rows that ``get_valid_statuses`` drops for a null or a non-integer status or time."""
    return (
        _parse_author_status(author_status)
        .filter(f"NOT ({_VALID_STATUS_FILTER})")
        .count()
    )


def get_latest_statuses(valid_statuses: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest record per author and ``extra_keys``, breaking ties by lowest status."""
    return first_row_per_key(
        valid_statuses, ["author_id", *extra_keys], [desc("update_time"), "status"]
    )


def is_ban() -> Column:
    """Check whether ``status`` indicates a ban."""
    return col("status") != GOOD_STANDING_STATUS


def get_banned_author_ids(
    author_status: DataFrame,
    blocked_authors: DataFrame,
    skipped: Observation | None = None,
) -> DataFrame:
    """Return ids of authors whose latest status is a ban, plus the manual blocklist's ids as is."""
    active_bans = get_latest_statuses(
        get_valid_statuses(author_status, skipped)
    ).filter(is_ban())
    return (
        active_bans.select("author_id")
        .union(blocked_authors.select("author_id"))
        .distinct()
    )


def build_ban_periods(author_status: DataFrame) -> DataFrame:
    """Merge each author's consecutive bans into periods; ``banned_until`` is null if ongoing.

    Bans in one period share the same next unban record, so an as-of join and an aggregation find
    the periods without sorting an author's full history in a single task.
    """
    history = stage(
        get_valid_statuses(author_status)
        .groupBy("author_id", "update_time")
        .agg(expr("min(status) AS status")),
        "verdicts",
    )
    # Bitwise NOT reverses time order without overflow, so the as-of join finds the next unban.
    reversed_history = history.withColumn("time", bitwise_not("update_time"))
    unbans = reversed_history.filter(~is_ban()).selectExpr(
        "author_id", "time", "update_time AS banned_until"
    )
    return (
        as_of_join(
            reversed_history.filter(is_ban()), unbans, "author_id", spread_by=["time"]
        )
        .groupBy("author_id", "banned_until")
        .agg(
            expr("min(update_time) AS banned_from"),
            expr("min_by(status, update_time) AS first_status"),
            expr("count(*) AS verdicts"),
        )
        .select("author_id", "banned_from", "banned_until", "first_status", "verdicts")
    )


def banned_authors(
    spark: SparkSession, data_dir: str, skipped: Observation | None = None
) -> DataFrame:
    """Return the ids of authors whose latest status is not 1 or who are on the manual blocklist.

    Malformed status records are counted and logged by default. If ``skipped`` is given, the
    caller's write collects the count instead, which avoids an extra scan.
    """
    feeds = Feeds(spark, data_dir)
    author_status = feeds.read("author_status")
    if skipped is None:
        logger.info(
            "skipped %d malformed verdicts", count_malformed_statuses(author_status)
        )
    return get_banned_author_ids(author_status, feeds.read("blocked_authors"), skipped)


def author_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's latest valid status record, to show why they are or are not banned."""
    return get_latest_statuses(
        get_valid_statuses(Feeds(spark, data_dir).read("author_status"))
    )


def author_ban_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per author and continuous ban period.

    Supports point-in-time lookups of an author's ban status at event time.
    """
    return build_ban_periods(Feeds(spark, data_dir).read("author_status"))


def _parse_author_status(author_status: DataFrame) -> DataFrame:
    return author_status.select(
        trim("author_id").alias("author_id"),
        parse_integer(col("author_status")).alias("status"),
        parse_integer(col("update_time")).alias("update_time"),
    )
