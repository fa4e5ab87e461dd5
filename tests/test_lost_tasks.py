"""Jobs produce the same tables and row counts when tasks fail midway and are retried."""

import pytest
from pyspark import TaskContext

from feedwright.plans.actions import write_actions
from feedwright.plans.ratings import write_ratings
from feedwright.plans.report import write_report
from feedwright.sources import Feeds
from feedwright.specs import load_spec
from tests.compare import assert_matches_sql


class FailOnceFeeds(Feeds):
    """Feeds whose log tasks fail on their first attempt, after emitting all their rows."""

    def log(self, days=None, name="action_log"):
        def fail_first_attempt(batches):
            yield from batches
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("task lost")

        log_df = super().log(days, name)
        return log_df.mapInArrow(fail_first_attempt, log_df.schema)


@pytest.mark.parametrize(
    ("write", "table", "query"),
    [
        (write_actions, "actions", "basement_actions_job"),
        (write_report, "report", "daily_report_job"),
        (write_ratings, "ratings", "user_item_rating_job"),
    ],
)
def test_retries_do_not_lose_or_duplicate_rows(
    spark, medium_dir, warehouse, write, table, query
):
    days = Feeds(spark, medium_dir).logged_days()
    written_count = write(FailOnceFeeds(spark, medium_dir), warehouse, days)
    stored_df = warehouse.day_table(table).read()
    assert_matches_sql(stored_df, medium_dir, load_spec(query))
    assert written_count == stored_df.count()
