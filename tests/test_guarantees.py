"""Every query without an exact specification satisfies its guarantees."""

import pytest

from feedwright import queries
from feedwright.specs import has_spec
from tests import guarantees
from tests.compare import sql_frame

QUERIES_WITHOUT_SPEC = [name for name in queries.__all__ if not has_spec(name)]


def run_and_check(spark, data_dir, name):
    result = getattr(queries, name)(spark, data_dir).toArrow().to_pandas()
    assert len(result) > 0
    return getattr(guarantees, f"check_{name}")(result, data_dir)


@pytest.mark.parametrize(
    "name", ["approx_report_devices", "approx_stay_time_quantiles"]
)
def test_sketches_stay_accurate_on_large_dataset(spark, large_dir, name):
    run_and_check(spark, large_dir, name)


@pytest.mark.parametrize("name", ["approx_related_by_tags", "user_neighbours"])
def test_similarity_searches_are_near_optimal_on_large_dataset(spark, large_dir, name):
    run_and_check(spark, large_dir, name)


def test_backtested_feed_beats_random_baseline(spark, large_dir):
    assert run_and_check(spark, large_dir, "ranked_feed_holdout_eval") >= 3


def test_historical_feed_uses_items_listed_that_day_and_predicts_holdout(
    spark, medium_dir
):
    feed = queries.ranked_feed(spark, medium_dir, job_date=20240605).toPandas()
    listed_ids = guarantees.get_listed_content_ids(medium_dir, 20240605)
    assert feed.item_id.isin(listed_ids).all()
    ratings = sql_frame(medium_dir, "user_item_rating_matrix")
    holdout = ratings[ratings.first_time >= guarantees.HOLDOUT_MS]
    targets = holdout[holdout.imei.isin(feed.imei) & holdout.item_id.isin(listed_ids)]
    hits = len(feed.merge(targets, on=["imei", "item_id"]))
    assert hits > 3 * len(targets) * feed["rank"].max() / len(listed_ids)

    train = ratings.drop(holdout.index)
    popular_items = train.item_id[train.item_id.isin(listed_ids)].value_counts().index
    seen_by_user = train.groupby("imei").item_id.agg(set)
    baseline_hits = sum(
        items.isin(
            popular_items[~popular_items.isin(seen_by_user.get(user, ()))][:20]
        ).sum()
        for user, items in targets.groupby("imei").item_id
    )
    assert hits >= 0.75 * baseline_hits
