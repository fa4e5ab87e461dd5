"""Guarantees of the approximate and model-based queries, checked against brute-force results.

Each ``check_<query>`` takes the query result and the directory of its input tables, and returns
a quality metric where one applies.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from feedwright import rules
from feedwright.days import day_end_ms, day_start_ms
from tests.compare import sql_frame

HOLDOUT_MS = day_start_ms(rules.DEFAULT_HOLDOUT_DATE)


def check_stream_drop_resends(result, data_dir):
    expected = sql_frame(
        data_dir,
        "timely_actions",
        """SELECT device, content_id, event, time AS event_time, list(algo_v) AS labels
        FROM timely_actions WHERE event IS NOT NULL GROUP BY ALL""",
    )
    joined = _join_one_to_one(
        result, expected, ["device", "content_id", "event", "event_time"]
    )
    assert all(label in labels for label, labels in zip(joined.algo_v, joined.labels))


def check_approx_report_devices(result, data_dir):
    exact = sql_frame(
        data_dir,
        "daily_report_job, period_report",
        """SELECT stat_date, name, pv_device, uv_device FROM daily_report_job
        UNION ALL SELECT 0, name, pv_device, uv_device FROM period_report""",
    )
    joined = _join_one_to_one(result, exact, ["stat_date", "name"])
    for name in ("pv_device", "uv_device"):
        exact_counts = joined[f"{name}_exact"].clip(lower=0)
        assert _within_tolerance(joined[name], exact_counts, 0.05, 2).all()
        assert (joined[name][exact_counts == 0] == 0).all()


def check_approx_item_weekly_reach(result, data_dir):
    exact = sql_frame(
        data_dir,
        "content_actions",
        """SELECT
            content_id,
            strftime(date_trunc('week', strptime(stat_date::TEXT, '%Y%m%d')), '%Y%m%d')::BIGINT
                AS week_start,
            count(*) AS exposures,
            count(DISTINCT stat_date) AS active_days,
            count(DISTINCT device) AS reach
        FROM content_actions WHERE is_exposure GROUP BY ALL""",
    )
    joined = _join_one_to_one(
        result, exact, ["content_id", "week_start", "exposures", "active_days"]
    )
    assert _within_tolerance(joined.reach, joined.reach_exact, 0.05, 2).all()


def check_approx_stay_time_quantiles(result, data_dir):
    exact = sql_frame(
        data_dir,
        "flat_events",
        """SELECT page_name, algo_v, count(*) AS stays, list(duration) AS durations
        FROM flat_events WHERE trusted AND is_stay AND duration IS NOT NULL GROUP BY ALL""",
    )
    for row in _join_one_to_one(
        result, exact, ["page_name", "algo_v", "stays"]
    ).itertuples():
        assert row.p50 <= row.p90 <= row.p99
        for value, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert value in row.durations
            assert (row.durations < value).mean() <= quantile + 0.005
            assert (row.durations <= value).mean() >= quantile - 0.005


def check_approx_heavy_items(result, data_dir):
    exact = sql_frame(
        data_dir,
        "content_actions",
        """SELECT stat_date, content_id, count(*) AS truth,
            (sum(count(*)) OVER (PARTITION BY stat_date))::BIGINT AS day_total
        FROM content_actions WHERE is_exposure GROUP BY stat_date, content_id""",
    )
    joined = exact.merge(
        result, "left", ["stat_date", "content_id", "day_total"], validate="1:1"
    )
    is_reported = joined.exposures.notna()
    share = joined.truth / joined.day_total
    assert is_reported.sum() == len(result)
    assert is_reported[share >= 0.002].all() and not is_reported[share < 0.001].any()
    assert ((joined.exposures - joined.truth).abs() <= 0.001 * joined.day_total)[
        is_reported
    ].all()


def check_approx_similar_users(result, data_dir):
    exact = sql_frame(
        data_dir,
        "user_item_rating_matrix",
        """WITH rated AS (
            SELECT imei, item_id, count(*) OVER (PARTITION BY imei) AS size
            FROM user_item_rating_matrix QUALIFY size >= 5
        )
        SELECT a.imei AS imei_a, b.imei AS imei_b, count(*) AS common_items,
            count(*) / (max(a.size + b.size) - count(*)) AS jaccard
        FROM rated AS a JOIN rated AS b ON a.item_id = b.item_id AND a.imei < b.imei
        GROUP BY ALL HAVING jaccard >= 0.3""",
    )
    _join_one_to_one(result, exact, ["imei_a", "imei_b", "common_items", "jaccard"])


def check_approx_related_by_tags(result, data_dir):
    tag_matrix, content_ids, _ = _build_matrix(
        sql_frame(data_dir, "listed_tags"), "content_id", "tag_id"
    )
    overlap = tag_matrix @ tag_matrix.T
    sizes = tag_matrix.sum(1)
    jaccard = overlap / (sizes[:, None] + sizes - overlap)
    np.fill_diagonal(jaccard, 0)

    _assert_ranked(result, "content_id", "jaccard", 10, tie="related_id")
    exact_scores = jaccard[
        _get_indices(content_ids, result.content_id),
        _get_indices(content_ids, result.related_id),
    ]
    assert (exact_scores > 0).all() and np.allclose(result.jaccard, exact_scores)
    score_ratio = exact_scores.sum() / np.sort(jaccard)[:, -10:].sum()
    assert score_ratio >= 0.99
    return score_ratio


def check_item_transition_rank(result, data_dir):
    content_ids = pd.Index(sql_frame(data_dir, "distinct_clicks").content_id.unique())
    transitions = sql_frame(data_dir, "next_item_transitions")
    n_items = len(content_ids)
    transition_matrix = np.zeros((n_items, n_items))
    transition_matrix[
        _get_indices(content_ids, transitions.next_content_id),
        _get_indices(content_ids, transitions.content_id),
    ] = transitions.probability
    transition_matrix[:, transition_matrix.sum(0) == 0] = 1 / n_items
    pagerank = np.linalg.solve(
        np.eye(n_items) - 0.85 * transition_matrix, np.full(n_items, 0.15 / n_items)
    )

    joined = _join_one_to_one(
        result,
        pd.DataFrame({"content_id": content_ids, "score": pagerank}),
        ["content_id"],
    )
    error = (joined.score / joined.score_exact - 1).abs().max()
    assert error <= 0.001 and abs(result.score.sum() - 1) < 1e-9
    return error


def check_random_walk_recommendations(result, data_dir):
    return check_closeness(result, sql_frame(data_dir, "user_item_rating_matrix"))


def check_closeness(result, ratings):
    interactions, users, items = _build_matrix(ratings, "imei", "item_id")
    user_to_item = interactions / interactions.sum(1, keepdims=True)
    item_to_user = (interactions / interactions.sum(0)).T
    closeness = (
        0.16
        * user_to_item
        @ np.linalg.inv(np.eye(len(items)) - 0.64 * item_to_user @ user_to_item)
    )
    closeness[interactions > 0] = 0

    _assert_ranked(result, "imei", "score", 10, tie="item_id")
    exact_scores = closeness[
        _get_indices(users, result.imei), _get_indices(items, result.item_id)
    ]
    assert (exact_scores > 1e-15).all() and (result.score > 0).all()
    score_ratio = exact_scores.sum() / np.sort(closeness)[:, -10:].sum()
    assert score_ratio >= 0.9
    return score_ratio


def check_item_communities(result, data_dir):
    edges = sql_frame(
        data_dir,
        "item_similarity",
        """SELECT item_id, neighbour_id, similarity FROM item_similarity
        UNION SELECT neighbour_id, item_id, similarity FROM item_similarity""",
    )
    _join_one_to_one(result, edges[["item_id"]].drop_duplicates(), ["item_id"])
    _assert_catalog_channels(result, "item_id", data_dir)
    members = result.groupby("community_id").item_id
    assert (members.transform("min") == result.community_id).all()
    assert (members.transform("size") == result.community_size).all()

    def modularity(column):
        labels = result.set_index("item_id")[column].map(repr)
        src_labels = edges.item_id.map(labels)
        dst_labels = edges.neighbour_id.map(labels)
        weight = edges.similarity / edges.similarity.sum()
        return (
            weight[src_labels == dst_labels].sum()
            - (weight.groupby(src_labels).sum() ** 2).sum()
        )

    assert modularity("community_id") >= modularity("channel")
    return modularity("community_id"), modularity("channel")


def check_factor_recommendations(result, data_dir):
    ratings = sql_frame(data_dir, "user_item_rating_matrix")
    training = ratings[ratings.first_time < HOLDOUT_MS]
    popularity = (
        training.item_id.value_counts()
        .sort_index()
        .sort_values(ascending=False, kind="stable")
    )
    seen = training.groupby("imei").item_id.agg(set)
    _assert_ranked(result, "imei", "score", 10)
    assert (
        np.isfinite(result.score).all() and result.item_id.isin(popularity.index).all()
    )
    assert result.merge(training, on=["imei", "item_id"]).empty
    lengths = result.groupby("imei").item_id.nunique().reindex(seen.index, fill_value=0)
    assert (lengths == (len(popularity) - seen.map(len)).clip(upper=10)).all()

    if len(seen) < 1000:
        return None
    baseline = seen.map(
        lambda seen_items: [
            i for i in popularity.index[: len(seen_items) + 10] if i not in seen_items
        ][:10]
    )
    baseline_hits = len(
        baseline.explode().reset_index().merge(ratings, on=["imei", "item_id"])
    )
    hits = len(result.merge(ratings, on=["imei", "item_id"]))
    assert result.item_id.nunique() >= 50 and hits >= 0.75 * baseline_hits
    return hits, baseline_hits


def check_click_model(result, data_dir):
    exposures = sql_frame(
        data_dir,
        "distinct_exposures, distinct_clicks",
        """SELECT shown.device, shown.content_id, shown.time AS exposure_time,
            count(click.time) > 0 AS clicked
        FROM distinct_exposures AS shown LEFT JOIN distinct_clicks AS click
            ON click.device = shown.device AND click.content_id = shown.content_id
            AND click.time - shown.time BETWEEN 0 AND 1800000
        GROUP BY ALL""",
    )
    is_training = exposures.exposure_time < HOLDOUT_MS
    _join_one_to_one(result, exposures[~is_training], list(exposures.columns))
    assert result.probability.between(0, 1, inclusive="neither").all()

    if len(result) < 2000:
        return None
    auc = area_under_roc(result.clicked, result.probability)
    loss = log_loss(result.clicked, result.probability)
    baseline_loss = log_loss(result.clicked, exposures.clicked[is_training].mean())
    assert auc >= 0.6 and loss < baseline_loss
    return auc, loss, baseline_loss


def check_stay_time_model(result, data_dir):
    stays = sql_frame(
        data_dir,
        "timed_actions",
        """SELECT device, content_id, time AS event_time, ln(max(duration)) AS log_duration
        FROM timed_actions
        WHERE event = 'page_stay_time' AND duration > 0 AND event_values['duration'] NOT LIKE '%.%'
        GROUP BY ALL""",
    )
    is_training = stays.event_time < HOLDOUT_MS
    joined = _join_one_to_one(
        result, stays[~is_training], ["device", "content_id", "event_time"]
    )
    assert np.allclose(joined.log_duration, joined.log_duration_exact)
    assert np.isfinite(result.prediction).all()

    if len(result) < 500:
        return None
    error = np.linalg.norm(result.log_duration - result.prediction)
    error_ratio = error / np.linalg.norm(
        result.log_duration - stays.log_duration[is_training].mean()
    )
    assert error_ratio <= 0.95
    return error_ratio


def check_item_embeddings(result, data_dir):
    frequent_items = sql_frame(
        data_dir,
        "distinct_clicks",
        "SELECT content_id, count(*) AS clicks FROM distinct_clicks GROUP BY 1 HAVING clicks >= 5",
    )
    _join_one_to_one(result, frequent_items, ["content_id", "clicks"])
    _assert_catalog_channels(result, "content_id", data_dir)
    vectors = np.stack(result.vector)
    assert vectors.shape[1] == 32 and np.allclose(
        np.linalg.norm(vectors, axis=1), 1, atol=1e-3
    )

    if len(result) < 1000:
        return None
    has_channel = result.channel.notna()
    channels = result.channel[has_channel].to_numpy()
    cosines = vectors[has_channel] @ vectors[has_channel].T
    np.fill_diagonal(cosines, -2)
    random_match_rate = (result.channel.value_counts(normalize=True) ** 2).sum()
    lift = (channels[cosines.argmax(1)] == channels).mean() / random_match_rate
    assert lift >= 1.5
    return lift


def check_user_segments(result, data_dir):
    channel_ratings = sql_frame(
        data_dir,
        "user_item_rating_matrix, item_catalog_merge",
        """SELECT imei, channel, sum(rating) AS rating
        FROM user_item_rating_matrix JOIN item_catalog_merge ON content_id = item_id
        GROUP BY ALL""",
    )
    pivoted = channel_ratings.pivot(
        index="imei", columns="channel", values="rating"
    ).fillna(0)
    _join_one_to_one(
        result,
        pivoted.idxmax(axis=1).reset_index(name="top_channel"),
        ["imei", "top_channel"],
    )
    shares = pivoted.div(pivoted.sum(axis=1), axis=0).loc[result.imei]
    centroids = shares.groupby(result.segment.to_numpy()).mean()
    points = shares.to_numpy()
    assigned_dist = np.linalg.norm(
        points - centroids.loc[result.segment].to_numpy(), axis=1
    )
    nearest_dist = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2).min(1)
    assert result.segment.between(0, 7).all() and np.allclose(
        result.distance, assigned_dist, atol=1e-7
    )
    assert (assigned_dist <= nearest_dist + 1e-9).mean() >= 0.95
    unexplained_variance = (assigned_dist**2).sum() / (
        (points - points.mean(0)) ** 2
    ).sum()
    assert len(result) < 100 or unexplained_variance <= 0.5
    return unexplained_variance


def check_diversity_rerank(result, data_dir):
    tags = (
        sql_frame(data_dir, "listed_tags")
        .groupby("content_id")
        .tag_id.agg(set)
        .to_dict()
    )

    def tag_jaccard(left, right):
        left = tags.get(left, set())
        right = tags.get(right, set())
        return len(left & right) / max(len(left | right), 1)

    expected_rows = []
    for user, candidates in sql_frame(data_dir, "item_based_recommendations").groupby(
        "imei"
    ):
        candidates = candidates.sort_values("rank")
        relevance = dict(
            zip(candidates.item_id, candidates.score / candidates.score.max())
        )
        penalties = dict.fromkeys(relevance, 0.0)
        for rank in range(1, min(len(penalties), 10) + 1):
            best = max(
                penalties, key=lambda item: round(relevance[item] - penalties[item], 9)
            )
            expected_rows.append(
                (user, rank, best, relevance[best], penalties.pop(best))
            )
            penalties = {
                item: max(penalty, tag_jaccard(item, best))
                for item, penalty in penalties.items()
            }
    actual = result.drop(columns="source_rank").sort_values(
        ["imei", "rank"], ignore_index=True
    )
    expected = pd.DataFrame(expected_rows, columns=actual.columns)
    pd.testing.assert_frame_equal(actual, expected, check_dtype=False)


def get_listed_content_ids(data_dir, day):
    snapshots = sql_frame(data_dir, "basement_items_backfill")
    return snapshots.content_id[snapshots.stat_date == day]


def check_ranked_feed(result, data_dir):
    now_ms = day_end_ms(rules.DEFAULT_JOB_DATE)
    seen = sql_frame(
        data_dir,
        "user_item_rating_job",
        f"""FROM user_item_rating_job
        WHERE time < {now_ms} AND stat_date <= {rules.DEFAULT_JOB_DATE}""",
    )
    rounded = result.assign(click_probability=result.click_probability.round(9))
    _assert_ranked(rounded, "imei", "click_probability", 20, tie="item_id")
    assert not result.duplicated(["imei", "item_id"]).any()
    assert result.item_id.isin(
        get_listed_content_ids(data_dir, rules.DEFAULT_JOB_DATE)
    ).all()
    assert result.merge(seen, on=["imei", "item_id"]).empty
    raters = seen.merge(
        sql_frame(data_dir, "user_item_rating_matrix"), on=["imei", "item_id"]
    )
    ids = sql_frame(data_dir, "device_identity_groups")
    assert (
        set(raters.imei) <= set(result.imei) <= set(ids.id_value[ids.id_type != "umid"])
    )
    assert set(result.sources.str.split(",").explode()) == {"hot", "neighbours", "tags"}
    assert result.click_probability.between(0, 1, inclusive="neither").all()


def check_user_neighbours(result, data_dir):
    return check_nearest_users(
        result, sql_frame(data_dir, "user_item_rating_matrix"), 20
    )


def check_nearest_users(result, ratings, k):
    interactions, users, _ = _build_matrix(ratings, "imei", "item_id")
    overlap = interactions @ interactions.T
    sizes = interactions.sum(1)
    np.fill_diagonal(overlap, 0)
    jaccard = overlap / (sizes[:, None] + sizes - overlap)
    user_idx = users.get_indexer(result.imei)
    neighbour_idx = users.get_indexer(result.neighbour_imei)

    _assert_ranked(result, "imei", "jaccard", k, tie="neighbour_imei")
    assert not result.duplicated(["imei", "neighbour_imei"]).any()
    assert (
        np.bincount(user_idx, minlength=len(users))
        == np.minimum((overlap > 0).sum(1), k)
    ).all()
    assert (
        result.common_items == overlap[user_idx, neighbour_idx]
    ).all() and result.common_items.min() > 0
    assert np.allclose(result.jaccard, jaccard[user_idx, neighbour_idx])
    score_ratio = result.jaccard.sum() / np.sort(jaccard)[:, -k:].sum()
    assert score_ratio >= 0.9
    return score_ratio


def check_ranked_feed_holdout_eval(result, data_dir):
    def group_items_by_user(pairs):
        return pairs.groupby("imei").item_id.agg(set)

    ratings = sql_frame(data_dir, "user_item_rating_matrix")
    training = sql_frame(
        data_dir,
        "positive_feedback, user_item_rating_job",
        f"""SELECT imei, item_id, sum(score) AS rating
        FROM positive_feedback
        SEMI JOIN (FROM user_item_rating_job WHERE stat_date <= 20240605 AND time < {HOLDOUT_MS})
            USING (imei, item_id, event, time)
        GROUP BY ALL""",
    )
    seen = group_items_by_user(training)
    targets = group_items_by_user(ratings[ratings.first_time >= HOLDOUT_MS])
    candidates = set(get_listed_content_ids(data_dir, 20240605))
    eval_users = seen.index.intersection(targets.index)
    methods = ["item_based", "popular", "ranked_feed"]
    keys = [(method, user) for method in methods for user in sorted(eval_users)]
    assert sorted(zip(result.method, result.imei)) == keys

    weights = training.pivot(index="imei", columns="item_id", values="rating").fillna(0)
    cooccurrence = np.sign(weights.to_numpy()).T @ np.sign(weights.to_numpy())
    popularity = cooccurrence.diagonal()
    cosine = np.where(
        cooccurrence >= 2, cooccurrence / np.sqrt(np.outer(popularity, popularity)), 0
    )
    np.fill_diagonal(cosine, 0)
    np.put_along_axis(
        cosine, np.argsort(-cosine.round(9), kind="stable")[:, 20:], 0, axis=1
    )
    discounts = 1 / np.log2(np.arange(10) + 2)
    for method, user, items, *metrics in result.itertuples(index=False):
        eligible, n_targets = candidates - seen[user], len(targets[user])
        assert set(items) <= eligible and len(set(items)) == len(items) <= 10
        if method != "ranked_feed":
            item_scores = (
                popularity
                if method == "popular"
                else weights.loc[user].to_numpy() @ cosine
            )
            order = np.argsort(-item_scores.round(9), kind="stable")[
                : np.count_nonzero(item_scores)
            ]
            assert (
                list(items) == [i for i in weights.columns[order] if i in eligible][:10]
            )
        hits = [
            position for position, item in enumerate(items) if item in targets[user]
        ]
        ndcg = discounts[hits].sum() / discounts[:n_targets].sum()
        assert np.allclose(metrics, [n_targets, len(hits), len(hits) / n_targets, ndcg])
    expected_random_hits = sum(
        10 * len(targets[u] & candidates) / len(candidates - seen[u])
        for u in eval_users
    )
    return result.hits[result.method == "ranked_feed"].sum() / expected_random_hits


def area_under_roc(clicked, probability):
    positives = clicked.sum()
    concordant_pairs = (
        probability.rank()[clicked].sum() - positives * (positives + 1) / 2
    )
    return concordant_pairs / (positives * (len(clicked) - positives))


def log_loss(clicked, probability):
    return -np.log(np.where(clicked, probability, 1 - probability)).mean()


def _join_one_to_one(result, exact, keys):
    """Join two DataFrames, asserting that every key appears exactly once on each side."""
    joined = result.merge(exact, on=keys, suffixes=("", "_exact"), validate="1:1")
    assert len(joined) == len(result) == len(exact)
    return joined


def _within_tolerance(estimate, exact, share, count):
    return (estimate - exact).abs() <= np.maximum(share * exact, count)


def _build_matrix(pairs, row, column):
    (row_codes, rows), (column_codes, columns) = (
        pairs[row].factorize(),
        pairs[column].factorize(),
    )
    matrix = np.zeros((len(rows), len(columns)))
    matrix[row_codes, column_codes] = 1
    return matrix, rows, columns


def _get_indices(index, values):
    indices = index.get_indexer(values)
    assert (indices >= 0).all()
    return indices


def _assert_ranked(result, group_key, score, k, tie="rank"):
    ordered = result.sort_values([group_key, score, tie], ascending=[True, False, True])
    assert (ordered.groupby(group_key).cumcount() + 1 == ordered["rank"]).all()
    assert (result["rank"] <= k).all()


def _assert_catalog_channels(result, key, data_dir):
    channels = (
        sql_frame(data_dir, "item_catalog_merge")
        .set_index("content_id")
        .channel.to_dict()
    )
    assert list(result.channel) == [
        channels.get(content_id) for content_id in result[key]
    ]
