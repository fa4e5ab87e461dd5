"""All built-in queries. Each takes a SparkSession and the input data directory."""

from feedwright.audits.listings import banned_tag_impact, withdrawn_items_still_listed
from feedwright.audits.log_quality import (
    event_lateness,
    log_hour_gaps,
    log_key_profile,
    version_gate_audit,
)
from feedwright.audits.rejects import action_reject_audit, item_reject_audit
from feedwright.behaviour.funnel import engagement_funnel
from feedwright.behaviour.hindsight import (
    banned_author_exposures,
    clicks_with_item_version,
)
from feedwright.behaviour.identity import device_identity_groups
from feedwright.behaviour.paths import item_transition_rank, next_item_transitions
from feedwright.behaviour.responses import click_attribution, exposure_fatigue
from feedwright.behaviour.visits import burst_click_devices, device_sessions
from feedwright.datasets.authors import (
    author_ban_periods,
    author_latest_status,
    banned_authors,
)
from feedwright.datasets.feedback import user_events, user_item_rating_matrix
from feedwright.datasets.items import item_tags_exploded, items_latest
from feedwright.datasets.snapshots import catalog_changes
from feedwright.models.clicks import click_model
from feedwright.models.segments import user_segments
from feedwright.models.stay_time import stay_time_model
from feedwright.plans.actions import basement_actions_job, detail_actions_job
from feedwright.plans.daily_run import daily_run_with_restart
from feedwright.plans.devices import device_profile_job
from feedwright.plans.feed import ranked_feed
from feedwright.plans.feed_holdout import ranked_feed_holdout_eval
from feedwright.plans.items import basement_items_backfill, basement_items_job
from feedwright.plans.merges import item_catalog_merge, rating_incremental_merge
from feedwright.plans.purge import bot_traffic_purge
from feedwright.plans.ratings import user_item_rating_job
from feedwright.plans.report import actions_ctr_report, daily_report_job
from feedwright.recommend.association import item_association_rules
from feedwright.recommend.by_tags import (
    approx_related_by_tags,
    tag_based_recommendations,
    user_tag_profile,
)
from feedwright.recommend.diversity import diversity_rerank
from feedwright.recommend.evaluation import recommendation_holdout_eval
from feedwright.recommend.nearest_users import user_neighbours
from feedwright.recommend.neighbours import (
    item_based_recommendations,
    item_communities,
    item_similarity,
)
from feedwright.recommend.popularity import channel_ctr_ranking, item_hot_value
from feedwright.recommend.similar_users import approx_similar_users
from feedwright.reports.algorithms import (
    algo_audience_overlap,
    algo_catalog_coverage,
    algo_ctr_lift,
)
from feedwright.reports.audience import lookback_report, retention_cohorts
from feedwright.reports.contents import (
    engagement_rollup,
    item_age_ctr,
    item_ctr_daily,
    slot_adjusted_ctr,
)
from feedwright.reports.daily import period_report
from feedwright.reports.groups import author_engagement, tag_engagement
from feedwright.reports.rate_changes import ctr_change_drivers
from feedwright.reports.satisfaction import item_satisfaction
from feedwright.reports.sketches import (
    approx_heavy_items,
    approx_item_weekly_reach,
    approx_report_devices,
    approx_stay_time_quantiles,
)
from feedwright.reports.volume import (
    action_frequency,
    algo_frequency_share,
    day_row_count,
)
from feedwright.streaming.catalog import (
    stream_author_bans,
    stream_ban_propagation,
    stream_basement_items,
)
from feedwright.streaming.engagement import (
    stream_exposure_outcomes,
    stream_hourly_report,
    stream_recent_items,
    stream_trending_items,
)
from feedwright.streaming.events import stream_basement_actions, stream_drop_resends

__all__ = [
    "action_frequency",
    "action_reject_audit",
    "actions_ctr_report",
    "algo_audience_overlap",
    "algo_catalog_coverage",
    "algo_ctr_lift",
    "algo_frequency_share",
    "approx_heavy_items",
    "approx_item_weekly_reach",
    "approx_related_by_tags",
    "approx_report_devices",
    "approx_similar_users",
    "approx_stay_time_quantiles",
    "author_ban_periods",
    "author_engagement",
    "author_latest_status",
    "banned_author_exposures",
    "banned_authors",
    "banned_tag_impact",
    "basement_actions_job",
    "basement_items_backfill",
    "basement_items_job",
    "bot_traffic_purge",
    "burst_click_devices",
    "catalog_changes",
    "channel_ctr_ranking",
    "click_attribution",
    "click_model",
    "clicks_with_item_version",
    "ctr_change_drivers",
    "daily_report_job",
    "daily_run_with_restart",
    "day_row_count",
    "detail_actions_job",
    "device_identity_groups",
    "device_profile_job",
    "device_sessions",
    "diversity_rerank",
    "engagement_funnel",
    "engagement_rollup",
    "event_lateness",
    "exposure_fatigue",
    "item_age_ctr",
    "item_association_rules",
    "item_based_recommendations",
    "item_catalog_merge",
    "item_communities",
    "item_ctr_daily",
    "item_hot_value",
    "item_reject_audit",
    "item_satisfaction",
    "item_similarity",
    "item_tags_exploded",
    "item_transition_rank",
    "items_latest",
    "log_hour_gaps",
    "log_key_profile",
    "lookback_report",
    "next_item_transitions",
    "period_report",
    "ranked_feed",
    "ranked_feed_holdout_eval",
    "rating_incremental_merge",
    "recommendation_holdout_eval",
    "retention_cohorts",
    "slot_adjusted_ctr",
    "stay_time_model",
    "stream_author_bans",
    "stream_ban_propagation",
    "stream_basement_actions",
    "stream_basement_items",
    "stream_drop_resends",
    "stream_exposure_outcomes",
    "stream_hourly_report",
    "stream_recent_items",
    "stream_trending_items",
    "tag_based_recommendations",
    "tag_engagement",
    "user_events",
    "user_item_rating_job",
    "user_item_rating_matrix",
    "user_neighbours",
    "user_segments",
    "user_tag_profile",
    "version_gate_audit",
    "withdrawn_items_still_listed",
]
