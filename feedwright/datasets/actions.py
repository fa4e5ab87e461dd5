"""Cleaned actions: one flattened row per interaction between a device and a content item."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, expr, lit, when

from feedwright.datasets.events import algorithm_label, content_actions
from feedwright.functions.numbers import is_nonzero_number
from feedwright.operators.joins import lookup_join

# In event_config, this key2 value is a literal rather than an attribute name.
CONSTANT_KEY = "1"
# The action value of events that are not configured or lack a configured attribute.
NULL_PLACEHOLDER = "null"
# Placeholder in the flat detail feed when the user withheld their hardware id.
MASKED_ID = "0"


def clean_actions(log: DataFrame, event_config: DataFrame) -> DataFrame:
    """Convert the log's content actions to the action table schema. Supports streaming input.

    The ``imei`` column holds the install id. Rows are not deduplicated.
    """
    return _to_action_schema(content_actions(log), event_config)


def clean_detail_actions(detail_df: DataFrame, event_config: DataFrame) -> DataFrame:
    """Convert the flat detail feed to the action table schema.

    Rows must have a hardware id. The feed has no app version, so no version filter applies.
    """
    valid_df = detail_df.filter(
        col("umid").isNotNull()
        & (col("imei") != MASKED_ID)
        & is_nonzero_number(col("content_id"))
    )
    events = valid_df.selectExpr(
        "umid AS device",
        "event_name AS event",
        "content_id AS content_text",
        "misc_map AS event_values",
        "stat_hour",
        "stat_hour div 100 AS stat_date",
    ).withColumn("algo_v", algorithm_label(expr("event_values['algoVersion']")))
    return _to_action_schema(events, event_config)


def _to_action_schema(events: DataFrame, event_config: DataFrame) -> DataFrame:
    attribute_keys = event_config.selectExpr("event_name AS event", "key1", "key2")
    key2_value = when(col("key2") == CONSTANT_KEY, CONSTANT_KEY).otherwise(
        _get_attribute("key2")
    )
    action_value = coalesce(
        concat(_get_attribute("key1"), lit(":"), key2_value), lit(NULL_PLACEHOLDER)
    )
    return (
        lookup_join(events, attribute_keys, ["event"], "left", spread_by=["device"])
        .withColumn("actions_value", action_value)
        .selectExpr(
            "device AS imei",
            "algo_v",
            "content_text AS content_id",
            "event AS actions",
            "actions_value",
            "stat_hour",
            "stat_date",
        )
    )


def _get_attribute(key_col: str) -> Column:
    """Look up the event attribute named by the value of ``key_col``.

    ``content_id`` is read from ``content_text`` because the detail feed's map omits it.
    """
    return expr(f"if({key_col} = 'content_id', content_text, event_values[{key_col}])")
