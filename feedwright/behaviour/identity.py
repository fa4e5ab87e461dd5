"""Identity resolution: link a user's install and hardware ids across reinstalls and new phones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, concat, expr, lit, when

from feedwright.datasets.events import flat_events
from feedwright.functions.text import hardware_id, is_real_id
from feedwright.operators.graphs import connected_components
from feedwright.operators.joins import with_group_totals
from feedwright.sources import Feeds
from feedwright.workspace import stage


def resolve_identities(log: DataFrame) -> DataFrame:
    """Group ids into connected components, linking ids that appear in the same log row.

    Placeholder ids are ignored. Each group is identified by its smallest ``<id_type>:<id_value>``.
    """
    id_combinations = (
        flat_events(log).select("device", "android_id", "ios_id").distinct()
    )
    ids = array(
        _typed_id("umid", col("device")),
        _typed_id("imei", hardware_id("android_id")),
        _typed_id("ios_uuid", hardware_id("ios_id")),
    )
    edges = id_combinations.select(array_compact(ids).alias("ids")).selectExpr(
        "get(ids, 0) AS source", "explode(ids) AS target"
    )
    components = stage(connected_components(edges), "identities")
    group_aggs = [expr("min(node) AS group_id"), expr("count(*) AS group_size")]
    return with_group_totals(
        components, ["leader"], group_aggs, spread_by=["node"]
    ).selectExpr(
        "substring_index(node, ':', 1) AS id_type",
        "substring(node, instr(node, ':') + 1) AS id_value",
        "group_id",
        "group_size",
    )


def device_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per install or hardware id with the ``group_id`` that identifies its user.

    Counting groups instead of ids avoids treating a reinstall or a new phone as a new user.
    """
    return resolve_identities(Feeds(spark, data_dir).log())


def _typed_id(id_type: str, value: Column) -> Column:
    return when(is_real_id(value), concat(lit(f"{id_type}:"), value))
