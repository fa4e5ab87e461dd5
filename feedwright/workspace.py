"""Staging area for intermediate tables, inside the cluster's shared checkpoint directory."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from feedwright.files import Folder
from feedwright.session import settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_WORKSPACE_SETTING = "spark.feedwright.workspace"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A session without a checkpoint folder works below its SQL warehouse, which is shared as well.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"


@contextmanager
def temporary_workspace(spark: SparkSession) -> Iterator[None]:
    """Stage intermediate tables in a temporary directory that is deleted on exit.

    Results must be written or collected inside the ``with`` block, since they may read those tables.
    """
    with Folder(spark, shared_folder(spark)).temporary_subfolder() as workspace:
        with settings(spark, {_WORKSPACE_SETTING: workspace}):
            yield


def new_staging_path(spark: SparkSession, label: str) -> str:
    """Return a unique staging path under the shared directory."""
    workspace = (
        spark.conf.get(_WORKSPACE_SETTING, None) or f"{shared_folder(spark)}/feedwright"
    )
    return f"{workspace}/{label}-{uuid.uuid4().hex}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared directory and return a DataFrame that reads it back.

    Jobs use this to reuse a result and truncate lineage. Unlike cached blocks, the table survives
    executor loss, and its file sizes give downstream joins accurate size estimates.
    """
    return save(df, new_staging_path(df.sparkSession, label))


def stage_and_measure(
    df: DataFrame, label: str, agg_expr: str
) -> tuple[DataFrame, Any]:
    """Stage ``df`` and compute the SQL aggregate ``agg_expr`` during the write."""
    observation = Observation()
    staged_df = stage(df.observe(observation, expr(agg_expr).alias("value")), label)
    return staged_df, observation.get["value"]


def save(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads it back.

    ``location`` must not exist yet. The write's shuffle files are never reused, so Spark is
    configured to clean them up immediately.
    """
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
