"""Regression on target-encoded ids, for predicting clicks and stay times.

Device and content ids have too high a cardinality for a coefficient vector that every executor must
hold. Instead each feature value is encoded as an *effect*: the difference between its mean label
and the global mean, shrunk towards zero for rare values. Effects are stored as tables, built by
aggregation and applied by joins. A small regression then learns one weight per feature.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from typing import Literal

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from feedwright.files import Folder
from feedwright.operators.joins import hash_bucket, lookup_join
from feedwright.workspace import stage

# Training rows use out-of-fold effects to avoid target leakage.
FOLDS = 5

_MODEL_FILE = "model.json"
_RIDGE = 1e-6
# Log-odds are clipped to this bound so that a probability is never exactly 0 or 1.
_MAX_LOG_ODDS = 15.0


@dataclass(frozen=True)
class EffectModel:
    """A persisted model with one weight per feature, where each feature is a list of columns.

    Features whose first column is ``subject`` are looked up together in a single join.
    """

    location: str
    family: Literal["binomial", "gaussian"]
    features: Mapping[str, Sequence[str]]
    weights: Sequence[float]
    intercept: float
    subject: str | None = None

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: Mapping[str, Sequence[str]],
        location: str,
        *,
        family: Literal["binomial", "gaussian"],
        row_key: Sequence[str],
        prior_rows: float,
        subject: str | None = None,
    ) -> EffectModel:
        """Fit a model to the ``label`` of staged ``examples`` and save it to a new ``location``.

        Each effect is smoothed with ``prior_rows`` pseudo-observations at the global mean. With no
        examples the model predicts 0, or a probability of 0.5. Set ``subject`` only if each of its
        values occurs with few distinct values of its features.
        """
        model_dir = Folder(examples.sparkSession, location)
        (global_mean,) = examples.selectExpr("avg(label)").first()
        with_folds = examples.withColumn(
            "fold", hash_bucket(row_key, FOLDS).cast("int")
        )
        effects = _compute_effects(
            with_folds, features, global_mean or 0.0, prior_rows, subject
        )
        effects.write.parquet(f"{location}/effects", partitionBy="feature")

        model = cls(location, family, {}, [], 0.0, subject)
        if global_mean is not None:
            model = replace(model, features=features)
            train_df = model._with_effects(with_folds, row_key).select(
                "label", "effects"
            )
            regression = GeneralizedLinearRegression(
                family=family, regParam=_RIDGE, tol=1e-3
            ).fit(
                stage(train_df, "design").withColumn(
                    "features", array_to_vector("effects")
                )
            )
            weights = regression.coefficients.toArray().tolist()
            model = replace(model, weights=weights, intercept=regression.intercept)
        model_dir.publish_text(_MODEL_FILE, json.dumps(asdict(model)))
        return model

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> EffectModel:
        """Load the model saved at ``location``."""
        metadata = json.loads(Folder(spark, location).read_text(_MODEL_FILE))
        return cls(**{**metadata, "location": location})

    def predict(self, df: DataFrame, row_key: Sequence[str]) -> DataFrame:
        """Add a ``prediction`` column. Feature values unseen in training contribute zero."""
        effects = col("effects")
        terms = (effects[index] * weight for index, weight in enumerate(self.weights))
        prediction = sum(terms, lit(self.intercept))
        if self.family == "binomial":
            log_odds = least(
                greatest(prediction, lit(-_MAX_LOG_ODDS)), lit(_MAX_LOG_ODDS)
            )
            prediction = 1 / (1 + exp(-log_odds))
        joined = self._with_effects(df.withColumn("fold", lit(FOLDS)), row_key)
        return joined.select(*df.columns, prediction.alias("prediction"))

    def _with_effects(self, df: DataFrame, row_key: Sequence[str]) -> DataFrame:
        """Add an ``effects`` array holding the row's out-of-fold effect for each feature."""
        reader = df.sparkSession.read.schema(
            "value bigint, owner bigint, by_fold array<double>"
        )
        effects_dir = f"{self.location}/effects"
        tables = {
            name: reader.parquet(f"{effects_dir}/feature={name}")
            for name in self.features
        }
        subject_features = [
            name for name, cols in self.features.items() if cols[0] == self.subject
        ]

        def join_effects(
            facts: DataFrame, table: DataFrame, key: Column, sized_like: DataFrame
        ) -> DataFrame:
            return lookup_join(
                facts.withColumn("value", key),
                table,
                ["value"],
                "left",
                spread_by=row_key,
                sized_like=sized_like,
                keyed_like=df.withColumn("value", key),
            )

        def get_fold_effect(by_fold: Column) -> Column:
            return coalesce(by_fold[col("fold")], lit(0.0))

        joined = df
        for name in (name for name in self.features if name not in subject_features):
            table, join_key = tables[name], _hash_feature_columns(self.features[name])
            joined = join_effects(
                joined, table.drop("owner"), join_key, sized_like=table
            )
            joined = joined.withColumn(
                f"{name}_effect", get_fold_effect(col("by_fold"))
            ).drop("by_fold")
        if subject_features:
            indexed = (
                tables[name].withColumn("place", lit(subject_features.index(name)))
                for name in subject_features
            )
            entries = reduce(DataFrame.union, indexed)
            effect_maps = entries.groupBy("owner").agg(
                expr(
                    "map_from_entries(collect_list((xxhash64(place, value), by_fold))) AS own"
                )
            )
            effect_maps = effect_maps.withColumnRenamed("owner", "value")
            joined = join_effects(
                joined,
                effect_maps,
                _hash_feature_columns([self.subject]),
                sized_like=entries,
            )
            for index, name in enumerate(subject_features):
                map_key = xxhash64(
                    lit(index), _hash_feature_columns(self.features[name])
                )
                joined = joined.withColumn(
                    f"{name}_effect", get_fold_effect(try_element_at("own", map_key))
                )
        return joined.withColumn(
            "effects", array(*(f"{name}_effect" for name in self.features))
        )


def _compute_effects(
    examples: DataFrame,
    features: Mapping[str, Sequence[str]],
    global_mean: float,
    prior_rows: float,
    subject: str | None,
) -> DataFrame:
    """Compute each feature value's out-of-fold effects, followed by its effect over all rows."""
    values = array(
        *(
            struct(
                lit(name).alias("feature"),
                _hash_feature_columns(columns).alias("value"),
                when(
                    lit(columns[0] == subject), _hash_feature_columns(columns[:1])
                ).alias("owner"),
            )
            for name, columns in features.items()
        )
    )
    by_fold = (
        expr(
            f"sum(if(fold = {fold}, 0, excess)) / (count_if(fold != {fold}) + {prior_rows}d)"
        )
        for fold in range(FOLDS + 1)
    )
    return (
        examples.select(
            "fold", (col("label") - global_mean).alias("excess"), inline(values)
        )
        .groupBy("feature", "value", "owner")
        .agg(array(*by_fold).alias("by_fold"))
    )


def _hash_feature_columns(columns: Sequence[str]) -> Column:
    """Hash ``columns`` into one key, including null flags because ``xxhash64`` skips nulls."""
    return expr(f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in columns)})")
