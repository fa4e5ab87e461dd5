"""Skew-aware joins between large fact tables and smaller lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from feedwright.session import broadcast_limit, shuffle_partitions

MAX_SALTS = 1024
# Fraction of fact rows sampled to detect hot keys, and the sample count a hot key must exceed.
_SKEW_SAMPLE_FRACTION = 0.02
_MIN_SAMPLE_COUNT = 20
# Number of key hash buckets, which bounds the broadcast size in ``prefilter_by_key_hash``.
_KEY_SLOTS = 2**23


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[Column | str],
    sized_like: DataFrame | None = None,
    broadcast: bool = True,
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to ``lookup``, broadcasting or salting to avoid skew from hot keys.

    A lookup within the session's broadcast limit is broadcast. Otherwise the facts are sampled for
    hot keys. Only those keys are salted: their lookup rows are replicated for each salt, and their
    fact rows are assigned a salt by hashing ``spread_by``. All other rows are shuffled once.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. If the lookup derives from a
    materialised table and cannot be larger, pass that table as ``sized_like`` to use its size
    instead. ``broadcast=False`` prevents broadcasting either side, for data that is far larger in
    memory than on disk. If the facts are expensive to compute, pass a cheaper table with the same
    keys as ``keyed_like`` to sample instead.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would return each unmatched lookup row once per salt"
        )
    lookup_bytes = estimated_bytes(lookup if sized_like is None else sized_like)
    if not broadcast:
        lookup = lookup.hint("merge")
    elif lookup_bytes <= broadcast_limit(facts.sparkSession):
        return facts.join(F.broadcast(lookup), list(keys), how)
    key_hash = xxhash64(
        *(col(key).try_cast(facts.schema[key].dataType) for key in keys)
    )
    n_partitions = shuffle_partitions(facts.sparkSession)
    hot_keys = _find_skewed_values(
        facts if keyed_like is None else keyed_like, key_hash, n_partitions
    )
    if not hot_keys:
        return facts.join(lookup, list(keys), how)
    n_salts = (
        when(key_hash.isin(hot_keys), min(n_partitions, MAX_SALTS))
        .otherwise(1)
        .cast("bigint")
    )
    salted_facts = facts.withColumn("salt", hash_bucket(spread_by, n_salts))
    salted_lookup = lookup.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
    return salted_facts.join(salted_lookup, [*keys, "salt"], how).drop("salt")


def prefilter_by_key_hash(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key is in ``keys_df``, allowing false positives, without shuffling ``df``.

    Only the keys' hash buckets are broadcast. Key columns must have the same types on both sides.
    """
    buckets = keys_df.select(
        hash_bucket(keys, _KEY_SLOTS).alias("wanted_slot")
    ).distinct()
    join_condition = hash_bucket(keys, _KEY_SLOTS) == col("wanted_slot")
    return df.join(F.broadcast(buckets), join_condition, "left_semi")


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join per-key ``aggregates`` back to the rows with non-null keys. Reads ``df`` twice.

    A window would need only one pass, but would shuffle all rows of a key into one task.
    """
    return lookup_join(
        df, df.groupBy(*keys).agg(*aggregates), keys, spread_by=spread_by
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, based on its source files.

    The estimate assumes that filters and aggregations remove nothing. It does not account for
    ``explode``, so stage exploded data first.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def hash_bucket(columns: Sequence[Column | str], n_buckets: Column | int) -> Column:
    """Return a bucket from 0 to ``n_buckets - 1`` that is deterministic across task retries."""
    return pmod(xxhash64(*columns), n_buckets)


def _find_skewed_values(df: DataFrame, value: Column, n_partitions: int) -> list[int]:
    """Return the values exceeding one partition's share of rows (fewer than ``n_partitions``)."""
    sampled = df.sample(_SKEW_SAMPLE_FRACTION, seed=0).select(value.alias("value"))
    counts = dict(
        sampled.rollup("value").count().orderBy(desc("count")).take(n_partitions + 1)
    )
    threshold = max(counts.pop(None, 0) / n_partitions, _MIN_SAMPLE_COUNT)
    return [value for value, count in counts.items() if count > threshold]
