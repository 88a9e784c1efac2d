"""Joins that select a strategy based on input size and key skew.

Use these joins for row-level results. Reports that only need totals should pre-aggregate by the join key instead,
which eliminates hot keys.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyhouse.plans.sizes import can_broadcast, get_shuffle_partitions

_SAMPLE_FRACTION = 0.01


def skew_aware_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    *,
    keys_like: DataFrame | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Join `facts` to a `dimension` that has few rows per key. `how` is inner, left, left_semi or left_anti.

    Uses a regular join if either side is small enough to broadcast. Otherwise hot keys are salted: their fact rows
    are spread over several salt values and their dimension rows are replicated for each. The result is identical.

    Hot keys are detected by sampling `facts`. Pass `keys_like` to sample a cheaper table with the same keys instead.
    """
    keys_df = (facts if keys_like is None else keys_like).select(key)
    salt_counts = (
        {}
        if can_broadcast(keys_df) or can_broadcast(dimension)
        else _estimate_salt_counts(keys_df, key)
    )

    right = dimension.withColumnRenamed(key, "_key")
    join_condition = (
        col(key).eqNullSafe(col("_key")) if match_nulls else col(key) == col("_key")
    )
    if salt_counts:
        # A retried task sees the same rows under the same partition id, so this salt is retry-safe.
        facts = facts.withColumn(
            "_salt",
            pmod(spark_partition_id(), _build_salt_count_column(col(key), salt_counts)),
        )
        salt_count = _build_salt_count_column(
            col("_key").cast(facts.schema[key].dataType), salt_counts
        )
        right = right.withColumn("_copy", explode(sequence(lit(0), salt_count - 1)))
        join_condition &= col("_salt") == col("_copy")
    return facts.join(right, join_condition, how).drop("_key", "_salt", "_copy")


def unseen(batch: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `batch` whose key is not in `existing`, which must be unique on `keys`.

    An anti join can only broadcast its right side, so for a small batch a large table is first semi-joined to the
    batch's keys. This scans the table without shuffling it and leaves no more rows than the batch has.
    """
    keys = list(keys)
    existing_keys = existing.select(keys)
    batch_keys = batch.select(keys)
    if not can_broadcast(existing_keys) and can_broadcast(batch_keys):
        existing_keys = broadcast(
            existing_keys.join(broadcast(batch_keys), keys, "left_semi")
        )
    return batch.join(existing_keys, keys, "left_anti")


def _estimate_salt_counts(keys_df: DataFrame, key: str) -> dict[int, int]:
    """Estimate the salt count, by key hash, for each key that would fill more than half a shuffle partition.

    There are at most twice as many such keys as partitions, so the limit never drops one.
    """
    num_partitions = get_shuffle_partitions(keys_df)
    sample = keys_df.sample(_SAMPLE_FRACTION, seed=0).select(
        xxhash64(key).alias("hash")
    )
    repeated_keys = sample.rollup("hash").count().filter(col("count") > 1)
    counts = dict(
        repeated_keys.orderBy(desc("count")).limit(2 * num_partitions + 1).collect()
    )
    sample_size = counts.pop(None, 0)
    loads = {
        key_hash: num_partitions * count / sample_size
        for key_hash, count in counts.items()
    }
    return {
        key_hash: 2 ** math.ceil(math.log2(4 * load))
        for key_hash, load in loads.items()
        if load > 0.5
    }


def _build_salt_count_column(key: Column, salt_counts: dict[int, int]) -> Column:
    """Look up a key's salt count. Counts are powers of two, so a few set lookups cover any number of hot keys."""
    hashes_by_salt_count = defaultdict(list)
    for key_hash, salt_count in salt_counts.items():
        hashes_by_salt_count[salt_count].append(key_hash)
    cases = (
        when(xxhash64(key).isin(hashes), salt_count)
        for salt_count, hashes in hashes_by_salt_count.items()
    )
    return coalesce(*cases, lit(1))
