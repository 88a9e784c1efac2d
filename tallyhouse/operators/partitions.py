"""Partitioning, skew detection and caching helpers."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from tallyhouse.functions.numbers import null_to_zero
from tallyhouse.plans.sizes import (
    has_enough_input_splits,
    can_broadcast,
    get_shuffle_partitions,
)

_WRITERS_PER_PARTITION = 8

_SAMPLE_FRACTION = 0.01
# Keys with fewer rows cannot overload a task, however small the partitions, and are too rare to sample reliably.
_MIN_HOT_KEY_ROWS = 10_000


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition by a unique `key` so that expensive per-row work uses every core.

    Returns `df` unchanged if it already has enough input splits to occupy the cluster.
    """
    return (
        df
        if has_enough_input_splits(df)
        else df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)
    )


def is_hot_key(df: DataFrame, key: str) -> Column:
    """Build a predicate for keys that would fill over a tenth of a shuffle partition. Never null, even for null keys.

    Hot keys are detected by sampling. There are at most ten per partition, so the limit never drops one. If the key
    column is small enough to broadcast, no key is considered hot and no data is read.
    """
    keys_df = df.select(key)
    if can_broadcast(keys_df):
        return lit(False)
    max_hot_keys = 10 * get_shuffle_partitions(df)
    sample = keys_df.sample(_SAMPLE_FRACTION, seed=0).select(
        xxhash64(key).alias("hash")
    )
    counts = dict(
        sample.rollup("hash")
        .count()
        .orderBy(desc("count"))
        .limit(max_hot_keys + 1)
        .collect()
    )
    sample_size = counts.pop(None, 0)
    threshold = max(sample_size / max_hot_keys, _MIN_HOT_KEY_ROWS * _SAMPLE_FRACTION)
    return xxhash64(key).isin(
        [key_hash for key_hash, count in counts.items() if count > threshold]
    )


def repartition_for_write(
    df: DataFrame, partition_column: str, *salt_columns: str
) -> DataFrame:
    """Distribute each output partition over a few writer tasks by hashing `salt_columns`.

    Adaptive execution then coalesces small shuffle partitions and splits large ones, avoiding small files and skew.
    A DataFrame small enough to broadcast can cause neither, so it is coalesced without a shuffle.
    """
    if can_broadcast(df):
        return df.coalesce(_WRITERS_PER_PARTITION)
    salted = df.withColumn(
        "_lane", pmod(F.hash(*salt_columns), lit(_WRITERS_PER_PARTITION))
    )
    return salted.hint("rebalance", partition_column, "_lane").drop("_lane")


def compute_partition_sizes(
    df: DataFrame, num_partitions: int, *keys: str
) -> DataFrame:
    """Compute the `row_count` that each `partition_id` would have after `repartition(num_partitions, *keys)`.

    Includes empty partitions. Counting by the shuffle's hash reveals skew without shuffling the rows themselves.
    """
    sizes = df.groupBy(
        pmod(F.hash(*keys), lit(num_partitions)).alias("partition_id")
    ).count()
    partition_ids = df.sparkSession.range(num_partitions).select(
        col("id").cast("int").alias("partition_id")
    )
    return partition_ids.join(sizes, "partition_id", "left").select(
        "partition_id", null_to_zero("count").alias("row_count")
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield df.cache()
    finally:
        df.unpersist()
