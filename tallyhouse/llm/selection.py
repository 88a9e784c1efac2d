"""Filter, deduplicate and sample corpus rows while avoiding unnecessary shuffles of document text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, lit, pmod, xxhash64

from tallyhouse.plans.scratch import checkpoint_with_metrics

# About 100 MB as a hash table of 64-bit ids.
MAX_BROADCAST_IDS = 4_000_000

_HASH_RANGE = 1 << 62


def filter_by_ids(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the rows whose `key` is in `ids`."""
    return rows.join(_distinct_ids_for_join(ids, key), key, "left_semi").to(rows.schema)


def exclude_ids(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the rows whose `key` is null or not in `ids`."""
    return rows.join(_distinct_ids_for_join(ids, key), key, "left_anti").to(rows.schema)


def deduplicate_by_id(
    rows: DataFrame, ids: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Keep one row for each `key` that is duplicated in the narrow table `ids`. Other rows pass through unchanged."""
    duplicate_counts = (
        ids.groupBy(key).agg(count("*").alias("rows")).filter(col("rows") > 1)
    )
    duplicate_ids, metrics = checkpoint_with_metrics(duplicate_counts, ids=count("*"))
    if not metrics["ids"]:
        return rows
    return exclude_ids(rows, duplicate_ids, key).union(
        filter_by_ids(rows, duplicate_ids, key).dropDuplicates([key])
    )


def bounded_sample(rows: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample up to `max_rows` rows with distinct `keys` by key hash, so the sample is independent of partitioning.

    Rows are filtered before the shuffle, which keeps the final sort proportional to the sample size.
    """
    key_hash = pmod(xxhash64(*keys), lit(_HASH_RANGE))
    fraction = min(1.0, 2 * max_rows / max(rows.count(), 1))
    return (
        rows.filter(key_hash <= int(fraction * _HASH_RANGE))
        .dropDuplicates(list(keys))
        .orderBy(key_hash)
        .limit(max_rows)
    )


def _distinct_ids_for_join(ids: DataFrame, key: str) -> DataFrame:
    """Return the distinct ids, with a broadcast hint up to `MAX_BROADCAST_IDS`. Larger sets use a shuffle join."""
    distinct_ids, metrics = checkpoint_with_metrics(
        ids.select(key).distinct(), ids=count("*")
    )
    return (
        broadcast(distinct_ids) if metrics["ids"] <= MAX_BROADCAST_IDS else distinct_ids
    )
