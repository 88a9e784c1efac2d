"""Aggregation of additive measures and roll-ups along foreign keys.

A `measures` DataFrame contains only keys and additive columns. Since these are ultimately summed, pre-aggregating
them does not change the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tallyhouse.plans.sizes import can_broadcast


def sum_by_key(measures: DataFrame, *keys: str) -> DataFrame:
    """Group by `keys` and sum all other columns."""
    return measures.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in measures.columns if name not in keys)
    )


def rekey_to_parent(
    measures: DataFrame, parent: DataFrame, key: str, *columns: str
) -> DataFrame:
    """Replace the foreign key `key` with `columns` from the parent table, dropping unmatched rows.

    Unless the parent is small enough to broadcast, the measures are pre-aggregated by the join key. Both sides are
    then unique on it, so a hot key cannot overload a task, and the join reuses the aggregation's shuffle.
    """
    parent_lookup = parent.select(key, *columns)
    if can_broadcast(parent_lookup):
        return measures.join(broadcast(parent_lookup), key).drop(key)
    return sum_by_key(measures, key).join(parent_lookup, key).drop(key)


def aggregate_by_parent(
    measures: DataFrame, parent: DataFrame, key: str, *columns: str
) -> DataFrame:
    """Join the measures to `parent` on `key` and sum them by the parent's `columns`."""
    return sum_by_key(rekey_to_parent(measures, parent, key, *columns), *columns)
