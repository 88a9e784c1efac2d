"""Apply a full-row change data capture (CDC) log without replaying it sequentially.

Each change becomes a row image: the row's values after the change, its version and a deleted flag. The image with
the highest version is a key's final state, so late, duplicate and out-of-order changes are handled correctly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.operators.keys import get_latest_per_key
from tallyhouse.plans.sizes import can_broadcast

VERSION, DELETED = "_version", "_deleted"


def to_base_images(df: DataFrame) -> DataFrame:
    """Convert rows to base images with a null version, which sorts before every change."""
    return df.withColumns({VERSION: lit(None).cast("bigint"), DELETED: lit(False)})


def build_change_images(
    change_log: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row image for each key affected by the change log.

    The log has `change_id`, `op`, the key, `old_<key>` and the value columns. INSERT and UPDATE upsert by key, and
    DELETE emits a tombstone. An UPDATE that changes the key also emits a tombstone for the old key. The last
    TRUNCATE becomes a tombstone with a null key. Other operations and changes missing a required key are ignored.
    """
    op = col("op")
    new_key = col(key)
    old_key = col(f"old_{key}")
    valid_changes = change_log.filter(
        (op == "TRUNCATE")
        | (op.isin("INSERT", "UPDATE", "DELETE") & new_key.isNotNull())
    )

    key_state = struct(
        when(op != "TRUNCATE", new_key).alias(key),
        op.isin("DELETE", "TRUNCATE").alias(DELETED),
    )
    old_key_tombstone = struct(old_key.alias(key), lit(True).alias(DELETED))
    key_states = when(
        (op == "UPDATE") & (old_key != new_key), array(old_key_tombstone, key_state)
    ).otherwise(array(key_state))
    images = valid_changes.select(
        inline(key_states), *value_columns, col("change_id").alias(VERSION)
    )
    return get_latest_per_key(images, [key], [VERSION])


def merge_images(
    base: DataFrame, changes: DataFrame, key: str, order_by: Sequence[str] = (VERSION,)
) -> DataFrame:
    """Merge `changes` into `base`, keeping the latest image per key. `base` must be unique on the key.

    If the base is large and the changed keys can be broadcast, unchanged rows are not shuffled.
    """
    changed_keys = changes.select(col(key).alias("_touched"))
    if can_broadcast(base) or not can_broadcast(changed_keys):
        return get_latest_per_key(base.unionByName(changes), [key], order_by)
    changed_keys = broadcast(changed_keys)
    join_condition = col(key).eqNullSafe(col("_touched"))
    affected_images = base.join(changed_keys, join_condition, "left_semi").unionByName(
        changes
    )
    return base.join(changed_keys, join_condition, "left_anti").unionByName(
        get_latest_per_key(affected_images, [key], order_by)
    )


def filter_live_images(
    images: DataFrame, change_images: DataFrame, key: str
) -> DataFrame:
    """Filter out tombstones and images older than the last TRUNCATE in `change_images`."""
    truncate_version = (
        change_images.filter(col(key).isNull()).agg(F.max(VERSION)).scalar()
    )
    return images.filter(
        ~col(DELETED) & greatest(VERSION, truncate_version).eqNullSafe(col(VERSION))
    )


def apply_changes(df: DataFrame, change_log: DataFrame, key: str) -> DataFrame:
    """Apply the change log to `df` in `change_id` order. See `build_change_images` for each operation's semantics."""
    change_images = build_change_images(
        change_log, key, [name for name in df.columns if name != key]
    )
    return filter_live_images(
        merge_images(to_base_images(df), change_images, key), change_images, key
    ).select(*df.columns)
