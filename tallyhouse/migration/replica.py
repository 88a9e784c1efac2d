"""The migration target: a persisted replica of the orders table, kept in sync from the source's change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyhouse.operators.changes import (
    VERSION,
    build_change_images,
    filter_live_images,
)
from tallyhouse.operators.compare import (
    compare_rows,
    count_rows_by_side,
    compare_table_checksums,
)
from tallyhouse.sources.files import write_output
from tallyhouse.sources.folders import build_run_path
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.schemas import ORDER_SCHEMA

KEY_COLUMN = "order_id"
VALUE_COLUMNS = ("customer_name", "amount", "created_at")


class OutOfSyncError(RuntimeError):
    """Raised when the target is required to match the source but does not."""


def compute_change_set(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that sync the target to the source: `op`, the key and the new values."""
    diff_type = col("kind")
    op = (
        when(diff_type == "missing", "INSERT")
        .when(diff_type == "changed", "UPDATE")
        .when(diff_type == "extra", "DELETE")
    )
    return (
        compare_rows(source, target, KEY_COLUMN)
        .filter(diff_type != "equal")
        .select(op.alias("op"), KEY_COLUMN, "source.*")
    )


class Replica:
    """The target table stored under `folder`. Copies and merges are atomic, so readers never see a partial write."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = KeyedTable(spark, f"{folder}/target", ORDER_SCHEMA)

    def exists(self) -> bool:
        """Return whether a full copy has completed."""
        return self.table.stored.exists()

    def copy_from(self, source: DataFrame) -> None:
        """Overwrite the target with a full copy, committed only if its row count matches the source's."""

        def validate_row_count(staged: DataFrame) -> None:
            expected, actual = count_rows_by_side(source, staged).first()
            if actual != expected:
                raise OutOfSyncError(
                    f"The copy has {actual} rows, but the source has {expected}."
                )

        self.table.replace(source, check=validate_row_count)

    def apply(self, change_log: DataFrame) -> None:
        """Merge any subset of the change log. Duplicate and out-of-order changes are safe to apply."""
        self.table.merge(build_change_images(change_log, KEY_COLUMN, VALUE_COLUMNS))

    def read(self) -> DataFrame:
        """Return the current orders."""
        return self.read_with_versions().drop("last_change_id")

    def read_with_versions(self) -> DataFrame:
        """Return the current orders with their `last_change_id`, which is null for rows from the initial copy."""
        current = filter_live_images(
            self.table.images(), self.table.stored.read(), KEY_COLUMN
        )
        return current.select(
            KEY_COLUMN, *VALUE_COLUMNS, col(VERSION).alias("last_change_id")
        )

    def repair(self, source: DataFrame) -> DataFrame:
        """Write the target's differences from the source as a change set, merge it, and validate the result.

        Returns every order from either side with its post-repair target values and the `action` taken.
        """
        change_set = compute_change_set(source, self.read())
        change_set = write_output(change_set, build_run_path(f"{self.folder}/repairs"))

        # Reuse the highest merged version so that repairs override all stored rows but later changes override repairs.
        max_version = self.table.stored.read().agg(F.max(VERSION)).scalar()
        self.apply(
            change_set.withColumns(
                {
                    "change_id": max_version,
                    f"old_{KEY_COLUMN}": lit(None).cast("bigint"),
                }
            )
        )
        repaired = self.read()
        if not compare_table_checksums(source, repaired).first().matches:
            raise OutOfSyncError(
                "The target still differs from the source after its repair."
            )

        op = col("op")
        action = (
            when(op == "INSERT", "inserted")
            .when(op == "UPDATE", "updated")
            .when(op == "DELETE", "deleted")
        )
        ops_by_key = change_set.select(KEY_COLUMN, "op")
        report = repaired.join(ops_by_key, KEY_COLUMN, "left").unionByName(
            change_set.filter(op == "DELETE")
        )
        return report.select(
            KEY_COLUMN, action.otherwise("kept").alias("action"), *VALUE_COLUMNS
        )
