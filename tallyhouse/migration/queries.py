"""Migration jobs and checks that run on the tables in a data directory.

`source_orders` is the table to migrate, `order_changes` its change log and `replica_orders` an existing replica. Jobs
that write take an `output_dir`. If omitted, it defaults to a new path in the cluster's shared scratch directory.
"""

import logging
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.migration import monitoring
from tallyhouse.migration.cutover import ATTEMPT_SCHEMA, CutoverLog
from tallyhouse.migration.phases import Migration
from tallyhouse.migration.replica import (
    KEY_COLUMN,
    OutOfSyncError,
    Replica,
    compute_change_set,
)
from tallyhouse.migration.validation import ValidationFailedError, validate
from tallyhouse.operators import compare
from tallyhouse.operators.changes import apply_changes
from tallyhouse.plans.catalog import register_temp_view
from tallyhouse.plans.scratch import new_scratch_path, pin, scratch_scope
from tallyhouse.sources.datasets import read_table, read_tables
from tallyhouse.sources.literals import from_rows

logger = logging.getLogger(__name__)

# Defaults for the source snapshot time and the user running the migration.
SNAPSHOT_TIME = datetime(2024, 4, 1)
MIGRATION_USER = "migrator"


# Data migration


def orders_snapshot_copy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy every source order into a new target, and return the target."""
    return _create_replica(spark, data_dir, "source_orders", output_dir).read()


def orders_apply_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the source, merge its change log into the copy, and return the result."""
    replica = _create_replica(spark, data_dir, "source_orders", output_dir)
    replica.apply(read_table(spark, data_dir, "order_changes"))
    return replica.read()


def orders_repair_replica(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the drifted replica, merge only its differences from the source, and return the action taken per order."""
    return _create_replica(spark, data_dir, "replica_orders", output_dir).repair(
        read_table(spark, data_dir, "source_orders")
    )


def orders_migration_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    at: datetime | None = None,
    user: str = MIGRATION_USER,
) -> DataFrame:
    """Run copy, catch-up and cutover, resuming any earlier run in `output_dir`; return per-phase validation results.

    The target is validated against the source snapshot with its change log applied.
    """
    snapshot, change_log = read_tables(
        spark, data_dir, "source_orders", "order_changes"
    )
    migration = Migration(spark, output_dir or new_scratch_path(spark, "migration"))
    with scratch_scope():
        return migration.run(
            snapshot,
            change_log,
            pin(apply_changes(snapshot, change_log, KEY_COLUMN)),
            at or datetime.now(UTC),
            user,
        )


def cut_over(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    user: str,
    at: datetime | None = None,
    force: bool = False,
) -> DataFrame:
    """Record the cutover to the replica. Unless forced, raise `OutOfSyncError` if it differs from the source."""
    source, replica = _read_source_and_replica(spark, data_dir)
    attempt = CutoverLog(spark, output_dir).attempt(
        source, replica, at or datetime.now(UTC), user, force=force
    )
    if not attempt.recorded:
        raise OutOfSyncError("No cutover: the replica differs from the source.")
    return from_rows(spark, [attempt], ATTEMPT_SCHEMA)


def orders_cutover(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: datetime = SNAPSHOT_TIME,
    user: str = MIGRATION_USER,
) -> DataFrame:
    """Run three cutover attempts an hour apart: to the existing replica, to it with `force`, and to a fresh copy."""
    source, replica = _read_source_and_replica(spark, data_dir)
    base_dir = output_dir or new_scratch_path(spark, "cutover")
    cutover_log = CutoverLog(spark, base_dir)

    def attempt_cutover(
        attempt_number: int, target: DataFrame, force: bool = False
    ) -> tuple:
        return attempt_number, *cutover_log.attempt(
            source, target, start + timedelta(hours=attempt_number), user, force=force
        )

    attempts = [attempt_cutover(1, replica), attempt_cutover(2, replica, force=True)]
    attempts.append(attempt_cutover(3, orders_snapshot_copy(spark, data_dir, base_dir)))
    return from_rows(spark, attempts, f"attempt int, {ATTEMPT_SCHEMA}")


# Source-to-replica reconciliation


def validate_migration(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Write and return the replica's validation report. Raise `ValidationFailedError` with it if any check fails."""
    return validate(
        *_read_source_and_replica(spark, data_dir), f"{output_dir}/validation_report"
    )


def orders_validation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the `validate_migration` report, logging an error instead of raising if validation fails."""
    try:
        return validate_migration(
            spark, data_dir, output_dir or new_scratch_path(spark, "validation")
        )
    except ValidationFailedError as exc:
        logger.error("%s", exc)
        return exc.report


def orders_sync_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each side's row count and time range, whether the counts match, and the replication lag."""
    return monitoring.compute_sync_status(*_read_source_and_replica(spark, data_dir))


def orders_compare_checksums(
    spark: SparkSession, data_dir: str, ids_per_bucket: int = 100
) -> DataFrame:
    """Compare source and replica checksums, for the whole table and per ID range, to locate drift."""
    return compare.compare_bucket_checksums(
        *_read_source_and_replica(spark, data_dir), KEY_COLUMN, ids_per_bucket
    )


def orders_row_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order that is missing, extra or changed in the replica, with the values from both sides."""
    return compare.diff_rows(*_read_source_and_replica(spark, data_dir), KEY_COLUMN)


def orders_spot_check(spark: SparkSession, data_dir: str, rows: int) -> DataFrame:
    """Diff the `rows` orders with the lowest IDs on each side, without shuffling either table."""
    return compare.diff_first_rows(
        *_read_source_and_replica(spark, data_dir), KEY_COLUMN, rows
    )


def orders_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes needed to repair the replica."""
    return compute_change_set(*_read_source_and_replica(spark, data_dir))


def orders_newest(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the latest `n` orders by ID from the source and the replica, as a quick replication check."""
    return monitoring.get_latest_orders(*_read_source_and_replica(spark, data_dir), n)


def approx_orders_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a low-cost profile of each side: row counts and approximate distinct customers, per month and overall."""
    return monitoring.estimate_distinct_customers(
        *_read_source_and_replica(spark, data_dir)
    )


# Source monitoring


def orders_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per day with total and average amount, also offered to SQL as the view `orders_daily_stats`."""
    return register_temp_view(
        "orders_daily_stats",
        monitoring.compute_daily_stats(read_table(spark, data_dir, "source_orders")),
    )


def orders_recent(
    spark: SparkSession, data_dir: str, at: datetime = SNAPSHOT_TIME, days: int = 1
) -> DataFrame:
    """Return orders created after the cutoff `days` days before `at`, with no upper bound."""
    return monitoring.filter_recent_orders(
        read_table(spark, data_dir, "source_orders"), at, timedelta(days=days)
    )


def _read_source_and_replica(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "source_orders", "replica_orders")


def _create_replica(
    spark: SparkSession, data_dir: str, table: str, output_dir: str | None
) -> Replica:
    replica = Replica(spark, output_dir or new_scratch_path(spark, "migration"))
    replica.copy_from(read_table(spark, data_dir, table))
    return replica
