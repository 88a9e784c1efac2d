from collections import defaultdict
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pytest

from tallyhouse.migration import duckdb_sql, monitoring, queries
from tallyhouse.migration.phases import Migration
from tallyhouse.migration.replica import OutOfSyncError, Replica
from tallyhouse.migration.validation import (
    ValidationFailedError,
    build_validation_report,
)
from tallyhouse.operators.changes import apply_changes
from tallyhouse.sources.datasets import read_table, read_tables
from tallyhouse.sources.stored import read_stored_table
from tallyhouse.sources.versioned import VersionedTable
from tests.comparing import (
    assert_matches_sql,
    sort_rows,
    read_records,
    collect_sorted_rows,
)
from tests.replay import random_order_changes, replay_order_changes
from tests.tables import make_records, make_dataframe, stopped_at, write_tables

ORDERS = [{"order_id": key, "customer_name": "copied"} for key in range(20, 40)]
CUTOVER = (datetime(2024, 4, 8), "operator")


@pytest.mark.parametrize("truncate_at", [None, 150, 199])
def test_cdc_merge_matches_sequential_replay(spark, as_if_large, out, truncate_at):
    changes = random_order_changes(seed=1, count=200, truncate_at=truncate_at)
    expected = sort_rows(replay_order_changes(ORDERS, changes))
    orders = make_dataframe(spark, "source_orders", ORDERS)
    change_log = make_dataframe(spark, "order_changes", changes)
    assert collect_sorted_rows(
        apply_changes(orders, change_log, "order_id")
    ) == sort_rows(row[:-1] for row in expected)

    replica = Replica(spark, out)
    replica.copy_from(orders)
    replica.apply(change_log.filter("change_id >= 100"))
    replica.table.compact()
    replica.apply(change_log.filter("change_id < 120"))
    assert collect_sorted_rows(replica.read_with_versions()) == expected
    assert collect_sorted_rows(read_stored_table(spark, f"{out}/target")) == sort_rows(
        row[:-1] for row in expected
    )


class TestCopy:
    def test_missing_source_raises_without_writing(self, spark, tmp_path, out):
        for job in (queries.orders_snapshot_copy, queries.orders_migration_run):
            with pytest.raises(FileNotFoundError, match="source_orders"):
                job(spark, str(tmp_path), out)
        assert not Path(out).exists()

    def test_snapshot_copy_is_atomic_and_idempotent(self, spark, awkward_dir, out):
        with stopped_at(VersionedTable, "_publish"):
            queries.orders_snapshot_copy(spark, awkward_dir, out)
        assert not Replica(spark, out).exists()
        queries.orders_snapshot_copy(spark, awkward_dir, out)
        snapshot = queries.orders_snapshot_copy(spark, awkward_dir, out)
        assert_matches_sql(snapshot, awkward_dir, duckdb_sql.ORDERS_SNAPSHOT_COPY)


class TestRun:
    def test_resumed_run_skips_completed_phases(self, spark, awkward_dir, out):
        with stopped_at(Replica, "apply"):
            queries.orders_migration_run(spark, awkward_dir, out)
        with patch.object(Replica, "copy_from") as mock_copy:
            queries.orders_migration_run(spark, awkward_dir, out)
            journal = queries.orders_migration_run(spark, awkward_dir, out)
        mock_copy.assert_not_called()
        assert_matches_sql(journal, awkward_dir, duckdb_sql.ORDERS_MIGRATION_RUN)

    def test_missing_change_blocks_cutover_until_target_is_repaired(
        self, spark, awkward_dir, out
    ):
        snapshot, change_log = read_tables(
            spark, awkward_dir, "source_orders", "order_changes"
        )
        live_orders = apply_changes(snapshot, change_log, "order_id")
        incomplete_log = change_log.filter("change_id <> 1")
        migration = Migration(spark, out)
        with pytest.raises(OutOfSyncError, match="1 orders differ"):
            migration.run(snapshot, incomplete_log, live_orders, *CUTOVER)
        assert migration.cutovers.latest() == (0, None, None)

        migration.replica.repair(live_orders)
        migration.run(snapshot, incomplete_log, live_orders, *CUTOVER)
        assert migration.cutovers.latest() == (1, *CUTOVER)


def test_repair_overrides_applied_changes_but_not_newer_changes(spark, out):
    def make_changes(*rows):
        return make_dataframe(
            spark,
            "order_changes",
            make_records("change_id op order_id customer_name", *rows),
        )

    source = make_dataframe(
        spark,
        "source_orders",
        make_records("order_id customer_name", (1, "right"), (2, "right")),
    )
    replica = Replica(spark, out)
    replica.apply(make_changes((1, "TRUNCATE", None, None), (5, "INSERT", 1, "wrong")))
    assert collect_sorted_rows(replica.repair(source).select("order_id", "action")) == [
        (1, "updated"),
        (2, "inserted"),
    ]
    assert {row.action for row in replica.repair(source).collect()} == {"kept"}

    replica.apply(make_changes((4, "UPDATE", 1, "older"), (6, "UPDATE", 2, "newer")))
    assert collect_sorted_rows(replica.read().select("order_id", "customer_name")) == [
        (1, "right"),
        (2, "newer"),
    ]


class TestValidation:
    def test_validation_error_includes_persisted_report(self, spark, awkward_dir, out):
        with pytest.raises(ValidationFailedError, match="checksum") as exc_info:
            queries.validate_migration(spark, awkward_dir, out)
        assert collect_sorted_rows(exc_info.value.report) == collect_sorted_rows(
            read_stored_table(spark, f"{out}/validation_report")
        )

    @pytest.mark.parametrize("orders", [[], ORDERS], ids=["empty", "filled"])
    def test_equal_tables_pass(self, spark, tmp_path, out, orders):
        input_dir = write_tables(
            tmp_path, source_orders=orders, replica_orders=orders[::-1]
        )
        assert_matches_sql(
            queries.validate_migration(spark, input_dir, out),
            input_dir,
            duckdb_sql.ORDERS_VALIDATION_REPORT,
        )

    def test_only_checksum_detects_values_swapped_outside_sample(
        self, spark, tmp_path, out
    ):
        source = ORDERS + make_records("order_id amount", (50, 1), (51, 2))
        replica = ORDERS + make_records("order_id amount", (50, 2), (51, 1))
        with pytest.raises(ValidationFailedError, match="in: checksum$"):
            queries.validate_migration(
                spark,
                write_tables(tmp_path, source_orders=source, replica_orders=replica),
                out,
            )


@pytest.mark.parametrize(
    ("source", "target", "same"),
    [
        (range(7), [0, 1, 2, 3, 4, 9], True),
        (range(7), [0, 1, 2, 3, 5, 6], False),
        (range(7), range(-9, 7), False),
        (range(3), range(3), True),
        (range(3), range(4), False),
    ],
)
def test_sample_check_compares_first_five_rows_by_key(spark, source, target, same):
    dfs = (
        make_dataframe(spark, "source_orders", [{"order_id": key} for key in keys])
        for keys in (source, target)
    )
    assert (
        build_validation_report(*dfs).filter("check_name = 'sample'").first().matches
        == same
    )


def test_checksum_mismatches_identify_drifted_buckets(spark, data_dir, awkward_dir):
    for input_dir in (data_dir, awkward_dir):
        buckets = queries.orders_compare_checksums(spark, input_dir)
        assert_matches_sql(
            buckets.drop("source_digest", "target_digest"),
            input_dir,
            duckdb_sql.BUCKET_AGREEMENT,
        )
        assert all(
            (row.target_digest == "no_data") == (row.target_rows == 0)
            for row in buckets.collect()
        )


class TestEstimatedCustomers:
    def test_estimates_are_within_five_percent(self, spark, data_dir):
        customer_names = defaultdict(list)
        for side, table in (("source", "source_orders"), ("target", "replica_orders")):
            for order in read_records(data_dir, table):
                for period in (
                    "all",
                    (
                        f"{order['created_at']:%Y-%m}"
                        if order["created_at"]
                        else "unknown"
                    ),
                ):
                    customer_names[side, period].append(order["customer_name"])

        profile = queries.approx_orders_profile(spark, data_dir).collect()
        assert {row[:2]: row.row_count for row in profile} == {
            key: len(values) for key, values in customer_names.items()
        }
        for row in profile:
            assert row.customers == pytest.approx(
                len(set(customer_names[row[:2]]) - {None}), rel=0.05, abs=2
            )

    def test_ignores_row_order_and_duplicates_and_reports_empty_target(
        self, spark, data_dir
    ):
        orders = read_table(spark, data_dir, "source_orders")
        baseline = monitoring.estimate_distinct_customers(orders, orders.limit(0))
        shuffled = monitoring.estimate_distinct_customers(
            orders.union(orders).repartition(5), orders.limit(0)
        )
        assert collect_sorted_rows(baseline.drop("row_count")) == collect_sorted_rows(
            shuffled.drop("row_count")
        )
        assert collect_sorted_rows(baseline.filter("side = 'target'")) == [
            ("target", "all", 0, 0)
        ]


def test_daily_stats_view_is_sorted_by_date_descending(spark, tiny_dir):
    queries.orders_daily_stats(spark, tiny_dir)
    order_dates = [
        row[0]
        for row in spark.sql("SELECT order_date FROM orders_daily_stats").collect()
        if row[0]
    ]
    assert order_dates and order_dates == sorted(order_dates, reverse=True)
