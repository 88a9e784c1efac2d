"""Streaming job tests. Each job is restarted for every input batch, so the tests also cover restarts."""

import json
import os
import random
from datetime import datetime
from decimal import Decimal
from unittest.mock import patch

import pytest
from tallyhouse.migration.replica import Replica
from tallyhouse.rental.duckdb_sql import REVENUE_BY_MONTH_AND_CATEGORY
from tallyhouse.sources.datasets import read_table
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.streaming import jobs
from tallyhouse.streaming.category_revenue import CategoryRevenue
from tallyhouse.streaming.unpaid_rentals import UnpaidRentals
from tests.comparing import (
    assert_matches_sql,
    sort_rows,
    read_records,
    collect_sorted_rows,
)
from tests.replay import (
    random_order_changes,
    random_statements,
    replay_order_changes,
    replay_statements,
)
from tests.tables import (
    make_bar,
    make_records,
    write_landing_files,
    make_staged_file,
    stopped_at,
    write_tables,
)


class TestMarket:

    def test_unchanged_fundamentals_are_stored_once_per_fetch_timestamp(
        self, spark, tmp_path, out
    ):
        for file_id, minute in enumerate((15, 15, 30)):
            record = {
                "ticker": "ACME",
                "fetch_timestamp": f"2026-03-05T15:{minute}:00",
                "marketCap": 7,
            }
            landing_dir = write_landing_files(
                tmp_path,
                staged_files=[make_staged_file(file_id, record, feed="fundamental")],
            )
            history_df = jobs.run_fundamentals_stream(spark, landing_dir, out)
        assert sorted(row.fetch_timestamp.minute for row in history_df.collect()) == [
            15,
            30,
        ]

    def test_plain_json_files_load_in_arrival_order(self, spark, tmp_path, out):
        json_dir = tmp_path / "json"
        json_dir.mkdir()
        for name, close, mtime in (
            ("1min_run_14:31", 1, 1_000),
            ("1min_run_14:30", 2, 2_000),
            ("notes", 3, 0),
        ):
            (json_dir / f"{name}.json").write_text(
                json.dumps([make_bar(close=close)], indent=2)
            )
            os.utime(json_dir / f"{name}.json", (mtime, mtime))
        assert collect_sorted_rows(
            jobs.run_json_files_stream(spark, str(json_dir), out).select(
                "feed", "close"
            )
        ) == [("1min", 1)]


def test_replication_matches_replay_with_out_of_order_and_duplicate_changes(
    spark, tmp_path, out
):
    orders = [{"order_id": order_id} for order_id in range(20, 40)]
    source_dir = write_tables(tmp_path / "source", source_orders=orders)
    changes = random.Random(2).sample(
        random_order_changes(seed=2, count=150, truncate_at=60), 150
    )
    for end in (50, 100, 150):
        landing_dir = write_landing_files(
            tmp_path, order_changes=changes[max(end - 70, 0) : end]
        )
        target_df = jobs.run_order_changes_stream(spark, source_dir, landing_dir, out)
        assert collect_sorted_rows(target_df) == sort_rows(
            replay_order_changes(orders, changes[:end])
        )


def test_backlog_is_processed_in_bounded_batches_without_rewriting_base(
    spark, tmp_path, out
):
    orders = [{"order_id": order_id} for order_id in range(5000)]
    changes = random_order_changes(seed=3, count=40, truncate_at=-1)
    source_dir = write_tables(tmp_path / "source", source_orders=orders)
    for change in changes:
        landing_dir = write_landing_files(
            tmp_path,
            order_changes=[change, {"change_id": -1, "op": "DELETE", "order_id": -1}],
        )
    target_df = jobs.run_order_changes_stream(
        spark, source_dir, landing_dir, out, max_bytes=1
    )
    assert collect_sorted_rows(target_df) == sort_rows(
        replay_order_changes(orders, changes)
    )
    state = Replica(spark, out).table.stored.state()
    assert (
        state.version == 1 + 40 + 1
        and state.base[0].startswith("1-")
        and len(state.appends) < 10
    )


def test_audit_stream_matches_replay_after_interrupted_batch(spark, tmp_path, out):
    statements = random_statements(seed=4, count=120)
    source_dir = write_tables(
        tmp_path / "source", renter=[{"customer_id": 1}], renter_changes=statements
    )
    landing_dir = write_landing_files(tmp_path, renter_changes=statements[:60])

    def write_logs_then_fail(*_, after, **__):
        for write_log in after:
            write_log()
        raise InterruptedError("stopped")

    with patch.object(KeyedTable, "merge", write_logs_then_fail), pytest.raises(
        Exception, match="stopped"
    ):
        jobs.run_customer_changes_stream(spark, source_dir, landing_dir, out)
    write_landing_files(tmp_path, renter_changes=statements[50:])
    audit_df = jobs.run_customer_changes_stream(spark, source_dir, landing_dir, out)

    _, expected = replay_statements(
        read_records(source_dir, "renter"), read_records(source_dir, "renter_changes")
    )
    assert collect_sorted_rows(audit_df) == sort_rows(expected)


def test_category_revenue_counts_each_payment_once(spark, awkward_dir, tmp_path, out):
    payments = read_records(awkward_dir, "payment")
    for batch in (payments[1::2], [], payments[::2]):
        jobs.run_category_revenue_stream(
            spark, awkward_dir, write_landing_files(tmp_path, payment=batch), out
        )

    revenue = CategoryRevenue(spark, out)
    revenue.add_batch(read_table(spark, awkward_dir, "payment"), batch_id=2)
    assert_matches_sql(
        revenue.totals.read(), awkward_dir, REVENUE_BY_MONTH_AND_CATEGORY
    )


def test_payments_within_24_hours_settle_rentals_regardless_of_arrival_order(
    spark, tmp_path, out
):
    def run_batch(rental_ids, *payments):
        rentals = [
            {"rental_id": rental_id, "rental_date": "2022-03-12 12:00"}
            for rental_id in rental_ids
        ]
        payment_records = make_records(
            "payment_id rental_id amount payment_date",
            *((0, *payment) for payment in payments),
        )
        unpaid_df = jobs.run_unpaid_rentals_stream(
            spark,
            write_landing_files(tmp_path, rental=rentals, payment=payment_records),
            out,
        )
        return sorted(row.rental_id for row in unpaid_df.collect())

    start = "2022-03-12 12:00"
    deadline = "2022-03-13 12:00"
    too_early = "2022-03-12 11:59:59.999999"
    too_late = "2022-03-13 12:00:00.000001"
    assert run_batch(
        [1, 2, 3, 4], (1, 1, start), (2, 0, start), (2, -1, start), (5, 1, deadline)
    ) == [2, 3, 4]
    with stopped_at(VersionedTable, "_publish"):
        run_batch(
            [5], (3, 1, deadline), (4, 1, too_late), (6, 1, too_early), (7, 1, start)
        )
    assert run_batch([6, 7, 8], (1, 1, too_late)) == [2, 4, 6, 8]
    out_of_window_payments = [
        (rental_id, 1, payment_date)
        for rental_id in (8, 9)
        for payment_date in (too_early, too_late)
    ]
    assert run_batch(
        [9], *out_of_window_payments, (9, 1, "2022-03-13 06:00"), (10, 1, start)
    ) == [2, 4, 6, 8]
    assert collect_sorted_rows(
        UnpaidRentals(spark, out)
        .matches.read()
        .filter("waiting IS NOT NULL")
        .select("rental_id")
    ) == [(10,)]


def test_late_arriving_order_updates_all_subsequent_sync_samples(
    spark, as_if_large, tmp_path, out
):
    def run_batch(source_seconds, target_seconds):
        source_orders, target_orders = (
            [
                {"order_id": 0, "created_at": second and f"2024-03-10 02:30:{second}"}
                for second in seconds
            ]
            for seconds in (source_seconds, target_seconds)
        )
        history_df = jobs.run_sync_monitor_stream(
            spark,
            write_landing_files(
                tmp_path, source_orders=source_orders, replica_orders=target_orders
            ),
            out,
        )
        return [
            ((row[0] - datetime(2024, 3, 10, 2, 30)).seconds, *row[1:])
            for row in sorted(history_df.collect())
        ]

    assert run_batch([None], []) == []
    assert run_batch(["00", "04.999999", "20", "55.5"], ["05"]) == [
        (5, 2, 0, 2, None, None),
        (10, 2, 1, 1, Decimal("-0.000001"), "ok"),
        (25, 3, 1, 2, 15, "lagging"),
        (60, 4, 1, 3, Decimal("50.5"), "lagging"),
    ]
    assert run_batch(["19"], ["19"])[2:] == [
        (20, 3, 2, 1, 0, "zero"),
        (25, 4, 2, 2, 1, "lagging"),
        (60, 5, 2, 3, Decimal("36.5"), "lagging"),
    ]
