import json
import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.accounts import history, queries
from tallyhouse.accounts.book import CustomerStore
from tallyhouse.functions.times import utc_now
from tallyhouse.sources.datasets import read_tables
from tests.comparing import sort_rows, read_records, collect_sorted_rows
from tests.replay import (
    deduplicate_and_sort_changes,
    random_statements,
    replay_statements,
)
from tests.tables import make_records, make_dataframe, stopped_at, write_tables


def assert_book_equals_replay(store, input_dir):
    customers, audit = replay_statements(
        read_records(input_dir, "renter"), read_records(input_dir, "renter_changes")
    )
    assert collect_sorted_rows(store.customers.read()) == sort_rows(customers)
    assert collect_sorted_rows(store.audit.read()) == sort_rows(audit)


class TestStatements:
    def test_generated_statements_match_replay(self, spark, data_dir, out):
        customers, audit = replay_statements(
            read_records(data_dir, "renter"), read_records(data_dir, "renter_changes")
        )
        assert collect_sorted_rows(
            queries.customer_apply_changes(spark, data_dir, out)
        ) == sort_rows(customers)
        assert collect_sorted_rows(
            queries.customer_audit_trail(spark, data_dir, out)
        ) == sort_rows(audit)

    def test_skewed_customer_spanning_partitions_matches_replay(
        self, spark, as_if_large, tmp_path, out
    ):
        renters = [{"customer_id": key} for key in range(1, 7)]
        input_dir = write_tables(
            tmp_path,
            renter=renters,
            renter_changes=random_statements(seed=3, count=300),
        )
        queries.customer_apply_changes(spark, input_dir, out)
        assert_book_equals_replay(CustomerStore(spark, out), input_dir)

    def test_skipped_statements_record_skip_reason(self, spark, awkward_dir, out):
        queries.customer_apply_changes(spark, awkward_dir, out)
        store = CustomerStore(spark, out)
        assert_book_equals_replay(store, awkward_dir)
        assert Counter(row.skip_reason for row in store.skipped.read().collect()) == {
            "required_column_null": 3,
            "id_taken": 1,
            "unknown_customer": 3,
            "unsupported_operation": 8,
        }

    def test_retry_with_larger_batch_recovers_from_crash_after_audit_write(
        self, spark, tiny_dir, out
    ):
        renter, statements = read_tables(spark, tiny_dir, "renter", "renter_changes")
        store = CustomerStore(spark, out)
        store.initialize(renter)
        with stopped_at(store.customers.stored, "_publish"):
            store.apply(statements.orderBy("change_id").limit(40))
        store.apply(statements)
        assert_book_equals_replay(store, tiny_dir)

    def test_late_arriving_statement_is_recorded_as_skipped_once(self, spark, out):
        store = CustomerStore(spark, out)
        store.initialize(make_dataframe(spark, "renter", [{"customer_id": 1}]))
        update, delete = make_records(
            "change_id op customer_id", (2, "UPDATE", 1), (1, "DELETE", 1)
        )
        for statements in ([update], [update, delete], [delete]):
            store.apply(make_dataframe(spark, "renter_changes", statements))
        assert (store.customers.read().count(), store.audit.read().count()) == (1, 1)
        assert collect_sorted_rows(
            store.skipped.read().select("change_id", "skip_reason")
        ) == [(1, "arrived_late")]


def test_bulk_update_retry_audits_each_matched_row_once(spark, out):
    store = CustomerStore(spark, out)
    store.initialize(
        make_dataframe(
            spark,
            "renter",
            make_records("customer_id active", (1, 0), (2, 1), (3, None)),
        )
    )
    update_args = (
        col("active") == 0,
        {"store_id": lit(5)},
        datetime(2022, 8, 1),
        "clerk",
    )
    with stopped_at(store.customers, "replace_flagged"):
        store.update_where(*update_args)
    updated = store.update_where(*update_args)

    assert collect_sorted_rows(
        updated.select("customer_id", "store_id", "updated")
    ) == [(1, 5, True), (2, 1, False), (3, 1, False)]
    [entry] = store.audit.read().collect()
    assert (
        entry.audit_id,
        entry.customer_id,
        entry.operation_type,
        entry.changed_by,
    ) == (1, 1, "UPDATE", "clerk")
    expected_changes = {"store_id": 5, "last_update": "2022-08-01T00:00:00.000000"}
    assert json.loads(entry.new_data) == json.loads(entry.old_data) | expected_changes


def test_history_lookup_by_email(spark, awkward_dir):
    renter, statements = read_tables(spark, awkward_dir, "renter", "renter_changes")
    change_log = history.build_change_log(statements)
    # These synthetic emails come from the edge-case dataset.
    change_ids = [
        row.change_id
        for row in history.get_history_for_email(
            renter, change_log, "a@example.test"
        ).collect()
    ]
    assert change_ids == list(range(70, -40, -10))
    assert history.get_history_for_email(
        renter, change_log, "nobody@example.test"
    ).isEmpty()
    with pytest.raises(history.AmbiguousEmailError):
        history.get_history_for_email(renter, change_log, "g@example.test")


class TestRenumbering:
    @staticmethod
    def assert_equals_replay(spark, input_dir, output_dir):
        id_changes = [
            (change["customer_id"], change["new_customer_id"])
            for change in deduplicate_and_sort_changes(
                read_records(input_dir, "renter_changes")
            )
            if change["op"] == "RENUMBER" and change["new_customer_id"] is not None
        ]

        def resolve_id(key):
            hops = 0
            for old_id, new_id in id_changes:
                if key == old_id:
                    key, hops = new_id, hops + 1
            return key, hops

        report = queries.customer_renumber_cascade(spark, input_dir, output_dir)
        row_counts = {}
        for table in ("renter", "rental", "payment"):
            row_counts[table] = Counter(
                resolve_id(row["customer_id"])[0]
                for row in read_records(input_dir, table)
            )
            assert (
                Counter(row["customer_id"] for row in read_records(output_dir, table))
                == row_counts[table]
            )
        resolved_ids = {
            row["customer_id"]: resolve_id(row["customer_id"])
            for row in read_records(input_dir, "renter")
        }
        assert collect_sorted_rows(report) == sort_rows(
            (
                key,
                final_id,
                hops,
                row_counts["rental"][final_id],
                row_counts["payment"][final_id],
            )
            for key, (final_id, hops) in resolved_ids.items()
        )

    def test_generated_tables(self, spark, data_dir, out):
        self.assert_equals_replay(spark, data_dir, out)

    def test_cycles_merges_and_orphaned_rentals(self, spark, awkward_dir, out):
        self.assert_equals_replay(spark, awkward_dir, out)

    def test_long_chains_through_hot_key(self, spark, as_if_large, tmp_path, out):
        rng = random.Random(5)
        keys = [1] * 4 + list(range(1, 11))
        id_changes = [
            (change_id, "RENUMBER", rng.choice(keys), rng.choice(keys))
            for change_id in range(200)
        ]
        input_dir = write_tables(
            tmp_path,
            renter=[{"customer_id": key} for key in range(1, 13)],
            renter_changes=make_records(
                "change_id op customer_id new_customer_id", *id_changes
            ),
            rental=[{"rental_id": key, "customer_id": key} for key in range(12)],
            payment=[],
        )
        self.assert_equals_replay(spark, input_dir, out)


def test_deletes_only_unreferenced_customers(spark, awkward_dir, out):
    outcomes = queries.customer_delete_restrict(spark, awkward_dir, out)
    assert dict(outcomes.select("customer_id", "outcome").collect()) == {
        1: "refused",
        9: "deleted",
        77: "unknown",
    }
    assert read_records(out, "renter") == [
        row for row in read_records(awkward_dir, "renter") if row["customer_id"] != 9
    ]


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_duplicate_groups_match_pairwise_comparison(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    contacts = {
        row["customer_id"]: (
            (row["email"] or "").strip(" ").lower(),
            row["phone"].strip(" "),
        )
        for row in read_records(input_dir, "renter")
    }
    groups = {key: {key} for key in contacts}
    for left in contacts:
        for right in contacts:
            if any(
                left_value and left_value == right_value
                for left_value, right_value in zip(
                    contacts[left], contacts[right], strict=True
                )
            ):
                merged = groups[left] | groups[right]
                groups |= dict.fromkeys(merged, merged)
    expected = [(key, min(group), len(group)) for key, group in groups.items()]
    assert collect_sorted_rows(
        queries.customer_duplicate_groups(spark, input_dir)
    ) == sort_rows(expected)


def test_bulk_update_audit_defaults_to_current_time_and_user(spark, awkward_dir, out):
    started_at = utc_now()
    queries.customer_bulk_update(spark, awkward_dir, out)
    [(changed_at, user)] = (
        CustomerStore(spark, out)
        .audit.read()
        .select("changed_at", "changed_by")
        .distinct()
        .collect()
    )
    assert (
        started_at <= changed_at <= utc_now() and user == spark.sparkContext.sparkUser()
    )


def test_audit_lookup_covers_all_current_emails(spark, data_dir):
    customers, audit = replay_statements(
        read_records(data_dir, "renter"), read_records(data_dir, "renter_changes")
    )
    emails = {
        customer[0]: customer[4] for customer in customers if customer[4] is not None
    }
    email_counts = Counter(emails.values())
    positions = Counter()
    expected = [
        (email, 0, count, *[None] * 7)
        for email, count in email_counts.items()
        if count > 1
    ]
    for audit_id, _, customer_id, *audit_fields in sorted(
        audit, key=lambda row: (row[4], row[0]), reverse=True
    ):
        if email_counts[email := emails.get(customer_id)] == 1:
            positions[email] += 1
            expected.append(
                (email, positions[email], 1, audit_id, customer_id, *audit_fields)
            )
    assert collect_sorted_rows(
        queries.customer_audit_lookup(spark, data_dir)
    ) == sort_rows(expected)
