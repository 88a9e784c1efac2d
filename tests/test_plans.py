"""Test scratch storage, materialized views, and the physical plan properties that matter at scale."""

import re
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.accounts import queries as accounts
from tallyhouse.market.frames import frames_to_bars
from tallyhouse.migration import queries as migration
from tallyhouse.migration.validation import build_validation_report
from tallyhouse.operators.changes import VERSION, merge_images
from tallyhouse.operators.joins import unseen
from tallyhouse.operators.ordered import SortedRows
from tallyhouse.plans.scratch import pin, scratch_scope, get_scratch_root
from tallyhouse.plans.summaries import NotPopulatedError, MaterializedViewStore
from tallyhouse.plans.together import run_concurrently
from tallyhouse.rental import queries as rental
from tallyhouse.sources.datasets import read_tables
from tallyhouse.sources.literals import from_rows
from tallyhouse.streaming.category_revenue import CategoryRevenue
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.tables import make_failing_dataframe, settings


class TestScratch:
    def test_pin_writes_to_scratch_root_and_cleans_up_on_scope_exit(self, spark):
        with scratch_scope():
            [materialized] = run_concurrently(spark, [lambda: pin(spark.range(3))])
            file_path = Path(urlparse(materialized.inputFiles()[0]).path)
            assert file_path.exists() and file_path.is_relative_to(
                urlparse(get_scratch_root(spark)).path
            )
        assert not file_path.exists()

    def test_scratch_root_requires_checkpoint_dir_on_cluster(self):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))


class TestSummaries:
    def test_view_is_unreadable_until_populated_and_stale_until_refreshed(
        self, spark, out
    ):
        source_versions = [spark.range(1)]
        store = MaterializedViewStore(spark, out)
        store.declare("numbers", lambda: source_versions[-1], populate=False)
        with pytest.raises(NotPopulatedError):
            store.read("numbers")
        store.refresh()
        source_versions.append(spark.range(2))

        reopened_store = MaterializedViewStore(spark, out)
        reopened_store.declare("numbers", lambda: source_versions[-1])
        assert collect_sorted_rows(reopened_store.read("numbers")) == [(0,)]
        reopened_store.refresh("numbers")
        assert collect_sorted_rows(reopened_store.read("numbers")) == [(0,), (1,)]

    def test_failed_refresh_preserves_existing_rows(self, spark, out):
        source_versions = [spark.range(1)]
        store = MaterializedViewStore(spark, out)
        store.declare("numbers", lambda: source_versions[-1], unique=["id"])
        for invalid_df, message in (
            (make_failing_dataframe(spark.range(5)), "broken input"),
            (source_versions[0].union(source_versions[0]), "not unique"),
        ):
            source_versions.append(invalid_df)
            with pytest.raises(Exception, match=message):
                store.refresh()
            assert collect_sorted_rows(store.read("numbers")) == [(0,)]


class TestSmallBatches:
    """Joining a small batch to a large table must not shuffle the large table."""

    def test_new_key_lookup_avoids_shuffle(self, spark):
        new_keys = unseen(spark.range(-2, 2), spark.range(10_000_000), ["id"])
        assert "hashpartitioning" not in get_physical_plan(new_keys)
        assert sorted(row.id for row in new_keys.collect()) == [-2, -1]

    def test_cdc_merge_uses_broadcast_anti_join(self, spark):
        base = spark.range(100_000).withColumn(VERSION, lit(5).cast("bigint"))
        changes = from_rows(
            spark,
            [(1, 4), (2, 6), (-1, 1), (None, 2), (None, 3)],
            f"id bigint, {VERSION} bigint",
        )
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
            merged = merge_images(base, changes, "id")
            assert re.search("BroadcastHashJoin.*LeftAnti", get_physical_plan(merged))
        assert merged.count() == 100_002
        assert collect_sorted_rows(merged.filter(col(VERSION) != 5)) == [
            (-1, 1),
            (2, 6),
            (None, 3),
        ]

    def test_category_lookup_broadcasts_only_for_small_payment_batches(
        self, spark, data_dir, out
    ):
        payment, *static_tables = read_tables(
            spark, data_dir, "payment", "rental", "inventory", "film"
        )
        revenue = CategoryRevenue(spark, out)
        for _ in range(2):
            revenue.map_rentals(*static_tables)
        assert revenue.categories.state().version == 1
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
            small_batch_plan = get_physical_plan(revenue.revenue_of(payment.limit(5)))
            assert (
                small_batch_plan.count("Join")
                == small_batch_plan.count("BroadcastHashJoin")
                == 1
            )
            assert "GreaterThanOrEqual(rental_id," in small_batch_plan
            assert "Broadcast" not in get_physical_plan(revenue.revenue_of(payment))


@pytest.mark.usefixtures("as_if_large")
class TestPlanShapes:
    def test_category_revenue_prunes_unused_columns(self, spark, tiny_dir):
        assert set(
            re.findall(
                r"ReadSchema: struct<(.*)>",
                get_physical_plan(rental.revenue_by_category(spark, tiny_dir)),
            )
        ) == {
            "rental_id:bigint,amount:decimal(5,2)",
            "rental_id:bigint,inventory_id:bigint",
            "inventory_id:bigint,film_id:bigint",
            "film_id:bigint,categories:array<string>",
        }

    def test_category_revenue_joins_reuse_aggregation_shuffles(self, spark, tiny_dir):
        plan = get_physical_plan(rental.revenue_by_category(spark, tiny_dir))
        assert (
            plan.count("Exchange hashpartitioning")
            == 2 * plan.count("SortMergeJoin") + 1
        )

    def test_time_filters_are_pushed_down(self, spark, tiny_dir):
        assert "GreaterThan(created_at," in get_physical_plan(
            migration.orders_recent(spark, tiny_dir)
        )
        assert "GreaterThanOrEqual(payment_date," in get_physical_plan(
            rental.rewards_report(spark, tiny_dir)
        )
        assert "LessThanOrEqual(rental_date," in get_physical_plan(
            rental.customer_balance(spark, tiny_dir)
        )

    def test_top_k_limits_rows_before_shuffle(self, spark, tiny_dir):
        assert "TakeOrderedAndProject(limit=6" in get_physical_plan(
            rental.top_customers(spark, tiny_dir)
        )
        for n in (9, 1001, 5_000_000):
            assert f"TakeOrderedAndProject(limit={n}" in get_physical_plan(
                spark.sql(f"SELECT * FROM top_customers({n})")
            )
        assert re.search(
            r"WindowGroupLimit.*Partial",
            get_physical_plan(rental.top_films_per_category(spark, tiny_dir)),
        )

    def test_validation_scans_full_rows_once_per_table(self, spark, tiny_dir):
        plan = get_physical_plan(
            build_validation_report(
                *read_tables(spark, tiny_dir, "source_orders", "replica_orders")
            )
        )
        column_counts = [
            schema.count(":")
            for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        ]
        assert [count for count in column_counts if count > 1] == [4, 4]

    def test_bulk_update_reads_flag_without_join_or_shuffle(self, spark, tiny_dir):
        assert not re.search(
            "Join|Exchange",
            get_physical_plan(accounts.customer_bulk_update(spark, tiny_dir)),
        )

    def test_audit_trail_sorts_only_ids_for_row_numbering(self, spark, tiny_dir):
        with patch.object(SortedRows, "of", wraps=SortedRows.of) as sort_spy:
            accounts.customer_audit_trail(spark, tiny_dir)
        assert sort_spy.call_args.args[0].columns == ["change_id"]

    def test_frames_to_bars_uses_single_shuffle(self, spark, tiny_dir):
        assert (
            get_physical_plan(
                frames_to_bars(*read_tables(spark, tiny_dir, "quote_frames"))
            ).count("Exchange")
            == 1
        )

    @pytest.mark.parametrize(
        "query",
        [
            rental.rental_details,
            rental.actor_revenue,
            rental.longest_kept_films,
            migration.orders_sync_status,
        ],
    )
    def test_plan_has_no_forced_broadcast_cartesian_product_or_python_udf(
        self, spark, tiny_dir, query
    ):
        assert not re.search(
            "Broadcast|Cartesian|Python", get_physical_plan(query(spark, tiny_dir))
        )
