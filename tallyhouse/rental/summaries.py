"""Materialized views of the rental reports, and the payment table partitioned by month."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, format_string

from tallyhouse.functions.numbers import from_cents, to_cents
from tallyhouse.functions.times import day_of, month_bounds, format_month
from tallyhouse.operators.columns import union_with_label
from tallyhouse.plans.summaries import MaterializedViewStore
from tallyhouse.plans.together import run_concurrently
from tallyhouse.rental import revenue
from tallyhouse.sources.partitioned import PartitionedTable, TimeSpan
from tallyhouse.sources.schemas import TABLE_SCHEMAS

_FILM_REVENUE_TABLES = ("payment", "rental", "inventory", "film")

# View name -> (report function, input tables, unique key validated before publishing).
_DEFINITIONS = {
    "monthly_revenue": (revenue.by_month, ("payment",), ()),
    "film_revenue": (revenue.by_title, _FILM_REVENUE_TABLES, ("title",)),
    "category_sales": (revenue.category_sales, _FILM_REVENUE_TABLES, ("category",)),
}


def declare_rental_summaries(
    spark: SparkSession,
    store_dir: str,
    load_table: Callable[[str], DataFrame],
    *view_names: str,
    populate: bool = True,
) -> MaterializedViewStore:
    """Declare the named materialized views (all by default). `load_table` returns an input table's current rows by name."""
    view_store = MaterializedViewStore(spark, store_dir)

    def declare_view(name: str) -> None:
        build_report, input_tables, unique_key = _DEFINITIONS[name]
        view_store.declare(
            name,
            lambda: build_report(*map(load_table, input_tables)),
            unique=unique_key,
            populate=populate,
        )

    run_concurrently(
        spark, [partial(declare_view, name) for name in view_names or _DEFINITIONS]
    )
    return view_store


def refresh_revenue(view_store: MaterializedViewStore) -> DataFrame:
    """Refresh the monthly and film revenue views, and return each item's revenue before and after the refresh."""
    stale_df = _read_revenue_items(view_store, "stale_revenue")
    view_store.refresh("monthly_revenue", "film_revenue")
    comparison_df = _read_revenue_items(view_store, "fresh_revenue").join(
        stale_df, ["view_name", "item"], "left"
    )
    return comparison_df.select("view_name", "item", "stale_revenue", "fresh_revenue")


def _read_revenue_items(
    view_store: MaterializedViewStore, revenue_alias: str
) -> DataFrame:
    item_exprs = {
        "monthly_revenue": format_string("%04d-%02d", "year", "month"),
        "film_revenue": col("title"),
    }
    amount = col("revenue").alias(revenue_alias)
    return union_with_label(
        "view_name",
        {
            name: view_store.read(name).select(item_exprs[name].alias("item"), amount)
            for name in item_exprs
        },
    )


class MonthlyPayments:
    """Payments partitioned by calendar month. Each partition is created when its first payment is inserted."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(
            spark,
            path,
            f"{TABLE_SCHEMAS['payment']}, month string",
            "month",
            ["payment_date"],
        )

    def add(self, payments: DataFrame) -> None:
        """Insert payments whose (ID, timestamp) key is not yet stored. Only affected partitions are read and written."""
        batch_df = payments.withColumn("month", format_month("payment_date"))
        payment_second = TimeSpan.second("payment_date")
        months, min_second, max_second = batch_df.agg(
            collect_set("month"), F.min(payment_second), F.max(payment_second)
        ).first()
        if months:
            time_span = TimeSpan("payment_date", min_second, max_second)
            self._table.insert_if_absent(
                batch_df, ["payment_id", "payment_date"], months, time_span
            )

    def read(self, *months: str) -> DataFrame:
        """Read the payments for the given months (yyyy-MM), or all payments if no months are given."""
        return self._table.read(months or None).drop("month")

    def overview(self) -> DataFrame:
        """Return each month's first and last day, payment count and total, and earliest and latest payment timestamps."""
        monthly_stats_df = (
            self._table.read()
            .groupBy("month")
            .agg(
                count("*").alias("payments"),
                from_cents(F.sum(to_cents("amount"))).alias("total"),
                F.min("payment_date").alias("earliest"),
                F.max("payment_date").alias("latest"),
            )
        )
        first_day, last_day = month_bounds(day_of("earliest"))
        return monthly_stats_df.select(
            "month",
            first_day.alias("first_day"),
            last_day.alias("last_day"),
            "payments",
            "total",
            "earliest",
            "latest",
        )
