"""Recurring rental reports: most rented films, top customers, and revenue by category and by rating."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.text import full_name
from tallyhouse.operators.columns import union_with_label
from tallyhouse.operators.partitions import cached
from tallyhouse.operators.totals import sum_by_key
from tallyhouse.plans.together import run_concurrently
from tallyhouse.rental import activity, customers, revenue
from tallyhouse.sources.datasets import read_tables
from tallyhouse.sources.files import write_output


def write_reports(
    spark: SparkSession, data_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Validate the input tables, overwrite each report's output directory, and return the reports by name."""
    table_names = ("film", "inventory", "rental", "payment", "renter")
    film, inventory, rental, payment, renter = read_tables(
        spark, data_dir, *table_names, verify=True
    )

    # Both revenue reports share this small cached aggregate, so payments are joined to films only once.
    film_revenue = revenue.compute_film_revenue(payment, rental, inventory, film).drop(
        "film_id", "title"
    )
    with cached(sum_by_key(film_revenue, "rating", "categories")) as revenue_totals:
        reports = {
            "films": activity.get_most_rented_films(film, inventory, rental),
            "customers": customers.get_top_customers_by_revenue(
                customers.compute_rental_revenue(renter, rental, payment)
            ),
            "categories": revenue.aggregate_by_category(revenue_totals),
            "ratings": revenue.aggregate_by_rating(revenue_totals),
        }
        write_jobs = [
            partial(write_output, df, f"{output_dir}/{name}", overwrite=True)
            for name, df in reports.items()
        ]
        return dict(zip(reports, run_concurrently(spark, write_jobs), strict=True))


def combine_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Union the four reports into a common schema of positions, labels and metrics."""

    def build_metric_columns(total_col: str) -> dict[str, Column]:
        return {
            "total": col(total_col),
            "average": col("average_payment"),
            "n": col("payments"),
        }

    column_mappings = {
        "films": {
            "item_id": col("film_id"),
            "label": col("title"),
            "n": col("rentals"),
        },
        "customers": {
            "item_id": col("customer_id"),
            "label": full_name(),
            **build_metric_columns("total_spent"),
        },
        "categories": {"label": col("category"), **build_metric_columns("revenue")},
        "ratings": {"label": col("rating"), **build_metric_columns("revenue")},
    }
    combined = union_with_label(
        "report",
        {
            name: reports[name].withColumns(mapping)
            for name, mapping in column_mappings.items()
        },
    )
    return combined.select(
        "report", "position", "item_id", "label", "email", "total", "average", "n"
    )
