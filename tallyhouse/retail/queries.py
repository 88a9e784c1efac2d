"""Entry points that run the retail reports on the sales warehouse tables in a data directory.

Exports are written to `output_dir`, replacing earlier ones. By default they go to a new scratch directory on the cluster's shared storage.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.plans.scratch import new_scratch_path, pin
from tallyhouse.retail import sales
from tallyhouse.retail.warehouse import read_retail
from tallyhouse.sources.files import read_csv, write_csv


def retail_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sale with its product, price and line total."""
    return sales.get_priced_lines(*read_retail(spark, data_dir, "lines", "products"))


def retail_category_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export revenue and sales count per category as CSV. Read it back and return it with average ticket and units."""
    summary_df = pin(
        sales.aggregate_by_category(*read_retail(spark, data_dir, "lines", "products"))
    )
    export_df = summary_df.select("category", "revenue", "sales")
    path = f"{output_dir or new_scratch_path(spark, 'retail')}/categories"
    write_csv(export_df, path, overwrite=True)
    extra_measures_df = summary_df.select("category", "average_ticket", "units")
    return skew_aware_join(
        read_csv(spark, path, export_df.schema, line_end="\n"),
        extra_measures_df,
        "category",
        match_nulls=True,
    )


def retail_top_clients_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n: int = 10
) -> DataFrame:
    """Export the top `n` clients by spend as CSV, and return them."""
    top_clients_df = pin(
        sales.top_clients(
            *read_retail(spark, data_dir, "lines", "products", "orders", "clients"), n
        )
    )
    path = f"{output_dir or new_scratch_path(spark, 'retail')}/top_clients"
    write_csv(
        top_clients_df.select("client", "city", "spend", "purchases"),
        path,
        overwrite=True,
    )
    return top_clients_df


def retail_top_products(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the top `n` products by revenue."""
    return sales.get_top_products(*read_retail(spark, data_dir, "lines", "products"), n)


def retail_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and sales count per calendar month."""
    return sales.aggregate_by_month(
        *read_retail(spark, data_dir, "lines", "products", "orders")
    )


def retail_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, sales count and average sale amount per season."""
    return sales.aggregate_by_season(
        *read_retail(spark, data_dir, "lines", "products", "orders")
    )


def retail_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retail KPIs as a single row."""
    return sales.compute_kpis(
        *read_retail(spark, data_dir, "lines", "products", "orders")
    )
