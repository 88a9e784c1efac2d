"""Seed empty tables with synthetic data."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct

from tallyhouse.operators.columns import union_with_label
from tallyhouse.plans.together import run_concurrently
from tallyhouse.sources import generators
from tallyhouse.sources.files import write_output


def write_seed_tables(
    spark: SparkSession, output_dir: str, row_count: int, as_of: datetime, seed: int = 0
) -> DataFrame:
    """Write measures, orders, employees and sales with `row_count` rows each, and summarize each main numeric column."""
    tables = {
        "measures": (generators.measures(spark, row_count, seed), "int_value"),
        "orders": (generators.generate_orders(spark, row_count, as_of, seed), "amount"),
        "employees": (generators.generate_employees(spark, row_count, seed), "salary"),
        "sales": (generators.generate_sales(spark, row_count, seed), "quantity"),
    }

    def write_and_summarize(name: str) -> tuple[str, DataFrame]:
        generated_df, value_column = tables[name]
        value = col(value_column).cast("double")
        return name, write_output(generated_df, f"{output_dir}/{name}").agg(
            count("*").alias("row_count"),
            count_distinct("id").alias("distinct_ids"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
        )

    return union_with_label(
        "table_name",
        run_concurrently(
            spark, [partial(write_and_summarize, name) for name in tables]
        ),
    )
