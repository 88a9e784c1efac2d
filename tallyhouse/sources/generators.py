"""Synthetic data with IDs from 1 and uniformly distributed values. Deterministic per seed, regardless of cluster size."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, date_add, lit

from tallyhouse.functions.draws import UniformSampler
from tallyhouse.functions.times import timestamp_literal
from tallyhouse.sources.literals import from_rows, generate_series

# Departments assigned to generated employees.
DEPARTMENTS = ("Engineering", "Marketing", "Sales", "HR", "Finance", "IT")


def measures(spark: SparkSession, num_rows: int, seed: int = 0) -> DataFrame:
    """Generate measurements with a random value in [0, 1), an integer from 0 to 99 and category A or B."""
    sampler = UniformSampler("measures", seed)
    return generate_series(spark, 1, num_rows).select(
        "id",
        sampler.fraction("random_value").alias("random_value"),
        sampler.integer("int_value", 0, 99).cast("int").alias("int_value"),
        sampler.choice("category", ["A", "B"]).alias("category"),
    )


def generate_orders(
    spark: SparkSession,
    num_rows: int,
    end_time: datetime,
    seed: int = 0,
    *,
    lookback: timedelta = timedelta(hours=12),
    name_prefix: str = "Customer ",
) -> DataFrame:
    """Generate orders with numbered customers and amounts up to 1,000, created in the `lookback` window before `end_time`."""
    sampler = UniformSampler("orders", seed)
    microsecond = timedelta(microseconds=1)
    return generate_series(spark, 1, num_rows).select(
        "id",
        concat(lit(name_prefix), "id").alias("customer_name"),
        sampler.amount("amount", 0, 1_000).alias("amount"),
        (
            timestamp_literal(end_time)
            - lit(microsecond)
            * sampler.integer("created_at", 1, lookback // microsecond)
        ).alias("created_at"),
    )


def generate_employees(spark: SparkSession, num_rows: int, seed: int = 0) -> DataFrame:
    """Generate numbered employees with a department and a salary from 40,000 to 90,000."""
    sampler = UniformSampler("employees", seed)
    return generate_series(spark, 1, num_rows).select(
        "id",
        concat(lit("Employee "), "id").alias("name"),
        sampler.choice("department", DEPARTMENTS).alias("department"),
        sampler.amount("salary", 40_000, 90_000).alias("salary"),
    )


def generate_sales(
    spark: SparkSession,
    num_rows: int,
    seed: int = 0,
    *,
    num_clients: int = 8,
    num_products: int = 8,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2024, 12, 30),
) -> DataFrame:
    """Generate sales of one to five units, dated from `first_day` to `last_day` inclusive."""
    sampler = UniformSampler("sales", seed)
    day_offset = sampler.integer("sale_date", 0, (last_day - first_day).days).cast(
        "int"
    )
    return generate_series(spark, 1, num_rows).select(
        "id",
        sampler.integer("client_id", 1, num_clients).alias("client_id"),
        sampler.integer("product_id", 1, num_products).alias("product_id"),
        sampler.integer("quantity", 1, 5).cast("int").alias("quantity"),
        date_add(lit(first_day), day_offset).alias("sale_date"),
    )


def upsert_literal_rows(
    generated_df: DataFrame, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Upsert literal rows into a generated DataFrame, replacing generated rows with the same `id`."""
    literal_df = from_rows(
        generated_df.sparkSession, rows, generated_df.schema.toNullable()
    )
    return literal_df.unionByName(generated_df.join(literal_df, "id", "left_anti"))
