"""General-purpose calculations over the tables in a data directory."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from tallyhouse.measures.calculations import (
    POWERS,
    Calculation,
    apply_calculations,
    count_squares_above,
    compute_group_statistics,
)
from tallyhouse.measures.seeding import write_seed_tables
from tallyhouse.operators.columns import describe
from tallyhouse.operators.partitions import compute_partition_sizes
from tallyhouse.operators.ranking import add_value_ranks
from tallyhouse.plans.scratch import new_scratch_path
from tallyhouse.sources.datasets import read_table

FILM_MEASURES = (
    "release_year",
    "rental_duration",
    "rental_rate",
    "length",
    "replacement_cost",
)


def measure_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's rank, dense rank and percent rank by amount, descending with nulls last."""
    amounts_df = read_table(spark, data_dir, "source_orders").select(
        "order_id", "amount"
    )
    return add_value_ranks(amounts_df, "amount", desc_nulls_last("amount"))


def measure_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, min, max and sample standard deviation of event values per event type."""
    return compute_group_statistics(
        read_table(spark, data_dir, "events"), "event_type", "value"
    )


def measure_powers(
    spark: SparkSession, data_dir: str, calculations: Mapping[str, Calculation] = POWERS
) -> DataFrame:
    """Return each event's value with one derived column per calculation (square and cube by default)."""
    return apply_calculations(
        read_table(spark, data_dir, "events").select("event_id", "value"),
        "value",
        calculations,
    )


def square_filter_count(
    spark: SparkSession, data_dir: str, bound: int = 1_000_000
) -> DataFrame:
    """Count all rental IDs and those whose square exceeds `bound`."""
    return count_squares_above(
        read_table(spark, data_dir, "rental"), "rental_id", bound
    )


def film_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, min, max and sample standard deviation of each numeric film column."""
    return describe(read_table(spark, data_dir, "film"), FILM_MEASURES)


def rental_partition_sizes(
    spark: SparkSession, data_dir: str, key: str = "customer_id", partitions: int = 4
) -> DataFrame:
    """Count the rentals per partition for a shuffle by `key`, to check a candidate partition key for skew."""
    return compute_partition_sizes(
        read_table(spark, data_dir, "rental"), partitions, key
    )


def generate_seed_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    at: datetime = datetime(2024, 4, 1),
    seed: int = 0,
) -> DataFrame:
    """Write four seed tables for testing at scale, each with the row count of `source_orders`, and return a summary."""
    row_count = read_table(spark, data_dir, "source_orders").count()
    return write_seed_tables(
        spark, output_dir or new_scratch_path(spark, "seed"), row_count, at, seed
    )
