"""Aggregations along the payment -> rental -> inventory -> film join path. Each join drops unmatched rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tallyhouse.functions.numbers import from_cents, mean, to_cents
from tallyhouse.operators.totals import rekey_to_parent, aggregate_by_parent


def aggregate_payments(payment: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Return the payment total (`cents`) and count (`payments`) per group, including zero and negative amounts."""
    return payment.groupBy(*group_keys).agg(
        F.sum(to_cents("amount")).alias("cents"), count("*").alias("payments")
    )


def aggregate_payments_via_rentals(
    payment: DataFrame, rental: DataFrame, key: str
) -> DataFrame:
    """Return `cents` and `payments` keyed by the matching rental's `key` column, regardless of who paid."""
    measures_df = payment.select(
        "rental_id", to_cents("amount").alias("cents"), lit(1).alias("payments")
    )
    return rekey_to_parent(measures_df, rental, "rental_id", key)


def aggregate_payments_by_film(
    payment: DataFrame, rental: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Sum `cents` and `payments` by the `film_id` of the rented inventory item."""
    return sum_by_film(
        aggregate_payments_via_rentals(payment, rental, "inventory_id"), inventory
    )


def build_rental_measures(payment: DataFrame, rental: DataFrame, key: str) -> DataFrame:
    """Return each rental's `key` column, `cents` and `rentals`. A rental counts once per payment, or once if unpaid."""
    joined_df = rental.join(
        aggregate_payments(payment, "rental_id"), "rental_id", "left"
    )
    return joined_df.select(key, "cents", coalesce("payments", lit(1)).alias("rentals"))


def count_rentals(rental: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Count `rentals` per group, including unpaid ones."""
    return rental.groupBy(*group_keys).agg(count("*").alias("rentals"))


def count_rentals_by_film(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Count `rentals` by the `film_id` of the rented inventory item."""
    return sum_by_film(
        rental.select("inventory_id", lit(1).alias("rentals")), inventory
    )


def sum_by_film(measures_df: DataFrame, inventory: DataFrame) -> DataFrame:
    """Roll up measures from `inventory_id` to `film_id`."""
    return aggregate_by_parent(measures_df, inventory, "inventory_id", "film_id")


def total_paid() -> Column:
    """Convert the aggregated `cents` column to a currency amount."""
    return from_cents(col("cents"))


def average_paid() -> Column:
    """Compute the average payment from the aggregated `cents` and `payments` columns."""
    return mean(total_paid(), col("payments"))
