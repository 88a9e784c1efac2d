"""Rental activity reports: film popularity, volume over time and rental duration."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, desc, hour, month, year

from tallyhouse.functions.numbers import mean, null_to_zero
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.ranking import (
    add_summary_positions,
    add_row_numbers_per_group,
    top_k,
    top_k_with_ties,
)
from tallyhouse.operators.totals import sum_by_key, aggregate_by_parent
from tallyhouse.rental import totals


def film_popularity(
    film: DataFrame, inventory: DataFrame, rental: DataFrame
) -> DataFrame:
    """Return the rental count for each film, including films with no rentals."""
    film_counts = film.join(
        totals.count_rentals_by_film(rental, inventory), "film_id", "left"
    )
    return film_counts.select(
        "film_id", "title", null_to_zero("rentals").alias("rental_count")
    )


def get_most_rented_films(
    film: DataFrame, inventory: DataFrame, rental: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top `n` films by rental count, breaking ties by lowest `film_id`."""
    return top_k(
        _get_film_rental_counts(film, inventory, rental),
        [desc("rentals"), "film_id"],
        n,
    )


def rank_films_by_rentals(
    film: DataFrame, inventory: DataFrame, rental: DataFrame, max_rank: int = 10
) -> DataFrame:
    """Rank films by rental count and return ranks up to `max_rank`, including ties."""
    return top_k_with_ties(
        _get_film_rental_counts(film, inventory, rental), "rentals", max_rank
    )


def count_rentals_by_month(rental: DataFrame) -> DataFrame:
    """Count rentals per calendar month, in chronological order."""
    month_columns = [
        year("rental_date").alias("year"),
        month("rental_date").alias("month"),
    ]
    return totals.count_rentals(rental, *month_columns).orderBy("year", "month")


def count_rentals_by_hour(rental: DataFrame) -> DataFrame:
    """Count rentals per hour of the day, ranked by descending count."""
    return add_summary_positions(
        totals.count_rentals(rental, hour("rental_date").alias("hour")),
        [desc("rentals"), "hour"],
    )


def compute_average_rental_days(rental: DataFrame) -> DataFrame:
    """Return a single row with the mean rental duration in calendar days, excluding open rentals."""
    return sum_by_key(_compute_rental_days(rental)).select(
        mean(col("days"), col("returned")).alias("mean_days")
    )


def rank_titles_by_rental_days(
    film: DataFrame, inventory: DataFrame, rental: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top `n` titles by mean rental duration in calendar days, along with the mean across all rentals."""
    film_totals = totals.sum_by_film(
        _compute_rental_days(rental, "inventory_id"), inventory
    )
    title_totals = aggregate_by_parent(film_totals, film, "film_id", "title")
    title_means = title_totals.select(
        "title", mean(col("days"), col("returned")).alias("mean_days")
    )
    top_titles = top_k(title_means, [desc("mean_days"), "title"], n)
    return top_titles.withColumn(
        "overall_mean_days", compute_average_rental_days(rental).scalar()
    )


def build_rental_details(
    rental: DataFrame, renter: DataFrame, inventory: DataFrame, film: DataFrame
) -> DataFrame:
    """Add customer names and film titles to rentals, dropping rows with no matching customer, inventory or film."""
    with_names = skew_aware_join(
        rental, renter.select("customer_id", "first_name", "last_name"), "customer_id"
    )
    with_titles = skew_aware_join(
        with_names,
        _get_inventory_titles(inventory, film),
        "inventory_id",
        keys_like=rental,
    )
    return with_titles.select(
        "rental_id", "first_name", "last_name", "title", "rental_date", "return_date"
    )


def history(
    rental: DataFrame, inventory: DataFrame, film: DataFrame, payment: DataFrame
) -> DataFrame:
    """Return each customer's rentals with film titles, newest first, with one row per payment or unpaid rental.

    Paid and unpaid rentals are joined separately because an outer join cannot split a skewed `rental_id` across
    tasks. Titles are joined last to keep rows narrow during the sort.
    """
    rentals = rental.select("customer_id", "rental_id", "rental_date", "inventory_id")
    payments = payment.select("rental_id", "payment_id", "payment_date", "amount")
    unpaid_rentals = rentals.join(
        payments.select("rental_id").distinct(), "rental_id", "left_anti"
    )
    history_rows = skew_aware_join(payments, rentals, "rental_id").unionByName(
        unpaid_rentals, allowMissingColumns=True
    )
    sort_order = [desc("rental_date"), "rental_id", "payment_date", "payment_id"]
    numbered_rows = add_row_numbers_per_group(history_rows, ["customer_id"], sort_order)
    return skew_aware_join(
        numbered_rows, _get_inventory_titles(inventory, film), "inventory_id", "left"
    ).select(
        "customer_id",
        "position",
        "rental_id",
        "rental_date",
        "title",
        "payment_id",
        "payment_date",
        "amount",
    )


def _get_film_rental_counts(
    film: DataFrame, inventory: DataFrame, rental: DataFrame
) -> DataFrame:
    return film.select("film_id", "title").join(
        totals.count_rentals_by_film(rental, inventory), "film_id"
    )


def _compute_rental_days(rental: DataFrame, *keys: str) -> DataFrame:
    days = datediff("return_date", "rental_date")
    return rental.select(
        *keys, days.alias("days"), days.isNotNull().cast("int").alias("returned")
    )


def _get_inventory_titles(inventory: DataFrame, film: DataFrame) -> DataFrame:
    return skew_aware_join(
        inventory, film.select("film_id", "title"), "film_id"
    ).select("inventory_id", "title")
