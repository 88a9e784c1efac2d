"""Revenue aggregations by category, rating, title, store and month.

Each payment is attributed in full to every category of its film, so category totals can sum to more than total revenue.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    concat,
    desc,
    lit,
    month,
    year,
)

from tallyhouse.functions.numbers import null_to_zero
from tallyhouse.functions.text import full_name
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.ranking import add_summary_positions, top_k_per_group
from tallyhouse.operators.totals import sum_by_key, aggregate_by_parent
from tallyhouse.plans.sizes import can_broadcast
from tallyhouse.rental import totals
from tallyhouse.rental.films import explode_categories
from tallyhouse.rental.totals import average_paid, total_paid


def compute_film_revenue(
    payment: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame
) -> DataFrame:
    """Return the `cents` and `payments` totals, title, rating and categories of each film with at least one payment."""
    film_attributes = film.select("film_id", "title", "rating", "categories")
    return totals.aggregate_payments_by_film(payment, rental, inventory).join(
        film_attributes, "film_id"
    )


def aggregate_by_category(film_revenue: DataFrame) -> DataFrame:
    """Return revenue, average payment and payment count per category, highest revenue first.

    Expects the totals from `compute_film_revenue`.
    """
    return _rank_groups_by_revenue(explode_categories(film_revenue), "category")


def aggregate_by_rating(film_revenue: DataFrame) -> DataFrame:
    """Return revenue, average payment and payment count per rating, highest revenue first.

    Expects the totals from `compute_film_revenue`.
    """
    return _rank_groups_by_revenue(film_revenue, "rating")


def get_top_titles_per_category(film_revenue: DataFrame, n: int = 3) -> DataFrame:
    """Return the top `n` titles by revenue in each category.

    Expects the totals from `compute_film_revenue`. Films with the same title are aggregated together.
    """
    per_title = sum_by_key(
        explode_categories(film_revenue).select("category", "title", "cents"),
        "category",
        "title",
    )
    top_titles = top_k_per_group(per_title, ["category"], [desc("cents"), "title"], n)
    return top_titles.select(
        "category", "position", "title", total_paid().alias("revenue")
    )


def category_sales(
    payment: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame
) -> DataFrame:
    """Return total sales per film category."""
    category_amounts = explode_categories(
        compute_film_revenue(payment, rental, inventory, film)
    ).select("category", "cents")
    return sum_by_key(category_amounts, "category").select(
        "category", total_paid().alias("total_sales")
    )


def by_title(
    payment: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame
) -> DataFrame:
    """Return rental count and revenue per title, including titles with no rentals.

    A rental is counted once per payment, or once if unpaid.
    """
    per_film = totals.sum_by_film(
        totals.build_rental_measures(payment, rental, "inventory_id"), inventory
    )
    per_title = sum_by_key(
        film.join(per_film, "film_id", "left").select("title", "rentals", "cents"),
        "title",
    )
    return per_title.select(
        "title", null_to_zero("rentals").alias("rentals"), total_paid().alias("revenue")
    )


def by_month(payment: DataFrame) -> DataFrame:
    """Sum all payments per calendar month."""
    per_month = totals.aggregate_payments(
        payment,
        year("payment_date").alias("year"),
        month("payment_date").alias("month"),
    )
    return per_month.select("year", "month", total_paid().alias("revenue"))


def get_rental_categories(
    rental: DataFrame, inventory: DataFrame, film: DataFrame
) -> DataFrame:
    """Map each `rental_id` to its film's `categories`, dropping rentals with no matching film."""
    inventory_categories = skew_aware_join(
        inventory.select("inventory_id", "film_id"),
        film.select("film_id", "categories"),
        "film_id",
    )
    return skew_aware_join(
        rental.select("rental_id", "inventory_id"), inventory_categories, "inventory_id"
    ).select("rental_id", "categories")


def aggregate_by_month_and_category(
    payment: DataFrame, rental_categories: DataFrame
) -> DataFrame:
    """Return revenue and payment count per payment month and category, using the output of `get_rental_categories`.

    The aggregated side of the join never has more rows than `payment`. If `payment` is small enough to broadcast, as
    a streaming micro-batch usually is, the aggregate is broadcast so that the rentals are scanned without a shuffle.
    """
    month_cols = [
        year("payment_date").alias("year"),
        month("payment_date").alias("month"),
    ]
    payment_totals = totals.aggregate_payments(payment, *month_cols, "rental_id")
    joined = explode_categories(
        rental_categories.join(
            broadcast(payment_totals) if can_broadcast(payment) else payment_totals,
            "rental_id",
        )
    )
    aggregated = sum_by_key(
        joined.drop("rental_id", "categories"), "year", "month", "category"
    )
    return aggregated.select(
        "year", "month", "category", total_paid().alias("revenue"), "payments"
    )


def by_store(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return total sales per store, with its location and manager.

    Each payment is attributed to the store that owns the rented inventory item.
    """
    inventory_stores = inventory.select(
        "inventory_id",
        "store_id",
        concat("store_city", lit(","), "store_country").alias("store"),
        full_name("manager_first_name", "manager_last_name").alias("manager"),
    )
    inventory_totals = totals.aggregate_payments_via_rentals(
        payment, rental, "inventory_id"
    )
    per_store = aggregate_by_parent(
        inventory_totals,
        inventory_stores,
        "inventory_id",
        "store_id",
        "store",
        "manager",
    )
    return per_store.select(
        "store_id", "store", "manager", total_paid().alias("total_sales")
    )


def _rank_groups_by_revenue(film_revenue: DataFrame, group_col: str) -> DataFrame:
    summary = sum_by_key(
        film_revenue.select(group_col, "cents", "payments"), group_col
    ).select(
        group_col,
        total_paid().alias("revenue"),
        average_paid().alias("average_payment"),
        "payments",
    )
    return add_summary_positions(summary, [desc("revenue"), asc_nulls_last(group_col)])
