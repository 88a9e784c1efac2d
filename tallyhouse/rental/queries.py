"""Entry points for the rental reports and jobs, run against the tables in a data directory.

Jobs that write output take an `output_dir`, which defaults to a new directory in the cluster's shared scratch space.
"""

import logging
from collections.abc import Callable, Mapping
from datetime import date, datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.times import utc_now
from tallyhouse.operators.ranking import add_row_numbers
from tallyhouse.plans.scratch import new_scratch_path
from tallyhouse.plans.summaries import MaterializedViewStore
from tallyhouse.rental import (
    activity,
    actors,
    customers,
    films,
    report_run,
    revenue,
    scheduled,
    search,
    stock,
)
from tallyhouse.rental.sql_api import register_rental_sql, run_rental_sql
from tallyhouse.rental.summaries import (
    MonthlyPayments,
    refresh_revenue,
    declare_rental_summaries,
)
from tallyhouse.sources.datasets import read_table, read_tables
from tallyhouse.sources.stored import store_table
from tallyhouse.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)


# Revenue


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, average payment and payment count per film category."""
    return revenue.aggregate_by_category(_load_film_revenue(spark, data_dir))


def revenue_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, average payment and payment count per film rating."""
    return revenue.aggregate_by_rating(_load_film_revenue(spark, data_dir))


def top_films_per_category(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the top `n` titles by revenue in each film category."""
    return revenue.get_top_titles_per_category(_load_film_revenue(spark, data_dir), n)


def sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per store, with its location and manager."""
    return revenue.by_store(
        *read_tables(spark, data_dir, "payment", "rental", "inventory")
    )


def rental_report_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the film, customer, category and rating reports, and return them as one DataFrame."""
    reports = report_run.write_reports(
        spark, data_dir, output_dir or new_scratch_path(spark, "rental-reports")
    )
    return report_run.combine_reports(reports)


# Customers


def customer_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer directory and register it as the SQL view `customer_list`."""
    return _load_view(spark, data_dir, "customer_list")


def customer_spending_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by total spend and register the totals as the SQL view `customer_spending`."""
    return customers.rank_by_spending(_load_view(spark, data_dir, "customer_spending"))


def top_customers(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """Return the top `n` customers by spend and register the SQL table function `top_customers`."""
    register_rental_sql(spark, data_dir, "top_customers")
    return customers.get_top_spenders(spark.table("customer_spending"), n)


def customer_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend, rental count and loyalty tier per customer, and register a SQL function for each metric."""
    register_rental_sql(
        spark,
        data_dir,
        "customer_total_spent",
        "customer_rental_count",
        "customer_tier",
    )
    return customers.assign_tiers(
        *read_tables(spark, data_dir, "renter", "payment", "rental")
    )


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of customer spend per home store."""
    return customers.estimate_spend_quantiles(
        *read_tables(spark, data_dir, "renter", "payment")
    )


def best_customers(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the top `n` customers by rental revenue."""
    return customers.get_top_customers_by_revenue(
        _load_rental_revenue(spark, data_dir), n
    )


def customer_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment paying customers into four levels by rental revenue."""
    return customers.assign_levels(_load_rental_revenue(spark, data_dir))


def vip_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with both high purchase frequency and high spend."""
    return customers.filter_vip_customers(_load_rental_revenue(spark, data_dir))


def customer_city_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paying customer's city, spend and payment count."""
    return customers.compute_spend_with_city(
        *read_tables(spark, data_dir, "renter", "payment")
    )


def city_spend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the per-customer spend table and use it to rank cities by spend."""
    base_dir = output_dir or new_scratch_path(spark, "city-spend")
    return customers.rank_cities_by_spend(
        store_table(
            customer_city_spend(spark, data_dir), f"{base_dir}/customer_city_spend"
        )
    )


def customer_balance(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2022, 6, 1)
) -> DataFrame:
    """Return each customer's outstanding balance as of the given timestamp."""
    return customers.compute_balances(
        *read_tables(
            spark, data_dir, "renter", "rental", "inventory", "film", "payment"
        ),
        as_of,
    )


def rewards_report(
    spark: SparkSession,
    data_dir: str,
    min_purchases: int = 7,
    min_amount: Decimal = Decimal("20.00"),
    on: date = date(2022, 7, 15),
) -> DataFrame:
    """Return customers eligible for a reward based on one month's purchases."""
    return customers.find_reward_eligible_customers(
        *read_tables(spark, data_dir, "renter", "payment"),
        min_purchases,
        min_amount,
        on,
    )


# Films and actors


def film_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted film catalog with each film's categories, prices and length class."""
    return films.catalog(read_table(spark, data_dir, "film"))


def film_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rental rate and replacement cost of each film."""
    return films.select_prices(read_table(spark, data_dir, "film"))


def films_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films per category, including uncategorized films."""
    return films.count_films_by_category(read_table(spark, data_dir, "film"))


def films_by_category(
    spark: SparkSession, data_dir: str, category: str = "Animation"
) -> DataFrame:
    """Return a category's films numbered in title order, using the SQL table function of the same name."""
    register_rental_sql(spark, data_dir, "films_by_category")
    category_films = spark.sql(
        "SELECT * FROM films_by_category(:category)", args={"category": category}
    )
    return add_row_numbers(category_films, ["title", "film_id"])


def category_film_stats(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return price and length statistics for the top `n` categories by film count."""
    return films.summarize_top_categories(read_table(spark, data_dir, "film"), n)


def length_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize film count, length and average price per length class."""
    return films.summarize_length_classes(read_table(spark, data_dir, "film"))


def film_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per film and category, with the cast as a single string."""
    return actors.film_casts(*read_tables(spark, data_dir, "film", "film_actor"))


def actor_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's filmography as a single string, grouped by category."""
    return actors.filmographies(*read_tables(spark, data_dir, "film", "film_actor"))


def busiest_actors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n: int = 5
) -> DataFrame:
    """The actors who appear in most films, after writing out the roles that are listed more than once."""
    film_actor = read_table(spark, data_dir, "film_actor")
    path = f"{output_dir or new_scratch_path(spark, 'busiest-actors')}/repeated_roles"
    if duplicate_count := store_table(
        actors.find_duplicate_roles(film_actor), path
    ).count():
        logger.warning(
            "%d roles are listed more than once and count once; see %s",
            duplicate_count,
            path,
        )
    return actors.get_top_actors_by_film_count(film_actor, n)


def actor_revenue(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top `n` actors by film revenue."""
    tables = read_tables(
        spark, data_dir, "film_actor", "film", "inventory", "rental", "payment"
    )
    return actors.get_top_actors_by_revenue(*tables, n)


def film_search_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the token index of film titles and descriptions."""
    base_dir = output_dir or new_scratch_path(spark, "film-search")
    return store_table(
        search.build_token_index(read_table(spark, data_dir, "film")),
        f"{base_dir}/word_index",
    )


def film_search_lexemes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's English search vector, stemmed so that inflected forms of a word match."""
    return search.build_search_vectors(read_table(spark, data_dir, "film"))


def search_films(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the film search index, preferring English translations, and run every query in the search log."""
    film, translations, searches = read_tables(
        spark, data_dir, "film", "film_english", "film_searches"
    )
    index = search.SearchIndex(
        spark, output_dir or new_scratch_path(spark, "film-search")
    )
    index.build(search.select_searchable_text(film, translations))
    return index.answer(searches)


def find_films(spark: SparkSession, index_dir: str, phrase: str) -> DataFrame:
    """Search the index written by `search_films` for films matching every lexeme in `phrase`, most hits first."""
    return search.SearchIndex(spark, index_dir).find(phrase)


# Rentals and stock


def film_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rental count per film and register it as the SQL view `film_popularity`."""
    return _load_view(spark, data_dir, "film_popularity")


def most_rented_films(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the most rented films, limited to `n` rows."""
    return activity.get_most_rented_films(
        *read_tables(spark, data_dir, "film", "inventory", "rental"), n
    )


def film_rental_rank(
    spark: SparkSession, data_dir: str, worst_rank: int = 10
) -> DataFrame:
    """Rank films by rental count and return ranks up to `worst_rank`, including all ties."""
    return activity.rank_films_by_rentals(
        *read_tables(spark, data_dir, "film", "inventory", "rental"), worst_rank
    )


def rental_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rental with its customer name and film title."""
    return activity.build_rental_details(
        *read_tables(spark, data_dir, "rental", "renter", "inventory", "film")
    )


def customer_rental_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's rentals and payments, newest first.

    Also registers the SQL table function of the same name, which returns a single customer's history.
    """
    register_rental_sql(spark, data_dir, "customer_rental_history")
    return activity.history(
        *read_tables(spark, data_dir, "rental", "inventory", "film", "payment")
    )


def rentals_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rentals per calendar month."""
    return activity.count_rentals_by_month(read_table(spark, data_dir, "rental"))


def rentals_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rentals per hour of the day, highest count first."""
    return activity.count_rentals_by_hour(read_table(spark, data_dir, "rental"))


def average_rental_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average rental duration in calendar days."""
    return activity.compute_average_rental_days(read_table(spark, data_dir, "rental"))


def longest_kept_films(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top `n` titles by rental duration, alongside the average across all rentals."""
    return activity.rank_titles_by_rental_days(
        *read_tables(spark, data_dir, "film", "inventory", "rental"), n
    )


def inventory_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock status and current renter of each inventory item."""
    return stock.copy_status(*read_tables(spark, data_dir, "inventory", "rental"))


def film_stock_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-stock and rented-out inventory per film and store.

    Also registers the SQL table functions `film_in_stock` and `film_not_in_stock` for single film and store lookups.
    """
    register_rental_sql(spark, data_dir, "film_in_stock", "film_not_in_stock")
    return stock.aggregate_by_film_and_store(spark.table("inventory_status"))


# Materialized views


def monthly_revenue_view(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the materialized view of revenue per calendar month, computing it only if missing."""
    return _open_summary_store(spark, data_dir, output_dir, "monthly_revenue").read(
        "monthly_revenue"
    )


def film_revenue_view(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the materialized view of rentals and revenue per title, computing it only if missing."""
    return _open_summary_store(spark, data_dir, output_dir, "film_revenue").read(
        "film_revenue"
    )


def category_sales_view(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Declare an unpopulated materialized view of sales per category, then refresh and return it."""
    view_store = _open_summary_store(
        spark, data_dir, output_dir, "category_sales", populate=False
    )
    view_store.refresh("category_sales")
    return view_store.read("category_sales")


def refresh_summaries(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Refresh the monthly and film revenue materialized views, and return each item's revenue before and after."""
    load_table = partial(read_table, spark, data_dir)
    return refresh_revenue(
        declare_rental_summaries(
            spark, output_dir, load_table, "monthly_revenue", "film_revenue"
        )
    )


def payments_by_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert missing payments into a table partitioned by month, and return a summary of each partition."""
    payments = MonthlyPayments(
        spark, f"{output_dir or new_scratch_path(spark, 'payments')}/payment"
    )
    payments.add(read_table(spark, data_dir, "payment"))
    return payments.overview()


# Scheduled jobs


def log_table_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Log the customer, rental and payment row counts with timestamp `at` (default: now), and return the log."""
    job = partial(
        scheduled.log_table_counts,
        *read_tables(spark, data_dir, "renter", "rental", "payment"),
    )
    return _run_scheduled_job(spark, job, output_dir, at)


def category_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Snapshot the film count per category with timestamp `at` (default: now), and return the history."""
    job = partial(scheduled.record_category_counts, read_table(spark, data_dir, "film"))
    return _run_scheduled_job(spark, job, output_dir, at)


def customer_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Rebuild and return the table of rentals and spend per customer, with timestamp `at` (default: now)."""
    job = partial(
        scheduled.rebuild_customer_metrics,
        *read_tables(spark, data_dir, "renter", "rental", "payment"),
    )
    return _run_scheduled_job(spark, job, output_dir, at)


def film_suggestions_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Append film titles to the suggestions table with timestamp `at` (default: now), and return the full table."""
    return _run_scheduled_job(
        spark,
        partial(scheduled.suggest_films, read_table(spark, data_dir, "film")),
        output_dir,
        at,
    )


# Databases and SQL


def rental_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run a SQL statement over the rental tables, views and functions."""
    return run_rental_sql(spark, data_dir, statement)


def _load_film_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.compute_film_revenue(
        *read_tables(spark, data_dir, "payment", "rental", "inventory", "film")
    )


def _load_rental_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.compute_rental_revenue(
        *read_tables(spark, data_dir, "renter", "rental", "payment")
    )


def _load_view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    register_rental_sql(spark, data_dir, name)
    return spark.table(name)


def _open_summary_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    name: str,
    populate: bool = True,
) -> MaterializedViewStore:
    base_dir = output_dir or new_scratch_path(spark, "summaries")
    return declare_rental_summaries(
        spark, base_dir, partial(read_table, spark, data_dir), name, populate=populate
    )


def _run_scheduled_job(
    spark: SparkSession,
    job: Callable[[str, datetime], VersionedTable],
    output_dir: str | None,
    at: datetime | None,
) -> DataFrame:
    return job(
        output_dir or new_scratch_path(spark, "scheduled"), at or utc_now()
    ).read()
