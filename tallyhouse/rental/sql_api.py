"""Spark SQL views and functions over the rental tables.

register_rental_sql(spark, data_dir)
spark.sql("SELECT customer_id, customer_tier(customer_id) AS tier FROM renter")
spark.sql("SELECT * FROM top_customers(5)")
"""

import re

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.catalog import SqlFunction, View, register_catalog_entries
from tallyhouse.rental import activity, actors, customers, revenue, stock
from tallyhouse.rental.extract import RENTAL_TABLES

_FILM_REVENUE_TABLES = ("payment", "rental", "inventory", "film")

VIEWS = {
    "actor_info": View(("film", "film_actor"), actors.filmographies),
    "customer_list": View(("renter",), customers.directory),
    "customer_spending": View(("renter", "payment"), customers.spending),
    "film_list": View(("film", "film_actor"), actors.film_casts),
    "film_popularity": View(("film", "inventory", "rental"), activity.film_popularity),
    "inventory_status": View(("inventory", "rental"), stock.copy_status),
    "sales_by_category": View(_FILM_REVENUE_TABLES, revenue.category_sales),
    "sales_by_store": View(("payment", "rental", "inventory"), revenue.by_store),
}

SCALAR_FUNCTIONS = {
    "customer_total_spent": SqlFunction(
        ("payment",),
        "(who BIGINT) RETURNS DECIMAL(38,2) RETURN SELECT sum(amount) FROM payment WHERE customer_id = who",
    ),
    "customer_rental_count": SqlFunction(
        ("rental",),
        "(who BIGINT) RETURNS BIGINT RETURN SELECT count(*) FROM rental WHERE customer_id = who",
    ),
    "spend_tier": SqlFunction(
        (),
        f"(spend DECIMAL(38,2)) RETURNS STRING RETURN {customers.TIER_SQL.format(spend='coalesce(spend, 0)')}",
    ),
    "customer_tier": SqlFunction(
        ("spend_tier", "customer_total_spent"),
        "(who BIGINT) RETURNS STRING RETURN spend_tier(customer_total_spent(who))",
    ),
    # Keep `as_of` constant within a query: Spark duplicates the rental rows for each distinct value.
    "customer_balance": SqlFunction(
        _FILM_REVENUE_TABLES,
        f"""(who BIGINT, as_of TIMESTAMP_NTZ) RETURNS DECIMAL(38,2) RETURN
        (SELECT coalesce(sum(rental_rate + {customers.DAYS_LATE_SQL} * {customers.LATE_FEE_PER_DAY}), 0)
         FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
         WHERE customer_id = who AND rental_date <= as_of)
        - (SELECT coalesce(sum(amount), 0) FROM payment WHERE customer_id = who AND payment_date <= as_of)""",
    ),
    "inventory_holder": SqlFunction(
        ("rental",),
        """(copy BIGINT) RETURNS BIGINT RETURN
        SELECT max_by(customer_id, struct(rental_date, rental_id))
        FROM rental WHERE return_date IS NULL AND inventory_id = copy""",
    ),
    "inventory_in_stock": SqlFunction(
        ("inventory_holder",),
        "(copy BIGINT) RETURNS BOOLEAN RETURN inventory_holder(copy) IS NULL",
    ),
}

_REWARD_MONTH = f"trunc(add_months(run_date, -{customers.REWARD_MONTHS_BACK}), 'month')"

_INVENTORY_FUNCTION_TEMPLATE = """(which_film BIGINT, which_store BIGINT) RETURNS TABLE RETURN
    SELECT inventory_id FROM inventory_status WHERE film_id = which_film AND store_id = which_store AND {condition}"""

TABLE_FUNCTIONS = {
    # LIMIT cannot be parameterized, but Spark optimizes this row number filter into the same top-k plan.
    "top_customers": SqlFunction(
        ("customer_spending",),
        """(list_length INT) RETURNS TABLE RETURN
        SELECT * FROM (
            SELECT row_number() OVER (ORDER BY total_spent DESC, customer_id) AS position, *
            FROM (SELECT customer_id, customer_name, coalesce(total_spent, 0) AS total_spent FROM customer_spending)
        ) WHERE position <= list_length""",
    ),
    "films_by_category": SqlFunction(
        ("film",),
        """(category_name STRING) RETURNS TABLE RETURN
        SELECT film_id, category_name AS category, title, description
        FROM film WHERE array_contains(categories, category_name) ORDER BY title, film_id""",
    ),
    "customer_rental_history": SqlFunction(
        _FILM_REVENUE_TABLES,
        """(who BIGINT) RETURNS TABLE RETURN
        SELECT rental_id, rental_date, title, payment_id, payment_date, amount
        FROM (SELECT rental_id, rental_date, inventory_id FROM rental WHERE customer_id = who)
        LEFT JOIN (SELECT inventory_id, title FROM inventory JOIN film USING (film_id)) USING (inventory_id)
        LEFT JOIN payment USING (rental_id)
        ORDER BY rental_date DESC, rental_id, payment_date, payment_id""",
    ),
    "rewards_report": SqlFunction(
        ("renter", "payment"),
        f"""(min_purchases INT, min_amount DECIMAL(38,2), run_date DATE) RETURNS TABLE RETURN
        SELECT * EXCEPT (address, address2, district, postal_code, phone, city_id, city, country)
        FROM renter LEFT SEMI JOIN (
            SELECT customer_id FROM payment
            WHERE payment_date >= {_REWARD_MONTH} AND payment_date < add_months({_REWARD_MONTH}, 1)
            GROUP BY customer_id HAVING count(*) > min_purchases AND sum(amount) > min_amount
        ) USING (customer_id)
        WHERE assert_true(min_purchases > 0 AND min_amount > 0, 'Both limits must be above zero.') IS NULL""",
    ),
    "film_in_stock": SqlFunction(
        ("inventory_status",), _INVENTORY_FUNCTION_TEMPLATE.format(condition="in_stock")
    ),
    "film_not_in_stock": SqlFunction(
        ("inventory_status",),
        _INVENTORY_FUNCTION_TEMPLATE.format(condition="NOT in_stock"),
    ),
}

# By default, Spark skips the top-k optimization for `top_customers` when the limit exceeds 1,000 rows,
# and sorts all customers in a single task.
_TOP_K_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_ANY_LENGTH = 2**31 - 1

_CATALOG = VIEWS | SCALAR_FUNCTIONS | TABLE_FUNCTIONS


def register_rental_sql(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Register the named views and functions (default: all) in this session, backed by the tables in `data_dir`."""
    if spark.conf.get(_TOP_K_SETTING, None) is None:
        spark.conf.set(_TOP_K_SETTING, _ANY_LENGTH)
    register_catalog_entries(spark, data_dir, _CATALOG, *names)


def run_rental_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run a SQL statement after registering only the tables, views and functions it references."""
    if referenced_names := set(re.findall(r"\w+", statement.lower())) & {
        *_CATALOG,
        *RENTAL_TABLES,
    }:
        register_rental_sql(spark, data_dir, *sorted(referenced_names))
    return spark.sql(statement)
