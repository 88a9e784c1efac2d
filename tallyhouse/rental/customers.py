"""Customer spending, balances and rankings.

Spend is measured in two ways. The *amount paid* is attributed to the customer on the payment. *Rental revenue* is
attributed to the customer on the rental, regardless of who paid. Both exclude unknown customers.
"""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    arrays_zip,
    col,
    count,
    date_add,
    desc,
    desc_nulls_first,
    expr,
    inline,
    lit,
    percentile_approx,
    when,
)

from tallyhouse.functions.bands import bucketize
from tallyhouse.functions.numbers import from_cents, null_to_zero, to_cents
from tallyhouse.functions.text import full_name
from tallyhouse.functions.times import timestamp_literal, month_bounds
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.ranking import (
    flag_top_k,
    add_row_numbers,
    add_position_and_rank,
    top_k,
)
from tallyhouse.operators.totals import sum_by_key
from tallyhouse.rental import totals
from tallyhouse.rental.totals import average_paid, total_paid
from tallyhouse.sources.schemas import CUSTOMER_SCHEMA, as_struct

# SQL template that maps a customer's amount paid, `{spend}`, to a loyalty tier.
TIER_SQL = "CASE WHEN {spend} < 50 THEN 'Bronze' WHEN {spend} <= 100 THEN 'Silver' ELSE 'Gold' END"

# Rental revenue levels as (exclusive upper bound, label) pairs, followed by the label for all higher amounts.
LEVEL_THRESHOLDS = ((50, "Bronce"), (100, "Plata"), (200, "Oro"))
TOP_LEVEL = "VIP"

# SQL for the whole days by which a returned rental exceeded the film's `rental_duration`, and the daily late fee.
DAYS_LATE_SQL = (
    "greatest(extract(DAY FROM return_date - rental_date) - rental_duration, 0)"
)
LATE_FEE_PER_DAY = 1

REWARD_MONTHS_BACK = 3

_CUSTOMER_COLUMNS = ("customer_id", "first_name", "last_name")


def directory(renter: DataFrame) -> DataFrame:
    """Return each customer's name, address, status note and home store."""
    return renter.select(
        col("customer_id").alias("id"),
        full_name().alias("name"),
        "address",
        col("postal_code").alias("zip_code"),
        "phone",
        "city",
        "country",
        when(col("activebool"), "active").otherwise("").alias("notes"),
        "store_id",
    )


def spending(renter: DataFrame, payment: DataFrame) -> DataFrame:
    """Return the total amount paid by each customer, or null for customers with no payments."""
    customer_totals = renter.join(
        totals.aggregate_payments(payment, "customer_id"), "customer_id", "left"
    )
    return customer_totals.select(
        "customer_id",
        full_name().alias("customer_name"),
        total_paid().alias("total_spent"),
    )


def rank_by_spending(customer_spending: DataFrame) -> DataFrame:
    """Add rank and position to the output of `spending`, in descending order with null totals (no payments) first."""
    sort_order = [desc_nulls_first("total_spent"), "customer_id"]
    ranked = add_position_and_rank(
        customer_spending, "total_spent", sort_order, "spending_rank"
    )
    return ranked.select(*customer_spending.columns, "spending_rank", "position")


def get_top_spenders(customer_spending: DataFrame, n: int) -> DataFrame:
    """Return the top `n` customers from the output of `spending`, treating null totals (no payments) as 0."""
    filled_spending = customer_spending.withColumn(
        "total_spent", null_to_zero("total_spent")
    )
    return top_k(filled_spending, [desc("total_spent"), "customer_id"], n)


def estimate_spend_quantiles(
    renter: DataFrame,
    payment: DataFrame,
    percentiles: tuple[int, ...] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate quantiles of the amount paid per customer for each home store, as a basis for tier thresholds.

    Uses a mergeable sketch with a rank error of at most 0.1 percentage points.
    """
    customer_totals = renter.join(
        totals.aggregate_payments(payment, "customer_id"), "customer_id", "left"
    )
    quantiles = percentile_approx(
        null_to_zero("cents"),
        [percentile / 100 for percentile in percentiles],
        accuracy=1_000,
    )
    store_quantiles = customer_totals.groupBy("store_id").agg(
        count("*").alias("customers"), quantiles.alias("cents")
    )
    quantile_pairs = arrays_zip(lit(list(percentiles)).alias("percent"), "cents")
    return store_quantiles.select(
        "store_id", "customers", inline(quantile_pairs)
    ).select("store_id", "percent", "customers", total_paid().alias("spend"))


def assign_tiers(renter: DataFrame, payment: DataFrame, rental: DataFrame) -> DataFrame:
    """Return each customer's total amount paid, rental count and loyalty tier."""
    return (
        renter.join(
            totals.aggregate_payments(payment, "customer_id"), "customer_id", "left"
        )
        .join(totals.count_rentals(rental, "customer_id"), "customer_id", "left")
        .select(
            *_CUSTOMER_COLUMNS,
            total_paid().alias("total_spent"),
            null_to_zero("rentals").alias("total_rentals"),
        )
        .withColumn("tier", expr(TIER_SQL.format(spend="coalesce(total_spent, 0)")))
    )


def compute_rental_revenue(
    renter: DataFrame, rental: DataFrame, payment: DataFrame
) -> DataFrame:
    """Compute the count, sum and mean of payments for each customer's rentals. A rental paid twice counts twice."""
    customer_revenue = sum_by_key(
        totals.aggregate_payments_via_rentals(payment, rental, "customer_id"),
        "customer_id",
    )
    return renter.join(customer_revenue, "customer_id").select(
        *_CUSTOMER_COLUMNS,
        "email",
        "payments",
        total_paid().alias("total_spent"),
        average_paid().alias("average_payment"),
    )


def get_top_customers_by_revenue(revenue: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` customers by revenue from the output of `compute_rental_revenue`."""
    return top_k(revenue, [desc("total_spent"), "customer_id"], n)


def assign_levels(revenue: DataFrame) -> DataFrame:
    """Assign a revenue level to each customer in the output of `compute_rental_revenue` and flag the top ten."""
    level = bucketize(col("total_spent"), LEVEL_THRESHOLDS, TOP_LEVEL)
    return _flag_top_ten(
        revenue.select(*_CUSTOMER_COLUMNS, "total_spent", level.alias("level"))
    )


def filter_vip_customers(
    revenue: DataFrame,
    payment_count_threshold: int = 30,
    spend_threshold: Decimal = Decimal(100),
) -> DataFrame:
    """Filter the output of `compute_rental_revenue` to customers above both thresholds and flag the top ten."""
    return _flag_top_ten(
        revenue.filter(
            (col("payments") > payment_count_threshold)
            & (col("total_spent") > spend_threshold)
        )
    )


def compute_customer_metrics(
    renter: DataFrame, rental: DataFrame, payment: DataFrame
) -> DataFrame:
    """Compute rental count and rental revenue per customer. A rental counts once per payment, or once if unpaid."""
    rental_totals = sum_by_key(
        totals.build_rental_measures(payment, rental, "customer_id"), "customer_id"
    )
    return renter.join(rental_totals, "customer_id", "left").select(
        "customer_id",
        full_name().alias("customer_name"),
        null_to_zero("rentals").alias("total_rentals"),
        from_cents(null_to_zero("cents")).alias("total_spent"),
    )


def compute_spend_with_city(renter: DataFrame, payment: DataFrame) -> DataFrame:
    """Return each paying customer's city, total amount paid and payment count."""
    customer_totals = renter.join(
        totals.aggregate_payments(payment, "customer_id"), "customer_id"
    )
    return customer_totals.select(
        *_CUSTOMER_COLUMNS, "city", total_paid().alias("total_spent"), "payments"
    )


def rank_cities_by_spend(customer_spend: DataFrame) -> DataFrame:
    """Rank cities by amount paid, using the output of `compute_spend_with_city`. Same-named cities are combined."""
    city_totals = customer_spend.groupBy("city").agg(
        F.sum("total_spent").alias("total_spent"),
        F.sum("payments").alias("payments"),
        count("*").alias("customers"),
    )
    return add_row_numbers(city_totals, [desc("total_spent"), "city"]).withColumn(
        "position", col("position").cast("int")
    )


def compute_balances(
    renter: DataFrame,
    rental: DataFrame,
    inventory: DataFrame,
    film: DataFrame,
    payment: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Compute each customer's balance at `as_of` (inclusive): rental fees plus late fees minus payments.

    A rental of a known film is charged on its rental date: the film's rate plus a fee for each whole day overdue,
    even if it was returned after `as_of`. Open rentals incur no late fee.
    """
    rental_terms = film.select(
        "film_id", to_cents("rental_rate").alias("rate"), "rental_duration"
    )
    inventory_terms = skew_aware_join(
        inventory.select("inventory_id", "film_id"), rental_terms, "film_id"
    )
    charges = (
        skew_aware_join(
            rental.filter(col("rental_date") <= timestamp_literal(as_of)),
            inventory_terms,
            "inventory_id",
        )
        .groupBy("customer_id")
        .agg(
            F.sum("rate").alias("rates"), F.sum(expr(DAYS_LATE_SQL)).alias("days_late")
        )
    )
    payment_totals = totals.aggregate_payments(
        payment.filter(col("payment_date") <= timestamp_literal(as_of)), "customer_id"
    )
    cents_columns = {
        "rental_fees": null_to_zero("rates"),
        "late_fees": null_to_zero("days_late") * (100 * LATE_FEE_PER_DAY),
    }
    cents_columns |= {
        "paid": null_to_zero("cents"),
        "balance": cents_columns["rental_fees"]
        + cents_columns["late_fees"]
        - null_to_zero("cents"),
    }
    accounts = renter.join(charges, "customer_id", "left").join(
        payment_totals, "customer_id", "left"
    )
    return accounts.select(
        "customer_id",
        *(from_cents(column).alias(name) for name, column in cents_columns.items()),
    )


def find_reward_eligible_customers(
    renter: DataFrame,
    payment: DataFrame,
    min_purchases: int,
    min_amount: Decimal,
    report_date: date,
) -> DataFrame:
    """Return customers whose payments exceed both thresholds in the calendar month three months before `report_date`."""
    if min_purchases <= 0 or min_amount <= 0:
        raise ValueError(
            "The limits on purchases and on the amount must both be above zero."
        )
    first_day, last_day = month_bounds(
        add_months(lit(report_date), -REWARD_MONTHS_BACK)
    )
    start = first_day.cast("timestamp_ntz")
    end = date_add(last_day, 1).cast("timestamp_ntz")
    month_payments = payment.filter(
        (col("payment_date") >= start) & (col("payment_date") < end)
    )
    eligible_customers = totals.aggregate_payments(
        month_payments, "customer_id"
    ).filter((col("payments") > min_purchases) & (total_paid() > min_amount))
    return renter.select(*as_struct(CUSTOMER_SCHEMA).names).join(
        eligible_customers, "customer_id", "left_semi"
    )


def _flag_top_ten(customers: DataFrame) -> DataFrame:
    return flag_top_k(
        customers, "customer_id", [desc("total_spent"), "customer_id"], 10, "top_ten"
    )
