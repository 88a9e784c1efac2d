"""Scheduled jobs. Each takes the run timestamp and returns the versioned table it maintains."""

import logging
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.operators.constraints import max_length
from tallyhouse.plans.together import run_concurrently
from tallyhouse.rental import customers, films
from tallyhouse.sources.literals import generate_series
from tallyhouse.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

MAX_TITLE_LENGTH = 255

COUNT_LOG_SCHEMA = "id bigint, log_timestamp timestamp_ntz, total_customers bigint, total_rentals bigint, total_payments bigint"
CATEGORY_HISTORY_SCHEMA = (
    "id bigint, category_name string, film_count bigint, calculated_at timestamp_ntz"
)
CUSTOMER_METRICS_SCHEMA = (
    "id bigint, customer_id bigint, customer_name string, total_rentals bigint, total_spent decimal(38,2), "
    "calculated_at timestamp_ntz"
)
SUGGESTIONS_SCHEMA = "id bigint, title string, registered_at timestamp_ntz"
REJECTED_SUGGESTIONS_SCHEMA = (
    "film_id bigint, title string, registered_at timestamp_ntz"
)


def log_table_counts(
    renter: DataFrame, rental: DataFrame, payment: DataFrame, folder: str, at: datetime
) -> VersionedTable:
    """Append the customer, rental and payment row counts to a log table.

    The log is non-critical, so a failed append only logs a warning.
    """
    log_table = VersionedTable(
        renter.sparkSession, f"{folder}/count_log", COUNT_LOG_SCHEMA
    )
    source_tables = {
        "total_customers": renter,
        "total_rentals": rental,
        "total_payments": payment,
    }
    count_cols = [
        table.agg(count("*")).scalar().alias(name)
        for name, table in source_tables.items()
    ]
    try:
        entry_id = log_table.state().rows + 1
        log_table.append(
            generate_series(log_table.spark, entry_id, entry_id).select(
                "id", timestamp_literal(at).alias("log_timestamp"), *count_cols
            )
        )
    except (PySparkException, Py4JJavaError, OSError) as error:
        logger.warning("The table counts of %s were not logged: %s", at, error)
    return log_table


def record_category_counts(
    film: DataFrame, folder: str, at: datetime
) -> VersionedTable:
    """Append a full, timestamped snapshot of film counts per category to the history table."""
    history = VersionedTable(
        film.sparkSession, f"{folder}/category_summary", CATEGORY_HISTORY_SCHEMA
    )
    counts = films.count_films_by_category(film, keep_uncategorized=False).toDF(
        "category_name", "film_count"
    )
    history.append_numbered(
        counts.withColumn("calculated_at", timestamp_literal(at)),
        "id",
        ["category_name"],
    )
    return history


def rebuild_customer_metrics(
    renter: DataFrame, rental: DataFrame, payment: DataFrame, folder: str, at: datetime
) -> VersionedTable:
    """Overwrite the table of rentals and spend per customer. Readers see the old version until the write succeeds."""
    table = VersionedTable(
        renter.sparkSession, f"{folder}/customer_metrics", CUSTOMER_METRICS_SCHEMA
    )
    metrics = customers.compute_customer_metrics(renter, rental, payment)
    table.replace(
        metrics.withColumns(
            {"id": col("customer_id"), "calculated_at": timestamp_literal(at)}
        )
    )
    return table


def suggest_films(film: DataFrame, folder: str, at: datetime) -> VersionedTable:
    """Append film titles to the suggestions table.

    Titles longer than `MAX_TITLE_LENGTH` are quarantined in `rejected_suggestions` and do not consume an ID.
    """
    spark = film.sparkSession
    suggestions = VersionedTable(spark, f"{folder}/suggestions", SUGGESTIONS_SCHEMA)
    rejected = VersionedTable(
        spark, f"{folder}/rejected_suggestions", REJECTED_SUGGESTIONS_SCHEMA
    )
    titles = film.select(
        "film_id", "title", timestamp_literal(at).alias("registered_at")
    )
    is_too_long = max_length("title", MAX_TITLE_LENGTH).broken
    run_concurrently(
        spark,
        [
            lambda: suggestions.append_numbered(
                titles.filter(~is_too_long), "id", ["film_id"]
            ),
            lambda: rejected.append(titles.filter(is_too_long)),
        ],
    )
    return suggestions
