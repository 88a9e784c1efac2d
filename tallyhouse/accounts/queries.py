"""Customer maintenance jobs that run on the tables in a data directory.

Jobs that write output take an `output_dir`, which defaults to a new path in the cluster's shared scratch directory.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallyhouse.accounts import deletions, duplicates, history, renumbering
from tallyhouse.accounts.book import CustomerStore
from tallyhouse.functions.times import utc_now
from tallyhouse.plans.scratch import new_scratch_path
from tallyhouse.sources.datasets import read_table, read_tables
from tallyhouse.sources.files import write_output


def customer_apply_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize the customer table, apply the pending statements and return the updated table."""
    return _apply_pending_changes(spark, data_dir, output_dir).customers.read()


def customer_audit_trail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the pending statements and return the audit trail, with before and after row images as JSON."""
    return _apply_pending_changes(spark, data_dir, output_dir).audit.read()


def customer_bulk_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    at: datetime | None = None,
    user: str | None = None,
) -> DataFrame:
    """Deactivate customers marked inactive by either flag, clearing the email unless `activebool` was true.

    Changes are audited with the timestamp `at` (default: now) and `user` (default: the user running the job).
    """
    is_inactive = (col("active") == 0) | ~col("activebool")
    assignments = {
        "activebool": lit(False),
        "active": lit(0),
        "email": when(col("activebool"), col("email")),
    }
    store = _open_customer_store(spark, data_dir, output_dir)
    return store.update_where(
        is_inactive,
        assignments,
        at or utc_now(),
        user or spark.sparkContext.sparkUser(),
    )


def customer_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submitted changes for each customer email, newest first, with shared emails flagged."""
    customers, statements = read_tables(spark, data_dir, "renter", "renter_changes")
    return history.get_history_for_all_emails(
        customers, history.build_change_log(statements)
    )


def customer_audit_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the pending statements and return the audit history for every current email, newest first."""
    store = _apply_pending_changes(spark, data_dir, output_dir)
    return history.get_history_for_all_emails(
        store.customers.read(), store.audit.read().drop("change_id")
    )


def audit_history(spark: SparkSession, book_dir: str, email: str) -> DataFrame:
    """Return the audit history, newest first, of the single stored customer who currently has this email."""
    store = CustomerStore(spark, book_dir)
    return history.get_history_for_email(
        store.customers.read(), store.audit.read(), email
    )


def customer_renumber_cascade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write customers, rentals and payments with their final customer ids, and return a report of the id mapping."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("renter", "rental", "payment")
    }
    id_mapping = renumbering.resolve_final_ids(
        read_table(spark, data_dir, "renter_changes")
    )
    remapped = renumbering.cascade_id_changes(
        tables, id_mapping, output_dir or new_scratch_path(spark, "renumbered")
    )
    usage = deletions.count_customer_usage(remapped["rental"], remapped["payment"])
    return renumbering.build_cascade_report(tables["renter"], id_mapping, usage)


def customer_delete_restrict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the allowed deletions, write the remaining customers and return the outcome of each delete request."""
    customers, statements, rentals, payments = read_tables(
        spark, data_dir, "renter", "renter_changes", "rental", "payment"
    )
    target_dir = output_dir or new_scratch_path(spark, "deletions")
    decisions = deletions.evaluate_deletions(
        customers, statements, deletions.count_customer_usage(rentals, payments)
    )
    decisions = write_output(decisions, f"{target_dir}/deletions")
    write_output(
        deletions.apply_deletions(customers, decisions), f"{target_dir}/renter.parquet"
    )
    return decisions


def customer_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to a group of accounts linked by a shared email or phone number."""
    return duplicates.find_duplicate_groups(read_table(spark, data_dir, "renter"))


def _open_customer_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> CustomerStore:
    store = CustomerStore(spark, output_dir or new_scratch_path(spark, "customer-book"))
    store.initialize(read_table(spark, data_dir, "renter"))
    return store


def _apply_pending_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> CustomerStore:
    store = _open_customer_store(spark, data_dir, output_dir)
    store.apply(read_table(spark, data_dir, "renter_changes"))
    store.customers.tidy()
    return store
