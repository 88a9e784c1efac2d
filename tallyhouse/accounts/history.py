"""Customer change history lookups by email.

`change_log` is the audit trail, or any table with `change_id`, `customer_id`, `operation_type` and `changed_at`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from tallyhouse.accounts.statements import OPERATIONS
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.ranking import add_row_numbers_per_group


class AmbiguousEmailError(LookupError):
    """Raised when an email belongs to more than one customer."""


def build_change_log(statements: DataFrame) -> DataFrame:
    """Build a deduplicated log of all inserts, updates and deletes, including those that could not be applied."""
    changes = statements.filter(col("op").isin(*OPERATIONS)).withColumnRenamed(
        "op", "operation_type"
    )
    return changes.select(
        "customer_id", "change_id", "operation_type", "changed_at", "changed_by"
    ).distinct()


def get_history_for_email(
    customers: DataFrame, change_log: DataFrame, email: str
) -> DataFrame:
    """Return the changes for the customer with this exact email, newest first, or no rows if there is no match."""
    customer_ids = [
        row.customer_id
        for row in customers.filter(col("email") == email).select("customer_id").take(2)
    ]
    if len(customer_ids) > 1:
        raise AmbiguousEmailError(
            f"Several customers have this email, among them {customer_ids[0]} and {customer_ids[1]}."
        )
    return change_log.filter(col("customer_id").isin(customer_ids)).orderBy(
        *_newest_first(change_log)
    )


def get_history_for_all_emails(
    customers: DataFrame, change_log: DataFrame
) -> DataFrame:
    """Return the changes per email, numbered newest first. A shared email gets a single row at position 0."""
    emails = (
        customers.filter(col("email").isNotNull())
        .groupBy("email")
        .agg(count("*").alias("holders"), F.min("customer_id").alias("customer_id"))
    )
    matched = skew_aware_join(
        change_log, emails.filter(col("holders") == 1), "customer_id"
    )
    numbered = add_row_numbers_per_group(
        matched, ["customer_id"], _newest_first(change_log)
    )
    ambiguous = emails.filter(col("holders") > 1).select(
        "email", "holders", lit(0).alias("position")
    )
    history = numbered.unionByName(ambiguous, allowMissingColumns=True)
    return history.select("email", "position", "holders", *change_log.columns)


def _newest_first(change_log: DataFrame) -> list[Column]:
    return [
        desc("changed_at"),
        desc("audit_id" if "audit_id" in change_log.columns else "change_id"),
    ]
