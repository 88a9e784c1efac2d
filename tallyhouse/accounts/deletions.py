"""Customer deletion with ON DELETE RESTRICT semantics, so that no rental or payment is orphaned."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from tallyhouse.functions.numbers import null_to_zero
from tallyhouse.operators.columns import union_with_label


def count_customer_usage(rentals: DataFrame, payments: DataFrame) -> DataFrame:
    """Count `rentals` and `payments` per `customer_id`. Customers with neither are omitted."""
    references = union_with_label(
        "kind",
        {
            "rentals": rentals.select("customer_id"),
            "payments": payments.select("customer_id"),
        },
    )
    return references.groupBy("customer_id").agg(
        *(count_if(col("kind") == kind).alias(kind) for kind in ("rentals", "payments"))
    )


def evaluate_deletions(
    customers: DataFrame, statements: DataFrame, usage: DataFrame
) -> DataFrame:
    """Return an `outcome` per customer targeted by a DELETE: 'unknown', 'refused' if still referenced, or 'deleted'."""
    requested_ids = (
        statements.filter(col("op") == "DELETE").select("customer_id").distinct()
    )
    outcome = (
        when(col("known").isNull(), "unknown")
        .when(col("rentals").isNull(), "deleted")
        .otherwise("refused")
    )
    return (
        requested_ids.join(usage, "customer_id", "left")
        .join(
            customers.select("customer_id", lit(True).alias("known")),
            "customer_id",
            "left",
        )
        .select(
            "customer_id",
            null_to_zero("rentals").alias("rentals"),
            null_to_zero("payments").alias("payments"),
            outcome.alias("outcome"),
        )
    )


def apply_deletions(customers: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the customers that remain after the deletions allowed by `evaluate_deletions`."""
    return customers.join(
        decisions.filter(col("outcome") == "deleted"), "customer_id", "left_anti"
    )
