"""Detection of duplicate accounts linked, directly or transitively, by a shared email or phone number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    lower,
    nullif,
    trim,
)

from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import skew_aware_join


def find_duplicate_groups(customers: DataFrame) -> DataFrame:
    """Return each customer's `group_id` (the lowest id among the linked accounts) and `group_size`.

    Contacts are trimmed before matching, and emails are also lowercased. Empty values never match.
    """
    members = connected_components(_links(customers)).toDF("customer_id", "group_id")
    sizes = members.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    linked = skew_aware_join(members, sizes, "group_id").unionByName(
        sizes.withColumn("customer_id", col("group_id"))
    )
    return customers.join(linked, "customer_id", "left").select(
        "customer_id",
        coalesce("group_id", "customer_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def _links(customers: DataFrame) -> DataFrame:
    """Link customers sharing a contact to the lowest id among them, so n customers yield n edges, not all pairs."""
    normalized = {"email": lower(trim("email")), "phone": trim("phone")}
    match_keys = [
        concat(lit(f"{kind}:"), nullif(value, lit("")))
        for kind, value in normalized.items()
    ]
    contacts = customers.select(
        col("customer_id").alias("a"), explode(array(*match_keys)).alias("contact")
    ).dropna()
    contact_stats = contacts.groupBy("contact").agg(
        F.min("a").alias("b"), count("*").alias("holders")
    )
    return skew_aware_join(
        contacts, contact_stats.filter(col("holders") > 1), "contact"
    ).select("a", "b")
