"""Customer id changes, cascaded to every table that references them.

A RENUMBER applies to all rows that have its old id at that point, and later changes to the new id apply to those rows
too. Each RENUMBER therefore has at most one successor: the next one whose old id matches its new id. Following this
chain gives the final id.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, inline, lit, struct, when

from tallyhouse.functions.numbers import null_to_zero
from tallyhouse.operators.graphs import resolve_chains, remap_values
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.ordered import SortedRows
from tallyhouse.plans.scratch import pin
from tallyhouse.plans.together import run_concurrently
from tallyhouse.sources.files import write_output


def resolve_final_ids(statements: DataFrame) -> DataFrame:
    """Map each renumbered `customer_id` to a `final_customer_id` and `hops` count, starting at its first RENUMBER."""
    id_changes = (
        statements.filter(
            (col("op") == "RENUMBER") & col("new_customer_id").isNotNull()
        )
        .select(
            col("change_id").alias("node"),
            "customer_id",
            col("new_customer_id").alias("value"),
        )
        .distinct()
    )
    outgoing = struct(col("customer_id").alias("id"), lit(True).alias("leaves"))
    incoming = struct(col("value").alias("id"), lit(False).alias("leaves"))
    events = id_changes.select("node", "value", inline(array(outgoing, incoming)))

    # In descending change order, an incoming event's successor is the last outgoing event seen for the same id.
    edges = (
        SortedRows.of(events, ["id", desc("node"), "leaves"], group_by=["id"])
        .look_back(latest={"next": when(col("leaves"), col("node"))})
        .result()
        .filter(~col("leaves"))
    )
    first_changes = id_changes.groupBy("customer_id").agg(F.min("node").alias("node"))
    resolved = first_changes.join(resolve_chains(edges), "node")
    return pin(
        resolved.select(
            "customer_id",
            col("value").alias("final_customer_id"),
            col("steps").alias("hops"),
        )
    )


def cascade_id_changes(
    tables: Mapping[str, DataFrame], id_mapping: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Write each table to `output_dir` with `customer_id` remapped using the result of `resolve_final_ids`."""
    lookup = id_mapping.select("customer_id", "final_customer_id")

    def write_table(name: str) -> DataFrame:
        return write_output(
            remap_values(tables[name], "customer_id", lookup),
            f"{output_dir}/{name}.parquet",
        )

    return dict(
        zip(
            tables,
            run_concurrently(
                id_mapping.sparkSession, [partial(write_table, name) for name in tables]
            ),
            strict=True,
        )
    )


def build_cascade_report(
    customers: DataFrame, id_mapping: DataFrame, usage: DataFrame
) -> DataFrame:
    """Return each customer's original and final id, with the rental and payment counts for the final id."""
    ids = (
        customers.select("customer_id")
        .join(id_mapping, "customer_id", "left")
        .withColumn("final_customer_id", coalesce("final_customer_id", "customer_id"))
    )
    usage = usage.withColumnRenamed("customer_id", "final_customer_id")
    ids_with_usage = skew_aware_join(
        ids, usage, "final_customer_id", "left", keys_like=id_mapping
    )
    count_cols = [
        null_to_zero(name).alias(name) for name in ("hops", "rentals", "payments")
    ]
    return ids_with_usage.select("customer_id", "final_customer_id", *count_cols)
