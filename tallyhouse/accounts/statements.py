"""Resolve the effect of a sequence of INSERT, UPDATE and DELETE statements on the customer table.

Statements can be heavily skewed toward a single customer, so they are not replayed sequentially. Two properties make
replay unnecessary. First, a customer exists after any valid INSERT and is absent after any DELETE, whether or not it
took effect, so the most recent of these determines which statements apply. Second, each column holds the value from
the last applied statement that assigned it.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    asc_nulls_first,
    coalesce,
    col,
    struct,
    when,
)

from tallyhouse.functions.times import day_of
from tallyhouse.operators.ordered import SortedRows

OPERATIONS = ("INSERT", "UPDATE", "DELETE")
REQUIRED_COLUMNS = ("store_id", "first_name", "last_name", "address_id", "activebool")


def with_defaults(statements: DataFrame) -> DataFrame:
    """Apply the default for `activebool` and derive `create_date` and `last_update` from `changed_at`."""
    return statements.withColumns(
        {
            "activebool": coalesce("activebool", when(_is_operation("INSERT"), True)),
            "create_date": day_of("changed_at"),
            "last_update": col("changed_at"),
        }
    )


def assigns_column(column: str) -> Column:
    """Return whether a statement assigns a value, possibly null, to the column."""
    if column == "create_date":
        return _is_operation("INSERT")
    if column == "last_update":
        return _is_operation("INSERT") | _is_operation("UPDATE")
    return _is_operation("INSERT") | (
        _is_operation("UPDATE") & array_contains("set_columns", column).eqNullSafe(True)
    )


def resolve_statements(customers: DataFrame, statements: DataFrame) -> DataFrame:
    """Return the outcome of each distinct statement when applied to `customers` in `change_id` order.

    Applied statements have before and after images in `old_row` and `new_row`, null where the row does not exist.
    All others have a `skip_reason`. `customers` only needs to contain the rows that the statements reference.
    """
    value_cols = [name for name in customers.columns if name != "customer_id"]
    changes = with_defaults(statements.drop("new_customer_id").distinct())
    timeline = changes.unionByName(customers, allowMissingColumns=True)

    is_stored_row = col("change_id").isNull()
    is_assigned = {name: assigns_column(name) for name in value_cols}
    violates_not_null = reduce(
        or_, (is_assigned[name] & col(name).isNull() for name in REQUIRED_COLUMNS)
    )
    exists_after = when(
        is_stored_row | (_is_operation("INSERT") & ~violates_not_null), True
    ).when(_is_operation("DELETE"), False)
    existed_before = col("was_present").eqNullSafe(True)
    skip_reason = (
        when(~col("op").isin(*OPERATIONS), "unsupported_operation")
        .when(_is_operation("INSERT") & existed_before, "id_taken")
        .when(~_is_operation("INSERT") & ~existed_before, "unknown_customer")
        .when(violates_not_null, "required_column_null")
    )
    is_applied = col("skip_reason").isNull()
    # Wrap each value in a struct to distinguish an explicit null from an unassigned column.
    assignments = {
        f"old_{name}": when(
            is_stored_row | (is_applied & is_assigned[name]), struct(name)
        )
        for name in value_cols
    }

    outcomes = (
        SortedRows.of(
            timeline,
            ["customer_id", asc_nulls_first("change_id")],
            group_by=["customer_id"],
        )
        .look_back(latest={"was_present": exists_after})
        .with_columns({"skip_reason": skip_reason})
        .look_back(latest=assignments)
        .result()
    )
    old_values = {name: col(f"old_{name}")[name] for name in value_cols}
    new_values = {
        name: when(is_assigned[name], col(name)).otherwise(old_values[name])
        for name in value_cols
    }
    return outcomes.filter(~is_stored_row).select(
        "change_id",
        "customer_id",
        "op",
        "changed_at",
        "changed_by",
        "skip_reason",
        when(is_applied & existed_before, _customer_row(old_values)).alias("old_row"),
        when(is_applied & ~_is_operation("DELETE"), _customer_row(new_values)).alias(
            "new_row"
        ),
    )


def _is_operation(operation: str) -> Column:
    return col("op") == operation


def _customer_row(values: dict[str, Column]) -> Column:
    return struct("customer_id", *(value.alias(name) for name, value in values.items()))
