"""The checks that a database makes on every write, as jobs that list the offending rows."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, char_length, col, count, inline, lit, struct

from tallyhouse.operators.joins import skew_aware_join


class DuplicateKeyError(ValueError):
    """Rows that must be unique on a key are not."""


@dataclass(frozen=True)
class Rule:
    """A named condition under which a column's value is wrong. Null passes every rule but `not_null`."""

    column: str
    name: str
    broken: Column


def not_null(column: str, when: Column | None = None) -> Rule:
    """The column is required, in all rows or only in those that meet a condition."""
    missing = col(column).isNull()
    return Rule(column, "not_null", missing if when is None else when & missing)


def one_of(column: str, allowed: Collection[str]) -> Rule:
    """The value is exactly one of those allowed."""
    return Rule(column, "enum", ~col(column).isin(*allowed))


def in_range(column: str, low: float, high: float) -> Rule:
    """The value lies between the limits, both included."""
    return Rule(column, "range", ~col(column).between(low, high))


def max_length(column: str, characters: int) -> Rule:
    """The text has at most this many characters."""
    return Rule(column, "too_long", char_length(column) > characters)


def fits_type(column: str, data_type: str) -> Rule:
    """The number can be stored as the given type."""
    return Rule(
        column,
        "overflow",
        col(column).isNotNull() & col(column).try_cast(data_type).isNull(),
    )


def find_violations(df: DataFrame, row_id: str, rules: Sequence[Rule]) -> DataFrame:
    """One row per row and broken rule, found in a single pass: `row_id`, `column_name`, `rule` and `bad_value`."""
    findings = [
        F.when(
            rule.broken,
            struct(
                lit(rule.column).alias("column_name"),
                lit(rule.name).alias("rule"),
                col(rule.column).cast("string").alias("bad_value"),
            ),
        )
        for rule in rules
    ]
    return df.select(col(row_id).alias("row_id"), inline(array(*findings))).filter(
        col("rule").isNotNull()
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys that occur more than once, with their `copies`. As in SQL, a key with a null is never a duplicate."""
    counted = (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(count("*").alias("copies"))
    )
    return counted.filter(col("copies") > 1)


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise `DuplicateKeyError`, with an example, if a key occurs more than once."""
    if example := find_duplicate_keys(df, keys).first():
        raise DuplicateKeyError(
            f"Key ({', '.join(keys)}) is not unique: {example.asDict()}"
        )


def find_orphan_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """The child rows whose non-null foreign key no parent row has."""
    return skew_aware_join(
        child.filter(col(key).isNotNull()), parent.select(key), key, "left_anti"
    )
