"""Expressions for name formatting, tokenization and ordered string aggregation."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    left,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substr,
    upper,
    when,
)


def full_name(
    first_name_col: str = "first_name", last_name_col: str = "last_name"
) -> Column:
    """Concatenate the first and last name with a space. Nulls are treated as empty, and the space is always kept."""
    return concat_ws("", first_name_col, lit(" "), last_name_col)


def capitalize(column: str) -> Column:
    """Uppercase the first character and lowercase the rest, including any subsequent words."""
    return concat(upper(left(column, lit(1))), lower(substr(column, lit(2))))


def words(text: Column) -> Column:
    """Tokenize text into runs of Unicode letters and decimal digits, preserving order and case."""
    return regexp_extract_all(text, lit(r"[\p{L}\p{Nd}]+"), 0)


def join_sorted(
    value: Column,
    separator: str = ", ",
    *,
    by: Column | None = None,
    distinct: bool = False
) -> Column:
    """Aggregate function: concatenate non-null values, sorted by value or `by`. Return null if there are none."""
    collect = collect_set if distinct else collect_list
    if by is None:
        values = sort_array(collect(value))
    else:
        values = sort_array(
            collect(when(value.isNotNull(), struct(by, value.alias("value"))))
        )["value"]
    return when(size(values) > 0, array_join(values.cast("array<string>"), separator))
