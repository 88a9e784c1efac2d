"""Exact monetary arithmetic and lenient numeric parsing of external input."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    isnan,
    length,
    lit,
    ltrim,
    nullif,
    regexp_extract,
    rpad,
    try_divide,
    when,
)

MONEY_TYPE = "decimal(38,2)"

# Matches a decimal number with an optional sign, fraction, exponent and surrounding spaces.
_NUMBER_PATTERN = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_NUMBER_PARTS_PATTERN = r"^ *([+-]?)([0-9]*)\.?([0-9]*)[eE]?([+-]?[0-9]*)"

_BIGINT_DIGITS = 19


def to_cents(amount_col: str) -> Column:
    """Convert an amount with two decimal places to integer cents, which sum exactly and far faster than wide decimals."""
    return (col(amount_col) * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to `MONEY_TYPE`."""
    return (cents.cast("decimal(19,0)") * lit(Decimal("0.01"))).cast(MONEY_TYPE)


def sum_money(amount_col: str) -> Column:
    """Aggregate function: return the exact sum of amounts too large to sum as integer cents."""
    return F.sum(col(amount_col).cast("decimal(28,2)"))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def mean(total: Column, count: Column) -> Column:
    """Divide an exact total by its count, returning a double, or null if there are no values."""
    return try_divide(total.cast("double"), count)


def rounded_mean(total: Column, count: Column, scale: int) -> Column:
    """Return the mean amount rounded half away from zero to `scale` decimal places, or null if there are no values.

    Uses integer division because `avg` loses precision before its result can be rounded.
    """
    scaled_total = F.abs(total) * 10**scale
    rounded = call_function("div", 2 * scaled_total + count, 2 * nullif(count, lit(0)))
    signed = when(total < 0, -rounded).otherwise(rounded)
    return signed.cast("decimal(19,0)") * lit(Decimal(1).scaleb(-scale))


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return when(~isnan(value), value)


def is_number(text: Column) -> Column:
    """Return whether the string represents a finite decimal number."""
    return text.rlike(_NUMBER_PATTERN)


def parse_decimal(text: Column, decimal_type: str) -> Column:
    """Parse a string as a decimal, rounding half away from zero. Return null on invalid input or overflow.

    Near-zero values in scientific notation short-circuit to 0, because rescaling `1e-999999999` would stall a task.
    """
    has_exponent = text.contains("e") | text.contains("E")
    is_near_zero = (
        has_exponent & is_number(text) & (F.abs(text.try_cast("double")) < 1e-40)
    )
    return when(is_near_zero, lit(0).cast(decimal_type)).otherwise(
        text.try_cast(decimal_type)
    )


def parse_whole_number(text: Column) -> Column:
    """Parse a string as a bigint, truncating toward zero. Return null on invalid input or 64-bit overflow."""
    # Shift the decimal point and truncate as a string, since any cast would round up a long run of nines.
    sign, integer_part, fraction, exponent = (
        regexp_extract(text, _NUMBER_PARTS_PATTERN, group) for group in range(1, 5)
    )
    digits = ltrim(concat(integer_part, fraction), lit("0"))
    int_length = (
        length(digits) - length(fraction) + null_to_zero(exponent.try_cast("double"))
    )
    truncated = concat(sign, rpad(digits, int_length.cast("int"), lit("0"))).try_cast(
        "bigint"
    )
    return when(
        is_number(text),
        when((digits == "") | (int_length <= 0), 0).when(
            int_length <= _BIGINT_DIGITS, truncated
        ),
    )
