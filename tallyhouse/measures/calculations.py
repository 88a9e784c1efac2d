"""Summary statistics and element-wise calculations on a numeric column."""

import math
from collections.abc import Callable, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, pandas_udf

from tallyhouse.operators.columns import build_stats_aggregates

Calculation = Callable[[Column], Column]

POWERS: Mapping[str, Calculation] = {
    "squared": lambda value: value * value,
    "cubed": lambda value: value * value * value,
}


def apply_calculations(
    df: DataFrame, column: str, calculations: Mapping[str, Calculation]
) -> DataFrame:
    """Apply each named calculation to `column` and add the result as a column with that name."""
    return df.withColumns(
        {name: calculation(col(column)) for name, calculation in calculations.items()}
    )


def make_pandas_calculation(
    func: Callable[[pd.Series], pd.Series], return_type: str = "double"
) -> Calculation:
    """Wrap `func` in a pandas UDF, for logic Spark's built-ins cannot express. It runs in Python on Arrow batches."""
    return pandas_udf(func, return_type)


def compute_group_statistics(
    df: DataFrame, group_column: str, value_column: str
) -> DataFrame:
    """Return each group's row count and the count, mean, min, max and sample standard deviation of its finite values."""
    grouped = df.groupBy(col(group_column).alias("category"))
    return grouped.agg(
        count("*").alias("row_count"), *build_stats_aggregates(col(value_column))
    )


def count_squares_above(df: DataFrame, column: str, bound: int) -> DataFrame:
    """Return one row with the total row count (`ids`) and the count of values whose square exceeds `bound` (`above`).

    Values are compared with the integer square root of `bound`, which is exact even when squaring would overflow.
    """
    root = math.isqrt(bound) if bound >= 0 else -1
    return df.agg(
        count("*").alias("ids"),
        count_if(~col(column).between(-root, root)).alias("above"),
    )
