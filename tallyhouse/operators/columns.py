"""Column transformations and summary statistics."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, NumericType

from tallyhouse.functions.numbers import finite, null_to_zero, parse_whole_number


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update columns in rows matching `condition`. As in SQL UPDATE, every expression uses the pre-update values."""
    return df.withColumns(
        {
            name: when(condition, value.cast(df.schema[name].dataType)).otherwise(
                col(name)
            )
            for name, value in assignments.items()
        }
    )


def coerce_numeric(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast columns to bigint, truncating toward zero.

    Null, unparseable and overflowing values become 0. Columns not present in `df` are skipped.
    """

    def cast_to_bigint(name: str) -> Column:
        if isinstance(df.schema[name].dataType, NumericType | BooleanType):
            return col(name).try_cast("bigint")
        return parse_whole_number(col(name).cast("string"))

    return df.withColumns(
        {
            name: null_to_zero(cast_to_bigint(name))
            for name in columns
            if name in df.columns
        }
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of typed summary statistics per numeric column, computed over finite values in a single pass."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            *build_stats_aggregates(col(name).cast("double"))
        )
        for name in columns
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def build_stats_aggregates(value: Column) -> list[Column]:
    """Build count, mean, max, min and sample standard deviation aggregates over a double column's finite values."""
    value = finite(value)
    return [
        count(value).alias("value_count"),
        avg(value).alias("mean_value"),
        F.max(value).alias("max_value"),
        F.min(value).alias("min_value"),
        stddev_samp(value).alias("stddev_value"),
    ]


def union_with_label(
    label_column: str, dfs: Mapping[str, DataFrame] | Iterable[tuple[str, DataFrame]]
) -> DataFrame:
    """Union DataFrames by column name, prepending `label_column` with each input's name. Missing columns are null."""
    named_dfs = dfs.items() if isinstance(dfs, Mapping) else dfs
    labelled_dfs = [
        df.select(lit(name).alias(label_column), "*") for name, df in named_dfs
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_dfs,
    )
