"""Row numbering, ranking and top-k selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, lit, row_number

from tallyhouse.functions.numbers import null_to_zero
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.ordered import SortedRows
from tallyhouse.plans.scratch import checkpoint_with_metrics

SortOrder = Sequence[Column | str]


def add_row_numbers(
    df: DataFrame, order_by: SortOrder, name: str = "position", start: int = 1
) -> DataFrame:
    """Add a global row number to a table of any size."""
    return SortedRows.of(df, order_by).numbered(name, start).result()


def add_row_numbers_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, name: str = "position"
) -> DataFrame:
    """Add a 1-based row number within each group, for groups of any size."""
    preceding_counts = SortedRows.of(df, [*keys, *order_by], group_by=keys).look_back(
        sums={name: lit(1)}
    )
    return preceding_counts.with_columns({name: col(name) + 1}).result()


def add_position_and_rank(
    df: DataFrame, measure: str, order_by: SortOrder, rank_name: str
) -> DataFrame:
    """Add each row's `position` and rank. Rows with an equal `measure` share a rank.

    `order_by` must start with the measure, followed by the tiebreakers.
    """
    return (
        SortedRows.of(df, order_by, group_by=[measure])
        .look_back(sums={rank_name: lit(1)})
        .numbered("position")
        .with_columns({rank_name: col("position") - col(rank_name)})
        .result()
    )


def add_value_ranks(df: DataFrame, measure: str, sort_expr: Column) -> DataFrame:
    """Add `ranking`, `dense_ranking` and `percent_ranking` for one measure, ordered by `sort_expr`.

    Only the distinct values are sorted; their ranks are then joined back to the rows.
    """
    histogram = df.groupBy(measure).agg(count("*").alias("_rows"))
    preceding_counts = SortedRows.of(histogram, [sort_expr]).look_back(
        sums={"_ahead": col("_rows"), "_values": lit(1)}
    )
    preceding_counts, metrics = checkpoint_with_metrics(
        preceding_counts.result(), rows=null_to_zero(F.sum("_rows"))
    )
    return skew_aware_join(
        df, preceding_counts.drop("_rows"), measure, match_nulls=True
    ).select(
        *df.columns,
        (col("_ahead") + 1).alias("ranking"),
        (col("_values") + 1).alias("dense_ranking"),
        (col("_ahead") / max(metrics["rows"] - 1, 1)).alias("percent_ranking"),
    )


def add_summary_positions(summary: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add `position` to a low-cardinality summary, such as one row per category or hour of the day.

    This runs in a single task. Use `add_row_numbers` for results that grow with the data.
    """
    return summary.withColumn("position", row_number().over(Window.orderBy(*order_by)))


def top_k(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the top `k` rows with `position` as the first column. Each task emits only its local top `k`."""
    return add_summary_positions(df.orderBy(*order_by).limit(k), order_by).select(
        "position", *df.columns
    )


def top_k_with_ties(df: DataFrame, measure: str, k: int) -> DataFrame:
    """Return rows ranked `k` or better by non-null `measure`, descending, with `ranking` and `dense_ranking`.

    Ranks are computed on the `k` highest distinct values, so any number of rows may tie.
    """
    window = Window.orderBy(desc(measure))
    top_values = df.groupBy(measure).count().orderBy(desc(measure)).limit(k)
    ranks = top_values.select(
        measure,
        (F.sum("count").over(window) - col("count") + 1).alias("ranking"),
        row_number().over(window).alias("dense_ranking"),
    )
    ranks = ranks.filter(col("ranking") <= k).withColumn(
        "ranking", col("ranking").cast("int")
    )
    return df.join(broadcast(ranks), measure).select(
        *df.columns, "ranking", "dense_ranking"
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the top `k` rows per group with their `position`. Spark applies the group limit before the shuffle."""
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)


def flag_top_k(
    df: DataFrame, key: str, order_by: SortOrder, k: int, name: str
) -> DataFrame:
    """Add a boolean column that is true for the top `k` rows. `key` must be unique."""
    top_keys = df.orderBy(*order_by).limit(k).select(key, lit(True).alias(name))
    return df.join(broadcast(top_keys), key, "left").select(
        *df.columns, col(name).isNotNull().alias(name)
    )
