"""Lightweight monitoring queries for an orders table and its replication progress."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    max_by,
    struct,
    when,
)

from tallyhouse.functions.numbers import mean, sum_money
from tallyhouse.functions.times import (
    day_of,
    timestamp_literal,
    format_month,
    seconds_between,
)
from tallyhouse.operators.compare import SIDES, union_sides, combine_side_summaries
from tallyhouse.operators.ranking import top_k
from tallyhouse.sources.literals import from_rows

# Replication lag below this threshold is considered healthy.
HEALTHY_LAG_SECONDS = 1

_APPROX_DISTINCT_RSD = 0.01


def compute_daily_stats(orders: DataFrame) -> DataFrame:
    """Return the order count, total and mean amount per day, newest first. Null dates form a single group."""
    daily_stats = orders.groupBy(day_of("created_at").alias("order_date")).agg(
        count("*").alias("order_count"),
        sum_money("amount").alias("total_amount"),
        mean(sum_money("amount"), count("amount")).alias("avg_amount"),
    )
    return daily_stats.orderBy(desc("order_date"))


def filter_recent_orders(
    orders: DataFrame, as_of: datetime, lookback: timedelta
) -> DataFrame:
    """Return orders created after `as_of - lookback`. There is no upper bound, so orders after `as_of` are included."""
    return orders.filter(col("created_at") > timestamp_literal(as_of - lookback))


def get_latest_orders(source: DataFrame, target: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` orders with the highest IDs on each side."""
    return union_sides(*(top_k(df, [desc("order_id")], n) for df in (source, target)))


def build_lag_columns(
    source_latest_ts: Column, target_latest_ts: Column
) -> list[Column]:
    """Build `lag_seconds` (how far the target's latest order is behind the source's) and its `lag_grade`."""
    seconds = seconds_between(target_latest_ts, source_latest_ts)
    grade = (
        when(seconds == 0, "zero")
        .when(seconds < HEALTHY_LAG_SECONDS, "ok")
        .when(seconds.isNotNull(), "lagging")
    )
    return [seconds.alias("lag_seconds"), grade.alias("lag_grade")]


def summarize_load(orders: DataFrame) -> DataFrame:
    """Return one row with the row count, the min and max `created_at`, and the latest order's customer name."""
    sort_key = when(col("created_at").isNotNull(), struct("created_at", "order_id"))
    return orders.agg(
        count("*").alias("rows"),
        F.min("created_at").alias("oldest"),
        F.max("created_at").alias("newest"),
        max_by("customer_name", sort_key).alias("latest_name"),
    )


def compute_sync_status(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return one row with each side's `summarize_load` metrics, whether row counts match, and the replication lag."""
    row_count_diff = col("source.rows") - col("target.rows")
    return combine_side_summaries(
        summarize_load(source), summarize_load(target)
    ).select(
        *(col(side)["rows"].alias(f"{side}_rows") for side in SIDES),
        row_count_diff.alias("difference"),
        (row_count_diff == 0).alias("in_sync"),
        *(
            col(side)[name].alias(f"{side}_{name}")
            for side in SIDES
            for name in ("oldest", "newest", "latest_name")
        ),
        *build_lag_columns(col("source.newest"), col("target.newest")),
    )


def estimate_distinct_customers(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return each side's exact row count and approximate distinct customer count, per month and for period 'all'.

    Only HyperLogLog sketches are shuffled. The standard error is 1%, and identical name sets give identical estimates.
    """
    month = coalesce(format_month("created_at"), lit("unknown"))
    orders_by_period = union_sides(source, target).withColumn(
        "period", explode(array(month, lit("all")))
    )
    placeholder_rows = from_rows(
        source.sparkSession,
        [(side, "all") for side in SIDES],
        "side string, period string",
    )
    return (
        orders_by_period.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("side", "period")
        .agg(
            count("order_id").alias("row_count"),
            approx_count_distinct("customer_name", _APPROX_DISTINCT_RSD).alias(
                "customers"
            ),
        )
    )
