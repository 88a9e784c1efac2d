"""Validation of a migrated orders table against its source."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.functions.numbers import null_to_zero, rounded_mean, sum_money
from tallyhouse.functions.rows import HASH_PARTS, digest, hash_parts
from tallyhouse.functions.times import day_of, seconds_between
from tallyhouse.operators.compare import SIDES, combine_side_summaries
from tallyhouse.sources.stored import store_table

SAMPLE_ROWS = 5

_NUMERIC_CHECKS = (
    "total_count",
    "total_amount",
    "avg_amount",
    "max_amount",
    "min_amount",
    "days_with_orders",
    "customer_count",
)
_TIMESTAMP_CHECKS = ("oldest", "newest")
_CONTENT_CHECKS = ("checksum", "sample")

_REPORT_TYPES = {
    "source_number": "decimal(38,6)",
    "target_number": "decimal(38,6)",
    "source_time": "timestamp_ntz",
    "target_time": "timestamp_ntz",
    "matches": "boolean",
}


class ValidationFailedError(RuntimeError):
    """Raised when the target differs from the source. `report` holds the persisted validation report."""

    def __init__(self, failed_checks: list[str], report: DataFrame):
        super().__init__(
            f"The target differs from the source in: {', '.join(failed_checks)}"
        )
        self.report = report


def validate(source: DataFrame, target: DataFrame, report_path: str) -> DataFrame:
    """Write the validation report and return it, or raise `ValidationFailedError` if any check fails."""
    report = store_table(build_validation_report(source, target), report_path)
    failures = report.filter(~col("matches") & (col("check_name") != "verdict"))
    if failed_checks := [row.check_name for row in failures.collect()]:
        raise ValidationFailedError(failed_checks, report)
    return report


def build_validation_report(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return one row per check: nine metrics, the checksum, the row sample, the lag, and a verdict that excludes lag.

    All checks run as one query over the files listed when each table was opened, so they see a consistent snapshot.
    """
    matches = {
        name: col("source")[name].eqNullSafe(col("target")[name])
        for name in _NUMERIC_CHECKS + _TIMESTAMP_CHECKS + _CONTENT_CHECKS
    }

    def get_side_values(name: str, suffix: str) -> dict[str, Column]:
        return {f"{side}_{suffix}": col(side)[name] for side in SIDES}

    checks = [
        *(
            _check(name, matches=matches[name], **get_side_values(name, "number"))
            for name in _NUMERIC_CHECKS
        ),
        *(
            _check(name, matches=matches[name], **get_side_values(name, "time"))
            for name in _TIMESTAMP_CHECKS
        ),
        *(_check(name, matches=matches[name]) for name in _CONTENT_CHECKS),
        _check(
            "lag_seconds",
            source_number=seconds_between(col("target.newest"), col("source.newest")),
        ),
        _check("verdict", matches=reduce(and_, matches.values())),
    ]
    sample_filter = _build_sample_filter(source)
    return combine_side_summaries(
        _profile_orders(source, sample_filter), _profile_orders(target, sample_filter)
    ).select(inline(array(*checks)))


def _build_sample_filter(source: DataFrame) -> Column:
    """Build a predicate for IDs up to the source's last sampled ID, or for all rows if it has fewer than `SAMPLE_ROWS`.

    Both sides have the same first rows if and only if they match under this filter. Only the source's key column
    needs an extra scan, and the sample is checksummed in the same pass as the other rows.
    """
    sample_ids = source.select("order_id").orderBy("order_id").limit(SAMPLE_ROWS)
    max_sample_id = sample_ids.agg(
        when(count("*") == SAMPLE_ROWS, F.max("order_id"))
    ).scalar()
    return coalesce(col("order_id") <= max_sample_id, lit(True))


def _check(name: str, **fields: Column) -> Column:
    typed_fields = [
        fields.get(column, lit(None)).cast(data_type).alias(column)
        for column, data_type in _REPORT_TYPES.items()
    ]
    return struct(lit(name).alias("check_name"), *typed_fields)


def _profile_orders(orders: DataFrame, sample_filter: Column) -> DataFrame:
    """Return one row with a column per check. Pre-aggregating by day avoids a distinct count of days."""
    daily_stats = (
        orders.select(
            "amount",
            "created_at",
            sample_filter.alias("sampled"),
            *hash_parts(orders.columns),
        )
        .groupBy(day_of("created_at").alias("day"))
        .agg(
            count("*").alias("rows"),
            count("amount").alias("amounts"),
            sum_money("amount").alias("total"),
            F.max("amount").alias("highest"),
            F.min("amount").alias("lowest"),
            F.min("created_at").alias("oldest"),
            F.max("created_at").alias("newest"),
            *(F.sum(part).alias(part) for part in HASH_PARTS),
            *(
                F.sum(when(col("sampled"), col(part))).alias(f"sampled_{part}")
                for part in HASH_PARTS
            ),
        )
    )
    metrics = daily_stats.agg(
        null_to_zero(F.sum("rows")).alias("total_count"),
        null_to_zero(F.sum("total")).alias("total_amount"),
        null_to_zero(rounded_mean(F.sum("total"), F.sum("amounts"), 6)).alias(
            "avg_amount"
        ),
        null_to_zero(F.max("highest")).alias("max_amount"),
        null_to_zero(F.min("lowest")).alias("min_amount"),
        count("day").alias("days_with_orders"),
        F.min("oldest").alias("oldest"),
        F.max("newest").alias("newest"),
        digest(F.sum("rows"), [F.sum(part) for part in HASH_PARTS]).alias("checksum"),
        array(*(F.sum(f"sampled_{part}") for part in HASH_PARTS)).alias("sample"),
    )
    return metrics.withColumn(
        "customer_count", orders.agg(count_distinct("customer_name")).scalar()
    )
