"""Compare two versions of a table. Comparisons are exact and null-safe: null equals null but not an empty string."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    count_if,
    first,
    lit,
    struct,
    when,
)

from tallyhouse.functions.numbers import null_to_zero
from tallyhouse.functions.rows import HASH_PARTS, digest, hash_parts
from tallyhouse.operators.columns import union_with_label

SIDES = ("source", "target")


def union_sides(source: DataFrame, target: DataFrame) -> DataFrame:
    """Union the source and target, prepending a `side` column that identifies each row's origin."""
    return union_with_label("side", zip(SIDES, (source, target), strict=True))


def combine_side_summaries(source: DataFrame, target: DataFrame) -> DataFrame:
    """Combine two single-row summaries into one row with `source` and `target` struct columns."""
    summary = struct(*source.columns)
    return union_sides(source, target).agg(
        *(
            first(when(col("side") == side, summary), ignorenulls=True).alias(side)
            for side in SIDES
        )
    )


def count_rows_by_side(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return one row with the counts `source_rows` and `target_rows`."""
    combined = union_sides(source.select(), target.select())
    return combined.agg(
        *(count_if(col("side") == side).alias(f"{side}_rows") for side in SIDES)
    )


def compare_rows(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Full outer join the tables on a unique key, with each side's non-key columns as a struct (null if absent).

    `kind` is 'missing' (source only), 'extra' (target only), 'changed' or 'equal'.
    """
    values = struct(*(name for name in source.columns if name != key))
    joined = source.select(key, values.alias("source")).join(
        target.select(key, values.alias("target")), key, "full"
    )
    diff_type = (
        when(col("target").isNull(), "missing")
        .when(col("source").isNull(), "extra")
        .when(col("source") != col("target"), "changed")
        .otherwise("equal")
    )
    return joined.select(key, diff_type.alias("kind"), *SIDES)


def diff_rows(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return the keys that are missing, extra or changed in the target, with changed columns and both sides' values."""
    value_columns = [name for name in source.columns if name != key]
    changed_columns = [
        when(~col("source")[name].eqNullSafe(col("target")[name]), name)
        for name in value_columns
    ]
    mismatches = compare_rows(source, target, key).filter(col("kind") != "equal")
    return mismatches.select(
        key,
        "kind",
        when(col("kind") == "changed", concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
        *(
            col(side)[name].alias(f"{side}_{name}")
            for name in value_columns
            for side in SIDES
        ),
    )


def diff_first_rows(
    source: DataFrame, target: DataFrame, key: str, num_rows: int
) -> DataFrame:
    """Run `diff_rows` on the `num_rows` lowest keys of each side, as a spot check that shuffles neither table."""
    return diff_rows(
        source.orderBy(key).limit(num_rows), target.orderBy(key).limit(num_rows), key
    )


def compare_table_checksums(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return one row with each side's row count and checksum, and whether they match. Input rows are not shuffled."""
    return _compare_digests(
        _hash_rows(source, target).agg(*_build_checksum_aggregates())
    )


def count_differences(
    source: DataFrame, target: DataFrame, key: str
) -> tuple[int, int, int]:
    """Return the source and target row counts and the number of differing keys. Skip the join if checksums match."""
    summary = compare_table_checksums(source, target).first()
    diff_count = (
        0
        if summary.matches
        else compare_rows(source, target, key).filter(col("kind") != "equal").count()
    )
    return summary.source_rows, summary.target_rows, diff_count


def compare_bucket_checksums(
    source: DataFrame, target: DataFrame, key: str, bucket_width: int
) -> DataFrame:
    """Compare row counts and checksums per range of `bucket_width` keys, and for the whole table (null `bucket`)."""
    truncated_quotient = call_function("div", col(key), lit(bucket_width))
    bucket = (
        when(col(key) % bucket_width < 0, truncated_quotient - 1)
        .otherwise(truncated_quotient)
        .alias("bucket")
    )
    bucket_sums = (
        _hash_rows(source, target, bucket)
        .groupBy("bucket")
        .agg(*_build_checksum_aggregates())
    )
    table_sums = bucket_sums.agg(*_build_checksum_aggregates())
    return _compare_digests(
        bucket_sums.unionByName(table_sums, allowMissingColumns=True), "bucket"
    )


def _hash_rows(
    source: DataFrame, target: DataFrame, *group_columns: Column
) -> DataFrame:
    """Project each row to `group_columns` plus a count of 1 and its hash parts in side-prefixed columns."""
    parts = [lit(1), *hash_parts(source.columns)]
    source_hashes, target_hashes = (
        df.select(
            *group_columns,
            *(
                part.alias(name)
                for part, name in zip(parts, _get_checksum_columns(side), strict=True)
            ),
        )
        for side, df in zip(SIDES, (source, target), strict=True)
    )
    return source_hashes.unionByName(target_hashes, allowMissingColumns=True)


def _get_checksum_columns(side: str) -> list[str]:
    return [f"{side}_{name}" for name in ("rows", *HASH_PARTS)]


def _build_checksum_aggregates() -> list[Column]:
    return [
        null_to_zero(F.sum(name)).alias(name)
        for side in SIDES
        for name in _get_checksum_columns(side)
    ]


def _compare_digests(hash_sums: DataFrame, *group_columns: str) -> DataFrame:
    digests = []
    for side in SIDES:
        row_count, *part_sums = map(col, _get_checksum_columns(side))
        digests.append(digest(row_count, part_sums).alias(f"{side}_digest"))
    checksums = hash_sums.select(*group_columns, "source_rows", "target_rows", *digests)
    return checksums.withColumn("matches", col("source_digest") == col("target_digest"))
