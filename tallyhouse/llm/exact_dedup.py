"""Exact deduplication using a tree merge of sorted digest runs, implemented entirely in Spark SQL.

Each input partition produces one run of digests. Every round merges `fan_in` adjacent runs, as in a binomial tree,
and aggregates equal entries into a minimum ID and a count. Merged runs are range-partitioned by digest across as many
tasks as their inputs used, so parallelism is preserved up to the root. The text itself is never shuffled.

To guard against hash collisions, two entries are equal only if their SHA-256 digest, text length and a second,
independent hash all match.
"""

import math
from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    conv,
    floor,
    lit,
    octet_length,
    sha2,
    shiftright,
    spark_partition_id,
    struct,
    substring,
    xxhash64,
)

from tallyhouse.llm.selection import deduplicate_by_id, exclude_ids
from tallyhouse.llm.text import ascii_lower, or_empty
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.plans.scratch import pin, checkpoint_with_metrics
from tallyhouse.plans.sizes import get_shuffle_partitions

# The merge keeps the minimum rank. Bitwise NOT reverses the ID order and is its own inverse.
_RANK_FUNCTIONS = {"smallest": lambda ids: ids, "largest": bitwise_not}


def find_exact_duplicate_groups(
    docs: DataFrame,
    *,
    keep: Literal["smallest", "largest"] = "smallest",
    normalize: Callable[[Column], Column] = ascii_lower,
    fan_in: int = 8,
) -> DataFrame:
    """Group documents whose `text` is identical after `normalize`, treating null as an empty string.

    Returns one row per input row with `doc_id`, `keep_id` (the group's smallest or largest `doc_id`), `group_size`
    (row count), a `kept` flag and the `text_sha256` of the normalized text. Duplicate rows are each reported. Rows
    with a null `doc_id` are excluded, and other columns are not read. Texts are hashed in full regardless of length.
    Empty input returns no rows.
    """
    if fan_in < 2:
        raise ValueError("A merge needs at least two runs.")
    rank_fn = _RANK_FUNCTIONS[keep]
    texts = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", normalize(or_empty("text")).alias("text")
    )
    digests = texts.select(
        "doc_id",
        _text_fingerprint(col("text")).alias("entry"),
        spark_partition_id().alias("run"),
    )
    digests, metrics = checkpoint_with_metrics(digests, last_run=F.max("run"))

    leaves = digests.select(
        "run",
        "entry",
        rank_fn(col("doc_id")).alias("rank"),
        lit(1).cast("bigint").alias("rows"),
    )
    runs = _aggregate_entries(leaves, "run")
    num_runs = (metrics["last_run"] or 0) + 1
    while num_runs > 1:
        num_runs = math.ceil(num_runs / fan_in)
        runs = _merge_round(
            runs.withColumn("run", floor(col("run") / fan_in)), num_runs
        )

    duplicates = pin(
        runs.filter(col("rows") > 1).select(
            "entry", rank_fn(col("rank")).alias("keep_id"), "rows"
        )
    )
    keep_id = coalesce("keep_id", "doc_id")
    return skew_aware_join(digests, duplicates, "entry", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("rows", lit(1)).alias("group_size"),
        (col("doc_id") == keep_id).alias("kept"),
        col("entry.digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, *, keep: Literal["smallest", "largest"] = "smallest"
) -> DataFrame:
    """Keep one unmodified row per duplicate group, even if that row repeats. Rows with a null `doc_id` are kept."""
    groups = pin(
        find_exact_duplicate_groups(docs, keep=keep)
        .filter(col("group_size") > 1)
        .select("doc_id", "kept")
    )
    return deduplicate_by_id(
        exclude_ids(docs, groups.filter(~col("kept"))), groups.filter("kept")
    )


def _text_fingerprint(text: Column) -> Column:
    return struct(
        _digest(text).alias("digest"),
        octet_length(text).alias("size"),
        xxhash64(text).alias("check"),
    )


def _digest(text: Column) -> Column:
    return sha2(text, 256)


def _merge_round(entries: DataFrame, num_runs: int) -> DataFrame:
    """Repartition entries by their new run and digest range, then merge each partition in digest order."""
    tasks_per_run = math.ceil(get_shuffle_partitions(entries) / num_runs)
    leading_bits = conv(substring("entry.digest", 1, 8), 16, 10).cast("bigint")
    task_id = (
        col("run") * tasks_per_run + shiftright(leading_bits * tasks_per_run, 32)
    ).cast("int")
    repartitioned = entries.withColumn("task", task_id).repartitionById(
        num_runs * tasks_per_run, "task"
    )
    return _aggregate_entries(
        repartitioned.sortWithinPartitions("task", "run", "entry"), "task", "run"
    )


def _aggregate_entries(entries: DataFrame, *group_cols: str) -> DataFrame:
    # Hash aggregation does not support min over a struct, so Spark uses sort-based aggregation instead.
    min_rank = F.min(struct("rank"))["rank"]
    return entries.groupBy(*group_cols, "entry").agg(
        min_rank.alias("rank"), F.sum("rows").alias("rows")
    )
