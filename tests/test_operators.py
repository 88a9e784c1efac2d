"""Test operators against naive reference implementations, using skewed data where one key has a third of the rows."""

import random
from collections import Counter
from decimal import Decimal
from itertools import islice

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    dense_rank,
    desc,
    floor,
    last,
    lit,
    percent_rank,
    rank,
    row_number,
    spark_partition_id,
    when,
)

from tallyhouse.operators import (
    columns,
    compare,
    constraints,
    graphs,
    joins,
    partitions,
    ranking,
)
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.keys import get_first_per_key, get_latest_per_key
from tallyhouse.operators.ordered import SortedRows
from tallyhouse.sources.literals import from_rows
from tests.comparing import sort_rows, get_physical_plan, collect_sorted_rows
from tests.tables import settings as session_settings

few_examples = settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where key 0 and the null key each have a third of the rows and `value` is mostly null."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 500)
    value = when(col("id") % 7_001 == 9, col("id"))
    return spark.range(0, 30_000, 1, 16).select(
        "id", key.alias("key"), value.alias("value")
    )


def largest_partition_fraction(df):
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_look_back_matches_window_when_hot_keys_span_partitions(skewed, as_if_large):
    actual = SortedRows.of(skewed, ["key", "id"], group_by=["key"]).look_back(
        sums={"total": col("id")}, latest={"last": col("value")}
    )
    preceding = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = skewed.select(
        "*",
        coalesce(F.sum("id").over(preceding), lit(0)),
        last("value", True).over(preceding),
    )
    assert collect_sorted_rows(actual.result()) == collect_sorted_rows(expected)
    assert largest_partition_fraction(actual.result()) < 0.25


def test_row_numbers_and_ranks_match_global_windows(skewed, as_if_large):
    key_window = Window.orderBy(desc("key"))
    position = row_number().over(Window.orderBy(desc("key"), "id"))

    ranked = ranking.add_position_and_rank(skewed, "key", [desc("key"), "id"], "rank")
    assert collect_sorted_rows(ranked) == collect_sorted_rows(
        skewed.select("*", rank().over(key_window), position)
    )

    ranks = [rank_fn().over(key_window) for rank_fn in (rank, dense_rank, percent_rank)]
    assert collect_sorted_rows(
        ranking.add_value_ranks(skewed, "key", desc("key"))
    ) == collect_sorted_rows(skewed.select("*", *ranks))


def test_ranking_handles_single_row_and_empty_input(spark):
    assert collect_sorted_rows(
        ranking.add_value_ranks(spark.range(1), "id", asc("id"))
    ) == [(0, 1, 1, 0.0)]
    assert collect_sorted_rows(ranking.add_row_numbers(spark.range(0), ["id"])) == []


def test_top_k_handles_ties_at_cutoff(spark):
    scores = from_rows(spark, enumerate([9, 7, 7, 7, 5]), "id int, score int")
    order_by = [desc("score"), "id"]
    assert collect_sorted_rows(ranking.top_k(scores, order_by, 2)) == [
        (1, 0, 9),
        (2, 1, 7),
    ]
    assert collect_sorted_rows(ranking.top_k_with_ties(scores, "score", 4)) == [
        (0, 9, 1, 1),
        *((n, 7, 2, 2) for n in (1, 2, 3)),
    ]
    assert [
        row[2]
        for row in collect_sorted_rows(
            ranking.flag_top_k(scores, "id", order_by, 2, "top")
        )
    ] == [True] * 2 + [False] * 3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_standard_join(spark, skewed, as_if_large, how):
    dimension = spark.range(0, 500, 2).select(
        col("id").cast("int").alias("key"), (col("id") + 1).alias("label")
    )
    actual = skew_aware_join(skewed, dimension, "key", how)
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        skewed.join(dimension, "key", how).select(*actual.columns)
    )


def test_skew_aware_join_salts_all_hot_keys_with_many_shuffle_partitions(
    spark, as_if_large
):
    facts = spark.range(0, 900_000, 1, 4).select((col("id") % 300).alias("key"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        salt_counts = joins._estimate_salt_counts(facts, "key")
        assert "_salt" in get_physical_plan(
            skew_aware_join(facts, spark.range(300).toDF("key"), "key")
        )
    assert (
        spark.range(300)
        .filter(joins._build_salt_count_column(col("id"), salt_counts) > 1)
        .count()
        == 300
    )


def test_skew_aware_join_distributes_identical_hot_key_rows(spark, as_if_large):
    duplicates = spark.range(0, 20_000, 1, 32).select(
        floor(col("id") / 1e9).alias("key")
    )
    joined = skew_aware_join(duplicates, spark.range(10).toDF("key"), "key")
    assert joined.count() == 20_000
    assert largest_partition_fraction(joined) < 0.34


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: skew_aware_join(
            df.distinct(), df.sparkSession.range(500).toDF("key"), "key", "left"
        ),
        lambda df: ranking.add_row_numbers_per_group(df, ["key"], ["id"]),
    ],
    ids=["salted join", "numbering"],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, skewed, as_if_large, operator
):
    row_iterator = map(tuple, operator(skewed).toLocalIterator())
    first_half = list(islice(row_iterator, 15_000))
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sort_rows([*first_half, *row_iterator]) == collect_sorted_rows(
        operator(skewed)
    )


def test_hot_key_requires_tenth_of_partition_and_minimum_row_count(spark, as_if_large):
    def find_hot_keys(num_rows):
        percent = col("id") * 100 / num_rows
        key = when(percent < 2, -1).when(percent < 2.8, -2).otherwise(col("id"))
        keys = spark.range(num_rows).select(key.alias("key"))
        return collect_sorted_rows(
            keys.filter(partitions.is_hot_key(keys, "key")).distinct()
        )

    with session_settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        assert find_hot_keys(3_000_000) == [(-1,)]
        assert find_hot_keys(100_000) == []


def test_first_and_latest_per_key_preserve_entire_rows(spark):
    rows = [("k", 2, None), ("k", 1, "a"), ("k", None, "b"), (None, 1, "c")]
    df = from_rows(spark, rows, "k string, n int, v string")
    assert collect_sorted_rows(get_first_per_key(df, ["k"], ["n"])) == sort_rows(
        [("k", None, "b"), (None, 1, "c")]
    )
    assert collect_sorted_rows(get_latest_per_key(df, ["k"], ["n"])) == sort_rows(
        [("k", 2, None), (None, 1, "c")]
    )


def test_long_and_merging_chains_resolve_to_terminal_node(spark):
    links = [(n, n + 1 if n < 99 else None, -n) for n in range(100)] + [
        (200, 98, 0),
        (300, None, 7),
    ]
    resolved = graphs.resolve_chains(
        from_rows(spark, links, "node bigint, next bigint, value bigint")
    )
    assert collect_sorted_rows(resolved) == sort_rows(
        [(n, -99, 100 - n) for n in range(100)] + [(200, -99, 3), (300, 7, 1)]
    )


def test_connected_components_of_shuffled_path_star_and_self_loop(spark):
    path = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    labels = graphs.connected_components(from_rows(spark, edges, "a bigint, b bigint"))
    assert collect_sorted_rows(labels) == sort_rows(
        [(n, 0) for n in range(1, 200)] + [(n, 500) for n in (*range(501, 600), 999)]
    )


def test_update_where_evaluates_assignments_against_original_row(spark):
    df = from_rows(spark, [(1, 2), (None, 5)], "a int, b int")
    swapped = columns.update_where(df, col("a") == 1, {"a": col("b"), "b": col("a")})
    assert collect_sorted_rows(swapped) == sort_rows([(2, 1), (None, 5)])


def test_coerce_numeric_handles_doubles_and_decimals(spark):
    rows = [(-4.99, Decimal("4.99")), (float("nan"), None), (1e30, Decimal(0))]
    coerced = columns.coerce_numeric(
        from_rows(spark, rows, "a double, b decimal(4,2)"), ["a", "b", "absent"]
    )
    assert collect_sorted_rows(coerced) == [(-4, 4), (0, 0), (0, 0)]


def test_length_and_overflow_constraints_allow_nulls(spark):
    df = from_rows(
        spark,
        [(1, "ééé", 99.994), (2, "abcd", 99.995), (3, None, None)],
        "id int, s string, x double",
    )
    rules = [constraints.max_length("s", 3), constraints.fits_type("x", "decimal(4,2)")]
    assert collect_sorted_rows(constraints.find_violations(df, "id", rules)) == [
        (2, "s", "too_long", "abcd"),
        (2, "x", "overflow", "99.995"),
    ]


@pytest.mark.parametrize(
    "drifted",
    [
        [(1, "ab", "c"), (2, None, "x"), (2, None, "x"), (2, None, "x")],
        [(1, "a", "bc"), (2, None, "x")],
        [(1, "ab", "c"), (2, "", "x")],
        [(1, "ab", "c"), (2, "x", None)],
        [(1, "ab", "x"), (2, None, "c")],
        [],
    ],
    ids=[
        "repeated row",
        "moved character",
        "empty for null",
        "moved value",
        "swapped between rows",
        "no rows",
    ],
)
def test_checksum_detects_drift(spark, drifted):
    schema = "id int, a string, b string"
    original = from_rows(spark, [(1, "ab", "c"), (2, None, "x")], schema)
    assert (
        not compare.compare_table_checksums(original, from_rows(spark, drifted, schema))
        .first()
        .matches
    )


@few_examples
@given(
    rows=st.lists(
        st.tuples(st.integers(-500, 500), st.none() | st.text(max_size=3)), max_size=20
    )
)
def test_checksum_ignores_row_order_and_partitioning(spark, rows):
    source, target = (
        from_rows(spark, data, "id bigint, a string") for data in (rows, rows[::-1])
    )
    buckets = compare.compare_bucket_checksums(
        source, target.repartition(3), "id", 100
    ).collect()
    assert all(bucket.matches for bucket in buckets)
    assert {row.bucket: row.source_rows for row in buckets} == {
        **Counter(n // 100 for n, _ in rows),
        None: len(rows),
    }


def test_diff_first_rows_ignores_rows_beyond_limit(spark):
    source = spark.range(10).withColumn("x", lit(1))
    target = source.withColumn("x", when(col("id") != 6, 1))
    assert compare.diff_first_rows(source, target, "id", 6).isEmpty()
    assert collect_sorted_rows(compare.diff_first_rows(source, target, "id", 7)) == [
        (6, "changed", "x", 1, None)
    ]


def test_partition_sizes_match_actual_shuffle(skewed):
    filtered = skewed.filter("key < 3")
    shuffle_sizes = dict(
        filtered.repartition(6, "key").groupBy(spark_partition_id()).count().collect()
    )
    assert dict(partitions.compute_partition_sizes(filtered, 6, "key").collect()) == {
        n: shuffle_sizes.get(n, 0) for n in range(6)
    }


def test_cached_unpersists_on_context_exit(spark):
    with partitions.cached(spark.range(3)) as df:
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory
