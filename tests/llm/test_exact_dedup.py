import random
import re
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import exact_dedup
from tallyhouse.llm.duckdb_sql import EXACT_DUPLICATES
from tallyhouse.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
)
from tallyhouse.llm.queries import exact_duplicates
from tests.comparing import (
    assert_matches_sql,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns


def test_corpus_duplicate_groups_match_sql(spark, data_dir):
    assert_matches_sql(exact_duplicates(spark, data_dir), data_dir, EXACT_DUPLICATES)


def test_handles_edge_case_texts_extreme_ids_duplicates_and_conflicting_columns(
    spark, as_if_large, out
):
    extra_rows = [(-(2**63), "X"), (2**63 - 1, "x"), (20, "É"), (21, "é"), (22, "x ")]
    extra_rows += [
        (23, "A" * 200_000),
        (24, "a" * 199_999),
        (30, "twice"),
        (30, "twice"),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, *extra_rows]),
        "entry run rank rows kept",
    )
    docs_df.write.parquet(f"{out}/documents.parquet")
    assert_matches_sql(
        find_exact_duplicate_groups(docs_df, keep="largest"), out, EXACT_DUPLICATES
    )


@pytest.mark.parametrize(("fan_in", "rounds"), [(2, 4), (8, 2)])
def test_merges_sorted_runs_in_logarithmic_rounds_without_python_udfs(
    spark, as_if_large, fan_in, rounds
):
    rng = random.Random(0)
    texts = [
        f"text {rng.randrange(300) if doc_id % 3 else 'that a third share'}"
        for doc_id in range(900)
    ]
    with patch.object(exact_dedup, "pin", wraps=exact_dedup.pin) as pin_spy:
        groups_df = find_exact_duplicate_groups(
            make_documents(spark, texts).repartition(11), fan_in=fan_in
        )
    expected = [
        (doc_id, texts.index(text), texts.count(text))
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(
        groups_df.select("doc_id", "keep_id", "group_size")
    ) == sort_rows(expected)

    merge_plan = get_physical_plan(pin_spy.call_args.args[0])
    assert (
        len(re.findall("Exchange shufflepartitionid", merge_plan, re.IGNORECASE))
        == rounds
        == merge_plan.count("Exchange") - 1
    )
    assert "SortAggregate" in merge_plan and not re.search(
        "HashAggregate|Python|Arrow", merge_plan
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    with patch.object(exact_dedup, "_digest", lambda text: lit("0" * 64)):
        groups_df = find_exact_duplicate_groups(
            make_documents(spark, ["ab", "ba", "AB", "c"])
        )
    assert collect_sorted_rows(groups_df.select("doc_id", "keep_id")) == [
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 3),
    ]


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    docs_df = with_conflicting_columns(
        make_documents(
            spark, [(1, "A"), (2, "a"), (3, None), (3, None), (4, ""), (None, "a")]
        ),
        "kept",
    )
    assert collect_sorted_rows(drop_exact_duplicates(docs_df)) == [
        (1, "A", "extra"),
        (3, None, "extra"),
        (None, "a", "extra"),
    ]


def test_handles_empty_input(spark):
    assert find_exact_duplicate_groups(make_documents(spark, [])).collect() == []
