"""Decontamination tests. All benchmark items are synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pytest

from tallyhouse.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tallyhouse.llm.duckdb_sql import BENCHMARK_CONTAMINATION
from tallyhouse.llm.queries import benchmark_contamination
from tallyhouse.llm.tables import CORPUS_TABLES
from tallyhouse.sources.literals import from_rows
from tests.comparing import (
    assert_matches_sql,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    with_conflicting_columns,
)


def make_benchmark(spark, rows):
    return from_rows(spark, rows, CORPUS_TABLES["benchmark"])


def split_words(text):
    lowercased = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def brute_force(text, items, ngram_size):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        for ngram in (
            item_words[start : start + ngram_size]
            for start in range(max(len(item_words) - ngram_size + 1, bool(item_words)))
        ):
            for start in range(len(words)):
                if words[start : start + len(ngram)] == ngram:
                    hit_positions.update(range(start, start + len(ngram)))
                    matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def test_corpus_hits_match_sql_and_use_single_codegen_stage(spark, data_dir):
    report_df = benchmark_contamination(spark, data_dir)
    assert_matches_sql(report_df, data_dir, BENCHMARK_CONTAMINATION)
    plan = get_physical_plan(report_df).split("Initial Plan")[0]
    stage_ids = re.findall(r"\*\((\d+)\) (?:Generate|BroadcastHashJoin)", plan)
    assert (
        len(stage_ids) == 3
        and len(set(stage_ids)) == 1
        and not re.search("Python|Arrow", plan)
    )


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 3000])
def test_matches_brute_force_with_single_or_multiple_broadcasts(
    spark, as_if_large, max_broadcast_bytes
):
    rng = random.Random(0)

    def random_text(n_words):
        return "".join(
            rng.choice("aAbcdéÉ1") + rng.choice(" ,_\n") for _ in range(n_words)
        )

    items = [
        (2, random_text(2)),
        (10, random_text(3)),
        (10, random_text(9)),
        (None, random_text(8)),
        (3, random_text(4)),
        (4, random_text(12)),
    ]
    items += [(5, None), (6, "?!"), (7, items[0][1]), items[1]]
    texts = [random_text(rng.randrange(60)) for _ in range(150)] + [
        item_text for _, item_text in items
    ]
    docs_df = make_documents(spark, texts)
    results = collect_by_id(
        find_contamination(
            docs_df,
            make_benchmark(spark, items),
            window=4,
            max_broadcast_bytes=max_broadcast_bytes,
        )
    )
    for doc_id, row in results.items():
        hit_positions = [position for span in row.spans for position in range(*span)]
        assert (row.n_words, hit_positions, row["items"]) == brute_force(
            texts[doc_id], items, 4
        )
        assert (row.n_hit, row.contaminated) == (
            len(hit_positions),
            bool(hit_positions) and 20 * len(hit_positions) >= row.n_words,
        )
    assert len(results) == len(texts)


def test_handles_threshold_edge_case_texts_duplicates_and_conflicting_columns(spark):
    extra_rows = [
        (20, "w " * 38 + "Key fact"),
        (21, "w " * 39 + "key fact"),
        (22, "w " * 300_000 + "key fact"),
    ]
    docs_df = with_conflicting_columns(
        make_documents(
            spark, [*EDGE_CASE_TEXTS, *extra_rows, extra_rows[1], (None, "w")]
        ),
        "words start window items spans",
    )
    report_df = find_contamination(
        docs_df,
        with_conflicting_columns(
            make_benchmark(spark, [(1, "key fact")]), "doc_id words"
        ),
    )
    hits = collect_sorted_rows(
        report_df.filter("n_hit > 0").select(
            "doc_id", "n_words", "n_hit", "contaminated"
        )
    )
    assert hits == [(20, 40, 2, True), (21, 41, 2, False), (22, 300_002, 2, False)]
    assert collect_sorted_rows(
        drop_contaminated(docs_df, report_df)
    ) == collect_sorted_rows(docs_df.filter("doc_id IS DISTINCT FROM 20"))


def test_reports_distinct_texts_with_duplicate_or_null_ids_separately(spark):
    rows = [
        (doc_id, text)
        for doc_id in (1, None)
        for text in ("key fact w w", "w w key fact", "clean")
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "text_hash starts ends"
    )
    report_df = find_contamination(docs_df, make_benchmark(spark, [(1, "key fact")]))
    expected_counts = [
        (doc_id, *counts) for doc_id in (1, None) for counts in ((4, 2), (4, 2), (1, 0))
    ]
    assert collect_sorted_rows(
        report_df.select("doc_id", "n_words", "n_hit")
    ) == sort_rows(expected_counts)
    expected_rows = [
        (doc_id, text) for doc_id in (1, None) for text in ("w w", "w w ", "clean")
    ]
    assert collect_sorted_rows(
        cut_contaminated_spans(docs_df, report_df).select("doc_id", "text")
    ) == sort_rows(expected_rows)


def test_handles_long_text_with_many_disjoint_spans(spark):
    (row,) = find_contamination(
        make_documents(spark, ["yes w " * 60_000]), make_benchmark(spark, [(1, "Yes")])
    ).collect()
    assert (
        row.spans == [(start, start + 1) for start in range(0, 120_000, 2)]
        and row.n_hit == 60_000
    )


def test_span_removal_preserves_remaining_text_and_columns(spark):
    texts = [
        '"So: Key, fact! And key fact key fact; Done."',
        "key fact",
        "- clean -",
        None,
    ]
    docs_df = with_conflicting_columns(make_documents(spark, texts), "spans pieces row")
    cleaned_df = cut_contaminated_spans(
        docs_df, find_contamination(docs_df, make_benchmark(spark, [(1, "key fact")]))
    )
    expected_texts = ['"So: And Done."', "", "- clean -", None]
    assert collect_sorted_rows(cleaned_df) == [
        (doc_id, text, *["extra"] * 3) for doc_id, text in enumerate(expected_texts)
    ]


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            make_documents(spark, []), make_benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )
    report_df = find_contamination(
        make_documents(spark, ["a b"]), make_benchmark(spark, [])
    )
    assert report_df.drop("text_hash").collect() == [(0, 2, 0, [], [], False)]
