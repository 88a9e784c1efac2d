import random

import pytest

from tallyhouse.llm.queries import token_counts
from tallyhouse.llm.token_counts import count_field_tokens, count_tokens
from tallyhouse.sources.literals import from_rows
from tests.comparing import read_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    with_conflicting_columns,
)

SECTIONED_DOC_SCHEMA = (
    "doc_id bigint, text string, parts array<struct<name:string, start:int, end:int>>"
)


def assert_token_allocation(row, offsets, rule):
    """Assert that the row's token counts match a brute-force comparison of every token with every section."""
    expected_counts = [0] * len(row.sections)
    n_crossing = 0
    for start, end in offsets:
        overlaps = {
            i: min(end, section.end) - max(start, section.start)
            for i, section in enumerate(row.sections)
        }
        if section_indices := [i for i, overlap in overlaps.items() if overlap > 0]:
            expected_counts[
                {
                    "first": section_indices[0],
                    "last": section_indices[-1],
                    "largest": max(section_indices, key=overlaps.get),
                }[rule]
            ] += 1
            n_crossing += len(section_indices) > 1
    assert [section.n_tokens for section in row.sections] == expected_counts
    assert (row.n_tokens, row.n_crossing) == (len(offsets), n_crossing)


def test_counts_corpus_tokens_per_line(spark, tiny_dir, encode):
    results = collect_by_id(token_counts(spark, tiny_dir))
    for doc in read_records(tiny_dir, "documents"):
        row = results.pop(doc["doc_id"])
        assert [
            doc["text"][section.start : section.end] for section in row.sections
        ] == doc["text"].splitlines(keepends=True)
        assert_token_allocation(row, encode(doc["text"]).offsets, "largest")
    assert not results


@pytest.mark.parametrize("rule", ["largest", "first", "last"])
def test_allocates_tokens_that_cross_section_boundaries(spark, encode, rule):
    rng, rows = random.Random(0), []
    for doc_id in range(150):
        text = "".join(
            rng.choices(
                [" information", " the", "星", "🙂", " é", "\n\n", "ab"],
                k=rng.randrange(12),
            )
        )
        boundaries = sorted(rng.choices(range(len(text) + 1), k=rng.randrange(12)))
        sections = [
            ("part", *span)
            for span in zip(boundaries, boundaries[1:], strict=False)
            if rng.random() < 0.8
        ]
        rows.append((doc_id, text, sections))
    results = count_tokens(
        from_rows(spark, rows, SECTIONED_DOC_SCHEMA), sections="parts", rule=rule
    ).collect()
    for row in results:
        assert [section[:3] for section in row.sections] == row.parts
        assert row.n_tokens == row.n_outside + sum(
            section.n_tokens for section in row.sections
        )
        assert_token_allocation(row, encode(row.text).offsets, rule)
    assert sum(row.n_crossing for row in results) > 50


def test_sections_are_sorted_clipped_and_non_overlapping(spark):
    sections = [
        ("late", 6, 99),
        None,
        ("open", 1, None),
        (None, -5, 8),
        ("inner", 2, 3),
        ("backward", 9, 2),
    ]
    docs_df = from_rows(
        spark,
        [(0, "one two three", sections), (1, "four", None), (2, None, sections)],
        SECTIONED_DOC_SCHEMA,
    ).coalesce(1)
    results = collect_by_id(count_tokens(docs_df, sections="parts"))
    assert results[0].sections == [
        (None, 0, 8, 2),
        ("inner", 8, 8, 0),
        ("late", 8, 13, 1),
        ("backward", 13, 13, 0),
    ]
    assert (results[1].sections, results[1].n_outside, results[2].n_tokens) == (
        [],
        1,
        0,
    )


def test_fields_are_concatenated_before_tokenization(spark):
    fields_df = from_rows(
        spark,
        [("the inform", None, "ation age")],
        "head string, middle string, tail string",
    )
    row = count_field_tokens(fields_df, "head", "middle", "tail", separator="").first()
    assert [(section.name, section.n_tokens) for section in row.sections] == [
        ("head", 2),
        ("middle", 0),
        ("tail", 1),
    ]
    assert (row.n_tokens, row.n_crossing) == (3, 1)


def test_handles_edge_case_texts_duplicates_and_conflicting_columns(spark, encode):
    docs_df = make_documents(spark, [*EDGE_CASE_TEXTS, (5, "x"), (None, "\n")])
    results = count_tokens(
        with_conflicting_columns(docs_df, "n_tokens sections")
    ).collect()
    assert len(results) == len(EDGE_CASE_TEXTS) + 2
    for row in results:
        assert_token_allocation(row, encode(row.text).offsets, "largest")


def test_handles_empty_input_and_rejects_unknown_rule(spark):
    assert count_tokens(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="rule"):
        count_tokens(make_documents(spark, []), rule="both")
