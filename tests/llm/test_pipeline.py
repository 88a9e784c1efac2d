"""Corpus pipeline tests. All documents, toxic examples and benchmark items are synthetic."""

import random

import pytest

import corpus_pipeline
from tallyhouse.llm.tables import CORPUS_TABLES, read_corpus_table
from tallyhouse.plans.scratch import pin
from tallyhouse.sources.literals import from_rows
from tests.llm.corpus import random_words, with_conflicting_columns


def write_corpus(spark, output_dir, **tables):
    for name in ("documents", "labels", "benchmark"):
        from_rows(spark, tables.get(name, []), CORPUS_TABLES[name]).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return output_dir


@pytest.fixture
def corpus_dir(spark, out):
    rng = random.Random(0)
    texts = {
        doc_id: " ".join(random_words(rng, 80)) + " blockhead" * (doc_id < 40)
        for doc_id in range(200)
    }
    benchmark_text = " ".join(random_words(rng, 20))
    texts |= {
        200: texts[100].upper(),
        201: f"{texts[101]} more",
        202: f"{texts[3][:99]} {benchmark_text}",
        203: "a blockhead",
    }
    texts |= {204: None, 205: "", 206: "very long " * 50_000 + benchmark_text}
    docs = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*texts.items(), (150, texts[150])]
    ]
    labels = [(doc_id, None, int(doc_id < 40)) for doc_id in range(200)]
    return write_corpus(
        spark, out, documents=docs, labels=labels, benchmark=[(1, benchmark_text)]
    )


def test_each_stage_drops_expected_rows_and_preserves_the_rest(spark, corpus_dir):
    docs_df = with_conflicting_columns(
        read_corpus_table(spark, corpus_dir, "documents"), "score kept spans row piece"
    )
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = pin(stage(spark, docs_df, corpus_dir))
        input_rows, output_rows = set(docs_df.collect()), set(filtered_df.collect())
        assert filtered_df.dtypes == docs_df.dtypes and output_rows <= input_rows
        dropped_ids[name], docs_df = (
            sorted(row.doc_id for row in input_rows - output_rows),
            filtered_df,
        )
    assert dropped_ids.pop("toxicity") == [*range(40), 203]
    assert dropped_ids == {
        "exact_dedup": [100, 204],
        "near_dedup": [201],
        "decontamination": [202],
    }

    first_pieces = (
        corpus_pipeline.pack(spark, docs_df, corpus_dir).filter("piece = 0").collect()
    )
    assert sorted(row.doc_id for row in first_pieces) == sorted(
        row.doc_id for row in output_rows
    )


def test_handles_empty_inputs(spark, out):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, out))
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns
