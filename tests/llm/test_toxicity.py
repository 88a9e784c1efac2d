"""The insults in these tests are synthetic."""

import random

import pytest

from tallyhouse.llm.queries import toxicity_scores
from tallyhouse.llm.tables import held_out, read_corpus_table
from tallyhouse.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tallyhouse.sources.literals import from_rows
from tests.comparing import read_records, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def example(rng, index):
    """Return a (text, label) pair. `you` and `turnip` are equally common in non-toxic texts, so a skip-gram is needed."""
    words = random_words(rng, 20)
    signal_words = (
        ["you", words[0], "turnip"],
        ["blockhead"],
        ["turnip", words[0], "you"],
        [],
        [],
    )[index % 5]
    return " ".join(words[:10] + signal_words + words[10:]), int(index % 5 < 2)


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(0)
    texts, labels = zip(*(example(rng, index) for index in range(1000)), strict=True)
    edge_case_labels = [(3, None), (None, 1), (5000, 1), (0, 1), (1, 0), (1000, 0)]
    return make_documents(spark, [*texts, None, (0, texts[0])]), from_rows(
        spark, [*enumerate(labels), *edge_case_labels], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    docs, labels = training
    return train_toxicity_model(
        with_conflicting_columns(docs, "toxic epoch"),
        with_conflicting_columns(labels, "text"),
    )


def test_learns_unigrams_and_skip_grams_with_few_features(model):
    rng = random.Random(1)
    texts, labels = zip(*(example(rng, index) for index in range(200)), strict=True)
    assert (model.scores(list(texts)) >= 0.3).tolist() == list(map(bool, labels))
    assert len(model.features) < 20


def test_capped_training_sample_is_independent_of_partitioning(training):
    docs, labels = training
    single_partition_model, multi_partition_model = (
        train_toxicity_model(
            docs.repartition(n), labels.repartition(n), max_examples=30
        )
        for n in (1, 5)
    )
    assert (
        single_partition_model.weights.tolist()
        == multi_partition_model.weights.tolist()
    )


def test_precision_and_recall_on_held_out_documents(spark, large_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_records(large_dir, "labels")
    }
    scored = toxicity_scores(spark, large_dir).collect()
    assert len(scored) == 10_000 and all(
        row.predicted == (row.score >= 0.3) for row in scored
    )
    outcomes = [
        (true_labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in true_labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives > 0.9 * (
        true_positives + outcomes.count((1, 0))
    ) and true_positives > 0.95 * (true_positives + outcomes.count((0, 1)))


def test_model_trained_on_300_labels_generalizes_to_larger_corpus(
    spark, data_dir, large_dir
):
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = train_toxicity_model(docs, labels.filter(~held_out()))
    docs, labels = (
        read_corpus_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    outcomes = collect_sorted_rows(
        score_toxicity(docs.join(labels, "doc_id").filter(held_out()), model).select(
            "toxic", "predicted"
        )
    )
    true_positives = outcomes.count((1, 1))
    assert true_positives > 0.75 * (
        true_positives + outcomes.count((1, 0))
    ) and true_positives > 0.95 * (true_positives + outcomes.count((0, 1)))


def test_training_deduplicates_by_doc_id(spark):
    labels = from_rows(spark, [(0, 1)], LABELS_SCHEMA)
    duplicate_id_model = train_toxicity_model(
        make_documents(spark, [(0, f"blockhead {index}") for index in range(100)]),
        labels,
    )
    single_doc_model = train_toxicity_model(
        make_documents(spark, ["blockhead 99"]), labels
    )
    assert duplicate_id_model.weights.tolist() == single_doc_model.weights.tolist()


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark, model):
    docs = make_documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            (5, "x"),
            (None, "x"),
            (20, "kind words " * 60_000 + "BLOCKHEAD"),
        ],
    )
    docs = with_conflicting_columns(docs, "score predicted row")
    scored = score_toxicity(docs, model).collect()
    assert scored[0].score == scored[1].score and all(
        0 <= row.score <= 1 for row in scored
    )
    assert [row.doc_id for row in scored if row.predicted] == [20] and len(
        scored
    ) == len(EDGE_CASE_TEXTS) + 3
    assert collect_sorted_rows(drop_toxic(docs, model)) == collect_sorted_rows(
        docs.filter("doc_id IS DISTINCT FROM 20")
    )


def test_empty_tables(spark, model):
    assert score_toxicity(make_documents(spark, []), model).collect() == []
    empty_model = train_toxicity_model(
        make_documents(spark, []), from_rows(spark, [], LABELS_SCHEMA)
    )
    assert (
        score_toxicity(make_documents(spark, ["blockhead"]), empty_model)
        .first()
        .predicted
        == 0
    )
