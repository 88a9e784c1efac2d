"""Language identification tests. All sentences are synthetic."""

from itertools import pairwise

import numpy as np
import pytest

from tallyhouse.llm.language import identify_languages, train_language_model
from tallyhouse.llm.queries import document_languages
from tallyhouse.llm.viterbi import viterbi_decode
from tallyhouse.sources.literals import from_rows
from tests.comparing import read_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    with_conflicting_columns,
)

SENTENCES = {
    "en": "the weather was warm and the children were playing with their friends in the garden behind the house. ",
    "de": "das Wetter war schön und die Kinder spielten mit ihren Freunden im großen Garten hinter dem Haus. ",
    "ru": "погода была тёплой и дети играли со своими друзьями в саду за домом. ",
    "ja": "今日はとても天気がよくて子供たちは庭で遊んでいました。",
}
LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, "unlabelled words"),
        ("xx", None),
        ("yy", "123"),
        ("en", SENTENCES["en"]),
    ]
    return train_language_model(
        from_rows(spark, [*SENTENCES.items(), *edge_case_rows], LABELLED_SCHEMA)
    )


def sequential_best_total(scores, penalties):
    totals = np.zeros(len(scores), np.int64)
    for step_scores, penalty in zip(scores.T, penalties, strict=True):
        totals = np.maximum(
            totals + step_scores, (totals + step_scores).max() - penalty
        )
    return totals.max()


@pytest.mark.parametrize(
    ("length", "penalty"),
    [(0, 5), (1, 5), (64, 5), (700, 12), (700, 400), (700, 10**6)],
)
def test_vectorized_viterbi_matches_sequential_best_score(length, penalty):
    rng = np.random.default_rng(length)
    scores = rng.integers(-9, 1, (3, length), np.int32)
    penalties = np.where(rng.random(length) < 0.005, 0, penalty).astype(np.int32)
    penalties[-1:] = 0
    labels = viterbi_decode(scores, penalties)
    path_score = (
        scores[labels, np.arange(length)].sum()
        - penalties[:-1][np.diff(labels) != 0].sum()
    )
    assert path_score == sequential_best_total(scores, penalties)


def test_predicts_language_of_held_out_documents(spark, data_dir):
    expected_langs = {
        row["doc_id"]: row["lang"] for row in read_records(data_dir, "documents")
    }
    predictions = document_languages(spark, data_dir).collect()
    is_correct = [
        row.lang_pred == expected_langs[row.doc_id]
        for row in predictions
        if row.held_out
    ]
    assert len(predictions) == len(expected_langs) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert 200 < len(is_correct) < 300 and np.mean(is_correct) > 0.98


def test_spans_track_language_switches_and_ignore_single_loanword(spark, model):
    en, de, ru, ja = SENTENCES.values()
    docs_df = make_documents(
        spark, [en + de * 3 + ru + ja, f"{en}Kinder {en}", en + ru * 9000]
    )
    predictions = collect_by_id(identify_languages(docs_df, model))
    boundaries = np.cumsum([0, len(en), 3 * len(de), len(ru), len(ja)])
    assert predictions[0].spans == [
        (*span, lang)
        for span, lang in zip(pairwise(boundaries), SENTENCES, strict=True)
    ]
    assert predictions[0].lang_pred == "de" and 0.5 < predictions[0].score < 0.7
    assert [span.lang for span in predictions[1].spans] == ["en"]
    assert predictions[2].lang_pred == "ru"


def test_falls_back_to_script_for_unknown_ngrams(spark, model):
    predictions = collect_by_id(
        identify_languages(
            make_documents(spark, ["щэф", "猫", "λόγος", f"λόγος {SENTENCES['de']}"]),
            model,
        )
    )
    assert [row.lang_pred for row in predictions.values()] == ["ru", "ja", "en", "de"]
    assert predictions[2].score == pytest.approx(1 / len(SENTENCES))


def test_handles_edge_case_texts_duplicates_and_conflicting_columns(spark, model):
    docs_df = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, (5, "x"), (None, "x")]),
        "score spans lang",
    )
    predictions = identify_languages(docs_df, model).collect()
    assert (
        sorted(model.languages) == sorted(SENTENCES)
        and len(predictions) == len(EDGE_CASE_TEXTS) + 2
    )
    assert all(
        (row.lang_pred, row.score, row.spans) == ("und", 0, [])
        for row in predictions[:5]
    )
    assert all(
        row.lang_pred in SENTENCES and row.spans[-1].end == len(row.text)
        for row in predictions[5:]
    )
    assert {row.lang for row in predictions} == {"extra"}


def test_handles_empty_inputs(spark, model):
    assert identify_languages(make_documents(spark, []), model).collect() == []
    empty_model = train_language_model(from_rows(spark, [], LABELLED_SCHEMA))
    assert (
        identify_languages(make_documents(spark, ["words"]), empty_model)
        .first()
        .lang_pred
        == "und"
    )


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 3 languages"):
        train_language_model(
            from_rows(spark, SENTENCES.items(), LABELLED_SCHEMA), max_languages=3
        )
