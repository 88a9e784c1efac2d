"""Language identification for whole documents and for spans within mixed-language documents.

Each word's script determines its candidate languages, which are scored using character n-grams. Viterbi decoding
with a language-switch penalty converts the word scores into spans.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    as_lists,
    as_structs,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from tallyhouse.llm.viterbi import viterbi_decode
from tallyhouse.llm.words import Words
from tallyhouse.llm.workers import (
    iter_chunk_slices,
    map_batches,
    sanitize_text,
    with_udf_columns,
)
from tallyhouse.plans.scratch import pin

UNDETERMINED = "und"

# Unicode ranges for each script. Letters outside these ranges share a catch-all script.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x02AF), (0x1E00, 0x1EFF)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Sinhala": ((0x0D80, 0x0DFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Lao": ((0x0E80, 0x0EFF),),
    "Tibetan": ((0x0F00, 0x0FFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x137F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x9FFF), (0x20000, 0x323AF)),
}

_NO_LETTER = 0
_OTHER_SCRIPT = 1
_SCRIPTS = len(SCRIPT_RANGES) + 2
_MIN_SCRIPT_SHARE = 0.02

_LONGEST_GRAM, _BUCKET_BITS = 4, 17
_BUCKETS = 1 << _BUCKET_BITS
_UNSEEN_SHARE = 0.01

# Scores are quantized to integer ticks. A single word can penalize a candidate by at most `_WORD_LIMIT` nats.
_TICKS_PER_NAT, _WORD_LIMIT = 32, 6

_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start:bigint, end:bigint, lang:string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Script usage and hashed n-gram log probabilities, with one row per language in descending frequency order."""

    languages: list[str]
    writes: np.ndarray
    log_probabilities: np.ndarray


def train_language_model(
    labelled: DataFrame,
    *,
    text: str = "text",
    language: str = "lang",
    max_languages: int = 256,
) -> LanguageModel:
    """Train a model from the script and n-gram counts of all labelled texts. Duplicate rows are each counted.

    The model uses about 0.5 MB per language. Raises ValueError if there are more than `max_languages` languages.
    """
    examples = labelled.select(
        col(language).alias("lang"), sanitize_text(text).alias("text")
    ).dropna()
    partial_counts = map_batches(
        examples, _count_features, "lang string, feature int, count double"
    )
    counts = pin(
        partial_counts.groupBy("lang", "feature").agg(F.sum("count").alias("count"))
    )
    ranked = (
        counts.groupBy("lang")
        .agg(F.sum("count").alias("total"))
        .orderBy(desc("total"), "lang")
    )
    languages = [row.lang for row in ranked.take(max_languages + 1)]
    if len(languages) > max_languages:
        raise ValueError(
            f"Column {language!r} holds more than {max_languages} languages."
        )

    arrow_counts = counts.toArrow()
    matrix = np.zeros((len(languages), _BUCKETS + _SCRIPTS), np.float32)
    rows = pc.index_in(arrow_counts["lang"], pa.array(languages, pa.string()))
    matrix[rows.to_numpy(), arrow_counts["feature"].to_numpy()] = arrow_counts[
        "count"
    ].to_numpy()
    ngram_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True) for part in np.hsplit(matrix, [_BUCKETS])
    )
    return LanguageModel(
        languages,
        script_freqs >= _MIN_SCRIPT_SHARE,
        np.log(ngram_freqs + _UNSEEN_SHARE / _BUCKETS),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    switch_penalty: float = 10.0,
) -> DataFrame:
    """Add `lang_pred`, `score` and `spans` columns, computed independently from each row's full text.

    `spans` use code point offsets and cover the text without gaps. Starting a new span must improve the score by more
    than `switch_penalty` nats. `lang_pred` is the language covering the most letters, with ties going to the more
    frequent training language. `score` is its fraction of the letters, weighted by span confidence.

    Null texts and texts without letters get `und`, score 0 and no spans, as do all texts if the model is empty. Words
    in a script that no known language uses inherit the language of their neighbors. Duplicate rows are preserved,
    empty input returns no rows, and existing columns with the output names are overwritten.
    """
    bc_model = docs.sparkSession.sparkContext.broadcast(model)
    penalty = round(switch_penalty * _TICKS_PER_NAT)
    return with_udf_columns(
        docs,
        lambda texts: _predict_languages(texts, bc_model.value, penalty),
        _RESULT_SCHEMA,
        text,
    )


@dataclass(frozen=True)
class _Vocabulary:
    """Deduplicated words from a batch of texts, so features are computed once per distinct word."""

    entry_of_word: np.ndarray
    scripts: np.ndarray
    grams: np.ndarray
    gram_bounds: np.ndarray

    @classmethod
    def of(cls, words: Words) -> _Vocabulary:
        """Build a vocabulary from `words`.

        `grams[n - 1]` holds the hash bucket of the n-gram ending at each character of each word, including an
        appended trailing space.
        """
        vocab_ids, unique_hashes = pd.factorize(words.hashes)
        word_indices = np.empty(len(unique_hashes), np.intp)
        word_indices[vocab_ids] = np.arange(len(vocab_ids))
        sizes = words.ends[word_indices] - words.starts[word_indices] + 1
        offsets = sizes_to_offsets(sizes)
        codes = words.codes.take(
            concat_ranges(words.starts[word_indices], sizes), mode="clip"
        )
        codes[offsets[1:] - 1] = ord(" ")

        ngrams = np.empty((_LONGEST_GRAM, len(codes)), np.intp)
        hashes = np.zeros(len(codes), np.uint64)
        for order in range(_LONGEST_GRAM):
            hashes = np.roll(hashes, 1)
            hashes[offsets[:-1]] = order << 32
            hashes = (hashes + codes) * GOLDEN_GAMMA
            ngrams[order] = hashes >> np.uint64(64 - _BUCKET_BITS)
        return cls(
            vocab_ids,
            np.maximum.reduceat(_script_table()[codes], offsets[:-1]),
            ngrams,
            offsets,
        )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield a partition's feature counts per language: n-gram counts followed by letter counts per script."""
    totals = defaultdict(lambda: np.zeros(_BUCKETS + _SCRIPTS))
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = totals[language.as_py()]
            for chunk in iter_chunk_slices(texts):
                vocabulary = _Vocabulary.of(Words.of(texts[chunk].to_pylist()))
                word_counts = np.bincount(vocabulary.entry_of_word) * (
                    vocabulary.scripts != _NO_LETTER
                )
                sizes = np.diff(vocabulary.gram_bounds)
                ngram_weights = np.tile(np.repeat(word_counts, sizes), _LONGEST_GRAM)
                counts[:_BUCKETS] += np.bincount(
                    vocabulary.grams.ravel(), ngram_weights, _BUCKETS
                )
                counts[_BUCKETS:] += np.bincount(
                    vocabulary.scripts, word_counts * (sizes - 1), _SCRIPTS
                )
    for language, counts in totals.items():
        feature_ids = np.flatnonzero(counts)
        yield {
            "lang": [language] * len(feature_ids),
            "feature": feature_ids,
            "count": counts[feature_ids],
        }


def _score_words(
    vocabulary: _Vocabulary, model: LanguageModel, penalty: int
) -> np.ndarray:
    """Score each (language, distinct word) pair in ticks, relative to the word's best candidate language."""
    char_scores = (
        row.take(vocabulary.grams).sum(axis=0) for row in model.log_probabilities
    )
    word_scores = [
        segment_sums(values, vocabulary.gram_bounds) for values in char_scores
    ]
    candidates = model.writes[:, vocabulary.scripts]
    nats = np.where(
        candidates, np.array(word_scores) / _LONGEST_GRAM, np.finfo(np.float32).min
    )
    ticks = np.rint(
        np.maximum(nats - nats.max(axis=0), -_WORD_LIMIT) * _TICKS_PER_NAT
    ).astype(np.int32)
    script_mismatch_score = (
        -2 * penalty - 1
    )  # Costs more than switching language and back.
    return np.where(candidates | ~candidates.any(axis=0), ticks, script_mismatch_score)


def _predict_languages(
    texts: list[str], model: LanguageModel, penalty: int
) -> pa.StructArray:
    if not model.languages:
        return pa.array(
            [{"lang_pred": UNDETERMINED, "score": 0.0, "spans": []}] * len(texts)
        )
    words = Words.of(texts)
    vocabulary = _Vocabulary.of(words)
    has_letter = vocabulary.scripts[vocabulary.entry_of_word] != _NO_LETTER
    starts = words.starts[has_letter]
    ends = words.ends[has_letter]
    word_text_ids = segment_ids(words.bounds)[has_letter]
    scores = _score_words(vocabulary, model, penalty).take(
        vocabulary.entry_of_word[has_letter], axis=1
    )
    has_next_word = np.diff(word_text_ids, append=-1) == 0
    word_labels = viterbi_decode(scores, has_next_word * np.int32(penalty))

    span_offsets = run_offsets(word_text_ids * len(model.languages) + word_labels)
    span_text_ids = word_text_ids[span_offsets[:-1]]
    span_labels = word_labels[span_offsets[:-1]]
    span_scores = segment_sums(scores.T, span_offsets) / _TICKS_PER_NAT
    odds = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
    confidence = odds[np.arange(len(span_labels)), span_labels] / odds.sum(axis=1)
    sizes = segment_sums(ends - starts, span_offsets)

    letter_counts, weighted_counts = np.zeros((2, len(texts), len(model.languages)))
    np.add.at(letter_counts, (span_text_ids, span_labels), sizes)
    np.add.at(weighted_counts, (span_text_ids, span_labels), sizes * confidence)
    predictions = letter_counts.argmax(axis=1)
    total_letters = letter_counts.sum(axis=1)

    is_first_span = np.diff(span_text_ids, prepend=-1) != 0
    is_last_span = np.diff(span_text_ids, append=-1) != 0
    span_starts = np.where(
        is_first_span, 0, starts[span_offsets[:-1]] - words.text_bounds[span_text_ids]
    )
    span_ends = np.where(
        is_last_span,
        np.diff(words.text_bounds)[span_text_ids],
        np.roll(span_starts, -1),
    )
    languages = pa.array([*model.languages, UNDETERMINED])
    return as_structs(
        lang_pred=languages.take(
            np.where(total_letters > 0, predictions, len(model.languages))
        ),
        score=weighted_counts[np.arange(len(texts)), predictions]
        / np.maximum(total_letters, 1),
        spans=as_lists(
            as_structs(
                start=span_starts, end=span_ends, lang=languages.take(span_labels)
            ),
            np.searchsorted(span_text_ids, np.arange(len(texts) + 1)),
        ),
    )


@cache
def _script_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, _OTHER_SCRIPT, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), _OTHER_SCRIPT + 1):
        for first, last in ranges:
            table[first : last + 1] = script_id
    return np.where(
        np.char.isalpha(np.arange(len(table), dtype=np.uint32).view("U1")),
        table,
        _NO_LETTER,
    )
