"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., "Ad click prediction: a view from the trenches", 2013). It uses
per-feature learning rates, and the L1 penalty leaves all but a few hundred weights at exactly zero.

With only a few hundred labels, the model quickly overfits to spuriously correlated words. Each feature is therefore
scaled by its toxic-to-clean log-count ratio (following Wang and Manning, "Baselines and bigrams", 2012), so the penalty
first removes the features that are not associated with toxicity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    as_structs,
    splitmix64,
    segment_ids,
    run_offsets,
    sigmoid,
)
from tallyhouse.llm.selection import bounded_sample
from tallyhouse.llm.words import Words
from tallyhouse.llm.workers import (
    map_batches,
    sanitize_text,
    iter_text_chunks,
    with_udf_columns,
)
from tallyhouse.plans.scratch import checkpoint_with_metrics

# Words and stems hash into the lower half of the feature space and word pairs into the upper half. The bias is last.
_HALF_BITS = 21
_FIRST_PAIR = 1 << _HALF_BITS
_BIAS = 2 << _HALF_BITS
_FEATURE_BITS = _BIAS.bit_length()

_SHORTEST_STEM = 3
_LONGEST_STEM = 7
_MOST_SKIPPED = 2

# Down-weight word pairs to avoid overfitting: a text has three times as many pairs as words, and most occur only once.
_PAIR_VALUE = 0.3

# The scale for features not associated with toxicity, and each feature's smoothing pseudocount (in average texts).
_LEAST_SCALE, _PRIOR_HOLDERS = 0.5, 20


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-proximal hyperparameters. Smaller samples train for more epochs, targeting about `updates` updates."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.1
    updates: int = 30_000
    max_epochs: int = 12

    def weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        """Compute weights from the adjusted gradient sums and the square roots of the summed squared gradients."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + sqrt_n) / self.alpha + self.l2)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model that stores the nonzero weights and their feature indices."""

    features: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        text_idx, features, values = _extract_features(texts, wanted=self._is_used)
        weights = self.weights[np.searchsorted(self.features, features)]
        return sigmoid(np.bincount(text_idx, weights * values, len(texts)))

    @cached_property
    def _is_used(self) -> np.ndarray:
        mask = np.zeros(_BIAS + 1, bool)
        mask[self.features] = True
        return mask


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    settings: FtrlConfig = FtrlConfig(),
) -> ToxicityModel:
    """Train a model on `text` from `docs` and `toxic` (0 or 1) from `labels`, joined on `doc_id`.

    FTRL is sequential, so a single task streams through a sample of at most `max_examples` labelled documents. Null
    labels are dropped and rows are deduplicated by `doc_id`, keeping the highest label and the text that sorts last.
    With no labels, the model classifies nothing as toxic.
    """
    deduped_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    sample = broadcast(bounded_sample(deduped_labels, max_examples, "doc_id"))
    labelled_docs = docs.select("doc_id", sanitize_text("text").alias("text")).join(
        sample, "doc_id"
    )
    deduped_docs = labelled_docs.groupBy("doc_id", "toxic").agg(
        F.max("text").alias("text")
    )
    examples, metrics = checkpoint_with_metrics(
        deduped_docs, examples=count("*"), toxic=count_if(col("toxic") == 1)
    )

    n_examples = metrics["examples"]
    n_toxic = metrics["toxic"]
    epochs = min(settings.max_epochs, math.ceil(settings.updates / max(n_examples, 1)))
    prior_logit = math.log((n_toxic + 1) / (n_examples - n_toxic + 9))
    epoch_examples = examples.coalesce(1).withColumn(
        "epoch", explode(sequence(lit(0), lit(epochs)))
    )
    shuffled = epoch_examples.sortWithinPartitions(
        "epoch", xxhash64("epoch", "doc_id"), "doc_id"
    ).select("text", "toxic")
    weights_df = map_batches(
        shuffled,
        lambda batches: _fit(batches, n_examples, settings, prior_logit),
        "feature int, weight double",
    )
    table = weights_df.toArrow()
    return ToxicityModel(table["feature"].to_numpy(), table["weight"].to_numpy())


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text: str = "text", threshold: float = 0.3
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if the score is at least `threshold`, otherwise 0) to every row.

    The score depends only on the row's full text. Null and empty texts get the bias-only score. Duplicate rows are
    scored independently, empty input gives empty output, and existing columns with the output names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    scored = with_udf_columns(
        docs,
        lambda texts: as_structs(score=broadcast_model.value.scores(texts)),
        "score double",
        text,
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, *, text: str = "text", threshold: float = 0.3
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged. Does not trigger a shuffle."""
    wrapped = docs.select(struct("*").alias("row"), col(text).alias("text"))
    return (
        score_toxicity(wrapped, model, threshold=threshold)
        .filter(col("predicted") == 0)
        .select("row.*")
    )


def _fit(
    batches: Iterator[pa.RecordBatch],
    n_examples: int,
    settings: FtrlConfig,
    prior_logit: float,
) -> Iterator[dict]:
    """Fit the weights with FTRL-proximal, using the first pass of `n_examples` rows to compute feature scales.

    The scales are folded into the final weights, so they are not needed for scoring.
    """
    examples = _iter_examples(batches)
    scales = _compute_feature_scales(islice(examples, n_examples))
    z, sqrt_n = np.zeros((2, _BIAS + 1), np.float32)
    for features, raw_values, label in examples:
        values = raw_values * scales[features]
        old_z = z[features]
        old_sqrt_n = sqrt_n[features]
        weights = settings.weights(old_z, old_sqrt_n)
        gradient = (sigmoid(weights @ values + prior_logit) - label) * values
        sqrt_n[features] = new_sqrt_n = np.sqrt(old_sqrt_n**2 + gradient**2)
        z[features] = (
            old_z + gradient - (new_sqrt_n - old_sqrt_n) / settings.alpha * weights
        )
    active = np.union1d(np.flatnonzero(np.abs(z) > settings.l1), [_BIAS])
    yield {
        "feature": active,
        "weight": settings.weights(z[active], sqrt_n[active]) * scales[active]
        + prior_logit * (active == _BIAS),
    }


def _iter_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield the distinct feature indices, feature values and label of each text."""
    for chunk in iter_text_chunks(batches):
        text_idx, features, values = _extract_features(chunk["text"].to_pylist())
        for (start, end), label in zip(
            pairwise(run_offsets(text_idx)), chunk["toxic"].to_pylist(), strict=True
        ):
            yield features[start:end], values[start:end], label


def _compute_feature_scales(
    examples: Iterator[tuple[np.ndarray, np.ndarray, int]],
) -> np.ndarray:
    """Compute each feature's scale: the minimum scale plus its smoothed toxic-to-clean log-count ratio, if positive."""
    clean_counts, toxic_counts = np.zeros((2, _BIAS + 1), np.float32)
    for features, _, label in examples:
        (toxic_counts if label else clean_counts)[features] += 1
    toxic_share = (toxic_counts.sum() + 1) / (
        toxic_counts.sum() + clean_counts.sum() + 2
    )
    scales = np.full(_BIAS + 1, _LEAST_SCALE, np.float32)
    toxic_features = np.flatnonzero(toxic_counts)
    ratios = (toxic_counts[toxic_features] / toxic_share + _PRIOR_HOLDERS) / (
        clean_counts[toxic_features] / (1 - toxic_share) + _PRIOR_HOLDERS
    )
    scales[toxic_features] += np.log(np.maximum(ratios, 1))
    scales[_BIAS] = 1
    return scales


def _extract_features(
    texts: list[str], wanted: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted sparse (text index, feature index, value) arrays. Values use log-scaled term frequency."""
    packed_keys = []
    for text_idx, features in _iter_feature_occurrences(Words.of(texts)):
        selected = slice(None) if wanted is None else wanted[features]
        packed_keys.append(text_idx[selected] << _FEATURE_BITS | features[selected])
    sorted_keys = np.sort(np.concatenate(packed_keys))
    offsets = run_offsets(sorted_keys)
    text_idx, features = np.divmod(sorted_keys[offsets[:-1]], 1 << _FEATURE_BITS)
    values = (1 + np.log(np.diff(offsets))) * np.where(
        features & _FIRST_PAIR, _PAIR_VALUE, 1
    )
    return text_idx, features, values.astype(np.float32)


def _iter_feature_occurrences(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text and feature indices for the bias, words, stems, bigrams, and skip-grams that skip one or two words."""
    text_idx = segment_ids(words.bounds)
    n_texts = len(words.bounds) - 1
    yield np.arange(n_texts), np.full(n_texts, _BIAS)
    yield text_idx, _hash_to_bucket(words.hashes)
    for word_idx, stem_hashes in words.stems(_SHORTEST_STEM, _LONGEST_STEM):
        yield text_idx[word_idx], _hash_to_bucket(stem_hashes)
    for distance in range(1, _MOST_SKIPPED + 2):
        same_text = text_idx[:-distance] == text_idx[distance:]
        pair_hashes = splitmix64(
            words.hashes[:-distance] * GOLDEN_GAMMA
            + words.hashes[distance:]
            + np.uint64(distance > 1)
        )
        yield text_idx[distance:][same_text], _FIRST_PAIR + _hash_to_bucket(
            pair_hashes[same_text]
        )


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _HALF_BITS)).view(np.int64)
