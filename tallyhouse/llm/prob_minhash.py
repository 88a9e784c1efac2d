"""Weighted word shingles, ProbMinHash signatures and exact probability Jaccard similarity.

For weights x and y, the similarity is the sum over shared shingles i of 1 / sum_j max(x_j / x_i, y_j / y_i). It equals
the standard Jaccard similarity when no shingle repeats. See Ertl, "ProbMinHash: a class of locality-sensitive hash
algorithms for the (probability) Jaccard similarity", 2020.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    splitmix64,
    segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from tallyhouse.llm.words import Words

# The text index and shingle hash are packed into one 64-bit sort key, which leaves room for 16,384 texts.
_HASH_BITS = 50

# A single random draw provides both the slot (low bits) and the inter-arrival time (high bits).
_SLOT_BITS = 24


@dataclass(frozen=True)
class Shingles:
    """Distinct shingles for a batch of texts. Each text's shingles are sorted by hash and their weights sum to 1."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], size: int) -> Shingles:
        """Build shingles of `size` words, weighted by 1 + ln(count) so a frequently repeated line cannot dominate.

        A shorter text produces a single shingle from all its words, or from its characters if it has no words.
        """
        if len(texts) > 1 << (64 - _HASH_BITS):
            raise ValueError(f"{len(texts)} texts are too many for one batch.")
        words = Words.of(texts)
        rolling_hashes = words.hashes.copy()
        word_counts = np.diff(words.bounds)
        for offset in range(1, size):
            rolling_hashes[:-offset] = (
                rolling_hashes[:-offset] * GOLDEN_GAMMA + words.hashes[offset:]
            )

        short_idx = np.flatnonzero(word_counts < size)
        shingle_counts = np.maximum(word_counts - size + 1, 0)
        short_bytes = (
            words.hashes[words.bounds[i] : words.bounds[i + 1]].tobytes()
            or texts[i].encode()
            for i in short_idx
        )
        short_hashes = np.array(
            [xxh3_64_intdigest(data) for data in short_bytes], np.uint64
        )
        hashes = np.append(
            splitmix64(
                rolling_hashes[concat_ranges(words.bounds[:-1], shingle_counts)]
            ),
            short_hashes,
        )
        text_idx = np.append(
            np.repeat(np.arange(len(texts)), shingle_counts), short_idx
        ).astype(np.uint64)

        keys = np.sort(
            text_idx << np.uint64(_HASH_BITS) | hashes >> np.uint64(64 - _HASH_BITS)
        )
        runs = run_offsets(keys)
        distinct_keys = keys[runs[:-1]]
        weights = 1 + np.log(np.diff(runs))
        bounds = run_offsets(distinct_keys >> np.uint64(_HASH_BITS))
        weights /= np.repeat(segment_sums(weights, bounds), np.diff(bounds))
        return cls(distinct_keys & np.uint64((1 << _HASH_BITS) - 1), weights, bounds)

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit fingerprint per text, identical for texts with the same weighted shingles."""
        segments = (slice(start, stop) for start, stop in pairwise(self.bounds))
        return [
            xxh3_128_digest(
                self.hashes[segment].tobytes() + self.weights[segment].tobytes()
            )
            for segment in segments
        ]

    def signatures(self, num_slots: int) -> np.ndarray:
        """Compute ProbMinHash signatures. Two texts match in a slot with probability equal to their similarity.

        Each shingle is a Poisson process, seeded by its hash and with its weight as the rate, whose arrivals go to
        random slots. A slot stores the hash of the first shingle to arrive. A process stops once its time exceeds the
        first arrival in every slot of its text, since it can no longer change the signature.
        """
        min_times = np.full((len(self.bounds) - 1, num_slots), np.inf)
        slot_hashes = np.zeros(min_times.size, np.uint64)
        hashes = self.hashes
        weights = self.weights
        text_idx = segment_ids(self.bounds)
        elapsed, num_draws = np.zeros(len(hashes)), 0
        while len(hashes):
            rounds = np.arange(
                num_draws + 1, num_draws + max(1, num_draws // 2) + 1, dtype=np.uint64
            )
            draws = splitmix64(GOLDEN_GAMMA * rounds[:, None] + hashes)
            uniform = ((draws >> np.uint64(_SLOT_BITS)).view(np.int64) + 0.5) / (
                1 << (64 - _SLOT_BITS)
            )
            times = elapsed - np.log(uniform).cumsum(axis=0) / weights
            slot_idx = text_idx * num_slots + (
                (draws.view(np.int64) & ((1 << _SLOT_BITS) - 1)) * num_slots
                >> _SLOT_BITS
            )

            np.minimum.at(min_times.ravel(), slot_idx.ravel(), times.ravel())
            min_idx = np.flatnonzero(min_times.take(slot_idx) == times)
            slot_hashes[slot_idx.take(min_idx)] = hashes[min_idx % len(hashes)]

            active = np.flatnonzero(times[-1] < min_times.max(axis=1)[text_idx])
            hashes = hashes[active]
            weights = weights[active]
            text_idx = text_idx[active]
            elapsed = times[-1][active]
            num_draws += len(rounds)
        return slot_hashes.reshape(min_times.shape)

    def similarities(self, query_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Compute the exact probability Jaccard similarity between the query text and each candidate text."""
        query_slice = slice(self.bounds[query_idx], self.bounds[query_idx + 1])
        sizes = self.bounds[candidates + 1] - self.bounds[candidates]
        shingle_idx = concat_ranges(self.bounds[candidates], sizes)
        positions = np.searchsorted(self.hashes[query_slice], self.hashes[shingle_idx])
        is_shared = (
            self.hashes[query_slice].take(positions, mode="clip")
            == self.hashes[shingle_idx]
        )
        pair_idx = np.repeat(np.arange(len(candidates)), sizes)[is_shared]
        x = self.weights[query_slice][positions[is_shared]]
        y = self.weights[shingle_idx[is_shared]]

        # After sorting by x / y, the maximum is y_j / y_i for j < i and x_j / x_i for j >= i.
        order = np.lexsort((x / y, pair_idx))
        x, y = x[order], y[order]
        x_sums = np.append(0, x.cumsum())
        y_sums = np.append(0, y.cumsum())
        bounds = np.searchsorted(pair_idx, np.arange(len(candidates) + 1))
        x_prefix = x_sums[:-1] - x_sums[bounds[pair_idx]]
        y_suffix = y_sums[bounds[pair_idx + 1]] - y_sums[:-1]
        return segment_sums(1 / ((1 - x_prefix) / x + (1 - y_suffix) / y), bounds)


def band_buckets(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return the LSH bucket for each text and band: a signed 64-bit hash of the band's index and slot values."""
    salts = GOLDEN_GAMMA * np.arange(1, signatures.shape[1] + 1, dtype=np.uint64)
    return (
        splitmix64(signatures ^ salts)
        .reshape(len(signatures), num_bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )
