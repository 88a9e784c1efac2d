"""Word tokenization and hashing for batches of texts.

A word is a lowercased run of letters, digits and combining marks. Chinese and Japanese are written without
spaces, so each of their characters is treated as a word.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np

from tallyhouse.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, splitmix64

# From Hiragana to the end of the CJK Unified Ideographs.
_FIRST_UNSPACED, _LAST_UNSPACED = 0x3040, 0x9FFF

_HASH_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts. Positions are code point offsets into the concatenated texts."""

    codes: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Words:
        """Split texts into words. `codes` holds the lowercase code point for word characters and 0 for all others."""
        codes = _case_folding_table().take(
            np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        )
        text_offsets = sizes_to_offsets([len(text) for text in texts])

        in_word = codes > 0
        joinable = in_word & ((codes < _FIRST_UNSPACED) | (codes > _LAST_UNSPACED))
        is_boundary = np.ones(len(codes) + 1, bool)
        is_boundary[1:-1] = ~(joinable[:-1] & joinable[1:])
        is_boundary[text_offsets] = True

        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        return cls(
            codes,
            text_offsets,
            starts,
            ends,
            _hash_words(codes, starts, ends),
            np.searchsorted(starts, text_offsets),
        )

    def stems(
        self, min_length: int, max_length: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each prefix length, yield the indices of the words at least that long and their prefix hashes."""
        word_idx = np.arange(len(self.starts))
        hashes = np.zeros(len(self.starts), np.uint64)
        word_lengths = self.ends - self.starts
        for length in range(1, max_length + 1):
            remaining = np.flatnonzero(word_lengths[word_idx] >= length)
            word_idx = word_idx[remaining]
            hashes = (
                hashes[remaining] + self.codes[self.starts[word_idx] + length - 1]
            ) * GOLDEN_GAMMA
            if length >= min_length:
                yield word_idx, splitmix64(hashes)


def _hash_words(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each word.

    Characters are weighted by their position in the batch, then a modular inverse cancels out the word's offset.
    """
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _HASH_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _HASH_BATCH_SIZE)
        batch_codes = codes[starts[batch_start] : ends[batch][-1]]
        offsets = starts[batch] - starts[batch_start]
        powers, inverses = _hash_power_tables(len(batch_codes).bit_length())
        hashes[batch] = splitmix64(
            np.add.reduceat(batch_codes * powers[: len(batch_codes)], offsets)
            * inverses[offsets]
        )
    return hashes


@lru_cache(maxsize=4)
def _hash_power_tables(bits: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
    return (
        np.full(1 << bits, GOLDEN_GAMMA).cumprod(),
        np.full(1 << bits, inverse).cumprod(),
    )


@cache
def _case_folding_table() -> np.ndarray:
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = codes.view("U1")
    folded = np.where(np.char.isalnum(characters), codes, 0)
    marks = [
        code
        for code in range(0x20000)
        if unicodedata.category(chr(code)) in ("Mn", "Mc")
    ]
    folded[marks] = marks
    uppercase_codes = np.flatnonzero(np.char.isupper(characters) & (folded > 0))
    folded[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return folded
