"""Text tokenization with a byte-level BPE vocabulary in the `tokenizers` JSON format.

Token IDs match those from `tokenizers`, but are computed from the same vocabulary by `tiktoken`, which is four times as
fast. Offsets are derived from token lengths. Special token strings in the input are encoded as ordinary text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import sizes_to_offsets

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# The byte-level pre-tokenizer's split pattern, and the bytes that its byte-to-Unicode mapping leaves unchanged.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# The last whitespace before a word always starts a new pre-token, so long texts can safely be chunked there.
_SAFE_SPLIT_PATTERN = re.compile(r"[ \n]\S")
_STRETCH = 1 << 16


@dataclass(frozen=True)
class Encoder:
    """A BPE encoder. `controls` are whitespace-free strings encoded as single tokens, with IDs after the vocabulary."""

    definition: str
    controls: tuple[str, ...] = ()

    @classmethod
    def load(cls, path: str | None = None, controls: Sequence[str] = ()) -> Encoder:
        """Load a local vocabulary file, defaulting to the one in the `TOKENIZER_DIR` directory."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        definition = file.read_text(encoding="utf-8")
        if not _is_plain_byte_bpe(json.loads(definition)):
            raise ValueError(
                f"{file} is not a plain byte-level BPE vocabulary numbered in the order of its merges."
            )
        return cls(definition, tuple(controls))

    def encode(self, text: str) -> np.ndarray:
        """Encode the whole text as a uint32 array of token IDs."""
        return np.concatenate(
            [self._encode_stretch(chunk) for chunk in _split_text(text)]
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token IDs to text."""
        return self._engine.decode(ids.tolist())

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return token start and end offsets in code points. Tokens that split a multi-byte character all span it."""
        byte_offsets = sizes_to_offsets(self._token_bytes[ids])
        if text.isascii():
            return byte_offsets[:-1], byte_offsets[1:]
        cumulative_chars = np.cumsum(
            np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        )
        return (
            cumulative_chars[byte_offsets[:-1]] - 1,
            cumulative_chars[byte_offsets[1:] - 1],
        )

    def _encode_stretch(self, chunk: str) -> np.ndarray:
        if len(chunk) <= 2 * _STRETCH:
            return self._engine.encode_to_numpy(
                chunk, allowed_special="all", disallowed_special=()
            )
        # Fall back to `tokenizers`: a very long run without a word boundary can overflow tiktoken's regex stack.
        return np.array(
            self._patient_engine.encode_batch_fast([chunk], add_special_tokens=False)[
                0
            ].ids,
            np.uint32,
        )

    @cached_property
    def _ids(self) -> tuple[dict[bytes, int], dict[str, int]]:
        """Token-to-ID mappings for ordinary tokens and control tokens."""
        parsed = json.loads(self.definition)
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        unicode_to_byte = dict(enumerate(non_printable, 256))
        special_ids = {token["id"] for token in parsed["added_tokens"]}
        vocab_items = parsed["model"]["vocab"].items()
        ordinary_ids = {
            token.translate(unicode_to_byte).encode("latin-1"): rank
            for token, rank in vocab_items
            if rank not in special_ids
        }
        next_id = max(*ordinary_ids.values(), *special_ids) + 1
        return ordinary_ids, {
            control: rank for rank, control in enumerate(self.controls, next_id)
        }

    @cached_property
    def _engine(self) -> tiktoken.Encoding:
        ordinary_ids, control_ids = self._ids
        return tiktoken.Encoding(
            "corpus",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ordinary_ids,
            special_tokens=control_ids,
        )

    @cached_property
    def _patient_engine(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.add_tokens(list(self.controls))
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        ordinary_ids, control_ids = self._ids
        byte_lengths = np.zeros(self._engine.n_vocab, np.int32)
        byte_lengths[list(ordinary_ids.values())] = [
            len(token) for token in ordinary_ids
        ]
        byte_lengths[list(control_ids.values())] = [
            len(control.encode()) for control in control_ids
        ]
        return byte_lengths


def _split_text(text: str) -> Iterator[str]:
    start = 0
    while boundary := _SAFE_SPLIT_PATTERN.search(text, start + _STRETCH):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _is_plain_byte_bpe(definition: dict) -> bool:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = [
        definition[step] for step in ("normalizer", "truncation", "padding")
    ]
    unsupported_options += [
        model.get("end_of_word_suffix"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        return False
    ranks = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return ranks == sorted(ranks)
