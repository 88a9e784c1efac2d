"""Format conversations as training examples: rendered text, token ids and a loss mask.

Each conversation is rendered in full and tokenized once. The mask is built by intersecting the sorted character spans
of the turns to train on with the token spans, using binary search. The template's markers are standalone tokens, so no
token crosses the boundary of a turn's text and the mask covers exactly that text.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    floor,
    isnull,
    lit,
    octet_length,
    sort_array,
    struct,
)

from tallyhouse.llm.arrays import as_lists, sizes_to_offsets, concat_ranges
from tallyhouse.llm.tokens import Encoder
from tallyhouse.llm.workers import map_batches, sanitize_text
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.ordered import SortedRows
from tallyhouse.plans.scratch import checkpoint_with_metrics

_PART_KEY_SCHEMA = "conv_id bigint, part bigint, whole boolean"
_FORMATTED_SCHEMA = (
    f"{_PART_KEY_SCHEMA}, text string, input_ids array<int>, loss_mask array<boolean>"
)
_DECODED_SCHEMA = f"{_PART_KEY_SCHEMA}, turns array<struct<role:string, text:string>>, loss_text string, formatted_chars bigint"

# Per-turn overhead on top of the role and text, which also bounds the number of empty turns in a part.
_TURN_BYTES = 64


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as `turn_start`, the role, `text_start`, the text and `turn_end`.

    A marker or `reserved` string inside a role or text is escaped by inserting a backslash after its first character,
    in addition to any backslashes already there. Nothing else is changed, and the escaping is reversible.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        if len(set(self.markers)) < 3 or not all(
            re.fullmatch(r"[<\[][^\s\\<\[]+", token) for token in self._controls
        ):
            raise ValueError(
                "Markers must differ, open with < or [ and go on without these, spaces or backslashes."
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.text_start, self.turn_end

    def escape(self, text: str) -> str:
        return self._openings.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped_openings.sub(r"\1", text)

    def render(
        self, turns: Sequence[tuple[str, str]]
    ) -> tuple[str, np.ndarray, np.ndarray]:
        """Render (role, text) turns as one string, and return it with the start and end offsets of each turn's text."""
        segments = []
        for role, text in turns:
            segments += (
                self.turn_start + self.escape(role) + self.text_start,
                self.escape(text),
                self.turn_end,
            )
        offsets = sizes_to_offsets([len(segment) for segment in segments])
        return "".join(segments), offsets[1::3], offsets[2::3]

    def parse(self, rendered: str) -> list[tuple[str, str]]:
        """Parse the text produced by `render` back into (role, text) turns."""
        turns = (
            turn.removeprefix(self.turn_start)
            for turn in rendered.split(self.turn_end)[:-1]
        )
        return [
            tuple(map(self.unescape, turn.split(self.text_start))) for turn in turns
        ]

    @property
    def _controls(self) -> tuple[str, ...]:
        return *self.markers, *self.reserved

    @cached_property
    def _openings(self) -> re.Pattern:
        return re.compile(
            "|".join(
                rf"{re.escape(token[0])}(?=\\*{re.escape(token[1:])})"
                for token in self._controls
            )
        )

    @cached_property
    def _escaped_openings(self) -> re.Pattern:
        return re.compile(rf"({self._openings.pattern})\\")


def format_conversations(
    turns: DataFrame,
    *,
    template: ChatTemplate = ChatTemplate(),
    learned_roles: Collection[str] = ("assistant",),
    learn_turn_end: bool = False,
    part_bytes: int = 1 << 20,
    vocabulary: str | None = None,
) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` to per-conversation `text`, `input_ids` and `loss_mask`.

    The mask covers the text of turns in `learned_roles`, plus their end markers if `learn_turn_end` is set. Turns are
    ordered by `turn`, nulls last, then by role and text. A null role or text is treated as empty, duplicate rows become
    repeated turns, and rows with a null `conv_id` form one conversation. Other columns are not read. A turn is never
    split, regardless of length. Empty input returns no rows.

    Each conversation produces one row, with `part` 0 and `whole` true. A conversation larger than `part_bytes` is
    instead split at turn boundaries across several tasks and rows. Concatenating those rows in `part` order gives
    exactly the single-row result.
    """
    encoder = turns.sparkSession.sparkContext.broadcast(
        Encoder.load(vocabulary, template.markers)
    )
    suffix_length = len(template.turn_end) if learn_turn_end else 0

    def encode_conversation(
        conversation: list[dict],
    ) -> tuple[str, np.ndarray, np.ndarray]:
        text, starts, ends = template.render(
            [(turn["role"], turn["text"]) for turn in conversation]
        )
        is_target = [turn["role"] in learned_roles for turn in conversation]
        ids = encoder.value.encode(text)
        mask = _overlaps(
            *encoder.value.spans(text, ids),
            starts[is_target],
            ends[is_target] + suffix_length,
        )
        return text, ids.view(np.int32), mask

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            texts, ids, masks = zip(
                *map(encode_conversation, batch["turns"].to_pylist()), strict=True
            )
            offsets = sizes_to_offsets([len(token_ids) for token_ids in ids])
            input_ids = as_lists(np.concatenate(ids), offsets)
            loss_mask = as_lists(np.concatenate(masks), offsets)
            yield {
                **_get_part_keys(batch),
                "text": texts,
                "input_ids": input_ids,
                "loss_mask": loss_mask,
            }

    return map_batches(
        _collect_turns_by_part(turns, part_bytes), encode_batches, _FORMATTED_SCHEMA
    )


def decode_conversations(
    formatted: DataFrame,
    *,
    template: ChatTemplate = ChatTemplate(),
    vocabulary: str | None = None,
) -> DataFrame:
    """Decode each row of `format_conversations` into the text a model would see, using only its token ids and mask.

    The result has the unescaped `turns`, the unescaped `loss_text` covered by the mask, and `formatted_chars`.
    """
    encoder = formatted.sparkSession.sparkContext.broadcast(
        Encoder.load(vocabulary, template.markers)
    )

    def decode_example(
        input_ids: pa.ListScalar, loss_mask: pa.ListScalar
    ) -> tuple[list[tuple[str, str]], str, int]:
        ids = input_ids.values.to_numpy()
        mask = loss_mask.values.to_numpy(zero_copy_only=False)
        loss_runs = np.split(ids, np.flatnonzero(np.diff(mask, prepend=False)))[1::2]
        text = encoder.value.decode(ids)
        return (
            template.parse(text),
            "".join(template.unescape(encoder.value.decode(run)) for run in loss_runs),
            len(text),
        )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            turns, loss_texts, sizes = zip(
                *map(decode_example, batch["input_ids"], batch["loss_mask"]),
                strict=True,
            )
            yield {
                **_get_part_keys(batch),
                "turns": turns,
                "loss_text": loss_texts,
                "formatted_chars": sizes,
            }

    return map_batches(
        formatted.select("conv_id", "part", "whole", "input_ids", "loss_mask"),
        decode_batches,
        _DECODED_SCHEMA,
    )


def _collect_turns_by_part(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Collect the ordered `turns` of each part. Only oversized conversations need a distributed sort."""
    text_cols = (sanitize_text(name).alias(name) for name in ("role", "text"))
    rows = turns.select(
        col("conv_id").cast("bigint"),
        isnull("turn").alias("unplaced"),
        "turn",
        *text_cols,
    )
    sort_keys = ["unplaced", "turn", "role", "text"]
    turn_size = octet_length("role") + octet_length("text") + _TURN_BYTES
    sizes = rows.groupBy("conv_id").agg(F.sum(turn_size).alias("size"))
    oversized_ids, metrics = checkpoint_with_metrics(
        sizes.filter(col("size") > part_bytes).select("conv_id"), count=count("*")
    )

    parts = rows.withColumns({"part": lit(0).cast("bigint"), "whole": lit(True)})
    if metrics["count"]:
        oversized_rows = skew_aware_join(
            rows, oversized_ids, "conv_id", "left_semi", match_nulls=True
        )
        with_offsets = (
            SortedRows.of(oversized_rows, ["conv_id", *sort_keys], ["conv_id"])
            .look_back(sums={"part": turn_size})
            .result()
        )
        split_parts = with_offsets.withColumns(
            {"part": floor(col("part") / part_bytes), "whole": lit(False)}
        )
        parts = skew_aware_join(
            parts, oversized_ids, "conv_id", "left_anti", match_nulls=True
        ).unionByName(split_parts)
    return parts.groupBy("conv_id", "part", "whole").agg(
        sort_array(collect_list(struct(*sort_keys))).alias("turns")
    )


def _overlaps(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Return a boolean mask of the tokens that overlap any of the spans."""
    start_indices = np.searchsorted(token_ends, starts, side="right")
    stop_indices = np.searchsorted(token_starts, ends)
    mask = np.zeros(len(token_starts), bool)
    mask[concat_ranges(start_indices, stop_indices - start_indices)] = True
    return mask


def _get_part_keys(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return {name: batch[name] for name in ("conv_id", "part", "whole")}
