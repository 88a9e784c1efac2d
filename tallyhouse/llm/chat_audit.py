"""Compute digests of formatted conversations to validate the model's input against the source turns."""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from tallyhouse.llm.chat import format_conversations, decode_conversations
from tallyhouse.llm.workers import map_batches
from tallyhouse.plans.scratch import pin

_DIGEST_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_COUNTS = ("n_turns", "loss_chars", "formatted_chars")
_HASHED = ("turns_sha256", "loss_sha256")


def audit_formatting(turns: DataFrame) -> DataFrame:
    """Format the conversations, decode their token ids and return one summary row per conversation.

    `turns_sha256` hashes role, newline, text, newline for each of the `n_turns` turns. `loss_sha256` hashes the
    `loss_chars` characters covered by the mask, and `formatted_chars` is the length of the rendered text.

    SHA-256 is sequential, so the parts of a very long conversation are streamed through one task, one at a time.
    """

    def digest_if_whole(text: Column) -> Column:
        return when(col("whole"), sha2(text, 256)).otherwise(text)

    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    summaries = decode_conversations(format_conversations(turns)).select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        digest_if_whole(array_join(lines, "")).alias("turns_sha256"),
        length("loss_text").cast("bigint").alias("loss_chars"),
        digest_if_whole(col("loss_text")).alias("loss_sha256"),
        "formatted_chars",
        "part",
        "whole",
    )
    parts = pin(summaries)
    sorted_parts = (
        parts.filter(~col("whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        parts.filter("whole")
        .drop("part", "whole")
        .unionByName(map_batches(sorted_parts, _digest_parts, _DIGEST_SCHEMA))
    )


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for conv_id, parts in groupby(
        (part for batch in batches for part in batch.to_pylist()), itemgetter("conv_id")
    ):
        counts, digests = dict.fromkeys(_COUNTS, 0), {
            name: hashlib.sha256() for name in _HASHED
        }
        for part in parts:
            counts = {name: count + part[name] for name, count in counts.items()}
            for name, digest in digests.items():
                digest.update(part[name].encode())
        row = {
            "conv_id": conv_id,
            **counts,
            **{name: digest.hexdigest() for name, digest in digests.items()},
        }
        yield {name: [value] for name, value in row.items()}
