"""Pack documents into fixed-length training sequences with minimal padding.

Only documents longer than a sequence are split. Pieces are hash-partitioned into groups of bounded size, so each group
reflects the corpus's length distribution, and each group is packed by `bin_search`. Packing groups independently wastes
less than one sequence in thousands. Only lengths are shuffled unless token ids are requested.
"""

import math
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.llm.arrays import as_lists, sizes_to_offsets
from tallyhouse.llm.bin_search import best_fit_decreasing, improve_packing
from tallyhouse.llm.tokens import Encoder
from tallyhouse.llm.workers import (
    map_batches,
    sanitize_text,
    iter_text_chunks,
    iter_complete_groups,
)
from tallyhouse.plans.scratch import checkpoint_with_metrics
from tallyhouse.plans.sizes import get_shuffle_partitions

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)
_PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]


def pack_documents(
    docs: DataFrame,
    *,
    capacity: int = 2048,
    end_id: int = 0,
    with_ids: bool = False,
    group_pieces: int = 20_000,
    vocabulary: str | None = None,
) -> DataFrame:
    """Tokenize each `text`, append `end_id` and pack the result into sequences of at most `capacity` tokens.

    A longer document is split into a first piece holding the remainder, followed by full-length pieces. Returns one row
    per piece with `doc_id`, `piece` (zero-based index), `start` (token offset in the document), `length`, `ids_crc32`
    (checksum of its little-endian 32-bit token ids), `sequence_id` and `offset` (position in the sequence, contiguous
    from 0). Set `with_ids` to include the token `ids`.

    Null text is treated as empty and so has one token. Every row is packed, including duplicates and rows with a null
    `doc_id`. Other columns are not read. Pieces of equal length are interchangeable. Empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("A sequence holds at least one token.")
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder.load(vocabulary))
    texts = docs.select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    schema = f"{_PIECE_SCHEMA}, ids array<int>" if with_ids else _PIECE_SCHEMA
    split_docs = map_batches(
        texts,
        lambda batches: _split_documents(batches, encoder.value, capacity, end_id),
        schema,
    )
    pieces, metrics = checkpoint_with_metrics(
        split_docs.withColumn("row", monotonically_increasing_id()), pieces=count("*")
    )

    num_groups = max(1, math.ceil(metrics["pieces"] / group_pieces))
    assigned = pieces.select(
        *_PIECE_COLUMNS,
        "row",
        pmod(xxhash64("row"), lit(num_groups)).cast("int").alias("group"),
    )
    num_partitions = min(num_groups, get_shuffle_partitions(assigned))
    ordered = assigned.repartitionById(num_partitions, "group").sortWithinPartitions(
        "group", "doc_id", "piece", "row"
    )
    packed_schema = f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint, row bigint"
    packed = map_batches(
        ordered, lambda batches: _pack_groups(batches, capacity), packed_schema
    )
    return (
        packed.join(pieces.select("row", "ids"), "row") if with_ids else packed
    ).drop("row")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces with token ids into one row per sequence, with `input_ids`, `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            flatten("pieces.ids").alias("input_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _split_documents(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, capacity: int, end_id: int
) -> Iterator[dict]:
    end_token = np.array([end_id], np.uint32)
    for chunk in iter_text_chunks(batches):
        pieces = []
        for doc_id, text in zip(
            chunk["doc_id"].to_pylist(), chunk["text"].to_pylist(), strict=True
        ):
            ids = np.concatenate((encoder.encode(text), end_token), dtype="<u4")
            for piece_idx, stop in enumerate(
                range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
            ):
                start = max(stop - capacity, 0)
                pieces.append(
                    (
                        doc_id,
                        piece_idx,
                        start,
                        stop - start,
                        zlib.crc32(ids[start:stop]),
                        ids[start:stop],
                    )
                )
        *metadata, ids = zip(*pieces, strict=True)
        columns = dict(zip(_PIECE_COLUMNS, metadata, strict=True))
        yield {
            **columns,
            "ids": as_lists(
                np.concatenate(ids).view("<i4"), sizes_to_offsets(columns["length"])
            ),
        }


def _pack_groups(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[dict]:
    for batch, group_offsets in iter_complete_groups(batches, "group"):
        yield from (
            _pack_group(batch[start:stop], capacity)
            for start, stop in pairwise(group_offsets.tolist())
        )


def _pack_group(group: pa.RecordBatch, capacity: int) -> dict:
    lengths = group["length"].to_pylist()
    rows_by_length = defaultdict(list)
    for row, length in enumerate(lengths):
        rows_by_length[length].append(row)

    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for sequence_id, piece_lengths in enumerate(
        improve_packing(best_fit_decreasing(lengths, capacity), capacity),
        group["group"][0].as_py() << 32,
    ):
        offset = 0
        for length in piece_lengths:
            row = rows_by_length[length].pop()
            sequence_ids[row], offsets[row] = sequence_id, offset
            offset += length
    return {
        **dict(zip(group.schema.names, group.columns, strict=True)),
        "sequence_id": sequence_ids,
        "offset": offsets,
    }
