import math
import random
import struct
import zlib
from collections import defaultdict
from itertools import combinations, permutations

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.bin_search import best_fit_decreasing, improve_packing
from tallyhouse.llm.packing import assemble_sequences, pack_documents
from tallyhouse.llm.queries import packed_sequences
from tests.comparing import sort_rows, read_records
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns


def expected_pieces(encode, rows, capacity):
    for doc_id, text in rows:
        ids = [*encode(text).ids, 0]
        stops = list(range(len(ids), 0, -capacity))[::-1]
        for piece_index, (start, stop) in enumerate(
            zip([0, *stops], stops, strict=False)
        ):
            yield doc_id, piece_index, start, stop - start, zlib.crc32(
                struct.pack(f"<{stop - start}I", *ids[start:stop])
            )


def sequence_fills(pieces, capacity) -> list[int]:
    """Return each sequence's token count, asserting that its pieces are contiguous and fit within `capacity`."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


@settings(max_examples=150, deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 30), max_size=25))
def test_local_search_preserves_pieces_and_reaches_local_optimum(lengths):
    bins = improve_packing([[length] for length in lengths], 30)
    assert sorted(sum(bins, [])) == sorted(lengths) and all(
        0 < sum(bin_items) <= 30 for bin_items in bins
    )
    for target_bin, source_bin in permutations(bins, 2):
        for n_removed, n_added in ((0, 1), (1, 1), (1, 2), (2, 1)):
            for gain in {
                sum(b) - sum(a)
                for a in combinations(target_bin, n_removed)
                for b in combinations(source_bin, n_added)
            }:
                assert not 0 < gain <= 30 - sum(target_bin) or sum(
                    target_bin
                ) + gain <= sum(source_bin)


def test_local_search_uses_fewer_bins_than_best_fit_decreasing():
    rng = random.Random(0)
    lengths = [rng.randint(600, 760) for _ in range(3000)]
    # At most three of these pieces fit in a bin, which gives a second lower bound.
    initial_bins = best_fit_decreasing(lengths, 2048)
    lower_bound = max(math.ceil(sum(lengths) / 2048), len(lengths) // 3)
    assert (
        len(initial_bins) > 1.1 * lower_bound
        and len(improve_packing(initial_bins, 2048)) < 1.02 * lower_bound
    )


def test_packs_entire_corpus_into_minimum_number_of_sequences(spark, data_dir, encode):
    pieces = packed_sequences(spark, data_dir).collect()
    rows = [(row["doc_id"], row["text"]) for row in read_records(data_dir, "documents")]
    assert sort_rows(piece[:5] for piece in pieces) == sort_rows(
        expected_pieces(encode, rows, 2048)
    )
    sequence_lengths = sequence_fills(pieces, 2048)
    assert len(sequence_lengths) == math.ceil(sum(sequence_lengths) / 2048)


def test_handles_edge_case_texts_duplicates_and_conflicting_columns_across_groups(
    spark, as_if_large, encode
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (5, "x"),
        (None, "no id"),
        (20, " a" * 63),
        (21, " a" * 64),
        (22, " a" * 127),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "piece length row group offset ids"
    )
    pieces = pack_documents(docs_df, capacity=64, group_pieces=500).collect()
    assert sort_rows(piece[:5] for piece in pieces) == sort_rows(
        expected_pieces(encode, rows, 64)
    )
    assert sequence_fills(pieces, 64)


def test_assembled_sequences_concatenate_piece_token_ids(spark, encode):
    texts = ["one two three four five", "six", None]
    pieces_df = pack_documents(
        make_documents(spark, texts), capacity=8, end_id=9, with_ids=True
    )
    sequences = assemble_sequences(pieces_df).collect()
    assert len(sequences) == 2 and sorted(
        sum((row.doc_ids for row in sequences), [])
    ) == [0, 1, 2]
    for row in sequences:
        assert row.input_ids == [
            token for doc_id in row.doc_ids for token in (*encode(texts[doc_id]).ids, 9)
        ]


def test_handles_empty_input(spark):
    assert pack_documents(make_documents(spark, [])).collect() == []
