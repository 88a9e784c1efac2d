import os
from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit, unhex

from tallyhouse.llm import selection, tokens
from tallyhouse.llm.arrays import as_structs
from tallyhouse.llm.tokens import Encoder
from tallyhouse.llm.words import Words
from tallyhouse.llm.workers import iter_group_chunks, with_udf_columns
from tests.comparing import get_physical_plan, read_records, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents

WHITESPACE_FRAGMENTS = [" ", "  ", "\n", "\r\n", "\t", "\xa0", "\x1c", "\x85"]
WHITESPACE_FRAGMENTS += ["'s", "'", "the", "É", "12", ".", "星", "🙂", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encoder():
    return Encoder.load()


class TestWords:
    def test_splits_words_at_text_boundaries_and_ideographs(self):
        texts = ["It's  ÉTÉ—2x", "", "y星空", "..."]
        words, joined = Words.of(texts), "".join(texts)
        word_strings = [
            joined[start:end]
            for start, end in zip(words.starts, words.ends, strict=True)
        ]
        assert [word_strings[a:b] for a, b in pairwise(words.bounds)] == [
            ["It", "s", "ÉTÉ", "2x"],
            [],
            ["y", "星", "空"],
            [],
        ]

    def test_hash_ignores_case_and_position(self):
        hashes = Words.of(["Été ab ba", "filler " * 40_000 + "éTÉ"]).hashes
        assert hashes[0] == hashes[-1] and len(set(hashes[:4])) == 4


class TestEncoder:
    @settings(max_examples=300, deadline=None, derandomize=True)
    @given(
        st.lists(
            st.sampled_from(WHITESPACE_FRAGMENTS)
            | st.text(st.characters(max_codepoint=0x52F), max_size=3)
        ).map("".join)
    )
    def test_ids_and_offsets_match_reference_tokenizer_regardless_of_chunking(
        self, encoder, encode, text
    ):
        ids, expected = encoder.encode(text), encode(text)
        assert ids.tolist() == expected.ids and encoder.decode(ids) == text
        assert list(zip(*encoder.spans(text, ids), strict=True)) == expected.offsets
        with patch.object(tokens, "_STRETCH", 3):
            assert encoder.encode(text).tolist() == expected.ids

    def test_encodes_full_documents_and_long_character_runs(
        self, encoder, encode, tiny_dir
    ):
        texts = (
            [row["text"] for row in read_records(tiny_dir, "documents")]
            + EDGE_CASE_TEXTS[1:]
            + [" " * 150_000 + "x"]
        )
        assert all(encoder.encode(text).tolist() == encode(text).ids for text in texts)

    def test_control_tokens_are_not_split_next_to_long_character_runs(self):
        encoder = Encoder.load(controls=["<a>", "<b>"])
        for filler in (".", "." * 150_000):
            assert encoder.encode(f"<b>{filler}<a>")[[0, -1]].tolist() == [50258, 50257]

    def test_rejects_non_byte_level_vocabulary(self):
        with pytest.raises(ValueError, match="byte-level"):
            Encoder.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


class TestWorkers:
    def test_handles_invalid_utf8_and_arbitrary_passthrough_columns(self, spark):
        input_df = spark.range(1).select(
            unhex(lit("61FF")).cast("string").alias("text"), expr("map(1, 2) AS `a.b`")
        )
        result_df = with_udf_columns(
            input_df, lambda texts: as_structs(seen=texts), "seen string", "text"
        ).drop("text")
        assert result_df.collect() == [({1: 2}, "a\ufffd")]

    def test_group_spanning_batches_stays_in_one_chunk(self):
        keys = np.repeat(np.arange(5), [1, 7, 1, 2, 4])
        table = pa.table({"key": keys, "text": ["x" * 200_000] * len(keys)})
        chunks = [
            chunk["key"].to_pylist()
            for chunk in iter_group_chunks(iter(table.to_batches(3)), "key")
        ]
        assert sum(chunks, []) == keys.tolist() and len(chunks) > 2
        assert all(left[-1] != right[0] for left, right in pairwise(chunks))


class TestSelection:
    @pytest.mark.parametrize(("most", "broadcast"), [(2, True), (1, False)])
    def test_broadcasts_ids_only_within_threshold(
        self, spark, as_if_large, most, broadcast
    ):
        docs_df = make_documents(spark, "abcd").select("text", "doc_id")
        ids_df = spark.range(2).toDF("doc_id")
        with patch.object(selection, "MAX_BROADCAST_IDS", most):
            matched_df = selection.filter_by_ids(docs_df, ids_df)
            unmatched_df = selection.exclude_ids(docs_df, ids_df.union(ids_df))
        assert ("Broadcast" in get_physical_plan(unmatched_df)) == broadcast
        assert (collect_sorted_rows(matched_df), collect_sorted_rows(unmatched_df)) == (
            [("a", 0), ("b", 1)],
            [("c", 2), ("d", 3)],
        )

    def test_sample_is_bounded_and_independent_of_partitioning(self, spark):
        samples = [
            collect_sorted_rows(
                selection.bounded_sample(
                    spark.range(0, 5000, 1, n_partitions), 50, "id"
                )
            )
            for n_partitions in (1, 7)
        ]
        assert samples[0] == samples[1] and len(samples[0]) == 50
