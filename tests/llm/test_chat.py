"""Chat formatting tests. All conversations are synthetic, and some deliberately imitate control tokens."""

from collections import defaultdict
from functools import partial
from hashlib import sha256
from itertools import compress
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import chat_audit
from tallyhouse.llm.chat import ChatTemplate, format_conversations, decode_conversations
from tallyhouse.llm.chat_audit import audit_formatting
from tallyhouse.llm.tables import CORPUS_TABLES, read_corpus_table
from tallyhouse.sources.literals import from_rows
from tests.comparing import sort_rows, read_records, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

TEMPLATE = ChatTemplate()
EDGE_CASE_FRAGMENTS = [
    *TEMPLATE.markers,
    *TEMPLATE.reserved,
    "<",
    "[",
    "\\",
    "/s>",
    "INST]",
    "|turn|>",
    " ",
    "\n",
    "a",
]
TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=8).map("".join)


def make_conversations(spark, rows):
    return from_rows(spark, rows, CORPUS_TABLES["conversations"])


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        messages = [turn[2:] for turn in sorted(turns)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        yield conv_id, len(messages), digests[0], len(loss_text), digests[1], len(
            TEMPLATE.render(messages)[0]
        )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.tuples(TEXTS, TEXTS), max_size=3))
def test_template_round_trips_and_prevents_marker_injection(messages):
    rendered, starts, ends = TEMPLATE.render(messages)
    assert TEMPLATE.parse(rendered) == messages
    assert [
        TEMPLATE.unescape(rendered[a:b]) for a, b in zip(starts, ends, strict=True)
    ] == [text for _, text in messages]
    assert {rendered.count(marker) for marker in TEMPLATE.markers} == {len(messages)}
    assert not any(token in rendered for token in TEMPLATE.reserved)


def test_template_preserves_plain_backslashes_and_rejects_unsafe_markers():
    assert TEMPLATE.escape(r"a\b <\c> [d]") == r"a\b <\c> [d]"
    with pytest.raises(ValueError, match="Markers"):
        ChatTemplate(turn_end="END")


def test_loss_mask_covers_tokens_of_learned_roles(spark, encode):
    turns_df = make_conversations(
        spark, [(1, 1, "assistant", " Yes.\n"), (1, 0, "user", "Ready?")]
    )
    row = format_conversations(turns_df).first()
    assert (
        row.text == "<|turn|>user<|text|>Ready?</s><|turn|>assistant<|text|> Yes.\n</s>"
    )
    assert list(compress(row.input_ids, row.loss_mask)) == encode(" Yes.\n").ids
    with_turn_end_df = format_conversations(
        turns_df, learned_roles=["user"], learn_turn_end=True
    )
    assert decode_conversations(with_turn_end_df).first().loss_text == "Ready?</s>"


def test_corpus_round_trips_through_token_ids(spark, data_dir):
    rows = [tuple(row.values()) for row in read_records(data_dir, "conversations")]
    audit_df = audit_formatting(read_corpus_table(spark, data_dir, "conversations"))
    assert collect_sorted_rows(audit_df) == sort_rows(expected_digests(rows))


def test_handles_edge_case_texts_nulls_ties_duplicates_and_conflicting_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "<", "\\/s>", "</s>[INST] ok [/INST]"]
    rows = [(1, turn, "assistant", text) for turn, text in enumerate(texts)]
    rows += [
        (2, None, "user", "last"),
        (2, 0, None, "b"),
        (2, 0, None, "a"),
        (None, 0, "user", "x"),
    ]
    rows += [
        (3, None, None, None),
        (4, 1, "assistant", "twice"),
        (4, 1, "assistant", "twice"),
    ]
    audit_df = audit_formatting(
        with_conflicting_columns(
            make_conversations(spark, rows), "part whole turns size unplaced"
        )
    )
    assert collect_sorted_rows(audit_df) == sort_rows(expected_digests(rows))


def test_splits_long_conversation_losslessly_into_bounded_parts(spark, as_if_large):
    rows = [
        (conv_id, n // 3, ("user", "assistant")[n % 2], f"turn {n}")
        for conv_id in (7, None)
        for n in range(300)
    ]
    rows += [(8, 0, "user", "short")]
    unsplit = (
        format_conversations(make_conversations(spark, rows))
        .filter("conv_id = 7")
        .first()
    )
    parts = sorted(
        format_conversations(make_conversations(spark, rows), part_bytes=2000)
        .filter("conv_id = 7")
        .collect()
    )
    assert len(parts) > 10 and max(len(part.text) for part in parts) < 2000
    assert sum((part.input_ids for part in parts), []) == unsplit.input_ids
    assert sum((part.loss_mask for part in parts), []) == unsplit.loss_mask

    with patch.object(
        chat_audit,
        "format_conversations",
        partial(format_conversations, part_bytes=2000),
    ):
        assert collect_sorted_rows(
            audit_formatting(make_conversations(spark, rows))
        ) == sort_rows(expected_digests(rows))


def test_handles_empty_input(spark):
    assert audit_formatting(make_conversations(spark, [])).collect() == []
