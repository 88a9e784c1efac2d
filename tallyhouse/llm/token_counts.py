"""Token counts of documents, attributed to their sections or fields.

Tokenizing each section separately produces different tokens than a model will see. Instead, the whole document is
tokenized once, and the tokens' character spans are interval-joined to the section spans.
"""

from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, concat_ws, lit, struct

from tallyhouse.llm.arrays import (
    as_lists,
    as_structs,
    sizes_to_offsets,
    segment_ids,
    run_offsets,
    segment_sums,
)
from tallyhouse.llm.text import or_empty
from tallyhouse.llm.tokens import Encoder
from tallyhouse.llm.workers import with_udf_columns

AllocationRule = Literal["largest", "first", "last"]

_RESULT_SCHEMA = (
    "n_tokens bigint, n_crossing bigint, n_outside bigint, "
    "sections array<struct<name:string, start:bigint, end:bigint, n_tokens:bigint>>"
)


def count_tokens(
    docs: DataFrame,
    *,
    text: Column | str = "text",
    sections: Column | str | None = None,
    rule: AllocationRule = "largest",
    vocabulary: str | None = None,
) -> DataFrame:
    """Add the total `n_tokens` to each row, plus its `sections` in text order with per-section `n_tokens`.

    `sections` is an array of (`name`, `start`, `end`) with offsets in code points. By default each line, including its
    line break, is a section named by its 1-based line number. A token that overlaps multiple sections is counted in
    `n_crossing` and allocated to exactly one according to `rule`: the `first`, the `last`, or the one with the
    `largest` overlap (ties go to the earlier section). A token that overlaps no section is counted in `n_outside`, so
    the section counts and `n_outside` always sum to `n_tokens`.

    Null text is treated as empty. Sections with a null start or end are ignored and the rest are clipped to the text.
    A section that overlaps an earlier one is trimmed to start where that one ends. Duplicate rows are counted
    independently, empty input gives empty output, and existing columns with the output names are overwritten.
    """
    if rule not in AllocationRule.__args__:
        raise ValueError(f"The rule is one of {AllocationRule.__args__}, not {rule!r}.")
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder.load(vocabulary))

    def count_chunk(
        texts: list[str], spans: pa.ListArray | None = None
    ) -> pa.StructArray:
        return _count_section_tokens(
            texts,
            _build_line_sections(texts) if spans is None else spans,
            encoder.value,
            rule,
        )

    return with_udf_columns(
        docs,
        count_chunk,
        _RESULT_SCHEMA,
        text,
        *([] if sections is None else [_normalize_sections(sections)]),
    )


def count_field_tokens(
    df: DataFrame,
    *fields: str,
    separator: str = "\n",
    rule: AllocationRule = "largest",
    vocabulary: str | None = None,
) -> DataFrame:
    """Run `count_tokens` on `fields` joined by `separator`, with one section per field. Nulls are treated as empty."""
    sections, start = [], lit(0)
    for field in fields:
        end = start + F.length(or_empty(field))
        sections.append(
            struct(lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    text = concat_ws(separator, *map(or_empty, fields))
    return count_tokens(
        df, text=text, sections=array(*sections), rule=rule, vocabulary=vocabulary
    )


def _normalize_sections(sections: Column | str) -> Column:
    valid_sections = F.filter(
        sections,
        lambda section: section["start"].isNotNull() & section["end"].isNotNull(),
    )
    return coalesce(valid_sections, array())


def _build_line_sections(texts: list[str]) -> pa.ListArray:
    line_lengths = [
        [len(line) + 1 for line in text.removesuffix("\n").split("\n")] if text else []
        for text in texts
    ]
    offsets = sizes_to_offsets([len(lengths) for lengths in line_lengths])
    char_offsets = sizes_to_offsets(
        [length for lengths in line_lengths for length in lengths]
    )
    first_line = offsets[segment_ids(offsets)]
    names = pa.array(np.arange(offsets[-1]) - first_line + 1).cast(pa.string())
    return as_lists(
        as_structs(
            name=names,
            start=char_offsets[:-1] - char_offsets[first_line],
            end=char_offsets[1:] - char_offsets[first_line],
        ),
        offsets,
    )


def _count_section_tokens(
    texts: list[str], sections: pa.ListArray, encoder: Encoder, rule: AllocationRule
) -> pa.StructArray:
    """Count tokens per section, using offsets into the concatenated texts so that one join covers the whole chunk."""
    token_ids = [encoder.encode(text) for text in texts]
    text_offsets = sizes_to_offsets([len(text) for text in texts])
    section_offsets = sizes_to_offsets(sections.value_lengths().to_numpy())
    flat_sections = sections.flatten()
    text_idx = segment_ids(section_offsets)
    text_start = text_offsets[text_idx]
    text_length = np.diff(text_offsets)[text_idx]
    starts, ends = (
        text_start + flat_sections.field(field).to_numpy().clip(0, text_length)
        for field in ("start", "end")
    )

    order = np.argsort(starts, kind="stable")
    ends = np.maximum.accumulate(np.maximum(starts, ends)[order])
    starts = np.maximum(starts[order], np.append(0, ends)[:-1])
    counts, crossing_counts = _allocate_tokens(
        *encoder.spans("".join(texts), np.concatenate(token_ids)), starts, ends, rule
    )

    totals = np.array([len(ids) for ids in token_ids])
    section_structs = as_structs(
        name=flat_sections.field("name").take(order),
        start=starts - text_start,
        end=ends - text_start,
        n_tokens=counts,
    )
    return as_structs(
        n_tokens=totals,
        n_crossing=segment_sums(crossing_counts, section_offsets),
        n_outside=totals - segment_sums(counts, section_offsets),
        sections=as_lists(section_structs, section_offsets),
    )


def _allocate_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: AllocationRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Count the tokens allocated to each sorted, disjoint section, and how many of them also overlap another."""
    first_token = np.searchsorted(token_ends, starts, side="right")
    stop_token = np.searchsorted(token_starts, ends)
    overlap_counts = np.where(ends > starts, stop_token - first_token, 0)

    # Only the first and last tokens of a section can overlap another section.
    non_empty = np.flatnonzero(overlap_counts > 0)
    multi_token = np.flatnonzero(overlap_counts > 1)
    section_idx = np.append(non_empty, multi_token)
    token_idx = np.append(first_token[non_empty], stop_token[multi_token] - 1)
    overlap = np.minimum(token_ends[token_idx], ends[section_idx]) - np.maximum(
        token_starts[token_idx], starts[section_idx]
    )
    sort_key = {"largest": -overlap, "first": section_idx, "last": -section_idx}[rule]
    order = np.lexsort((section_idx, sort_key, token_idx))
    candidate_offsets = run_offsets(token_idx[order])
    candidates = section_idx[order]

    excluded_counts = np.bincount(
        np.delete(candidates, candidate_offsets[:-1]), minlength=len(starts)
    )
    crossing_counts = np.bincount(
        candidates[candidate_offsets[:-1]][np.diff(candidate_offsets) > 1],
        minlength=len(starts),
    )
    return overlap_counts - excluded_counts, crossing_counts
