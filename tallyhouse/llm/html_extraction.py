"""Extract the main text of web pages with a recurrent block labeller.

Each block is encoded as a feature vector of tag-path names, hashed words and a few structural features.
A bidirectional LSTM classifies each block in the sequence as main text or boilerplate (based on Leonhardt, Anand and
Khosla, "Boilerplate removal using a neural sequence labeling model", 2020).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, octet_length

from tallyhouse.llm.arrays import as_structs, sizes_to_offsets, concat_ranges
from tallyhouse.llm.html_blocks import Block, parse_blocks
from tallyhouse.llm.lstm import BiLstm
from tallyhouse.llm.page_layouts import generate_synthetic_page
from tallyhouse.llm.selection import bounded_sample
from tallyhouse.llm.words import Words
from tallyhouse.llm.workers import sanitize_text, with_udf_columns

_PATH_NAMES = 256
_WORD_BUCKETS = 512
_MEASURES = 6
_WIDTH = 24
_PAGES_PER_NAME = 3
_PAGES_PER_STEP = 24
_RATE = 0.02
_BLOCK_BATCH_SIZE = 2048

# Matches an <article> containing only prose, whose content can be used as the page's main-text label.
_PLAIN_ARTICLE_PATTERN = re.compile(
    r"<article\b[^>]*>((?:[^<]|</?(?:h[1-6]|p|br|b|i|em|strong|blockquote|pre|code)/?>)*+)</article>",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class BlockLabeller:
    """A block classifier consisting of a tag-path vocabulary (name to bitmask) and a BiLSTM."""

    bits: dict[str, int]
    network: BiLstm

    @classmethod
    def fit(
        cls, examples: Sequence[tuple[str, str]], steps: int = 400
    ) -> BlockLabeller:
        """Train on (HTML, main text) pairs, where the main text has one line per block."""
        name_masks = {
            name: 1 << i
            for i, name in enumerate(
                _find_common_path_names(html for html, _ in examples)
            )
        }
        pages = [
            (parse_blocks(html, name_masks), set(main_text.split("\n")))
            for html, main_text in examples
        ]
        pages = [(blocks, lines) for blocks, lines in pages if blocks]
        if not pages:
            raise ValueError("There is no page with text to learn from.")
        features = _BlockFeatures.of([block for blocks, _ in pages for block in blocks])
        labels = np.array(
            [block.text in lines for blocks, lines in pages for block in blocks],
            np.float32,
        )
        offsets = sizes_to_offsets([len(blocks) for blocks, _ in pages])
        rng = np.random.default_rng(0)

        def iter_batches() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            while True:
                page_indices = rng.integers(len(pages), size=_PAGES_PER_STEP)
                sizes = offsets[page_indices + 1] - offsets[page_indices]
                rows = concat_ranges(offsets[page_indices], sizes)
                yield features.dense(rows), sizes_to_offsets(sizes), labels[rows]

        network = BiLstm.untrained(_PATH_NAMES + _WORD_BUCKETS + _MEASURES, _WIDTH, rng)
        network.fit(iter_batches(), np.linspace(_RATE, 0, steps).tolist())
        return cls(name_masks, network)

    def main_texts(self, htmls: Sequence[str]) -> list[str]:
        """Return the predicted main text of each page, one block per line."""
        pages = [parse_blocks(html, self.bits) for html in htmls]
        blocks = [block for page in pages for block in page]
        offsets = sizes_to_offsets([len(page) for page in pages])
        features = _BlockFeatures.of(blocks)
        batches = np.array_split(
            np.arange(len(blocks)), len(blocks) // _BLOCK_BATCH_SIZE + 1
        )
        embeddings = np.concatenate(
            [self.network.embed(features.dense(rows)) for rows in batches]
        )
        is_main = (self.network.logits(embeddings, offsets) > 0).tolist()
        texts = [block.text for block in blocks]
        return [
            "\n".join(compress(texts[start:end], is_main[start:end]))
            for start, end in pairwise(offsets)
        ]


def train_block_labeller(
    pages: DataFrame,
    *,
    html: str = "html",
    main_text: str | None = None,
    max_pages: int = 300,
    max_page_bytes: int = 100_000,
    practice_pages: int = 1500,
) -> BlockLabeller:
    """Train a labeller on a sample of up to `max_pages` distinct pages, dropping any over `max_page_bytes`.

    Labels come from the `main_text` column, falling back to the page's <article> if there is exactly one and it
    contains only prose. Words from the sample are also used to generate `practice_pages` synthetic pages, so labelled
    data is optional.
    """
    label_col = lit(None).cast("string") if main_text is None else col(main_text)
    candidates = pages.select(
        sanitize_text(html).alias("html"), label_col.alias("main_text")
    )
    sample_df = bounded_sample(candidates, max_pages, "html", "main_text")
    sample = sample_df.filter(
        octet_length(concat_ws("", "html", "main_text")) <= max_page_bytes
    ).collect()

    labelled = [
        (page, _extract_article_text(page) if text is None else text)
        for page, text in sample
    ]
    words = [
        word
        for page, _ in sample
        for block in parse_blocks(page, {})
        for word in block.text.split()
    ]
    synthetic = [generate_synthetic_page(words, seed) for seed in range(practice_pages)]
    return BlockLabeller.fit(
        [example for example in labelled if example[1] is not None] + synthetic
    )


def extract_main_text(
    pages: DataFrame, labeller: BlockLabeller, *, html: str = "html"
) -> DataFrame:
    """Add a `text` column with the main-text blocks of each full page, in document order and joined by newlines.

    Character references are decoded, and whitespace within a block is collapsed. Scripts, styles and hidden elements
    are excluded. Null pages and pages with no main text produce an empty string. Duplicate rows are preserved, empty
    input returns no rows, and an existing `text` column is overwritten.
    """
    broadcast_labeller = pages.sparkSession.sparkContext.broadcast(labeller)

    def extract_batch(htmls: list[str]) -> pa.StructArray:
        return as_structs(
            text=pa.array(broadcast_labeller.value.main_texts(htmls), pa.string())
        )

    return with_udf_columns(pages, extract_batch, "text string", html)


@dataclass(frozen=True)
class _BlockFeatures:
    """Compact representation of the input features for a sequence of blocks."""

    paths: np.ndarray
    word_buckets: np.ndarray
    word_bounds: np.ndarray
    measures: np.ndarray

    @classmethod
    def of(cls, blocks: Sequence[Block]) -> _BlockFeatures:
        words = Words.of([block.text for block in blocks])
        paths = np.frombuffer(
            b"".join(block.path.to_bytes(_PATH_NAMES // 8) for block in blocks),
            np.uint8,
        )
        stats = [
            (block.linked_share, block.text[-1] in ".!?", block.climb, block.descent, 1)
            for block in blocks
        ]
        structural = np.column_stack(
            (
                np.reshape(stats, (-1, _MEASURES - 1)),
                np.log1p(np.diff(words.bounds)) / 2,
            )
        )
        buckets = (words.hashes % _WORD_BUCKETS).astype(np.int16)
        return cls(
            paths.reshape(-1, _PATH_NAMES // 8),
            buckets,
            words.bounds,
            structural.clip(max=3),
        )

    def dense(self, rows: np.ndarray) -> np.ndarray:
        """Return one dense vector per row: multi-hot path names, hashed term frequencies and structural features."""
        counts = self.word_bounds[rows + 1] - self.word_bounds[rows]
        buckets = self.word_buckets[concat_ranges(self.word_bounds[rows], counts)]
        flat_indices = np.repeat(np.arange(len(rows)) * _WORD_BUCKETS, counts) + buckets
        term_freqs = np.bincount(
            flat_indices,
            np.repeat(1 / counts.clip(min=1), counts),
            len(rows) * _WORD_BUCKETS,
        )
        parts = (
            np.unpackbits(self.paths[rows], axis=1),
            term_freqs.reshape(-1, _WORD_BUCKETS),
            self.measures[rows],
        )
        return np.concatenate(parts, axis=1, dtype=np.float32)


def _find_common_path_names(htmls: Iterator[str]) -> list[str]:
    doc_freqs = Counter()
    for html in htmls:
        parse_blocks(html, {}, names := set())
        doc_freqs.update(sorted(names))
    return [
        name
        for name, count in doc_freqs.most_common(_PATH_NAMES)
        if count >= _PAGES_PER_NAME
    ]


def _extract_article_text(html: str) -> str | None:
    article = (
        _PLAIN_ARTICLE_PATTERN.search(html)
        if html.lower().count("<article") == 1
        else None
    )
    return article and "\n".join(block.text for block in parse_blocks(article[1], {}))
