import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from tallyhouse.llm import near_dedup
from tallyhouse.llm.arrays import GOLDEN_GAMMA, splitmix64
from tallyhouse.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from tallyhouse.llm.prob_minhash import Shingles
from tallyhouse.llm.queries import near_duplicates
from tests.comparing import read_records, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    with_conflicting_columns,
)


def weighted_shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    shingles = [tuple(words[start : start + 5]) for start in range(len(words) - 4)] or [
        tuple(words) or text or ""
    ]
    return {
        shingle: 1 + math.log(count) for shingle, count in Counter(shingles).items()
    }


def probability_jaccard(x, y):
    weight_pair_counts = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in x | y
    ).items()
    return sum(
        n / sum(m * max(c / a, d / b) for (c, d), m in weight_pair_counts)
        for (a, b), n in weight_pair_counts
        if a and b
    )


def brute_force_classes(texts: dict[int, str]) -> list[tuple]:
    shingles, cluster_ids = {
        doc_id: weighted_shingles(text) for doc_id, text in texts.items()
    }, {doc_id: doc_id for doc_id in texts}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingles.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    for a, b in {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }:
        if (
            cluster_ids[a] != cluster_ids[b]
            and probability_jaccard(shingles[a], shingles[b]) >= 0.8 - 1e-9
        ):
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = {
                doc_id: min_id if cluster_id == max_id else cluster_id
                for doc_id, cluster_id in cluster_ids.items()
            }
    cluster_sizes = Counter(cluster_ids.values())
    return sorted(
        (doc_id, cluster_id, cluster_sizes[cluster_id], doc_id == cluster_id)
        for doc_id, cluster_id in cluster_ids.items()
    )


def replace_random_words(rng, words, n_edits):
    edit_positions = set(rng.sample(range(len(words)), n_edits))
    return [
        random_words(rng, 1)[0] if position in edit_positions else word
        for position, word in enumerate(words)
    ]


class TestSignatures:
    @pytest.fixture
    def texts(self):
        rng = random.Random(1)
        lines = [" ".join(random_words(rng, 12)) for _ in range(6)]
        return [
            " ".join(rng.choices(lines, k=rng.randint(1, 14))) for _ in range(12)
        ] + ["", "two words"]

    def test_exact_and_estimated_similarities_match_probability_jaccard(self, texts):
        shingles = Shingles.of(texts, 5)
        expected = [
            probability_jaccard(weighted_shingles(texts[0]), weighted_shingles(text))
            for text in texts
        ]
        assert shingles.similarities(0, np.arange(len(texts))) == pytest.approx(
            expected
        )
        signatures = shingles.signatures(4096)
        assert (signatures == signatures[0]).mean(axis=1) == pytest.approx(
            expected, abs=0.03
        )

    def test_early_stopping_does_not_change_signatures(self, texts):
        for text, signature in zip(
            texts, Shingles.of(texts, 5).signatures(16), strict=True
        ):
            doc_shingles = Shingles.of([text], 5)
            draws = splitmix64(
                GOLDEN_GAMMA * np.arange(1, 500, dtype=np.uint64)[:, None]
                + doc_shingles.hashes
            )
            arrival_times, slots = (
                -np.log(((draws >> 24) + 0.5) / 2**40).cumsum(axis=0)
                / doc_shingles.weights,
                draws % 2**24 >> 20,
            )
            min_indices = [
                np.where(slots == slot, arrival_times, np.inf).min(axis=0).argmin()
                for slot in range(16)
            ]
            assert signature.tolist() == doc_shingles.hashes[min_indices].tolist()


def test_corpus_clusters_match_brute_force(spark, data_dir):
    texts = {row["doc_id"]: row["text"] for row in read_records(data_dir, "documents")}
    assert sorted(
        map(tuple, near_duplicates(spark, data_dir).collect())
    ) == brute_force_classes(texts)


def test_finds_all_matches_when_buckets_far_exceed_block_size(spark):
    rng = random.Random(2)
    base = random_words(rng, 150)
    shared_prefix = random_words(rng, 60)
    variants = [replace_random_words(rng, base, rng.randint(0, 7)) for _ in range(60)]
    shared_prefix_docs = [shared_prefix + random_words(rng, 25) for _ in range(40)]
    single_edit_copies = [
        replace_random_words(rng, words, 1)
        for words in variants[:30] + shared_prefix_docs[:10]
    ]
    edit_chain = [random_words(rng, 100)]
    for _ in range(8):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    texts = [
        " ".join(words)
        for words in variants + shared_prefix_docs + single_edit_copies + edit_chain
    ]
    rng.shuffle(texts)

    with patch.object(
        near_dedup, "_block_pairs", wraps=near_dedup._block_pairs
    ) as block_pairs_spy:
        clusters_df = find_near_duplicate_clusters(
            make_documents(spark, texts), SimilarityConfig(block_docs=4)
        )
    assert sorted(map(tuple, clusters_df.collect())) == brute_force_classes(
        dict(enumerate(texts))
    )
    candidate_texts = {
        texts[row.doc_id] for row in block_pairs_spy.call_args.args[0].collect()
    }
    assert candidate_texts and not candidate_texts & {
        " ".join(words) for words in shared_prefix_docs[10:]
    }


def test_handles_threshold_edge_case_texts_duplicates_and_conflicting_columns(
    spark, as_if_large
):
    rng = random.Random(3)
    at_threshold = random_words(rng, 104)
    below_threshold = random_words(rng, 104)
    long_doc = random_words(rng, 100_000)
    word_lists = [
        at_threshold,
        at_threshold[:84],
        below_threshold,
        below_threshold[:83],
        long_doc,
        replace_random_words(rng, long_doc, 500),
    ]
    word_lists.append(long_doc[:50_000] + random_words(rng, 50_000))
    extra_rows = [(30, "X!"), (31, "!?"), (32, "twice"), (32, "twice"), (None, "no id")]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(map(" ".join, word_lists), 20),
        *extra_rows,
    ]
    results = find_near_duplicate_clusters(
        with_conflicting_columns(
            make_documents(spark, rows), "class_id leader label load kept"
        )
    ).collect()
    assert len(results) == len(rows) - 1
    assert {row.doc_id: row.class_id for row in results if not row.kept} == {
        1: 0,
        21: 20,
        25: 24,
        30: 5,
    }


def test_deduplication_keeps_one_unchanged_row_per_cluster(spark):
    docs_df = with_conflicting_columns(
        make_documents(
            spark, [(1, "a b"), (2, "A, b"), (3, "c"), (3, "c"), (None, "a b")]
        ),
        "kept rows",
    )
    expected_rows = [(1, "a b"), (3, "c"), (None, "a b")]
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == [
        (*row, "extra", "extra") for row in expected_rows
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicate_clusters(make_documents(spark, [])).collect() == []
