"""Near-duplicate detection using ProbMinHash signatures, LSH banding and exact verification.

1. Documents with identical weighted shingles are deduplicated, leaving one representative for the later steps.
2. Each signature band is hashed to a bucket, whose leader is its minimum `doc_id`. Buckets with the same leader form a
   candidate group, so a text is replicated only a few times in the shuffle despite having many bands.
3. Each candidate group is verified in blocks of bounded size. A task emits only the edges needed to cluster its
   documents, rather than all matching pairs, and skips pairs that are already connected. Most groups fit in one block.
4. By now, a larger group has usually merged into one cluster. If not, its outliers (members outside the main cluster)
   are verified against all other members, block by block, after pruning documents with too much unique text to match.

Bucket sizes are not capped. The cost is linear both for a huge cluster of near duplicates and for a passage shared by
many unrelated documents. It is superlinear only when many documents have similarities just below the threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import as_lists, segment_ids, run_offsets
from tallyhouse.llm.prob_minhash import Shingles, band_buckets
from tallyhouse.llm.selection import deduplicate_by_id, filter_by_ids, exclude_ids
from tallyhouse.llm.workers import (
    iter_group_chunks,
    map_batches,
    sanitize_text,
    iter_text_chunks,
)
from tallyhouse.operators.graphs import connected_components, remap_values
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.plans.scratch import pin, checkpoint_with_metrics

_BLOCK_BYTES = 2 << 20
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    The default banding misses one in 17,000 pairs exactly at the threshold, and one in four million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    slots_per_band: int = 6
    block_docs: int = 128

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.bands < 64
            and 0 < self.block_docs <= 1024
        ):
            raise ValueError(
                "The threshold lies in (0, 1], with at most 63 bands and 1,024 documents a block."
            )

    @property
    def slots(self) -> int:
        return self.bands * self.slots_per_band

    @property
    def least_estimate(self) -> float:
        """Minimum estimated similarity required for an exact comparison: six standard errors below the threshold."""
        return self.threshold - 6 * math.sqrt(
            self.threshold * (1 - self.threshold) / self.slots
        )


def find_near_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents that are connected, directly or transitively, by the similarity of their full `text`.

    Returns one row per input row with `doc_id`, `class_id` (the cluster's minimum `doc_id`), `class_size` (its document
    count) and `kept` (whether this is its representative). Case and punctuation are ignored. A text shorter than a
    shingle only matches texts with the same words, and a text without words only matches identical texts. Null text is
    treated as empty. Duplicate rows are each reported, rows with a null `doc_id` are dropped, and other columns are not
    read. Empty input returns no rows.
    """
    valid_docs = docs.filter(col("doc_id").isNotNull())
    texts = valid_docs.select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    sketches = pin(_compute_sketches(texts, config))
    members = pin(_build_candidate_groups(sketches))
    texts = pin(filter_by_ids(texts, members))

    block_counts = members.groupBy("leader").agg(ceil(F.sum("load")).alias("blocks"))
    large_groups, metrics = checkpoint_with_metrics(
        block_counts.filter(col("blocks") > 1), circles=count("*")
    )
    members = skew_aware_join(members, large_groups, "leader", "left").withColumn(
        "label", col("doc_id")
    )
    clusters = connected_components(
        _link_identical_fingerprints(sketches).union(
            _verify_candidates(_split_into_blocks(members), texts, config)
        )
    )
    if metrics["circles"]:
        clusters = _link_across_blocks(
            members.filter(col("blocks").isNotNull()), texts, clusters, config
        )

    cluster_sizes = clusters.groupBy(col("component").alias("class_id")).agg(
        (count("*") + 1).alias("class_size")
    )
    labelled = remap_values(
        sketches.select("doc_id", col("doc_id").alias("class_id")), "class_id", clusters
    )
    with_sizes = skew_aware_join(
        labelled,
        cluster_sizes,
        "class_id",
        "left",
        keys_like=clusters.toDF("doc_id", "class_id"),
    )
    return with_sizes.select(
        "doc_id",
        "class_id",
        coalesce("class_size", lit(1)).alias("class_size"),
        (col("doc_id") == col("class_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per cluster, even if that row is duplicated. Rows with a null `doc_id` are retained."""
    clusters = pin(find_near_duplicate_clusters(docs, config).select("doc_id", "kept"))
    return deduplicate_by_id(
        exclude_ids(docs, clusters.filter(~col("kept"))), clusters.filter("kept")
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each document's fingerprint, LSH bucket per band and `load` (the fraction of a block it occupies)."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for chunk in iter_text_chunks(batches):
            shingles = Shingles.of(chunk["text"].to_pylist(), config.shingle_words)
            buckets = band_buckets(shingles.signatures(config.slots), config.bands)
            load = pc.binary_length(chunk["text"]).to_numpy() / _BLOCK_BYTES
            yield {
                "doc_id": chunk["doc_id"],
                "fingerprint": shingles.fingerprints(),
                "buckets": as_lists(
                    buckets.ravel(), np.arange(len(chunk) + 1) * config.bands
                ),
                "load": load.clip(1 / config.block_docs, 0.5),
            }

    return map_batches(
        texts,
        sketch_batches,
        "doc_id bigint, fingerprint binary, buckets array<bigint>, load double",
    )


def _link_identical_fingerprints(sketches: DataFrame) -> DataFrame:
    """Return an edge from each duplicate to the minimum `doc_id` with the same fingerprint."""
    return (
        skew_aware_join(sketches, _find_leaders(sketches, "fingerprint"), "fingerprint")
        .select("doc_id", "leader")
        .toDF("a", "b")
    )


def _find_leaders(rows: DataFrame, key: str) -> DataFrame:
    """Return the minimum `doc_id` for each key shared by multiple documents."""
    id_ranges = rows.groupBy(key).agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    return id_ranges.filter(col("leader") < col("last")).drop("last")


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return the members of each leader's candidate group, with a `bands` bitmask of the buckets that matched."""
    min_aggs = (F.min(name).alias(name) for name in ("doc_id", "load"))
    representatives = pin(
        sketches.groupBy("fingerprint", "buckets").agg(*min_aggs).drop("fingerprint")
    )
    entries = representatives.select(
        "doc_id", "load", posexplode("buckets").alias("band", "bucket")
    )
    collisions = skew_aware_join(entries, _find_leaders(entries, "bucket"), "bucket")
    band_mask = bit_or(expr("shiftleft(1L, band)"))
    return collisions.groupBy("leader", "doc_id").agg(
        band_mask.alias("bands"), F.max("load").alias("load")
    )


def _split_into_blocks(members: DataFrame) -> DataFrame:
    """Split each group into one `cell` per block, replicating the leader to every block so their clusters can merge."""
    num_blocks = coalesce("blocks", lit(1))
    all_blocks = sequence(lit(0), num_blocks - 1)
    own_block = array(_assign_block(num_blocks))
    assigned = members.withColumn(
        "block",
        explode(when(col("doc_id") == col("leader"), all_blocks).otherwise(own_block)),
    )
    return assigned.withColumns({"cell": xxhash64("leader", "block"), "side": lit(0)})


def _link_across_blocks(
    members: DataFrame, texts: DataFrame, clusters: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Update `clusters` with the edges between different blocks of large candidate groups."""
    members = pin(remap_values(members, "label", clusters))
    loads = members.groupBy("leader", "label").agg(F.sum("load").alias("load"))
    main_label = max_by("label", struct("load", "label")).alias("main_label")
    mixed_groups = (
        loads.groupBy("leader")
        .agg(main_label, count("*").alias("labels"))
        .filter(col("labels") > 1)
    )
    unresolved, metrics = checkpoint_with_metrics(
        skew_aware_join(members, mixed_groups, "leader"), members=count("*")
    )
    if not metrics["members"]:
        return clusters

    candidates = exclude_ids(
        unresolved, _find_unmatchable_docs(filter_by_ids(texts, unresolved), config)
    )
    merges = connected_components(
        _verify_candidates(_block_pairs(candidates), texts, config)
    )
    return pin(remap_values(clusters, "component", merges).unionByName(merges))


def _find_unmatchable_docs(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Find documents that cannot reach the threshold, using shared shingle weight as an upper bound on similarity."""

    def extract_distinct_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for chunk in iter_text_chunks(batches):
            shingles = Shingles.of(chunk["text"].to_pylist(), config.shingle_words)
            hashes, first_idx, doc_freq = np.unique(
                shingles.hashes, return_index=True, return_counts=True
            )
            doc_ids = chunk["doc_id"].take(segment_ids(shingles.bounds)[first_idx])
            yield {
                "shingle": hashes,
                "holders": doc_freq,
                "doc_id": doc_ids,
                "weight": shingles.weights[first_idx],
            }

    shingle_stats = map_batches(
        texts,
        extract_distinct_shingles,
        "shingle bigint, holders bigint, doc_id bigint, weight double",
    )
    doc_freq = F.sum("holders").alias("holders")
    min_aggs = (F.min(name).alias(name) for name in ("doc_id", "weight"))
    unique_shingles = (
        shingle_stats.groupBy("shingle")
        .agg(doc_freq, *min_aggs)
        .filter(col("holders") == 1)
    )
    unique_weights = unique_shingles.groupBy("doc_id").agg(
        F.sum("weight").alias("weight")
    )
    return unique_weights.filter(
        1 - col("weight") < config.threshold - _ROUNDING_TOLERANCE
    )


def _block_pairs(members: DataFrame) -> DataFrame:
    """Build cells pairing each outlier block with itself and its group's later outlier and main-cluster blocks."""
    is_outlier = col("label") != col("main_label")
    block_counts = members.groupBy("leader").agg(
        ceil(F.sum(when(is_outlier, col("load")).otherwise(0))).alias("stray_blocks"),
        ceil(F.sum(when(is_outlier, 0).otherwise(col("load")))).alias("main_blocks"),
    )
    outlier_blocks, main_blocks, block, other_block = map(
        col, ("stray_blocks", "main_blocks", "block", "other")
    )
    with_counts = skew_aware_join(
        members, block_counts.filter(outlier_blocks > 0), "leader"
    )
    assigned = with_counts.withColumn(
        "block",
        when(is_outlier, _assign_block(outlier_blocks)).otherwise(
            outlier_blocks + _assign_block(main_blocks)
        ),
    )
    paired_blocks = sequence(
        lit(0),
        when(is_outlier, outlier_blocks + main_blocks).otherwise(outlier_blocks) - 1,
    )
    cell = xxhash64("leader", least(block, other_block), greatest(block, other_block))
    side = signum(block - other_block).cast("int")
    return assigned.withColumn("other", explode(paired_blocks)).withColumns(
        {"cell": cell, "side": side}
    )


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("leader", "doc_id"), num_blocks)


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return verified edges (`a`, `b`) between labels.

    Within a `cell`, documents are compared with those on the opposite `side`; side 0 is compared with itself.
    """
    with_texts = candidates.select("cell", "side", "doc_id", "label", "bands").join(
        texts, "doc_id"
    )
    cells = with_texts.repartition("cell").sortWithinPartitions("cell", "doc_id")

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for chunk in iter_group_chunks(batches, "cell"):
            old_labels = chunk["label"].to_numpy()
            new_labels = _label_connected_components(chunk, config)
            yield {
                "a": old_labels[old_labels != new_labels],
                "b": new_labels[old_labels != new_labels],
            }

    return map_batches(cells, emit_edges, "a bigint, b bigint")


def _label_connected_components(
    cells: pa.RecordBatch, config: SimilarityConfig
) -> np.ndarray:
    """Return the minimum label reachable from each row through verified edges within its cell."""
    shingles = Shingles.of(cells["text"].to_pylist(), config.shingle_words)
    signatures = shingles.signatures(config.slots)
    buckets = band_buckets(signatures, config.bands)
    labels, sides, band_masks = (
        np.array(cells[name]) for name in ("label", "side", "bands")
    )

    for start, stop in pairwise(run_offsets(cells["cell"].to_numpy()).tolist()):
        cell_labels = labels[start:stop]
        for row in range(start, stop - 1):
            remaining = slice(row + 1, stop)
            candidates = (
                row
                + 1
                + np.flatnonzero(
                    (labels[remaining] != labels[row])
                    & (sides[remaining] == -sides[row])
                )
            )
            if not len(candidates):
                continue
            # A pair can occur in several candidate groups. Verify it in the one containing its first shared bucket.
            same_bucket = buckets[candidates] == buckets[row]
            candidates = candidates[
                same_bucket.any(axis=1)
                & (band_masks[row] >> same_bucket.argmax(axis=1) & 1 == 1)
            ]
            candidates = candidates[
                (signatures[candidates] == signatures[row]).mean(axis=1)
                >= config.least_estimate
            ]
            if len(candidates):
                matches = candidates[
                    shingles.similarities(row, candidates)
                    >= config.threshold - _ROUNDING_TOLERANCE
                ]
                labels_to_merge = np.append(labels[matches], labels[row])
                cell_labels[np.isin(cell_labels, labels_to_merge)] = (
                    labels_to_merge.min()
                )
    return labels
