"""Detect and remove benchmark contamination in training documents, using only Spark SQL.

The benchmark's word windows (n-grams) are broadcast as a hash set. Each word position in each document probes it with a
hash of the words starting there, and matches are verified by comparing the actual words. Only matches are shuffled.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.selection import exclude_ids
from tallyhouse.llm.text import ascii_lower, or_empty
from tallyhouse.plans.scratch import pin, checkpoint_with_metrics

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

# Per-row and per-string memory overhead in a broadcast hash table, excluding character data.
_ROW_BYTES, _STRING_BYTES = 128, 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    threshold_denominator: int = 20,
    max_broadcast_bytes: int = 256 << 20,
) -> DataFrame:
    """Report, for each `doc_id`, how much of its `text` also appears in a `text` of the `benchmark`.

    Words are compared after ASCII lowercasing. A window is `window` consecutive words of an item, or the entire item if
    it is shorter. The result has `n_words`; `n_hit`, the number of words covered by any matched window; the sorted
    `items` (`item_id` as a string) containing such a window; the matched `spans`, as half-open ranges of zero-based
    word indices; and `contaminated`, true if at least 1 / `threshold_denominator` of the words match.

    A null text has no words, an item with a null id matches but is not listed, and duplicate rows count once. Different
    texts with the same or a null `doc_id` get one row each, distinguished by `text_hash`. Other columns are not read.
    If the windows exceed `max_broadcast_bytes`, they are split into shards of that size, with one corpus scan per
    shard. An empty benchmark matches nothing, and an empty corpus returns no rows.
    """
    windows, metrics = checkpoint_with_metrics(
        _build_benchmark_windows(benchmark, window),
        shortest=F.min(F.size("window")),
        bytes=F.sum(_estimate_memory_bytes()),
    )
    num_shards = math.ceil((metrics["bytes"] or 1) / max_broadcast_bytes)
    tokenized = docs.select("doc_id", _text_hash(), _words("text").alias("words"))
    window_shard = pmod(xxhash64("window"), lit(num_shards))
    shard_matches = (
        _match_windows(
            tokenized, windows.filter(window_shard == shard), metrics["shortest"] or 1
        )
        for shard in range(num_shards)
    )

    matches_by_doc = reduce(DataFrame.union, shard_matches).groupBy(
        "doc_id", "text_hash"
    )
    report = matches_by_doc.agg(
        F.max("n_words").cast("bigint").alias("n_words"),
        sort_array(array_distinct(flatten(collect_set("items")))).alias("items"),
        sort_array(collect_list("start")).alias("starts"),
        sort_array(collect_list("end")).alias("ends"),
    ).withColumn("spans", _merge_spans(col("starts"), col("ends")))
    n_hit = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    is_contaminated = (col("n_hit") > 0) & (
        threshold_denominator * col("n_hit") >= col("n_words")
    )
    labeled = report.withColumn("n_hit", n_hit).withColumn(
        "contaminated", is_contaminated
    )
    return labeled.select(
        "doc_id", "n_words", "n_hit", "items", "spans", "contaminated", "text_hash"
    )


def drop_contaminated(docs: DataFrame, report: DataFrame) -> DataFrame:
    """Drop rows whose `doc_id` is flagged in the `find_contamination` report. Rows with a null `doc_id` are kept."""
    return exclude_ids(docs, report.filter("contaminated"))


def cut_contaminated_spans(docs: DataFrame, report: DataFrame) -> DataFrame:
    """Remove each word matched in `report`, with its trailing separators, from `text`. All rows are kept."""
    hits = pin(
        report.filter(col("n_hit") > 0).select(
            struct("doc_id", "text_hash").alias("key"), "spans"
        )
    )
    keyed = docs.select(
        struct("doc_id", _text_hash()).alias("key"), struct("*").alias("row")
    )
    joined = keyed.join(hits, "key", "left")
    is_hit = col("spans").isNotNull()
    text = col("row.text")
    pieces = regexp_extract_all(text, lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)
    starts = array_prepend("spans.end", 0)
    ends = array_append("spans.start", F.size("pieces"))
    clean_pieces = flatten(
        zip_with(
            starts, ends, lambda start, end: F.slice("pieces", start + 1, end - start)
        )
    )
    clean_text = concat(
        regexp_extract(text, f"^[{_SEPARATORS}]*", 0), array_join(clean_pieces, "")
    )
    row = col("row").withField("text", when(is_hit, clean_text).otherwise(text))
    return (
        joined.withColumn("pieces", when(is_hit, pieces))
        .select(row.alias("row"))
        .select("row.*")
    )


def _text_hash() -> Column:
    return xxhash64(or_empty("text")).alias("text_hash")


def _words(text_col: str) -> Column:
    return regexp_extract_all(
        ascii_lower(or_empty(text_col)), lit(f"[^{_SEPARATORS}]+"), 0
    )


def _build_benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Return each distinct `window` of words with the `items` that contain it."""
    items = benchmark.select(
        col("item_id").cast("string"), _words("text").alias("words")
    ).filter(F.size("words") > 0)
    starts = sequence(lit(1), greatest(F.size("words") - size + 1, lit(1)))
    windows = items.withColumn("start", explode(starts)).withColumn(
        "window", F.slice("words", col("start"), size)
    )
    return windows.groupBy("window").agg(collect_set("item_id").alias("items"))


def _estimate_memory_bytes() -> Column:
    key_and_row = concat("window", "window", "items")
    return (
        _ROW_BYTES
        + _STRING_BYTES * F.size(key_and_row)
        + octet_length(array_join(key_and_row, ""))
    )


def _match_windows(
    docs: DataFrame, windows: DataFrame, prefix_length: int
) -> DataFrame:
    """Return one row per window match, and at least one row per document.

    All steps run in a single whole-stage codegen loop, where a document's words are referenced and never copied.
    """

    def hash_prefix(words_col: str, start: Column) -> Column:
        return xxhash64(
            *(get(words_col, start + offset) for offset in range(prefix_length))
        )

    prefixes = windows.select(
        hash_prefix("window", lit(0)).alias("opening"), F.size("window").alias("length")
    ).distinct()
    positions = docs.select("*", posexplode_outer("words").alias("start", "word"))
    hashed = positions.withColumn("opening", hash_prefix("words", col("start")))
    candidates = hashed.join(broadcast(prefixes), "opening", "left")
    candidate_windows = candidates.withColumn(
        "window", F.slice("words", col("start") + 1, col("length"))
    )
    verified = candidate_windows.join(broadcast(windows), "window", "left")
    is_hit = col("items").isNotNull()
    return verified.filter(is_hit | (coalesce("start", lit(0)) == 0)).select(
        "doc_id",
        "text_hash",
        F.size("words").alias("n_words"),
        when(is_hit, col("start")).alias("start"),
        when(is_hit, col("start") + col("length")).alias("end"),
        "items",
    )


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Merge spans given independently sorted starts and ends. A gap occurs where a start exceeds the previous end."""
    merged_starts = F.filter(
        starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
    )
    return zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
