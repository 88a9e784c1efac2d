"""Queries that apply the corpus operators to full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, length, sha2, size

from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.exact_dedup import find_exact_duplicate_groups
from tallyhouse.llm.html_extraction import extract_main_text, train_block_labeller
from tallyhouse.llm.language import identify_languages, train_language_model
from tallyhouse.llm.near_dedup import find_near_duplicate_clusters
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.tables import held_out, read_corpus_table
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity_model


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify the language of each document and its spans, excluding held-out documents from training."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans"
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each piece."""
    return pack_documents(read_corpus_table(spark, sf_dir, "documents"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a minimum similarity of 0.8."""
    return find_near_duplicate_clusters(read_corpus_table(spark, sf_dir, "documents"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and mark the highest id in each group as kept."""
    return find_exact_duplicate_groups(
        read_corpus_table(spark, sf_dir, "documents"), keep="largest"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus_table(spark, sf_dir, "pages")
    extracted = extract_main_text(pages, train_block_labeller(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each document's probability of being toxic, excluding held-out labels from training."""
    docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    scored = score_toxicity(
        docs, train_toxicity_model(docs, labels.filter(~held_out()))
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the tokens in each document, in total and per line."""
    counts = count_tokens(read_corpus_table(spark, sf_dir, "documents"))
    return counts.select(
        "doc_id", "lang", "source", "n_tokens", "n_crossing", "sections"
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document, count the words covered by benchmark 13-grams and the benchmark items matched."""
    docs, benchmark = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
