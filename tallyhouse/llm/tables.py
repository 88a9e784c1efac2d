"""Schemas and reader for the corpus tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tallyhouse.sources import folders

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` with its declared schema."""
    path = f"{data_dir}/{name}.parquet"
    folders.require_exists(spark, path, f"Table {name!r}")
    return spark.read.schema(CORPUS_TABLES[name]).parquet(path)


def held_out() -> Column:
    """Return a predicate for the 25% holdout split, which is excluded from training and used for evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2
