"""Small synthetic corpora and helpers for the tests."""

import random
from string import ascii_lowercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.sources.literals import from_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "?!",
    "42",
    "x",
    "Ünï çödé 星星 🙂 \x00 e\u0301",
    "a" * 200_000,
    "long text " * 60_000,
]


def make_documents(spark, texts) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text)` tuples or plain texts, which use their index as the ID."""
    rows = [
        text if isinstance(text, tuple) else (index, text)
        for index, text in enumerate(texts)
    ]
    return from_rows(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add a column for each space-separated name to test for collisions with an operator's own columns."""
    return df.withColumns(dict.fromkeys(column_names.split(), lit("extra")))


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def random_words(
    rng: random.Random, count: int, alphabet: str = ascii_lowercase
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]
