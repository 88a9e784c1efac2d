"""Helpers for creating DataFrames from literal rows or integer ranges."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.schemas import as_struct


def from_rows(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from literal rows. They are serialized with Arrow, so reading them needs no Python workers."""
    struct_type = as_struct(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    select_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in as_struct(schema)
    ]
    return spark.sql(f"SELECT {', '.join(select_exprs)} WHERE false")


def generate_series(spark: SparkSession, first: int, last: int) -> DataFrame:
    """Generate the integers from `first` to `last` inclusive as column `id`."""
    return spark.range(first, last + 1)
