"""Helpers for saving a DataFrame as a table and reading a stored table by path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.operators.changes import VERSION, filter_live_images
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.schemas import as_struct
from tallyhouse.sources.versioned import VersionedTable


def store_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the versioned table at `path` with `rows` and read it back."""
    table = VersionedTable(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a versioned or keyed table, such as a materialized view, audit trail or migration target."""
    state = VersionedTable(spark, path, StructType()).state()
    if not state.version:
        raise FileNotFoundError(f"No stored table at {path}")
    schema = as_struct(state.schema)
    if VERSION not in schema.names:
        return VersionedTable(spark, path, schema).read()
    table = KeyedTable(spark, path, schema[: schema.names.index(VERSION)])
    return filter_live_images(table.images(), table.stored.read(), table.key).select(
        *table.columns
    )
