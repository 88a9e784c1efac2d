"""Input table readers. Each table is a Parquet file or directory named `<name>.parquet` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import folders
from tallyhouse.sources.schemas import TABLE_SCHEMAS, require_schema


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, verify: bool = False
) -> DataFrame:
    """Read a table with its declared schema.

    If `verify` is set, validate the file schema first. This triggers a small Spark job, but catches missing columns,
    which the Parquet reader would otherwise fill with nulls.
    """
    path = f"{data_dir}/{name}.parquet"
    folders.require_exists(spark, path, f"Table {name!r}")
    if verify:
        return require_schema(
            spark.read.parquet(path), TABLE_SCHEMAS[name], f"Table {name!r}"
        )
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str, verify: bool = False
) -> list[DataFrame]:
    """Read the named tables and return them in the given order."""
    return [read_table(spark, data_dir, name, verify=verify) for name in table_names]
