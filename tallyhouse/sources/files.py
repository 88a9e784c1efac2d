"""CSV, JSON Lines and Parquet I/O, configured so that strings round-trip losslessly.

Writers fail if the output directory exists, unless `overwrite` is set. Overwriting never deletes data: the existing
directory stays in place until the new output is fully staged, and is then archived.
"""

import uuid
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.functions.rows import EXACT_JSON_OPTIONS
from tallyhouse.sources import folders

# Escape quotes by doubling them and preserve whitespace. Null is written as an empty field, an empty string as "".
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark reads a quoted empty string as null unless `nullValue` is overridden. Use Unicode noncharacters as a sentinel.
_UNUSED_NULL_TOKEN = "\uffff\ufffe"


def write_csv(df: DataFrame, path: str, *, overwrite: bool = False) -> None:
    """Write a DataFrame to a directory as UTF-8 CSV, with a header in each file."""
    writer = df.write.options(
        **_CSV_OPTIONS, timestampNTZFormat=EXACT_JSON_OPTIONS["timestampNTZFormat"]
    )
    _write(df.sparkSession, writer.csv, path, overwrite)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    *,
    line_end: str | None = None,
    texts: Collection[str] = (),
) -> DataFrame:
    """Read UTF-8 CSV with a header. Without a schema, types are inferred in an extra pass over the files.

    Columns in `texts` are read as strings regardless of their inferred type, so that `007` does not become 7.

    Quoted fields may span lines, so each file is read by a single task. The line separator is auto-detected unless
    `line_end` is set. Carriage returns inside fields are only guaranteed to be preserved when it is set.
    """
    folders.require_exists(spark, path, "CSV input")
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=_UNUSED_NULL_TOKEN, mode="FAILFAST"
    )
    df = reader.csv(
        path,
        schema=schema,
        inferSchema=schema is None,
        enforceSchema=False,
        lineSep=line_end,
    )
    if schema is not None or not texts:
        return df
    fields = [
        StructField(field.name, StringType()) if field.name in texts else field
        for field in df.schema
    ]
    return read_csv(spark, path, StructType(fields), line_end=line_end)


def write_json_lines(df: DataFrame, path: str, *, overwrite: bool = False) -> None:
    """Write a DataFrame to a directory as JSON Lines."""
    _write(
        df.sparkSession, df.write.options(**EXACT_JSON_OPTIONS).json, path, overwrite
    )


def read_json_lines(
    spark: SparkSession, path: str, schema: str | StructType | None = None
) -> DataFrame:
    """Read JSON Lines. Without a schema, types are inferred in an extra pass over the files."""
    folders.require_exists(spark, path, "JSON input")
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def write_output(df: DataFrame, path: str, *, overwrite: bool = False) -> DataFrame:
    """Write a DataFrame to a directory as Parquet and read it back."""
    _write(df.sparkSession, df.write.parquet, path, overwrite)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _write(
    spark: SparkSession, write_fn: Callable[[str], None], path: str, overwrite: bool
) -> None:
    if overwrite and folders.exists(spark, path):
        staging_path = folders.get_sibling_path(path, f"_draft-{uuid.uuid4().hex}")
        write_fn(staging_path)
        folders.set_aside(spark, path)
        folders.move(spark, staging_path, path)
        spark.catalog.refreshByPath(path)
    else:
        folders.require_absent(spark, path)
        write_fn(path)
