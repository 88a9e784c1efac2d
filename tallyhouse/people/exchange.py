"""Import and export of people as UTF-8 CSV with a header and as JSON Lines."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from tallyhouse.operators.columns import union_with_label
from tallyhouse.plans.together import run_concurrently
from tallyhouse.sources.files import (
    read_csv,
    read_json_lines,
    write_csv,
    write_json_lines,
)
from tallyhouse.sources.schemas import as_struct

FIELDS = ("id", "name", "age", "city")
PERSON_SCHEMA = "id bigint, name string, age int, city string"


def export_people(people: DataFrame, csv_path: str, json_path: str) -> None:
    """Write `people` to CSV and JSON Lines concurrently."""
    writes = [
        partial(write_csv, people, csv_path),
        partial(write_json_lines, people, json_path),
    ]
    run_concurrently(people.sparkSession, writes)


def cast_to_person_schema(df: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Cast and rename columns to `PERSON_SCHEMA`. `fields` lists the source columns for id, name, age and city."""
    field_pairs = zip(fields, as_struct(PERSON_SCHEMA), strict=True)
    return df.select(
        *(
            col(name).cast(field.dataType).alias(field.name)
            for name, field in field_pairs
        )
    )


def get_text_fields(fields: Sequence[str] = FIELDS) -> list[str]:
    """Return the `fields` that map to string columns (name and city)."""
    return [
        name
        for name, field in zip(fields, as_struct(PERSON_SCHEMA), strict=True)
        if field.dataType == StringType()
    ]


def import_people(
    spark: SparkSession,
    csv_path: str,
    json_path: str,
    csv_schema: str | None = None,
    *,
    line_end: str | None = None
) -> DataFrame:
    """Read and union people from CSV and JSON Lines, with `file_format` as the first column.

    The CSV types of id and age are inferred unless `csv_schema` is given. See `read_csv` for `line_end`.
    """
    csv_df = cast_to_person_schema(
        read_csv(
            spark, csv_path, csv_schema, line_end=line_end, texts=get_text_fields()
        )
    )
    return union_with_label(
        "file_format",
        {"csv": csv_df, "json": read_json_lines(spark, json_path, PERSON_SCHEMA)},
    )
