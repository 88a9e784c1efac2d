"""File-based entry points for the people and staff reports.

People are read from CSV, or JSON Lines if `json_lines` is set. `fields` names the id, name, age and city columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.people import ages, staff
from tallyhouse.people.exchange import FIELDS, cast_to_person_schema, get_text_fields
from tallyhouse.sources import folders
from tallyhouse.sources.files import read_csv, read_json_lines


def age_statistics(
    spark: SparkSession,
    people_path: str,
    json_lines: bool = False,
    fields: Sequence[str] = FIELDS,
) -> DataFrame:
    """Compute head count and age mean, min, max and standard deviation, per city and overall."""
    return ages.age_statistics(_read_people(spark, people_path, json_lines, fields))


def age_bands(
    spark: SparkSession,
    people_path: str,
    json_lines: bool = False,
    fields: Sequence[str] = FIELDS,
) -> DataFrame:
    """Count people per city and age band."""
    return ages.age_bands(_read_people(spark, people_path, json_lines, fields))


def older_people(
    spark: SparkSession,
    people_path: str,
    age: int = 30,
    city: str | None = None,
    json_lines: bool = False,
    fields: Sequence[str] = FIELDS,
) -> DataFrame:
    """Return people older than `age`, optionally filtered by `city`, numbered from oldest to youngest."""
    return ages.filter_older_than(
        _read_people(spark, people_path, json_lines, fields), age, city
    )


def salary_statistics(spark: SparkSession, employees_path: str) -> DataFrame:
    """Compute head count and salary statistics per department from a Parquet table of employees."""
    folders.require_exists(spark, employees_path, "Employee table")
    return staff.summarize_department_salaries(spark.read.parquet(employees_path))


def _read_people(
    spark: SparkSession, path: str, json_lines: bool, fields: Sequence[str]
) -> DataFrame:
    raw_df = (
        read_json_lines(spark, path)
        if json_lines
        else read_csv(spark, path, texts=get_text_fields(fields))
    )
    return ages.register_people_view(cast_to_person_schema(raw_df, fields))
