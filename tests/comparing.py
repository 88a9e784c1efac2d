"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import math
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.tables import settings


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows) -> list[tuple]:
    """Sort by non-float columns first, so that floating-point error cannot change the order."""

    def sort_key(row):
        exact_values = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return repr(exact_values), [
            repr(round(value, 6)) for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, raising the metadata length limit so that pushed filters are not truncated."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def read_records(data_dir: str, table: str) -> list[dict]:
    """Read an input table as a list of dictionaries, without using Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_duckdb(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(sort_rows(actual), sort_rows(expected), strict=True):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    columns, expected = run_duckdb(data_dir, sql)
    assert df.columns == columns
    assert_same_rows([tuple(row) for row in df.collect()], expected)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right
