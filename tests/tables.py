"""Helpers for building small test input tables from partially specified rows."""

import json
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.sources.schemas import TABLE_SCHEMAS, as_struct

# Synthetic defaults for required columns that a test omits.
_DEFAULTS = {
    "film": {
        "title": "Untitled",
        "language_id": 1,
        "rental_duration": 3,
        "rental_rate": "4.99",
        "replacement_cost": "19.99",
        "last_update": "2022-01-01",
    },
    "film_actor": {
        "first_name": "Ann",
        "last_name": "Example",
        "last_update": "2022-01-01",
    },
    "inventory": {
        "store_id": 1,
        "last_update": "2022-01-01",
        "store_city": "Dordra",
        "store_country": "Nowhere",
        "manager_first_name": "Max",
        "manager_last_name": "Example",
    },
    "renter": {
        "store_id": 1,
        "first_name": "Ann",
        "last_name": "Example",
        "address_id": 1,
        "activebool": True,
        "create_date": "2021-01-01",
        "address": "1 Example Road",
        "district": "North",
        "phone": "",
        "city_id": 1,
        "city": "Dordra",
        "country": "Nowhere",
    },
    "rental": {
        "rental_date": "2022-04-01",
        "inventory_id": 1,
        "customer_id": 1,
        "staff_id": 1,
        "last_update": "2022-08-01",
    },
    "payment": {
        "customer_id": 1,
        "staff_id": 1,
        "rental_id": 1,
        "amount": "1.00",
        "payment_date": "2022-04-01",
    },
    "renter_changes": {"changed_at": "2022-08-01"},
    "order_changes": {"committed_at": "2024-04-02"},
    "quote_downloads": {
        "download_id": 1,
        "run_id": "run:1",
        "frequency": "1min",
        "utc_offset": "-04:00",
    },
    "staged_files": {
        "feed": "1min",
        "run_id": "run:1",
        "landed_at": "2026-03-05 15:00",
    },
    "quote_frames": {
        "frame_id": 1,
        "run_id": "run:1",
        "frequency": "1min",
        "default_ticker": "ACME",
    },
    "company_profiles": {"run_id": "run:1", "fetched_at": "2026-03-08 02:30:00.000007"},
    "film_searches": {"searched_at": "2022-04-01"},
}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Decimals, dates and timestamps may be given as strings."""
    schema = to_arrow_schema(as_struct(TABLE_SCHEMAS[table_name]))
    rows_with_defaults = [{**_DEFAULTS.get(table_name, {}), **row} for row in rows]
    return pa.Table.from_pylist(
        [
            {
                key: _coerce_value(value, schema.field(key).type)
                for key, value in row.items()
            }
            for row in rows_with_defaults
        ],
        schema,
    )


def make_dataframe(spark, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), as_struct(TABLE_SCHEMAS[table_name])
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each table as a Parquet file in `data_dir` and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def write_landing_files(landing_dir: Path, **tables: list[dict]) -> str:
    """Add a Parquet file to each table's subdirectory of `landing_dir` and return the landing directory path."""
    for table_name, rows in tables.items():
        table_dir = landing_dir / table_name
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table(table_name, rows), table_dir / "_incoming")
        (table_dir / "_incoming").rename(
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(landing_dir)


def make_records(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_bar(ticker: str | None = "ACME", minute: int = 30, **values) -> dict:
    """Build a staged price bar record."""
    return {
        "ticker": ticker,
        "timestamp": f"2026-03-05 09:{minute:02d}:00-05:00",
        **values,
    }


def make_staged_file(file_id: int, *records, feed: str = "1min") -> dict:
    """Build a staged file row with the records as its JSON body."""
    return {"file_id": file_id, "feed": feed, "body": json.dumps(records)}


def make_failing_dataframe(df: DataFrame) -> DataFrame:
    """Return a copy of the DataFrame that raises an error when its rows are evaluated."""
    column = df.columns[0]
    return df.withColumn(
        column,
        when(col(column).isNull(), col(column)).otherwise(raise_error("broken input")),
    )


@contextmanager
def stopped_at(owner, method: str):
    """Patch the method to simulate a crash and assert that the block fails with that error."""
    error = InterruptedError("stopped")
    with patch.object(owner, method, side_effect=error), pytest.raises(
        Exception, match="stopped"
    ):
        yield


@contextmanager
def settings(spark, values: dict[str, str]):
    previous = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def _coerce_value(value, arrow_type):
    if isinstance(value, str | int) and pa.types.is_decimal(arrow_type):
        return Decimal(value)
    if isinstance(value, str) and pa.types.is_timestamp(arrow_type):
        return datetime.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_date(arrow_type):
        return date.fromisoformat(value)
    return value
