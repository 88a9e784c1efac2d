"""Data quality checks for the tables in a data directory. The checks return no rows for clean tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, explode, lit
from pyspark.sql.types import StructField, TimestampNTZType

from tallyhouse.accounts.statements import (
    REQUIRED_COLUMNS,
    assigns_column,
    with_defaults,
)
from tallyhouse.functions.times import format_timestamp_micros
from tallyhouse.operators.columns import coerce_numeric, union_with_label
from tallyhouse.operators.constraints import (
    find_duplicate_keys,
    not_null,
    find_orphan_rows,
    find_violations,
)
from tallyhouse.plans.scratch import new_scratch_path
from tallyhouse.quality.clean_load import load_clean
from tallyhouse.quality.schema_rules import FOREIGN_KEYS, UNIQUE_KEYS, get_column_rules
from tallyhouse.sources.datasets import read_table, read_tables
from tallyhouse.sources.stored import store_table

# Columns expected to hold integers when present in a customer extract.
INTEGER_COLUMNS = ("store_id", "active", "postal_code", "country_id")


def check_column_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return invalid film ratings and release years, and NOT NULL violations in change statements."""
    film, statements = read_tables(spark, data_dir, "film", "renter_changes")
    statement_rules = [
        not_null(name, when=assigns_column(name)) for name in REQUIRED_COLUMNS
    ]
    violations = {
        "film": find_violations(film, "film_id", get_column_rules("film")),
        "renter_changes": find_violations(
            with_defaults(statements), "change_id", statement_rules
        ).distinct(),
    }
    return store_table(
        union_with_label("table_name", violations),
        f"{output_dir or new_scratch_path(spark, 'quality')}/violations",
    )


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return key values that violate a unique constraint, with composite key fields joined by '|'."""
    film_actor, film, rental, payment = read_tables(
        spark, data_dir, "film_actor", "film", "rental", "payment"
    )
    key_dfs = {
        "film_actor": film_actor.select(*UNIQUE_KEYS["film_actor"]),
        "film_category": film.select(
            "film_id", explode("categories").alias("category")
        ),
        "rental": rental.select(*UNIQUE_KEYS["rental"]),
        "payment": payment.select("payment_id"),
    }

    def find_duplicates(key_df: DataFrame) -> DataFrame:
        key_value = concat_ws("|", *map(_cast_to_string, key_df.schema))
        return find_duplicate_keys(key_df, key_df.columns).select(
            key_value.alias("key_value"), "copies"
        )

    return union_with_label(
        "key_name", {name: find_duplicates(key_df) for name, key_df in key_dfs.items()}
    )


def check_orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose foreign key has no matching parent row, identified by their table's first column."""

    def find_orphans(child_name: str, key: str, parent_name: str) -> DataFrame:
        child, parent = read_tables(spark, data_dir, child_name, parent_name)
        orphans = find_orphan_rows(
            child.select(col(child.columns[0]).alias("row_id"), key), parent, key
        )
        return orphans.select(
            lit(key).alias("column_name"), "row_id", col(key).alias("missing_id")
        )

    all_orphans = union_with_label(
        "table_name",
        [
            (child, find_orphans(child, key, parent))
            for child, key, parent in FOREIGN_KEYS
        ],
    )
    return all_orphans.groupBy(*all_orphans.columns).agg(count("*").alias("copies"))


def rental_clean_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the six rental tables, rejecting constraint violations and their dependent rows; count each outcome."""
    return load_clean(
        spark, data_dir, output_dir or new_scratch_path(spark, "clean-load")
    )


def coerce_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce numeric customer columns to integers, replacing null or unparseable values with 0."""
    coerced = coerce_numeric(read_table(spark, data_dir, "renter"), INTEGER_COLUMNS)
    return coerced.select(
        "customer_id", *(name for name in INTEGER_COLUMNS if name in coerced.columns)
    )


def _cast_to_string(field: StructField) -> Column:
    column = col(field.name)
    return (
        format_timestamp_micros(column)
        if isinstance(field.dataType, TimestampNTZType)
        else column.cast("string")
    )
