"""Input table schemas and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Core customer columns. The `renter` table appends the customer's address columns to these.
CUSTOMER_SCHEMA = (
    "customer_id bigint, store_id bigint, first_name string, last_name string, email string, address_id bigint, "
    "activebool boolean, create_date date, last_update timestamp_ntz, active int"
)

ORDER_SCHEMA = "order_id bigint, customer_name string, amount decimal(10,2), created_at timestamp_ntz"

# A price download repeats these columns for each ticker in its watchlist, suffixed by position, e.g. `open_1`.
QUOTE_FIELDS = ("open", "high", "low", "close", "adj_close", "volume")

# The cells of one price frame row, stored as an array because the number of columns varies.
FRAME_CELLS_TYPE = "array<struct<ticker:string, field:string, value:double>>"

TABLE_SCHEMAS = {
    # Film rental
    "film": (
        "film_id bigint, title string, description string, release_year int, language_id bigint, "
        "original_language_id bigint, rental_duration smallint, rental_rate decimal(4,2), length smallint, "
        "replacement_cost decimal(5,2), rating string, last_update timestamp_ntz, special_features array<string>, "
        "categories array<string>"
    ),
    "film_actor": "actor_id bigint, film_id bigint, first_name string, last_name string, last_update timestamp_ntz",
    "inventory": (
        "inventory_id bigint, film_id bigint, store_id bigint, last_update timestamp_ntz, store_city string, "
        "store_country string, manager_first_name string, manager_last_name string"
    ),
    "renter": (
        f"{CUSTOMER_SCHEMA}, address string, address2 string, district string, postal_code string, phone string, "
        "city_id bigint, city string, country string"
    ),
    "rental": (
        "rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint, "
        "return_date timestamp_ntz, staff_id bigint, last_update timestamp_ntz"
    ),
    "payment": (
        "payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint, amount decimal(5,2), "
        "payment_date timestamp_ntz"
    ),
    "renter_changes": (
        "change_id bigint, op string, changed_at timestamp_ntz, changed_by string, customer_id bigint, "
        "new_customer_id bigint, set_columns array<string>, store_id bigint, first_name string, last_name string, "
        "email string, address_id bigint, activebool boolean, active int"
    ),
    # Order migration
    "source_orders": ORDER_SCHEMA,
    "replica_orders": ORDER_SCHEMA,
    "order_changes": (
        "change_id bigint, op string, committed_at timestamp_ntz, order_id bigint, old_order_id bigint, "
        "customer_name string, amount decimal(10,2), created_at timestamp_ntz"
    ),
    # Market data
    "quote_downloads": (
        "row_id bigint, download_id bigint, run_id string, frequency string, tickers array<string>, "
        "bar_time timestamp_ntz, utc_offset string, "
        + ", ".join(
            f"{field}_{slot} double" for slot in range(1, 6) for field in QUOTE_FIELDS
        )
    ),
    "staged_files": "file_id bigint, feed string, run_id string, landed_at timestamp_ntz, body string",
    "quote_frames": (
        "row_id bigint, frame_id bigint, run_id string, frequency string, default_ticker string, "
        f"bar_time timestamp_ntz, cells {FRAME_CELLS_TYPE}"
    ),
    "company_profiles": "profile_id bigint, run_id string, ticker string, fetched_at timestamp_ntz, body string",
    # Film search
    "film_english": "film_id bigint, title string, description string",
    "film_searches": "search_id bigint, searched_at timestamp_ntz, phrase string",
    # Sales warehouse and measurements: only the columns that jobs use
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_linenumber int, l_quantity double",
    "part": "p_partkey bigint, p_name string, p_type string, p_retailprice double",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "region": "r_regionkey int, r_name string",
    "events": "event_id bigint, event_type string, value double",
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has the wrong data type."""


def as_struct(schema: str | StructType) -> StructType:
    """Return the schema as a `StructType`, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def require_schema(
    df: DataFrame, schema: str | StructType, description: str
) -> DataFrame:
    """Validate that `df` has every declared column with the expected type, then select them in schema order."""
    expected_schema = as_struct(schema)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{description}: {'; '.join(mismatches)}")
    return df.select(*expected_schema.names)
