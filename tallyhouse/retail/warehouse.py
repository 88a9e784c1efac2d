"""Map the sales warehouse tables to the table and column names used by the retail reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.sources.datasets import read_table, read_tables

# Retail table -> (warehouse table, {retail column: warehouse column}).
_TABLE_MAPPINGS = {
    "lines": (
        "lineitem",
        {
            "order_id": "l_orderkey",
            "product_id": "l_partkey",
            "line_number": "l_linenumber",
            "quantity": "l_quantity",
        },
    ),
    "products": (
        "part",
        {
            "product_id": "p_partkey",
            "product": "p_name",
            "category": "p_type",
            "price": "p_retailprice",
        },
    ),
    "orders": (
        "orders",
        {
            "order_id": "o_orderkey",
            "client_id": "o_custkey",
            "sale_date": "o_orderdate",
        },
    ),
}


def read_retail(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read the named retail tables. Valid names are 'lines', 'products', 'orders' and 'clients'."""

    def read_retail_table(name: str) -> DataFrame:
        if name == "clients":
            return _build_clients(*read_tables(spark, data_dir, "customer", "nation"))
        source_table, column_mapping = _TABLE_MAPPINGS[name]
        return (
            read_table(spark, data_dir, source_table)
            .select(*column_mapping.values())
            .toDF(*column_mapping)
        )

    return [read_retail_table(name) for name in table_names]


def _build_clients(customer: DataFrame, nation: DataFrame) -> DataFrame:
    """Build the clients table. The nation name is used as `city` because the warehouse has no finer-grained location."""
    city_lookup_df = nation.select(
        col("n_nationkey").alias("c_nationkey"), col("n_name").alias("city")
    )
    joined_df = skew_aware_join(customer, city_lookup_df, "c_nationkey", "left")
    return joined_df.select(
        col("c_custkey").alias("client_id"), col("c_name").alias("client"), "city"
    )
