"""Retail sales reports.

The input tables are `lines` (order_id, line_number, product_id, quantity), `products` (product_id, product, category,
price), `orders` (order_id, client_id, sale_date) and `clients` (client_id, client, city, and for profiles, age).

A sale is a line item joined to its product, and its total is quantity times price. Lines with no matching product, or
no matching order or client where required, are dropped. NaN and infinite values are treated as null: the sale is
counted, but excluded from sums and averages. Sales are pre-aggregated by join key before shuffle joins to avoid skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    lit,
    month,
    when,
    year,
)

from tallyhouse.functions.numbers import finite, mean
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.ranking import top_k
from tallyhouse.operators.totals import rekey_to_parent

# Season -> month numbers. All other months and null sale dates fall back to DEFAULT_SEASON.
SEASONS = {"Invierno": (12, 1, 2), "Primavera": (3, 4, 5), "Verano": (6, 7, 8)}
DEFAULT_SEASON = "Otoño"

_ADDITIVE_MEASURES = ("revenue", "units", "sales", "priced_sales")


def get_priced_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Join line items to their products and compute each line's `total`."""
    sales_df = skew_aware_join(
        lines.withColumn("quantity", finite(col("quantity"))),
        _clean_prices(products),
        "product_id",
    )
    return sales_df.withColumn("total", col("quantity") * col("price"))


def aggregate_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return revenue, sales count, average ticket and units per product category."""
    category_totals_df = _sum_measures(
        _aggregate_by_product(lines, products), "category"
    )
    return category_totals_df.select(
        "category",
        "revenue",
        "sales",
        _average_sale_amount().alias("average_ticket"),
        "units",
    )


def get_top_products(lines: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` products by revenue. Products with the same name and category are grouped together."""
    product_totals_df = _sum_measures(
        _aggregate_by_product(lines, products), "product", "category"
    )
    return _get_top_n(
        product_totals_df.select("product", "category", "units", "revenue", "sales"),
        "revenue",
        ["product", "category"],
        n,
    )


def top_clients(
    lines: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    clients: DataFrame,
    n: int = 10,
) -> DataFrame:
    """Return the top `n` clients by spend. Clients with the same name and city are grouped together."""
    client_totals_df = _sum_measures(
        _aggregate_by_client(lines, products, orders, clients), "client", "city"
    ).select(
        "client",
        "city",
        col("revenue").alias("spend"),
        col("sales").alias("purchases"),
        _average_sale_amount().alias("average_purchase"),
    )
    return _get_top_n(client_totals_df, "spend", ["client", "city"], n)


def aggregate_by_month(
    lines: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return revenue and sales count per calendar month, in chronological order."""
    group_keys = [year("sale_date").alias("year"), month("sale_date").alias("month")]
    monthly_totals_df = _sum_measures(
        _join_sales_to_orders(lines, products, orders), *group_keys
    )
    return monthly_totals_df.select("year", "month", "revenue", "sales").orderBy(
        "year", "month"
    )


def aggregate_by_season(
    lines: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return revenue, sales count and average sale amount per season, across all years."""
    season_exprs = [
        when(month("sale_date").isin(*months), season)
        for season, months in SEASONS.items()
    ]
    season_totals_df = _sum_measures(
        _join_sales_to_orders(lines, products, orders),
        coalesce(*season_exprs, lit(DEFAULT_SEASON)).alias("season"),
    )
    return season_totals_df.select(
        "season", "revenue", "sales", _average_sale_amount().alias("average_sale")
    )


def compute_kpis(lines: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Return a single row with revenue, distinct sale and client counts, average ticket and units.

    Both distinct counts are derived by aggregating in stages: by line, then order, then client.
    """
    distinct_sales = F.sum("distinct_sales").alias("distinct_sales")
    line_totals_df = _sum_measures(
        _get_line_sales(lines, products), "order_id", "line_number"
    )
    order_totals_df = _sum_measures(
        line_totals_df, "order_id", also=[count("line_number").alias("distinct_sales")]
    )
    client_totals_df = _sum_measures(
        order_totals_df.join(orders, "order_id"), "client_id", also=[distinct_sales]
    )
    grand_totals_df = _sum_measures(
        client_totals_df,
        also=[distinct_sales, count("client_id").alias("distinct_clients")],
    )
    return grand_totals_df.fillna({"distinct_sales": 0}).select(
        "revenue",
        "distinct_sales",
        "distinct_clients",
        _average_sale_amount().alias("average_ticket"),
        "units",
    )


def aggregate_by_city(
    lines: DataFrame, products: DataFrame, orders: DataFrame, clients: DataFrame
) -> DataFrame:
    """Return each city's purchasing client count, revenue, average sale amount and mean age weighted by sales count."""
    weighted_mean_age = mean(
        F.sum(col("age") * col("sales")),
        F.sum(when(col("age").isNotNull(), col("sales"))),
    )
    city_totals_df = _sum_measures(
        _aggregate_by_client(lines, products, orders, clients),
        "city",
        also=[weighted_mean_age.alias("mean_age"), count("*").alias("clients")],
    )
    return city_totals_df.select(
        "city",
        "mean_age",
        "clients",
        "revenue",
        _average_sale_amount().alias("average_sale"),
    )


def _clean_prices(products: DataFrame) -> DataFrame:
    return products.withColumn("price", finite(col("price")))


def _build_line_measures(revenue: Column) -> dict[str, Column]:
    """Return the line-level expression for each additive measure."""
    has_revenue = revenue.isNotNull().cast("int")
    return {
        "revenue": revenue,
        "units": finite(col("quantity")),
        "sales": lit(1),
        "priced_sales": has_revenue,
    }


def _get_line_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    return get_priced_lines(lines, products.select("product_id", "price")).withColumns(
        _build_line_measures(col("total"))
    )


def _aggregate_by_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Pre-aggregate lines by product at a unit price of 1, then join products and apply the actual prices."""
    unpriced_totals_df = _sum_measures(
        lines.withColumns(_build_line_measures(finite(col("quantity")))), "product_id"
    )
    return unpriced_totals_df.join(_clean_prices(products), "product_id").withColumns(
        {
            "revenue": col("revenue") * col("price"),
            "priced_sales": when(col("price").isNotNull(), col("priced_sales")),
        }
    )


def _join_sales_to_orders(
    lines: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    sales_df = _get_line_sales(lines, products).select("order_id", *_ADDITIVE_MEASURES)
    return rekey_to_parent(sales_df, orders, "order_id", "client_id", "sale_date")


def _aggregate_by_client(
    lines: DataFrame, products: DataFrame, orders: DataFrame, clients: DataFrame
) -> DataFrame:
    return _sum_measures(
        _join_sales_to_orders(lines, products, orders), "client_id"
    ).join(clients, "client_id")


def _sum_measures(
    df: DataFrame, *group_keys: Column | str, also: Sequence[Column] = ()
) -> DataFrame:
    return df.groupBy(*group_keys).agg(
        *(F.sum(measure).alias(measure) for measure in _ADDITIVE_MEASURES), *also
    )


def _average_sale_amount() -> Column:
    return mean(col("revenue"), col("priced_sales"))


def _get_top_n(
    df: DataFrame, amount_col: str, tiebreaker_cols: list[str], n: int
) -> DataFrame:
    """Return the top `n` rows by amount, compared to the nearest cent because floating-point sums are order-dependent."""
    return top_k(
        df, [F.round(amount_col, 2).desc(), *map(asc_nulls_last, tiebreaker_cols)], n
    )
