"""Independent reference implementations of the retail queries, in DuckDB SQL over the input tables."""

RETAIL_SALES_LINES = """
SELECT l_orderkey AS order_id, l_partkey AS product_id, l_linenumber AS line_number,
       if(isfinite(l_quantity), l_quantity, NULL) AS quantity, p_name AS product, p_type AS category,
       if(isfinite(p_retailprice), p_retailprice, NULL) AS price, quantity * price AS total
FROM lineitem JOIN part ON p_partkey = l_partkey"""

_SALES = f"({RETAIL_SALES_LINES})"
_SALES_WITH_ORDERS = f"{_SALES} JOIN orders ON o_orderkey = order_id"
CLIENT_SALES = f"{_SALES_WITH_ORDERS} JOIN customer ON c_custkey = o_custkey LEFT JOIN nation ON n_nationkey = c_nationkey"

RETAIL_CATEGORY_EXPORT = f"""
SELECT category, sum(total) AS revenue, count(*) AS sales, avg(total) AS average_ticket, sum(quantity) AS units
FROM {_SALES} GROUP BY 1"""

RETAIL_TOP_CLIENTS_EXPORT = f"""
SELECT row_number() OVER (ORDER BY round(sum(total), 2) DESC NULLS LAST, c_name NULLS LAST, n_name NULLS LAST)::INT
           AS position,
       c_name AS client, n_name AS city, sum(total) AS spend, count(*) AS purchases, avg(total) AS average_purchase
FROM {CLIENT_SALES} GROUP BY c_name, n_name QUALIFY position <= 10"""

RETAIL_TOP_PRODUCTS = f"""
SELECT row_number() OVER (ORDER BY round(sum(total), 2) DESC NULLS LAST, product NULLS LAST, category NULLS LAST)::INT
           AS position,
       product, category, sum(quantity) AS units, sum(total) AS revenue, count(*) AS sales
FROM {_SALES} GROUP BY product, category QUALIFY position <= 5"""

RETAIL_BY_MONTH = f"""
SELECT year(o_orderdate)::INT AS year, month(o_orderdate)::INT AS month, sum(total) AS revenue, count(*) AS sales
FROM {_SALES_WITH_ORDERS} GROUP BY ALL"""

RETAIL_BY_SEASON = f"""
SELECT coalesce(['Invierno', 'Primavera', 'Verano'][month(o_orderdate) % 12 // 3 + 1], 'Otoño') AS season,
       sum(total) AS revenue, count(*) AS sales, avg(total) AS average_sale
FROM {_SALES_WITH_ORDERS} GROUP BY 1"""

RETAIL_KPIS = f"""
SELECT sum(total) AS revenue, count(DISTINCT order_id || '/' || line_number) AS distinct_sales,
       count(DISTINCT o_custkey) AS distinct_clients, avg(total) AS average_ticket, sum(quantity) AS units
FROM {_SALES_WITH_ORDERS}"""
