"""Independent DuckDB SQL reference queries for the data quality checks, run against the input tables."""

CHECK_COLUMN_RULES = """
SELECT 'film' AS table_name, film_id AS row_id, 'rating' AS column_name, 'enum' AS rule, rating AS bad_value
FROM film WHERE rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17')
UNION
SELECT 'film', film_id, 'release_year', 'range', release_year::VARCHAR
FROM film WHERE release_year NOT BETWEEN 1901 AND 2155
UNION
SELECT 'renter_changes', change_id, name, 'not_null', NULL
FROM (
    SELECT change_id, op, set_columns,
           unnest(['store_id', 'first_name', 'last_name', 'address_id', 'activebool']) AS name,
           unnest([store_id IS NULL, first_name IS NULL, last_name IS NULL, address_id IS NULL, activebool IS NULL])
               AS missing
    FROM renter_changes)
WHERE missing AND (op = 'INSERT' AND name <> 'activebool' OR op = 'UPDATE' AND list_contains(set_columns, name))"""

CHECK_DUPLICATE_KEYS = """
SELECT key_name, key_value, count(*) AS copies
FROM (
    SELECT 'film_actor' AS key_name, actor_id || '|' || film_id AS key_value FROM film_actor
    UNION ALL
    SELECT 'film_category', film_id || '|' || unnest(categories) FROM film
    UNION ALL
    SELECT 'rental', strftime(rental_date, '%Y-%m-%d %H:%M:%S.%f') || '|' || inventory_id || '|' || customer_id
    FROM rental
    UNION ALL
    SELECT 'payment', payment_id::VARCHAR FROM payment)
WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

_ORPHAN_ROWS_SQL = """
SELECT '{child}' AS table_name, '{key}' AS column_name, {row_id} AS row_id, {key} AS missing_id, count(*) AS copies
FROM {child} WHERE {key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM {parent}) GROUP BY {row_id}, {key}
"""

CHECK_ORPHAN_ROWS = "UNION ALL".join(
    [
        _ORPHAN_ROWS_SQL.format(
            child="film_actor", row_id="actor_id", key="film_id", parent="film"
        ),
        _ORPHAN_ROWS_SQL.format(
            child="inventory", row_id="inventory_id", key="film_id", parent="film"
        ),
        _ORPHAN_ROWS_SQL.format(
            child="rental", row_id="rental_id", key="inventory_id", parent="inventory"
        ),
        _ORPHAN_ROWS_SQL.format(
            child="rental", row_id="rental_id", key="customer_id", parent="renter"
        ),
        _ORPHAN_ROWS_SQL.format(
            child="payment", row_id="payment_id", key="customer_id", parent="renter"
        ),
        _ORPHAN_ROWS_SQL.format(
            child="payment", row_id="payment_id", key="rental_id", parent="rental"
        ),
    ]
)

COERCE_NUMERIC_COLUMNS = r"""
SELECT customer_id, store_id, coalesce(active, 0)::BIGINT AS active,
       coalesce(CASE WHEN regexp_full_match(postal_code, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                     THEN try_cast(trunc(try_cast(postal_code AS DECIMAL(38,18))) AS BIGINT) END, 0) AS postal_code
FROM renter"""

RENTAL_CLEAN_LOAD = """
WITH films AS (
    SELECT film_id AS id, if(rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17')
                             OR release_year NOT BETWEEN 1901 AND 2155, 'rule', 'loaded') AS outcome FROM film
), roles AS (
    SELECT actor_id AS id,
           CASE WHEN film_id IS NOT NULL AND film_id NOT IN (SELECT id FROM films WHERE outcome = 'loaded')
                THEN 'orphan' WHEN row_number() OVER (PARTITION BY actor_id, film_id) > 1 THEN 'duplicate'
                ELSE 'loaded' END AS outcome FROM film_actor
), copies AS (
    SELECT inventory_id AS id,
           if(film_id IN (SELECT id FROM films WHERE outcome = 'loaded'), 'loaded', 'orphan') AS outcome FROM inventory
), rentals AS (
    SELECT rental_id AS id,
           CASE WHEN inventory_id NOT IN (SELECT id FROM copies WHERE outcome = 'loaded')
                     OR customer_id NOT IN (SELECT customer_id FROM renter) THEN 'orphan'
                WHEN rental_id > min(rental_id) OVER (PARTITION BY rental_date, inventory_id, customer_id)
                THEN 'duplicate' ELSE 'loaded' END AS outcome FROM rental
), payments AS (
    SELECT payment_id AS id, amount,
           if(rental_id IN (SELECT id FROM rentals WHERE outcome = 'loaded')
              AND customer_id IN (SELECT customer_id FROM renter), 'loaded', 'orphan') AS outcome FROM payment
)
SELECT table_name, outcome, count(*) AS row_count, sum(id)::DECIMAL(38,0) AS id_total, sum(amount) AS amount_total
FROM (
    SELECT 'film' AS table_name, * FROM films
    UNION ALL BY NAME SELECT 'film_actor' AS table_name, * FROM roles
    UNION ALL BY NAME SELECT 'inventory' AS table_name, * FROM copies
    UNION ALL BY NAME SELECT 'renter' AS table_name, customer_id AS id, 'loaded' AS outcome FROM renter
    UNION ALL BY NAME SELECT 'rental' AS table_name, * FROM rentals
    UNION ALL BY NAME SELECT 'payment' AS table_name, * FROM payments)
GROUP BY ALL"""
