"""Independent DuckDB SQL reference implementations of the customer maintenance queries, run on the input tables."""

CUSTOMER_CHANGE_HISTORY = """
WITH holders AS (
    SELECT email, customer_id, count(*) OVER (PARTITION BY email) AS holders FROM renter WHERE email IS NOT NULL
), changes AS (
    SELECT DISTINCT customer_id, change_id, op, changed_at, changed_by
    FROM renter_changes WHERE op IN ('INSERT', 'UPDATE', 'DELETE')
)
SELECT email, row_number() OVER (PARTITION BY email ORDER BY changed_at DESC, change_id DESC) AS position,
       holders, customer_id, change_id, op AS operation_type, changed_at, changed_by
FROM holders JOIN changes USING (customer_id) WHERE holders = 1
UNION ALL
SELECT DISTINCT email, 0, holders, NULL, NULL, NULL, NULL, NULL FROM holders WHERE holders > 1"""

CUSTOMER_DELETE_RESTRICT = """
SELECT *, CASE WHEN customer_id NOT IN (SELECT customer_id FROM renter) THEN 'unknown'
               WHEN rentals + payments > 0 THEN 'refused' ELSE 'deleted' END AS outcome
FROM (
    SELECT customer_id, (SELECT count(*) FROM rental r WHERE r.customer_id = d.customer_id) AS rentals,
           (SELECT count(*) FROM payment p WHERE p.customer_id = d.customer_id) AS payments
    FROM (SELECT DISTINCT customer_id FROM renter_changes WHERE op = 'DELETE') d)"""
