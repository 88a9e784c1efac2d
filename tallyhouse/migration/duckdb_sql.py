"""Expected results of the migration queries, implemented independently in DuckDB SQL over the input tables."""

LAG_GRADE = """
CASE WHEN lag_seconds = 0 THEN 'zero' WHEN lag_seconds < 1 THEN 'ok' WHEN lag_seconds >= 1 THEN 'lagging' END"""

ORDERS_WITH_LAST_CHANGE = """
WITH written AS (
    SELECT *, NULL::BIGINT AS last_change_id FROM source_orders
    UNION
    SELECT order_id, customer_name, amount, created_at, change_id
    FROM order_changes WHERE op IN ('INSERT', 'UPDATE') AND order_id IS NOT NULL
), touches AS (
    SELECT order_id, change_id FROM order_changes WHERE op IN ('INSERT', 'UPDATE', 'DELETE')
    UNION ALL SELECT old_order_id, change_id FROM order_changes WHERE op = 'UPDATE' AND order_id IS NOT NULL
)
SELECT written.*
FROM written LEFT JOIN (SELECT order_id, max(change_id) AS touched FROM touches GROUP BY 1) USING (order_id)
WHERE last_change_id IS NOT DISTINCT FROM
      greatest(touched, (SELECT max(change_id) FROM order_changes WHERE op = 'TRUNCATE'))"""

ORDERS_SNAPSHOT_COPY = "SELECT * FROM source_orders"

ORDERS_APPLY_CHANGES = (
    f"SELECT * EXCLUDE (last_change_id) FROM ({ORDERS_WITH_LAST_CHANGE})"
)

_DIFF_IDS_SQL = """(
    SELECT order_id FROM (FROM {0} EXCEPT FROM {1}) UNION SELECT order_id FROM (FROM {1} EXCEPT FROM {0}))"""
_DRIFTED_IDS = _DIFF_IDS_SQL.format("source_orders", "replica_orders")

ORDERS_MIGRATION_RUN = f"""
WITH live AS ({ORDERS_APPLY_CHANGES}), counts AS (
    SELECT (SELECT count(*) FROM live) AS live_rows, (SELECT count(*) FROM source_orders) AS copied_rows,
           (SELECT count(*) FROM {_DIFF_IDS_SQL.format("live", "source_orders")}) AS behind
)
SELECT 'copy' AS phase, live_rows AS source_rows, copied_rows AS target_rows, behind AS differing_rows,
       behind = 0 AS valid, 0::BIGINT AS markers
FROM counts
UNION ALL SELECT 'catch_up', live_rows, live_rows, 0, true, 0 FROM counts
UNION ALL SELECT 'cutover', live_rows, live_rows, 0, true, 1 FROM counts"""

ORDERS_CUTOVER = f"""
WITH counts AS (
    SELECT (SELECT count(*) FROM source_orders) AS s, (SELECT count(*) FROM replica_orders) AS t,
           NOT EXISTS {_DRIFTED_IDS} AS same
)
SELECT 1 AS attempt, false AS forced, s AS source_row_count, t AS target_row_count, same AS consistent,
       same AS recorded, same::BIGINT AS markers, if(same, TIMESTAMP '2024-04-01 01:00:00', NULL) AS cutover_time,
       if(same, 'migrator', NULL) AS executed_by
FROM counts
UNION ALL SELECT 2, true, s, t, same, true, same::INT + 1, TIMESTAMP '2024-04-01 02:00:00', 'migrator' FROM counts
UNION ALL SELECT 3, false, s, s, true, true, same::INT + 2, TIMESTAMP '2024-04-01 03:00:00', 'migrator' FROM counts"""

ORDERS_ROW_DIFFERENCES = f"""
SELECT d.order_id,
       CASE WHEN t.order_id IS NULL THEN 'missing' WHEN s.order_id IS NULL THEN 'extra' ELSE 'changed' END AS kind,
       CASE WHEN kind = 'changed' THEN concat_ws(',',
           if(s.customer_name IS DISTINCT FROM t.customer_name, 'customer_name', NULL),
           if(s.amount IS DISTINCT FROM t.amount, 'amount', NULL),
           if(s.created_at IS DISTINCT FROM t.created_at, 'created_at', NULL)) END AS changed_columns,
       s.customer_name AS source_customer_name, t.customer_name AS target_customer_name,
       s.amount AS source_amount, t.amount AS target_amount,
       s.created_at AS source_created_at, t.created_at AS target_created_at
FROM {_DRIFTED_IDS} d
LEFT JOIN source_orders s ON s.order_id = d.order_id LEFT JOIN replica_orders t ON t.order_id = d.order_id"""

ORDERS_CHANGE_SET = f"""
SELECT CASE kind WHEN 'missing' THEN 'INSERT' WHEN 'changed' THEN 'UPDATE' ELSE 'DELETE' END AS op, order_id,
       source_customer_name AS customer_name, source_amount AS amount, source_created_at AS created_at
FROM ({ORDERS_ROW_DIFFERENCES})"""

ORDERS_REPAIR_REPLICA = f"""
SELECT order_id, CASE kind WHEN 'missing' THEN 'inserted' WHEN 'changed' THEN 'updated' WHEN 'extra' THEN 'deleted'
                           ELSE 'kept' END AS action, customer_name, amount, created_at
FROM source_orders FULL JOIN ({ORDERS_ROW_DIFFERENCES}) USING (order_id)"""

_PROFILE_SQL = """(
    SELECT [count(*), coalesce(sum(amount), 0),
            coalesce(sign(sum(amount)) * ((2 * (abs(sum(amount)) * 1000000)::HUGEINT + count(amount))
                                          // nullif(2 * count(amount), 0))::DECIMAL(30,0) * 0.000001, 0),
            coalesce(max(amount), 0), coalesce(min(amount), 0),
            count(DISTINCT created_at::DATE), count(DISTINCT customer_name)] AS numbers,
           min(created_at) AS oldest, max(created_at) AS newest
    FROM (SELECT * REPLACE (amount::DECIMAL(18,6) AS amount) FROM {0}))"""
_SAMPLE_ROWS_SQL = "(FROM {0} ORDER BY order_id LIMIT 5)"

ORDERS_VALIDATION_REPORT = f"""
WITH s AS {_PROFILE_SQL.format("source_orders")}, t AS {_PROFILE_SQL.format("replica_orders")}, checks AS (
    SELECT *, NULL::TIMESTAMP AS source_time, NULL::TIMESTAMP AS target_time, source_number = target_number AS matches
    FROM (
        SELECT unnest(['total_count', 'total_amount', 'avg_amount', 'max_amount', 'min_amount', 'days_with_orders',
                       'customer_count']) AS check_name,
               unnest(s.numbers)::DECIMAL(38,6) AS source_number, unnest(t.numbers)::DECIMAL(38,6) AS target_number
        FROM s, t)
    UNION ALL SELECT 'oldest', NULL, NULL, s.oldest, t.oldest, s.oldest IS NOT DISTINCT FROM t.oldest FROM s, t
    UNION ALL SELECT 'newest', NULL, NULL, s.newest, t.newest, s.newest IS NOT DISTINCT FROM t.newest FROM s, t
    UNION ALL SELECT 'checksum', NULL, NULL, NULL, NULL, NOT EXISTS {_DRIFTED_IDS}
    UNION ALL SELECT 'sample', NULL, NULL, NULL, NULL,
        NOT EXISTS {_DIFF_IDS_SQL.format(_SAMPLE_ROWS_SQL.format("source_orders"), _SAMPLE_ROWS_SQL.format("replica_orders"))}
)
FROM checks
UNION ALL SELECT 'lag_seconds', (epoch_us(s.newest) - epoch_us(t.newest)) * 0.000001, NULL, NULL, NULL, NULL FROM s, t
UNION ALL SELECT 'verdict', NULL, NULL, NULL, NULL, bool_and(matches) FROM checks"""

_SUMMARY_SQL = """(
    SELECT count(*) AS n, min(created_at) AS oldest, max(created_at) AS newest,
           first(customer_name ORDER BY created_at DESC, order_id DESC) FILTER (created_at IS NOT NULL) AS name
    FROM {0})"""

ORDERS_SYNC_STATUS = f"""
SELECT s.n AS source_rows, t.n AS target_rows, s.n - t.n AS difference, s.n = t.n AS in_sync,
       s.oldest AS source_oldest, s.newest AS source_newest, s.name AS source_latest_name,
       t.oldest AS target_oldest, t.newest AS target_newest, t.name AS target_latest_name,
       ((epoch_us(s.newest) - epoch_us(t.newest)) * 0.000001)::DECIMAL(20,6) AS lag_seconds, {LAG_GRADE} AS lag_grade
FROM {_SUMMARY_SQL.format("source_orders")} s, {_SUMMARY_SQL.format("replica_orders")} t"""

ORDERS_NEWEST = """
SELECT side, row_number() OVER (PARTITION BY side ORDER BY order_id DESC)::INT AS position, * EXCLUDE (side)
FROM (SELECT 'source' AS side, * FROM source_orders UNION ALL SELECT 'target', * FROM replica_orders)
QUALIFY position <= 10"""

# The checksum comparison without the digest columns, whose values are Spark-specific.
BUCKET_AGREEMENT = f"""
SELECT floor(order_id / 100)::BIGINT AS bucket, count(*) FILTER (is_source) AS source_rows,
       count(*) FILTER (NOT is_source) AS target_rows, count(*) FILTER (drifted) = 0 AS matches
FROM (
    SELECT *, order_id IN {_DRIFTED_IDS} AS drifted
    FROM (SELECT order_id, true AS is_source FROM source_orders UNION ALL SELECT order_id, false FROM replica_orders))
GROUP BY ROLLUP (bucket)"""

ORDERS_DAILY_STATS = """
SELECT created_at::DATE AS order_date, count(*) AS order_count, sum(amount) AS total_amount, avg(amount) AS avg_amount
FROM source_orders GROUP BY 1"""

ORDERS_RECENT = "SELECT * FROM source_orders WHERE created_at > TIMESTAMP '2024-03-31'"
