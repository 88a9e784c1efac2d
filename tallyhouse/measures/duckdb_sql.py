"""Independent DuckDB SQL reference implementations of the measures queries, run against the input tables."""

MEASURE_RANKS = """
SELECT order_id, amount, rank() OVER w AS ranking, dense_rank() OVER w AS dense_ranking,
       percent_rank() OVER w AS percent_ranking
FROM source_orders WINDOW w AS (ORDER BY amount DESC NULLS LAST)"""

_STATISTICS = """count(v) AS value_count, avg(v) AS mean_value, max(v) AS max_value, min(v) AS min_value,
       stddev_samp(v) AS stddev_value"""

MEASURE_STATS = f"""
SELECT event_type AS category, count(*) AS row_count, {_STATISTICS}
FROM (SELECT event_type, if(isfinite(value), value, NULL) AS v FROM events) GROUP BY 1"""

MEASURE_POWERS = "SELECT event_id, value, value * value AS squared, value * value * value AS cubed FROM events"

SQUARE_FILTER_COUNT = """
SELECT count(*) AS ids, count(*) FILTER (rental_id::HUGEINT * rental_id > 1000000) AS above FROM rental"""

FILM_COLUMN_PROFILE = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {_STATISTICS} FROM (SELECT {name}::DOUBLE AS v FROM film)"
    for name in (
        "release_year",
        "rental_duration",
        "rental_rate",
        "length",
        "replacement_cost",
    )
)
