"""Independent DuckDB SQL reference queries for the rental reports, run against the input tables."""

_CATEGORIES = (
    "(SELECT film_id, unnest(list_distinct(categories)) AS category FROM film)"
)
_ROLES = "(SELECT DISTINCT actor_id, first_name, last_name, film_id FROM film_actor)"
_FILM_RENTALS = "rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)"
_FILM_PAYMENTS = "payment JOIN rental USING (rental_id) JOIN inventory USING (inventory_id) JOIN film USING (film_id)"
_FULL_NAME = "first_name || ' ' || last_name"

_SPENDING = f"""(
    SELECT customer_id, {_FULL_NAME} AS customer_name, sum(amount) AS total_spent
    FROM renter LEFT JOIN payment USING (customer_id) GROUP BY ALL)"""

_RENTAL_REVENUE = """(
    SELECT c.customer_id, first_name, last_name, email,
           count(*) AS payments, sum(amount) AS total_spent, sum(amount)::DOUBLE / count(*) AS average_payment
    FROM renter c JOIN rental r USING (customer_id) JOIN payment p USING (rental_id) GROUP BY ALL)"""

_TOP_TEN_FLAG = (
    "row_number() OVER (ORDER BY total_spent DESC, customer_id) <= 10 AS top_ten"
)

REVENUE_BY_CATEGORY = f"""
SELECT category, sum(amount) AS revenue, sum(amount)::DOUBLE / count(*) AS average_payment, count(*) AS payments,
       row_number() OVER (ORDER BY sum(amount) DESC, category)::INT AS position
FROM {_FILM_PAYMENTS} JOIN {_CATEGORIES} USING (film_id) GROUP BY category"""

REVENUE_BY_RATING = f"""
SELECT rating, sum(amount) AS revenue, sum(amount)::DOUBLE / count(*) AS average_payment, count(*) AS payments,
       row_number() OVER (ORDER BY sum(amount) DESC, rating NULLS LAST)::INT AS position
FROM {_FILM_PAYMENTS} GROUP BY rating"""

REVENUE_BY_MONTH_AND_CATEGORY = f"""
SELECT year(payment_date)::INT AS year, month(payment_date)::INT AS month, category,
       sum(amount) AS revenue, count(*) AS payments
FROM {_FILM_PAYMENTS} JOIN {_CATEGORIES} USING (film_id) GROUP BY ALL"""

TOP_FILMS_PER_CATEGORY = f"""
SELECT category, row_number() OVER (PARTITION BY category ORDER BY sum(amount) DESC, title)::INT AS position,
       title, sum(amount) AS revenue
FROM {_FILM_PAYMENTS} JOIN {_CATEGORIES} USING (film_id) GROUP BY category, title QUALIFY position <= 3"""

SALES_BY_STORE = """
SELECT store_id, store_city || ',' || store_country AS store,
       manager_first_name || ' ' || manager_last_name AS manager, sum(amount) AS total_sales
FROM payment JOIN rental USING (rental_id) JOIN inventory USING (inventory_id) GROUP BY ALL"""

CUSTOMER_LIST = f"""
SELECT customer_id AS id, {_FULL_NAME} AS name, address, postal_code AS zip_code, phone, city, country,
       if(activebool, 'active', '') AS notes, store_id
FROM renter"""

CUSTOMER_SPENDING_RANK = f"""
SELECT *, rank() OVER (ORDER BY total_spent DESC NULLS FIRST) AS spending_rank,
       row_number() OVER (ORDER BY total_spent DESC NULLS FIRST, customer_id) AS position
FROM {_SPENDING}"""

TOP_CUSTOMERS = f"""
SELECT row_number() OVER (ORDER BY coalesce(s.total_spent, 0) DESC, customer_id)::INT AS position,
       customer_id, customer_name, coalesce(s.total_spent, 0) AS total_spent
FROM {_SPENDING} s QUALIFY position <= 6"""

CUSTOMER_TIERS = """
SELECT customer_id, first_name, last_name,
       (SELECT sum(amount) FROM payment p WHERE p.customer_id = c.customer_id) AS total_spent,
       (SELECT count(*) FROM rental r WHERE r.customer_id = c.customer_id) AS total_rentals,
       (SELECT CASE WHEN sum(amount) > 100 THEN 'Gold' WHEN sum(amount) >= 50 THEN 'Silver' ELSE 'Bronze' END
        FROM payment p WHERE p.customer_id = c.customer_id) AS tier
FROM renter c"""

BEST_CUSTOMERS = f"""
SELECT row_number() OVER (ORDER BY total_spent DESC, customer_id)::INT AS position, *
FROM {_RENTAL_REVENUE} QUALIFY position <= 5"""

CUSTOMER_LEVELS = f"""
SELECT customer_id, first_name, last_name, total_spent,
       CASE WHEN total_spent >= 200 THEN 'VIP' WHEN total_spent >= 100 THEN 'Oro'
            WHEN total_spent >= 50 THEN 'Plata' ELSE 'Bronce' END AS level, {_TOP_TEN_FLAG}
FROM {_RENTAL_REVENUE}"""

VIP_CUSTOMERS = f"SELECT *, {_TOP_TEN_FLAG} FROM {_RENTAL_REVENUE} WHERE payments > 30 AND total_spent > 100"

CUSTOMER_CITY_SPEND = """
SELECT customer_id, first_name, last_name, city, sum(amount) AS total_spent, count(*) AS payments
FROM renter JOIN payment USING (customer_id) GROUP BY ALL"""

CITY_SPEND = """
SELECT city, sum(amount) AS total_spent, count(*) AS payments, count(DISTINCT customer_id) AS customers,
       row_number() OVER (ORDER BY sum(amount) DESC, city)::INT AS position
FROM renter JOIN payment USING (customer_id) GROUP BY city"""

CUSTOMER_BALANCE = f"""
WITH charged AS (
    SELECT customer_id, sum(rental_rate) AS rates,
           sum(greatest((epoch_us(return_date) - epoch_us(rental_date)) // 86400000000 - rental_duration, 0)) AS days
    FROM {_FILM_RENTALS} WHERE rental_date <= TIMESTAMP '2022-06-01' GROUP BY ALL
), settled AS (
    SELECT customer_id, sum(amount) AS amounts FROM payment WHERE payment_date <= TIMESTAMP '2022-06-01' GROUP BY ALL
)
SELECT customer_id, coalesce(rates, 0) AS rental_fees, coalesce(days, 0)::DECIMAL(38,2) AS late_fees,
       coalesce(amounts, 0) AS paid, rental_fees + late_fees - paid AS balance
FROM renter LEFT JOIN charged USING (customer_id) LEFT JOIN settled USING (customer_id)"""

REWARDS_REPORT = """
SELECT customer_id, store_id, first_name, last_name, email, address_id, activebool, create_date, last_update, active
FROM renter WHERE customer_id IN (
    SELECT customer_id FROM payment WHERE strftime(payment_date, '%Y-%m') = '2022-04'
    GROUP BY ALL HAVING count(*) > 7 AND sum(amount) > 20)"""

FILM_CATALOG = f"""
SELECT film_id, category, title, rental_rate, replacement_cost, length,
       CASE WHEN length < 60 THEN 'Corta' WHEN length < 120 THEN 'Media' ELSE 'Larga' END AS length_class,
       row_number() OVER (ORDER BY title, category NULLS LAST, film_id) AS position
FROM film LEFT JOIN {_CATEGORIES} USING (film_id)"""

FILM_PRICES = "SELECT film_id, title, rental_rate, replacement_cost FROM film"

FILMS_PER_CATEGORY = f"SELECT category, count(*) AS films FROM film LEFT JOIN {_CATEGORIES} USING (film_id) GROUP BY 1"

FILMS_BY_CATEGORY = f"""
SELECT film_id, category, title, description, row_number() OVER (ORDER BY title, film_id) AS position
FROM film JOIN {_CATEGORIES} USING (film_id) WHERE category = 'Animation'"""

CATEGORY_FILM_STATS = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, category)::INT AS position, category, count(*) AS films,
       avg(rental_rate) AS average_rate, avg(length) AS average_length,
       max(rental_rate) AS max_rate, min(rental_rate) AS min_rate
FROM film JOIN {_CATEGORIES} USING (film_id) GROUP BY category QUALIFY position <= 5"""

LENGTH_CLASS_SUMMARY = """
SELECT CASE WHEN length < 60 THEN 'Corta' WHEN length < 120 THEN 'Media' WHEN length >= 120 THEN 'Larga'
            ELSE 'Desconocida' END AS length_class,
       count(*) AS films, sum(length)::BIGINT AS total_length, avg(length) AS average_length,
       avg(rental_rate) AS average_rate
FROM film GROUP BY 1"""

FILM_LIST = f"""
WITH names AS (
    SELECT film_id, {_FULL_NAME} AS plain,
           upper(first_name[1]) || lower(first_name[2:]) || upper(last_name[1]) || lower(last_name[2:]) AS capitalized
    FROM {_ROLES}
)
SELECT film_id, category, title, description, rental_rate AS price, length, rating,
       string_agg(plain, ', ' ORDER BY plain) AS actors,
       string_agg(capitalized, ', ' ORDER BY capitalized) AS actors_capitalized
FROM film JOIN {_CATEGORIES} USING (film_id) JOIN names USING (film_id) GROUP BY ALL"""

ACTOR_INFO = f"""
WITH groups AS (
    SELECT actor_id, first_name, last_name, category || ': ' || string_agg(title, ', ' ORDER BY title) AS titles
    FROM {_ROLES} JOIN film USING (film_id) JOIN {_CATEGORIES} USING (film_id)
    GROUP BY actor_id, first_name, last_name, category
)
SELECT actor_id, first_name, last_name, string_agg(titles, ', ' ORDER BY titles) AS film_info
FROM (SELECT DISTINCT actor_id, first_name, last_name FROM film_actor)
LEFT JOIN groups USING (actor_id, first_name, last_name) GROUP BY ALL"""

BUSIEST_ACTORS = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, actor_id, first_name, last_name)::INT AS position,
       actor_id, first_name, last_name, count(*) AS films
FROM {_ROLES} WHERE film_id IS NOT NULL GROUP BY actor_id, first_name, last_name QUALIFY position <= 5"""

ACTOR_REVENUE = f"""
SELECT row_number() OVER (ORDER BY sum(amount) DESC NULLS LAST, actor_id, first_name, last_name)::INT AS position,
       actor_id, first_name, last_name, sum(amount) AS revenue, count(DISTINCT f.film_id) AS films
FROM {_ROLES} a LEFT JOIN film f ON f.film_id = a.film_id LEFT JOIN inventory i ON i.film_id = f.film_id
LEFT JOIN rental USING (inventory_id) LEFT JOIN payment USING (rental_id)
GROUP BY actor_id, first_name, last_name QUALIFY position <= 10"""

FILM_SEARCH_TOKENS = r"""
WITH texts AS (
    SELECT film_id, regexp_extract_all(title || ' ' || coalesce(description, ''), '[\p{L}\p{Nd}]+') AS words FROM film
), hits AS (
    SELECT film_id, lower(unnest(words)) AS token, generate_subscripts(words, 1) AS place FROM texts
)
SELECT film_id, token, count(*)::INT AS occurrences, string_agg(place, ',' ORDER BY place) AS positions
FROM hits
WHERE token NOT IN
    ('a', 'an', 'and', 'at', 'by', 'for', 'from', 'in', 'is', 'of', 'on', 's', 'the', 'to', 'who', 'with')
GROUP BY ALL"""

FILM_POPULARITY = """
SELECT film_id, title, count(rental_id) AS rental_count
FROM film LEFT JOIN inventory USING (film_id) LEFT JOIN rental USING (inventory_id) GROUP BY ALL"""

MOST_RENTED_FILMS = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, film_id)::INT AS position, film_id, title, count(*) AS rentals
FROM {_FILM_RENTALS} GROUP BY film_id, title QUALIFY position <= 10"""

FILM_RENTAL_RANK = f"""
SELECT film_id, title, count(*) AS rentals, rank() OVER (ORDER BY count(*) DESC)::INT AS ranking,
       dense_rank() OVER (ORDER BY count(*) DESC)::INT AS dense_ranking
FROM {_FILM_RENTALS} GROUP BY film_id, title QUALIFY ranking <= 10"""

RENTAL_REPORT_RUN = f"""
SELECT 'films' AS report, position, film_id AS item_id, title AS label, NULL::VARCHAR AS email,
       NULL::DECIMAL(38,2) AS total, NULL::DOUBLE AS average, rentals AS n
FROM ({MOST_RENTED_FILMS})
UNION ALL
SELECT 'customers', position, customer_id, {_FULL_NAME}, email, total_spent, average_payment, payments
FROM ({BEST_CUSTOMERS})
UNION ALL
SELECT 'categories', position, NULL, category, NULL, revenue, average_payment, payments FROM ({REVENUE_BY_CATEGORY})
UNION ALL
SELECT 'ratings', position, NULL, rating, NULL, revenue, average_payment, payments FROM ({REVENUE_BY_RATING})"""

RENTAL_DETAILS = f"""
SELECT rental_id, first_name, last_name, title, rental_date, return_date
FROM {_FILM_RENTALS} JOIN renter USING (customer_id)"""

CUSTOMER_RENTAL_HISTORY = """
SELECT r.customer_id,
       row_number() OVER (PARTITION BY r.customer_id
                          ORDER BY rental_date DESC, rental_id, payment_date, payment_id) AS position,
       rental_id, rental_date, title, payment_id, payment_date, amount
FROM rental r LEFT JOIN inventory USING (inventory_id) LEFT JOIN film USING (film_id)
LEFT JOIN payment USING (rental_id)"""

RENTALS_PER_MONTH = """
SELECT year(rental_date)::INT AS year, month(rental_date)::INT AS month, count(*) AS rentals FROM rental GROUP BY ALL"""

RENTALS_PER_HOUR = """
SELECT *, row_number() OVER (ORDER BY rentals DESC, hour)::INT AS position
FROM (SELECT hour(rental_date)::INT AS hour, count(*) AS rentals FROM rental GROUP BY 1)"""

AVERAGE_RENTAL_DAYS = (
    "SELECT avg(return_date::DATE - rental_date::DATE) AS mean_days FROM rental"
)

LONGEST_KEPT_FILMS = f"""
SELECT row_number() OVER (ORDER BY mean_days DESC NULLS LAST, title)::INT AS position, title, mean_days,
       ({AVERAGE_RENTAL_DAYS}) AS overall_mean_days
FROM (SELECT title, avg(return_date::DATE - rental_date::DATE) AS mean_days FROM {_FILM_RENTALS} GROUP BY 1)
QUALIFY position <= 10"""

INVENTORY_STATUS = """
SELECT inventory_id, film_id, store_id, held_by IS NULL AS in_stock, held_by
FROM inventory LEFT JOIN (
    SELECT inventory_id, first(customer_id ORDER BY rental_date DESC, rental_id DESC) AS held_by
    FROM rental WHERE return_date IS NULL GROUP BY 1) USING (inventory_id)"""

FILM_STOCK_BY_STORE = f"""
SELECT film_id, store_id, count(*) FILTER (in_stock) AS copies_in, count(*) FILTER (NOT in_stock) AS copies_out,
       string_agg(inventory_id, ',' ORDER BY inventory_id) FILTER (in_stock) AS ids_in,
       string_agg(inventory_id, ',' ORDER BY inventory_id) FILTER (NOT in_stock) AS ids_out
FROM ({INVENTORY_STATUS}) GROUP BY ALL"""

MONTHLY_REVENUE_VIEW = """
SELECT year(payment_date)::INT AS year, month(payment_date)::INT AS month, sum(amount) AS revenue
FROM payment GROUP BY ALL"""

FILM_REVENUE_VIEW = """
SELECT title, count(rental_id) AS rentals, sum(amount) AS revenue
FROM film LEFT JOIN inventory USING (film_id) LEFT JOIN rental USING (inventory_id) LEFT JOIN payment USING (rental_id)
GROUP BY 1"""

CATEGORY_SALES_VIEW = (
    f"SELECT category, revenue AS total_sales FROM ({REVENUE_BY_CATEGORY})"
)

PAYMENTS_BY_MONTH = """
SELECT strftime(payment_date, '%Y-%m') AS month, date_trunc('month', payment_date)::DATE AS first_day,
       last_day(payment_date) AS last_day, count(*) AS payments, sum(amount) AS total,
       min(payment_date) AS earliest, max(payment_date) AS latest
FROM payment GROUP BY ALL"""
