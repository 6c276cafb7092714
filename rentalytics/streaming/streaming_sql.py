"""Reference SQL for the final state of the streaming aggregates, for checking them in DuckDB.

A stream that has consumed the whole table must hold exactly these rows.
"""

from rentalytics.operators.metrics_sql import HOURLY_METRICS

WINDOW_COUNTS = """
SELECT date_trunc('minute', rental_start_time) AS window_start,
       date_trunc('minute', rental_start_time) + INTERVAL 1 MINUTE AS window_end,
       pickup_location, count(*)::BIGINT AS rental_count
FROM rental_transactions WHERE rental_start_time IS NOT NULL GROUP BY ALL
"""

DAILY_REVENUE = """
SELECT rental_start_time::DATE AS rental_date, count(rental_id)::BIGINT AS rental_count,
       coalesce(sum(round(total_amount * 100)::HUGEINT) / 100.0, 0)::DOUBLE AS revenue,
       coalesce(sum(round(total_amount * 100)::HUGEINT) / 100.0, 0)::DOUBLE > 50000 AS alert
FROM rental_transactions WHERE rental_start_time IS NOT NULL GROUP BY 1
"""

HOURLY = HOURLY_METRICS

LOCATION_PICKUPS = """
SELECT pickup_location, count(rental_id)::BIGINT AS total_pickups,
       (sum(round(total_amount * 100)::HUGEINT) / 100.0)::DOUBLE AS pickup_revenue,
       max(total_amount) AS max_pickup_amount, min(total_amount) AS min_pickup_amount
FROM rental_transactions GROUP BY 1
"""

WORD_COUNTS = """
SELECT word, count(*)::BIGINT AS word_count
FROM (SELECT unnest(string_split_regex(line, '[, ]')) AS word FROM landing_lines)
WHERE word <> '' GROUP BY 1
"""

USER_SESSIONS = """
WITH r AS (SELECT user_id AS u, rental_start_time AS s, total_amount AS a FROM rental_transactions
           WHERE user_id IS NOT NULL AND rental_start_time IS NOT NULL),
o AS (SELECT *, coalesce(s > lag(s) OVER (PARTITION BY u ORDER BY s) + INTERVAL 168 HOUR, true)::INT AS opens FROM r),
n AS (SELECT *, sum(opens) OVER (PARTITION BY u ORDER BY s) AS k FROM o)
SELECT u AS user_id, min(s) AS session_start, max(s) AS session_end, count(*) AS rental_count,
       (sum(a::DECIMAL(18, 2)))::DOUBLE AS revenue FROM n GROUP BY u, k
"""
