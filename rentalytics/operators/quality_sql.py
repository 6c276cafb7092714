"""Reference SQL for the quality checks, for checking them in DuckDB.

Tables are views named after the raw tables.
"""

from rentalytics.operators.metrics_sql import (
    BRAND_METRICS,
    DAILY_METRICS,
    DAY_OF_WEEK_METRICS,
    HOURLY_METRICS,
    LOCATION_METRICS,
    USER_METRICS,
    VEHICLE_TYPE_METRICS,
)

KEY_UNIQUENESS = """
WITH k AS (
  SELECT 'rental_transactions' AS table_name, 'rental_id' AS key_column, rental_id::VARCHAR AS k
  FROM rental_transactions
  UNION ALL SELECT 'vehicles', 'vehicle_id', vehicle_id FROM vehicles
  UNION ALL SELECT 'users', 'user_id', user_id FROM users
  UNION ALL SELECT 'locations', 'location_id', location_id::VARCHAR FROM locations),
per AS (SELECT table_name, key_column, k, count(*) AS c FROM k GROUP BY ALL)
SELECT table_name, key_column, sum(c)::BIGINT AS row_count,
       coalesce(sum(c) FILTER (WHERE k IS NULL), 0)::BIGINT AS null_keys,
       count(k)::BIGINT AS distinct_keys,
       (count(*) FILTER (WHERE k IS NOT NULL AND c > 1))::BIGINT AS repeated_keys,
       (sum(c) - coalesce(sum(c) FILTER (WHERE k IS NULL), 0) - count(k))::BIGINT AS extra_rows
FROM per GROUP BY table_name, key_column
"""

REFERENTIAL_INTEGRITY = """
WITH r AS (
  SELECT 'user_id' AS reference, user_id AS v,
         user_id IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) AS found
  FROM rental_transactions
  UNION ALL SELECT 'vehicle_id', vehicle_id,
         vehicle_id IN (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL)
  FROM rental_transactions
  UNION ALL SELECT 'pickup_location', pickup_location::VARCHAR,
         pickup_location IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL)
  FROM rental_transactions
  UNION ALL SELECT 'dropoff_location', dropoff_location::VARCHAR,
         dropoff_location IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL)
  FROM rental_transactions)
SELECT reference, count(*)::BIGINT AS row_count,
       (count(*) FILTER (WHERE v IS NULL))::BIGINT AS null_refs,
       (count(*) FILTER (WHERE v IS NOT NULL AND NOT found))::BIGINT AS orphan_rows,
       (count(DISTINCT v) FILTER (WHERE v IS NOT NULL AND NOT found))::BIGINT AS orphan_values
FROM r GROUP BY reference
"""

NORMALIZE_VEHICLES = """
SELECT vehicle_id, expiration_date,
       CASE WHEN regexp_full_match(expiration_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
            THEN try_strptime(expiration_date, '%d-%m-%Y')::DATE END AS expiration_date_value,
       last_update_timestamp,
       CASE WHEN regexp_full_match(last_update_timestamp, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(last_update_timestamp, '%d-%m-%Y %H:%M:%S')
            WHEN regexp_full_match(last_update_timestamp, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
            THEN try_strptime(last_update_timestamp, '%d-%m-%Y') END AS last_update_time
FROM vehicles
"""

_RENTAL_COLUMNS = ("rental_id, user_id, vehicle_id, rental_start_time, rental_end_time, "
                   "pickup_location, dropoff_location, total_amount")

CLEAN_RENTALS = f"""
WITH d AS (SELECT {_RENTAL_COLUMNS}, count(*) AS k FROM rental_transactions GROUP BY ALL),
v AS (SELECT rental_id, count(*) AS versions FROM d WHERE rental_id IS NOT NULL GROUP BY rental_id),
x AS (SELECT d.*, v.versions, unnest(range(1, k + 1)) AS copy FROM d LEFT JOIN v USING (rental_id))
SELECT {_RENTAL_COLUMNS},
       CASE WHEN rental_id IS NULL THEN 'missing_id'
            WHEN versions > 1 THEN 'conflicting_id'
            WHEN copy > 1 THEN 'repeated_row'
            WHEN rental_start_time IS NULL OR rental_end_time IS NULL THEN 'missing_time'
            WHEN rental_end_time < rental_start_time THEN 'end_before_start'
            WHEN total_amount IS NULL OR isnan(total_amount) THEN 'missing_amount'
            WHEN total_amount < 0 THEN 'negative_amount' END AS reject_reason
FROM x
"""


def _expected(column: str | None, dim: str | None, key: str | None) -> str:
    if column is None:
        return ("SELECT count(rental_id) AS e_n, sum(round(total_amount * 100)::HUGEINT) AS e_u "
                "FROM rental_transactions")
    return (f"SELECT count(r.rental_id) AS e_n, sum(round(r.total_amount * 100)::HUGEINT) AS e_u "
            f"FROM rental_transactions r JOIN {dim} d ON r.{column} = d.{key}")


_RECONCILED = [
    ("location_metrics", LOCATION_METRICS, "total_pickups", "pickup_revenue",
     "pickup_location", "locations", "location_id"),
    ("vehicle_type_metrics", VEHICLE_TYPE_METRICS, "total_rentals", "total_revenue",
     "vehicle_id", "vehicles", "vehicle_id"),
    ("brand_metrics", BRAND_METRICS, "total_rentals", "total_revenue", "vehicle_id", "vehicles", "vehicle_id"),
    ("daily_metrics", DAILY_METRICS, "total_transactions", "total_revenue", None, None, None),
    ("user_metrics", USER_METRICS, "total_rentals", "total_spent", "user_id", "users", "user_id"),
    ("hourly_metrics", HOURLY_METRICS, "total_transactions", "total_revenue", None, None, None),
    ("day_of_week_metrics", DAY_OF_WEEK_METRICS, "total_transactions", "total_revenue", None, None, None),
]

METRIC_RECONCILIATION = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS metric_table, coalesce(e.e_n, 0)::BIGINT AS expected_transactions,
       coalesce(a.a_n, 0)::BIGINT AS actual_transactions,
       coalesce(e.e_u / 100.0, 0)::DOUBLE AS expected_revenue, coalesce(a.a_r, 0)::DOUBLE AS actual_revenue,
       coalesce(e.e_n, 0) = coalesce(a.a_n, 0)
         AND abs(coalesce(e.e_u / 100.0, 0)::DOUBLE - coalesce(a.a_r, 0))
             <= 1e-9 * greatest(abs(coalesce(e.e_u / 100.0, 0)::DOUBLE), abs(coalesce(a.a_r, 0))) AS agrees
FROM ({_expected(col, dim, key)}) e,
     (SELECT sum({n_col}) AS a_n, sum({rev_col}) AS a_r FROM ({sql}) m) a"""
    for name, sql, n_col, rev_col, col, dim, key in _RECONCILED)

REJECT_SUMMARY = f"""
WITH c AS ({CLEAN_RENTALS})
SELECT reject_reason, count(*)::BIGINT AS row_count, count(*) / sum(count(*)) OVER () AS share
FROM c GROUP BY reject_reason
"""
