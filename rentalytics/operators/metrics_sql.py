"""Reference SQL for the metric tables and reports, for checking them in DuckDB.

Tables are views named after the raw tables. Money is summed in exact
decimals and means are rounded half up from integer cents, as in the Spark
code, so both engines give identical numbers.
"""

# Rounded-half-up mean of a cents sum s over n values, as an SQL fragment.
_MEAN = "(CASE WHEN {n} > 0 THEN sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) / 100.0 END)"

_DUR_CH = ("round((epoch_ms(rental_end_time) // 1000 - epoch_ms(rental_start_time) // 1000)::DECIMAL(20,0) / 36, 0)")

LOCATION_METRICS = f"""
WITH p AS (
  SELECT pickup_location AS location_id, count(rental_id) AS total_pickups,
         sum(round(total_amount * 100)::HUGEINT) AS pu, count(total_amount) AS pn,
         max(total_amount) AS max_transaction_amount, min(total_amount) AS min_transaction_amount,
         count(DISTINCT vehicle_id) AS unique_vehicles_picked_up
  FROM rental_transactions WHERE pickup_location IS NOT NULL GROUP BY 1),
d AS (
  SELECT dropoff_location AS location_id, count(rental_id) AS total_dropoffs,
         sum(round(total_amount * 100)::HUGEINT) AS du,
         count(DISTINCT vehicle_id) AS unique_vehicles_dropped_off
  FROM rental_transactions WHERE dropoff_location IS NOT NULL GROUP BY 1),
s AS (SELECT coalesce(p.location_id, d.location_id) AS location_id, * EXCLUDE (location_id)
      FROM p FULL OUTER JOIN d ON p.location_id = d.location_id)
SELECT l.location_id, l.location_name, l.city, l.state, total_pickups, total_dropoffs,
       total_pickups + total_dropoffs AS total_transactions,
       (pu / 100.0)::DOUBLE AS pickup_revenue, (du / 100.0)::DOUBLE AS dropoff_revenue,
       ((pu + du) / 100.0)::DOUBLE AS total_revenue,
       {_MEAN.format(s='pu', n='pn')}::DOUBLE AS avg_transaction_amount,
       max_transaction_amount, min_transaction_amount,
       unique_vehicles_picked_up, unique_vehicles_dropped_off,
       unique_vehicles_picked_up + unique_vehicles_dropped_off AS total_unique_vehicles
FROM s JOIN locations l ON s.location_id = l.location_id
"""

_VEHICLE_JOIN = f"""
  SELECT r.*, v.vehicle_type, v.brand, {_DUR_CH} AS ch,
         round(r.total_amount * 100)::HUGEINT AS cents
  FROM rental_transactions r JOIN vehicles v ON r.vehicle_id = v.vehicle_id
"""

VEHICLE_TYPE_METRICS = f"""
WITH j AS ({_VEHICLE_JOIN})
SELECT vehicle_type, count(rental_id) AS total_rentals,
       (sum(cents) / 100.0)::DOUBLE AS total_revenue,
       {_MEAN.format(s='sum(cents)', n='count(cents)')}::DOUBLE AS avg_rental_amount,
       max(total_amount) AS max_rental_amount, min(total_amount) AS min_rental_amount,
       {_MEAN.format(s='sum(ch)::HUGEINT', n='count(ch)')}::DOUBLE AS avg_rental_duration_hours,
       (max(ch) / 100)::DOUBLE AS max_rental_duration_hours,
       (min(ch) / 100)::DOUBLE AS min_rental_duration_hours,
       count(DISTINCT vehicle_id) AS unique_vehicles
FROM j GROUP BY vehicle_type
"""

BRAND_METRICS = f"""
WITH j AS ({_VEHICLE_JOIN})
SELECT brand, count(rental_id) AS total_rentals,
       (sum(cents) / 100.0)::DOUBLE AS total_revenue,
       {_MEAN.format(s='sum(cents)', n='count(cents)')}::DOUBLE AS avg_rental_amount,
       count(DISTINCT vehicle_id) AS unique_vehicles
FROM j GROUP BY brand
"""

DAILY_METRICS = f"""
SELECT rental_start_time::DATE AS rental_date, count(rental_id) AS total_transactions,
       (sum(round(total_amount * 100)::HUGEINT) / 100.0)::DOUBLE AS total_revenue,
       {_MEAN.format(s='sum(round(total_amount * 100)::HUGEINT)', n='count(total_amount)')}::DOUBLE
         AS avg_transaction_amount,
       max(total_amount) AS max_transaction_amount, min(total_amount) AS min_transaction_amount,
       count(DISTINCT user_id) AS unique_users, count(DISTINCT vehicle_id) AS unique_vehicles
FROM rental_transactions GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

USER_METRICS = f"""
WITH t AS (
  SELECT user_id, count(rental_id) AS total_rentals,
         sum(round(total_amount * 100)::HUGEINT) AS u, count(total_amount) AS n,
         max(total_amount) AS max_rental_amount, min(total_amount) AS min_rental_amount,
         sum({_DUR_CH})::HUGEINT AS h, count({_DUR_CH}) AS hn,
         count(DISTINCT vehicle_id) AS unique_vehicles_rented
  FROM rental_transactions WHERE user_id IS NOT NULL GROUP BY user_id),
j AS (
  SELECT t.user_id, total_rentals, (u / 100.0)::DOUBLE AS total_spent,
         {_MEAN.format(s='u', n='n')}::DOUBLE AS avg_rental_amount,
         max_rental_amount, min_rental_amount,
         {_MEAN.format(s='h', n='hn')}::DOUBLE AS avg_rental_duration_hours,
         (h / 100.0)::DOUBLE AS total_rental_hours, unique_vehicles_rented,
         us.first_name, us.last_name, us.email, us.is_active
  FROM t JOIN users us ON t.user_id = us.user_id),
r AS (
  SELECT *, rank() OVER (ORDER BY total_spent ASC NULLS FIRST) AS rk, count(*) OVER () AS cnt FROM j),
p AS (
  SELECT * EXCLUDE (rk, cnt),
         CASE WHEN cnt > 1 THEN ((rk - 1) * 20000 + (cnt - 1)) // (2 * (cnt - 1)) / 100.0 ELSE 0.0 END
           AS spending_percentile
  FROM r)
SELECT *, CASE WHEN spending_percentile >= 90 THEN 'Top Spender'
               WHEN spending_percentile >= 75 THEN 'High Spender'
               WHEN spending_percentile >= 50 THEN 'Medium Spender'
               WHEN spending_percentile >= 25 THEN 'Low Spender'
               ELSE 'Occasional Spender' END AS spending_category
FROM p
"""

HOURLY_METRICS = f"""
SELECT hour(rental_start_time)::INTEGER AS hour_of_day, count(rental_id) AS total_transactions,
       (sum(round(total_amount * 100)::HUGEINT) / 100.0)::DOUBLE AS total_revenue,
       {_MEAN.format(s='sum(round(total_amount * 100)::HUGEINT)', n='count(total_amount)')}::DOUBLE
         AS avg_transaction_amount
FROM rental_transactions GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

DAY_OF_WEEK_METRICS = f"""
SELECT dayname(rental_start_time) AS day_of_week, count(rental_id) AS total_transactions,
       (sum(round(total_amount * 100)::HUGEINT) / 100.0)::DOUBLE AS total_revenue,
       {_MEAN.format(s='sum(round(total_amount * 100)::HUGEINT)', n='count(total_amount)')}::DOUBLE
         AS avg_transaction_amount
FROM rental_transactions GROUP BY 1, isodow(rental_start_time) ORDER BY isodow(rental_start_time) NULLS LAST
"""

TOP_REVENUE_LOCATIONS = f"""
SELECT location_id, location_name, city, state, total_revenue FROM ({LOCATION_METRICS})
ORDER BY total_revenue DESC NULLS LAST, location_id, location_name LIMIT 10
"""

MOST_RENTED_VEHICLE_TYPES = f"""
SELECT vehicle_type, total_rentals, total_revenue, avg_rental_amount, avg_rental_duration_hours
FROM ({VEHICLE_TYPE_METRICS}) ORDER BY total_rentals DESC, vehicle_type ASC NULLS LAST
"""

TOP_SPENDING_USERS = f"""
SELECT user_id, first_name, last_name, total_spent, total_rentals, avg_rental_amount, spending_category
FROM ({USER_METRICS}) WHERE spending_category = 'Top Spender'
ORDER BY total_spent DESC NULLS LAST, user_id, email NULLS LAST LIMIT 20
"""

DAILY_TRENDS = f"""
SELECT rental_date, total_transactions, total_revenue, avg_transaction_amount, unique_users
FROM ({DAILY_METRICS}) ORDER BY rental_date NULLS LAST
"""

HOURLY_PATTERNS = f"SELECT * FROM ({HOURLY_METRICS}) ORDER BY hour_of_day NULLS LAST"

DAY_OF_WEEK_PATTERNS = f"""
SELECT day_of_week,
       CASE day_of_week WHEN 'Monday' THEN 1 WHEN 'Tuesday' THEN 2 WHEN 'Wednesday' THEN 3
         WHEN 'Thursday' THEN 4 WHEN 'Friday' THEN 5 WHEN 'Saturday' THEN 6 WHEN 'Sunday' THEN 7 END AS day_number,
       total_transactions, total_revenue, avg_transaction_amount
FROM ({DAY_OF_WEEK_METRICS}) ORDER BY day_number NULLS LAST
"""

BRAND_PERFORMANCE = f"""
SELECT * FROM ({BRAND_METRICS}) ORDER BY total_revenue DESC NULLS LAST, brand NULLS LAST LIMIT 15
"""

CITY_PERFORMANCE = f"""
SELECT city, state, count(*) AS num_locations, sum(total_transactions)::BIGINT AS total_transactions,
       sum(total_revenue) AS total_revenue, avg(avg_transaction_amount) AS avg_transaction_amount
FROM ({LOCATION_METRICS}) GROUP BY city, state
ORDER BY total_revenue DESC NULLS LAST, city NULLS LAST, state NULLS LAST LIMIT 15
"""
