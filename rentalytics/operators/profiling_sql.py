"""Reference SQL for the profiles, for checking them in DuckDB over views of the raw tables."""

from rentalytics.sources.tables import SCHEMAS

_PROFILED = ["rental_transactions", "vehicles", "users", "locations"]

_HOURS = "(epoch_us(rental_end_time) - epoch_us(rental_start_time)) / 3.6e9"


def _missing(table: str, column: str) -> str:
    dtype = SCHEMAS[table][column].dataType.simpleString()
    if dtype == "double":
        return f"({column} IS NULL OR isnan({column}))"
    return f"{column} IS NULL"


TABLE_SHAPES = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, {len(SCHEMAS[t].fields)}::INTEGER AS column_count FROM {t}"
    for t in _PROFILED)

TABLE_PREVIEW = """
SELECT * FROM rental_transactions
ORDER BY rental_id NULLS LAST, rental_start_time NULLS LAST, total_amount NULLS LAST LIMIT 5
"""

MISSING_VALUES = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count_if({_missing(t, f.name)}) AS missing_count FROM {t}"
    for t in _PROFILED for f in SCHEMAS[t].fields)

EXPLORATION_PROFILE = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
    f"count(*) AS row_count, count_if({_missing(t, f.name)}) AS missing_count, "
    f"count(DISTINCT CASE WHEN NOT ({_missing(t, f.name)}) THEN {f.name} END) AS distinct_count FROM {t}"
    for t in _PROFILED for f in SCHEMAS[t].fields)

FLEET_BY_TYPE = """
SELECT vehicle_type, count(*) AS vehicle_count FROM vehicles WHERE vehicle_type IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1
"""

FLEET_TOP_BRANDS = """
SELECT brand, count(*) AS vehicle_count FROM vehicles WHERE brand IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""

LOCATIONS_BY_STATE = """
SELECT state, count(*) AS location_count FROM locations WHERE state IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1
"""

TOP_CITIES_BY_LOCATIONS = """
SELECT city, count(*) AS location_count FROM locations WHERE city IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""

USER_ACTIVITY_SPLIT = """
WITH s AS (SELECT CASE is_active WHEN 1 THEN 'Active' WHEN 0 THEN 'Inactive' END AS status FROM users),
c AS (SELECT status, count(*) AS user_count FROM s WHERE status IS NOT NULL GROUP BY 1)
SELECT status, user_count, user_count * 100.0 / sum(user_count) OVER () AS percent FROM c
"""

SIGNUPS_BY_MONTH = """
SELECT strftime(creation_date, '%Y-%m') AS month, count(*) AS user_count FROM users
WHERE creation_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""

RENTALS_BY_HOUR = """
SELECT hour(rental_start_time)::INTEGER AS hour_of_day, count(*) AS rental_count FROM rental_transactions
WHERE rental_start_time IS NOT NULL GROUP BY 1 ORDER BY 1
"""

RENTALS_BY_WEEKDAY = """
WITH d(day_number, day_of_week) AS (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'),
  (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')),
c AS (SELECT isodow(rental_start_time) AS day_number, count(*) AS rental_count FROM rental_transactions
      WHERE rental_start_time IS NOT NULL GROUP BY 1)
SELECT day_of_week, d.day_number::INTEGER AS day_number, rental_count FROM d LEFT JOIN c USING (day_number)
ORDER BY d.day_number
"""

_STATS = """
SELECT '{label}' AS measure, count(v) AS count, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v)::DOUBLE AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS p75,
       max(v)::DOUBLE AS max
FROM (SELECT {expr} AS v FROM rental_transactions) WHERE v IS NOT NULL
"""

RENTAL_SUMMARY_STATS = (_STATS.format(label="duration_hours", expr=_HOURS) + " UNION ALL "
                        + _STATS.format(label="total_amount", expr="total_amount"))

AMOUNT_HISTOGRAM = """
WITH a AS (SELECT total_amount AS x FROM rental_transactions WHERE total_amount IS NOT NULL AND NOT isnan(total_amount)),
s AS (SELECT min(x) AS lo, (max(x) - min(x)) / 30 AS w FROM a),
b AS (SELECT CASE WHEN w = 0 THEN 0 ELSE least(floor((x - lo) / w), 29) END::INTEGER AS bin, count(*) AS c
      FROM a, s GROUP BY 1)
SELECT g.bin::INTEGER AS bin, lo + g.bin * w AS bin_start, lo + (g.bin + 1) * w AS bin_end,
       coalesce(c, 0) AS rental_count
FROM range(30) g(bin) CROSS JOIN s LEFT JOIN b ON b.bin = g.bin ORDER BY 1
"""

AMOUNT_DENSITY = """
WITH a AS (SELECT total_amount AS v FROM rental_transactions WHERE total_amount IS NOT NULL AND NOT isnan(total_amount)),
s AS (SELECT count(v) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi FROM a),
g AS (SELECT k::INTEGER AS point_index, lo + k * (hi - lo) / 199 AS x, n, sd * pow(n, -0.2) AS h, sd
      FROM range(200) r(k) CROSS JOIN s)
SELECT point_index, x,
       CASE WHEN sd > 0 THEN sum(exp(-0.5 * pow((x - v) / h, 2))) / (n * h * sqrt(2 * pi())) END AS density
FROM g CROSS JOIN a GROUP BY point_index, x, n, h, sd ORDER BY 1
"""

DURATION_AMOUNT_RELATION = f"""
WITH xy AS (SELECT {_HOURS} AS x, total_amount AS y FROM rental_transactions),
k AS (SELECT * FROM xy WHERE x IS NOT NULL AND y IS NOT NULL),
s AS (SELECT count(*) AS n, covar_pop(x, y) AS cxy, var_pop(x) AS vx, var_pop(y) AS vy, avg(x) AS mx, avg(y) AS my
      FROM k)
SELECT n,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy / sqrt(vx * vy) END AS correlation,
       CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
       my - CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END * mx AS intercept
FROM s
"""

AVG_AMOUNT_BY_VEHICLE_TYPE = """
SELECT v.vehicle_type, avg(r.total_amount) AS avg_amount
FROM rental_transactions r JOIN vehicles v ON r.vehicle_id = v.vehicle_id
WHERE v.vehicle_type IS NOT NULL GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1
"""

TOP_PICKUP_LOCATIONS = """
WITH t AS (SELECT pickup_location AS location_id, count(*) AS transaction_count FROM rental_transactions
           WHERE pickup_location IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10)
SELECT t.location_id, l.location_name, l.city, l.state, t.transaction_count
FROM t JOIN locations l ON t.location_id = l.location_id ORDER BY 5 DESC, 1, 2
"""

TOP_USERS_BY_RENTALS = """
WITH t AS (SELECT user_id, count(*) AS transaction_count, coalesce(sum(total_amount), 0) AS total_amount
           FROM rental_transactions WHERE user_id IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10),
n AS (SELECT DISTINCT user_id, first_name, last_name FROM users)
SELECT t.user_id, n.first_name, n.last_name, t.transaction_count, t.total_amount
FROM t JOIN n ON t.user_id = n.user_id ORDER BY 4 DESC, 1
"""

GROUPED_AMOUNT_STATS = """
SELECT pickup_location, count(total_amount) AS amount_count, avg(total_amount) AS amount_mean,
       CASE WHEN count(total_amount) >= 2 THEN stddev_samp(total_amount) END AS amount_std
FROM rental_transactions GROUP BY 1
"""
