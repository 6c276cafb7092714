"""Reference SQL for vehicle movements, clashing rentals, retention and the wide rentals table, for DuckDB."""

from rentalytics.operators.quality_sql import CLEAN_RENTALS

_CLEAN = f"clean AS (SELECT * FROM ({CLEAN_RENTALS}) c WHERE reject_reason IS NULL)"

DOUBLE_BOOKINGS = f"""
WITH {_CLEAN},
r AS (SELECT * FROM clean WHERE vehicle_id IS NOT NULL AND rental_end_time > rental_start_time)
SELECT a.rental_id AS first_rental_id, b.rental_id AS second_rental_id, a.vehicle_id,
       b.rental_start_time AS overlap_start, least(a.rental_end_time, b.rental_end_time) AS overlap_end
FROM r a JOIN r b ON a.vehicle_id = b.vehicle_id AND b.rental_start_time < a.rental_end_time
 AND (a.rental_start_time, a.rental_id) < (b.rental_start_time, b.rental_id)
"""

RELOCATIONS = f"""
WITH {_CLEAN},
m AS (SELECT vehicle_id, dropoff_location AS f, lead(pickup_location) OVER (
        PARTITION BY vehicle_id ORDER BY rental_start_time, rental_end_time, rental_id) AS t
      FROM clean WHERE vehicle_id IS NOT NULL)
SELECT f AS from_location, t AS to_location, count(*) AS move_count, count(DISTINCT vehicle_id) AS vehicle_count
FROM m WHERE f <> t GROUP BY f, t
"""

RETENTION_COHORTS = """
WITH a AS (SELECT DISTINCT user_id, date_trunc('month', rental_start_time) AS m FROM rental_transactions
           WHERE user_id IS NOT NULL AND rental_start_time IS NOT NULL),
c AS (SELECT user_id, min(m) AS c FROM a GROUP BY user_id),
s AS (SELECT c, count(*) AS n FROM c GROUP BY c)
SELECT strftime(s.c, '%Y-%m') AS cohort_month, datediff('month', s.c, a.m)::INT AS months_since,
       s.n AS cohort_users, count(*) AS active_users, count(*) / s.n AS retention
FROM a JOIN c USING (user_id) JOIN s ON s.c = c.c GROUP BY s.c, a.m, s.n
"""

# Every version of each vehicle's record, as h.
_HISTORY = f"""
t AS (SELECT *, NULL::BIGINT AS record_id FROM vehicles UNION ALL BY NAME SELECT * FROM vehicle_updates),
p AS (SELECT *, CASE WHEN regexp_full_match(last_update_timestamp, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                      THEN try_strptime(last_update_timestamp, '%d-%m-%Y %H:%M:%S')
                     WHEN regexp_full_match(last_update_timestamp, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
                      THEN try_strptime(last_update_timestamp, '%d-%m-%Y') END AS valid_from FROM t),
best AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY vehicle_id, valid_from ORDER BY active DESC NULLS LAST,
           record_id IS NULL DESC, last_update_timestamp DESC NULLS LAST, record_id) = 1),
h AS (SELECT *, lead(valid_from) OVER (PARTITION BY vehicle_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM best)"""

VEHICLE_STATUS = f"""
WITH {_CLEAN}, {_HISTORY}
SELECT rental_id, c.vehicle_id, rental_start_time, h.vehicle_id IS NOT NULL AS record_found, valid_from AS record_time,
       h.active, h.brand, h.vehicle_type
FROM clean c LEFT JOIN h ON c.vehicle_id = h.vehicle_id AND (valid_from IS NULL OR valid_from <= rental_start_time)
 AND (valid_to IS NULL OR rental_start_time < valid_to)
"""

VEHICLES_OUT = f"""
WITH {_CLEAN},
r AS (SELECT pickup_location AS p, rental_start_time AS s, rental_end_time AS e FROM clean
      WHERE pickup_location IS NOT NULL AND rental_end_time > rental_start_time),
m AS (SELECT p, s AS t, 1 AS up, 0 AS down FROM r UNION ALL SELECT p, e, 0, 1 FROM r)
SELECT p AS pickup_location, t AS moment, sum(up)::BIGINT AS started, sum(down)::BIGINT AS ended,
       (sum(sum(up) - sum(down)) OVER (PARTITION BY p ORDER BY t))::BIGINT AS vehicles_out
FROM m GROUP BY p, t
"""

NEAREST_LOCATIONS = """
WITH l AS (SELECT DISTINCT location_id AS i, radians(latitude) AS a, radians(longitude) AS o FROM locations
           WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
d AS (SELECT x.i AS i, y.i AS j, min(2 * 6371 * asin(sqrt(least(1, sin((x.a - y.a) / 2) ** 2
             + cos(x.a) * cos(y.a) * sin((x.o - y.o) / 2) ** 2)))) AS km FROM l x JOIN l y ON x.i <> y.i GROUP BY 1, 2)
SELECT i AS location_id, row_number() OVER (PARTITION BY i ORDER BY round(km * 1000), j)::INT AS neighbour_rank,
       j AS neighbour_id, km AS distance_km FROM d QUALIFY neighbour_rank <= 5
"""

USER_SURVIVAL = """
WITH u AS (SELECT user_id, max(rental_start_time::DATE) AS last, max(rental_start_time::DATE) - min(rental_start_time::DATE) AS life
           FROM rental_transactions WHERE user_id IS NOT NULL AND rental_start_time IS NOT NULL GROUP BY user_id),
g AS (SELECT life, count(*) AS n, count(*) FILTER (last < (SELECT max(last) FROM u) - 90) AS stopped FROM u GROUP BY life),
r AS (SELECT life, stopped, sum(n) OVER (ORDER BY life DESC) AS at_risk FROM g)
SELECT life::INT AS lifetime_days, at_risk::BIGINT AS at_risk, stopped, product(1 - stopped / at_risk) OVER (ORDER BY life) AS survival
FROM r WHERE stopped > 0
"""

RENTAL_TOTALS = f"""
WITH {_CLEAN}, {_HISTORY},
l AS (SELECT location_id, state FROM locations QUALIFY row_number() OVER (
        PARTITION BY location_id ORDER BY location_name NULLS LAST, city NULLS LAST, state NULLS LAST) = 1),
m AS (SELECT strftime(rental_start_time, '%Y-%m') AS rental_month, l.state AS pickup_state, h.vehicle_type, total_amount,
             user_id, c.vehicle_id
      FROM clean c LEFT JOIN l ON pickup_location = location_id LEFT JOIN h ON c.vehicle_id = h.vehicle_id AND valid_to IS NULL)
SELECT grouping(rental_month) = 0 AS by_month, grouping(pickup_state) = 0 AS by_state, grouping(vehicle_type) = 0 AS by_type,
       rental_month, pickup_state, vehicle_type, count(*) AS rental_count,
       sum(total_amount::DECIMAL(18, 2))::DOUBLE AS revenue, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT vehicle_id) AS unique_vehicles
FROM m GROUP BY CUBE (rental_month, pickup_state, vehicle_type) HAVING count(*) > 0
"""
