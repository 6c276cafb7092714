"""Reference SQL for the usage tables and baskets, for checking them in DuckDB."""

WEEKLY_REVENUE = """
WITH k AS (
  SELECT pickup_location, rental_start_time::DATE + ((7 - isodow(rental_start_time::DATE)) % 7)::INTEGER AS week_end,
         total_amount
  FROM rental_transactions WHERE pickup_location IS NOT NULL AND rental_start_time IS NOT NULL),
w AS (SELECT pickup_location, week_end, sum(round(total_amount * 100)::HUGEINT) AS u, count(*) AS n
      FROM k GROUP BY ALL),
g AS (SELECT pickup_location, unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
      FROM w GROUP BY pickup_location)
SELECT g.pickup_location, g.week_end, coalesce(w.u / 100.0, 0)::DOUBLE AS revenue, coalesce(w.n, 0)::BIGINT AS rental_count
FROM g LEFT JOIN w USING (pickup_location, week_end)
"""

VEHICLE_UTILIZATION = """
WITH j AS (
  SELECT r.pickup_location, v.vehicle_type, r.rental_id, r.vehicle_id,
         (epoch_us(r.rental_end_time) - epoch_us(r.rental_start_time))::HUGEINT AS us
  FROM rental_transactions r JOIN vehicles v ON r.vehicle_id = v.vehicle_id)
SELECT pickup_location, vehicle_type, count(rental_id)::BIGINT AS rentals, count(DISTINCT vehicle_id)::BIGINT AS vehicles,
       (sum(us)::DOUBLE / 3.6e9) AS rented_hours,
       (sum(us)::DOUBLE / 3.6e9) / count(DISTINCT vehicle_id) AS hours_per_vehicle
FROM j GROUP BY ALL
"""


def geographic_performance(location_metrics_sql: str) -> str:
    """Roll-up of a location metrics query over state, city and location."""
    return f"""
WITH m AS ({location_metrics_sql})
SELECT CASE grouping(state, city, location_id) WHEN 0 THEN 'location' WHEN 1 THEN 'city'
            WHEN 3 THEN 'state' ELSE 'all' END AS level,
       state, city, location_id, sum(total_pickups)::BIGINT AS pickups,
       (sum(round(pickup_revenue * 100)::HUGEINT) / 100.0)::DOUBLE AS pickup_revenue
FROM m GROUP BY ROLLUP (state, city, location_id)
"""


LOCATION_FLOWS = """
SELECT pickup_location, dropoff_location, count(*)::BIGINT AS rental_count,
       (sum(round(total_amount * 100)::HUGEINT) / 100.0)::DOUBLE AS revenue
FROM rental_transactions
WHERE pickup_location IS NOT NULL AND dropoff_location IS NOT NULL
GROUP BY ALL
"""

USER_VEHICLE_BASKETS = """
SELECT user_id, coalesce(list_sort(list(DISTINCT vehicle_id) FILTER (WHERE vehicle_id IS NOT NULL)), []) AS vehicles,
       len(coalesce(list(DISTINCT vehicle_id) FILTER (WHERE vehicle_id IS NOT NULL), []))::INTEGER AS basket_size
FROM rental_transactions WHERE user_id IS NOT NULL GROUP BY user_id
"""


def user_features_scaled(user_metrics_sql: str) -> str:
    """Z-scores of the four spending features over complete user metrics rows."""
    cols = ["total_rentals", "total_spent", "avg_rental_amount", "avg_rental_duration_hours"]
    z = ",\n       ".join(
        f"CASE WHEN stddev_pop({c}) OVER () > 0 THEN ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () "
        f"ELSE 0.0 END AS {c}_z" for c in cols)
    complete = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return f"""
WITH m AS ({user_metrics_sql})
SELECT user_id,
       {z}
FROM m WHERE {complete}
"""


SEASONAL_DECOMPOSITION = f"""
WITH w AS ({WEEKLY_REVENUE}),
b AS (SELECT *, row_number() OVER (PARTITION BY pickup_location ORDER BY week_end) - 1 AS i,
             count(*) OVER (PARTITION BY pickup_location) AS n,
             min(revenue) OVER (PARTITION BY pickup_location) AS mn
      FROM w),
t AS (SELECT *, CASE WHEN n >= 104 AND mn > 0 AND i >= 26 AND i <= n - 27 THEN
             (sum(revenue) OVER (PARTITION BY pickup_location ORDER BY week_end
                                 ROWS BETWEEN 26 PRECEDING AND 26 FOLLOWING)
              - 0.5 * (lag(revenue, 26) OVER (PARTITION BY pickup_location ORDER BY week_end)
                       + lead(revenue, 26) OVER (PARTITION BY pickup_location ORDER BY week_end))) / 52
             END AS trend,
             i % 52 AS p
      FROM b),
r AS (SELECT pickup_location, p, avg(revenue / trend) AS raw FROM t WHERE trend IS NOT NULL GROUP BY ALL),
s AS (SELECT pickup_location, p, raw / avg(raw) OVER (PARTITION BY pickup_location) AS seasonal FROM r)
SELECT t.pickup_location, t.week_end, t.revenue, t.trend,
       CASE WHEN n >= 104 AND mn > 0 THEN s.seasonal END AS seasonal,
       t.revenue / (t.trend * s.seasonal) AS residual
FROM t LEFT JOIN s USING (pickup_location, p)
"""
