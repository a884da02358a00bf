SELECT
    station_key,
    trip_date AS last_active_date,
    lead(trip_date) OVER (PARTITION BY station_key ORDER BY trip_date) AS next_active_date,
    next_active_date - trip_date - 1 AS idle_days
FROM net_flow
QUALIFY idle_days > 0
