WITH days AS (
    SELECT
        station_key,
        min(trip_date) + unnest(range(max(trip_date) - min(trip_date) + 1))::INT AS trip_date
    FROM net_flow
    WHERE station_key != 'UNKNOWN'
    GROUP BY station_key
), series AS (
    SELECT
        station_key,
        trip_date AS date_day,
        coalesce(flow.trips_started, 0) AS trips_started,
        coalesce(flow.net_flow, 0) AS net_flow
    FROM days
    LEFT JOIN net_flow AS flow USING (station_key, trip_date)
)
SELECT
    *,
    avg(trips_started) OVER (by_day ROWS 6 PRECEDING) AS avg_started_7d,
    avg(trips_started) OVER (by_day ROWS 27 PRECEDING) AS avg_started_28d,
    (sum(net_flow) OVER by_day)::BIGINT AS cumulative_net_flow
FROM series
WINDOW by_day AS (PARTITION BY station_key ORDER BY date_day)
