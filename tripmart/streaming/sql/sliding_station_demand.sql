WITH windows AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, started_at) - to_minutes(unnest([0, 30])) AS window_start
    FROM fct_trips
)
SELECT
    start_station_key AS station_key,
    window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS departures,
    count(*) FILTER (bike_type = 'electric_bike') AS electric_departures
FROM windows
GROUP BY ALL
